"""Group near-duplicate documents whose 64-bit fingerprints differ in a few bits."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from agora.llm.components import connected_components
from agora.llm.golay import nearby_codewords
from agora.llm.text import stored

MAX_BITS = 4
SEED = 42
# Shingles whose bits are counted at once: 4 MB.
BLOCK = 1 << 16
# Bits of the fingerprint's three segments, each padded to a 23-bit word.
SEGMENTS = ((0, 22), (22, 21), (43, 21))
SEGMENT_PAIRS = ((0, 1), (1, 2), (0, 2))


def fingerprint(text: str | None, shingle_words: int) -> int:
    """The fingerprint of a text as a signed 64-bit integer.

    A bit is set if it is set in more than half of the hashes of the text's shingles.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    count = max(1, len(words) - shingle_words + 1)
    joined = memoryview(b" ".join(words))
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[: count - 1] + 1))
    ends = ends[-count:]
    set_bits = np.zeros(64, np.int64)
    for at in range(0, count, BLOCK):
        spans = zip(starts[at : at + BLOCK].tolist(), ends[at : at + BLOCK].tolist(), strict=True)
        hashes = np.fromiter((xxhash.xxh64_intdigest(joined[i:j], SEED) for i, j in spans), np.uint64)
        set_bits += np.unpackbits(hashes.astype(">u8").view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * set_bits > count).view(">i8")[0])


def fingerprints(text: Column, shingle_words: int = 4) -> Column:
    """The fingerprint of every whole text; 0 for null and blank ones."""

    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle_words) for t in texts], dtype="int64")

    return of(text)


def _near_codewords(values: np.ndarray) -> list[np.ndarray]:
    """For each segment of the fingerprints, the codewords near it; the first is its home."""
    bits = values.view(np.uint64)
    return [nearby_codewords((bits >> np.uint64(at)) & np.uint64((1 << n) - 1)) for at, n in SEGMENTS]


def _home_keys(prints: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """For each fingerprint, the keys made of the home codewords of two of its segments."""
    for batch in prints:
        homes = [near[:, 0] for near in _near_codewords(batch["fp"].to_numpy())]
        for pair, (a, b) in enumerate(SEGMENT_PAIRS):
            yield pd.DataFrame({"key": homes[a] << 12 | homes[b] | pair << 24, "fp": batch["fp"]})


def _keys(prints: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Codeword keys of each fingerprint: ``home`` rows to be found by, the others to look with.

    Of three segments that differ in four bits together, two differ in at most two:
    one bit each, or two bits in one.  A key joins the codewords of two segments.
    """
    for batch in prints:
        values, parts = batch["fp"].to_numpy(), batch["part"].to_numpy()
        near = _near_codewords(values)
        for pair, (a, b) in enumerate(SEGMENT_PAIRS):
            one, two = near[a], near[b]
            met = [(one[:, :6, None], two[:, None, :6]), (one[:, :1, None], two[:, None, 6:]), (one[:, 6:, None], two[:, None, :1])]
            keys = np.concatenate([np.where((x < 0) | (y < 0), -1, x << 12 | y).reshape(len(values), -1) for x, y in met], axis=1)
            row, column = np.nonzero(keys >= 0)
            yield pd.DataFrame({"key": keys[row, column] | pair << 24, "fp": values[row], "part": parts[row], "home": False})
            yield pd.DataFrame({"key": keys[:, 0] | pair << 24, "fp": values, "part": parts, "home": True})


def _close(a: str, b: str, max_bits: int) -> Column:
    return F.bit_count(F.col(a).bitwiseXOR(F.col(b))) <= max_bits


def links_to_smallest(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links from fingerprints to the smallest one with the same home key, where they are close: three each at most."""
    keys = stored(prints.sparkSession, prints.mapInPandas(_home_keys, "key int, fp long"), "home_keys")
    smallest = stored(prints.sparkSession, keys.groupBy("key").agg(F.min("fp").alias("a"), F.count(F.lit(1)).alias("n")).where("n > 1"), "home_smallest")
    return keys.join(smallest, "key").where((F.col("fp") > F.col("a")) & _close("fp", "a", max_bits)).select("a", F.col("fp").alias("b"))


def links_between_parts(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Pairs of different ``part`` (``a``, ``b``) that hold fingerprints ``fp`` at most ``max_bits`` bits apart.

    Two such fingerprints share a codeword key (:func:`_keys`), so an equality join
    finds them; the join itself compares the bits and passes on only real links.
    """
    keys = prints.mapInPandas(_keys, "key int, fp long, part long, home boolean")
    near, home = keys.where("not home").alias("n"), keys.where("home").alias("h")
    new = (F.col("h.part") < F.col("n.part")) & _close("n.fp", "h.fp", max_bits)
    return near.join(home, (F.col("n.key") == F.col("h.key")) & new).select(F.col("h.part").alias("a"), F.col("n.part").alias("b")).distinct()


def linked_groups(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Distinct fingerprints ``fp`` with ``root``, the same for all that can be reached over links.

    Many near copies of one text lie close around each other.  They are joined into
    parts through the smallest fingerprint nearby first, so that the full search has only links
    between different parts to report, not every pair of copies.
    """
    if max_bits > MAX_BITS:
        raise ValueError(f"keys find fingerprints up to {MAX_BITS} bits apart, not {max_bits}")

    def joined(rows: DataFrame, column: str, links: DataFrame) -> DataFrame:
        reached = connected_components(links).withColumnRenamed("node", column)
        return rows.join(reached, column, "left").withColumn("root", F.coalesce("root", column))

    parts = stored(prints.sparkSession, joined(prints, "fp", links_to_smallest(prints, max_bits)).select("fp", F.col("root").alias("part")), "fingerprint_parts")
    return joined(parts, "part", links_between_parts(parts, max_bits)).select("fp", "root")


def near_duplicate_groups(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle_words: int = 4, max_bits: int = MAX_BITS
) -> DataFrame:
    """The near-duplicate group of every document.

    Documents are linked if their fingerprints differ in at most ``max_bits``
    bits; a group holds all that can be reached over links.  Equal fingerprints count
    once in the search, so the number of copies of a text does not matter.

    Returns one row per row of ``docs``: ``doc_id``, ``fingerprint`` (16 hex digits)
    and ``component_id``, the smallest id of the group (null only if all its
    ids are).  Null and blank texts share fingerprint 0.
    """
    spark = docs.sparkSession
    marked = stored(spark, docs.select(F.col(doc_id).alias("doc_id"), fingerprints(F.col(text), shingle_words).alias("fp")), "fingerprints")
    firsts = marked.groupBy("fp").agg(F.min("doc_id").alias("first"))
    rooted = firsts.join(linked_groups(firsts.select("fp"), max_bits), "fp")
    smallest = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    groups = rooted.select("fp", "root").join(smallest, "root").select("fp", "component_id")
    return marked.join(groups, "fp").select(
        "doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id"
    )
