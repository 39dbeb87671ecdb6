"""Find near-duplicate passages in long texts by compact windows.

A text is read as a sequence of tokens, the hashes of its five-word shingles.
Under a random order of the tokens, every stretch of text has a smallest
token.  All stretches that share it form one compact window: they lie between
the next smaller tokens on either side, and so the windows form a Cartesian tree.  Only windows
long enough for a passage are kept, about two for every passage length of
text, however many stretches they stand for.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache, partial
from math import ceil

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agora.llm.text import stored

SHINGLE_WORDS = 5
# Stretches hashed at once: 24 MB.
BLOCK = 1 << 16
# Tokens in a row of which the smallest is picked to stand for them.
PICKED_OF = 8
ODD = np.uint64(0x9E3779B97F4A7C15)
# Per random order: its seed, and how many tokens beside the smallest one another token must agree as well, which
# keeps apart unrelated texts that share one common phrase.
ORDERS = ((1, 0), (2, SHINGLE_WORDS), (3, -SHINGLE_WORDS))

# Kinds of windows: of the first order, of another one, and a passage that a text repeats (center: where it stood before; key: billionths of similarity).
# Of the first order a text keeps further windows with a key it has had (SAME_KEY), if their surroundings differ.
FIRST_ORDER, OTHER_ORDER, OWN_REPEAT, SAME_KEY = 0, 1, 2, 3
# "before" and "after" are hashes of half a passage on either side of the center.
WINDOWS = "key long, doc_id long, center int, first int, last int, before int, after int, kind tinyint"
FOUND = "doc_id long, start_word int, n_words int, first_doc_id long, first_start_word int, similarity double"


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ values >> np.uint64(32)) * ODD
    return values ^ values >> np.uint64(29)


def shingle_tokens(text: str | None) -> np.ndarray:
    """A 64-bit hash for every five consecutive words, ASCII letters in lower case."""
    words = (text or "").encode("utf-8", "replace").lower().split()
    if len(words) < SHINGLE_WORDS:
        return np.zeros(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
    count = len(words) - SHINGLE_WORDS + 1
    tokens = hashes[:count].copy()
    for k in range(1, SHINGLE_WORDS):
        tokens = _mixed(tokens) + hashes[k : k + count]
    return _mixed(tokens)


def compact_windows(ranks: np.ndarray, length: int) -> list[tuple[int, int, int]]:
    """``(center, first, last)`` of the compact windows of at least ``length`` tokens.

    ``center`` is the smallest token of a window that long, so it is enough to
    slide one window over the text and build the tree from its minima.  Of
    equal tokens the first counts as smaller.
    """
    n = len(ranks)
    if n < length:
        return []
    bits = np.uint64(n.bit_length())
    placed = ranks >> bits << bits | np.arange(n, dtype=np.uint64)
    blocks = np.full(-(-n // length) * length, np.iinfo(np.uint64).max, np.uint64)
    blocks[:n] = placed
    blocks = blocks.reshape(-1, length)
    from_left = np.minimum.accumulate(blocks, axis=1).ravel()
    from_right = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    smallest = np.minimum(from_right[: n - length + 1], from_left[length - 1 : n])
    smallest = smallest[np.concatenate(([True], smallest[1:] != smallest[:-1]))]
    centers = (smallest & ((np.uint64(1) << bits) - np.uint64(1))).tolist()

    found, open_ = [], []  # open: centers whose next smaller token has not come yet, growing
    for rank, center in zip(smallest.tolist(), centers, strict=True):
        while open_ and open_[-1][0] > rank:
            _, place, first = open_.pop()
            found.append((place, first, center - 1))
        open_.append((rank, center, open_[-1][1] + 1 if open_ else 0))
    return found + [(place, first, n - 1) for _, place, first in open_]


def _window_rows(tokens: np.ndarray, seed: int, length: int) -> np.ndarray:
    return np.array(compact_windows(_mixed(tokens ^ np.uint64(seed)), length), np.int64).reshape(-1, 3).T


def own_repeats(key: np.ndarray, rows: np.ndarray, length: int) -> np.ndarray:
    """Stretches of one text that may repeat an earlier one: how far back that lies, and their first and last token.

    Of the windows with equal ``key``, each is paired with the nearest one at least ``length`` tokens before it;
    ``rows`` holds their center, first and last token.  Pairs at one distance make one stretch.
    """
    order = np.lexsort((rows[0], key))
    center, first, last = rows[:, order]
    group = np.cumsum(np.concatenate(([0], key[order][1:] != key[order][:-1]))) if len(order) else np.zeros(0, np.int64)
    place = group * (int(center.max(initial=0)) + length + 1) + center
    before = np.searchsorted(place, place - length, side="right") - 1
    later = np.flatnonzero((before >= 0) & (group[before] == group))
    earlier = before[later]
    back = center[later] - center[earlier]
    start = center[later] - np.minimum(center[later] - first[later], center[earlier] - first[earlier])
    end = center[later] + np.minimum(last[later] - center[later], last[earlier] - center[earlier])
    by_distance = np.argsort(back, kind="stable")
    distances, at = np.unique(back[by_distance], return_index=True)
    if not len(distances):
        return np.zeros((3, 0), np.int64)
    found = np.vstack([distances, np.minimum.reduceat(start[by_distance], at), np.maximum.reduceat(end[by_distance], at)])
    return found[:, found[2] - found[1] + 1 >= length]


@cache
def _factors(size: int) -> tuple[np.ndarray, np.ndarray]:
    return np.arange(size), _mixed(np.arange(1, size + 1, dtype=np.uint64)) | np.uint64(1)


def stretch_hashes(tokens: np.ndarray, starts: np.ndarray, size: int) -> np.ndarray:
    """A hash of the ``size`` tokens from each of ``starts``; those outside the text count as 0."""
    padded = np.zeros(len(tokens) + 2 * size, np.uint64)
    padded[size : size + len(tokens)] = tokens
    places, factors = _factors(size)
    hashes = np.zeros(len(starts), np.uint64)
    for at in range(0, len(starts), BLOCK):
        hashes[at : at + BLOCK] = padded[starts[at : at + BLOCK, None] + size + places] @ factors
    return _mixed(hashes)


def _windows(batches: Iterator[pd.DataFrame], length: int, similarity: float) -> Iterator[pd.DataFrame]:
    half = (length - 1) // 2
    for batch in batches:
        parts = [np.zeros((8, 0), np.int64)]
        for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
            tokens = shingle_tokens(text)
            for order, (seed, beside) in enumerate(ORDERS):
                rows = _window_rows(tokens, seed, length)
                other = tokens[np.clip(rows[0] + beside, 0, max(0, len(tokens) - 1))]
                every = _mixed(tokens[rows[0]] + _mixed(other + np.uint64(seed)))
                key, once = np.unique(every, return_index=True)
                sides, kinds = np.zeros((2, len(once)), np.int64), np.full(len(once), OTHER_ORDER)
                if not order:
                    around = stretch_hashes(tokens, np.concatenate([rows[0] - half, rows[0] + 1]), half).reshape(2, -1)
                    if len(key) < len(every):
                        for back, start, end in own_repeats(every, rows, length).T.tolist():
                            stretch, earlier = tokens[start : end + 1], tokens[start - back : end + 1 - back]
                            for a, b, c, _, alike in matching_passages(stretch, earlier, length, similarity):
                                repeat = (int(alike * 1e9), doc_id, start - back + c, start + a, start + b - 1, 0, 0, OWN_REPEAT)
                                parts.append(np.array(repeat, np.int64)[:, None])
                        # Windows with one key but other surroundings may hold another part of a passage.
                        once = np.unique(_mixed(every + _mixed(around[0]) + around[1]), return_index=True)[1]
                    once = once[np.argsort(rows[0, once])]
                    sides, kinds = around[:, once].astype(np.uint32).view(np.int32), np.full(len(once), SAME_KEY)
                    kinds[np.unique(every[once], return_index=True)[1]] = FIRST_ORDER
                parts.append(np.vstack([every[once].view(np.int64), np.full(len(once), doc_id, np.int64), rows[:, once], sides, kinds]))
        columns = ["key", "doc_id", "center", "first", "last", "before", "after", "kind"]
        yield pd.DataFrame(np.concatenate(parts, axis=1).T, columns=columns)


def shared_run(length: int, similarity: float) -> int:
    """How many tokens in a row two similar passages of at least ``length`` tokens share at the least.

    Where two common runs are parted, either passage has ``SHINGLE_WORDS - 1`` tokens or more that the other lacks.
    So few of those are allowed that the longest run cannot be short.
    """
    if similarity >= 1:
        return length
    common = 2 * length * similarity / (1 + similarity)
    per_gap = 2 * (SHINGLE_WORDS - 1) * similarity / (1 - similarity)
    gaps = int(common / per_gap)
    return ceil(min(common / (gaps + 1), per_gap * (gaps + 1) / (gaps + 2)) - 1e-9)


def picked_runs(tokens: np.ndarray, run: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and places of runs of two thirds of ``run`` tokens, picked so that texts which share ``run`` tokens in a row share a picked one."""
    size = _picked_size(run)
    if len(tokens) < run:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    hashes = stretch_hashes(tokens, np.arange(len(tokens) - size + 1), size)
    smallest = np.lib.stride_tricks.sliding_window_view(hashes, run - size + 1).argmin(axis=1)
    at = np.unique(smallest + np.arange(len(smallest)))
    return hashes[at], at


def _picked_size(run: int) -> int:
    return -(-2 * run // 3)


def inside_repetition(hashes: np.ndarray, at: np.ndarray, size: int) -> np.ndarray:
    """Whether the same hash stands less than ``size`` tokens before and after, as in a text that says one thing over and over."""
    order = np.lexsort((at, hashes))
    near = (hashes[order][1:] == hashes[order][:-1]) & (np.diff(at[order]) < size)
    found = np.zeros(len(at), bool)
    found[order[1:-1]] = near[1:] & near[:-1]
    return found


def _runs(batches: Iterator[pd.DataFrame], run: int, reach: int) -> Iterator[pd.DataFrame]:
    """The picked runs in a text's ``windows``, at most ``reach`` tokens from their centers; ``in_doubt`` if one of those windows is."""
    size = _picked_size(run)
    for batch in batches:
        parts = [np.zeros((4, 0), np.int64)]
        for doc_id, text, windows in zip(batch["doc_id"], batch["text"], batch["windows"], strict=True):
            hashes, at = picked_runs(shingle_tokens(text), run)
            places = np.array([(w["center"], w["first"], w["last"], w["in_doubt"]) for w in windows], np.int64).T
            first, last = np.maximum(places[1], places[0] - reach), np.minimum(places[2], places[0] + reach)
            start, end = np.searchsorted(at, first), np.searchsorted(at, np.maximum(first, last - size + 2))
            wanted = np.zeros((2, len(at) + 1), np.int64)
            for row, of in enumerate((slice(None), places[3] > 0)):
                np.add.at(wanted[row], start[of], 1)
                np.add.at(wanted[row], end[of], -1)
            held, in_doubt = np.cumsum(wanted, axis=1)[:, :-1] > 0
            held &= ~inside_repetition(hashes, at, size)
            parts.append(np.vstack([hashes[held].view(np.int64), np.full(np.count_nonzero(held), doc_id, np.int64), at[held], in_doubt[held]]))
        yield pd.DataFrame(np.concatenate(parts, axis=1).T, columns=["mark", "doc_id", "at", "in_doubt"]).astype({"in_doubt": bool})


def picked_pairs(tokens: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """First and last places of pairs of tokens that lie half a passage to a whole one apart.

    Of every ``PICKED_OF`` tokens in a row the smallest is picked, so that texts which share a stretch pick the same ones there.
    """
    if len(tokens) < PICKED_OF:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    smallest = np.lib.stride_tricks.sliding_window_view(tokens, PICKED_OF).argmin(axis=1)
    at = np.unique(smallest + np.arange(len(smallest)))
    low, high = np.searchsorted(at, at + length // 2), np.searchsorted(at, at + length, side="right")
    count = high - low
    one = np.repeat(np.arange(len(at)), count)
    other = np.arange(len(one)) - np.repeat(np.cumsum(count) - count, count) + low[one]
    return at[one], at[other]


def _marks(batches: Iterator[pd.DataFrame], length: int, size: int) -> Iterator[pd.DataFrame]:
    """What copies of a passage have in common around one of a text's ``runs`` of ``size`` tokens; ``in_doubt`` if it holds a run that is.

    Equal copies share a hash of ``length`` tokens, near copies pairs of tokens on either side of the run's start.
    """
    for batch in batches:
        parts = [np.zeros((5, 0), np.int64)]
        for doc_id, text, runs in zip(batch["doc_id"], batch["text"], batch["runs"], strict=True):
            tokens = shingle_tokens(text)
            # Rows may share an id: a run may be of another one's text.
            places = np.array([(r["at"], r["in_doubt"]) for r in runs if r["at"] < len(tokens)], np.int64).reshape(-1, 2).T
            before = np.zeros((2, len(tokens) + 1), np.int64)
            np.add.at(before[0], places[0] + 1, 1)
            np.add.at(before[1], places[0] + 1, places[1])
            before = np.cumsum(before, axis=1)
            start, end = picked_pairs(tokens, length)
            held = before[0, end + 1] > before[0, start]
            start, end = start[held], end[held]
            whole = np.arange(max(0, len(tokens) - length + 1))
            whole = whole[before[0, whole + length - size + 1] > before[0, whole]]
            marks = np.concatenate([_mixed(tokens[start] + _mixed(tokens[end])), stretch_hashes(tokens, whole, length)])
            start, end = np.concatenate([start, whole]), np.concatenate([end, whole + length - size])
            in_doubt = before[1, end + 1] > before[1, start]
            # The first place of a mark is enough to look it up.
            kept = in_doubt & ~inside_repetition(marks, start, length)
            kept[np.unique(marks, return_index=True)[1]] = True
            once = np.flatnonzero(kept)
            equal = once >= len(marks) - len(whole)
            parts.append(np.vstack([marks[once].view(np.int64), np.full(len(once), doc_id, np.int64), start[once], in_doubt[once], equal]))
        found = pd.DataFrame(np.concatenate(parts, axis=1).T, columns=["mark", "doc_id", "at", "in_doubt", "equal"])
        yield found.astype({"in_doubt": bool, "equal": bool})


def longest_match(found: np.ndarray, share: float) -> tuple[int, int]:
    """Start and end of the longest stretch of ``found`` in which at least ``share`` of the values are true, without false ones at its ends."""
    above = np.concatenate(([0.0], np.cumsum(found - share)))
    start = np.searchsorted(-np.minimum.accumulate(above), -above - 1e-9)
    end = int(np.argmax(np.arange(len(above)) - start))
    places = np.flatnonzero(found[start[end] : end]) + start[end]
    return (int(places[0]), int(places[-1]) + 1) if len(places) else (0, 0)


def matching_passages(mine: np.ndarray, other: np.ndarray, length: int, similarity: float) -> list[tuple[int, int, int, int, float]]:
    """The similar passages of two token sequences, longest first on either side: both starts and ends, and their Jaccard similarity."""
    # Sets of equal size are this similar if so large a share of either is in the other.
    share = 2 * similarity / (1 + similarity)
    found, parts = [], [(0, len(mine), 0, len(other))]
    while parts:
        start, end, other_start, other_end = parts.pop()
        if min(end - start, other_end - other_start) < length:
            continue
        theirs = other[other_start:other_end]
        a, b = (start + x for x in longest_match(np.isin(mine[start:end], theirs), share))
        if b - a < length:
            continue
        c, d = (other_start + x for x in longest_match(np.isin(theirs, mine[a:b]), share))
        one, two = np.unique(mine[a:b]), np.unique(other[c:d])
        common = len(np.intersect1d(one, two, assume_unique=True))
        alike = common / (len(one) + len(two) - common)
        if d - c >= length and alike >= similarity:
            found.append((a, b, c, d, alike))
            parts += [(start, a, other_start, c), (b, end, d, other_end)]
        else:
            parts += [(start, a, other_start, other_end), (b, end, other_start, other_end)]
    return found


def _verified(batches: Iterator[pd.DataFrame], length: int, similarity: float) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for r in batch.itertuples(index=False):
            for a, b, c, d, alike in matching_passages(np.asarray(r.tokens), np.asarray(r.other_tokens), length, similarity):
                rows.append((r.doc_id, r.first + a, b - a + SHINGLE_WORDS - 1, r.other_id, r.other_first + c, alike))
        yield pd.DataFrame(rows, columns=["doc_id", "start_word", "n_words", "first_doc_id", "first_start_word", "similarity"])


def _passages(given: DataFrame, candidates: DataFrame, length: int, similarity: float) -> DataFrame:
    """The similar passages in ``candidates``: tokens ``first`` to ``last`` of ``doc_id`` and as many from ``other_first`` of ``other_id``."""
    spark = given.sparkSession

    # Half of each hash is enough to compare two passages, and half the size to shuffle.
    @F.pandas_udf("array<int>")
    def tokens(texts: pd.Series) -> pd.Series:
        return pd.Series([shingle_tokens(t).astype(np.uint32).view(np.int32) for t in texts])

    involved = candidates.select("doc_id").union(candidates.select("other_id")).distinct()
    sequences = stored(spark, given.join(involved, "doc_id", "left_semi").select("doc_id", tokens("text").alias("all")), "passage_tokens")
    size = F.expr("last - first + 1")
    pairs = (
        candidates.join(sequences, "doc_id")
        .select(*candidates.columns, F.slice("all", F.col("first") + 1, size).alias("tokens"))
        .join(sequences.withColumnRenamed("doc_id", "other_id"), "other_id")
        .select("doc_id", "other_id", "first", "other_first", "tokens", F.slice("all", F.col("other_first") + 1, size).alias("other_tokens"))
    )
    return pairs.mapInPandas(partial(_verified, length=length, similarity=similarity), FOUND)


def _first_of(marks: DataFrame) -> DataFrame:
    """The first text and place (``o``) of each of ``marks`` that a later text ``in_doubt`` has too, and how many places have it."""
    latest = F.max(F.when(F.col("in_doubt"), F.col("doc_id"))).alias("latest")
    first = marks.groupBy("mark").agg(F.min(F.struct("doc_id", "at")).alias("o"), latest, F.count(F.lit(1)).alias("n"))
    return stored(marks.sparkSession, first.where("latest > o.doc_id").select("mark", "o", "n"), "first_marks")


def _other_candidates(given: DataFrame, windows: DataFrame, length: int, similarity: float) -> DataFrame:
    """Candidates where the first window under a key holds a passage only in part, and others hold it whole.

    ``windows`` are those with such a key; the ones ``in_doubt`` got no passage yet.
    Any two similar passages share a run of tokens.  Where more than two texts do, the first of them may again hold only a part.
    There all stretches of ``length`` tokens are compared, which equal copies share, and pairs of tokens so far apart that a text
    with a part of the passage lacks some of them.  Each of these marks is looked up in the first text that has it, so the
    work grows with the number of marks, however many texts share one.
    """
    spark, run = given.sparkSession, shared_run(length, similarity)
    columns = "mark long, doc_id long, at int, in_doubt boolean"
    by_document = windows.groupBy("doc_id").agg(F.collect_set(F.struct("center", "first", "last", "in_doubt")).alias("windows"))
    runs = stored(spark, given.join(by_document, "doc_id").mapInPandas(partial(_runs, run=run, reach=2 * length), columns), "passage_runs")
    first_runs = _first_of(runs)
    several = runs.join(first_runs.where("n > 2"), "mark", "left_semi").groupBy("doc_id").agg(F.collect_set(F.struct("at", "in_doubt")).alias("runs"))
    marks = given.join(several, "doc_id").mapInPandas(partial(_marks, length=length, size=_picked_size(run)), f"{columns}, equal boolean")
    marks = stored(spark, marks, "passage_marks")
    place = ["doc_id", "at", "o", "equal"]
    met = runs.where("in_doubt").join(first_runs, "mark").withColumn("equal", F.lit(False)).select(*place)
    met = met.union(marks.where("in_doubt").join(_first_of(marks), "mark").select(*place)).where("doc_id > o.doc_id")
    # Equal stretches are compared as they are, others with a passage's length on either side.
    reach = F.when(F.col("equal"), 0).otherwise(length)
    first = F.greatest(F.col("start") - reach, F.lit(0))
    return (
        met.groupBy("doc_id", F.col("o.doc_id").alias("other_id"), (F.col("at") - F.col("o.at")).alias("shift"), "equal")
        .agg(F.min("at").alias("start"), F.max("at").alias("end"))
        .select(
            "doc_id",
            "other_id",
            first.alias("first"),
            (first + F.col("end") - F.col("start") + length - 1 + 2 * reach).alias("last"),
            F.greatest(F.col("start") - F.col("shift") - reach, F.lit(0)).alias("other_first"),
        )
    )


def repeated_passages(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", min_words: int = 50, similarity: float = 0.8
) -> DataFrame:
    """Passages of ``min_words`` words or more that stand further up in the same document or in an earlier one too, or nearly so.

    Windows with the same smallest token are compared with the one in the
    document of the smallest id only, so a passage that very many documents share
    gives one row for each.  Windows of two documents that meet at the same
    distance are joined to one candidate.  Each of its matching stretches counts
    that is at least ``min_words`` long on both sides with a Jaccard
    similarity of five-word shingles of ``similarity`` or more.
    Where that one holds too little of a passage, the others are compared with the first document that shares a stretch
    of ``min_words`` with them, a run of words as long as any two similar passages share, or two shingles half a passage
    or more apart.  Near copies close to the limit can still be missed where earlier documents hold parts of the same passage.
    Identical passages always share their smallest tokens; passages at the
    similarity limit do so for each of three orders with that probability, and longer ones have several windows.

    Returns ``doc_id``, ``start_word`` (from 0) and ``n_words`` of the passage,
    ``first_doc_id`` and ``first_start_word`` of its earlier occurrence, and ``similarity``.
    Ids are integers; rows without an id or a text take no part, rows that share an
    id are one document.  A text that repeats itself over and over matches what stands at least ``min_words`` before.
    """
    spark, length = docs.sparkSession, min_words - SHINGLE_WORDS + 1
    given = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text")).where("doc_id is not null")
    windows = stored(spark, given.mapInPandas(partial(_windows, length=length, similarity=similarity), WINDOWS), "compact_windows")
    own = windows.where(F.col("kind") == OWN_REPEAT).select(
        "doc_id",
        F.col("first").alias("start_word"),
        (F.col("last") - F.col("first") + SHINGLE_WORDS).alias("n_words"),
        F.col("doc_id").alias("first_doc_id"),
        F.col("center").alias("first_start_word"),
        (F.col("key") / 1e9).alias("similarity"),
    )
    # Most windows are of one document only.  Keys are stored, so that Spark can split the tasks of a passage that very many documents share.
    windows = windows.where(F.col("kind") != OWN_REPEAT)
    several = windows.groupBy("key").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).where("low < high")
    windows = stored(spark, windows.join(stored(spark, several.select("key"), "shared_keys"), "key", "left_semi"), "shared_windows")
    earliest = windows.groupBy("key").agg(F.min(F.struct("doc_id", "center", "first", "last")).alias("o"), F.count(F.lit(1)).alias("n"))
    met = windows.join(stored(spark, earliest, "earliest_windows"), "key").where("doc_id > o.doc_id")
    before, after = F.least(F.expr("center - first"), F.expr("o.center - o.first")), F.least(F.expr("last - center"), F.expr("o.last - o.center"))
    between = (
        met.where(F.col("kind") != SAME_KEY)
        .groupBy("doc_id", F.col("o.doc_id").alias("other_id"), (F.col("center") - F.col("o.center")).alias("shift"))
        .agg(F.min(F.col("center") - before).alias("first"), F.max(F.col("center") + after).alias("last"))
        .where(F.col("last") - F.col("first") + 1 >= length)
    )
    candidates = stored(spark, between.withColumn("other_first", F.col("first") - F.col("shift")), "passage_candidates")
    found = stored(spark, _passages(given, candidates, length, similarity), "passages")
    inside = (F.col("w.doc_id") == F.col("f.doc_id")) & F.expr("w.center >= f.start_word and w.center < f.start_word + f.n_words")
    doubtful = met.where("n > 2").alias("w").join(found.union(own).alias("f"), inside, "left_anti")
    in_doubt = stored(spark, doubtful.select(*windows.columns), "windows_in_doubt")
    keys = stored(spark, in_doubt.select("key").distinct(), "keys_in_doubt")
    alike = windows.join(keys, "key").select(*windows.columns, F.lit(False).alias("in_doubt"))
    alike = stored(spark, alike.union(in_doubt.withColumn("in_doubt", F.lit(True))), "windows_alike")
    others = stored(spark, _other_candidates(given, alike, length, similarity), "other_candidates")
    more = _passages(given, others, length, similarity)
    longest = F.max(F.struct("n_words", "similarity", "first_start_word"))
    return (
        found.union(own)
        .union(more)
        .groupBy("doc_id", "start_word", "first_doc_id")
        .agg(longest.alias("m"))
        .select("doc_id", "start_word", "m.n_words", "first_doc_id", "m.first_start_word", "m.similarity")
    )
