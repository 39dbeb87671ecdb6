"""Find hard negatives: for an anchor and one of its positives, rows of other labels that score just below that positive.

The scores of an anchor's positives are upper limits that cut all scores into
disjoint slots.  Each row of another label falls into one slot, where only the best few are kept, wherever they are found.
The window of a positive reaches from its own slot down over those below it, so the
answers of all overlapping windows are read from the same few rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from agora.llm.best import best_places, best_rows
from agora.llm.text import stored

SCALE = 256
ANCHORS_PER_BLOCK = 512
ROWS_PER_BLOCK = 4_096

FOUND = "anchor_id long, slot int, id long, score long"


def whole_vectors(rows: DataFrame, is_anchor: Column, id: str, vector: str, label: str) -> DataFrame:
    """``id``, ``label`` (hashed), ``v`` (each component times 256, rounded down) and ``is_anchor`` of the rows that take part, one per id."""
    x = F.col(vector).cast("array<double>")
    sound = F.col(id).isNotNull() & F.col(label).isNotNull() & F.forall(x, lambda c: c.isNotNull() & (F.abs(c) < float("inf")))
    whole = F.struct(F.xxhash64(label).alias("label"), F.transform(x, lambda c: F.floor(c * SCALE).cast("long")).alias("v"), is_anchor.alias("is_anchor"))
    return rows.where(sound).groupBy(F.col(id).cast("long").alias("id")).agg(F.min(whole).alias("r")).select("id", "r.*")


def _blocks(rows: DataFrame, n_blocks: int, width: int, prefix: str, *more: str) -> DataFrame:
    """``rows`` in ``n_blocks`` blocks, one row each: arrays of ids (ascending), labels and other columns, and all vectors in one array."""
    filled = F.concat("v", F.array_repeat(F.lit(0).cast("long"), F.lit(width) - F.size("v"))).alias("v")
    columns = ("id", "label", "v", *more)
    packed = (
        rows.select("id", "label", filled, *more)
        .groupBy(F.pmod(F.xxhash64("id"), F.lit(n_blocks)).alias("block"))
        .agg(F.sort_array(F.collect_list(F.struct(*columns))).alias("r"))
    )
    arrays = [(F.flatten(f"r.{c}") if c == "v" else F.col(f"r.{c}")).alias(f"{prefix}{c}") for c in columns]
    return packed.select("block", *arrays)


def _compared(anchors: DataFrame, blocks: DataFrame, n_blocks: int) -> DataFrame:
    """Every block of anchors beside every block of rows.

    Spark takes the repeated anchors for as small as the anchors themselves; the hint keeps it from sending them all through the driver.
    """
    repeated = anchors.drop("block").withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1))))
    return repeated.join(blocks.hint("merge"), "block")


def _scores(anchors: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Exact inner products of two matrices of whole numbers."""
    largest = int(np.abs(anchors).max(initial=0)) * int(np.abs(rows).max(initial=0)) * anchors.shape[1]
    if largest < 2**53:
        return (anchors.astype(np.float64) @ rows.astype(np.float64).T).astype(np.int64)
    return anchors @ rows.T


def _pairs(batches: Iterator[pd.DataFrame]) -> Iterator[Iterator[tuple]]:
    """Per block of anchors and block of rows, for each anchor: its id, its limits if it has any, which rows have its label, and the rows' ids and scores."""
    for batch in batches:
        for r in batch.itertuples(index=False):
            anchors, rows = (np.asarray(v).reshape(len(ids), -1) for v, ids in ((r.a_v, r.a_id), (r.v, r.id)))
            scores, limits = _scores(anchors, rows), getattr(r, "a_limits", [None] * len(anchors))
            each = zip(r.a_id, r.a_label, limits, scores, strict=True)
            yield ((anchor, limit, r.label == label, r.id, found) for anchor, label, limit, found in each)


def _found(parts: list[tuple]) -> pd.DataFrame:
    anchors, slots, ids, scores = zip(*parts, strict=True) if parts else ([], [], [], [])
    sizes = [len(x) for x in ids]
    whole = [np.concatenate([np.zeros(0, np.int64), *x]) for x in (ids, scores)]
    return pd.DataFrame({"anchor_id": np.repeat(np.array(anchors, np.int64), sizes), "slot": np.repeat(np.array(slots, np.int32), sizes), "id": whole[0], "score": whole[1]})


def _best_positives(batches: Iterator[pd.DataFrame], k: int) -> Iterator[pd.DataFrame]:
    for pairs in _pairs(batches):
        parts = []
        for anchor, _, same, ids, scores in pairs:
            others = np.flatnonzero(same & (ids != anchor))
            best = others[best_places(scores[others], k)]
            parts.append((anchor, 0, ids[best], scores[best]))
        yield _found(parts)


def _best_in_slots(batches: Iterator[pd.DataFrame], k: int, min_percent: int) -> Iterator[pd.DataFrame]:
    for pairs in _pairs(batches):
        parts = []
        for anchor, limits, same, ids, scores in pairs:
            for slot, (limit, below) in enumerate(zip(limits, [*limits[1:], None], strict=True)):
                floor = 100 * scores >= min_percent * limits[-1] if below is None else scores > below
                inside = np.flatnonzero(~same & (scores <= limit) & floor)
                best = inside[best_places(scores[inside], k)]
                parts.append((anchor, slot, ids[best], scores[best]))
        yield _found(parts)


def hard_negatives(
    rows: DataFrame,
    is_anchor: Column,
    id: str = "vec_id",
    vector: str = "embedding",
    label: str = "label",
    positives: int = 5,
    negatives: int = 5,
    min_percent: int = 80,
) -> DataFrame:
    """For each anchor and each of its best positives, the best negatives that score at most as high and at least ``min_percent`` of it.

    A score is the inner product of two vectors, each component times 256 and rounded down.  Positives are other rows of the anchor's label,
    negatives rows of another one.  Every anchor is compared with every row, block by block, so the
    work grows with the number of anchors times that of rows.  Equal scores go by ascending id.

    Returns ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``, ``positive_score`` and ``negative_score``.
    Ids are integers.  Rows without an id, a label or a vector, or with a null or non-finite component, take no part; of rows that share an id
    one counts.  Shorter vectors are filled up with zeros.  Inner products must fit 64-bit integers.
    """
    spark = rows.sparkSession
    sound = stored(spark, whole_vectors(rows, is_anchor, id, vector, label), "whole_vectors")
    n_rows, n_anchors, width = sound.agg(F.count(F.lit(1)), F.count_if("is_anchor"), F.coalesce(F.max(F.size("v")), F.lit(0))).first()
    n_blocks, n_anchor_blocks = n_rows // ROWS_PER_BLOCK + 1, n_anchors // ANCHORS_PER_BLOCK + 1
    blocks = stored(spark, _blocks(sound, n_blocks, width, ""), "vector_blocks")
    anchors = sound.where("is_anchor")
    order = [F.desc("score"), F.asc("id")]

    found = _compared(_blocks(anchors, n_anchor_blocks, width, "a_"), blocks, n_blocks).mapInPandas(lambda b: _best_positives(b, positives), FOUND)
    best = stored(spark, best_rows(found, ["anchor_id"], order, positives).select("anchor_id", "id", "score"), "positives")
    limits = best.groupBy("anchor_id").agg(F.sort_array(F.collect_set("score"), asc=False).alias("limits"))
    limited = _blocks(anchors.join(limits.withColumnRenamed("anchor_id", "id"), "id"), n_anchor_blocks, width, "a_", "limits")
    in_slots = _compared(limited, blocks, n_blocks).mapInPandas(lambda b: _best_in_slots(b, negatives, min_percent), FOUND)
    kept = best_rows(in_slots, ["anchor_id", "slot"], order, negatives)

    falling = F.sort_array(F.collect_list(F.struct("slot", F.col("rank"), "id", "score"))).alias("kept")
    slot = F.array_position("limits", F.col("score")) - 1
    in_window = F.filter("kept", lambda n: (n["slot"] >= slot) & (100 * n["score"] >= min_percent * F.col("score")))
    windows = best.join(limits, "anchor_id").join(kept.groupBy("anchor_id").agg(falling), "anchor_id")
    return windows.select("anchor_id", F.col("id").alias("positive_id"), "score", F.posexplode(F.slice(in_window, 1, negatives)).alias("at", "n")).select(
        "anchor_id",
        "positive_id",
        (F.col("at") + 1).alias("rank"),
        F.col("n.id").alias("negative_id"),
        F.col("score").alias("positive_score"),
        F.col("n.score").alias("negative_score"),
    )
