"""Mix documents of several sources so that each source fills its share of a word budget."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from agora.llm.text import stored

# Documents per range of the hash order, the unit in which prefix sums are taken.
ROWS_PER_RANGE = 10_000


def source_targets(totals: DataFrame, budget_share: float = 1.5, max_epochs: int = 2) -> DataFrame:
    """Words to take from each source.

    ``totals`` has one row per source with ``source``, ``source_size`` and a
    positive ``weight``.  The budget, ``budget_share`` times all words, is
    shared by weight; no source gives more than ``max_epochs`` times its size,
    and what it cannot give is shared again among the others.

    Sources fill up in the order of size per weight.  So with the sources in
    that order, the level (words per unit of weight) at a source follows from
    the sizes before it and the weights from it on, and the first source that
    stays below its limit sets the level for all after it.
    """
    limit = F.col("source_size") * F.lit(float(max_epochs))
    before = Window.orderBy("fills_at", F.col("source").isNotNull(), "source").rowsBetween(Window.unboundedPreceding, -1)
    onward = before.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    level = (F.lit(budget_share) * F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))) / (
        F.sum("weight").over(onward)
    )
    levels = (
        totals.select("source", "source_size", "weight", limit.alias("limit"), (limit / F.col("weight")).alias("fills_at"))
        .withColumn("level", level)
        .withColumn("open", F.col("fills_at") > F.col("level"))
    )
    shared_level = F.min(F.when(F.col("open"), F.struct("fills_at", "level"))).over(everything)["level"]
    target = F.least(F.col("limit"), F.coalesce(shared_level * F.col("weight"), F.col("limit")))
    return levels.select("source", "source_size", target.alias("target"))


def cyclic_weights(totals: DataFrame, weights: tuple[float, ...] = (5.0, 2.0, 1.0)) -> DataFrame:
    """Give the sources, by code point and null last, the ``weights`` in turn."""
    place = F.row_number().over(Window.orderBy(F.col("source").isNull(), "source")) - 1
    listed = F.array(*[F.lit(float(w)) for w in weights])
    return totals.withColumn("weight", F.get(listed, place % len(weights)))


def mix_sources(
    docs: DataFrame,
    size: Column,
    doc_id: str = "doc_id",
    source: str = "source",
    weigh=cyclic_weights,
    budget_share: float = 1.5,
    max_epochs: int = 2,
    seed: int = 17,
) -> DataFrame:
    """How often each document is taken so that every source meets its target.

    Every document gets a random but repeatable hash key.  A source gives all
    its documents as often as its target allows; the rest is filled by the
    documents first in the order of their keys, found by prefix sums of their
    sizes and cut where the sum is nearest to the target.  Equal keys mean
    uniform ranges, so a source of any size is spread over many ranges, each
    summed on its own and shifted by the total of the ranges before it.

    Returns one row per document: ``doc_id``, ``source``, ``size``,
    ``source_size``, ``target``, ``copies`` and ``taken`` = copies times size.  ``weigh`` adds ``weight``
    to a table with one row per source.  Null sources are one source; null
    sizes count as 0; repeated rows are separate documents with equal keys;
    an empty table gives no rows.
    """
    spark = docs.sparkSession
    key = F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(doc_id)), 1)
    sized = stored(
        spark,
        docs.select(
            F.col(doc_id).alias("doc_id"),
            F.col(source).alias("source"),
            F.coalesce(size, F.lit(0)).cast("long").alias("size"),
            key.alias("key"),
        ),
        "mix_sizes",
    )
    ranges = sized.count() // ROWS_PER_RANGE + 1
    at = F.least(F.floor(F.col("key") / F.lit(2.0**63) * F.lit(ranges)), F.lit(ranges - 1))
    ranged = sized.withColumn("range", at)

    by_range = ranged.groupBy("source", "range").agg(F.sum("size").alias("range_size"))
    targets = source_targets(
        weigh(by_range.groupBy("source").agg(F.sum("range_size").alias("source_size"))), budget_share, max_epochs
    )
    earlier = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        by_range.withColumn("start", F.coalesce(F.sum("range_size").over(earlier), F.lit(0)))
        .alias("r")
        .join(targets.alias("t"), F.col("r.source").eqNullSafe(F.col("t.source")))
        .select("r.source", "r.range", "start", "source_size", "target")
    )

    within = Window.partitionBy("d.source", "d.range").orderBy("key", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(F.lit(0))
    placed = (
        ranged.alias("d")
        .join(starts.alias("s"), F.col("d.source").eqNullSafe(F.col("s.source")) & (F.col("d.range") == F.col("s.range")))
        .select(
            "doc_id",
            F.col("d.source").alias("source"),
            "size",
            "source_size",
            "target",
            whole.alias("whole"),
            (F.col("start") + F.coalesce(F.sum("size").over(within), F.lit(0))).alias("sum_before"),
        )
    )
    left_over = F.col("target") - F.col("whole") * F.col("source_size")
    in_cut = (F.col("sum_before") + F.col("size") / 2 <= left_over) & (left_over > 0)
    copies = (F.col("whole") + in_cut.cast("long")).alias("copies")
    return placed.select("doc_id", "source", "size", "source_size", "target", copies).withColumn(
        "taken", F.col("copies") * F.col("size")
    )
