"""Deal documents into shards that each hold every source in its share of the whole.

Each source is shuffled by a seeded hash and its documents numbered in that order.  A document's
fractional rank, its number by the size of its source, says how far through its source it comes.
In the order of fractional ranks all sources run out together, so any stretch of that order has the mixture of the whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from agora.llm.text import other_columns, stored


def numbered(rows: DataFrame, order: list[str], out: str) -> DataFrame:
    """``rows`` with their place in ``order``, from 0, in column ``out``; equal rows come in any order.

    Rows are dealt to tasks by ranges of the order and written as they lie.  A row's place is that
    within its range plus the rows of all ranges before, of which only the sizes meet in one place.
    """
    spark = rows.sparkSession
    # The last column spreads equal rows over ranges, however many there are.
    spread = rows.withColumn("nth", F.monotonically_increasing_id())
    ranges = spread.repartitionByRange(*order, "nth").sortWithinPartitions(*order, "nth").drop("nth")
    in_range = F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1)
    laid = stored(spark, ranges.select("*", F.spark_partition_id().alias("range"), in_range.alias("at")), "numbered_rows")
    before = F.coalesce(F.sum("n").over(Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    starts = laid.groupBy("range").agg(F.count(F.lit(1)).alias("n")).select("range", before.alias("start"))
    return laid.join(starts, "range").select(*rows.columns, (F.col("start") + F.col("at")).alias(out))


def interleaved_shards(
    docs: DataFrame, n_shards: int, doc_id: str = "doc_id", text: str = "text", source: str = "source", seed: int = 29
) -> DataFrame:
    """Every document with the shard it belongs to and its slot there.

    Documents are ordered by fractional rank (ties by source, then hash) and cut into ``n_shards`` stretches whose counts are at most one apart.

    Only hashes, sources and places are sorted; each text is moved once, to meet its place.
    Returns one row per row of ``docs``: ``doc_id``, ``text``, ``source``, ``shard`` and ``slot`` (both from 0, without gaps) and, in
    the struct ``others``, the remaining columns.  Null sources are one source.  Rows that agree in all columns take a place each.
    With fewer documents than shards some shards are empty.  Columns of type map or variant cannot be hashed and must be left out.
    """
    spark = docs.sparkSession
    named = docs.select(
        F.col(doc_id).alias("doc_id"), F.col(text).alias("text"), F.col(source).alias("source"), other_columns(docs, doc_id, text, source).alias("others")
    )
    # Two hashes tell rows apart at any number of them; the first one also shuffles.
    marks = [F.xxhash64(F.lit(seed + i), "doc_id", "text", "source", "others").alias(k) for i, k in enumerate(("h", "g"))]
    by_source = numbered(named.select("source", *marks), ["source", "h", "g"], "place")
    by_source = stored(spark, by_source, "shard_ranks")
    # Stored, so that Spark can split the tasks of a source with very many documents.
    sizes = stored(spark, by_source.groupBy("source").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("size")), "shard_sources")
    through = (F.col("place") - F.col("first") + 0.5) / F.col("size")
    ranked = by_source.alias("r").join(sizes.alias("s"), F.col("r.source").eqNullSafe(F.col("s.source"))).select(through.alias("through"), "r.source", "h", "g")
    mixed = numbered(ranked, ["through", "source", "h", "g"], "place")

    n_docs = by_source.count()
    shard = F.expr(f"place * {n_shards} div {n_docs}") if n_docs else F.lit(0)
    first_place = F.expr(f"(shard * {n_docs} + {n_shards - 1}) div {n_shards}")
    places = mixed.select("h", "g", "place", shard.cast("int").alias("shard")).withColumn("slot", F.col("place") - first_place)
    # Of rows alike in all columns one is moved, and it takes all their places.
    whole = named.select(*marks, F.struct("doc_id", "text", "source", "others").alias("d")).groupBy("h", "g").agg(F.first("d").alias("d"))
    return places.join(whole, ["h", "g"]).select("d.doc_id", "d.text", "d.source", "shard", "slot", "d.others")


def write_shards(shards: DataFrame, path: str) -> None:
    """Write :func:`interleaved_shards` to the new folder ``path``, each shard in a folder of its own whose files, by name, hold it in slot order."""
    laid = shards.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot")
    laid.write.partitionBy("shard").parquet(path)
