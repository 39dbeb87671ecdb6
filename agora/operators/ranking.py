"""Top-k, top dense ranks with a remainder row, and folding to the top n labels."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

OTHER = "Other"


def top_k(df: DataFrame, n: int, *order: Column) -> DataFrame:
    """The first ``n`` rows in ``order``.

    Planned as ``TakeOrderedAndProject``: every partition keeps its own best
    ``n`` rows and only those meet in the final merge, so the cost does not
    depend on how many rows tie or how large the input is.
    """
    return df.orderBy(*order).limit(n)


def top_ranks_with_other(
    df: DataFrame,
    label: str,
    value: str,
    n: int,
    other: str = OTHER,
) -> DataFrame:
    """Rows whose ``value`` has a dense rank ≤ ``n`` (descending), plus one remainder row.

    Ties share a rank, so more than ``n`` rows can be kept.  A null value
    ranks first and a null label competes like any other.  The remainder row
    ``other`` holds the sum of the rest and is always present (0 when nothing
    is left); a real label equal to ``other`` stays a separate row.

    Rather than a global window (one partition), the n largest distinct values
    are found with a distributed top-k; that list has at most ``n`` rows, so
    broadcasting it is safe at any input size.
    """
    vtype = df.schema[value].dataType
    top_values = (
        df.select(F.col(value).alias("__top_value"))
        .distinct()
        .orderBy(F.desc_nulls_first("__top_value"))
        .limit(n)
        .withColumn("__is_top", F.lit(True))
    )
    tagged = df.join(F.broadcast(top_values), df[value].eqNullSafe(top_values["__top_value"]), "left")
    kept = tagged.where(F.col("__is_top")).select(
        F.col(label), F.col(value), F.lit(False).alias("__is_other")
    )
    rest = tagged.where(F.col("__is_top").isNull()).agg(
        F.lit(other).alias(label),
        F.coalesce(F.sum(value), F.lit(0)).cast(vtype).alias(value),
        F.lit(True).alias("__is_other"),
    )
    return (
        kept.unionByName(rest)
        .orderBy(F.desc_nulls_first(value), F.col("__is_other"), F.asc_nulls_last(label))
        .drop("__is_other")
    )


def top_labels(df: DataFrame, label: str, value: str, n: int) -> DataFrame:
    """At most ``n`` non-null labels with the highest total ``value``, with their rank.

    Ties go to the smaller label; a null total ranks last.  Returns columns
    ``label`` and ``rank`` (1 = largest); at most ``n`` rows.
    """
    totals = (
        df.where(F.col(label).isNotNull())
        .groupBy(label)
        .agg(F.sum(value).alias("__total"))
        .orderBy(F.desc_nulls_last("__total"), F.asc(label))
        .limit(n)
    )
    # A window over at most n rows.
    w = Window.orderBy(F.desc_nulls_last("__total"), F.asc(label))
    return totals.select(F.col(label), F.row_number().over(w).alias("rank"))


def fold_to_top_n(
    df: DataFrame,
    by: Sequence[str],
    label: str,
    value: str,
    n: int,
    other: str = OTHER,
    top: DataFrame | None = None,
) -> DataFrame:
    """Keep the ``n`` labels with the highest overall total; rename the rest ``other``.

    A null label never makes the top and always folds.  Rows are summed
    again per ``by`` and new label; an all-null sum becomes 0.  Totals are
    preserved.  ``top`` may pass the result of :func:`top_labels` when the
    caller needs it too.  The top list has at most ``n`` rows, so it is
    broadcast.
    """
    vtype = df.schema[value].dataType
    top = (top if top is not None else top_labels(df, label, value, n)).select(F.col(label).alias("__top_label"))
    folded = df.join(F.broadcast(top), df[label] == top["__top_label"], "left").withColumn(
        "__folded", F.when(F.col("__top_label").isNotNull(), F.col(label)).otherwise(F.lit(other))
    )
    return (
        folded.groupBy(*by, "__folded")
        .agg(F.coalesce(F.sum(value), F.lit(0)).cast(vtype).alias(value))
        .withColumnRenamed("__folded", label)
        .select(*by, label, value)
    )


def row_number_within(df: DataFrame, group: str, value: str, workdir: str, out: str = "row_number") -> DataFrame:
    """Numbers the rows of each ``group`` 1, 2, ... by descending ``value``; ties in any order.

    A window partitioned by ``group`` alone sorts a whole group in one task,
    however large it is.  Here the rows are range-partitioned on
    (group, value descending) instead, so a large group spreads over
    consecutive partitions in rank order.  Each row is numbered within its
    partition and group, and the row counts of the same group's earlier
    partitions are added.  The window and the offset table are bounded by a
    partition's rows and by (partitions x groups) rows respectively.

    The range layout is written once to ``workdir`` (a fresh folder under the
    shared work folder) and read back, so partition numbers are stored facts:
    a stage rerun after a lost executor cannot place a row differently from
    the counts it is offset by.
    """
    descending = F.col(value).desc_nulls_last()
    (
        df.repartitionByRange(F.col(group).asc_nulls_last(), descending)
        .withColumn("__part", F.spark_partition_id())
        .write.mode("errorifexists")
        .parquet(workdir)
    )
    spread = df.sparkSession.read.parquet(workdir)
    local = spread.withColumn("__local", F.row_number().over(Window.partitionBy("__part", group).orderBy(descending)))
    earlier = Window.partitionBy("__g").orderBy("__p").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        spread.groupBy(F.col("__part").alias("__p"), F.col(group).alias("__g"))
        .agg(F.count(F.lit(1)).alias("__n"))
        .select("__p", "__g", F.coalesce(F.sum("__n").over(earlier), F.lit(0)).alias("__offset"))
    )
    numbered = local.join(offsets, (local["__part"] == offsets["__p"]) & local[group].eqNullSafe(offsets["__g"]))
    return numbered.select(*[local[c] for c in df.columns], (F.col("__local") + F.col("__offset")).alias(out))
