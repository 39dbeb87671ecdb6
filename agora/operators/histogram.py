"""Equal-width histograms computed exactly on whole-number values."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def int_div(a: Column, b: Column) -> Column:
    """Floor of ``a / b`` for non-negative whole decimals, without rounding error."""
    return ((a - F.pmod(a, b)) / b).cast("decimal(38,0)")


def histogram(
    df: DataFrame,
    value: str,
    bins: int = 20,
    unit: float = 1.0,
    weight: str | None = None,
    spark: SparkSession | None = None,
) -> DataFrame:
    """Count ``value`` into ``bins`` equal-width bins from its minimum to its maximum.

    ``value`` must hold whole numbers (cents, microseconds, ...); edges are
    reported divided by ``unit``.  Bin ``i`` (from 0) covers
    ``[lo + i·w, lo + (i+1)·w)`` and the last bin also holds the maximum.
    When all values are equal the range is widened by half a unit each way.
    Nulls are skipped, empty bins are kept with count 0, and no values give
    no rows.  With ``weight``, each row stands for that many values (rows
    already counted per key upstream), so repeated values need not be
    expanded.

    The bin of a value is found with integer arithmetic on doubled values
    (so the half-unit widening stays whole), which makes the edges exact.
    Minimum and maximum are scalar subqueries; counting is a partial and a
    final aggregate on the bin number, so no value list ever meets in one
    task.
    """
    if bins < 1:
        raise ValueError("bins must be positive")
    spark = spark or df.sparkSession
    w = F.col(weight).cast("bigint") if weight else F.lit(1).cast("bigint")
    vals = df.select(F.col(value).cast("decimal(38,0)").alias("v"), w.alias("w")).where(
        F.col("v").isNotNull() & (F.col("w") > 0)
    )
    stats = vals.agg(F.min("v").alias("lo"), F.max("v").alias("hi"))
    equal = F.col("lo") == F.col("hi")
    whole_unit = F.lit(round(unit)).cast("decimal(20,0)")
    # One scalar subquery with the doubled range; it is referenced once per
    # branch through a column so Spark evaluates it once instead of inlining
    # it into every expression.
    doubled = stats.select(
        F.struct(
            F.when(equal, F.col("lo") * 2 - whole_unit).otherwise(F.col("lo") * 2).alias("lo2"),
            F.when(equal, F.col("hi") * 2 + whole_unit).otherwise(F.col("hi") * 2).alias("hi2"),
        )
    ).scalar()
    lo2, hi2 = F.col("__range.lo2"), F.col("__range.hi2")

    offset = (F.col("v") * 2 - lo2) * F.lit(bins)
    bin_of = F.least(int_div(offset, hi2 - lo2), F.lit(bins - 1)).cast("int")
    counts = (
        vals.withColumn("__range", doubled)
        .select(bin_of.alias("bin"), "w")
        .groupBy("bin")
        .agg(F.sum("w").alias("cnt"))
    )

    lo_d = lo2.cast("double") / F.lit(2.0 * unit)
    hi_d = hi2.cast("double") / F.lit(2.0 * unit)
    step = (hi_d - lo_d) / F.lit(float(bins))
    all_bins = spark.range(bins).select(F.col("id").cast("int").alias("bin"), doubled.alias("__range"))
    return (
        all_bins.where(F.col("__range.lo2").isNotNull())
        .join(counts, "bin", "left")
        .select(
            F.col("bin"),
            (F.col("bin").cast("double") * step + lo_d).alias("lower"),
            F.when(F.col("bin") == bins - 1, hi_d)
            .otherwise((F.col("bin") + 1).cast("double") * step + lo_d)
            .alias("upper"),
            F.coalesce(F.col("cnt"), F.lit(0)).cast("bigint").alias("cnt"),
        )
        .orderBy("bin")
    )
