"""Share of total."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from agora.functions.measures import ratio_half_up


def share_of_total(
    df: DataFrame,
    value: str,
    out: str = "pct",
    scale: int = 2,
    precision: int = 5,
) -> DataFrame:
    """Add ``out`` = ``value`` × 100 / the column total, rounded half away from zero.

    ``value`` must hold whole numbers (counts).  The total is a scalar
    subquery: Spark computes it once with a partial and a final aggregate and
    inlines the result, so no single-partition window or join is needed and
    the operator works on inputs of any size.  Rounded shares need not sum to
    100; a zero total gives null.
    """
    total = df.agg(F.sum(F.col(value)).alias("__total")).scalar()
    with_total = df.withColumn("__total", total)
    return with_total.withColumn(
        out, ratio_half_up(F.col(value) * F.lit(100), F.col("__total"), scale, precision)
    ).drop("__total")


def decimal_share(value: Column, total: Column, scale: int, precision: int) -> Column:
    """value × 100 / total for exact decimals, rounded half away from zero.

    Both sides are scaled to whole hundredths first so the division is exact.
    """
    num = (value * F.lit(100)).cast("decimal(38,0)") * F.lit(100)
    den = (total * F.lit(100)).cast("decimal(38,0)")
    return ratio_half_up(num, den, scale, precision)
