"""Exact quantiles without gathering a column's values in one place."""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Buckets per refinement round.
BUCKETS = 1024
# The sketch that brackets a rank is off by at most one part in so many.
ACCURACY = 10_000


class Spread(NamedTuple):
    """Smallest value, quantile and largest value of a column; all None without values."""

    low: float | None
    quantile: float | None
    high: float | None


def value_at_rank(vals: DataFrame, rank: int, lo: float, hi: float, size: Column | None = None) -> tuple[float, int]:
    """The value of the 0-based ``rank`` among ``vals``, and how many values are no greater.

    Rows count once each, unless the aggregate ``size`` tells how many values they stand for.

    Each round counts the values of the search range [lo, hi] per equal-width
    bucket (a partial and a final aggregate into at most BUCKETS rows) and
    goes on with the one that holds the rank.  The smallest and the largest value never
    share a bucket, so the range shrinks until a single value is left.
    """
    v = F.col("v")
    below = 0
    while True:
        width = (hi - lo) / BUCKETS
        bucket = F.least(F.floor((v - F.lit(lo)) / F.lit(width)).cast("int"), F.lit(BUCKETS - 1)) if width else F.lit(0)
        stats = (
            vals.where(v.between(F.lit(lo), F.lit(hi)))
            .groupBy(bucket.alias("b"))
            .agg((F.count(F.lit(1)) if size is None else size).alias("c"), F.min("v").alias("lo"), F.max("v").alias("hi"))
            .orderBy("b")
            .collect()
        )
        for row in stats:
            if below + row["c"] > rank:
                break
            below += row["c"]
        lo, hi = row["lo"], row["hi"]
        if lo == hi:
            return lo, below + row["c"]


def exact_quantile(
    df: DataFrame,
    column: str,
    p: float = 0.5,
    bounds: tuple[int, float, float] | None = None,
) -> float | None:
    """The ``p`` quantile of ``column`` with linear interpolation, computed exactly.

    Matches ``percentile`` (position ``(n - 1)·p`` between the two nearest
    ranks) but never holds more than a bounded list of buckets or values in
    one task or on the driver, so it suits columns with any number of
    distinct values and a value repeated on a large share of rows.
    ``bounds`` = (count, min, max) of the non-null values, when already
    known.  Returns None for a column without values.
    """
    vals = df.select(F.col(column).cast("double").alias("v")).where(F.col("v").isNotNull())
    if bounds is None:
        row = vals.agg(F.count(F.lit(1)).alias("n"), F.min("v").alias("lo"), F.max("v").alias("hi")).first()
        bounds = (row["n"], row["lo"], row["hi"])
    n, lo, hi = bounds
    if not n:
        return None
    position = (n - 1) * p
    below, above = math.floor(position), math.ceil(position)
    low_value, reached = value_at_rank(vals, below, lo, hi)
    if above < reached:
        return low_value
    high_value = vals.where(F.col("v") > F.lit(low_value)).agg(F.min("v")).first()[0]
    return (above - position) * low_value + (position - below) * high_value


def exact_quantiles(df: DataFrame, columns: Sequence[str], p: float = 0.5) -> dict[str, Spread]:
    """:func:`exact_quantile` of several columns at once, in two passes over ``df``.

    The first pass brackets each column's rank with a mergeable sketch.  The second counts the values below each
    bracket, and how often each value in it occurs: a few rows in
    ten thousand, and repeated values are one row each.  The search for the ranks then reads these counts alone.
    """
    around = [max(0.0, p - 2 / ACCURACY), min(1.0, p + 2 / ACCURACY)]
    measures = []
    for i, c in enumerate(columns):
        v = F.col(f"`{c}`").cast("double")
        bracket = F.percentile_approx(v, around, ACCURACY)
        measures.append(F.struct(F.count(v).alias("n"), F.min(v).alias("low"), F.max(v).alias("high"), bracket.alias("bracket")).alias(f"m{i}"))
    if not measures:
        return {}
    found = df.agg(*measures).first()
    filled = {i: found[i] for i in range(len(columns)) if found[i]["n"]}
    results = {c: Spread(None, None, None) for c in columns}
    if not filled:
        return results

    kept = []
    for i, m in filled.items():
        v, (start, end) = F.col(f"`{columns[i]}`").cast("double"), m["bracket"]
        kept.append(F.when(v <= F.lit(end), F.struct(F.lit(i).alias("i"), F.when(v >= F.lit(start), v).alias("v"))))
    counts = df.select(F.inline(F.array_compact(F.array(*kept)))).groupBy("i", "v").agg(F.count(F.lit(1)).alias("n")).persist()
    try:
        rest = {r["i"]: r for r in counts.groupBy("i").agg(F.sum("n").alias("n"), F.sum(F.when(F.col("v").isNull(), F.col("n"))).alias("below")).collect()}
        for i, m in filled.items():
            position = (m["n"] - 1) * p
            below, above = math.floor(position), math.ceil(position)
            skipped = rest[i]["below"] or 0
            if skipped > below or rest[i]["n"] <= above:
                # The bracket misses the rank: search the whole column.
                quantile = exact_quantile(df.select(F.col(f"`{columns[i]}`").alias("v")), "v", p, (m["n"], m["low"], m["high"]))
            elif m["bracket"][0] == m["bracket"][1]:
                quantile = m["bracket"][0]
            else:
                near = counts.where((F.col("i") == i) & F.col("v").isNotNull())
                low_value, reached = value_at_rank(near, below - skipped, *m["bracket"], F.sum("n"))
                quantile = low_value
                if above - skipped >= reached:
                    high_value = near.where(F.col("v") > F.lit(low_value)).agg(F.min("v")).first()[0]
                    quantile = (above - position) * low_value + (position - below) * high_value
            results[columns[i]] = Spread(m["low"], quantile, m["high"])
    finally:
        counts.unpersist()
    return results
