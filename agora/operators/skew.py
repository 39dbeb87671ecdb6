"""Joins that stay balanced when one key holds a large share of the rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def salted_join(
    big: DataFrame,
    small: DataFrame,
    key: str,
    spread_by: Sequence[str],
    salts: int = 16,
    how: str = "inner",
    hot_share: float = 0.01,
) -> DataFrame:
    """Join ``big`` to ``small`` on ``key``, splitting the hot keys of ``big`` over ``salts`` tasks each.

    A key is hot if it holds at least ``hot_share`` of the rows, so there are at
    most 1 / ``hot_share`` of them, found by a count that runs now.  Their rows
    get a salt from a hash of ``spread_by`` (columns that
    vary within a key, such as an order id), and only their rows of ``small`` are
    repeated once per salt.  The salt is a hash of the row's own values, so a
    retried task salts every row the same way.  ``small`` must hold at most
    one row per key for the result to equal the plain join.
    """
    if how not in ("inner", "left"):
        raise ValueError("salted_join supports inner and left joins")
    counts = big.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    hot_keys = [r[key] for r in counts.where(F.col("n") >= counts.agg(F.sum("n")).scalar() * hot_share).where(F.col(key).isNotNull()).collect()]
    is_hot = F.col(key).isin(hot_keys) if hot_keys else F.lit(False)
    salt = F.when(is_hot, F.pmod(F.xxhash64(*[F.col(c) for c in spread_by]), F.lit(salts)).cast("int")).otherwise(F.lit(0))
    copies = F.when(is_hot, F.sequence(F.lit(0), F.lit(salts - 1))).otherwise(F.array(F.lit(0)))
    return big.withColumn("__salt", salt).join(small.withColumn("__salt", F.explode(copies)), [key, "__salt"], how).drop("__salt")
