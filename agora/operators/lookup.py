"""Map a column through a lookup table, falling back to the original value."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def lookup_with_fallback(
    df: DataFrame,
    lookup: DataFrame,
    key: str,
    value: str,
    out: str,
    lookup_key: str | None = None,
) -> DataFrame:
    """Add ``out`` = the lookup's ``value`` for ``df[key]``, else ``df[key]`` itself.

    Matching is exact equality, so case, accents and spaces count and a null
    key never matches.  A match whose value is null also falls back.  The
    lookup's key must be unique (see :mod:`agora.plans.quality`); otherwise
    rows would be repeated.

    The join is left to the planner: a lookup whose estimated size is under
    the broadcast threshold is broadcast, a larger one is shuffle-joined.
    """
    lookup_key = lookup_key or key
    lk = f"__lookup_key_{out}"
    lv = f"__lookup_value_{out}"
    small = lookup.select(F.col(lookup_key).alias(lk), F.col(value).alias(lv))
    joined = df.join(small, df[key] == small[lk], "left")
    return joined.withColumn(out, F.coalesce(F.col(lv), df[key])).drop(lk, lv)
