"""The k best rows of a group or values of an array, with ties in a fixed order."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Parts in which a group's rows are reduced first, so that no task takes all of a group.
PARTS = 64


def best_places(scores: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` highest ``scores``, highest first; of equal scores the first places."""
    places = np.arange(len(scores))
    if len(scores) > k:
        places = np.flatnonzero(scores >= np.partition(scores, len(scores) - k)[len(scores) - k])
    return places[np.lexsort((places, -scores[places]))][:k]


def best_rows(rows: DataFrame, group: list[str], order: list[Column], k: int, rank: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group in ``order``, numbered from 1.

    Rows of a large group are reduced in parts before they meet, so a task takes at most ``k`` rows of each part.
    """
    part = F.pmod(F.xxhash64(*rows.columns), F.lit(PARTS))
    reduced = rows.withColumn("part", part)
    for by in ([*group, "part"], group):
        reduced = reduced.withColumn(rank, F.row_number().over(Window.partitionBy(*by).orderBy(*order))).where(F.col(rank) <= k)
    return reduced.drop("part")
