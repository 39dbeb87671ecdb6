"""Score text quality by how much better a dictionary of good text compresses it than one of bad text."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Texts are compressed in blocks of this many bytes, so that the dictionary counts as much in a long text as in a short one.
BLOCK = 1000
LEVEL = 3
# About what a frame takes besides the text.
FRAME_BYTES = 20
DICTIONARY_BYTES = 32 * 1024
# The fit reads about this many labelled rows of each class at most, and this many characters of each.
SAMPLE_ROWS = 2000
SAMPLE_CHARS = 8000


@dataclass(frozen=True)
class QualityModel:
    """Two dictionaries and the weights that turn compressed sizes into log-odds."""

    good: bytes
    bad: bytes
    weights: tuple[float, ...] = (0.0, 0.0, 0.0)

    def features(self, texts: Iterable[str | None]) -> np.ndarray:
        """For each text: the bytes it grows by when compressed as bad rather than good text, and its mean compressed size.

        Both are shares of its own size.  The second tells texts that hardly say anything
        new, which either dictionary compresses well.  The last column is 1.
        """
        good, bad = (
            zstandard.ZstdCompressor(level=LEVEL, dict_data=zstandard.ZstdCompressionDict(d) if d else None)
            for d in (self.good, self.bad)
        )
        found = []
        for text in texts:
            data = (text or "").encode("utf-8", "replace")
            blocks = [data[i : i + BLOCK] for i in range(0, len(data), BLOCK)] or [b""]
            as_good, as_bad = (sum(len(c.compress(b)) for b in blocks) for c in (good, bad))
            whole = len(data) + FRAME_BYTES * len(blocks)
            found.append(((as_bad - as_good) / whole, (as_bad + as_good) / 2 / whole, 1.0))
        return np.array(found).reshape(-1, 3)

    def scores(self, texts: Iterable[str | None]) -> np.ndarray:
        return _probability(self.features(texts) @ np.array(self.weights))


def _probability(log_odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(log_odds, -500, 500)))


def _dictionary(texts: list[str]) -> bytes:
    """A trained dictionary; empty where there is too little text for one."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, [t.encode("utf-8", "replace") for t in texts if t]).as_bytes()
    except zstandard.ZstdError:
        return b""


def _logistic_weights(features: np.ndarray, y: np.ndarray, weight: np.ndarray) -> tuple[float, ...]:
    """Weighted logistic regression by Newton steps, with a slight pull towards 0."""
    at, pull = np.zeros(features.shape[1]), 1e-3 * np.eye(features.shape[1])
    for _ in range(60):
        p = _probability(features @ at)
        slope = features.T @ (weight * (y - p)) - pull @ at
        bend = (features * (weight * p * (1 - p))[:, None]).T @ features + pull
        step = np.linalg.solve(bend, slope)
        at = at + step * min(1.0, 20 / max(1e-9, np.abs(step).max()))
    return tuple(map(float, at))


def fit_quality_model(labelled: DataFrame, row_id: str, text: str, label: str, sample_rows: int = SAMPLE_ROWS) -> QualityModel:
    """A model fitted to rows labelled 1 (good) and 0 (bad).

    From each class about ``sample_rows`` rows are drawn by a hash of
    ``row_id`` (at most twice as many), the first 8,000 characters of each.  Half of them make the
    dictionaries, the other half set the scale of the score, weighted by the
    true size of the classes.  Rows without a label or text are left out.
    With one class only, every text gets nearly the same score.
    """
    rows = labelled.select(F.col(row_id).alias("id"), F.col(text).alias("text"), F.col(label).cast("int").alias("label"))
    rows = rows.where(F.col("text").isNotNull() & F.col("label").isin(0, 1))
    sizes = {r["label"]: r["count"] for r in rows.groupBy("label").count().collect()}
    drawn = {}
    for value, size in sizes.items():
        place = F.pmod(F.xxhash64(F.lit("sample"), "id"), F.lit(1_000_003)) / 1_000_003
        sample = rows.where((F.col("label") == value) & (place < sample_rows / size)).limit(2 * sample_rows)
        texts = sample.select("id", F.substring("text", 1, SAMPLE_CHARS).alias("text")).toPandas()
        drawn[value] = texts.sort_values(["id", "text"])["text"].tolist()
    good, bad = drawn.get(1, []), drawn.get(0, [])
    model = QualityModel(_dictionary(good[::2]), _dictionary(bad[::2]))
    rest = {1: good[1::2], 0: bad[1::2]}
    y = np.repeat([1.0, 0.0], [len(rest[1]), len(rest[0])])
    if not len(y):
        return model
    weight = np.repeat([sizes.get(v, 0) / max(1, len(rest[v])) for v in (1, 0)], [len(rest[1]), len(rest[0])])
    weights = _logistic_weights(model.features(rest[1] + rest[0]), y, weight / weight.sum() * len(y))
    return QualityModel(model.good, model.bad, weights)


def quality_score(text: Column, model: QualityModel) -> Column:
    """Probability, from 0 to 1, that a whole text is good; null counts as empty."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(model.scores(texts))

    return score(text)
