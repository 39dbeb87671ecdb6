"""Targets equal a plain water filling, and every source comes near its target."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from agora.llm.mixing import mix_sources, source_targets
from agora.llm.text import word_count
from tests.llm.rows import documents, prose


def plain_targets(sizes, weights, share, epochs):
    target, open_ = dict.fromkeys(sizes, 0.0), {s for s in sizes if sizes[s]}
    left = share * sum(sizes.values())
    while open_ and left > 1e-9:
        level = left / sum(weights[s] for s in open_)
        full = {s for s in open_ if weights[s] * level >= epochs * sizes[s]}
        if not full:
            return target | {s: weights[s] * level for s in open_}
        for s in full:
            target[s] = float(epochs * sizes[s])
            left -= target[s]
        open_ -= full
    return target


@pytest.mark.parametrize("sizes", [[100, 900, 50, 10], [5, 5, 5], [0, 70, 0], [1000], [3, 1000, 1, 1000, 2, 40]])
def test_targets(spark, sizes):
    named = {f"s{i}": n for i, n in enumerate(sizes)}
    weights = {s: [5.0, 2.0, 1.0][i % 3] for i, s in enumerate(named)}
    totals = spark.createDataFrame([(s, n, weights[s]) for s, n in named.items()], "source string, source_size long, weight double")
    got = {r.source: r.target for r in source_targets(totals).collect()}
    assert got == pytest.approx(plain_targets(named, weights, 1.5, 2))


def test_mix_meets_targets_and_repeats_itself(spark):
    texts = [prose(i, 20 + i % 50) for i in range(600)] + [None, ""]
    docs = documents(spark, texts).withColumn("source", F.when(F.col("doc_id") % 7 > 0, F.when(F.col("doc_id") % 7 > 3, "a").otherwise("b")))
    first, second = (sorted(mix_sources(docs, word_count(F.col("text"))).collect(), key=lambda r: r.doc_id) for _ in range(2))
    assert first == second and len(first) == 602
    for source in (None, "a", "b"):
        rows = [r for r in first if r.source == source]
        assert sum(r.size for r in rows) == rows[0].source_size
        assert abs(sum(r.taken for r in rows) - rows[0].target) <= max(r.size for r in rows) / 2
        assert all(r.taken <= 2 * r.size for r in rows)
    assert mix_sources(docs.limit(0), word_count(F.col("text"))).count() == 0
