"""Hard negatives equal a plain search over all pairs."""

from __future__ import annotations

import math
import random

from pyspark.sql import functions as F

from agora.llm import hard_negatives as mining
from agora.llm.hard_negatives import hard_negatives

ROWS = "vec_id long, embedding array<float>, label int, score int"


def plain_negatives(rows, anchors):
    whole = {
        i: (label, [math.floor(256 * x) for x in v])
        for i, v, label in rows
        if i is not None and label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)
    }
    found = set()
    for a in anchors & set(whole):
        scores = {i: sum(x * y for x, y in zip(v, whole[a][1], strict=False)) for i, (_, v) in whole.items()}
        order = sorted(whole, key=lambda i: (-scores[i], i))
        for p in [i for i in order if whole[i][0] == whole[a][0] and i != a][:5]:
            window = [i for i in order if whole[i][0] != whole[a][0] and 80 * scores[p] <= 100 * scores[i] <= 100 * scores[p]]
            found |= {(a, p, rank, i, scores[p], scores[i]) for rank, i in enumerate(window[:5], 1)}
    return found


def vectors():
    rng = random.Random(4)
    centres = [[rng.uniform(-1, 1) for _ in range(8)] for _ in range(4)]
    rows = []
    for i in range(400):
        near = rng.choice(centres)
        # Coarse steps and copies, so that many scores are equal.
        v = near if i % 3 == 0 else [round(x + rng.uniform(-0.3, 0.3), 1) for x in near]
        rows.append((i, v, rng.choice([1, 1, 2, 3])))
    odd = [None, [], [None] * 8, [float("nan")] * 8, [float("inf")] + [0.0] * 7, [0.0] * 8, [1.0, 1.0]]
    rows += [(400 + i, v, 1) for i, v in enumerate(odd)]
    return rows + [(500, centres[0], None), (None, centres[0], 1), (501, centres[1], 9)]


def test_negatives_equal_a_plain_search(spark, monkeypatch):
    monkeypatch.setattr(mining, "ROWS_PER_BLOCK", 100)
    monkeypatch.setattr(mining, "ANCHORS_PER_BLOCK", 7)
    rows = vectors()
    df = spark.createDataFrame([(*r, 0) for r in [*rows, rows[3]]], ROWS)
    got = [tuple(r) for r in hard_negatives(df, F.col("vec_id") % 10 == 0).collect()]
    want = plain_negatives(rows, set(range(0, 600, 10)))
    assert len(want) > 500 and len(got) == len(want) and set(got) == want


def test_large_components_stay_exact(spark):
    rows = [(0, [3e5, 1.0], 1), (1, [3e5, 2.0], 1), (2, [3e5, 1.5], 2)]
    df = spark.createDataFrame([(*r, 0) for r in rows], "vec_id long, embedding array<double>, label int, score int")
    assert {tuple(r) for r in hard_negatives(df, F.col("vec_id") == 0).collect()} == plain_negatives(rows, {0})


def test_tables_without_anchors_or_rows(spark):
    df = spark.createDataFrame([(1, [1.0], 1, 0), (2, [1.0], 2, 0)], ROWS)
    for rows in (df, df.limit(0)):
        assert hard_negatives(rows, F.col("vec_id") == 5).count() == 0
    assert hard_negatives(df, F.col("vec_id") == 1).count() == 0


def test_repeated_anchors_are_not_sent_through_the_driver(spark, capsys):
    blocks = spark.range(20).selectExpr("id % 4 AS block", "id")
    mining._compared(blocks.withColumnRenamed("id", "a_id"), blocks, 4).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
