"""Reusable operators on small inputs built here, checked against brute force."""

from __future__ import annotations

from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from agora.functions.measures import ratio_half_up
from agora.operators import (
    fold_to_top_n,
    histogram,
    lookup_with_fallback,
    numeric_profile,
    row_number_within,
    salted_join,
    share_of_total,
    top_ranks_with_other,
)
from agora.operators.quantiles import exact_quantiles

LABELS = [("a", 9), ("b", 9), ("c", 5), ("d", 2), ("e", 1)]


def test_top_ranks_keep_ties_and_add_rest(spark):
    df = spark.createDataFrame(LABELS, "label string, v bigint")
    got = [tuple(r) for r in top_ranks_with_other(df, "label", "v", 2).collect()]
    assert got == [("a", 9), ("b", 9), ("c", 5), ("Other", 3)]


def test_top_ranks_null_label_competes_and_empty_rest_is_zero(spark):
    df = spark.createDataFrame([(None, 4), ("x", 1)], "label string, v bigint")
    got = [tuple(r) for r in top_ranks_with_other(df, "label", "v", 5).collect()]
    assert got == [(None, 4), ("x", 1), ("Other", 0)]


def test_fold_to_top_n(spark):
    df = spark.createDataFrame([("m", k, v) for k, v in LABELS] + [("m", None, 7)], "g string, label string, v bigint")
    got = sorted(tuple(r) for r in fold_to_top_n(df, ["g"], "label", "v", 2).collect())
    assert got == [("m", "Other", 15), ("m", "a", 9), ("m", "b", 9)]


def test_histogram_two_bins(spark):
    df = spark.createDataFrame([(0,), (5,), (10,), (None,)], "v int")
    got = [(r["bin"], r["cnt"]) for r in histogram(df, "v", 2).collect()]
    assert got == [(0, 1), (1, 2)]


def test_histogram_constant_column_widens(spark):
    df = spark.createDataFrame([(3,), (3,), (3,)], "v int")
    got = histogram(df, "v", 20).collect()
    assert got[0]["lower"] == 2.5 and got[-1]["upper"] == 3.5
    assert [r["cnt"] for r in got] == [0] * 10 + [3] + [0] * 9


def test_histogram_matches_numpy(spark):
    rng = np.random.default_rng(3)
    values = rng.integers(-500, 5000, 400).tolist()
    df = spark.createDataFrame([(int(v),) for v in values], "v long")
    got = histogram(df, "v", 13).collect()
    counts, edges = np.histogram(values, bins=13)
    assert [r["cnt"] for r in got] == counts.tolist()
    assert np.allclose([r["lower"] for r in got], edges[:-1])


def test_histogram_of_nothing_is_empty(spark):
    df = spark.createDataFrame([(None,)], "v int")
    assert histogram(df, "v", 5).collect() == []


def test_share_of_total(spark):
    df = spark.createDataFrame([("x", 76795), ("y", 19784), ("z", 5775), ("w", 1529), ("q", 3)], "k string, n bigint")
    got = {r["k"]: r["pct"] for r in share_of_total(df, "n").collect()}
    assert got == {
        "x": Decimal("73.92"),
        "y": Decimal("19.04"),
        "z": Decimal("5.56"),
        "w": Decimal("1.47"),
        "q": Decimal("0.00"),
    }


def test_lookup_with_fallback(spark):
    df = spark.createDataFrame([("A",), ("b",), (None,), ("c",)], "k string")
    lookup = spark.createDataFrame([("A", "alpha"), ("c", None)], "k string, v string")
    got = sorted((tuple(r) for r in lookup_with_fallback(df, lookup, "k", "v", "out").collect()), key=str)
    assert got == [("A", "alpha"), ("b", "b"), ("c", "c"), (None, None)]


@settings(max_examples=25, deadline=None)
@given(
    st.lists(
        st.tuples(st.integers(-10**15, 10**15), st.integers(1, 10**9).flatmap(lambda d: st.sampled_from([d, -d]))),
        min_size=1,
        max_size=20,
    ),
    st.integers(0, 4),
)
def test_ratio_half_up_is_exact(spark, pairs, scale):
    df = spark.createDataFrame(pairs, "n long, d long")
    got = [r[0] for r in df.select(ratio_half_up(F.col("n"), F.col("d"), scale, 30)).collect()]
    for (n, d), value in zip(pairs, got):
        exact = Fraction(n, d)
        q = Decimal(exact.numerator) / Decimal(exact.denominator)
        want = Decimal(abs(exact.numerator) * 10**scale * 2 + exact.denominator) // (2 * exact.denominator)
        want = (want if exact >= 0 else -want) / Decimal(10**scale)
        assert value == want.quantize(Decimal(1).scaleb(-scale)), (n, d, q)
        assert abs(value - q.quantize(Decimal(1).scaleb(-scale), rounding=ROUND_HALF_UP)) <= Decimal(1).scaleb(-scale)


def test_numeric_profile_matches_numpy(spark):
    rng = np.random.default_rng(5)
    a = rng.integers(0, 100, 301).tolist()
    b = [round(float(x), 2) for x in rng.normal(50, 10, 301)]
    df = spark.createDataFrame(list(zip(a, b, ["t"] * 301)), "a long, b double, s string")
    got = {r["column_name"]: r for r in numeric_profile(df).collect()}
    assert set(got) == {"a", "b"}
    for name, values in (("a", a), ("b", b)):
        assert got[name]["min"] == min(values)
        assert got[name]["max"] == max(values)
        assert abs(got[name]["median"] - float(np.median(values))) < 1e-9
    approx = {r["column_name"]: r["median"] for r in numeric_profile(df, approx=True).collect()}
    ranks = sorted(b)
    assert abs(ranks.index(approx["b"]) - 150) <= 1


def test_exact_quantile_refines_over_many_distinct_values(spark):
    from agora.operators.quantiles import exact_quantile

    rng = np.random.default_rng(8)
    values = rng.normal(0, 1000, 20000).round(3).tolist() + [12.5] * 10000  # a hot value on a third of rows
    df = spark.createDataFrame([(v,) for v in values], "x double").repartition(8)
    for p in (0.5, 0.1, 0.999):
        assert abs(exact_quantile(df, "x", p) - float(np.quantile(values, p))) < 1e-9
    assert exact_quantile(spark.createDataFrame([(None,)], "x double"), "x") is None


def test_exact_quantile_between_two_repeated_values(spark):
    from agora.operators.quantiles import exact_quantile

    halves = spark.range(10_000).select((F.col("id") % 2 + 1).alias("x"))
    assert exact_quantile(halves, "x") == 1.5
    assert exact_quantile(halves, "x", 0.25) == 1.0


def test_salted_join_equals_plain_join(spark):
    # Made-up lines where one product holds a third of all rows.
    lines = spark.createDataFrame(
        [(f"o{i}", "hot" if i % 3 == 0 else f"p{i % 7}") for i in range(600)] + [("o-x", None)],
        "order_id string, product_id string",
    )
    products = spark.createDataFrame([("hot", "A"), *[(f"p{i}", f"L{i}") for i in range(7)]], "product_id string, label string")
    for how in ("inner", "left"):
        plain = lines.join(products, "product_id", how)
        salted = salted_join(lines, products, "product_id", ["order_id"], salts=8, how=how)
        assert sorted(map(tuple, salted.select(*plain.columns).collect()), key=str) == sorted(
            map(tuple, plain.collect()), key=str
        )


def test_row_number_within_spreads_a_hot_group_and_numbers_it_exactly(spark, scratch):
    # Group "hot" holds most rows, with many ties; a null group and a one-row group are odd rows.
    rng = np.random.default_rng(7)
    rows = [("hot", int(v)) for v in rng.integers(0, 50, 3000)]
    rows += [("small", int(v)) for v in rng.integers(0, 50, 40)] + [(None, 5), (None, 9), ("one", 3)]
    df = spark.createDataFrame(rows, "g string, v int")
    previous = {k: spark.conf.get(k) for k in ("spark.sql.shuffle.partitions", "spark.sql.adaptive.enabled")}
    spark.conf.set("spark.sql.shuffle.partitions", "16")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        workdir = f"{scratch}/layout"
        got = row_number_within(df, "g", "v", workdir, out="rn").collect()
        parts_of_hot = spark.read.parquet(workdir).where(F.col("g") == "hot").select("__part").distinct().count()
    finally:
        for k, v in previous.items():
            spark.conf.set(k, v)
    assert parts_of_hot > 1
    by_group: dict = {}
    for r in got:
        by_group.setdefault(r["g"], []).append((r["rn"], r["v"]))
    for g, numbered in by_group.items():
        numbered.sort()
        want = sorted((v for gg, v in rows if gg == g), reverse=True)
        assert [n for n, _ in numbered] == list(range(1, len(want) + 1)), g
        assert [v for _, v in numbered] == want, g


def test_exact_quantiles_agree_with_percentile(spark):
    big = spark.range(30_000).select(
        (F.xxhash64("id") % 1_000_003).alias("spread"),
        F.when(F.col("id") % 3 > 0, F.lit(7)).otherwise(F.col("id")).alias("repeated"),
        F.when(F.col("id") % 2 == 0, F.lit(1)).otherwise(F.lit(5)).alias("halves"),
        F.when(F.col("id") % 5 == 0, F.col("id") / 7).alias("with.nulls"),
        F.lit(None).cast("double").alias("empty"),
    )
    for df in (big, big.limit(2), big.limit(1), big.limit(0)):
        for p in (0.0, 0.25, 0.5, 0.999, 1.0):
            want = df.agg(*[F.percentile(F.col(f"`{c}`").cast("double"), p) for c in df.columns]).first()
            got = exact_quantiles(df, df.columns, p)
            assert [got[c].quantile for c in df.columns] == pytest.approx(list(want)), p
