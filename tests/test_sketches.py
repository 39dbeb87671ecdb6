"""Approximate queries checked against exact brute-force answers within their stated bounds."""

from __future__ import annotations

import math
import os
from collections import Counter, defaultdict

import duckdb
import pytest

from agora.model import Tables
from agora.plans import sketches


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.01")


def duck(folder: str, sql: str):
    con = duckdb.connect()
    for t in ("order_headers", "order_items", "customers", "products", "category_translation"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con.execute(sql).fetchall()


def test_distinct_buyers_within_bounds(spark, folder):
    got = {r["month"]: (r["n_orders"], r["buyers"]) for r in sketches.approx_distinct_buyers_by_month(Tables.parquet(spark, folder)).collect()}
    exact = duck(
        folder,
        "SELECT CAST(date_trunc('month', o.order_purchase_timestamp) AS DATE), count(*), count(DISTINCT c.customer_unique_id) "
        "FROM order_headers o JOIN customers c ON c.customer_id = o.customer_id GROUP BY 1",
    )
    assert len(got) == len(exact)
    for month, n, buyers in exact:
        n_got, est = got[month]
        assert n_got == n
        assert abs(est - buyers) <= (2 if buyers < 40 else 0.05 * buyers)


def test_median_days_within_rank_bound(spark, folder):
    got = {r["category"]: (r["n_items"], r["median_days"]) for r in sketches.approx_delivery_days_median_by_category(Tables.parquet(spark, folder)).collect()}
    rows = duck(
        folder,
        "SELECT coalesce(t.product_category_name_english, p.product_category_name), "
        "(epoch_us(o.order_delivered_customer_date) - epoch_us(o.order_purchase_timestamp)) / 86400000000.0 "
        "FROM order_items i JOIN order_headers o ON o.order_id = i.order_id JOIN products p ON p.product_id = i.product_id "
        "LEFT JOIN category_translation t ON t.product_category_name = p.product_category_name "
        "WHERE o.order_purchase_timestamp IS NOT NULL AND o.order_delivered_customer_date IS NOT NULL",
    )
    by_label = defaultdict(list)
    for label, days in rows:
        by_label[label].append(days)
    assert set(got) == set(by_label)
    for label, values in by_label.items():
        values.sort()
        n, median = got[label]
        assert n == len(values)
        allowed = math.ceil(0.01 * n)
        middle = (n - 1) / 2
        ranks = [i for i, v in enumerate(values) if abs(v - median) < 1e-9]
        assert ranks and min(abs(r - middle) for r in ranks) <= allowed + 0.5, label


def test_top_sellers_within_bounds(spark, folder):
    got = {r["seller_id"]: r["n_items"] for r in sketches.approx_top_sellers(Tables.parquet(spark, folder)).collect()}
    true = Counter(s for (s,) in duck(folder, "SELECT seller_id FROM order_items WHERE seller_id IS NOT NULL"))
    n = sum(true.values())
    for seller, count in true.items():
        if count >= 0.01 * n:
            assert seller in got
        if count < 0.009 * n:
            assert seller not in got
    for seller, est in got.items():
        assert true[seller] - 0.001 * n <= est <= true[seller]
