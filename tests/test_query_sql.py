"""Every query that has DuckDB SQL returns the same rows as that SQL run in DuckDB."""

from __future__ import annotations

import os

import pytest

from agora import catalog
from agora.plans import check_sql, check_sql_names
from tests.compare import duckdb_rows, normalized, spark_rows

# Queries whose row order is part of the result.
ORDERED = {
    "monthly_revenue",
    "top_categories",
    "top_cities_orders",
    "payment_mix",
    "delivery_speed_by_month",
    "top_sellers_revenue",
    "order_status_distribution",
    "fastest_categories",
    "table_preview",
    "recent_orders",
    "status_time_range",
    "orders_with_customer",
    "bar_top_states_gmv",
    "barh_top_sellers_gmv",
    "line_monthly_gmv",
    "monthly_category_gmv",
    "monthly_category_panel",
    "delivery_delay_histogram",
    "histogram",
    "repeat_buyer_share_by_month",
    "first_purchase_cohorts",
    "seller_gmv_concentration",
    "daily_order_backlog",
    "instalments_due_by_month",
}

NAMES = check_sql_names()


def folders(root: str) -> list[str]:
    out = [os.path.join(root, "sf0.01"), os.path.join(root, "sf0.001")]
    odd = os.path.join(root, "odd")
    if os.path.isdir(odd):
        out.append(odd)
    return out


@pytest.mark.parametrize("name", NAMES)
def test_query_matches_its_sql(spark, data_root, name):
    query = getattr(catalog, name)
    for folder in folders(data_root):
        cols, got = spark_rows(query(spark, folder))
        ref_cols, want = duckdb_rows(folder, check_sql(name))
        assert cols == ref_cols, (folder, cols, ref_cols)
        ordered = name in ORDERED
        assert normalized(got, ordered) == normalized(want, ordered), folder
