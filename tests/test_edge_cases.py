"""Reports and charts on the hand-made edge tables, with answers worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from agora.plans import breakdowns, charts, reports
from tests.edge_tables import edge_tables, empty_tables

D = Decimal
JAN, MAR = dt.date(2017, 1, 1), dt.date(2017, 3, 1)


@pytest.fixture(scope="module")
def t(spark):
    return edge_tables(spark)


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_monthly_revenue(t):
    assert rows(reports.monthly_revenue(t)) == [(JAN, D("270.00")), (MAR, D("355.00"))]


def test_top_categories_keeps_null_label(t):
    assert rows(reports.top_categories(t)) == [(None, D("330.00")), ("alpha", D("245.00")), ("cat_b", D("100.00"))]


def test_top_cities_merges_same_names(t):
    assert rows(reports.top_cities_orders(t)) == [("bom jesus", 4), ("sao paulo", 2), (None, 1)]


def test_avg_order_value(t):
    assert rows(reports.avg_order_value(t)) == [(D("112.50"),)]


def test_payment_mix(t):
    assert rows(reports.payment_mix(t)) == [
        ("credit_card", 3, D("42.86")),
        ("boleto", 2, D("28.57")),
        ("voucher", 2, D("28.57")),
    ]


def test_delivery_speed_by_month(t):
    assert rows(reports.delivery_speed_by_month(t)) == [(JAN, D("6.25")), (MAR, D("2.50"))]


def test_top_sellers_revenue(t):
    assert rows(reports.top_sellers_revenue(t)) == [("s2", "santos", D("380.00")), ("s1", "curitiba", D("295.00"))]


def test_order_status_distribution(t):
    assert rows(reports.order_status_distribution(t)) == [
        ("delivered", 4),
        ("canceled", 1),
        ("invoiced", 1),
        ("processing", 1),
        ("shipped", 1),
    ]


def test_avg_freight_share_is_mean_of_ratios(t):
    assert rows(reports.avg_freight_share_pct(t)) == [(D("11.21"),)]


def test_fastest_categories_threshold(t):
    assert rows(reports.fastest_categories(t)) == []
    assert rows(reports.fastest_categories(t, min_items=1)) == [("alpha", D("2.00"), 3), ("cat_b", D("7.00"), 2)]
    assert rows(reports.fastest_categories(t, min_items=2)) == [("alpha", D("2.00"), 3)]


def test_recent_orders(t):
    assert [r[0] for r in rows(reports.recent_orders(t))] == ["o7", "o4", "o3", "o2", "o1"]


def test_orders_with_customer_drops_unknown(t):
    assert [r[0] for r in rows(reports.orders_with_customer(t))] == ["o1", "o2", "o3", "o4", "o5", "o6", "o8"]


def test_pie_always_has_other(t):
    assert rows(charts.pie_gmv_by_category(t)) == [
        (None, D("300.00")),
        ("alpha", D("210.00")),
        ("cat_b", D("50.00")),
        ("Other", D("0.00")),
    ]


def test_bar_states_and_sellers(t):
    assert rows(charts.bar_top_states_gmv(t)) == [("RS", D("300.00")), ("SP", D("200.00")), ("PI", D("50.00"))]
    assert rows(charts.barh_top_sellers_gmv(t)) == [("s2", D("360.00")), ("s1", D("200.00"))]


def test_line_monthly_gmv(t):
    assert rows(charts.line_monthly_gmv(t)) == [(JAN, D("250.00")), (MAR, D("310.00"))]


def test_delay_days_one_row_per_line(t):
    assert sorted(r[0] for r in rows(charts.hist_delivery_delay_days(t))) == [2.5, 2.5, 10.0]


def test_basket_rows_need_lines_and_payments(t):
    assert sorted(rows(charts.scatter_items_vs_payment(t))) == [
        ("o1", 2, D("200.00"), D("220.00")),
        ("o2", 1, D("50.00"), D("50.00")),
        ("o4", 1, D("20.00"), D("25.00")),
        ("o6", 1, D("0.00"), D("0.00")),
    ]


def test_monthly_category_gmv(t):
    assert rows(charts.monthly_category_gmv(t)) == [
        (JAN, "alpha", D("200.00")),
        (JAN, "cat_b", D("50.00")),
        (MAR, None, D("300.00")),
        (MAR, "alpha", D("10.00")),
    ]


def test_monthly_category_panel_folds_null_into_other(t):
    assert rows(charts.monthly_category_panel(t)) == [
        ("alpha", JAN, D("200.00"), "2017-01"),
        ("cat_b", JAN, D("50.00"), "2017-01"),
        ("Other", JAN, D("0.00"), "2017-01"),
        ("alpha", MAR, D("10.00"), "2017-03"),
        ("cat_b", MAR, D("0.00"), "2017-03"),
        ("Other", MAR, D("300.00"), "2017-03"),
    ]


def test_delay_histogram_edges(t):
    got = rows(charts.delivery_delay_histogram(t))
    assert len(got) == 20
    assert got[0][1] == pytest.approx(2.5) and got[-1][2] == pytest.approx(10.0)
    assert [r[3] for r in got] == [2] + [0] * 18 + [1]


def test_category_share_labels(t):
    got = rows(charts.category_gmv_share(t))
    assert [(r[2], r[3]) for r in got] == [
        (D("53.6"), "53.6%"),
        (D("37.5"), "37.5%"),
        (D("8.9"), "8.9%"),
        (D("0.0"), ""),
    ]


def test_lookup_keeps_untranslated_and_null(t):
    assert sorted(rows(breakdowns.product_labels(t)), key=str) == [
        ("p1", "cat_a", "alpha"),
        ("p2", "cat_b", "cat_b"),
        ("p3", None, None),
    ]


def test_empty_tables(spark):
    e = empty_tables(spark)
    assert rows(reports.avg_order_value(e)) == [(None,)]
    assert rows(reports.avg_freight_share_pct(e)) == [(None,)]
    assert rows(charts.pie_gmv_by_category(e)) == [("Other", D("0.00"))]
    assert [r[0] for r in rows(charts.category_gmv_share(e))] == ["Other"]
    for fn in (
        reports.monthly_revenue,
        reports.top_categories,
        reports.payment_mix,
        charts.monthly_category_panel,
        charts.delivery_delay_histogram,
        charts.scatter_items_vs_payment,
    ):
        assert rows(fn(e)) == [], fn.__name__


def test_empty_tables_keep_totals_and_schemas(spark, scratch):
    from agora.jobs.clean import clean_fact_tables
    from agora.jobs.export import export_order_lines_by_month
    from agora.plans import delivery

    t = empty_tables(spark)
    assert rows(delivery.gmv_rollup_state_category(t)) == [(0, None, None, 0, None)]
    assert [tuple(r)[1:] for r in clean_fact_tables(t, f"{scratch}/clean").collect()] == [(0, 0, 0, 0, 0)] * 2
    assert export_order_lines_by_month(t, f"{scratch}/months").collect() == []


def test_histogram_of_equal_values_is_one_unit_wide(spark):
    from agora.operators import histogram

    day = 86_400_000_000
    got = histogram(spark.createDataFrame([(5 * day // 2,)] * 3, "v long"), "v", bins=4, unit=float(day)).collect()
    assert (got[0].lower, got[-1].upper, sum(r.cnt for r in got)) == (2.0, 3.0, 3)


def test_repeated_seeding_always_finds_free_ids(spark):
    from agora.jobs.seed import seed_orders

    t = edge_tables(spark)
    stored = t.orders.collect()
    seen = len(stored)
    for _ in range(6):
        stored += seed_orders(t, 3, "2020-01-01 00:00:00").collect()
        t = t.replace(order_headers=spark.createDataFrame(stored, t.orders.schema))
    assert len({r.order_id for r in stored}) == len(stored) == seen + 18


def test_accents_go_and_other_letters_stay(spark):
    from agora.functions.text import strip_accents

    df = spark.createDataFrame([("S\u00e3o \u0141\u00f3d\u017a \u0111",), (None,), ("",)], "c string")
    assert rows(df.select(strip_accents(df.c))) == [("Sao \u0141odz \u0111",), (None,), ("",)]


def test_unknown_purchase_dates_start_no_cohort(spark):
    from agora.plans import customers

    t = edge_tables(spark)
    assert all(r[0].year > 1970 for r in customers.first_purchase_cohorts(t).collect())
