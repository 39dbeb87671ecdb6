"""Returning buyers, first-purchase cohorts and route lateness on the hand-made edge tables.

The answers are worked out by hand: persons u1 and u2 first buy in January
and come back in March, u3 first buys in March and comes back in May, u4
buys once in April, and the order without a customer belongs to no buyer.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from agora.plans import customers, delivery
from tests.edge_tables import edge_tables, empty_tables

D = Decimal
JAN, MAR, APR, MAY = (dt.date(2017, m, 1) for m in (1, 3, 4, 5))


@pytest.fixture(scope="module")
def t(spark):
    return edge_tables(spark)


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_repeat_buyer_share_by_month(t):
    assert rows(customers.repeat_buyer_share_by_month(t)) == [
        (JAN, 2, 0, 2, 0, D("0.00")),
        (MAR, 3, 2, 3, 2, D("66.67")),
        (APR, 1, 0, 1, 0, D("0.00")),
        (MAY, 1, 1, 1, 1, D("100.00")),
    ]


def test_first_purchase_cohorts(t):
    # GMV counts delivered orders only: o1 (200) and o2 (50) in January, o3 (300) in March.
    assert rows(customers.first_purchase_cohorts(t)) == [
        (JAN, 0, 2, 2, 2, D("250.00"), D("100.00")),
        (JAN, 2, 2, 2, 2, D("0.00"), D("100.00")),
        (MAR, 0, 1, 1, 1, D("300.00"), D("100.00")),
        (MAR, 2, 1, 1, 1, D("0.00"), D("100.00")),
        (APR, 0, 1, 1, 1, D("0.00"), D("100.00")),
    ]


def test_cohort_rows_add_up_to_all_orders_with_a_buyer(t):
    cohorts = customers.first_purchase_cohorts(t)
    repeat = customers.repeat_buyer_share_by_month(t)
    assert cohorts.agg(F.sum("n_orders")).first()[0] == repeat.agg(F.sum("n_orders")).first()[0] == 7


def test_late_delivery_by_seller_state(t):
    # Promise every order five days after purchase: o2 (ten days) is late, o1 is not,
    # o3 has no delivery time and o7 has no customer.
    promised = t.orders.withColumn(
        "order_estimated_delivery_date", F.col("order_purchase_timestamp") + F.expr("INTERVAL 5 DAYS")
    )
    got = rows(delivery.late_delivery_by_seller_state(t.replace(order_headers=promised)))
    assert got == [("SP", "PI", 1, 1, D("100.00")), ("PR", "SP", 2, 0, D("0.00"))]


def test_empty_tables_give_no_rows(spark):
    empty = empty_tables(spark)
    assert customers.repeat_buyer_share_by_month(empty).count() == 0
    assert customers.first_purchase_cohorts(empty).count() == 0
    assert delivery.late_delivery_by_seller_state(empty).count() == 0
