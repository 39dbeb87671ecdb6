"""A tiny hand-made marketplace with the awkward cases the reports must handle.

All ids, places and amounts are made up for the tests.  Eight orders cover:
two identical lines in one order, a null freight, a product without a
category, a category without a translation, an order without a customer,
orders without lines or payments, and every status set.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import SparkSession

from agora.model import SCHEMAS, Tables


def ts(text: str | None) -> dt.datetime | None:
    return dt.datetime.fromisoformat(text) if text else None


def money(x) -> Decimal | None:
    return None if x is None else Decimal(str(x)).quantize(Decimal("0.01"))


def edge_tables(spark: SparkSession) -> Tables:
    customers = [
        ("c1", "u1", 1046, "sao paulo", "SP"),
        ("c2", "u2", 64000, "bom jesus", "PI"),
        ("c3", "u3", 95290, "bom jesus", "RS"),
        ("c4", "u4", None, None, None),
    ]
    sellers = [("s1", 80000, "curitiba", "PR"), ("s2", 11000, "santos", "SP")]
    products = [
        ("p1", "cat_a", 10, 100, 1, 500, 10, 10, 10),
        ("p2", "cat_b", 10, 100, 1, 500, 10, 10, 10),
        ("p3", None, None, None, None, 500, 10, 10, 10),
    ]
    translation = [("cat_a", "alpha")]
    orders = [
        ("o1", "c1", "delivered", ts("2017-01-10 00:00:00"), ts("2017-01-12 12:00:00")),
        ("o2", "c2", "delivered", ts("2017-01-31 23:00:00"), ts("2017-02-10 23:00:00")),
        ("o3", "c3", "delivered", ts("2017-03-05 00:00:00"), None),
        ("o4", "c1", "shipped", ts("2017-03-06 00:00:00"), None),
        ("o5", "c2", "canceled", ts("2017-03-07 00:00:00"), ts("2017-03-11 00:00:00")),
        ("o6", "c4", "processing", ts("2017-04-01 00:00:00"), None),
        ("o7", None, "delivered", ts("2017-03-08 00:00:00"), ts("2017-03-09 00:00:00")),
        ("o8", "c3", "invoiced", ts("2017-05-01 00:00:00"), None),
    ]
    order_rows = [
        (oid, cid, status, bought, bought, None, delivered, None)
        for oid, cid, status, bought, delivered in orders
    ]
    limit = ts("2017-06-01 00:00:00")
    items = [
        ("o1", 1, "p1", "s1", limit, money(100), money(10)),
        ("o1", 2, "p1", "s1", limit, money(100), money(10)),
        ("o2", 1, "p2", "s2", limit, money(50), money(0)),
        ("o3", 1, "p3", "s2", limit, money(300), money(30)),
        ("o4", 1, "p1", "s1", limit, money(20), money(5)),
        ("o5", 1, "p2", "s1", limit, money(40), money(10)),
        ("o6", 1, "p2", "s2", limit, money(0), money(0)),
        ("o7", 1, "p1", "s2", limit, money(10), None),
    ]
    payments = [
        ("o1", 1, "credit_card", 1, money(200)),
        ("o1", 2, "voucher", 1, money(20)),
        ("o2", 1, "boleto", 1, money(50)),
        ("o4", 1, "credit_card", 1, money(25)),
        ("o5", 1, "credit_card", 1, money(50)),
        ("o6", 1, "voucher", 1, money(0)),
        ("o8", 1, "boleto", 1, money(15)),
    ]
    geolocation = [(1046, -23.55, -46.63, "sao paulo", "SP"), (80000, -25.43, -49.27, "curitiba", "PR")]

    def df(name, rows):
        return spark.createDataFrame(rows, SCHEMAS[name])

    return Tables.of(
        spark,
        order_headers=df("order_headers", order_rows),
        order_items=df("order_items", items),
        order_payments=df("order_payments", payments),
        customers=df("customers", customers),
        sellers=df("sellers", sellers),
        products=df("products", products),
        category_translation=df("category_translation", translation),
        geolocation=df("geolocation", geolocation),
    )


def empty_tables(spark: SparkSession) -> Tables:
    return Tables.of(spark, **{name: spark.createDataFrame([], SCHEMAS[name]) for name in SCHEMAS})
