"""Synthetic delivered orders for demonstrating live updates."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from agora.model import SCHEMAS, Tables

def _as_of_column(as_of: dt.datetime | str | None) -> Column:
    if as_of is None:
        return F.localtimestamp()
    return F.lit(as_of if isinstance(as_of, str) else as_of.isoformat(sep=" ")).cast("timestamp_ntz")


def free_order_ids(t: Tables, n: int, prefix: Column) -> DataFrame:
    """``n`` ids (``order_id``) made from ``prefix``, none of which a stored order has."""

    def ids(attempt: int) -> DataFrame:
        return t.spark.range(n).select(F.md5(F.concat_ws(":", prefix, "id", F.lit(attempt))).alias("order_id"))

    attempt = 0
    while not t.orders.select("order_id").join(ids(attempt), "order_id", "left_semi").isEmpty():
        # The number of orders grows with every batch stored, so it leads to ids that no earlier batch took.
        attempt = max(attempt + 1, t.orders.count())
    return ids(attempt)


def seed_orders(t: Tables, n: int = 100, as_of: dt.datetime | str | None = None, seed: int = 0) -> DataFrame:
    """``n`` new delivered orders for one existing customer, timed around ``as_of``.

    Ids are ``md5(seed:as_of:i:attempt)``: 32 lower-case hex characters, the
    same for the same seed, ``as_of`` and stored orders, and distinct.  If stored
    orders use any of them already, other attempts follow until all are free.  The customer is
    the smallest customer_id.  Bought and approved two days before ``as_of``,
    handed over and delivered one day before, promised seven days after.  No
    rows when customers, products or sellers is empty.
    """
    spark = t.spark
    ref = _as_of_column(as_of)
    customer = t.customers.agg(F.min("customer_id")).scalar()
    ready = t.products.select("product_id").exists() & t.sellers.select("seller_id").exists()
    ids = free_order_ids(t, n, F.concat_ws(":", F.lit(str(seed)), ref.cast("string")))
    two_days_ago = ref - F.make_dt_interval(F.lit(2))
    one_day_ago = ref - F.make_dt_interval(F.lit(1))
    rows = ids.where(ready & customer.isNotNull()).select(
        "order_id",
        customer.alias("customer_id"),
        F.lit("delivered").alias("order_status"),
        two_days_ago.alias("order_purchase_timestamp"),
        two_days_ago.alias("order_approved_at"),
        one_day_ago.alias("order_delivered_carrier_date"),
        one_day_ago.alias("order_delivered_customer_date"),
        (ref + F.make_dt_interval(F.lit(7))).alias("order_estimated_delivery_date"),
    )
    return rows.select(*[F.col(f.name).cast(f.dataType) for f in SCHEMAS["order_headers"].fields])
