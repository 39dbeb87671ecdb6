"""Approximate answers for very large inputs: bounded-memory sketches instead of exact state."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agora.functions.measures import MICROS_PER_DAY, delivery_micros, month_of
from agora.model import Tables
from agora.operators.skew import salted_join
from agora.plans.common import labeled_products

# HyperLogLog++ relative standard deviation for distinct counts.
DISTINCT_RSD = 0.01
# percentile_approx accuracy: relative rank error 1/MEDIAN_ACCURACY.
MEDIAN_ACCURACY = 10_000


def approx_distinct_buyers_by_month(t: Tables, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Per purchase month: exact order count and an HLL++ estimate of distinct buying persons."""
    joined = t.orders.select("customer_id", month_of().alias("month")).join(
        t.customers.select("customer_id", "customer_unique_id"), "customer_id"
    )
    return (
        joined.groupBy("month")
        .agg(
            F.count(F.lit(1)).alias("n_orders"),
            F.approx_count_distinct("customer_unique_id", rsd).alias("buyers"),
        )
        .orderBy(F.asc_nulls_last("month"))
    )


def approx_delivery_days_median_by_category(t: Tables, accuracy: int = MEDIAN_ACCURACY) -> DataFrame:
    """Approximate median delivery days per category label over lines with both times.

    ``percentile_approx`` keeps a mergeable quantile summary per group, so a
    label holding a large share of all lines is summarized map-side and never
    materialized in one task.  Each median is a value of the label with rank
    error at most 1/accuracy of its line count.
    """
    orders = t.orders.where(
        F.col("order_purchase_timestamp").isNotNull() & F.col("order_delivered_customer_date").isNotNull()
    ).select("order_id", delivery_micros().alias("micros"))
    lines = t.items.select("order_id", "product_id").join(orders, "order_id")
    days = F.col("micros").cast("double") / F.lit(float(MICROS_PER_DAY))
    # Lines meet products one by one here (a quantile sketch cannot be
    # pre-aggregated per product and merged per label), so the join is
    # salted: a product on a large share of lines is spread over many tasks.
    return (
        salted_join(lines, labeled_products(t), "product_id", ["order_id"])
        .groupBy(F.col("category_label").alias("category"))
        .agg(
            F.count(F.lit(1)).alias("n_items"),
            F.percentile_approx(days, 0.5, accuracy).alias("median_days"),
        )
        .orderBy(F.asc_nulls_last("category"))
    )


def approx_top_sellers(t: Tables, support: float = 0.01) -> DataFrame:
    """Sellers on at least ``support`` of all lines with a seller, with their line counts.

    Counts are combined before the shuffle, which carries one row per seller and
    task.  That is cheap enough for exact counts, so nothing is estimated.
    """
    n_lines = t.items.agg(F.count("seller_id")).scalar()
    return (
        t.items.where(F.col("seller_id").isNotNull())
        .groupBy("seller_id")
        .agg(F.count(F.lit(1)).alias("n_items"))
        .where(F.col("n_items") >= n_lines * F.lit(support))
        .orderBy(F.desc("n_items"), "seller_id")
    )
