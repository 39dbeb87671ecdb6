"""The ten business reports and the exploration queries.

Every function takes a :class:`~agora.model.Tables` set and returns a lazy
DataFrame.  Ties in top-n lists are broken by the group key so results are
deterministic; nulls sort last in ascending and first in descending order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agora.functions.measures import (
    MICROS_PER_DAY,
    MONEY,
    RECENT_STATUSES,
    REVENUE_STATUSES,
    cents,
    delivery_micros,
    gross,
    mean_half_up,
    month_of,
    ratio_half_up,
)
from agora.model import PRIMARY_KEYS, Tables
from agora.operators.ranking import top_k
from agora.operators.shares import share_of_total
from agora.plans.common import labeled_products, orders_per_customer


def monthly_revenue(t: Tables, statuses: Sequence[str] = REVENUE_STATUSES) -> DataFrame:
    """Gross revenue (price + freight) per purchase month over orders in ``statuses``.

    Lines are summed per order first (map-side combine, then a sort-merge join
    that reuses the aggregate's partitioning), then per month.  A null
    purchase time is a null month of its own; months without lines are absent.
    """
    per_order = t.items.groupBy("order_id").agg(F.sum(gross()).alias("gross"))
    orders = t.orders.where(F.col("order_status").isin(*statuses)).select(
        "order_id", month_of().alias("month")
    )
    return (
        per_order.join(orders, "order_id")
        .groupBy("month")
        .agg(F.sum("gross").cast(MONEY).alias("revenue"))
        .orderBy(F.asc_nulls_last("month"))
    )


def top_categories(t: Tables, n: int = 10) -> DataFrame:
    """The ``n`` category labels with the highest gross over all lines, any status."""
    per_product = t.items.groupBy("product_id").agg(F.sum(gross()).alias("gross"))
    by_label = (
        per_product.join(labeled_products(t), "product_id")
        .groupBy(F.col("category_label").alias("category"))
        .agg(F.round(F.sum("gross"), 2).cast(MONEY).alias("revenue"))
    )
    return top_k(by_label, n, F.desc_nulls_first("revenue"), F.asc_nulls_last("category"))


def top_cities_orders(t: Tables, n: int = 10) -> DataFrame:
    """The ``n`` customer cities (as stored) with the most orders."""
    per_city = (
        orders_per_customer(t.orders)
        .join(t.customers.select("customer_id", "customer_city"), "customer_id")
        .groupBy("customer_city")
        .agg(F.sum("n_orders").cast("bigint").alias("orders"))
    )
    return top_k(per_city, n, F.desc("orders"), F.asc_nulls_last("customer_city"))


def avg_order_value(t: Tables) -> DataFrame:
    """Mean gross per order id over all lines, rounded once to cents.

    Orders whose total is null are skipped; an empty input gives one null row.
    """
    totals = t.items.groupBy("order_id").agg(F.sum(gross()).alias("total"))
    return totals.agg(
        ratio_half_up(
            F.sum(cents(F.col("total"))),
            F.count("total") * F.lit(100),
            2,
        ).alias("avg_order_value")
    )


def payment_mix(t: Tables) -> DataFrame:
    """Count and percent of payment rows per payment type."""
    counts = t.payments.groupBy("payment_type").agg(F.count(F.lit(1)).alias("cnt"))
    return share_of_total(counts, "cnt", "pct", 2, 5).orderBy(
        F.desc("pct"), F.asc_nulls_last("payment_type")
    )


def delivery_speed_by_month(t: Tables) -> DataFrame:
    """Mean purchase-to-delivery days per purchase month, orders with a delivery time."""
    return (
        t.orders.where(F.col("order_delivered_customer_date").isNotNull())
        .select(month_of().alias("month"), delivery_micros().alias("micros"))
        .groupBy("month")
        .agg(mean_half_up(F.sum("micros"), F.count("micros"), MICROS_PER_DAY, 2, 10).alias("avg_days"))
        .orderBy(F.asc_nulls_last("month"))
    )


def top_sellers_revenue(t: Tables, n: int = 10) -> DataFrame:
    """The ``n`` sellers with the highest gross over all lines, with their city."""
    per_seller = t.items.groupBy("seller_id").agg(F.sum(gross()).alias("gross"))
    joined = per_seller.join(t.sellers.select("seller_id", "seller_city"), "seller_id").select(
        "seller_id", "seller_city", F.round("gross", 2).cast(MONEY).alias("revenue")
    )
    return top_k(joined, n, F.desc_nulls_first("revenue"), F.asc("seller_id"))


def order_status_distribution(t: Tables) -> DataFrame:
    """Orders per status, largest first."""
    return (
        t.orders.groupBy("order_status")
        .agg(F.count(F.lit(1)).alias("cnt"))
        .orderBy(F.desc("cnt"), F.asc_nulls_last("order_status"))
    )


def avg_freight_share_pct(t: Tables) -> DataFrame:
    """Mean over lines of freight / (price + freight), as a percent.

    A mean of ratios; lines with null freight or zero gross are skipped.
    Each share is an exact 16-place decimal; the mean is rounded once.
    """
    share = F.try_divide(F.col("freight_value"), gross())
    scaled = (share * F.lit(10**16)).cast("decimal(38,0)")
    lines = t.items.where(F.col("freight_value").isNotNull() & (gross() != 0)).select(
        scaled.alias("s")
    )
    return lines.agg(
        ratio_half_up(F.sum("s") * F.lit(100), F.count("s").cast("decimal(38,0)") * F.lit(10**16), 2, 5).alias(
            "avg_freight_share_pct"
        )
    )


def fastest_categories(t: Tables, n: int = 10, min_items: int = 100) -> DataFrame:
    """Labels with the lowest mean delivery days per line, among labels with > ``min_items`` lines."""
    orders = t.orders.where(F.col("order_delivered_customer_date").isNotNull()).select(
        "order_id", delivery_micros().alias("micros")
    )
    per_product = (
        t.items.select("order_id", "product_id")
        .join(orders, "order_id")
        .groupBy("product_id")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.sum("micros").alias("micros"),
            F.count("micros").alias("n_timed"),
        )
    )
    per_label = (
        per_product.join(labeled_products(t), "product_id")
        .groupBy(F.col("category_label").alias("category"))
        .agg(
            F.sum("n").cast("bigint").alias("n_items"),
            mean_half_up(F.sum("micros"), F.sum("n_timed"), MICROS_PER_DAY, 2, 10).alias("avg_days"),
        )
        .where(F.col("n_items") > min_items)
        .select("category", "avg_days", "n_items")
    )
    return top_k(per_label, n, F.asc_nulls_last("avg_days"), F.asc_nulls_last("category"))


def table_preview(t: Tables, table: str = "order_headers", n: int = 10) -> DataFrame:
    """The first ``n`` rows of a keyed table by its primary key, all columns."""
    keys = PRIMARY_KEYS[table]
    return top_k(t.table(table), n, *[F.asc_nulls_last(k) for k in keys])


def recent_orders(t: Tables, n: int = 10, statuses: Sequence[str] = RECENT_STATUSES) -> DataFrame:
    """The latest delivered or shipped orders by purchase time (null time first)."""
    rows = t.orders.where(F.col("order_status").isin(*statuses)).select(
        "order_id", "order_status", "order_purchase_timestamp"
    )
    return top_k(rows, n, F.desc_nulls_first("order_purchase_timestamp"), F.asc("order_id"))


def status_time_range(t: Tables) -> DataFrame:
    """Order count and first and last purchase time per status."""
    return (
        t.orders.groupBy("order_status")
        .agg(
            F.count(F.lit(1)).alias("cnt"),
            F.min("order_purchase_timestamp").alias("first_ts"),
            F.max("order_purchase_timestamp").alias("last_ts"),
        )
        .orderBy(F.desc("cnt"), F.asc_nulls_last("order_status"))
    )


def orders_with_customer(t: Tables, n: int = 10) -> DataFrame:
    """The first ``n`` orders by id that have a known customer, with the customer's location."""
    joined = t.orders.select("order_id", "customer_id", "order_status").join(
        t.customers.select("customer_id", "customer_city", "customer_state"), "customer_id"
    )
    return top_k(
        joined.select("order_id", "customer_city", "customer_state", "order_status"),
        n,
        F.asc("order_id"),
    )
