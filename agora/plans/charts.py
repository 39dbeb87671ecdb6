"""The data behind the marketplace charts.

GMV here is the sum of ``price`` (no freight) over lines of orders whose
status is exactly ``delivered``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agora.functions.measures import (
    BASKET_STATUSES,
    MICROS_PER_DAY,
    MONEY,
    delivery_micros,
    ratio_half_up,
)
from agora.model import Tables
from agora.operators.histogram import histogram
from agora.operators.panels import densify
from agora.operators.ranking import OTHER, fold_to_top_n, top_k, top_labels, top_ranks_with_other
from agora.plans.common import (
    delivered_month_orders,
    delivered_orders,
    labeled_products,
    monthly_category_gmv_rows,
)
from agora.sources.storage import written_once


def _delivered_gmv_by_label(t: Tables) -> DataFrame:
    lines = t.items.select("order_id", "product_id", "price").join(delivered_orders(t), "order_id")
    per_product = lines.groupBy("product_id").agg(F.sum("price").alias("gmv"))
    return (
        per_product.join(labeled_products(t), "product_id")
        .groupBy(F.col("category_label").alias("category"))
        .agg(F.sum("gmv").cast(MONEY).alias("gmv"))
    )


def pie_gmv_by_category(t: Tables, n: int = 10) -> DataFrame:
    """GMV per category label for the top ``n`` dense ranks, plus one ``Other`` row."""
    return top_ranks_with_other(_delivered_gmv_by_label(t), "category", "gmv", n, OTHER)


def _delivered_price_per_order(t: Tables, *order_cols) -> DataFrame:
    per_order = t.items.groupBy("order_id").agg(F.sum("price").alias("gmv"))
    return per_order.join(delivered_orders(t, *order_cols), "order_id")


def bar_top_states_gmv(t: Tables, n: int = 10) -> DataFrame:
    """The ``n`` customer states with the highest delivered GMV."""
    per_customer = (
        _delivered_price_per_order(t, "customer_id")
        .groupBy("customer_id")
        .agg(F.sum("gmv").alias("gmv"))
    )
    per_state = (
        per_customer.join(t.customers.select("customer_id", "customer_state"), "customer_id")
        .groupBy(F.col("customer_state").alias("state"))
        .agg(F.sum("gmv").cast(MONEY).alias("gmv"))
    )
    return top_k(per_state, n, F.desc_nulls_first("gmv"), F.asc_nulls_last("state"))


def barh_top_sellers_gmv(t: Tables, n: int = 15) -> DataFrame:
    """The ``n`` sellers with the highest delivered GMV; lines with an unknown seller drop out."""
    lines = t.items.select("order_id", "seller_id", "price").join(delivered_orders(t), "order_id")
    per_seller = lines.groupBy("seller_id").agg(F.sum("price").cast(MONEY).alias("gmv"))
    known = per_seller.join(t.sellers.select("seller_id"), "seller_id", "left_semi")
    return top_k(known, n, F.desc_nulls_first("gmv"), F.asc("seller_id"))


def line_monthly_gmv(t: Tables) -> DataFrame:
    """Delivered GMV per purchase month; gaps stay gaps."""
    per_order = t.items.groupBy("order_id").agg(F.sum("price").alias("gmv"))
    return (
        per_order.join(delivered_month_orders(t), "order_id")
        .groupBy("month")
        .agg(F.sum("gmv").cast(MONEY).alias("gmv"))
        .orderBy(F.asc_nulls_last("month"))
    )


def _delivered_timed_orders(t: Tables) -> DataFrame:
    """Delivered orders of a known customer with both times, and their duration in microseconds."""
    return (
        t.orders.where(
            (F.col("order_status") == "delivered")
            & F.col("order_purchase_timestamp").isNotNull()
            & F.col("order_delivered_customer_date").isNotNull()
        )
        .select("order_id", "customer_id", delivery_micros().alias("micros"))
        .join(t.customers.select("customer_id"), "customer_id", "left_semi")
        .select("order_id", "micros")
    )


def delivered_line_durations(t: Tables) -> DataFrame:
    """Per delivered order of a known customer with both times: its line count and duration.

    Lines are counted per order before the join, so repeated lines meet the
    orders as one row with a count; consumers that only count (the delay
    histogram) use the count as a weight and never expand it.
    """
    lines = t.items.groupBy("order_id").agg(F.count(F.lit(1)).alias("n_lines"))
    return lines.join(_delivered_timed_orders(t), "order_id").select("order_id", "n_lines", "micros")


def hist_delivery_delay_days(t: Tables) -> DataFrame:
    """Unrounded delivery days, one row per line of a delivered order of a known customer.

    A line-level join: each output row comes from its own input line, so an
    order holding a large share of all lines (re-sent copies) is split across
    tasks by adaptive execution's skew handling rather than expanded in one.
    """
    lines = t.items.select("order_id").join(_delivered_timed_orders(t), "order_id")
    return lines.select((F.col("micros").cast("double") / F.lit(float(MICROS_PER_DAY))).alias("delay_days"))


def basket_rows(t: Tables, statuses: Sequence[str] = BASKET_STATUSES) -> DataFrame:
    """Per order in ``statuses`` with lines and payments: line count, line value, total paid.

    Each side is aggregated per order before the joins, so neither multiplies
    the other; all three inputs end up hash-partitioned on order_id and are
    joined without further exchanges.
    """
    items = t.items.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("n_items"), F.sum("price").cast(MONEY).alias("items_value")
    )
    pays = t.payments.groupBy("order_id").agg(F.sum("payment_value").cast(MONEY).alias("pay_total"))
    orders = t.orders.where(F.col("order_status").isin(*statuses)).select("order_id")
    return orders.join(items, "order_id").join(pays, "order_id").select(
        "order_id", "n_items", "items_value", "pay_total"
    )


def scatter_items_vs_payment(t: Tables, statuses: Sequence[str] = BASKET_STATUSES) -> DataFrame:
    """Basket rows for the items-versus-payment scatter."""
    return basket_rows(t, statuses)


def monthly_category_gmv(t: Tables) -> DataFrame:
    """Delivered GMV per purchase month and category label."""
    return monthly_category_gmv_rows(t).orderBy(
        F.asc_nulls_last("month"), F.desc_nulls_first("gmv"), F.asc_nulls_last("category")
    )


def _monthly_category_gmv_once(t: Tables) -> DataFrame:
    """Monthly category GMV, written to the shared folder: a panel uses these few rows several times, the facts once."""
    return written_once(t.spark, monthly_category_gmv_rows(t), "monthly_category_gmv")


def fold_monthly_category_gmv(t: Tables, n: int = 8) -> DataFrame:
    """Monthly category GMV with all but the top ``n`` labels of the whole period folded into Other.

    Top labels are chosen over every row (null month included); rows with a
    null month are dropped afterwards.  No zero-filling.
    """
    folded = fold_to_top_n(_monthly_category_gmv_once(t), ["month"], "category", "gmv", n, OTHER)
    return folded.where(F.col("month").isNotNull()).orderBy(
        "month", F.desc_nulls_first("gmv"), F.asc_nulls_last("category")
    )


def densify_monthly_category_gmv(t: Tables) -> DataFrame:
    """Monthly category GMV with a row for every (month, label) pair seen, 0.00 where missing."""
    return densify(_monthly_category_gmv_once(t), ["month"], "category", "gmv").orderBy(
        F.asc_nulls_last("month"), F.asc_nulls_last("category")
    )


def monthly_category_panel(t: Tables, n: int = 8) -> DataFrame:
    """Top ``n`` labels of the whole period plus Other, zero-filled in every month.

    Labels are numbered by overall rank with Other last; every month with
    data gets one row per label (a top label named Other merges into it).
    """
    rows = _monthly_category_gmv_once(t)
    top = top_labels(rows, "category", "gmv", n)
    folded = fold_to_top_n(rows, ["month"], "category", "gmv", n, OTHER, top=top).where(F.col("month").isNotNull())
    spark = t.spark
    other = spark.range(1).select(F.lit(OTHER).alias("category"), F.lit(n + 1).alias("place"))
    labels = top.where(F.col("category") != OTHER).select("category", F.col("rank").alias("place")).unionByName(other)
    panel = densify(folded, ["month"], "category", "gmv", labels=labels)
    return panel.select(
        "category", "month", "gmv", F.date_format("month", "yyyy-MM").alias("month_str"), "place"
    ).orderBy("month", "place").drop("place")


def delivery_delay_histogram(t: Tables, bins: int = 20) -> DataFrame:
    """Delivery days of delivered lines (known customer) counted into equal-width bins."""
    per_order = delivered_line_durations(t)
    return histogram(per_order, "micros", bins, unit=float(MICROS_PER_DAY), weight="n_lines")


def category_gmv_share(t: Tables, n: int = 10, min_label_pct: float = 3) -> DataFrame:
    """Each pie row with its percent of the total and a label for slices ≥ ``min_label_pct``."""
    pie = pie_gmv_by_category(t, n)
    total = F.col("__total")
    num = (F.col("gmv") * F.lit(100)).cast("decimal(38,0)") * F.lit(100)
    den = (total * F.lit(100)).cast("decimal(38,0)")
    pct = ratio_half_up(num, den, 1, 4)
    show = (F.col("gmv") * F.lit(100)) >= (total * F.lit(min_label_pct))
    return (
        pie.withColumn("__total", pie.agg(F.sum("gmv")).scalar())
        .withColumn("pct", pct)
        .withColumn(
            "pct_label",
            F.when(show & F.col("pct").isNotNull(), F.concat(F.col("pct").cast("string"), F.lit("%"))).otherwise(
                F.lit("")
            ),
        )
        .drop("__total")
    )
