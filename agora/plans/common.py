"""Building blocks shared by the reports.

Scale notes that apply throughout:

* Facts are aggregated by the join key *before* they meet a dimension
  (``items.groupBy("order_id")`` before joining orders, ``groupBy("product_id")``
  before joining products, ...).  The partial aggregate combines rows
  map-side, so a hot key (one seller with a large share of all lines, an
  order re-sent many times) shrinks to one row per map task before the
  shuffle, and the aggregate's hash partitioning on that key is reused by the
  following sort-merge join, so no exchange is added.
* Small lookups are joined without hints; the planner broadcasts them when
  their estimated size is under the broadcast threshold and shuffles
  otherwise.  Explicit broadcasts are used only for lists bounded by a
  parameter (top-n lists, one-row totals).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agora.functions.measures import DELIVERED, delivery_micros, month_of
from agora.model import Tables
from agora.operators.lookup import lookup_with_fallback


def labeled_products(t: Tables) -> DataFrame:
    """product_id with its category label: English name, else the source name, else null."""
    products = t.products.select("product_id", "product_category_name")
    return lookup_with_fallback(
        products,
        t.translation,
        key="product_category_name",
        value="product_category_name_english",
        out="category_label",
    ).select("product_id", "category_label")


def delivered_orders(t: Tables, *cols) -> DataFrame:
    """Orders whose status is exactly ``delivered``, with the given columns."""
    return t.orders.where(F.col("order_status") == DELIVERED).select("order_id", *cols)


def delivered_month_orders(t: Tables) -> DataFrame:
    """Delivered orders with their purchase month."""
    return delivered_orders(t, month_of().alias("month"))


def delivered_price_by_product_month(t: Tables) -> DataFrame:
    """Sum of price and line count per (product_id, month) over lines of delivered orders.

    The grouping runs before the products join, so popular products are
    combined map-side.
    """
    lines = t.items.select("order_id", "product_id", "price").join(delivered_month_orders(t), "order_id")
    return lines.groupBy("product_id", "month").agg(
        F.sum("price").alias("gmv"), F.count(F.lit(1)).alias("n_items")
    )


def monthly_category_gmv_rows(t: Tables) -> DataFrame:
    """GMV per (month, category label) over delivered lines; nulls are groups of their own."""
    per_product = delivered_price_by_product_month(t).join(labeled_products(t), "product_id")
    return per_product.groupBy("month", F.col("category_label").alias("category")).agg(
        F.sum("gmv").cast("decimal(18,2)").alias("gmv")
    )


def orders_per_customer(orders: DataFrame) -> DataFrame:
    """Order rows per customer_id, nulls excluded (they never join)."""
    return (
        orders.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("n_orders"))
    )


def line_delivery(t: Tables) -> DataFrame:
    """order_id with the order's purchase-to-delivery time in microseconds (null if unknown)."""
    return t.orders.select("order_id", delivery_micros().alias("micros"))
