"""The reusable operators applied to everyday marketplace questions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agora.model import Tables
from agora.operators.histogram import histogram
from agora.operators.lookup import lookup_with_fallback
from agora.operators.profiles import numeric_profile
from agora.operators.ranking import OTHER, top_ranks_with_other
from agora.operators.shares import share_of_total
from agora.plans.charts import basket_rows
from agora.plans.common import orders_per_customer


def product_labels(t: Tables) -> DataFrame:
    """Every product with its category label (English name, else the source name)."""
    products = t.products.select("product_id", "product_category_name")
    return lookup_with_fallback(
        products,
        t.translation,
        key="product_category_name",
        value="product_category_name_english",
        out="category_label",
    ).select("product_id", "product_category_name", "category_label")


def _orders_by(t: Tables, column: str) -> DataFrame:
    """Orders with a known customer, counted per customer attribute ``column``."""
    return (
        orders_per_customer(t.orders)
        .join(t.customers.select("customer_id", column), "customer_id")
        .groupBy(column)
        .agg(F.sum("n_orders").cast("bigint").alias("orders"))
    )


def state_order_shares(t: Tables) -> DataFrame:
    """Each customer state's order count and percent of all orders with a known customer."""
    return share_of_total(_orders_by(t, "customer_state"), "orders", "pct", 2, 5).orderBy(
        F.desc("orders"), F.asc_nulls_last("customer_state")
    )


def top_city_ranks_with_other(t: Tables, n: int = 5) -> DataFrame:
    """Order counts of the cities in the top ``n`` dense ranks, plus one remainder row."""
    return top_ranks_with_other(_orders_by(t, "customer_city"), "customer_city", "orders", n, OTHER)


def price_cents_histogram(t: Tables, bins: int = 20) -> DataFrame:
    """Line prices in whole cents, counted into ``bins`` equal-width bins."""
    cents = t.items.select((F.col("price") * F.lit(100)).cast("decimal(38,0)").alias("cents"))
    return histogram(cents, "cents", bins)


def basket_profile(t: Tables) -> DataFrame:
    """Exact minimum, median and maximum of each numeric basket column."""
    return numeric_profile(basket_rows(t))


def basket_profile_approx(t: Tables) -> DataFrame:
    """The basket profile with an approximate (sketch) median."""
    return numeric_profile(basket_rows(t), approx=True)
