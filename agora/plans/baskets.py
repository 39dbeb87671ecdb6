"""Products that are bought together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agora.functions.measures import ratio_half_up
from agora.model import Tables


def products_bought_together(t: Tables) -> DataFrame:
    """Every pair of products that share an order, with how often and how much more than by chance.

    ``pct_a`` is the percent of the orders holding product_a that also hold
    product_b, ``pct_b`` the reverse.  ``lift`` is the number of shared orders
    over the number expected if products were bought independently.

    Orders with one product make no pair and are left out before the join.
    """
    held = t.items.where(F.col("product_id").isNotNull()).select("order_id", "product_id").distinct()
    per_product = held.groupBy("product_id").agg(F.count(F.lit(1)).alias("n"))
    n_orders = held.agg(F.count_distinct("order_id")).scalar()
    several = held.groupBy("order_id").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("order_id")
    mixed = held.join(several, "order_id")
    pairs = (
        mixed.withColumnRenamed("product_id", "product_a")
        .join(mixed.withColumnRenamed("product_id", "product_b"), "order_id")
        .where("product_a < product_b")
        .groupBy("product_a", "product_b")
        .agg(F.count(F.lit(1)).alias("n_orders"))
    )
    counted = pairs.join(per_product.toDF("product_a", "n_a"), "product_a").join(per_product.toDF("product_b", "n_b"), "product_b")
    return counted.select(
        "product_a",
        "product_b",
        "n_orders",
        ratio_half_up(F.col("n_orders") * 100, F.col("n_a"), 2, 5).alias("pct_a"),
        ratio_half_up(F.col("n_orders") * 100, F.col("n_b"), 2, 5).alias("pct_b"),
        (F.col("n_orders") * n_orders / (F.col("n_a") * F.col("n_b"))).alias("lift"),
    )
