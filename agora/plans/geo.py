"""Place-based analyses: folded city names, zip centroids and seller-to-buyer distance."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agora.functions.geo import haversine_km
from agora.functions.measures import DELIVERED, MICROS_PER_DAY, delivery_micros
from agora.functions.text import fold_city, fold_state
from agora.model import Tables
from agora.plans.common import orders_per_customer


def normalized_city_orders(t: Tables) -> DataFrame:
    """Orders per folded (city, state): spellings of one place merge, same names in other states don't.

    Orders are counted per customer and then per stored (city, state) pair
    before folding, so accents are stripped once per spelling.
    """
    per_spelling = (
        orders_per_customer(t.orders)
        .join(t.customers.select("customer_id", "customer_city", "customer_state"), "customer_id")
        .groupBy("customer_city", "customer_state")
        .agg(F.sum("n_orders").alias("n"))
    )
    return (
        per_spelling.select(
            fold_city("customer_city").alias("city"), fold_state("customer_state").alias("state"), "n"
        )
        .groupBy("city", "state")
        .agg(F.sum("n").cast("bigint").alias("orders"))
        .orderBy(F.desc("orders"), F.asc_nulls_last("city"), F.asc_nulls_last("state"))
    )


def zip_centroids(t: Tables) -> DataFrame:
    """Mean position of the distinct geolocation rows of each zip prefix."""
    g = t.geolocation.where(
        F.col("geolocation_zip_code_prefix").isNotNull()
        & F.col("geolocation_lat").isNotNull()
        & F.col("geolocation_lng").isNotNull()
    ).distinct()
    return g.groupBy(F.col("geolocation_zip_code_prefix").alias("zip_prefix")).agg(
        F.count(F.lit(1)).alias("n_points"),
        F.avg("geolocation_lat").alias("lat"),
        F.avg("geolocation_lng").alias("lng"),
    )


def seller_customer_distance(t: Tables) -> DataFrame:
    """Great-circle seller-to-customer distance over delivered lines, per customer state.

    Lines are reduced per (seller, customer), then per (seller, customer zip,
    customer state) once customers are joined, so a dominant seller reaches
    the sellers join as at most one row per zip and state.  Each distance is
    computed once per (seller zip, customer zip) route and weighted by its
    line count.
    """
    orders = t.orders.where(F.col("order_status") == DELIVERED).select(
        "order_id", "customer_id", delivery_micros().alias("micros")
    )
    per_customer = (
        t.items.select("order_id", "seller_id")
        .join(orders, "order_id")
        .groupBy("seller_id", "customer_id")
        .agg(F.count(F.lit(1)).alias("n"), F.sum("micros").alias("micros"), F.count("micros").alias("n_timed"))
    )
    per_zip = (
        per_customer.join(
            t.customers.select("customer_id", "customer_zip_code_prefix", "customer_state"), "customer_id"
        )
        .groupBy("seller_id", "customer_zip_code_prefix", "customer_state")
        .agg(F.sum("n").alias("n"), F.sum("micros").alias("micros"), F.sum("n_timed").alias("n_timed"))
    )
    centroids = zip_centroids(t).select("zip_prefix", "lat", "lng")
    seller_pts = t.sellers.join(
        centroids, t.sellers["seller_zip_code_prefix"] == centroids["zip_prefix"]
    ).select("seller_id", F.col("lat").alias("s_lat"), F.col("lng").alias("s_lng"))
    customer_pts = centroids.select(
        F.col("zip_prefix").alias("customer_zip_code_prefix"), F.col("lat").alias("c_lat"), F.col("lng").alias("c_lng")
    )
    located = per_zip.join(seller_pts, "seller_id").join(customer_pts, "customer_zip_code_prefix")
    km = haversine_km(F.col("s_lat"), F.col("s_lng"), F.col("c_lat"), F.col("c_lng"))
    return (
        located.groupBy(F.col("customer_state").alias("state"))
        .agg(
            F.sum("n").cast("bigint").alias("n_items"),
            (F.sum(km * F.col("n")) / F.sum("n")).alias("avg_km"),
            F.try_divide(
                F.sum("micros").cast("double"), F.sum("n_timed").cast("double") * F.lit(float(MICROS_PER_DAY))
            ).alias("avg_days"),
        )
        .orderBy(F.desc("n_items"), F.asc_nulls_last("state"))
    )
