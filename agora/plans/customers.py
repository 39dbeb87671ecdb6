"""Customer loyalty: returning buyers and first-purchase cohorts.

A buyer is a person (``customer_unique_id``); the marketplace gives a person a
new ``customer_id`` for every order, so loyalty has to be followed through the
person, not the customer id.  Orders without a purchase time or without a
known person are left out, since they belong to no month or no buyer.

Both analyses start from orders counted per (person, month).  That aggregate
runs partially before its shuffle, so a person with a huge share of all orders
reaches the next step as at most one row per month, and the person's first
month is then a window over those few rows rather than over raw orders.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from agora.functions.measures import DELIVERED, MONEY, month_of, ratio_half_up
from agora.model import Tables
from agora.operators.quantiles import value_at_rank


def _person_orders(t: Tables) -> DataFrame:
    """``order_id, order_status, month, person`` for orders with a month and a known person.

    1970-01-01 stands for an unknown purchase time and is left out like a null.
    """
    known = F.to_date("order_purchase_timestamp") != F.lit("1970-01-01").cast("date")
    orders = t.orders.where(known).select(
        "order_id", "customer_id", "order_status", month_of().alias("month")
    )
    persons = t.customers.where(F.col("customer_unique_id").isNotNull()).select(
        "customer_id", F.col("customer_unique_id").alias("person")
    )
    return orders.join(persons, "customer_id").drop("customer_id")


def _with_first_month(per_person_month: DataFrame) -> DataFrame:
    """Adds ``first_month``: the person's earliest month with an order."""
    return per_person_month.withColumn("first_month", F.min("month").over(Window.partitionBy("person")))


def _months_between(later: str, earlier: str) -> Column:
    """Whole calendar months from ``earlier`` to ``later`` (both first days of months)."""
    return (F.year(later) - F.year(earlier)) * F.lit(12) + F.month(later) - F.month(earlier)


def repeat_buyer_share_by_month(t: Tables) -> DataFrame:
    """Per purchase month, how many orders and buyers came from people who had bought before.

    A returning buyer placed an order in an earlier month; several orders of
    one person in their first month are all first-time orders.  Every order
    status counts, since an order placed is a purchase decision.
    """
    per_person_month = (
        _person_orders(t).groupBy("person", "month").agg(F.count(F.lit(1)).alias("n_orders"))
    )
    returning = F.col("month") > F.col("first_month")
    return (
        _with_first_month(per_person_month)
        .groupBy("month")
        .agg(
            F.count(F.lit(1)).alias("n_buyers"),
            F.count(F.when(returning, 1)).alias("n_returning_buyers"),
            F.sum("n_orders").alias("n_orders"),
            F.coalesce(F.sum(F.when(returning, F.col("n_orders"))), F.lit(0)).alias("n_repeat_orders"),
        )
        .select(
            "month",
            "n_buyers",
            "n_returning_buyers",
            "n_orders",
            "n_repeat_orders",
            ratio_half_up(F.col("n_repeat_orders") * F.lit(100), F.col("n_orders"), 2, 5).alias(
                "pct_repeat_orders"
            ),
        )
        .orderBy(F.asc_nulls_last("month"))
    )


def first_purchase_cohorts(t: Tables) -> DataFrame:
    """Buyers, orders and GMV per first-purchase cohort and months since the first purchase.

    The cohort of a person is the month of their first order of any status;
    ``months_since`` counts calendar months from it.  GMV is the price of the
    lines of delivered orders, as everywhere else.  ``pct_active`` is the
    share of the cohort's buyers who ordered in that month, the retention
    curve of a cohort chart.
    """
    per_order_price = t.items.groupBy("order_id").agg(F.sum("price").alias("price"))
    delivered_price = F.when(F.col("order_status") == DELIVERED, F.col("price"))
    per_person_month = (
        _person_orders(t)
        .join(per_order_price, "order_id", "left")
        .groupBy("person", "month")
        .agg(F.count(F.lit(1)).alias("n_orders"), F.sum(delivered_price).alias("gmv"))
    )
    cells = (
        _with_first_month(per_person_month)
        .groupBy(F.col("first_month").alias("cohort_month"), F.col("month"))
        .agg(
            F.count(F.lit(1)).alias("n_buyers"),
            F.sum("n_orders").alias("n_orders"),
            F.coalesce(F.sum("gmv"), F.lit(0)).cast(MONEY).alias("gmv"),
        )
    )
    # A cohort's size is its buyer count in its own month; the window only
    # spans one cohort's months.
    size = F.max(F.when(F.col("month") == F.col("cohort_month"), F.col("n_buyers"))).over(
        Window.partitionBy("cohort_month")
    )
    return (
        cells.withColumn("cohort_size", size)
        .select(
            "cohort_month",
            _months_between("month", "cohort_month").alias("months_since"),
            "cohort_size",
            "n_buyers",
            "n_orders",
            "gmv",
            ratio_half_up(F.col("n_buyers") * F.lit(100), F.col("cohort_size"), 2, 5).alias("pct_active"),
        )
        .orderBy(F.asc_nulls_last("cohort_month"), F.asc_nulls_last("months_since"))
    )


def _fifth(persons: DataFrame, measure: Column, n: int) -> Column:
    """1 to 5 by how many of the ``n`` persons have a smaller ``measure``: 1 + floor(5 * smaller / n).

    A person is in a higher fifth than k if at least k fifths of all persons are
    smaller, that is, if the last of those k fifths is.  Four such values decide.
    """
    value = measure.cast("double")
    values = persons.select(value.alias("v"))
    low, high = values.agg(F.min("v"), F.max("v")).first()
    score = F.lit(1)
    for k in range(1, 5):
        last, _ = value_at_rank(values, -(-k * n // 5) - 1, low, high)
        score = score + (value > last).cast("int")
    return score


def customer_rfm_scores(t: Tables, dest: str) -> DataFrame:
    """Every buying person with how recently, how often and for how much they bought, each scored 1 to 5.

    Delivered orders count.  Equal values get equal scores and 5 is best.
    Persons are written once to ``dest``, a new folder, and the values
    that part the fifths are found by counting, not by sorting all persons.
    """
    known = F.col("order_purchase_timestamp") != F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    orders = t.orders.where((F.col("order_status") == DELIVERED) & known).select(
        "order_id", "customer_id", F.to_date("order_purchase_timestamp").alias("day")
    )
    spent = t.items.groupBy("order_id").agg(F.sum("price").alias("spent"))
    buyers = t.customers.where(F.col("customer_unique_id").isNotNull()).select("customer_id", "customer_unique_id")
    (
        orders.join(spent, "order_id", "left")
        .join(buyers, "customer_id")
        .groupBy("customer_unique_id")
        .agg(
            F.max("day").alias("last_day"),
            F.count(F.lit(1)).alias("n_orders"),
            F.coalesce(F.sum("spent"), F.lit(0)).cast(MONEY).alias("gmv"),
        )
        .write.parquet(dest)
    )
    schema = f"customer_unique_id string, last_day date, n_orders bigint, gmv {MONEY}"
    persons = t.spark.read.schema(schema).parquet(dest)
    n, latest = persons.agg(F.count(F.lit(1)), F.max("last_day")).first()
    persons = persons.withColumn("recency_days", F.date_diff(F.lit(latest).cast("date"), "last_day"))
    measures = {"r_score": -F.col("recency_days"), "f_score": F.col("n_orders"), "m_score": F.col("gmv")}
    scores = [(_fifth(persons, m, n) if n else F.lit(1)).alias(name) for name, m in measures.items()]
    return persons.select("customer_unique_id", "recency_days", "n_orders", "gmv", *scores)
