"""Append new orders with their lines and payments to the stored tables, all or nothing."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agora.functions.measures import MONEY
from agora.jobs.export import CHART_DATASETS
from agora.jobs.seed import seed_orders
from agora.model import APPENDED, FOREIGN_KEYS, PRIMARY_KEYS, SCHEMAS, Tables
from agora.plans.charts import line_monthly_gmv
from agora.sources.commits import commit, committed_versions
from agora.sources.storage import Publisher, data_path, discard, new_version, read_current_parquet


def _repeated_keys(stored: DataFrame, batch: DataFrame, keys: list[str]) -> DataFrame:
    """Batch key values that are null, repeat within the batch, or already exist in storage."""
    in_batch = batch.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
    null_or_twice = in_batch.where(
        reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys]) | (F.col("n") > 1)
    ).select(*keys)
    already = stored.select(*keys).join(batch.select(*keys), keys, "left_semi")
    return null_or_twice.unionByName(already)


def _missing_parents(child: DataFrame, column: str, parent: DataFrame, parent_column: str) -> DataFrame:
    values = child.where(F.col(column).isNotNull()).select(F.col(column).alias("__v")).distinct()
    found = parent.select(F.col(parent_column).alias("__v")).join(values, "__v", "left_semi")
    return values.join(found, "__v", "left_anti")


def batch_violations(stored: Tables, batch: Tables) -> int:
    """Number of key problems the batch would cause over stored plus batch rows.

    In every check the stored table is the side that is filtered by the
    batch's keys.  So the planner can send a small batch to all executors and scan the
    stored keys where they are, without a shuffle.
    """
    checks = [_repeated_keys(stored.table(name), batch.table(name), list(PRIMARY_KEYS[name])) for name in APPENDED]
    checks += [
        _missing_parents(batch.table(fk.child), fk.column, stored.table(fk.parent), fk.parent_column)
        for fk in FOREIGN_KEYS
        if fk.parent not in APPENDED
    ]
    return reduce(DataFrame.unionByName, [c.select(F.lit(1).alias("x")) for c in checks]).count()


def _conform(df: DataFrame, table: str) -> DataFrame:
    return df.select(*[F.col(f.name).cast(f.dataType) for f in SCHEMAS[table].fields])


def append_orders(
    spark: SparkSession, store: str, orders: DataFrame, items: DataFrame, payments: DataFrame
) -> DataFrame:
    """Append a batch of orders, lines and payments to the Parquet tables under ``store``.

    The batch is rejected as a whole when any batch key is null or repeated
    over stored plus batch rows, or a batch row names a customer, product or
    seller that does not exist.

    The three tables of a batch are written to a folder of their own, where
    no reader looks yet, and checked there.  Committing that folder is a single
    step, so readers (:meth:`~agora.model.Tables.folder`) see the whole batch or nothing, and after a failure the job can simply
    run again.  If another writer commits during the check, the commit fails and the batch is
    checked again with the other one in the store, so two batches with a common key are never both accepted.
    Returns one row per batch order with ``accepted``.
    """
    appended, version = f"{store.rstrip('/')}/appended", new_version()
    root = data_path(appended, version)
    for name, rows in zip(APPENDED, (orders, items, payments), strict=True):
        _conform(rows, name).write.mode("errorifexists").parquet(f"{root}/{name}")
    accepted = committed = False
    while not committed:
        seen = len(committed_versions(spark, appended))
        accepted = batch_violations(Tables.folder(spark, store), Tables.folder(spark, root)) == 0
        if not accepted:
            discard(spark, appended, version)
            break
        committed = commit(spark, appended, version, seen)
    return orders.select("order_id", F.lit(accepted).alias("accepted"))


def insert_order(
    spark: SparkSession,
    store: str,
    as_of: dt.datetime | str,
    price: str = "100.00",
    freight: str = "10.00",
    seed: int = 0,
) -> bool:
    """Insert one delivered order with one line and one payment; False if no customer, product or seller is stored.

    The order comes from :func:`~agora.jobs.seed.seed_orders`; its line uses
    the smallest existing product and seller ids, and it is paid in full by
    one credit-card instalment.
    """
    stored = Tables.folder(spark, store)
    # The seeded id depends on which ids are stored, so the one new order row
    # is fixed before anything is appended.
    order = spark.createDataFrame(
        seed_orders(stored, n=1, as_of=as_of, seed=seed).collect(), SCHEMAS["order_headers"]
    )
    product = stored.products.agg(F.min("product_id")).scalar()
    seller = stored.sellers.agg(F.min("seller_id")).scalar()
    total = F.lit(price).cast("decimal(12,2)") + F.lit(freight).cast("decimal(12,2)")
    item = order.select(
        "order_id",
        F.lit(1).alias("order_item_id"),
        product.alias("product_id"),
        seller.alias("seller_id"),
        F.col("order_purchase_timestamp").alias("shipping_limit_date"),
        F.lit(price).cast("decimal(12,2)").alias("price"),
        F.lit(freight).cast("decimal(12,2)").alias("freight_value"),
    )
    payment = order.select(
        "order_id",
        F.lit(1).alias("payment_sequential"),
        F.lit("credit_card").alias("payment_type"),
        F.lit(1).alias("payment_installments"),
        total.cast("decimal(12,2)").alias("payment_value"),
    )
    if order.isEmpty():
        return False
    result = append_orders(spark, store, order, item, payment).collect()
    if not all(r["accepted"] for r in result):
        raise RuntimeError("the new order was rejected by the key checks")
    return True


def insert_order_and_refresh(
    spark: SparkSession,
    store: str,
    as_of: dt.datetime | str,
    price: str = "100.00",
    freight: str = "10.00",
    seed: int = 0,
) -> DataFrame:
    """Insert one order (:func:`insert_order`) and return monthly GMV over the stored tables with it."""
    if not insert_order(spark, store, as_of, price, freight, seed):
        raise RuntimeError("a new order needs a stored customer, product and seller")
    return line_monthly_gmv(Tables.folder(spark, store))


def republish_charts(t: Tables, publishers: dict[str, Publisher]) -> None:
    """Compute every chart dataset and publish it at the place its publisher stands for."""
    for name, dataset in CHART_DATASETS:
        publishers[name].write(dataset(t), name)


def republish_charts_after_insert(spark: SparkSession, store: str, charts: str, as_of: dt.datetime | str) -> DataFrame:
    """Publish the six chart datasets, insert one order, and publish all six again at the same places.

    Each dataset has one place, ``{charts}/{name}``, where readers find its
    latest whole result.  Without a stored customer, product or seller
    nothing is inserted.  Returns the four GMV charts as
    readers now find them: ``chart``, ``label`` and ``gmv``.
    """
    publishers = {name: Publisher(f"{charts}/{name}", keep=1) for name, _ in CHART_DATASETS}
    republish_charts(Tables.folder(spark, store), publishers)
    insert_order(spark, store, as_of)
    republish_charts(Tables.folder(spark, store), publishers)
    labels = {"pie_gmv_by_category": "category", "bar_top_states_gmv": "state", "barh_top_sellers_gmv": "seller_id", "line_monthly_gmv": "month"}
    found = [
        read_current_parquet(spark, f"{charts}/{name}", name).select(
            F.lit(name).alias("chart"), F.col(label).cast("string").alias("label"), F.col("gmv").cast(MONEY).alias("gmv")
        )
        for name, label in labels.items()
    ]
    return reduce(DataFrame.unionByName, found)
