"""Running totals kept current as rows stream in.

Each job reads an append-only stream of one table and keeps a grouped
aggregate.  After every micro-batch the complete result is written as a new
published version (see :mod:`agora.sources.storage`); readers always see a whole result.

Payment and status counts live in Spark's state store.  The GMV totals look up the orders of
each micro-batch, and with tables stored in buckets (:func:`stored_lookups`) they read only
the buckets that the batch's keys fall into, and move only about as many rows as the batch has.  Their totals after batch n are those after batch n - 1
plus the batch's own sums, and lie in the checkpoint by batch number.  A batch that
runs again after a failure starts from the same totals, so nothing is lost or counted twice.

Totals hold one row per group (month, label, state, payment type or status),
so they stay small however much data flows through.  Lines whose order arrives in a later
batch are not revisited, so these jobs are meant for orders written before their
lines, as :func:`agora.jobs.append.append_orders` does.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from agora.functions.measures import DELIVERED, MONEY, month_of
from agora.model import SCHEMAS, Tables
from agora.operators.shares import share_of_total
from agora.plans.common import labeled_products
from agora.sources.buckets import ROWS_PER_BUCKET, BucketedTable
from agora.sources.storage import Publisher, read_current_parquet

RESULT = "result"
Lookups = dict[str, BucketedTable]
Keep = Callable[[DataFrame], DataFrame]


def read_stream(spark: SparkSession, table: str, path: str, files_per_batch: int | None = None) -> DataFrame:
    """Stream the Parquet files of ``table`` landing under ``path`` (a folder or glob)."""
    reader = spark.readStream.schema(SCHEMAS[table])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def _publish_batch(dest: str, finish: Callable[[DataFrame], DataFrame] | None):
    # Versions sort by time, also across checkpoints, whose batch numbers start anew.
    publisher = Publisher(dest)

    def write(batch: DataFrame, epoch: int) -> None:
        # Each pass over ``batch`` restores and saves the state of every group again, so it is read once.
        # One row per group fits one partition, which ``finish`` can sort and sum up without a shuffle.
        groups = batch.repartition(1).persist()
        try:
            publisher.write(finish(groups) if finish else groups, RESULT)
        finally:
            groups.unpersist()

    return write


def run_complete(
    aggregate: DataFrame,
    dest: str,
    checkpoint: str,
    finish: Callable[[DataFrame], DataFrame] | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start a complete-mode query that republishes the whole aggregate after each batch.

    With ``available_now`` the query processes everything that has landed
    and stops; otherwise it keeps running.
    """
    writer = (
        aggregate.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(_publish_batch(dest, finish))
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def _finish_and_read(query: StreamingQuery, spark: SparkSession, dest: str) -> DataFrame:
    query.awaitTermination()
    return read_current_parquet(spark, dest, RESULT)


def monthly_gmv_aggregate(lines: DataFrame, t: Tables) -> DataFrame:
    orders = t.orders.where(F.col("order_status") == DELIVERED).select("order_id", month_of().alias("month"))
    return lines.select("order_id", "price").join(orders, "order_id").groupBy("month").agg(
        F.sum("price").alias("gmv")
    )


def category_gmv_aggregate(lines: DataFrame, t: Tables) -> DataFrame:
    orders = t.orders.where(F.col("order_status") == DELIVERED).select("order_id")
    return (
        lines.select("order_id", "product_id", "price")
        .join(orders, "order_id")
        .join(labeled_products(t), "product_id")
        .groupBy(F.col("category_label").alias("category"))
        .agg(F.sum("price").alias("gmv"))
    )


def state_gmv_aggregate(lines: DataFrame, t: Tables) -> DataFrame:
    orders = t.orders.where(F.col("order_status") == DELIVERED).select("order_id", "customer_id")
    return (
        lines.select("order_id", "price")
        .join(orders, "order_id")
        .join(t.customers.select("customer_id", "customer_state"), "customer_id")
        .groupBy(F.col("customer_state").alias("state"))
        .agg(F.sum("price").alias("gmv"))
    )


def stored_lookups(
    t: Tables,
    dest: str,
    names: tuple[str, ...] = ("order_headers", "customers", "products"),
    rows_per_bucket: int = ROWS_PER_BUCKET,
) -> Lookups:
    """The tables that GMV totals look lines up in, stored in buckets under ``dest``; done once, not at every start.

    Monthly totals need ``order_headers`` alone, those by category also ``products`` and those by state ``customers``.
    """
    return {name: BucketedTable.create(t.table(name), name, dest, rows_per_bucket) for name in names}


def tables_for(lines: DataFrame, t: Tables, lookups: Lookups, names: tuple[str, ...], keep: Keep | None = None) -> Tables:
    """``t`` with the tables in ``names`` cut down to about the rows that ``lines`` need; tables without buckets stay whole.

    Customers are found through the orders, so ``order_headers`` comes before them in ``names``.  That
    takes several passes over the orders found; ``keep`` may persist them, so that the stored orders are read once.
    """
    for name in names:
        if name in lookups:
            keys = lines
            if name == "customers":
                is_cut = "order_headers" in lookups and "order_headers" in names
                if is_cut and keep:
                    t = t.replace(order_headers=keep(t.orders))
                keys = t.orders if is_cut else t.orders.join(lines.select("order_id"), "order_id", "left_semi")
            t = t.replace(**{name: lookups[name].matching(keys)})
    return t


def run_totals(
    lines: DataFrame,
    key: str,
    batch_gmv: Callable[[DataFrame, Keep], DataFrame],
    dest: str,
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Start a query that adds each batch's GMV per ``key`` to the totals and republishes these.

    ``batch_gmv`` gives ``key`` and ``gmv`` of a batch of lines.  What it reads several times it can
    pass to the function that it gets as well, which persists a DataFrame until the batch is done.
    """
    published = Publisher(dest)
    kept: list[Publisher] = []

    def totals_after(batch_id: int) -> str:
        return f"{checkpoint.rstrip('/')}/totals/{batch_id}"

    def add(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        persisted: list[DataFrame] = []

        def keep(rows: DataFrame) -> DataFrame:
            persisted.append(rows.persist())
            return persisted[-1]

        gmv = batch_gmv(keep(batch), keep).select(key, F.col("gmv").cast(MONEY).alias("gmv"))
        if batch_id > 0:
            gmv = gmv.unionByName(read_current_parquet(spark, totals_after(batch_id - 1), RESULT))
        own = Publisher(totals_after(batch_id))
        # One row per group fits one sorted file, which is then published as it is.
        totals = gmv.groupBy(key).agg(F.sum("gmv").cast(MONEY).alias("gmv")).coalesce(1)
        own.write(totals.sortWithinPartitions(F.asc_nulls_last(key)), RESULT)
        while persisted:
            persisted.pop().unpersist()
        published.write(read_current_parquet(spark, own.dest, RESULT), RESULT)
        # The next batch needs these totals, and this one if it has to run again those before.
        kept.append(own)
        if len(kept) > 2:
            kept.pop(0).retire(spark)

    writer = lines.writeStream.option("checkpointLocation", checkpoint).foreachBatch(add)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def live_monthly_gmv(t: Tables, lines: DataFrame, dest: str, checkpoint: str, lookups: Lookups | None = None) -> DataFrame:
    """Delivered GMV per purchase month over the streamed lines; returns the published result."""

    def batch_gmv(batch: DataFrame, keep: Keep) -> DataFrame:
        return monthly_gmv_aggregate(batch, tables_for(batch, t, lookups or {}, ("order_headers",)))

    return _finish_and_read(run_totals(lines, "month", batch_gmv, dest, checkpoint), lines.sparkSession, dest)


def live_category_gmv(t: Tables, lines: DataFrame, dest: str, checkpoint: str, lookups: Lookups | None = None) -> DataFrame:
    """Delivered GMV per category label over the streamed lines."""

    def batch_gmv(batch: DataFrame, keep: Keep) -> DataFrame:
        return category_gmv_aggregate(batch, tables_for(batch, t, lookups or {}, ("order_headers", "products")))

    return _finish_and_read(run_totals(lines, "category", batch_gmv, dest, checkpoint), lines.sparkSession, dest)


def live_state_gmv(t: Tables, lines: DataFrame, dest: str, checkpoint: str, lookups: Lookups | None = None) -> DataFrame:
    """Delivered GMV per customer state over the streamed lines."""

    def batch_gmv(batch: DataFrame, keep: Keep) -> DataFrame:
        def keep_orders(orders: DataFrame) -> DataFrame:
            return keep(orders.select("order_id", "customer_id", "order_status"))

        needed = tables_for(batch, t, lookups or {}, ("order_headers", "customers"), keep_orders)
        return state_gmv_aggregate(batch, needed)

    sold = lines.select("order_id", "price")
    return _finish_and_read(run_totals(sold, "state", batch_gmv, dest, checkpoint), lines.sparkSession, dest)


def live_payment_mix(payments: DataFrame, dest: str, checkpoint: str) -> DataFrame:
    """Count and percent of payment rows per type over the streamed payments."""
    counts = payments.groupBy("payment_type").agg(F.count(F.lit(1)).alias("cnt"))

    def finish(batch: DataFrame) -> DataFrame:
        return share_of_total(batch, "cnt", "pct", 2, 5).orderBy(F.desc("pct"), F.asc_nulls_last("payment_type"))

    return _finish_and_read(run_complete(counts, dest, checkpoint, finish), counts.sparkSession, dest)


def live_order_status_counts(orders: DataFrame, dest: str, checkpoint: str) -> DataFrame:
    """Orders per status over the streamed order rows."""
    counts = orders.groupBy("order_status").agg(F.count(F.lit(1)).alias("cnt"))

    def finish(batch: DataFrame) -> DataFrame:
        return batch.orderBy(F.desc("cnt"), F.asc_nulls_last("order_status"))

    return _finish_and_read(run_complete(counts, dest, checkpoint, finish), counts.sparkSession, dest)
