"""Write order lines and payments without copies and orphans; quarantine the rest with a reason."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agora.model import PRIMARY_KEYS, Tables
from agora.sources.storage import current_path, data_path, new_version, publish

FACT_TABLES = ("order_items", "order_payments")
RESULT_SCHEMA = (
    "table_name string, n_rows bigint, n_copies bigint, n_clean bigint, n_orphan bigint, n_key_conflict bigint"
)


def classify(t: Tables, name: str) -> DataFrame:
    """Distinct rows of fact table ``name`` with ``reason``: null (clean), 'orphan' or 'key_conflict'.

    Exact copies collapse in ``distinct`` (nulls compare equal), which is a
    partial aggregate, so heavily re-sent rows are combined map-side.  An
    orphan has no order with its order_id; a key conflict shares its key with
    another distinct row.  Both checks work on per-key aggregates.
    """
    keys = list(PRIMARY_KEYS[name])
    rows = t.table(name).distinct()
    per_key = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("__versions"))
    per_key = per_key.select(*[F.col(k).alias(f"__k_{k}") for k in keys], "__versions")
    orders = t.orders.select(F.col("order_id").alias("__order"), F.lit(True).alias("__known"))
    tagged = rows.join(per_key, [rows[k].eqNullSafe(per_key[f"__k_{k}"]) for k in keys], "left").join(
        orders, rows["order_id"] == orders["__order"], "left"
    )
    reason = (
        F.when(F.col("__known").isNull(), F.lit("orphan"))
        .when(F.col("__versions") > 1, F.lit("key_conflict"))
        .otherwise(F.lit(None).cast("string"))
    )
    return tagged.select(*rows.columns, reason.alias("reason"))


def clean_fact_tables(t: Tables, dest: str) -> DataFrame:
    """Write clean lines and payments plus a quarantine per table as a new version under ``dest``.

    The input tables are only read.  Returns per table: input rows, copies
    dropped, clean rows, orphans and key conflicts, counted from the written
    tables; ``n_rows = n_copies + n_clean + n_orphan + n_key_conflict``.
    """
    spark = t.spark
    version = new_version()
    root = data_path(dest, version)
    for name in FACT_TABLES:
        # One pass writes both outputs: the clean rows land in the null
        # ``reason`` partition, quarantined rows in one partition per reason.
        classify(t, name).write.mode("errorifexists").partitionBy("reason").parquet(f"{root}/{name}_classified")
    publish(spark, dest, version)
    results = []
    for name in FACT_TABLES:
        written = spark.read.schema(classify(t, name).schema).parquet(f"{root}/{name}_classified")
        counts = written.groupBy("reason").count().collect()  # at most three rows
        by_reason = {r["reason"]: r["count"] for r in counts}
        n_rows = t.table(name).count()
        n_clean = by_reason.get(None, 0)
        n_orphan = by_reason.get("orphan", 0)
        n_conflict = by_reason.get("key_conflict", 0)
        results.append((name, n_rows, n_rows - n_clean - n_orphan - n_conflict, n_clean, n_orphan, n_conflict))
    return spark.createDataFrame(results, RESULT_SCHEMA)


def clean_rows(spark: SparkSession, dest: str, name: str) -> DataFrame:
    """The clean rows of fact table ``name`` from the current version under ``dest``."""
    written = spark.read.parquet(f"{current_path(spark, dest)}/{name}_classified")
    return written.where(F.col("reason").isNull()).drop("reason")


def quarantined_rows(spark: SparkSession, dest: str, name: str) -> DataFrame:
    """Orphans and key conflicts of fact table ``name`` with their reason."""
    written = spark.read.parquet(f"{current_path(spark, dest)}/{name}_classified")
    return written.where(F.col("reason").isNotNull())

