"""Merge changed and new order rows into the stored order table by order_id."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agora.model import SCHEMAS
from agora.sources.storage import current_path, data_path, new_version, publish

TABLE = "order_headers"


def merge_orders(spark: SparkSession, dest: str, batch: DataFrame) -> DataFrame:
    """Upsert ``batch`` into the current order table under ``dest`` and publish the result.

    A stored row whose order_id is in the batch is replaced by the batch row
    as a whole; batch rows with new ids are inserted; all other rows stay.
    The merged table is written as a new version and published only after it
    has committed, so readers keep the previous table if the merge fails.
    Running the same batch again yields the same table.  Returns the merged
    table read back.  The batch must hold each order_id at most once.

    Planned as an anti join of the stored rows against the batch ids plus a
    union with the batch: a shuffle of the stored table by order_id, or a
    broadcast of the batch ids when the planner finds them small.
    """
    fields = SCHEMAS[TABLE].fields
    batch = batch.select(*[F.col(f.name).cast(f.dataType) for f in fields])
    repeated = batch.groupBy("order_id").count().where(F.col("count") > 1).limit(1).count()
    if repeated or batch.where(F.col("order_id").isNull()).limit(1).count():
        raise ValueError("the batch holds a null or repeated order_id")
    stored = spark.read.schema(SCHEMAS[TABLE]).parquet(f"{current_path(spark, dest)}/{TABLE}")
    kept = stored.join(batch.select("order_id"), "order_id", "left_anti")
    merged = kept.unionByName(batch)
    version = new_version()
    path = f"{data_path(dest, version)}/{TABLE}"
    merged.write.mode("errorifexists").parquet(path)
    publish(spark, dest, version)
    return spark.read.schema(SCHEMAS[TABLE]).parquet(path)


def publish_orders(spark: SparkSession, dest: str, orders: DataFrame) -> str:
    """Write ``orders`` as the first (or a replacing) version of the order table under ``dest``."""
    version = new_version()
    orders.select(*[F.col(f.name).cast(f.dataType) for f in SCHEMAS[TABLE].fields]).write.mode(
        "errorifexists"
    ).parquet(f"{data_path(dest, version)}/{TABLE}")
    publish(spark, dest, version)
    return version
