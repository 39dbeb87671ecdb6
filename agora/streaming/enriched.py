"""Join order lines to their orders while both arrive as streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from agora.model import SCHEMAS

LINE = ("order_id", "order_item_id", "product_id", "seller_id", "price", "freight_value")
ORDER = ("order_status", "order_purchase_timestamp")


def start_enriched_lines(
    lines: DataFrame, orders: DataFrame, store: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Append every line with its order's status and purchase time to ``store``, once both have arrived.

    A line may come any time before or after its order.  So both wait in the
    query's state without an end, and the state grows with the tables: on a cluster
    set Spark's RocksDB state store, which keeps it on disk.  The checkpoint holds state
    and progress; after a restart each joined line is still stored once.
    """
    known = orders.select(F.col("order_id").alias("__order"), *ORDER)
    joined = lines.select(*LINE).join(known, F.col("order_id") == F.col("__order")).select(*LINE, *ORDER)
    writer = joined.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer).start(store)


def enriched_lines(spark: SparkSession, store: str) -> DataFrame:
    """The joined lines stored so far."""
    fields = {f.name: f for table in ("order_items", "order_headers") for f in SCHEMAS[table].fields}
    return spark.read.schema(StructType([fields[c] for c in (*LINE, *ORDER)])).parquet(store)
