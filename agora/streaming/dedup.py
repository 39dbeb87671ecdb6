"""Store each distinct order line once, however often it is re-sent."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from agora.model import SCHEMAS


def start_line_dedup(lines: DataFrame, store: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append each distinct line of the ``lines`` stream to the Parquet table at ``store`` once.

    ``dropDuplicates`` over all columns (nulls compare equal) remembers the
    lines already emitted in the state store, across batches and restarts;
    the file sink commits each batch exactly once through its metadata log,
    and the checkpoint records progress.  State holds one entry per distinct
    line, partitioned over the shuffle partitions by a hash of the whole row;
    for very large streams use the RocksDB state store provider so state
    lives on local disk rather than in executor memory.
    """
    writer = (
        lines.dropDuplicates()
        .writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start(store)


def stored_lines(spark: SparkSession, store: str) -> DataFrame:
    """The lines stored by the dedup job (read through the sink's commit log)."""
    return spark.read.schema(SCHEMAS["order_items"]).parquet(store)
