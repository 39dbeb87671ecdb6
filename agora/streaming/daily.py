"""Orders per purchase day from an order stream, with a lateness allowance."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from agora.functions.measures import duration_micros


def _epoch() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def wall_clock_instant(ts: Column) -> Column:
    """The instant whose UTC wall clock equals the zone-less time ``ts``.

    Watermarks need a zoned TIMESTAMP; mapping through UTC keeps day
    boundaries equal to the stored wall-clock days whatever the session zone.
    """
    return F.timestamp_micros(duration_micros(_epoch(), ts).cast("bigint"))


def instant_wall_clock(ts: Column) -> Column:
    """Inverse of :func:`wall_clock_instant`."""
    seconds = (F.unix_micros(ts).cast("decimal(20,0)") / F.lit(1_000_000)).cast("decimal(18,6)")
    return _epoch() + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), seconds)


def daily_order_counts(orders: DataFrame, lateness: str = "2 days") -> DataFrame:
    """Streaming count of orders per purchase day, closing each day after ``lateness``.

    The watermark trails the latest purchase time seen by ``lateness``; a day
    is emitted once the watermark passes its end, and rows arriving after
    that are dropped.  Orders without a purchase time are not counted.  State
    holds only the days still open.
    """
    events = orders.where(F.col("order_purchase_timestamp").isNotNull()).select(
        wall_clock_instant(F.col("order_purchase_timestamp")).alias("event_time")
    )
    return (
        events.withWatermark("event_time", lateness)
        .groupBy(F.window("event_time", "1 day"))
        .agg(F.count(F.lit(1)).alias("n_orders"))
        .select(F.to_date(instant_wall_clock(F.col("window.start"))).alias("day"), "n_orders")
    )


def start_daily_counts(
    orders: DataFrame, store: str, checkpoint: str, lateness: str = "2 days", available_now: bool = True
) -> StreamingQuery:
    """Append each closed day's count to the Parquet table at ``store``."""
    writer = (
        daily_order_counts(orders, lateness)
        .writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start(store)
