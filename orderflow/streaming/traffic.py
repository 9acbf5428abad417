"""Hourly traffic metrics for the order topic."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, window
from pyspark.sql.streaming import StreamingQuery

from orderflow.functions.times import utc_hour
from orderflow.operators.messages import decode_fields, decode_orders_without_clock_skew
from orderflow.operators.sketches import estimate_distinct
from orderflow.streaming.sinks import (
    PROCESSING_TIME_TRIGGER,
    Trigger,
    append_stream,
    merge_stream,
)


def publish_closed_hours(
    messages: DataFrame,
    table: str,
    checkpoint: str,
    trigger: Trigger = PROCESSING_TIME_TRIGGER,
    patience: str = "1 hour",
) -> StreamingQuery:
    """Append each hour's final order count once the watermark, delayed by `patience`, passes its end.

    The window's state is then evicted and its late orders are dropped. Orders timestamped after
    their arrival are ignored, as clock skew would otherwise close windows early.
    """
    counts = (
        decode_orders_without_clock_skew(messages)
        .withWatermark("ordered_at", patience)
        .groupBy(window("ordered_at", "1 hour"))
        .agg(count("*").alias("order_count"))
        .select(col("window.start").alias("hour_start"), "order_count")
    )
    return append_stream(counts, table, checkpoint, trigger)


def track_unique_orders(
    messages: DataFrame,
    table: str,
    checkpoint: str,
    trigger: Trigger = PROCESSING_TIME_TRIGGER,
) -> StreamingQuery:
    """Maintain the message count and approximate distinct order count per arrival hour.

    The state is one counter and one bounded-size sketch per hour.
    """
    hourly_counts = (
        decode_fields(messages, "order_id")
        .groupBy(utc_hour("broker_time").alias("hour_start"))
        .agg(
            count("*").alias("message_count"),
            estimate_distinct("order_id").alias("unique_orders"),
        )
    )
    return merge_stream(hourly_counts, table, ["hour_start"], checkpoint, trigger)
