"""Streaming reconciliation of topic orders against order files.

A message is written immediately as unmatched, and that row is replaced when a file confirms it. A
stream-stream outer join would delay unmatched rows until the watermark passes and drop late data.
Instead, arrivals from both streams are logged in the checkpoint directory, partitioned by hour,
and each micro-batch looks up its order IDs in the neighboring hourly partitions.
"""

from datetime import timedelta
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.streaming import StreamingQuery

from orderflow.functions.times import HOUR, time_bucket
from orderflow.operators.matching import MATCH_TOLERANCE, match_messages_to_lines
from orderflow.operators.messages import decode_fields
from orderflow.operators.order_lines import parse_raw_orders
from orderflow.schemas import MESSAGE_POSITION_COLUMNS, Field
from orderflow.sources.scratch import staged
from orderflow.sources.versioned import VersionedTable
from orderflow.streaming.sinks import (
    PROCESSING_TIME_TRIGGER,
    Trigger,
    get_batch_load_id,
    for_each_batch,
    open_stream_table,
)


def track_confirmations(
    messages: DataFrame,
    files: DataFrame,
    table: str,
    checkpoint: str,
    trigger: Trigger = PROCESSING_TIME_TRIGGER,
    tolerance: timedelta = MATCH_TOLERANCE,
) -> StreamingQuery:
    """Match each topic order to the file lines with the same ID that landed within `tolerance`."""
    spark = messages.sparkSession
    matches = open_stream_table(spark, table, MESSAGE_POSITION_COLUMNS, checkpoint)
    arrival_log = open_stream_table(
        spark, f"{checkpoint}/arrivals", [], checkpoint, ["hour"]
    )

    def match_batch(batch_df: DataFrame, batch_id: int) -> None:
        load_id = get_batch_load_id(batch_id)
        if matches.holds(load_id):
            return
        hour = time_bucket(coalesce("broker_time", "landed_at"), HOUR)
        with staged(batch_df.withColumn("hour", hour)) as arrivals:
            if not arrival_log.holds(load_id):
                arrival_log.merge(
                    arrivals.withColumn("batch_no", lit(batch_id).cast("bigint")),
                    load_id,
                )
            matches.merge(
                _recompute_matches(arrivals, arrival_log, batch_id, tolerance), load_id
            )

    return for_each_batch(
        _union_arrivals(messages, files), match_batch, checkpoint, trigger
    )


def _union_arrivals(messages: DataFrame, files: DataFrame) -> DataFrame:
    """Union the order IDs from both streams, each with either a broker or a landing timestamp."""
    topic_orders = decode_fields(messages, "order_id")
    lines = parse_raw_orders(files, [Field("order_id", "order_id")])
    file_orders = lines.select("order_id", "file_name", "landed_at")
    return topic_orders.unionByName(file_orders, allowMissingColumns=True).where(
        col("order_id").isNotNull()
    )


def _recompute_matches(
    batch_df: DataFrame,
    arrival_log: VersionedTable,
    batch_id: int,
    tolerance: timedelta,
) -> DataFrame:
    """Return all match rows for the batch's messages and earlier ones its file lines may confirm."""
    is_message = col("broker_time").isNotNull()
    messages = batch_df.where(is_message)
    lines = batch_df.where(~is_message)
    if batch_id > 0:
        tolerance_hours = ceil(tolerance / timedelta(hours=1))
        batch_hours = batch_df.select("hour", is_message).distinct().collect()

        def expand_hours(hours: set[int]) -> set[int]:
            return {
                hour + offset
                for hour in hours
                for offset in range(-tolerance_hours, tolerance_hours + 1)
            }

        def lookup_arrivals(hours: set[int], orders: DataFrame) -> DataFrame:
            arrivals = arrival_log.read(col("hour").isin(sorted(hours)))
            return arrivals.join(orders.select("order_id"), "order_id", "left_semi")

        message_hours = expand_hours(
            {hour for hour, from_topic in batch_hours if not from_topic}
        )
        prior_messages = lookup_arrivals(message_hours, lines).where(
            is_message & (col("batch_no") < batch_id)
        )
        messages = messages.unionByName(prior_messages.drop("batch_no"))
        line_hours = expand_hours(
            message_hours | {hour for hour, from_topic in batch_hours if from_topic}
        )
        lines = lookup_arrivals(line_hours, batch_df).where(~is_message)
    topic_orders = messages.select(*MESSAGE_POSITION_COLUMNS, "order_id", "broker_time")
    return match_messages_to_lines(topic_orders, lines, tolerance)
