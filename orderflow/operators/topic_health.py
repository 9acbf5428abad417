"""Health metrics for the order topic: offset gaps, lag, out-of-order events and retries."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    greatest,
    lit,
    struct,
    to_json,
    unix_seconds,
    xxhash64,
)

from orderflow.functions.times import DAY, HOUR, MINUTE, utc_date, utc_hour
from orderflow.operators.gaps import find_missing_ranges
from orderflow.operators.messages import (
    decode_messages,
    decode_orders_without_clock_skew,
    decode_timestamped_orders,
)
from orderflow.operators.ordered_groups import OrderedGroups
from orderflow.operators.quantiles import compute_exact_percentiles
from orderflow.schemas import MESSAGE_POSITION_COLUMNS
from orderflow.sources.scratch import materialize


def find_offset_gaps(messages: DataFrame) -> DataFrame:
    """Find the missing offset ranges in each partition and the time at which messages resumed."""
    positions = messages.select(
        *MESSAGE_POSITION_COLUMNS, col("broker_time").alias("resumed_at")
    )
    return find_missing_ranges(positions, ["msg_partition"], "msg_offset").select(
        "msg_partition", "first_missing", "last_missing", "missing_count", "resumed_at"
    )


def compute_hourly_lag(messages: DataFrame) -> DataFrame:
    """Compute exact percentiles of event-to-broker lag, in seconds, per arrival hour."""
    lags = decode_timestamped_orders(messages).select(
        utc_hour("broker_time").alias("hour_start"),
        (unix_seconds("broker_time") - unix_seconds("ordered_at")).alias("lag"),
    )
    percentiles = {"p50_lag": 50, "p95_lag": 95, "p99_lag": 99, "max_lag": 100}
    lag_stats = compute_exact_percentiles(lags, ["hour_start"], "lag", percentiles)
    return lag_stats.withColumnRenamed("value_count", "order_count")


def compute_out_of_order_stats(messages: DataFrame) -> DataFrame:
    """Compute out-of-order event counts and the maximum delay in seconds for each partition.

    Delay is measured against the latest event time at any preceding offset. A watermark would
    treat only the orders whose delay exceeds its threshold as late.
    """
    orders = decode_orders_without_clock_skew(messages).select(
        *MESSAGE_POSITION_COLUMNS, unix_seconds("ordered_at").alias("second")
    )
    partitions = OrderedGroups.in_blocks(
        materialize(orders), ["msg_partition"], "msg_offset"
    )
    delay = greatest(col("newest") - col("second"), lit(0))
    return (
        partitions.with_preceding("newest", F.max, "second")
        .rows()
        .groupBy("msg_partition")
        .agg(
            count("*").alias("order_count"),
            count_if(delay > MINUTE).alias("over_minute"),
            count_if(delay > HOUR).alias("over_hour"),
            count_if(delay > DAY).alias("over_day"),
            F.max(delay).alias("max_delay"),
        )
    )


def compute_retry_stats(messages: DataFrame) -> DataFrame:
    """Compute duplicate order counts and the maximum retry delay in seconds by first arrival date.

    `altered_orders` counts ids with conflicting content, where it matters which duplicate is kept.
    """
    content_hash = xxhash64(
        to_json(struct("product_name", "price", "quantity", "timestamp"))
    )
    orders = (
        decode_messages(messages, keep=["broker_time"])
        .where(col("order_id").isNotNull())
        .withColumn("content", content_hash)
        .groupBy("order_id")
        .agg(
            count("*").alias("copies"),
            F.min("broker_time").alias("first_at"),
            F.max("broker_time").alias("last_at"),
            (F.min("content") < F.max("content")).alias("altered"),
        )
    )
    return orders.groupBy(utc_date("first_at").alias("arrival_date")).agg(
        count("*").alias("order_count"),
        count_if(col("copies") > 1).alias("repeated_orders"),
        count_if("altered").alias("altered_orders"),
        F.sum(col("copies") - 1).alias("extra_messages"),
        F.max(unix_seconds("last_at") - unix_seconds("first_at")).alias(
            "max_retry_delay"
        ),
    )
