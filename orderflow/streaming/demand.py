"""Streaming demand metrics: trending products, demand spikes and frequent products."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bool_or,
    col,
    count_if,
    explode,
    lit,
    posexplode,
    timestamp_seconds,
)
from pyspark.sql.streaming import StreamingQuery

from orderflow.functions.times import DAY, HOUR, time_bucket
from orderflow.operators.messages import decode_fields, decode_timestamped_orders
from orderflow.operators.ranking import ranking_order, get_top_n_per_group
from orderflow.operators.sketches import (
    DEFAULT_COUNTER_CAPACITY,
    update_product_counters,
)
from orderflow.sources.versioned import TOMBSTONE_COLUMN
from orderflow.streaming.sinks import PROCESSING_TIME_TRIGGER, Trigger, merge_stream

_HOURS_PER_DAY = DAY // HOUR


def track_trending_products(
    messages: DataFrame,
    table: str,
    checkpoint: str,
    trigger: Trigger = PROCESSING_TIME_TRIGGER,
    count: int = 3,
    length: str = "1 hour",
    step: str = "15 minutes",
) -> StreamingQuery:
    """Maintain the top `count` products by order count per sliding window, including late orders.

    Counts only increase, so a window's new top N must come from its previous top N and the products
    updated in the batch. Only those candidates are ranked.
    """
    window = F.window("ordered_at", length, step)
    counts = (
        _decode_product_orders(messages)
        .groupBy(window.start.alias("window_start"), "product_name")
        .agg(F.count("*").alias("order_count"))
    )

    def get_top_products(df: DataFrame) -> DataFrame:
        return get_top_n_per_group(
            df, ["window_start"], ranking_order("order_count"), count
        )

    def update_top_products(
        updates: DataFrame, existing: DataFrame | None
    ) -> DataFrame:
        if existing is None:
            return get_top_products(updates)
        candidates = (
            get_top_products(updates)
            .withColumn("changed", lit(True))
            .unionByName(existing.withColumn("changed", lit(False)))
            .withColumn(
                "changed", bool_or("changed").over(Window.partitionBy("window_start"))
            )
            .where("changed")
            .groupBy("window_start", "product_name")
            .agg(F.max("order_count").alias("order_count"))
        )
        return get_top_products(candidates)

    return merge_stream(
        counts, table, ["window_start"], checkpoint, trigger, update_top_products
    )


def track_demand_spikes(
    messages: DataFrame,
    table: str,
    checkpoint: str,
    trigger: Trigger = PROCESSING_TIME_TRIGGER,
    min_orders: int = 5,
    factor: int = 4,
) -> StreamingQuery:
    """Flag hours where a product's order count exceeds `factor` times its prior 24-hour mean.

    The hour must have at least `min_orders` orders. Late orders can update or retract alerts. State
    is keyed by product and day, and holds hourly counts for that day and the previous one, which is
    all that the day's alerts depend on.
    """
    order_day = time_bucket("ordered_at", DAY)
    hour = col("hour")
    hourly_counts = array(
        *(count_if(hour == offset) for offset in range(-_HOURS_PER_DAY, _HOURS_PER_DAY))
    )
    counts_by_day = (
        _decode_product_orders(messages)
        .withColumn("day", explode(array(order_day, order_day + 1)))
        .withColumn(
            "hour", time_bucket("ordered_at", HOUR) - col("day") * _HOURS_PER_DAY
        )
        .groupBy("product_name", "day")
        .agg(hourly_counts.alias("counts"))
    )
    current_counts = posexplode(
        F.slice("counts", _HOURS_PER_DAY + 1, _HOURS_PER_DAY)
    ).alias("hour", "order_count")
    trailing_counts = F.slice("counts", hour + 1, _HOURS_PER_DAY)
    trailing_total = aggregate(
        trailing_counts, lit(0).cast("bigint"), lambda total, count: total + count
    )
    alerts = (
        counts_by_day.select("*", current_counts)
        .where(col("order_count") >= min_orders)
        .select(
            "product_name",
            timestamp_seconds(col("day") * DAY + hour * HOUR).alias("hour_start"),
            "order_count",
            trailing_total.alias("earlier_count"),
        )
        .withColumn(
            TOMBSTONE_COLUMN,
            _HOURS_PER_DAY * col("order_count") <= factor * col("earlier_count"),
        )
    )
    return merge_stream(
        alerts, table, ["product_name", "hour_start"], checkpoint, trigger
    )


def track_frequent_products(
    messages: DataFrame,
    table: str,
    checkpoint: str,
    trigger: Trigger = PROCESSING_TIME_TRIGGER,
    capacity: int = DEFAULT_COUNTER_CAPACITY,
) -> StreamingQuery:
    """Maintain a heavy-hitters sketch of `capacity` counters, for use by `find_frequent_products`.

    The sketch is the only state, regardless of product cardinality.
    """

    def update_sketch(orders: DataFrame, existing: DataFrame | None) -> DataFrame:
        return update_product_counters(orders, existing, capacity)

    products = decode_fields(messages, "product_name")
    return merge_stream(products, table, [], checkpoint, trigger, update_sketch)


def _decode_product_orders(messages: DataFrame) -> DataFrame:
    return decode_timestamped_orders(messages, "product_name").where(
        col("product_name").isNotNull()
    )
