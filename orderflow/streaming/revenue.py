"""Streaming revenue reports, updated incrementally as orders arrive.

No watermark is set, so late orders are never dropped. The state holds one entry per report row,
and each micro-batch writes only the rows that it updated.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count
from pyspark.sql.streaming import StreamingQuery

from orderflow.functions.times import utc_date, utc_hour
from orderflow.jobs.gold import REVENUE_KEYS, add_to_revenue
from orderflow.operators.messages import decode_messages, decode_timestamped_orders
from orderflow.operators.revenue import aggregate_revenue, unit_measures
from orderflow.sources.tables import replace_table
from orderflow.streaming.sinks import (
    PROCESSING_TIME_TRIGGER,
    Trigger,
    get_batch_load_id,
    for_each_batch,
    merge_stream,
    open_stream_table,
)


def track_product_revenue(
    messages: DataFrame,
    silver: str,
    gold: str,
    checkpoint: str,
    trigger: Trigger = PROCESSING_TIME_TRIGGER,
) -> StreamingQuery:
    """Write each batch to a `batch_no` partition in silver, then add it to the gold revenue totals."""
    report = open_stream_table(messages.sparkSession, gold, REVENUE_KEYS, checkpoint)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not report.holds(get_batch_load_id(batch_id)):
            new_orders = replace_table(batch_df, f"{silver}/batch_no={batch_id}")
            add_to_revenue(
                report, new_orders, get_batch_load_id(batch_id), order_id="order_id"
            )

    return for_each_batch(decode_messages(messages), write_batch, checkpoint, trigger)


def track_hourly_revenue(
    messages: DataFrame,
    gold: str,
    checkpoint: str,
    trigger: Trigger = PROCESSING_TIME_TRIGGER,
) -> StreamingQuery:
    """Maintain revenue and order count per product and event-time hour (UTC)."""
    orders = decode_timestamped_orders(messages, "order_id", "product_name", "price")
    orders = orders.withColumn("hour_start", utc_hour("ordered_at"))
    keys = ["hour_start", "product_name"]
    totals = aggregate_revenue(orders, keys, order_id="order_id")
    return merge_stream(totals, gold, keys, checkpoint, trigger)


def track_category_revenue(
    messages: DataFrame,
    catalog: DataFrame,
    gold: str,
    checkpoint: str,
    trigger: Trigger = PROCESSING_TIME_TRIGGER,
) -> StreamingQuery:
    """Maintain daily order count, units and revenue (price * quantity) by category (null if unknown)."""
    keys = ["order_date", "category"]
    totals = (
        decode_timestamped_orders(messages, "product_name", "price", "quantity")
        .join(catalog.select("product_name", "category"), "product_name", "left")
        .withColumn("order_date", utc_date("ordered_at"))
        .groupBy(*keys)
        .agg(count("*").alias("order_count"), *unit_measures())
        .select(*keys, "order_count", "total_units", "total_revenue")
    )
    return merge_stream(totals, gold, keys, checkpoint, trigger)
