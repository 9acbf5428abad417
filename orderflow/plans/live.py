"""Streaming reports, each run until it has processed the full dataset."""

from pyspark.sql import DataFrame, SparkSession

from orderflow.lake import Lake
from orderflow.operators.sketches import find_frequent_products
from orderflow.plans.deliveries import load_message_deliveries, catch_up
from orderflow.sources import shop
from orderflow.sources.tables import read_table
from orderflow.sources.topics import FolderTopic
from orderflow.streaming import confirmations, demand, orders, revenue, traffic
from orderflow.streaming.sinks import AVAILABLE_NOW_TRIGGER


def stream_gold_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic into silver and aggregate revenue per product."""
    messages = shop.stream(spark, data_dir, "order_messages")
    return catch_up(
        revenue.track_product_revenue, messages, Lake.scratch(spark).stream_silver
    )


def stream_hourly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate hourly revenue per product, updating past hours for late-arriving orders."""
    return catch_up(
        revenue.track_hourly_revenue, shop.stream(spark, data_dir, "order_messages")
    )


def stream_category_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily orders, units and revenue per catalog category."""
    messages = shop.stream(spark, data_dir, "order_messages")
    return catch_up(
        revenue.track_category_revenue, messages, shop.product_catalog(spark, data_dir)
    )


def stream_closed_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish final hourly order counts, allowing one hour for late-arriving orders.

    The result depends on arrival order, so messages are published to a topic in weekly batches.
    """
    lake = Lake.scratch(spark)
    topic = FolderTopic(spark, lake.topic)
    messages = topic.subscribe(lake.checkpoint, in_order=True)
    for batch in load_message_deliveries(spark, data_dir):
        topic.feed.deliver(batch)
        query = traffic.publish_closed_hours(
            messages, lake.gold, lake.checkpoint, AVAILABLE_NOW_TRIGGER
        )
        query.awaitTermination()
    return read_table(spark, lake.gold)


def stream_approx_unique_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count messages and approximate distinct orders per hour to show the duplicate rate."""
    return catch_up(
        traffic.track_unique_orders, shop.stream(spark, data_dir, "order_messages")
    )


def stream_trending_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the three most ordered products in a one-hour window sliding every 15 minutes."""
    return catch_up(
        demand.track_trending_products, shop.stream(spark, data_dir, "order_messages")
    )


def stream_demand_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect hourly demand spikes per product relative to the preceding day."""
    return catch_up(
        demand.track_demand_spikes, shop.stream(spark, data_dir, "order_messages")
    )


def stream_frequent_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which products have at least 1% of orders using a fixed-size Misra-Gries summary."""
    messages = shop.stream(spark, data_dir, "order_messages")
    return find_frequent_products(catch_up(demand.track_frequent_products, messages))


def stream_match_landed_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join topic orders to the files that confirm them within an hour, keeping unmatched orders."""
    messages = shop.stream(spark, data_dir, "order_messages")
    files = shop.stream(spark, data_dir, "order_files")
    return catch_up(confirmations.track_confirmations, messages, files)


def stream_customer_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each customer's orders, splitting on inactivity gaps longer than 30 minutes."""
    sessions = catch_up(
        orders.track_sessions, shop.stream(spark, data_dir, "order_history")
    )
    return sessions.drop(*orders.SESSION_DAY_COLUMNS)


def stream_order_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the current status and price of each changed order."""
    return catch_up(
        orders.track_order_state, shop.stream(spark, data_dir, "order_changes")
    )
