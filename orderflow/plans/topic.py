"""The streaming pipeline from publishing to silver, and topic health checks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from orderflow.jobs.dead_letters import replay_dead_letters
from orderflow.jobs.silver import backfill_topic
from orderflow.lake import Lake
from orderflow.operators import topic_health
from orderflow.operators.messages import decode_messages, encode_messages
from orderflow.plans.deliveries import load_message_deliveries, catch_up
from orderflow.schemas import MESSAGE_FIELDS, MESSAGE_POSITION_COLUMNS
from orderflow.settings import (
    INGEST_CATCH_UP,
    INGEST_CHECKPOINT,
    INGEST_TABLE,
    INGEST_TOPIC,
)
from orderflow.sources import shop
from orderflow.sources.tables import read_table
from orderflow.sources.topics import FolderTopic, open_topic
from orderflow.streaming import ingest
from orderflow.streaming.sinks import (
    AVAILABLE_NOW_TRIGGER,
    PROCESSING_TIME_TRIGGER,
    running,
)


def publish_order_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the stored streamed orders and return each raw message with its decoded fields."""
    topic = FolderTopic(spark, Lake.scratch(spark).topic)
    topic.publish(_encode_stored_orders(spark, data_dir))
    messages = topic.read().withColumn("message", col("payload").cast("string"))
    return decode_messages(messages, keep=["message"])


def publish_and_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the stored streamed orders while ingestion is running and return the silver table."""
    lake = Lake.scratch(spark)
    topic = FolderTopic(spark, lake.topic)
    with running(ingest.start_topic_ingest(topic, lake.stream_silver, lake.checkpoint)):
        topic.publish(_encode_stored_orders(spark, data_dir))
    return read_table(spark, lake.stream_silver)


def stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the whole captured topic into silver, one row per message."""
    return catch_up(
        ingest.ingest_orders, shop.stream(spark, data_dir, "order_messages")
    )


def stream_ingest_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return silver after three runs sharing a checkpoint: one per week, then one with no new data."""
    return _ingest_in_runs(
        spark, [*load_message_deliveries(spark, data_dir), None], "earliest"
    )


def stream_ingest_from_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Start from the latest offsets to skip week one, then restart and ingest week two."""
    return _ingest_in_runs(spark, [*load_message_deliveries(spark, data_dir)], "latest")


def broker_live_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the configured live topic into silver and return the table once the query stops.

    The topic, table and checkpoint come from the `spark.orderflow.ingest.*` settings. Broker and
    object store credentials also come from the Spark configuration. If no topic is set, the same
    job runs against a file-backed topic until all captured messages have been replayed.
    """
    metadata_columns = [*MESSAGE_POSITION_COLUMNS, "broker_time"]
    if address := spark.conf.get(INGEST_TOPIC, None):
        silver_path = spark.conf.get(INGEST_TABLE)
        checkpoint = spark.conf.get(INGEST_CHECKPOINT)
        catch_up_only = spark.conf.get(INGEST_CATCH_UP, "false").lower() == "true"
        trigger = AVAILABLE_NOW_TRIGGER if catch_up_only else PROCESSING_TIME_TRIGGER
        topic = open_topic(spark, address)
        ingest.start_topic_ingest(
            topic, silver_path, checkpoint, trigger, keep=metadata_columns
        ).awaitTermination()
        return read_table(spark, silver_path)

    lake = Lake.scratch(spark)
    folder_topic = FolderTopic(spark, lake.topic)
    with running(
        ingest.start_topic_ingest(
            folder_topic, lake.stream_silver, lake.checkpoint, keep=metadata_columns
        )
    ):
        for messages in load_message_deliveries(spark, data_dir):
            folder_topic.feed.deliver(messages)
    return read_table(spark, lake.stream_silver)


def stream_dedup_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the topic into silver, deduplicating by order ID."""
    messages = shop.stream(spark, data_dir, "order_messages")
    return catch_up(ingest.ingest_unique_orders, messages).drop(ingest.FIRST_SEEN)


def stream_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest valid orders and return the dead letters with their rejection reasons."""
    messages = shop.stream(spark, data_dir, "order_messages")
    dead_letters = catch_up(
        ingest.ingest_valid_orders, messages, Lake.scratch(spark).stream_silver
    )
    return dead_letters.select(*MESSAGE_POSITION_COLUMNS, "broker_time", "reason")


def dead_letter_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the topic, replay repairable dead letters into silver, and return all dead letters."""
    lake = Lake.scratch(spark)
    table_paths = lake.stream_silver, lake.path("silver/dead_letters")
    messages = shop.stream(spark, data_dir, "order_messages")
    query = ingest.ingest_valid_orders(
        messages, *table_paths, lake.checkpoint, AVAILABLE_NOW_TRIGGER
    )
    query.awaitTermination()
    replay_results = replay_dead_letters(
        spark, *table_paths, lake.path("checkpoints/replays")
    )
    return replay_results.select(*MESSAGE_POSITION_COLUMNS, "repaired", *MESSAGE_FIELDS)


def topic_backfill_with_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the whole topic in one batch, preserving the raw payloads of corrupt messages."""
    return backfill_topic(
        shop.order_messages(spark, data_dir), Lake.scratch(spark).stream_silver
    )


def topic_offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the offset ranges missing from the captured topic."""
    return topic_health.find_offset_gaps(shop.order_messages(spark, data_dir))


def ingest_lag_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly statistics on the lag between event time and broker time."""
    return topic_health.compute_hourly_lag(shop.order_messages(spark, data_dir))


def topic_disorder_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute out-of-order event statistics for each topic partition."""
    return topic_health.compute_out_of_order_stats(shop.order_messages(spark, data_dir))


def topic_retry_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report resent orders per day, with retry delay and how many had a changed payload."""
    return topic_health.compute_retry_stats(shop.order_messages(spark, data_dir))


def _encode_stored_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    orders = shop.streamed_orders(spark, data_dir)
    return encode_messages(orders.withColumnRenamed("order_time", "timestamp"))


def _ingest_in_runs(
    spark: SparkSession, deliveries: list[DataFrame | None], starting: str
) -> DataFrame:
    lake = Lake.scratch(spark)
    topic = FolderTopic(spark, lake.topic)
    for messages in deliveries:
        if messages is not None:
            topic.feed.deliver(messages)
        ingest.start_topic_ingest(
            topic,
            lake.stream_silver,
            lake.checkpoint,
            AVAILABLE_NOW_TRIGGER,
            starting,
            MESSAGE_POSITION_COLUMNS,
        ).awaitTermination()
    return read_table(spark, lake.stream_silver)
