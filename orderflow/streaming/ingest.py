"""Streaming ingestion from the order topic into the silver layer."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp, struct, unix_millis, when
from pyspark.sql.streaming import StreamingQuery

from orderflow.operators.messages import decode_messages, validate_messages
from orderflow.schemas import MESSAGE_FIELDS, MESSAGE_POSITION_COLUMNS
from orderflow.sources.folders import Folder
from orderflow.sources.scratch import cached
from orderflow.sources.tables import replace_table
from orderflow.sources.topics import Topic
from orderflow.streaming.sinks import (
    PROCESSING_TIME_TRIGGER,
    Trigger,
    append_stream,
    for_each_batch,
    validate_checkpoint,
)

# Partition column for deduplicated orders: start time of their first batch, in epoch milliseconds.
FIRST_SEEN = "first_seen"


def ingest_orders(
    messages: DataFrame,
    silver: str,
    checkpoint: str,
    trigger: Trigger = PROCESSING_TIME_TRIGGER,
    keep: Sequence[str] = (),
) -> StreamingQuery:
    """Append one row per message to silver, retaining the message columns in `keep`. Stateless."""
    return append_stream(decode_messages(messages, keep), silver, checkpoint, trigger)


def start_topic_ingest(
    topic: Topic,
    silver: str,
    checkpoint: str,
    trigger: Trigger = PROCESSING_TIME_TRIGGER,
    starting: str = "latest",
    keep: Sequence[str] = (),
) -> StreamingQuery:
    """Subscribe to the topic and ingest it. A new query begins at the `starting` offsets."""
    return ingest_orders(
        topic.subscribe(checkpoint, starting), silver, checkpoint, trigger, keep
    )


def ingest_unique_orders(
    messages: DataFrame,
    silver: str,
    checkpoint: str,
    trigger: Trigger = PROCESSING_TIME_TRIGGER,
) -> StreamingQuery:
    """Deduplicate by order ID into silver, keeping the first message by broker time and position.

    `dropDuplicates` would keep whichever duplicate it processes first, which depends on batching.
    Duplicates can arrive arbitrarily late, so the state holds one entry for every ID.

    Silver is plain Parquet, partitioned by batch start time. Later duplicates cause no writes. A
    partition is rewritten only when an out-of-order message precedes the stored one.
    """
    spark = messages.sparkSession
    if Folder(spark, silver).names():
        validate_checkpoint(spark, checkpoint, silver)
    sort_columns = ["broker_time", *MESSAGE_POSITION_COLUMNS]
    value_columns = [name for name in MESSAGE_FIELDS if name != "order_id"]
    deduplicated = (
        decode_messages(messages, keep=sort_columns)
        .where(col("order_id").isNotNull())
        # Spark checkpoints each batch's timestamp, so this is deterministic on replay.
        .withColumn("seen", unix_millis(current_timestamp()))
        .groupBy("order_id")
        .agg(
            F.min(struct(*sort_columns, "seen", *value_columns)).alias("first"),
            F.min("seen").alias(FIRST_SEEN),
            F.max("seen").alias("now"),
        )
        .where(col("first.seen") == col("now"))
        .select(
            "order_id", *(f"first.{name}" for name in value_columns), FIRST_SEEN, "now"
        )
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            partitions = batch_df.select(FIRST_SEEN, "now").distinct().collect()
            if batch_id == 0 and not partitions:
                replace_table(
                    batch_df.select(*MESSAGE_FIELDS), f"{silver}/{FIRST_SEEN}=0"
                )
            for first_seen, batch_time in partitions:
                orders = batch_df.where(col(FIRST_SEEN) == first_seen).select(
                    *MESSAGE_FIELDS
                )
                path = f"{silver}/{FIRST_SEEN}={first_seen}"
                if first_seen == batch_time:
                    replace_table(orders, path)
                else:
                    _replace_stored_orders(
                        path,
                        orders,
                        f"{checkpoint}/corrections",
                        f"{batch_id}-{first_seen}",
                    )

    return for_each_batch(deduplicated, write_batch, checkpoint, trigger)


def _replace_stored_orders(
    path: str, orders: DataFrame, journal: str, name: str
) -> None:
    """Upsert `orders` into the partition at `path`, staging a copy in `journal` for crash recovery."""
    spark = orders.sparkSession
    journal_dir = Folder(spark, journal)
    reader = spark.read.schema(orders.schema)
    if not journal_dir.exists(name):
        unchanged = reader.parquet(path).join(orders, "order_id", "left_anti")
        with journal_dir.drafting(name) as staging_path:
            unchanged.unionByName(orders).write.parquet(staging_path)
    replace_table(reader.parquet(journal_dir.child(name)), path)
    journal_dir.discard_own(keep=set())


def ingest_valid_orders(
    messages: DataFrame,
    silver: str,
    dead_letters: str,
    checkpoint: str,
    trigger: Trigger = PROCESSING_TIME_TRIGGER,
) -> StreamingQuery:
    """Append valid orders to silver, and invalid messages with a rejection reason to `dead_letters`.

    Each batch is decoded once and written to its own `batch_no` partition in both tables. A
    replayed batch overwrites its partitions, so writes are idempotent.
    """
    spark = messages.sparkSession
    for path in (silver, dead_letters):
        if Folder(spark, path).exists("batch_no=0"):
            validate_checkpoint(spark, checkpoint, path)
    is_valid = col("reason").isNull()
    dlq_columns = [*MESSAGE_POSITION_COLUMNS, "broker_time", "reason", "payload"]

    def route_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            replace_table(
                batch_df.where(is_valid).select(*MESSAGE_FIELDS),
                f"{silver}/batch_no={batch_id}",
            )
            replace_table(
                batch_df.where(~is_valid).select(*dlq_columns),
                f"{dead_letters}/batch_no={batch_id}",
            )

    validated = validate_messages(messages).withColumn(
        "payload", when(~is_valid, col("payload"))
    )
    return for_each_batch(validated, route_batch, checkpoint, trigger)
