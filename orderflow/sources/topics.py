"""Order topics backed by Kafka, or by a directory when no broker is available.

Both expose messages as `msg_partition`, `msg_offset`, `broker_time` and `payload`.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    current_timestamp,
    monotonically_increasing_id,
    spark_partition_id,
)

from orderflow.schemas import ORDER_MESSAGES_SCHEMA
from orderflow.settings import get_kafka_client_options
from orderflow.sources.feeds import FolderFeed
from orderflow.sources.folders import Folder

STARTING_POSITIONS = ("latest", "earliest")

_KAFKA_SCHEME = "kafka://"
_START_FILE = "topic-start"


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka-backed topic. Requires Spark's Kafka connector on the classpath.

    `options` are passed to the connector: `minPartitions` splits a large partition across tasks,
    and `maxOffsetsPerTrigger` limits the micro-batch size.
    """

    spark: SparkSession
    servers: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def subscribe(
        self, checkpoint: str, starting_position: str = "latest", in_order: bool = False
    ) -> DataFrame:
        """Stream messages, always in offset order. The connector checkpoints the start offsets."""
        _validate_starting_position(starting_position)
        return self._load(self.spark.readStream, starting_position)

    def read(self) -> DataFrame:
        """Read all messages currently in the topic."""
        return self._load(self.spark.read, "earliest")

    def publish(self, messages: DataFrame) -> None:
        """Publish each `payload` without a key. Task retries can produce duplicate messages."""
        values = messages.select(col("payload").alias("value"))
        values.write.save(
            format="kafka", mode="append", topic=self.name, **self._connection()
        )

    def _connection(self) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.servers, **self.options}

    def _load(self, reader, starting_position: str) -> DataFrame:
        options = {
            "subscribe": self.name,
            "startingOffsets": starting_position,
            **self._connection(),
        }
        return reader.load(format="kafka", **options).select(
            col("partition").cast("bigint").alias("msg_partition"),
            col("offset").alias("msg_offset"),
            col("timestamp").alias("broker_time"),
            col("value").alias("payload"),
        )


class FolderTopic:
    """A topic backed by a `FolderFeed`, for replays and deployments without a broker."""

    def __init__(
        self, spark: SparkSession, path: str, options: Mapping[str, str] | None = None
    ):
        self.spark = spark
        self.feed = FolderFeed(spark, path, ORDER_MESSAGES_SCHEMA, options)

    def subscribe(
        self, checkpoint: str, starting_position: str = "latest", in_order: bool = False
    ) -> DataFrame:
        """Stream messages from the topic. Set `in_order` for jobs that use a watermark.

        `starting_position` applies only to the first run. It is saved in the checkpoint directory
        so that a restart does not skip messages that arrived while the job was stopped.
        """
        _validate_starting_position(starting_position)
        checkpoint_dir = Folder(self.spark, checkpoint)
        if not checkpoint_dir.exists(_START_FILE):
            last_skipped_delivery = (
                self.feed.last_delivery() if starting_position == "latest" else 0
            )
            checkpoint_dir.create_text(_START_FILE, str(last_skipped_delivery))
        return self.feed.stream(int(checkpoint_dir.read_text(_START_FILE)), in_order)

    def read(self) -> DataFrame:
        """Read all messages currently in the topic."""
        return self.feed.read()

    def publish(self, messages: DataFrame) -> None:
        """Publish each `payload`. Each task writes one partition, with ever-increasing offsets."""
        # The lower 33 bits of monotonically_increasing_id() hold the row index within a partition.
        max_rows_per_task = 1 << 33
        row_index = monotonically_increasing_id().bitwiseAND(max_rows_per_task - 1)
        self.feed.deliver(
            messages.select(
                spark_partition_id().cast("bigint").alias("msg_partition"),
                (row_index + self.feed.last_delivery() * max_rows_per_task).alias(
                    "msg_offset"
                ),
                current_timestamp().alias("broker_time"),
                "payload",
            )
        )


Topic = KafkaTopic | FolderTopic


def open_topic(
    spark: SparkSession, address: str, options: Mapping[str, str] | None = None
) -> Topic:
    """Open the topic at `address`: `kafka://host:port[,host:port]/name` or a directory path."""
    if not address.startswith(_KAFKA_SCHEME):
        return FolderTopic(spark, address, options)
    servers, _, topic_name = address.removeprefix(_KAFKA_SCHEME).partition("/")
    if not servers or not topic_name:
        raise ValueError(f"expected {_KAFKA_SCHEME}host:port/topic, got {address!r}")
    return KafkaTopic(
        spark,
        servers,
        topic_name,
        {**get_kafka_client_options(spark), **(options or {})},
    )


def _validate_starting_position(starting_position: str) -> None:
    if starting_position not in STARTING_POSITIONS:
        raise ValueError(
            f"starting must be one of {STARTING_POSITIONS}, not {starting_position!r}"
        )
