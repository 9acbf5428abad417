"""Spark configuration keys and accessors used by the library."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

CHECKPOINT_DIR = "spark.checkpoint.dir"
SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
STREAM_PARTITIONS = "spark.orderflow.streamPartitions"
BATCH_BYTES = "spark.orderflow.batchBytes"
HOT_KEY_ROWS = "spark.orderflow.hotKeyRows"
KAFKA_PREFIX = "spark.orderflow.kafka."

# Streaming ingest config: source, sink, checkpoint and whether to stop once caught up.
INGEST_TOPIC = "spark.orderflow.ingest.topic"
INGEST_TABLE = "spark.orderflow.ingest.table"
INGEST_CHECKPOINT = "spark.orderflow.ingest.checkpoint"
INGEST_CATCH_UP = "spark.orderflow.ingest.catchUp"

# Keep state off-heap for jobs that accept arbitrarily late orders.
ROCKSDB_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Maximum sketches per task (about 32 MB) before falling back to sort-based aggregation.
SKETCH_AGGREGATION_CONF = {
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "2048"
}


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether the session is running in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get(SHUFFLE_PARTITIONS))


def get_stream_partitions(spark: SparkSession) -> int:
    """Return the number of shuffle and state store partitions for a new streaming query.

    Even empty partitions add overhead to every micro-batch, so the default is capped at the
    number of cores in local mode.
    """
    default = get_shuffle_partitions(spark)
    if is_local_mode(spark):
        default = min(default, spark.sparkContext.defaultParallelism)
    return _get_int_conf(spark, STREAM_PARTITIONS, default)


def get_max_batch_bytes(spark: SparkSession) -> int:
    """Return the maximum number of bytes a file stream reads per micro-batch."""
    return _get_int_conf(spark, BATCH_BYTES, 256 << 30)


def get_hot_key_threshold(spark: SparkSession) -> int:
    """Return the maximum number of rows per key that a single task should sort."""
    return _get_int_conf(spark, HOT_KEY_ROWS, 200_000)


def get_kafka_client_options(spark: SparkSession) -> dict[str, str]:
    """Return Kafka client options, such as credentials, from the session config."""
    return {
        "kafka." + key.removeprefix(KAFKA_PREFIX): value
        for key, value in spark.conf.getAll.items()
        if key.startswith(KAFKA_PREFIX)
    }


@contextmanager
def overridden(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def get_unset_defaults(
    spark: SparkSession, defaults: Mapping[str, str]
) -> dict[str, str]:
    """Return the defaults whose keys are not set in the session config."""
    return {
        key: value
        for key, value in defaults.items()
        if spark.conf.get(key, None) is None
    }


def _get_int_conf(spark: SparkSession, key: str, default: int) -> int:
    return int(spark.conf.get(key, str(default)))
