"""Exactly-once table sinks for streaming queries."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from orderflow.settings import (
    SHUFFLE_PARTITIONS,
    ROCKSDB_STATE_STORE_CONF,
    overridden,
    get_stream_partitions,
    get_unset_defaults,
)
from orderflow.sources.folders import Folder
from orderflow.sources.versioned import Load, VersionedTable

# The keyword arguments of Spark's `DataStreamWriter.trigger`.
Trigger = Mapping[str, str | bool]

PROCESSING_TIME_TRIGGER: Trigger = {"processingTime": "0 seconds"}
AVAILABLE_NOW_TRIGGER: Trigger = {"availableNow": True}

_query_start_lock = Lock()


def every(interval: str) -> Trigger:
    """Return a processing-time trigger for an interval such as `5 minutes`, to write fewer files."""
    return {"processingTime": interval}


@contextmanager
def running(query: StreamingQuery) -> Iterator[StreamingQuery]:
    """Yield the running query, then process all available data and stop it."""
    try:
        yield query
        # The first call can return based on a source poll that began before the latest data arrived.
        query.processAllAvailable()
        query.processAllAvailable()
    finally:
        query.stop()


def append_stream(
    df: DataFrame,
    path: str,
    checkpoint: str,
    trigger: Trigger = PROCESSING_TIME_TRIGGER,
) -> StreamingQuery:
    """Append the stream to a Parquet table.

    Spark records committed files in the table's metadata log. Read the table from its root path
    to exclude files from uncommitted batches.
    """
    spark = df.sparkSession
    if Folder(spark, path).names("_spark_metadata"):
        validate_checkpoint(spark, checkpoint, path)
    writer = df.writeStream.outputMode("append").format("parquet").option("path", path)
    return _start_query(spark, writer, checkpoint, trigger)


def for_each_batch(
    df: DataFrame,
    batch_handler: Callable[[DataFrame, int], None],
    checkpoint: str,
    trigger: Trigger,
) -> StreamingQuery:
    """Call `batch_handler` with each micro-batch and its ID. Aggregations emit only updated rows.

    After a restart, the last batch may be replayed with the same ID and rows.
    """
    writer = df.writeStream.outputMode("update").foreachBatch(batch_handler)
    return _start_query(df.sparkSession, writer, checkpoint, trigger)


def merge_stream(
    df: DataFrame,
    path: str,
    keys: Sequence[str],
    checkpoint: str,
    trigger: Trigger = PROCESSING_TIME_TRIGGER,
    combine: Callable[[DataFrame, DataFrame | None], DataFrame] | None = None,
) -> StreamingQuery:
    """Upsert each batch into a versioned table by `keys`, or overwrite the table if `keys` is empty.

    If provided, `combine` takes the batch and the existing rows (None before the first commit) and
    returns the rows to write.
    """
    table = open_stream_table(df.sparkSession, path, keys, checkpoint)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        load_id = get_batch_load_id(batch_id)
        if table.holds(load_id):
            # A replayed batch must still be evaluated so that Spark updates its state store.
            batch_df.write.save(format="noop", mode="append")
            return
        if combine:
            batch_df = combine(batch_df, table.read() if table.exists() else None)
        (table.merge if keys else table.replace)(batch_df, load_id)

    return for_each_batch(df, write_batch, checkpoint, trigger)


def get_batch_load_id(batch_id: int) -> Load:
    """Return the load ID that identifies a micro-batch in a versioned table."""
    return Load("stream", batch_id)


def open_stream_table(
    spark: SparkSession,
    path: str,
    keys: Sequence[str],
    checkpoint: str,
    partition_by: Sequence[str] = (),
) -> VersionedTable:
    """Open a stream's versioned target table, validating the checkpoint if the table exists."""
    table = VersionedTable(spark, path, keys, partition_by=partition_by)
    if table.exists():
        validate_checkpoint(spark, checkpoint, path)
    return table


def validate_checkpoint(spark: SparkSession, checkpoint: str, path: str) -> None:
    """Reject a new checkpoint for a table that already has committed batches.

    Batch IDs would restart from 0, so new batches would be mistaken for replays.
    """
    if not Folder(spark, checkpoint).names("offsets"):
        raise ValueError(
            f"{path} was written under another checkpoint than {checkpoint}"
        )


def _start_query(
    spark: SparkSession, writer: DataStreamWriter, checkpoint: str, trigger: Trigger
) -> StreamingQuery:
    """Start a query with shuffle partition and state store overrides, copied from the session conf."""
    with _query_start_lock:
        query_conf = get_unset_defaults(spark, ROCKSDB_STATE_STORE_CONF)
        query_conf[SHUFFLE_PARTITIONS] = str(get_stream_partitions(spark))
        with overridden(spark, query_conf):
            return (
                writer.trigger(**trigger)
                .option("checkpointLocation", checkpoint)
                .start()
            )
