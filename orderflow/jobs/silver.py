"""Load and maintenance jobs for silver tables, other than the full rebuild."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from orderflow.functions.times import parse_wire_time, utc_date
from orderflow.operators.messages import decode_with_corrupt_payloads
from orderflow.operators.order_lines import (
    conform_orders,
    parse_raw_orders,
    with_run_timestamp,
    validate_lines,
)
from orderflow.operators.order_versions import (
    get_changed_rows,
    get_latest_landed_orders,
    get_latest_versions,
)
from orderflow.schemas import ORDER_FIELDS, Field
from orderflow.sources.bronze import read_raw_orders
from orderflow.sources.scratch import cached
from orderflow.sources.tables import append_table, publish_table, replace_table
from orderflow.sources.versioned import TOMBSTONE_COLUMN, Load, VersionedTable
from orderflow.streaming.sinks import AVAILABLE_NOW_TRIGGER, append_stream


def load_validated(
    files: DataFrame,
    silver: str,
    quarantine_path: str,
    run_time: datetime | None = None,
) -> DataFrame:
    """Overwrite silver with valid orders and the quarantine table with the rest; return the latter."""
    is_valid = col("reason").isNull()
    lines = validate_lines(files).withColumn(
        "raw_line", when(~is_valid, col("raw_line"))
    )
    with cached(lines):
        orders = lines.where(is_valid).select(*(field.target for field in ORDER_FIELDS))
        replace_table(with_run_timestamp(orders, run_time), silver)
        rejects = lines.where(~is_valid).select(
            "file_name", "line_no", "reason", "raw_line"
        )
        return replace_table(rejects, quarantine_path)


def load_new_files(
    spark: SparkSession, bronze: str, silver: str, checkpoint: str, load_no: int
) -> None:
    """Incrementally append new bronze files to silver, tagging their rows with `load_no`.

    The checkpoint tracks loaded files, so none is loaded twice, even after a restart.
    """
    orders = conform_orders(read_raw_orders(spark, bronze, stream=True))
    tagged = orders.withColumn("load_no", lit(load_no))
    append_stream(tagged, silver, checkpoint, AVAILABLE_NOW_TRIGGER).awaitTermination()


def append_files(
    files: DataFrame, silver: str, fields: Sequence[Field] = ORDER_FIELDS
) -> None:
    """Append the files' orders. `fields` may add new columns; earlier loads are not rewritten."""
    append_table(conform_orders(parse_raw_orders(files, fields), fields), silver)


def load_latest_orders(
    orders: DataFrame, silver: str, missing_id_path: str
) -> DataFrame:
    """Overwrite silver with each order's latest version; null-ID rows go to `missing_id_path`."""
    replace_table(orders.where(col("order_uuid").isNull()), missing_id_path)
    return replace_table(get_latest_versions(orders), silver)


def open_orders_table(spark: SparkSession, path: str) -> VersionedTable:
    """Open a versioned silver table that supports upserts, updates and deletes by order ID."""
    return VersionedTable(spark, path, keys=["order_uuid"])


def upsert_files(silver: VersionedTable, files: DataFrame) -> None:
    """Upsert each order's last line in the files, replacing all of that order's rows in silver."""
    orders = get_latest_landed_orders(files)
    silver.merge(orders.to(silver.read().schema) if silver.exists() else orders)


def apply_changes(
    silver: VersionedTable, changes: DataFrame, feed: Load | None = None
) -> None:
    """Apply updates and deletes from a change feed, writing only the affected rows.

    Reapplying the latest feed is idempotent. Passing a `feed` ID also prevents a replay of an older
    feed from reverting newer changes.
    """
    if feed and silver.holds(feed):
        return
    orders = silver.read()
    updated = get_changed_rows(orders, changes).withColumns(
        {"status": col("new.status"), "price": col("new.price")}
    )
    silver.merge(
        updated.select(*orders.columns, col("deleted").alias(TOMBSTONE_COLUMN)), feed
    )


def backfill_topic(messages: DataFrame, silver: str) -> DataFrame:
    """Overwrite a table with all messages decoded in one batch, preserving corrupt payloads."""
    return replace_table(decode_with_corrupt_payloads(messages), silver)


def compact_by_day(
    streamed_orders: DataFrame, target: str, time_col: str = "timestamp"
) -> DataFrame:
    """Compact streamed orders into a few large files per `order_date` partition.

    Rebalancing splits very large partitions and coalesces small ones. The new files are published
    only after their row count has been validated against the input.
    """
    with_date = streamed_orders.withColumn(
        "order_date", utc_date(parse_wire_time(time_col))
    )
    rebalanced = with_date.hint("rebalance", "order_date")
    return publish_table(
        rebalanced, target, "order_date", expected_rows=streamed_orders.count()
    )
