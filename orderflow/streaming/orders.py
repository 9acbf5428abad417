"""Streaming jobs for current order state and customer sessions."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, exists, explode, lit, sequence
from pyspark.sql.streaming import StreamingQuery

from orderflow.functions.times import utc_date
from orderflow.operators.customers import (
    SESSION_GAP,
    merge_sessions,
    build_partial_sessions,
)
from orderflow.operators.order_versions import compute_net_changes
from orderflow.sources.scratch import staged
from orderflow.sources.versioned import TOMBSTONE_COLUMN, VersionedTable
from orderflow.streaming.sinks import (
    PROCESSING_TIME_TRIGGER,
    Trigger,
    get_batch_load_id,
    for_each_batch,
    merge_stream,
    open_stream_table,
)

# Partition columns holding a session's UTC start and end dates.
SESSION_DAY_COLUMNS = ("first_day", "last_day")


def track_order_state(
    changes: DataFrame,
    table: str,
    checkpoint: str,
    trigger: Trigger = PROCESSING_TIME_TRIGGER,
) -> StreamingQuery:
    """Maintain each order's current status and price, handling duplicate and out-of-order changes."""
    return merge_stream(
        compute_net_changes(changes), table, ["order_uuid"], checkpoint, trigger
    )


def track_sessions(
    orders: DataFrame,
    table: str,
    checkpoint: str,
    trigger: Trigger = PROCESSING_TIME_TRIGGER,
    gap: timedelta = SESSION_GAP,
) -> StreamingQuery:
    """Sessionize each customer's orders, ending a session after more than `gap` of inactivity.

    Spark's session windows emit a session only after the watermark closes it. Here the output table
    serves as the state, so open sessions are visible immediately and a late order can still merge
    two sessions. The table is partitioned by `SESSION_DAY_COLUMNS`. Each batch reads only the dates
    within `gap` of its orders, and rewrites only its own customers' sessions on those dates.
    """
    keys = ["customer_id", "session_start", *SESSION_DAY_COLUMNS]
    sessions = open_stream_table(
        orders.sparkSession, table, keys, checkpoint, SESSION_DAY_COLUMNS
    )

    def upsert_sessions(batch_df: DataFrame, batch_id: int) -> None:
        partial_sessions = build_partial_sessions(batch_df, gap)
        load_id = get_batch_load_id(batch_id)
        if not sessions.exists():
            sessions.merge(
                _with_session_days(merge_sessions(partial_sessions, gap)), load_id
            )
        elif not sessions.holds(load_id):
            with staged(partial_sessions) as partial_sessions:
                sessions.merge(
                    _compute_session_changes(sessions, partial_sessions, gap), load_id
                )

    return for_each_batch(orders, upsert_sessions, checkpoint, trigger)


def _compute_session_changes(
    sessions: VersionedTable, partial_sessions: DataFrame, gap: timedelta
) -> DataFrame:
    """Merge partial and nearby stored sessions, returning the results plus tombstones for old rows."""
    date_range = sequence(
        utc_date(col("session_start") - lit(gap)),
        utc_date(col("session_end") + lit(gap)),
    )
    days = [
        day
        for (day,) in partial_sessions.select(explode(date_range)).distinct().collect()
    ]
    partition_filter = exists(
        lit(days).cast("array<date>"),
        lambda day: day.between(*map(col, SESSION_DAY_COLUMNS)),
    )
    existing = sessions.read(partition_filter).join(
        partial_sessions.select("customer_id"), "customer_id", "left_semi"
    )
    merged = _with_session_days(
        merge_sessions(
            existing.drop(*SESSION_DAY_COLUMNS).unionByName(partial_sessions), gap
        )
    )
    return merged.unionByName(
        existing.withColumn(TOMBSTONE_COLUMN, lit(True)), allowMissingColumns=True
    )


def _with_session_days(sessions: DataFrame) -> DataFrame:
    days = map(utc_date, ["session_start", "session_end"])
    return sessions.withColumns(dict(zip(SESSION_DAY_COLUMNS, days)))
