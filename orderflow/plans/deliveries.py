"""Helpers for replaying a static dataset through incremental and streaming jobs."""

from collections.abc import Callable
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from orderflow.functions.times import utc_day_start
from orderflow.lake import Lake
from orderflow.sources import shop
from orderflow.sources.tables import read_table
from orderflow.streaming.sinks import AVAILABLE_NOW_TRIGGER

# The files and messages span two weeks; the second week starts on this date.
SECOND_WEEK_START = date(2026, 7, 8)


class Deliveries(NamedTuple):
    """Records split into two consecutive batches."""

    earlier: DataFrame
    later: DataFrame


def split_at_date(
    df: DataFrame, time_col: str, cutoff: date = SECOND_WEEK_START
) -> Deliveries:
    """Split `df` at the start of the UTC `cutoff` date. `time_col` must not contain nulls."""
    is_before_cutoff = col(time_col) < utc_day_start(cutoff)
    return Deliveries(df.where(is_before_cutoff), df.where(~is_before_cutoff))


def load_message_deliveries(spark: SparkSession, data_dir: str) -> Deliveries:
    """Load the topic's messages as two weekly batches."""
    return split_at_date(shop.order_messages(spark, data_dir), "broker_time")


def load_file_deliveries(spark: SparkSession, data_dir: str) -> Deliveries:
    """Load the order files as two weekly batches."""
    return split_at_date(shop.order_files(spark, data_dir), "landed_at")


def catch_up(
    job: Callable[..., StreamingQuery], stream: DataFrame, *job_args: DataFrame | str
) -> DataFrame:
    """Run a streaming job over all available input and return its scratch output table."""
    lake = Lake.scratch(stream.sparkSession)
    output_path = lake.path("result")
    job(
        stream, *job_args, output_path, lake.checkpoint, AVAILABLE_NOW_TRIGGER
    ).awaitTermination()
    return read_table(stream.sparkSession, output_path)
