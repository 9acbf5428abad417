"""Reconcile topic orders against order files that land within a time tolerance."""

from datetime import timedelta
from math import isqrt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    unix_micros,
    xxhash64,
)

from orderflow.functions.times import time_bucket
from orderflow.operators.hot_keys import split_hot_keys
from orderflow.operators.joins import spread
from orderflow.settings import get_hot_key_threshold

MATCH_TOLERANCE = timedelta(hours=1)


def match_messages_to_lines(
    messages: DataFrame, lines: DataFrame, tolerance: timedelta = MATCH_TOLERANCE
) -> DataFrame:
    """Join each message to every line with the same `order_id` that landed within `tolerance`.

    An unmatched message yields one row with a null `file_name` and `landed_at`. The join key
    includes a time bucket, so duplicate ids are only compared within the same or adjacent buckets.
    Duplicates cause join fan-out, so hot ids are also salted to distribute them across tasks.
    """
    tolerance_secs = int(tolerance.total_seconds())
    landing_bucket = time_bucket("landed_at", tolerance_secs)
    candidates = lines.select(
        col("order_id").alias("landed_id"),
        explode(sequence(landing_bucket - 1, landing_bucket + 1)).alias("slot"),
        "file_name",
        "landed_at",
    )
    time_diff_micros = F.abs(unix_micros("landed_at") - unix_micros("broker_time"))
    join_conditions = [
        col("order_id") == col("landed_id"),
        time_bucket("broker_time", tolerance_secs) == col("slot"),
        time_diff_micros <= tolerance_secs * 1_000_000,
    ]
    output_cols = [*messages.columns, "file_name", "landed_at"]
    rows_per_salt = isqrt(get_hot_key_threshold(messages.sparkSession))
    regular_df, hot_df = split_hot_keys(messages, ["order_id"], rows_per_salt)
    matches = regular_df.join(candidates, join_conditions, "left").select(*output_cols)
    if hot_df is None:
        return matches

    salt_counts = hot_df.groupBy("order_id").agg(
        ceil(count("*") / rows_per_salt).alias("lots")
    )
    salt = pmod(xxhash64(*messages.columns), "lots")
    salted_messages = hot_df.join(salt_counts, "order_id").select(
        *messages.columns, salt.alias("own_lot")
    )
    salted_candidates = candidates.join(
        salt_counts.toDF("landed_id", "lots"), "landed_id"
    ).withColumn("lot", explode(sequence(lit(0), col("lots") - 1)))
    hot_matches = spread(
        salted_messages,
        "order_id",
        time_bucket("broker_time", tolerance_secs),
        "own_lot",
    ).join(salted_candidates, [*join_conditions, col("own_lot") == col("lot")], "left")
    return matches.union(hot_matches.select(*output_cols))
