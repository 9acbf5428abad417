"""Hot key detection for skewed data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

from orderflow.settings import get_hot_key_threshold, get_shuffle_partitions

_MIN_BUCKETS = 4096


def split_hot_keys(
    df: DataFrame, keys: Sequence[str], threshold: int | None = None
) -> tuple[DataFrame, DataFrame | None]:
    """Split `df` into rows with regular keys and rows with hot keys (over `threshold` rows).

    The second result is None if there are no hot keys. Scans the key columns once and counts hash
    buckets rather than keys to keep the shuffle small. A regular key that shares a bucket with a
    hot key is also treated as hot, which is harmless.
    """
    num_buckets = max(_MIN_BUCKETS, get_shuffle_partitions(df.sparkSession))
    bucket = pmod(xxhash64(*keys), lit(num_buckets))
    bucket_sizes = dict(df.groupBy(bucket).count().collect())
    limit = (threshold or get_hot_key_threshold(df.sparkSession)) + 2 * sum(
        bucket_sizes.values()
    ) / num_buckets
    hot_buckets = [
        bucket_id for bucket_id, size in bucket_sizes.items() if size > limit
    ]
    if not hot_buckets:
        return df, None
    is_hot = bucket.isin(hot_buckets)
    return df.where(~is_hot), df.where(is_hot)
