"""Join helpers that preserve parallelism under data skew."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, monotonically_increasing_id

from orderflow.functions import ColumnOrName
from orderflow.settings import get_shuffle_partitions


def lookup_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `df` to a lookup table with one row per key, using null-safe equality.

    Spark broadcasts the lookup table if it is small enough. Otherwise adaptive query execution
    (AQE) splits skewed partitions of `df`, but only if both sides come directly from a shuffle.
    A table just grouped by the join key does not, so the null-safe condition forces a new shuffle.
    """
    aliases = {key: f"_lookup_{key}" for key in keys}
    conditions = [col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()]
    return df.join(lookup.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def spread(df: DataFrame, *keys: ColumnOrName) -> DataFrame:
    """Repartition a small but compute-heavy DataFrame across all shuffle partitions.

    AQE sizes partitions by input bytes and would otherwise coalesce these rows into a single task.
    """
    return df.repartition(get_shuffle_partitions(df.sparkSession), *keys)


def with_surrogate_ids(df: DataFrame, key: str, id_col: str) -> DataFrame:
    """Add a unique 64-bit id to rows just grouped by `key`. Materialize the result before joining.

    Sorting keeps the ids deterministic across task retries.
    """
    return df.sortWithinPartitions(key).withColumn(
        id_col, monotonically_increasing_id()
    )
