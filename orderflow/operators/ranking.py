"""Rankings and running totals that avoid a single-partition sort of the full table."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    desc_nulls_last,
    lit,
    row_number,
    spark_partition_id,
)

from orderflow.functions import ColumnOrName
from orderflow.sources.scratch import materialize

SLICE_COLUMN = "_slice"
_WEIGHT_COLUMN = "_weight"


def ranking_order(
    by: str = "total_revenue", tiebreakers: Sequence[str] = ("product_name",)
) -> list[Column]:
    """Return sort expressions: `by` descending, then `tiebreakers` ascending, all nulls last."""
    return [desc_nulls_last(by), *(asc_nulls_last(name) for name in tiebreakers)]


def get_top_n(df: DataFrame, order_by: Sequence[Column], n: int = 20) -> DataFrame:
    """Return the top `n` rows with their `rank_no`. Each task emits only its local top `n`."""
    top_df = df.orderBy(*order_by).limit(n)
    return top_df.select(
        row_number().over(Window.orderBy(*order_by)).alias("rank_no"), "*"
    )


def get_top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column], n: int
) -> DataFrame:
    """Return the top `n` rows of each group with their `rank_no`.

    Spark also applies the limit before the shuffle, so even a skewed group shuffles few rows.
    """
    rank_no = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    non_key_cols = [name for name in df.columns if name not in keys]
    return df.select(*keys, rank_no.alias("rank_no"), *non_key_cols).where(
        col("rank_no") <= n
    )


def get_first_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column]
) -> DataFrame:
    """Return the first row of each group, preserving the input schema."""
    return get_top_n_per_group(df, keys, order_by, 1).select(*df.columns)


def with_range_slices(df: DataFrame, order_by: Sequence[ColumnOrName]) -> DataFrame:
    """Range-partition by `order_by` and add the partition id as `SLICE_COLUMN`."""
    partitioned = df.repartitionByRange(*order_by).withColumn(
        SLICE_COLUMN, spark_partition_id()
    )
    # Range boundaries are sampled, so materialize to keep slice ids stable across reads.
    return materialize(partitioned, "slices")


def with_global_rank(df: DataFrame, order_by: Sequence[Column]) -> DataFrame:
    """Add `rank_no`, a consecutive global row number starting at 1."""
    ranked, _ = with_running_total(df, order_by, lit(1).cast("bigint"), "rank_no")
    return ranked.select("rank_no", *df.columns)


def with_running_total(
    df: DataFrame, order_by: Sequence[Column], weight: Column, output_col: str
) -> tuple[DataFrame, float]:
    """Return `df` with a cumulative sum of the non-null `weight`, along with the grand total.

    Rows are range-partitioned into slices, one per task. Each slice computes a local cumulative
    sum, offset by the total of the preceding slices. The driver collects only one total per slice.
    """
    sliced = with_range_slices(df.withColumn(_WEIGHT_COLUMN, weight), order_by)
    totals = dict(sliced.groupBy(SLICE_COLUMN).agg(F.sum(_WEIGHT_COLUMN)).collect())
    slice_count = max(totals, default=0) + 1
    offsets = list(
        accumulate((totals.get(index, 0) for index in range(slice_count)), initial=0)
    )
    window = (
        Window.partitionBy(SLICE_COLUMN)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_total = lit(offsets)[col(SLICE_COLUMN)] + F.sum(_WEIGHT_COLUMN).over(window)
    return sliced.select(*df.columns, running_total.alias(output_col)), offsets[-1]
