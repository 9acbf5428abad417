"""Exact quantiles for groups of any size."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when, zeroifnull

from orderflow.functions import ColumnOrName, as_column
from orderflow.operators.ordered_groups import OrderedGroups
from orderflow.sources.scratch import materialize


def compute_exact_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    value: ColumnOrName,
    percentiles: Mapping[str, int],
) -> DataFrame:
    """Return each group's non-null `value_count` and one column per entry in `percentiles`.

    Uses the nearest-rank method without interpolation: percentile p of n ascending values is the
    one at rank ceil(n * p / 100). Spark's built-in exact percentile holds a whole group in memory,
    so this uses a cumulative histogram instead, sliced for high-cardinality groups.
    """
    values = df.select(*keys, as_column(value).alias("value")).where(
        col("value").isNotNull()
    )
    histogram = materialize(values.groupBy(*keys, "value").count(), "histogram")
    cumulative_histogram = (
        OrderedGroups.of(histogram, keys, ["value"])
        .with_preceding("below", F.sum, "count")
        .with_total("total", F.sum, "count")
        .rows()
    )
    cumulative_count = zeroifnull("below") + col("count")
    total = col("total")
    return cumulative_histogram.groupBy(*keys).agg(
        F.sum("count").alias("value_count"),
        *(
            F.min(
                when(cumulative_count * 100 >= total * percentile, col("value"))
            ).alias(name)
            for name, percentile in percentiles.items()
        ),
    )
