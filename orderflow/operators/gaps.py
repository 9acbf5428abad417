"""Gap detection in integer sequences."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from orderflow.operators.ordered_groups import OrderedGroups


def find_missing_ranges(
    df: DataFrame, keys: Sequence[str], sequence_col: str
) -> DataFrame:
    """Return the rows that follow a gap in `sequence_col`, which must be unique within each group.

    The gap is described by `first_missing`, `last_missing` and `missing_count`.
    """
    groups = OrderedGroups.in_blocks(df, keys, sequence_col)
    current = col(sequence_col)
    previous = col("_previous")
    return (
        groups.with_preceding("_previous", F.max, sequence_col)
        .rows()
        .where(current > previous + 1)
        .select(
            *df.columns,
            (previous + 1).alias("first_missing"),
            (current - 1).alias("last_missing"),
            (current - previous - 1).alias("missing_count"),
        )
    )
