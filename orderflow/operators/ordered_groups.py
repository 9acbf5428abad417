"""Window calculations over skewed groups that may be too large for one task.

A Spark window sorts each group in a single task, so hot keys such as a guest account, a best
seller or a busy topic partition cause stragglers. This module splits hot groups into consecutive
slices. Each slice gets a seed row that aggregates the preceding slices, and is then processed as
its own window partition. All other groups use a standard window. Both paths give the same results.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, desc, floor, lit, struct

from orderflow.functions import ColumnOrName, as_column
from orderflow.operators.hot_keys import split_hot_keys
from orderflow.operators.joins import lookup_join
from orderflow.operators.ranking import SLICE_COLUMN, with_range_slices
from orderflow.settings import get_hot_key_threshold
from orderflow.sources.scratch import materialize

_SEED = "_seed"

# An aggregate function that can merge its own partial results: F.sum, F.min or F.max.
Fold = Callable[[ColumnOrName], Column]
_Step = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by `keys` and sorted by `order`, which must be unique within a group."""

    keys: Sequence[str]
    order: Sequence[str]
    whole: DataFrame | None = None
    sliced: DataFrame | None = None
    has_folds: bool = False

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        settle_ties: _Step = lambda df: df,
    ) -> OrderedGroups:
        """Detect and slice hot groups. This scans `df`, so materialize expensive inputs first.

        If `order` is not unique within a group, `settle_ties` must make it unique. For regular
        groups it shares a single shuffle with all subsequent operations.
        """
        regular_df, hot_df = split_hot_keys(df, keys)
        unsliced = settle_ties(regular_df.repartition(*keys))
        if hot_df is None:
            return cls(keys, order, unsliced)
        return cls(
            keys,
            order,
            unsliced,
            with_range_slices(settle_ties(hot_df), [*keys, *order]),
        )

    @classmethod
    def in_blocks(
        cls, df: DataFrame, keys: Sequence[str], sequence_col: str
    ) -> OrderedGroups:
        """Slice groups into fixed ranges of `sequence_col`, such as an offset, without a scan."""
        slice_id = floor(col(sequence_col) / get_hot_key_threshold(df.sparkSession))
        return cls(keys, [sequence_col], sliced=df.withColumn(SLICE_COLUMN, slice_id))

    def rows(self) -> DataFrame:
        """Return all rows as one DataFrame, including any added columns."""
        parts = (
            part.drop(SLICE_COLUMN)
            for part in (self.whole, self.sliced)
            if part is not None
        )
        return reduce(DataFrame.unionByName, parts)

    def where(self, condition: Column) -> OrderedGroups:
        """Filter the rows used by subsequent calculations."""
        return self._map(lambda df: df.where(condition))

    def with_preceding(
        self, name: str, agg_fn: Fold, value: ColumnOrName
    ) -> OrderedGroups:
        """Add the aggregate of `value` over the group's preceding rows; null for the first row."""
        return self._with_fold(name, agg_fn, as_column(value), asc)

    def with_following(
        self, name: str, agg_fn: Fold, value: ColumnOrName
    ) -> OrderedGroups:
        """Add the aggregate of `value` over the group's following rows; null for the last row."""
        return self._with_fold(name, agg_fn, as_column(value), desc)

    def with_previous(self, name: str, value: ColumnOrName) -> OrderedGroups:
        """Add the previous row's `value`, like `F.lag`; null for the first row."""
        sortable_value = struct(*self.order, as_column(value).alias("_value"))
        lagged = self.with_preceding(name, F.max, sortable_value)
        return lagged._map(lambda df: df.withColumn(name, col(name)["_value"]))

    def with_total(self, name: str, agg_fn: Fold, value: ColumnOrName) -> OrderedGroups:
        """Add the aggregate of `value` over the whole group, without an additional sort."""
        return self._map(
            lambda df: df.withColumn(
                name, agg_fn(value).over(Window.partitionBy(*self.keys))
            ),
            lambda df: lookup_join(
                df, df.groupBy(*self.keys).agg(agg_fn(value).alias(name)), self.keys
            ),
        )

    def _map(
        self, transform: _Step, sliced_transform: _Step | None = None
    ) -> OrderedGroups:
        return replace(
            self,
            whole=None if self.whole is None else transform(self.whole),
            sliced=(
                None
                if self.sliced is None
                else (sliced_transform or transform)(self.sliced)
            ),
        )

    def _with_fold(
        self, name: str, agg_fn: Fold, value: Column, direction: Callable[[str], Column]
    ) -> OrderedGroups:
        order = [direction(column) for column in self.order]

        def aggregate_unsliced(df: DataFrame) -> DataFrame:
            return df.withColumn(
                name, agg_fn(value).over(_preceding_rows_window(self.keys, order))
            )

        def aggregate_sliced(df: DataFrame) -> DataFrame:
            # The slices are read twice, so materialize to avoid recomputing earlier aggregates.
            df = materialize(df, "slices") if self.has_folds else df
            seeds = (
                df.groupBy(*self.keys, SLICE_COLUMN)
                .agg(agg_fn(value).alias(name))
                .withColumn(
                    name,
                    agg_fn(name).over(
                        _preceding_rows_window(self.keys, [direction(SLICE_COLUMN)])
                    ),
                )
                .where(col(name).isNotNull())
                .withColumn(_SEED, lit(True))
            )
            slice_window = _preceding_rows_window(
                [*self.keys, SLICE_COLUMN], [desc(_SEED), *order]
            )
            return (
                df.withColumns({name: value, _SEED: lit(False)})
                .unionByName(seeds, allowMissingColumns=True)
                .withColumn(name, agg_fn(name).over(slice_window))
                .where(~col(_SEED))
                .drop(_SEED)
            )

        return replace(self._map(aggregate_unsliced, aggregate_sliced), has_folds=True)


def _preceding_rows_window(keys: Sequence[str], order: Sequence[Column]) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
