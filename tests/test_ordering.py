"""Tests for rankings, windows and percentiles on skewed data against a pure Python reference."""

import math
import random
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from orderflow.operators.gaps import find_missing_ranges
from orderflow.operators.ordered_groups import OrderedGroups
from orderflow.operators.quantiles import compute_exact_percentiles
from orderflow.operators.ranking import ranking_order, with_global_rank
from orderflow.settings import HOT_KEY_ROWS
from tests.support import assert_rows_equal, make_df


@pytest.fixture(autouse=True)
def many_slices(configure):
    configure(
        {HOT_KEY_ROWS: "50", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    )


@pytest.fixture
def rows():
    """Return rows for two hot keys (one null) and many small groups, ordered by group and position."""
    rng = random.Random(11)
    group_sizes = {
        "hot": 400,
        None: 200,
        **{f"small {n}": rng.randint(1, 6) for n in range(60)},
    }
    return [
        (key, position, rng.choice([None, *range(-150, 150)]))
        for key, size in group_sizes.items()
        for position in sorted(rng.sample(range(-300, 300), size))
    ]


def create_keyed_df(spark, rows):
    return make_df(spark, "key string, position bigint, value int", rows)


def group_rows_by_key(rows):
    return [list(group) for _, group in groupby(rows, key=lambda row: row[0])]


def test_only_hot_keys_are_split_into_bounded_slices(spark, rows):
    groups = OrderedGroups.of(create_keyed_df(spark, rows), ["key"], ["position"])
    slice_counts = groups.sliced.groupBy("key", "_slice").count().collect()
    assert {row.key for row in slice_counts} == {"hot", None}
    assert max(row["count"] for row in slice_counts) < 150


@pytest.mark.parametrize("in_blocks", [False, True])
def test_sliced_windows_match_python_reference(spark, rows, in_blocks):
    expected = []
    for group in group_rows_by_key(rows):
        for index, row in enumerate(group):
            preceding = [value for *_, value in group[:index] if value is not None]
            following = [value for *_, value in group[index + 1 :] if value is not None]
            previous = group[index - 1][2] if index else None
            total = sum(preceding) if preceding else None
            expected.append((*row, total, min(following, default=None), previous))
    if in_blocks:
        groups = OrderedGroups.in_blocks(
            create_keyed_df(spark, rows), ["key"], "position"
        )
    else:
        groups = OrderedGroups.of(create_keyed_df(spark, rows), ["key"], ["position"])
    groups = groups.with_preceding("total", F.sum, "value").with_following(
        "least", F.min, "value"
    )
    assert_rows_equal(groups.with_previous("previous", "value").rows(), expected)


def test_gaps_are_found_within_and_between_blocks(spark, rows):
    expected = [
        (*row, prev_row[1] + 1, row[1] - 1, row[1] - prev_row[1] - 1)
        for group in group_rows_by_key(rows)
        for prev_row, row in zip(group, group[1:])
        if row[1] > prev_row[1] + 1
    ]
    assert_rows_equal(
        find_missing_ranges(create_keyed_df(spark, rows), ["key"], "position"), expected
    )


def test_percentiles_are_exact(spark, rows):
    percentiles = {"p1": 1, "p50": 50, "p95": 95, "p100": 100}
    expected = []
    for group in group_rows_by_key(rows):
        if values := sorted(value for *_, value in group if value is not None):
            percentile_values = [
                values[math.ceil(len(values) * p / 100) - 1]
                for p in percentiles.values()
            ]
            expected.append((group[0][0], len(values), *percentile_values))
    assert_rows_equal(
        compute_exact_percentiles(
            create_keyed_df(spark, rows), ["key"], "value", percentiles
        ),
        expected,
    )


def test_global_rank_is_consecutive_across_slices(spark, rows):
    def sort_key(row):
        key, position, value = row
        return value is None, -(value or 0), key is None, key, position

    expected = [
        (rank, *row) for rank, row in enumerate(sorted(rows, key=sort_key), start=1)
    ]
    assert_rows_equal(
        with_global_rank(
            create_keyed_df(spark, rows), ranking_order("value", ["key", "position"])
        ),
        expected,
    )
