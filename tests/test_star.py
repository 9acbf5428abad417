"""Tests for the star schema: order facts and dimensions with stable surrogate keys."""

from datetime import date

import pytest

from orderflow import schemas
from orderflow.jobs import star
from tests.support import assert_rows_equal, fail_once, make_df, make_history_df, order


def test_incremental_load_is_idempotent_after_interruption(spark, lake, monkeypatch):
    catalog_df = make_df(
        spark, schemas.PRODUCT_CATALOG_SCHEMA, [("lamp", "light", 1.0, None)]
    )
    star.load_star(
        make_history_df(spark, order("a", 7), order("a", 7)), catalog_df, lake.gold, 1
    )
    second_batch_df = make_history_df(
        spark,
        order("b", 7, "Lamp", created="2026-03-31 23:59:59"),
        order("c", 3, created=None),
        order(None, None, None),
    )
    fail_once(monkeypatch, star, "_check")
    with pytest.raises(InterruptedError):
        star.load_star(second_batch_df, catalog_df, lake.gold, 2)
    assert star.read_star(spark, lake.gold).count() == 2
    for _ in range(2):
        star.load_star(second_batch_df, catalog_df, lake.gold, 2)

    columns = ["order_uuid", *star.DIMENSIONS.values(), "category", "first_order_date"]
    assert_rows_equal(
        star.read_star(spark, lake.gold).select(columns),
        [
            *[("a", 1, 1, 20260401, "light", date(2026, 3, 31))] * 2,
            ("b", 2, 1, 20260331, None, date(2026, 3, 31)),
            ("c", 1, 2, 0, "light", None),
            (None, 0, 0, 20260401, None, None),
        ],
    )


def test_load_fails_on_duplicate_dimension_key(spark, lake):
    duplicate_catalog_df = make_df(
        spark,
        schemas.PRODUCT_CATALOG_SCHEMA,
        [("lamp", category, 1.0, None) for category in "ab"],
    )
    with pytest.raises(RuntimeError, match="products does not have exactly one row"):
        star.load_star(
            make_history_df(spark, order()), duplicate_catalog_df, lake.gold, 1
        )
