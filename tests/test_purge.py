"""Tests for writing purged copies of bronze and silver. The malformed lines are synthetic."""

from pathlib import Path

import pytest

from orderflow import schemas
from orderflow.cli import main
from orderflow.jobs import purge
from orderflow.jobs.purge import RECEIPT_TABLE, PurgeMismatchError, Stores, purge_orders
from orderflow.lake import Lake
from orderflow.sources.bronze import (
    land_files,
    land_new_files,
    read_lines,
    read_stored_lines,
)
from tests.support import (
    assert_rows_equal,
    parse_utc,
    create_order_files_df,
    make_df,
    make_history_df,
    make_order_line,
    order,
)

GONE = make_order_line(order_id="gone")
RETAINED_LINES = [
    make_order_line(order_id="GONE"),
    make_order_line(order_id=None),
    GONE[:-1],
    make_order_line(product_name="gone"),
]
ORDER_FILE_BODIES = ["\n".join([GONE, *RETAINED_LINES, GONE]), GONE]
RETAINED_ORDERS = [order("a"), order("a"), order(None), order("gone ")]
RETAINED_STREAMED_ORDERS = [("a", "lamp", 1.0, 1, None), (None, None, None, None, None)]
ORDER_CHANGE_ROWS = [
    (1, "gone", "DELETE", None, None, parse_utc("2026-07-03")),
    *[(2, "gone", "DELETE", None, None, parse_utc("2026-07-02"))] * 2,
    (3, "gone", "UPDATE", "COMPLETED", None, parse_utc("2026-07-04")),
    (4, "unknown", "DELETE", None, None, parse_utc("2026-07-05")),
    (5, "a", "delete", None, None, parse_utc("2026-07-01")),
]
EXPECTED_PURGE_REPORT = [
    ("gone", parse_utc("2026-07-02"), 4, 2, 1),
    ("unknown", parse_utc("2026-07-05"), 0, 0, 0),
]


def create_order_changes_df(spark, rows=ORDER_CHANGE_ROWS):
    return make_df(spark, schemas.ORDER_CHANGES_SCHEMA, rows)


@pytest.fixture(scope="module")
def stores(spark, tmp_path_factory):
    lake = Lake(str(tmp_path_factory.mktemp("lake")))
    land_files(create_order_files_df(spark, *ORDER_FILE_BODIES), lake.bronze)
    Path(lake.bronze, "loose.json").write_text(f"{GONE}\n{make_order_line()}\n")
    make_history_df(
        spark, *RETAINED_ORDERS, order("gone"), order("gone")
    ).write.parquet(lake.silver)
    streamed_orders = [*RETAINED_STREAMED_ORDERS, ("gone", "lamp", 1.0, 1, None)]
    make_df(spark, schemas.STREAMED_ORDERS_SCHEMA, streamed_orders).write.parquet(
        lake.stream_silver
    )
    return Stores.of(lake)


@pytest.fixture(scope="module")
def purged(spark, stores, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("purged")
    options = {
        **stores._asdict(),
        "changes": f"{base_dir}/changes",
        "target": f"{base_dir}/lake",
    }
    create_order_changes_df(spark).write.parquet(options["changes"])
    main(
        [
            "purge",
            *(f"--{key.replace('_', '-')}={value}" for key, value in options.items()),
        ]
    )
    return Lake(options["target"])


def test_purge_removes_and_reports_only_deleted_orders(spark, purged):
    assert_rows_equal(
        spark.read.parquet(purged.path(RECEIPT_TABLE)), EXPECTED_PURGE_REPORT
    )
    assert_rows_equal(spark.read.parquet(purged.silver), RETAINED_ORDERS)
    assert_rows_equal(
        spark.read.parquet(purged.stream_silver), RETAINED_STREAMED_ORDERS
    )
    landed_lines_df = read_lines(spark, purged.bronze).where("file_name LIKE 'file-%'")
    assert_rows_equal(
        landed_lines_df.select("line_no", "raw_line"),
        list(enumerate(RETAINED_LINES, start=2)),
    )


def test_redelivered_files_do_not_restore_purged_orders(spark, purged):
    land_new_files(create_order_files_df(spark, *ORDER_FILE_BODIES), purged.bronze)
    lines_df = read_stored_lines(spark, purged.bronze).where("raw_line != ''")
    assert_rows_equal(
        lines_df.select("raw_line"),
        [(line,) for line in [*RETAINED_LINES, make_order_line()]],
    )


def test_rerun_is_idempotent_and_rejects_different_deletes(spark, stores, purged):
    assert_rows_equal(
        purge_orders(create_order_changes_df(spark), stores, purged),
        EXPECTED_PURGE_REPORT,
    )
    extended_changes_df = create_order_changes_df(
        spark,
        [*ORDER_CHANGE_ROWS, (6, "a", "DELETE", None, None, parse_utc("2026-07-06"))],
    )
    with pytest.raises(PurgeMismatchError, match="other deletes"):
        purge_orders(extended_changes_df, stores, purged)


def test_output_is_not_published_when_reconciliation_fails(
    spark, stores, lake, monkeypatch
):
    monkeypatch.setattr(purge, "_blanked", lambda files, ids: files)
    with pytest.raises(PurgeMismatchError, match="the receipt has"):
        purge_orders(create_order_changes_df(spark), stores, Lake(lake.path("new")))
    assert list(Path(lake.root).iterdir()) == []
    assert spark.read.parquet(stores.silver).count() == len(RETAINED_ORDERS) + 2


@pytest.fixture
def plans(spark, monkeypatch):
    """Capture the physical plan of every DataFrame written or collected during the test."""
    captured_plans = []
    df_class = type(spark.range(0))

    def with_plan_capture(action):
        def wrapper(df):
            captured_plans.append(df._jdf.queryExecution().sparkPlan().toString())
            return action(df)

        return wrapper

    monkeypatch.setattr(df_class, "collect", with_plan_capture(df_class.collect))
    monkeypatch.setattr(
        df_class, "write", property(with_plan_capture(df_class.write.fget))
    )
    return captured_plans


def test_receipt_and_source_row_counts_share_a_single_scan(spark, stores, lake, plans):
    purge_orders(create_order_changes_df(spark), stores, Lake(lake.path("new")))
    full_scan_plans = [
        plan for plan in plans if "FileScan text" in plan and "Union" in plan
    ]
    assert len(full_scan_plans) == 2
    target_count_plan = full_scan_plans[1]
    assert "from_json" not in target_count_plan and "Window" not in target_count_plan


def test_null_id_delete_is_noop_and_null_timestamp_delete_is_applied(
    spark, stores, lake
):
    deletes_with_nulls = [
        (1, None, "DELETE", None, None, parse_utc("2026-07-03")),
        (2, "a", "DELETE", None, None, None),
    ]
    target = Lake(lake.path("new"))
    receipt_df = purge_orders(
        create_order_changes_df(spark, deletes_with_nulls), stores, target
    )
    assert_rows_equal(
        receipt_df, [(None, parse_utc("2026-07-03"), 0, 0, 0), ("a", None, 2, 2, 1)]
    )
    retained_df = spark.read.parquet(target.silver).select("order_uuid")
    assert_rows_equal(retained_df, [(None,), ("gone ",), ("gone",), ("gone",)])
