"""Test that incremental jobs are idempotent, recover from failures and write only changed data."""

from datetime import date
from pathlib import Path

import pytest

from orderflow import schemas
from orderflow.jobs import gold, silver
from orderflow.operators.revenue import aggregate_revenue
from orderflow.plans.deliveries import split_at_date
from orderflow.sources import shop
from orderflow.sources.bronze import land_files
from orderflow.sources.folders import Folder
from orderflow.sources.tables import read_table
from orderflow.sources.versioned import Load, VersionedTable
from tests.support import (
    assert_rows_equal,
    parse_utc,
    get_executed_plan,
    fail_once,
    create_order_files_df,
    delete_last_commit,
    make_df,
    make_history_df,
    make_order_line,
    order,
)


def snapshot_parquet_files(path):
    return {file: file.read_bytes() for file in Path(path).rglob("*.parquet")}


def test_every_line_is_either_loaded_or_quarantined(spark, lake):
    # Synthetic lines: one valid, one blank, one truncated and one with a zero price.
    body = "\n".join([make_order_line(), "", '{"order_id"', make_order_line(price=0)])
    for _ in range(2):
        rejected_df = silver.load_validated(
            create_order_files_df(spark, body), lake.silver, lake.path("quarantine")
        )
        assert_rows_equal(
            rejected_df.select("line_no", "reason"), [(3, "malformed"), (4, "price")]
        )
        assert_rows_equal(
            read_table(spark, lake.silver).drop("processed_at"), [order()[:-1]]
        )


def test_incremental_load_processes_each_file_once_after_restart(spark, lake):
    def run_load(load_no):
        silver.load_new_files(spark, lake.bronze, lake.silver, lake.checkpoint, load_no)

    land_files(
        create_order_files_df(spark, make_order_line(order_id="old")), lake.bronze
    )
    run_load(1)
    original_files = snapshot_parquet_files(lake.silver)
    land_files(
        create_order_files_df(spark, make_order_line(order_id="new")), lake.bronze
    )
    run_load(2)
    delete_last_commit(lake.checkpoint)
    run_load(3)
    assert_rows_equal(
        read_table(spark, lake.silver)["order_uuid", "load_no"],
        [("old", 1), ("new", 2)],
    )
    assert original_files.items() <= snapshot_parquet_files(lake.silver).items()


def test_schema_evolution_leaves_existing_files_unchanged(spark, lake):
    silver.append_files(
        create_order_files_df(spark, make_order_line(channel="app")), lake.silver
    )
    original_files = snapshot_parquet_files(lake.silver)
    fields = [*schemas.ORDER_FIELDS, schemas.Field("channel", "channel")]
    silver.append_files(
        create_order_files_df(spark, make_order_line(channel="web")),
        lake.silver,
        fields,
    )
    assert original_files.items() <= snapshot_parquet_files(lake.silver).items()
    assert_rows_equal(
        read_table(spark, lake.silver, merge_schema=True)[["channel"]],
        [(None,), ("web",)],
    )


def test_load_latest_orders_is_idempotent(spark, lake, awkward_dir):
    orders_df = shop.order_history(spark, awkward_dir)
    latest_df = silver.load_latest_orders(orders_df, lake.silver, lake.path("aside"))
    assert_rows_equal(
        read_table(spark, lake.path("aside")), orders_df.where("order_uuid IS NULL")
    )
    assert_rows_equal(
        silver.load_latest_orders(
            latest_df.union(latest_df), lake.path("twice"), lake.path("none")
        ),
        latest_df,
    )


@pytest.mark.parametrize(
    "job, source",
    [(silver.upsert_files, "order_files"), (silver.apply_changes, "order_changes")],
)
def test_silver_merge_is_atomic_and_idempotent(
    spark, lake, awkward_dir, monkeypatch, job, source
):
    orders_df, updates_df = (
        shop.read(spark, awkward_dir, name) for name in ("order_history", source)
    )
    silver.open_orders_table(spark, lake.silver).replace(orders_df)

    def run_merge():
        job(silver.open_orders_table(spark, lake.silver), updates_df)
        return read_table(spark, lake.silver).collect()

    fail_once(monkeypatch, Folder, "create_text")
    with pytest.raises(InterruptedError):
        run_merge()
    assert_rows_equal(read_table(spark, lake.silver), orders_df)
    assert_rows_equal(run_merge(), run_merge())


def test_gold_load_is_applied_exactly_once_after_failure(spark, lake, monkeypatch):
    def apply_load(load_name, *orders):
        report_table = VersionedTable(spark, lake.gold, gold.REVENUE_KEYS)
        gold.add_to_revenue(
            report_table, make_history_df(spark, *orders), Load(load_name)
        )

    apply_load("first", order(), order(product=None, price=None))
    second_batch = (
        order(price=0.1),
        order(product="desk"),
        order(product=None, price=None),
    )
    fail_once(monkeypatch, Folder, "create_text")
    with pytest.raises(InterruptedError):
        apply_load("second", *second_batch)
    apply_load("second", *second_batch)
    apply_load("second", *second_batch)
    expected = [("lamp", 10.1, 2), ("desk", 10.0, 1), (None, None, 2)]
    assert_rows_equal(read_table(spark, lake.gold), expected)


def test_restatement_writes_only_affected_days(spark, lake):
    report_table = VersionedTable(spark, lake.gold, gold.DAILY_KEYS)
    gold.restate_days(
        report_table,
        make_history_df(spark, order(), order(created="2026-04-02")),
        Load("first"),
    )
    original_files = snapshot_parquet_files(lake.gold)
    for _ in range(2):
        gold.restate_days(
            report_table, make_history_df(spark, order(price=5.0)), Load("late")
        )
    new_files = [
        str(file)
        for file in snapshot_parquet_files(lake.gold).keys() - original_files.keys()
    ]
    assert_rows_equal(
        spark.read.parquet(*new_files).select("order_date"), [(date(2026, 4, 1),)]
    )
    assert_rows_equal(
        report_table.read(),
        [
            (date(2026, 4, 1), 10.0, 15.0, 2, "late"),
            (date(2026, 4, 2), None, 10.0, 1, "first"),
        ],
    )


def test_corrections_drop_empty_groups_and_set_unpriced_revenue_to_null(spark, lake):
    orders_df = make_history_df(
        spark,
        order("moved", status="PENDING"),
        order("unpriced", price=None, status="PENDING"),
        order("deleted", product="desk"),
    )
    changes = [
        (1, "moved", "UPDATE", "COMPLETED", None, parse_utc("2026-07-01")),
        (2, "deleted", "DELETE", None, None, parse_utc("2026-07-01")),
        (3, "deleted", "UPDATE", "PENDING", 1.0, parse_utc("2026-07-02")),
    ]
    changes_df = make_df(spark, schemas.ORDER_CHANGES_SCHEMA, changes)
    for _ in range(2):
        report_table = VersionedTable(spark, lake.gold, gold.STATUS_KEYS)
        gold.apply_changes_to_status_report(
            report_table, orders_df, changes_df, Load("feed")
        )
    expected = [("lamp", "COMPLETED", 10.0, 1), ("lamp", "PENDING", None, 1)]
    assert_rows_equal(report_table.read().drop("row_count", "priced_rows"), expected)


def test_incremental_status_report_matches_full_rebuild_from_silver(
    spark, lake, awkward_dir
):
    orders_table = silver.open_orders_table(spark, lake.silver)
    orders_table.replace(shop.order_history(spark, awkward_dir))
    report_table = VersionedTable(spark, lake.gold, gold.STATUS_KEYS)
    first_batch_df, second_batch_df = split_at_date(
        shop.order_changes(spark, awkward_dir), "changed_at"
    )
    for week, changes_df in [
        (1, first_batch_df),
        (2, second_batch_df),
        (1, first_batch_df),
    ]:
        gold.apply_changes_to_status_report(
            report_table, orders_table.read(), changes_df, Load("week", week)
        )
        silver.apply_changes(orders_table, changes_df, Load("week", week))
    rebuilt_df = aggregate_revenue(orders_table.read(), gold.STATUS_KEYS)
    assert_rows_equal(report_table.read().select(rebuilt_df.columns), rebuilt_df)


def test_compaction_writes_one_file_per_day_and_is_idempotent(spark, lake):
    timestamps = ["2026-06-03 10:00:00", "2026-06-04 10:00:00", "2026-06-04", None]
    rows = [("a", "lamp", 1.0, 1, timestamp) for timestamp in timestamps] * 10
    make_df(spark, schemas.STREAMED_ORDERS_SCHEMA, rows).repartition(12).write.parquet(
        lake.stream_silver
    )
    for _ in range(2):
        small_files_df = read_table(spark, lake.stream_silver)
        compacted_df = silver.compact_by_day(
            small_files_df, lake.path("compacted"), "order_time"
        )
    assert_rows_equal(compacted_df.drop("order_date"), rows)
    assert sorted(Path(file).parent.name for file in compacted_df.inputFiles()) == [
        "order_date=2026-06-03",
        "order_date=2026-06-04",
        "order_date=__HIVE_DEFAULT_PARTITION__",
    ]
    single_day_df = spark.read.parquet(lake.path("compacted")).where(
        "order_date = '2026-06-03'"
    )
    assert single_day_df.count() == 10
    assert "PartitionFilters: [isnotnull(order_date" in get_executed_plan(single_day_df)
