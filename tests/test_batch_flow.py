"""Batch pipeline tests, from order files to the ranked revenue report. Malformed lines are synthetic."""

from datetime import datetime
from pathlib import Path

import pytest

from orderflow.jobs import refresh as jobs
from orderflow.jobs import silver as silver_jobs
from orderflow.operators.order_lines import conform_orders, parse_raw_orders
from orderflow.sources import bronze
from orderflow.sources.folders import Folder
from orderflow.sources.tables import read_table, replace_table
from orderflow.streaming.sinks import AVAILABLE_NOW_TRIGGER, append_stream
from tests.support import (
    assert_rows_equal,
    parse_utc,
    fail_once,
    create_order_files_df,
    make_history_df,
    make_order_line,
    order,
)

ORDER_TIMESTAMP = parse_utc("2026-04-01 10:00:00")
NULL_ROW = (None,) * 6

EXPECTED_SILVER_ROWS = {
    make_order_line(price=100.5): ("a", 1, "lamp", 100.5, "COMPLETED", ORDER_TIMESTAMP),
    make_order_line(price=100.5, unknown={"price": 1}): (
        "a",
        1,
        "lamp",
        100.5,
        "COMPLETED",
        ORDER_TIMESTAMP,
    ),
    make_order_line(
        customer_id="7", product_name="desk", price="201.00", status="CANCELLED"
    ): (("a", 7, "desk", 201.0, "CANCELLED", ORDER_TIMESTAMP)),
    '{"product_name": "sofa", "price": 900.25}': (
        None,
        None,
        "sofa",
        900.25,
        None,
        None,
    ),
    make_order_line(
        customer_id="abc",
        product_name="rug",
        price="n/a",
        created_at="2026-02-30 00:00:00",
    ): (("a", None, "rug", None, "COMPLETED", None)),
    '{"order_id": 1.50, "status": 1e3, "Price": 5}': (
        "1.50",
        None,
        None,
        None,
        "1e3",
        None,
    ),
    '{"status": "\\u00e", "price": 5}': NULL_ROW,
    '\ufeff{"status": -0}': (None, None, None, None, "-0", None),
    '{"status": {"a": 1.50}}': (None, None, None, None, '{"a":1.5}', None),
    make_order_line()[:-1]: NULL_ROW,
    "not\rjson": NULL_ROW,
    "null": NULL_ROW,
}
ORDER_FILE_BODY = "\n".join([*EXPECTED_SILVER_ROWS, "", " \t", "\u00a0", ""])


def test_silver_has_one_typed_row_per_non_blank_line(spark, lake):
    bronze.land_files(create_order_files_df(spark, ORDER_FILE_BODY, ""), lake.bronze)
    silver = jobs.build_silver(spark, lake.bronze, lake.silver, parse_utc("2026-07-15"))
    assert_rows_equal(
        silver,
        [(*row, parse_utc("2026-07-15")) for row in EXPECTED_SILVER_ROWS.values()],
    )
    assert bronze.read_raw_orders(spark, lake.bronze).count() == len(
        EXPECTED_SILVER_ROWS
    )


def test_file_bodies_parse_the_same_as_bronze_files(spark):
    assert_rows_equal(
        conform_orders(
            parse_raw_orders(create_order_files_df(spark, ORDER_FILE_BODY, ""))
        ),
        list(EXPECTED_SILVER_ROWS.values()),
    )


def test_processed_at_defaults_to_single_current_timestamp(spark, lake):
    bronze.land_files(
        create_order_files_df(spark, *[make_order_line()] * 20).repartition(4),
        lake.bronze,
    )
    started_at = datetime.now()
    silver = jobs.build_silver(spark, lake.bronze, lake.silver)
    [(processed_at,)] = silver.select("processed_at").distinct().collect()
    assert started_at <= processed_at <= datetime.now()


def test_ranking_breaks_ties_by_name_and_sorts_nulls_last(spark, lake):
    jobs.refresh(spark, lake, create_order_files_df(spark, ORDER_FILE_BODY))
    assert jobs.get_top_products(spark, lake.gold).collect() == [
        (1, "sofa", 900.25, 0),
        (2, "desk", 201.0, 1),
        (3, "lamp", 201.0, 2),
        (4, "rug", None, 1),
        (5, None, None, 1),
    ]
    assert [
        row.product_name for row in jobs.get_top_products(spark, lake.gold, 2).collect()
    ] == [
        "sofa",
        "desk",
    ]


def test_rebuild_overwrites_previous_load(spark, lake):
    for product in ("lamp", "desk"):
        bronze.land_files(
            create_order_files_df(spark, make_order_line(product_name=product)),
            lake.path(product),
        )
        jobs.build_silver(spark, lake.path(product), lake.silver)
        assert_rows_equal(
            jobs.build_gold(spark, lake.silver, lake.gold), [(product, 10.0, 1)]
        )


def test_refresh_lands_each_file_once(spark, lake):
    jobs.refresh(spark, lake, create_order_files_df(spark, make_order_line()))
    assert_rows_equal(
        jobs.refresh(
            spark,
            lake,
            create_order_files_df(spark, make_order_line(), make_order_line()),
        ),
        [("lamp", 20.0, 2)],
    )
    assert_rows_equal(jobs.refresh(spark, lake), [("lamp", 20.0, 2)])


@pytest.mark.parametrize(
    "owner, step", [(Folder, "rename"), (jobs, "build_silver"), (jobs, "build_gold")]
)
def test_refresh_can_be_retried_after_failure_at_any_step(
    spark, lake, monkeypatch, owner, step
):
    jobs.refresh(
        spark, lake, create_order_files_df(spark, make_order_line(), prefix="old")
    )
    new_files = create_order_files_df(spark, make_order_line(price=5), prefix="new")
    fail_once(monkeypatch, owner, step)
    with pytest.raises(InterruptedError):
        jobs.refresh(spark, lake, new_files)
    assert_rows_equal(read_table(spark, lake.gold), [("lamp", 10.0, 1)])
    assert_rows_equal(jobs.refresh(spark, lake, new_files), [("lamp", 15.0, 2)])


def test_reconciliation_fails_while_any_layer_is_stale(spark, lake):
    jobs.refresh(spark, lake, create_order_files_df(spark, make_order_line()))
    bronze.land_files(
        create_order_files_df(spark, make_order_line(order_id=None, price=0.01)),
        lake.bronze,
    )
    with pytest.raises(jobs.LayerMismatchError):
        jobs.reconcile(spark, lake)
    jobs.build_silver(spark, lake.bronze, lake.silver)
    with pytest.raises(jobs.LayerMismatchError):
        jobs.reconcile(spark, lake)
    jobs.build_gold(spark, lake.silver, lake.gold)
    expected = [("bronze", 2, 10.01, 1), ("silver", 2, 10.01, 1), ("gold", 1, 10.01, 1)]
    assert_rows_equal(jobs.reconcile(spark, lake), expected)


def test_reconciliation_detects_one_cent_mismatch_in_large_total(spark, lake):
    jobs.refresh(
        spark,
        lake,
        create_order_files_df(
            spark, *[make_order_line(price=1e12)] * 100, make_order_line(price=0.01)
        ),
    )
    assert jobs.reconcile(spark, lake).count() == 3
    replace_table(
        make_history_df(spark, *[order(price=1e12)] * 100, order(price=0.02)),
        lake.silver,
    )
    with pytest.raises(jobs.LayerMismatchError):
        jobs.reconcile(spark, lake)


@pytest.mark.parametrize("renames, counted", [(0, 1.0), (1, 11.0)])
def test_recovery_does_not_roll_back_already_reported_files(
    spark, lake, monkeypatch, renames, counted
):
    bronze.land_new_files(
        create_order_files_df(spark, make_order_line(price=1), prefix="first"),
        lake.bronze,
    )
    fail_once(monkeypatch, Folder, "rename", after=renames)
    with pytest.raises(InterruptedError):
        bronze.land_new_files(
            create_order_files_df(spark, make_order_line(price=10), prefix="second"),
            lake.bronze,
        )
    assert jobs.refresh(spark, lake).first().total_revenue == counted
    third_batch = create_order_files_df(
        spark, make_order_line(price=100), prefix="third"
    )
    assert jobs.refresh(spark, lake, third_batch).first().total_revenue == counted + 100


def test_compacted_lines_preserve_lineage_and_upsert_precedence(spark, lake):
    newer = create_order_files_df(
        spark, "\n" + make_order_line(), landed="2026-07-02", prefix="a"
    )
    older = create_order_files_df(
        spark, make_order_line(status="PENDING"), landed="2026-07-01", prefix="b"
    )
    bronze.land_files(newer.union(older).coalesce(1), lake.bronze)
    Path(lake.bronze, "loose.json").write_text("{}\n{}")
    lines = bronze.read_lines(spark, lake.bronze)
    expected_lineage = [
        ("a-0.json", 2),
        ("b-0.json", 1),
        ("loose.json", 1),
        ("loose.json", 2),
    ]
    assert_rows_equal(lines.select("file_name", "line_no"), expected_lineage)
    table = silver_jobs.open_orders_table(spark, lake.silver)
    silver_jobs.upsert_files(table, lines)
    assert_rows_equal(
        table.read().select("status", "processed_at"),
        [("COMPLETED", parse_utc("2026-07-02"))],
    )

    stream = bronze.read_lines(spark, lake.bronze, stream=True).select("file_name")
    append_stream(
        stream, lake.gold, lake.checkpoint, AVAILABLE_NOW_TRIGGER
    ).awaitTermination()
    assert_rows_equal(
        read_table(spark, lake.gold), [row[:1] for row in expected_lineage]
    )


def test_bronze_reader_ignores_non_json_files(spark, lake):
    bronze.land_new_files(create_order_files_df(spark, make_order_line()), lake.bronze)
    Path(lake.bronze, "manifest.csv").write_text("name,lines\nfile-0.json,1\n")
    for path in (lake.bronze, f"{lake.bronze}/*.json"):
        assert bronze.read_raw_orders(spark, path).count() == 1


def test_orders_round_trip_through_bronze(spark, lake):
    orders = [
        order(product=' "caf\u00e9",\\\n\U0001f33f'),
        order(product=""),
        order(*NULL_ROW),
    ]
    for _ in range(2):
        bronze.land_orders(make_history_df(spark, *orders), lake.bronze)
    silver = jobs.build_silver(
        spark, f"{lake.bronze}/*.json", lake.silver, parse_utc("2026-04-01 11:00")
    )
    assert_rows_equal(silver, orders * 2)


def test_read_json_infers_schema_when_omitted(spark, lake):
    bronze.land_files(
        create_order_files_df(spark, make_order_line(gift=True)), lake.bronze
    )
    types = dict(bronze.read_json(spark, lake.bronze).dtypes)
    assert (types["customer_id"], types["price"], types["gift"]) == (
        "bigint",
        "double",
        "boolean",
    )


def test_read_files_returns_file_names_and_full_contents(spark, lake):
    Path(lake.path("order_1.json")).write_text("one\n\ntwo")
    files = bronze.read_files(spark, lake.root)
    assert_rows_equal(files.drop("landed_at"), [("order_1.json", "one\n\ntwo")])
