"""Tests for compacting order files into daily archive packs. Malformed lines are synthetic."""

from itertools import groupby
from pathlib import Path

import pytest

from orderflow.jobs import archive
from orderflow.plans.batch import bronze_daily_archive
from orderflow.plans.common_sql import LINES_CTE
from orderflow.sources import shop
from orderflow.sources.bronze import read_raw_orders
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    connect_duckdb,
    fail_once,
    create_order_files_df,
    make_order_line,
)


def test_archive_line_positions_match_pack_contents(
    spark, lake, awkward_dir, configure
):
    archive.archive_files(
        shop.order_files(spark, awkward_dir), lake.root, pack_bytes=30_000
    )
    configure({"spark.sql.files.maxPartitionBytes": "10000"})
    lines = archive.read_archive(spark, lake.root)
    sql = f"WITH {LINES_CTE} SELECT file_name, line_no::INT AS line_no, landed_at, raw_line FROM parsed"
    with connect_duckdb(awkward_dir) as connection:
        assert_matches_sql(lines.drop("pack_name", "pack_line"), connection, sql)

    rows = sorted(lines.collect(), key=lambda row: row[-2:])
    packs = {
        name: list(pack_rows)
        for name, pack_rows in groupby(rows, lambda row: row.pack_name)
    }
    assert len(packs) > len({row.landed_at.date() for row in rows})
    assert len({(row.file_name, row.pack_name) for row in rows}) == len(
        {row[0] for row in rows}
    )
    for name, pack_rows in packs.items():
        assert Path(lake.root, name).read_bytes().decode() == "".join(
            row[3] + "\n" for row in pack_rows
        )
        assert [row.pack_line for row in pack_rows] == list(
            range(1, len(pack_rows) + 1)
        )
        assert (
            pack_rows == sorted(pack_rows)
            and len({row.landed_at.date() for row in pack_rows}) == 1
        )


def test_interrupted_or_repeated_run_archives_each_line_exactly_once(
    spark, lake, monkeypatch
):
    bodies = [f"\ufeff{make_order_line()}\r\n\nping", make_order_line()]
    non_json_file = create_order_files_df(spark, "a,b").selectExpr(
        "'manifest.csv'", "landed_at", "body"
    )
    archive.archive_files(
        create_order_files_df(spark, bodies[0]).union(non_json_file), lake.root
    )
    fail_once(monkeypatch, archive, "read_raw_orders")
    with pytest.raises(InterruptedError):
        archive.archive_files(create_order_files_df(spark, *bodies), lake.root)
    assert read_raw_orders(spark, lake.root).count() == 2
    for _ in range(2):
        archive.archive_files(create_order_files_df(spark, *bodies), lake.root)
    assert_rows_equal(
        archive.read_archive(spark, lake.root).select(
            "file_name", "line_no", "raw_line"
        ),
        [
            ("file-0.json", 1, f"\ufeff{make_order_line()}\r"),
            ("file-0.json", 3, "ping"),
            ("file-1.json", 1, make_order_line()),
        ],
    )


def test_empty_input_produces_empty_archive(spark, empty_dir):
    assert bronze_daily_archive(spark, empty_dir).collect() == []
