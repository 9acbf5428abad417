"""Tests for sorted CSV exports, read back with both Spark and Python's csv module."""

import csv
from pathlib import Path

from orderflow.jobs.export import export_reports, read_report
from tests.support import assert_rows_equal, make_history_df, order

LABELS = [
    "",
    " padded ",
    '"',
    "#1",
    "a\r\nb",
    "a,b\\",
    "b\rc",
    "c\n",
    "label",
    "\U0001f33f",
    None,
]


def read_exported_records(export_dir):
    records = []
    for path in sorted(Path(export_dir).glob("*.csv")):
        with path.open(newline="", encoding="utf-8") as csv_file:
            header, *file_records = csv.reader(csv_file)
        assert header == ["label", "total_revenue", "total_orders"]
        records += file_records
    return records


def test_export_is_sorted_across_files_and_overwritten_on_rerun(spark, lake, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    orders = [order(product=label) for label in LABELS]
    orders += [
        order(product="best", price=1e12),
        order(product="last", price=None, created=None),
    ]
    make_history_df(spark, *orders).write.parquet(lake.silver)
    for grain in ("week", "hour"):
        export_reports(spark, lake.silver, lake.gold, grain)

    assert len(list(Path(lake.gold, "product").glob("*.csv"))) > 1
    assert read_exported_records(f"{lake.gold}/product") == [
        ["best", "1000000000000.00", "1"],
        *([label or "", "10.00", "1"] for label in LABELS),
        ["last", "", "1"],
    ]
    assert read_exported_records(f"{lake.gold}/time") == [
        ["2026-04-01 10:00:00", "1000000000110.00", "12"],
        ["", "", "1"],
    ]
    actual = read_report(spark, lake.gold, "product").select("record_no", "label")
    assert_rows_equal(actual, list(enumerate(["best", *LABELS, "last"], 1)))
