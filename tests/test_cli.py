"""End-to-end tests that chain CLI commands into typical workflows."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date
from pathlib import Path

import pytest

from orderflow import schemas
from orderflow.cli import main
from orderflow.plans.index import discover_plans
from orderflow.sources.tables import read_table
from orderflow.sources.topics import FolderTopic
from tests.support import (
    assert_rows_equal,
    parse_utc,
    make_df,
    make_history_df,
    make_order_line,
    create_order_messages_df,
    order,
    payload,
)


@pytest.fixture
def run(spark, lake, configure):
    """Return a function that runs a CLI command, replacing `~` with the lake root."""
    configure({"spark.sql.shuffle.partitions": "2"})
    return lambda command: main(
        [arg.replace("~", lake.root) for arg in command.split()]
    )


@pytest.fixture
def table(spark, lake):
    """Write small input datasets and return a function that reads a table by name."""
    orders = make_history_df(spark, order("a"), order("b", product="desk", price=25.0))
    orders.write.parquet(lake.path("orders"))
    inputs = {
        "changes": (
            schemas.ORDER_CHANGES_SCHEMA,
            (1, "b", "DELETE", None, None, parse_utc("2026-07-01")),
        ),
        "streamed": (
            schemas.STREAMED_ORDERS_SCHEMA,
            ("a", "lamp", 10.0, 2, "2026-07-01 10:00:00"),
        ),
        "catalog": (schemas.PRODUCT_CATALOG_SCHEMA, ("lamp", "light", 10.0, None)),
    }
    for name, (schema, row) in inputs.items():
        make_df(spark, schema, [row]).write.parquet(lake.path(name))
    Path(lake.path("inbox")).mkdir()
    Path(lake.path("inbox/order_1.json")).write_text(
        f"{make_order_line(price=1)}\n{{}}"
    )
    return lambda name: read_table(spark, lake.path(name))


def test_batch_pipeline(run, table, capsys):
    run("land --orders ~/orders --bronze ~/bronze/orders")
    run(
        "build-silver --bronze ~/bronze/orders --silver ~/typed --run-time 2026-04-01T11:00"
    )
    assert_rows_equal(table("typed"), table("orders"))
    run("build-gold --silver ~/typed --gold ~/report")
    run("top --gold ~/report --count 1")
    stdout = capsys.readouterr().out
    assert "desk" in stdout and "lamp" not in stdout
    run("report --gold ~/report --output ~/sorted")
    assert [row.product_name for row in table("sorted").collect()] == ["desk", "lamp"]
    run("revenue-by-time --silver ~/typed --grain month --output ~/months")
    assert_rows_equal(table("months"), [("month", parse_utc("2026-04-01"), 35.0, 2)])

    run("refresh --lake ~ --inbox ~/inbox")
    run("reconcile --lake ~")
    assert_rows_equal(
        table("gold/revenue"), [("lamp", 11.0, 2), ("desk", 25.0, 1), (None, None, 0)]
    )
    run(
        "load-new --bronze ~/bronze/orders --silver ~/appended --checkpoint ~/seen --load-no 1"
    )
    assert table("appended").count() == 4
    run("validate --bronze ~/inbox --silver ~/valid --quarantine ~/rejects")
    assert_rows_equal(table("rejects"), [("order_1.json", 2, "order_id", "{}")])


def test_csv_export_archive_and_star_schema_commands(run, table, lake):
    run("export-csv --silver ~/orders --target ~/csv")
    run("archive --bronze ~/inbox --target ~/archive")
    run("star --orders ~/orders --catalog ~/catalog --target ~/star --load-no 1")
    assert len(list(Path(lake.root).glob("csv/*/*.csv"))) == 2
    assert [
        path.read_text().count("\n")
        for path in Path(lake.root).glob("archive/*/*.json")
    ] == [2]
    assert (table("star/facts").count(), table("star/products").count()) == (2, 3)


def test_merge_commands(run, table):
    run("keep-latest --orders ~/orders --silver ~/latest --unidentified ~/aside")
    run("make-mergeable --orders ~/latest --silver ~/merged")
    run("upsert --bronze ~/inbox --silver ~/merged")
    run(
        "apply-changes --changes ~/changes --silver ~/merged --load july --status-report ~/status"
    )
    run("export --source ~/merged --target ~/plain")
    assert_rows_equal(table("plain").select("order_uuid", "price"), [("a", 1.0)])
    assert_rows_equal(table("status"), [("lamp", "COMPLETED", 1.0, 1, 1, 1)])
    for command in ("add-revenue", "restate-days"):
        run(f"{command} --orders ~/merged --gold ~/{command} --load july")
        assert table(command).first().total_revenue == 1.0


def test_streaming_pipeline(run, table):
    run("publish --orders ~/streamed --topic ~/topic")
    run(
        "ingest --topic ~/topic --silver ~/ingested --checkpoint ~/progress"
        " --starting earliest --catch-up --option maxFilesPerTrigger=1"
    )
    assert_rows_equal(table("ingested"), table("streamed"))
    run("compact --source ~/ingested --target ~/compacted")
    assert_rows_equal(table("compacted").drop("order_date"), table("streamed"))
    run("backfill --topic ~/topic --silver ~/backfilled")
    assert_rows_equal(table("backfilled").select("order_id", "damaged"), [("a", False)])


def test_each_streaming_command_populates_its_table(spark, lake, run, table):
    payloads = [payload()] * 5 + [payload(timestamp="2026-07-01 13:00:00"), None]
    FolderTopic(spark, lake.path("topic")).feed.deliver(
        create_order_messages_df(spark, *payloads)
    )
    commands = [
        "ingest --topic ~/topic --silver ~/good --dead-letters",
        "ingest-unique --topic ~/topic --silver",
        "live-revenue --topic ~/topic --silver ~/all --gold",
        "live-hourly-revenue --topic ~/topic --table",
        "live-category-revenue --topic ~/topic --catalog ~/catalog --table",
        "live-closed-hours --topic ~/topic --table",
        "live-unique-orders --topic ~/topic --table",
        "live-trending --topic ~/topic --table",
        "live-spikes --topic ~/topic --table",
        "live-frequent --topic ~/topic --table",
        "live-confirmations --topic ~/topic --bronze ~/inbox --table",
        "live-sessions --orders ~/orders --table",
        "live-order-state --changes ~/changes --table",
    ]

    def run_and_check_output(index, command):
        run(
            f"{command} ~/out-{index} --checkpoint ~/seen-{index} --starting earliest --catch-up"
        )
        assert not table(f"out-{index}").isEmpty(), command

    with ThreadPoolExecutor(max_workers=6) as pool:
        list(pool.map(run_and_check_output, range(len(commands)), commands))


def test_plan_command_prints_or_writes_result(spark, lake, run, sample_dir, capsys):
    run(f"plan --name top_products_report --data {sample_dir} --output ~/top")
    assert read_table(spark, lake.path("top")).count() == 20
    run(f"plan --name landing_gaps --data {sample_dir}")
    assert "missed_hours" in capsys.readouterr().out


def test_plan_command_applies_and_validates_parameters(spark, lake, run, sample_dir):
    command = f"plan --name revenue_forecast --data {sample_dir} --output ~/forecast --parameter"
    run(f"{command} start=2026-05-01")
    forecast_dates = (
        read_table(spark, lake.path("forecast")).select("forecast_date").collect()
    )
    assert min(forecast_dates) == (date(2026, 5, 1),)
    with pytest.raises(ValueError, match="takes"):
        run(f"{command} begin=2026-05-01")


def test_documentation_lists_every_plan():
    plans_doc = (Path(__file__).parents[1] / "docs" / "plans.md").read_text()
    assert [name for name in discover_plans() if f"`{name}`" not in plans_doc] == []


def test_reports_missing_required_option(capsys):
    with pytest.raises(SystemExit):
        main(["build-gold", "--silver", "orders"])
    assert "required: --gold" in capsys.readouterr().err
