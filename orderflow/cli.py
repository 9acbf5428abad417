"""Command-line interface: `python -m orderflow <command> --help`.

Each command is a function below. Its parameters become options, required where they have no
default, and its docstring becomes the help text.
"""

import argparse
import inspect
from collections.abc import Callable, Sequence
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from orderflow.functions.times import GRAINS
from orderflow.jobs import gold as gold_jobs
from orderflow.jobs import refresh as refresh_jobs
from orderflow.jobs import silver as silver_jobs
from orderflow.jobs.archive import archive_files
from orderflow.jobs.dead_letters import replay_dead_letters
from orderflow.jobs.export import export_reports
from orderflow.jobs.purge import Stores, purge_orders
from orderflow.jobs.star import load_star
from orderflow.lake import Lake
from orderflow.operators.messages import encode_messages
from orderflow.operators.ranking import ranking_order
from orderflow.operators.revenue import aggregate_revenue_by_period
from orderflow.plans.index import discover_plans, parse_parameters
from orderflow.session import get_session
from orderflow.sources.bronze import land_orders, read_files, read_lines
from orderflow.sources.tables import read_table, replace_table, stream_table
from orderflow.sources.topics import STARTING_POSITIONS, open_topic
from orderflow.sources.versioned import Load, VersionedTable
from orderflow.streaming import demand, revenue, sinks, traffic
from orderflow.streaming.confirmations import track_confirmations
from orderflow.streaming.ingest import (
    ingest_orders,
    ingest_unique_orders,
    ingest_valid_orders,
)
from orderflow.streaming.orders import track_order_state, track_sessions

# argparse settings for options that are not just plain table paths.
_OPTIONS = {
    "bronze": {"help": "folder or glob of JSON order files"},
    "lake": {"help": "root folder of the bronze, silver and gold tables"},
    "inbox": {
        "help": "folder of order files to land first; files landed before are skipped"
    },
    "run_time": {
        "type": datetime.fromisoformat,
        "help": "processed_at, in UTC; by default now",
    },
    "count": {"type": int, "help": "number of rows to show"},
    "grain": {"choices": GRAINS, "help": "length of a period, in UTC"},
    "pack_mb": {"type": int, "help": "size to aim at for each packed file"},
    "journal": {"help": "folder that records the replays of these tables"},
    "load_no": {"type": int, "help": "number with which to mark this run's rows"},
    "load": {"help": "unique name of this input; a name seen before is skipped"},
    "topic": {"help": "kafka://host:port/name, or a folder"},
    "name": {
        "choices": discover_plans(),
        "metavar": "NAME",
        "help": "one of: %(choices)s",
    },
    "data": {"help": "folder of the data set"},
    "parameter": {
        "action": "append",
        "metavar": "KEY=VALUE",
        "help": "such as cutoff=2026-06-01",
    },
    "output": {
        "help": "table to replace with the result; without it the first rows are shown"
    },
    "checkpoint": {
        "help": "folder for the stream's progress; it belongs to one table for good"
    },
    "every": {"help": "time between batches, such as '5 minutes'"},
    "catch_up": {"action": "store_true", "help": "stop once the input is used up"},
    "starting": {
        "choices": STARTING_POSITIONS,
        "help": "where a new stream joins a topic",
    },
    "option": {
        "action": "append",
        "metavar": "KEY=VALUE",
        "help": "option of the topic's source",
    },
}

_COMMANDS: list[Callable] = []


class StreamRun(NamedTuple):
    """Options shared by all streaming commands."""

    checkpoint: str
    every: str | None = None
    catch_up: bool = False
    starting: str = "latest"
    option: list[str] | None = None

    def subscribe(
        self, spark: SparkSession, topic: str, in_order: bool = False
    ) -> DataFrame:
        """Return a streaming DataFrame of messages from the given topic address."""
        source = open_topic(spark, topic, _parse_key_values(self.option))
        return source.subscribe(self.checkpoint, self.starting, in_order)

    def wait_for(
        self, job: Callable[..., StreamingQuery], *args: DataFrame | str
    ) -> None:
        """Start the streaming job with the given inputs and tables, and await termination."""
        interval_trigger = (
            sinks.every(self.every) if self.every else sinks.PROCESSING_TIME_TRIGGER
        )
        trigger = sinks.AVAILABLE_NOW_TRIGGER if self.catch_up else interval_trigger
        job(*args, self.checkpoint, trigger).awaitTermination()


def command(function: Callable) -> Callable:
    """Register a function as a CLI command."""
    _COMMANDS.append(function)
    return function


@command
def land(spark, orders, bronze):
    """Append a table of orders to bronze as JSON files."""
    land_orders(read_table(spark, orders), bronze)


@command
def build_silver(spark, bronze, silver, run_time=None):
    """Overwrite silver with typed orders from all bronze files."""
    refresh_jobs.build_silver(spark, bronze, silver, run_time)


@command
def build_gold(spark, silver, gold):
    """Overwrite gold with revenue and order count per product."""
    refresh_jobs.build_gold(spark, silver, gold)


@command
def refresh(spark, lake, inbox=None, run_time=None):
    """Run the hourly pipeline: land new files, rebuild silver, rebuild gold."""
    new_files = read_files(spark, inbox) if inbox else None
    refresh_jobs.refresh(spark, Lake(lake), new_files, run_time)


@command
def reconcile(spark, lake):
    """Fail unless bronze, silver and gold agree on orders and revenue."""
    refresh_jobs.reconcile(spark, Lake(lake)).show()


@command
def top(spark, gold, count=20):
    """Show the top products by revenue."""
    refresh_jobs.get_top_products(spark, gold, count).show(count, truncate=False)


@command
def report(spark, gold, output):
    """Write the full gold report, sorted by product rank."""
    replace_table(read_table(spark, gold).orderBy(*ranking_order()), output)


@command
def revenue_by_time(spark, silver, grain="day", output=None, count=20):
    """Report revenue and order count per period from a silver table."""
    period_revenue = aggregate_revenue_by_period(
        read_table(spark, silver), [grain]
    ).orderBy("period_start")
    _write_or_show(period_revenue, output, count)


@command
def export_csv(spark, silver, target, grain="day"):
    """Export the full product ranking and revenue per period as sorted CSV files."""
    export_reports(spark, silver, target, grain)


@command
def star(spark, orders, catalog, target, load_no):
    """Load a batch of orders into a fact table with product, customer and date dimensions."""
    load_star(read_table(spark, orders), read_table(spark, catalog), target, load_no)


@command
def archive(spark, bronze, target, pack_mb=256):
    """Compact unarchived order files into a few archive files per landing date."""
    archive_files(read_lines(spark, bronze), target, pack_mb << 20)


@command
def load_new(spark, bronze, silver, checkpoint, load_no):
    """Incrementally append unprocessed bronze files to silver."""
    silver_jobs.load_new_files(spark, bronze, silver, checkpoint, load_no)


@command
def validate(spark, bronze, silver, quarantine, run_time=None):
    """Overwrite silver with valid orders and the quarantine table with all other lines."""
    silver_jobs.load_validated(read_lines(spark, bronze), silver, quarantine, run_time)


@command
def keep_latest(spark, orders, silver, unidentified):
    """Write each order's latest version to silver, and rows without an id to a separate table."""
    silver_jobs.load_latest_orders(read_table(spark, orders), silver, unidentified)


@command
def make_mergeable(spark, orders, silver):
    """Copy orders into a silver table that supports upserts and change feeds."""
    silver_jobs.open_orders_table(spark, silver).replace(read_table(spark, orders))


@command
def upsert(spark, bronze, silver):
    """Upsert order files into silver: replace existing orders and insert new ones."""
    table = silver_jobs.open_orders_table(spark, silver)
    silver_jobs.upsert_files(table, read_lines(spark, bronze))


@command
def apply_changes(spark, changes, silver, load, status_report=None):
    """Apply updates and deletes to silver and, optionally, its report by product and status."""
    table = silver_jobs.open_orders_table(spark, silver)
    change_feed = read_table(spark, changes)
    if status_report:
        report = VersionedTable(spark, status_report, gold_jobs.STATUS_KEYS)
        gold_jobs.apply_changes_to_status_report(
            report, table.read(), change_feed, Load(load)
        )
    silver_jobs.apply_changes(table, change_feed, Load(load))


@command
def purge(spark, changes, bronze, silver, stream_silver, target):
    """Copy the three stores to a new lake without deleted orders; the originals are unchanged."""
    purge_orders(
        read_table(spark, changes), Stores(bronze, silver, stream_silver), Lake(target)
    )


@command
def add_revenue(spark, orders, gold, load):
    """Merge a batch of orders into the revenue totals per product."""
    report = VersionedTable(spark, gold, gold_jobs.REVENUE_KEYS)
    gold_jobs.add_to_revenue(report, read_table(spark, orders), Load(load))


@command
def restate_days(spark, orders, gold, load):
    """Merge a batch of orders into daily revenue, rewriting only the affected days."""
    report = VersionedTable(spark, gold, gold_jobs.DAILY_KEYS)
    gold_jobs.restate_days(report, read_table(spark, orders), Load(load))


@command
def compact(spark, source, target):
    """Compact the small files written by ingestion into a few files per order date."""
    silver_jobs.compact_by_day(read_table(spark, source), target)


@command
def export(spark, source, target):
    """Export any table to a plain Parquet directory for use by other tools."""
    replace_table(read_table(spark, source), target)


@command
def publish(spark, orders, topic):
    """Publish a table of stream orders as keyless JSON messages."""
    orders_df = read_table(spark, orders).withColumnRenamed("order_time", "timestamp")
    open_topic(spark, topic).publish(encode_messages(orders_df))


@command
def backfill(spark, topic, silver):
    """Overwrite a table with the topic's full contents, keeping raw bytes of corrupt messages."""
    silver_jobs.backfill_topic(open_topic(spark, topic).read(), silver)


@command
def ingest(spark, run, topic, silver, dead_letters=None):
    """Stream the topic into silver; with --dead-letters, only valid orders go to silver."""
    if dead_letters:
        run.wait_for(
            ingest_valid_orders, run.subscribe(spark, topic), silver, dead_letters
        )
    else:
        run.wait_for(ingest_orders, run.subscribe(spark, topic), silver)


@command
def replay(spark, silver, dead_letters, journal):
    """Repair dead letters from a stopped ingest job and move the recovered orders to silver."""
    replay_dead_letters(spark, silver, dead_letters, journal).groupBy(
        "repaired"
    ).count().show()


@command
def ingest_unique(spark, run, topic, silver):
    """Stream the topic into silver, deduplicating orders."""
    run.wait_for(ingest_unique_orders, run.subscribe(spark, topic), silver)


@command
def live_revenue(spark, run, topic, silver, gold):
    """Stream the topic into silver and update revenue per product in gold."""
    run.wait_for(
        revenue.track_product_revenue, run.subscribe(spark, topic), silver, gold
    )


@command
def live_hourly_revenue(spark, run, topic, table):
    """Track revenue per hour and product."""
    run.wait_for(revenue.track_hourly_revenue, run.subscribe(spark, topic), table)


@command
def live_category_revenue(spark, run, topic, catalog, table):
    """Track units and revenue per day and category."""
    messages = run.subscribe(spark, topic)
    run.wait_for(
        revenue.track_category_revenue, messages, read_table(spark, catalog), table
    )


@command
def live_closed_hours(spark, run, topic, table):
    """Publish the final order count for each closed hourly window."""
    run.wait_for(
        traffic.publish_closed_hours, run.subscribe(spark, topic, in_order=True), table
    )


@command
def live_unique_orders(spark, run, topic, table):
    """Track message counts and approximate distinct order counts per hour."""
    run.wait_for(traffic.track_unique_orders, run.subscribe(spark, topic), table)


@command
def live_trending(spark, run, topic, table):
    """Track the three most ordered products in each one-hour sliding window."""
    run.wait_for(demand.track_trending_products, run.subscribe(spark, topic), table)


@command
def live_spikes(spark, run, topic, table):
    """Maintain alerts for hourly demand spikes."""
    run.wait_for(demand.track_demand_spikes, run.subscribe(spark, topic), table)


@command
def live_frequent(spark, run, topic, table):
    """Maintain a fixed-size summary of the most frequently ordered products."""
    run.wait_for(demand.track_frequent_products, run.subscribe(spark, topic), table)


@command
def live_confirmations(spark, run, topic, bronze, table):
    """Continuously join orders from the topic with the order files that confirm them."""
    files = read_lines(spark, bronze, stream=True)
    run.wait_for(track_confirmations, run.subscribe(spark, topic), files, table)


@command
def live_sessions(spark, run, orders, table):
    """Track customer shopping sessions by streaming from an orders table."""
    run.wait_for(track_sessions, stream_table(spark, orders), table)


@command
def live_order_state(spark, run, changes, table):
    """Track each order's status and price by streaming from a change table."""
    run.wait_for(track_order_state, stream_table(spark, changes), table)


@command
def plan(spark, name, data, parameter=None, output=None, count=20):
    """Run a report, model or pipeline on a dataset."""
    plan_fn = discover_plans()[name]
    result = plan_fn(
        spark, data, **parse_parameters(plan_fn, _parse_key_values(parameter))
    )
    if "rank_no" in result.columns and not output:
        result = result.orderBy(result.columns[: result.columns.index("rank_no") + 1])
    _write_or_show(result, output, count)


def _write_or_show(df: DataFrame, output: str | None, count: int) -> None:
    if output:
        replace_table(df, output)
    else:
        df.show(count, truncate=40)


def _parse_key_values(pairs: list[str] | None) -> dict[str, str]:
    return dict(pair.split("=", 1) for pair in pairs or ())


def _add_options(parser: argparse.ArgumentParser, function: Callable) -> None:
    for name, parameter in inspect.signature(function).parameters.items():
        if name == "run":
            _add_options(parser, StreamRun)
        elif name != "spark":
            required = parameter.default is parameter.empty
            option_kwargs = (
                {"required": True} if required else {"default": parameter.default}
            )
            parser.add_argument(
                "--" + name.replace("_", "-"), **option_kwargs, **_OPTIONS.get(name, {})
            )


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command in a Spark session configured by the deployment."""
    parser = argparse.ArgumentParser(
        prog="orderflow", description="Tables of shop orders."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for function in _COMMANDS:
        name, help_text = function.__name__.replace("_", "-"), function.__doc__
        subparser = subparsers.add_parser(name, help=help_text, description=help_text)
        subparser.set_defaults(function=function)
        _add_options(subparser, function)
    arguments = vars(parser.parse_args(argv))
    function = arguments.pop("function")
    if "run" in inspect.signature(function).parameters:
        arguments["run"] = StreamRun(
            *(arguments.pop(name) for name in StreamRun._fields)
        )
    function(get_session(), **arguments)
