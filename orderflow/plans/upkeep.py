"""Incremental loads, merges, corrections and audits of the silver and gold tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, when

from orderflow.jobs import gold, silver, star
from orderflow.jobs.purge import Stores, purge_orders
from orderflow.lake import Lake
from orderflow.operators import audits
from orderflow.operators.order_lines import conform_orders, parse_raw_orders
from orderflow.operators.order_versions import (
    compute_pending_by_day,
    build_status_periods,
)
from orderflow.operators.revenue import revenue_measures
from orderflow.plans.deliveries import load_file_deliveries, split_at_date
from orderflow.schemas import ORDER_FIELDS, REVENUE_FIELDS, Field
from orderflow.sources import shop
from orderflow.sources.bronze import land_files
from orderflow.sources.tables import read_table, replace_table
from orderflow.sources.versioned import Load, VersionedTable


def silver_validate_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load valid orders into silver and return the quarantined records."""
    lake = Lake.scratch(spark)
    files = shop.order_files(spark, data_dir)
    return silver.load_validated(files, lake.silver, lake.path("silver/quarantine"))


def silver_incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return silver after three incremental loads: one per week, then one with no new files."""
    lake = Lake.scratch(spark)
    for load_no, files in enumerate(
        [*load_file_deliveries(spark, data_dir), None], start=1
    ):
        if files is not None:
            land_files(files, lake.bronze)
        silver.load_new_files(spark, lake.bronze, lake.silver, lake.checkpoint, load_no)
    return read_table(spark, lake.silver)


def silver_schema_evolution(
    spark: SparkSession, data_dir: str, channel_from: date = date(2026, 7, 12)
) -> DataFrame:
    """Add `channel` to the schema between loads and aggregate revenue by it over old and new rows."""
    lake = Lake.scratch(spark)
    files = split_at_date(shop.order_files(spark, data_dir), "landed_at", channel_from)
    silver.append_files(files.earlier, lake.silver)
    silver.append_files(
        files.later, lake.silver, [*ORDER_FIELDS, Field("channel", "channel")]
    )
    orders = read_table(spark, lake.silver, merge_schema=True)
    return orders.groupBy("channel").agg(
        count("*").alias("row_count"), *revenue_measures()
    )


def silver_latest_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the history to each order's latest version, quarantining rows without an ID."""
    lake = Lake.scratch(spark)
    orders = shop.order_history(spark, data_dir)
    return silver.load_latest_orders(
        orders, lake.silver, lake.path("silver/unidentified")
    )


def silver_upsert_landed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the order history into silver and upsert the order files by order ID."""
    table = _create_history_table(spark, data_dir)
    silver.upsert_files(table, shop.order_files(spark, data_dir))
    return table.read()


def silver_apply_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the order history into silver and apply CDC updates and deletes."""
    table = _create_history_table(spark, data_dir)
    silver.apply_changes(table, shop.order_changes(spark, data_dir))
    return table.read()


def purge_deleted_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite bronze and both silver tables without deleted orders and return the purge report."""
    lake = Lake.scratch(spark)
    land_files(shop.order_files(spark, data_dir).select("body"), lake.bronze)
    replace_table(shop.order_history(spark, data_dir), lake.silver)
    replace_table(shop.streamed_orders(spark, data_dir), lake.stream_silver)
    return purge_orders(
        shop.order_changes(spark, data_dir), Stores.of(lake), Lake.scratch(spark)
    )


def order_status_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each order's status history as validity periods (SCD Type 2)."""
    orders = shop.order_history(spark, data_dir)
    periods = build_status_periods(orders, shop.order_changes(spark, data_dir))
    return replace_table(periods, Lake.scratch(spark).path("silver/status_periods"))


def open_orders_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the orders that were pending at the end of each day."""
    return compute_pending_by_day(
        shop.order_history(spark, data_dir), shop.order_changes(spark, data_dir)
    )


def streamed_orders_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the streaming silver table into a few files per order date."""
    streamed_orders = shop.streamed_orders(spark, data_dir)
    return silver.compact_by_day(
        streamed_orders, Lake.scratch(spark).stream_silver, "order_time"
    )


def gold_incremental_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge weekly files into the historical revenue report; replay week two to exercise idempotency."""
    report = VersionedTable(spark, Lake.scratch(spark).gold, gold.REVENUE_KEYS)
    gold.add_to_revenue(report, shop.order_history(spark, data_dir), Load("history"))
    week1_orders, week2_orders = (
        conform_orders(parse_raw_orders(files, REVENUE_FIELDS), REVENUE_FIELDS)
        for files in load_file_deliveries(spark, data_dir)
    )
    for week, orders in ((1, week1_orders), (2, week2_orders), (2, week2_orders)):
        gold.add_to_revenue(report, orders, Load("files", week))
    return report.read()


def gold_apply_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write revenue by product and status, then update it incrementally from the change feed."""
    report = VersionedTable(spark, Lake.scratch(spark).gold, gold.STATUS_KEYS)
    orders = shop.order_history(spark, data_dir)
    gold.build_status_report(report, orders)
    gold.apply_changes_to_status_report(
        report, orders, shop.order_changes(spark, data_dir), Load("changes")
    )
    return report.read().select(*gold.STATUS_KEYS, "total_revenue", "total_orders")


def daily_gold_restatement(
    spark: SparkSession, data_dir: str, late_from: date = date(2026, 6, 24)
) -> DataFrame:
    """Write daily revenue, restate it with late-arriving orders, and flag the restated days."""
    report = VersionedTable(spark, Lake.scratch(spark).gold, gold.DAILY_KEYS)
    orders = split_at_date(
        shop.order_history(spark, data_dir), "processed_at", late_from
    )
    gold.restate_days(report, orders.earlier, Load("initial"))
    gold.restate_days(report, orders.later, Load("late"))
    is_restated = col("last_load") == "late"
    previous_revenue = when(is_restated, col("earlier_revenue")).otherwise(
        col("total_revenue")
    )
    daily_revenue = report.read().withColumns(
        {"earlier_revenue": previous_revenue, "restated": is_restated}
    )
    return daily_revenue.drop("last_load")


def gold_star_schema(
    spark: SparkSession, data_dir: str, second_load: date = date(2026, 4, 1)
) -> DataFrame:
    """Build the order fact and dimension tables in two loads and return them joined."""
    path = Lake.scratch(spark).path("gold/star")
    catalog = shop.product_catalog(spark, data_dir)
    loads = split_at_date(
        shop.order_history(spark, data_dir), "processed_at", second_load
    )
    for load_no, orders in enumerate(loads, start=1):
        star.load_star(orders, catalog, path, load_no)
    dimension_keys = star.DIMENSIONS.values()
    attributes = ["product_name", "category", "customer_id"]
    return star.read_star(spark, path).select(
        "order_uuid",
        *dimension_keys,
        "price",
        "status",
        *attributes,
        "first_order_date"
    )


def flow_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the batch and streaming silver tables by order ID."""
    orders = shop.order_history(spark, data_dir)
    return audits.reconcile_batch_and_stream(
        orders, shop.streamed_orders(spark, data_dir)
    )


def duplicate_order_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate order IDs in the history and the revenue attributed to them."""
    return audits.find_duplicate_orders(shop.order_history(spark, data_dir))


def monthly_revenue_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bridge reported monthly revenue to revenue net of duplicates, changes and cancellations."""
    orders = shop.order_history(spark, data_dir)
    return audits.build_revenue_bridge(orders, shop.order_changes(spark, data_dir))


def _create_history_table(spark: SparkSession, data_dir: str) -> VersionedTable:
    table = silver.open_orders_table(spark, Lake.scratch(spark).silver)
    table.replace(shop.order_history(spark, data_dir))
    return table
