"""The batch pipeline from order files to the revenue report, with input data quality checks."""

from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, timestamp_seconds, unix_seconds

from orderflow.functions.times import utc_hour
from orderflow.jobs.archive import archive_files, read_archive
from orderflow.jobs.export import REPORTS, export_reports, read_report
from orderflow.jobs.refresh import (
    get_top_products,
    build_gold,
    build_silver,
    reconcile,
    refresh,
)
from orderflow.lake import Lake
from orderflow.operators import bronze_health
from orderflow.plans.deliveries import split_at_date
from orderflow.sources import bronze, shop
from orderflow.sources.scratch import materialize

END_OF_CAPTURE = datetime(2026, 7, 15, tzinfo=timezone.utc)

_LANDED_ORDER_SCHEMA = (
    "order_id string, customer_id bigint, product_name string, price double, status string,"
    " created_at string"
)


def land_orders_json(
    spark: SparkSession, data_dir: str, second_delivery: date = date(2026, 4, 1)
) -> DataFrame:
    """Land the order history as JSON files in two batches, and read the directory back."""
    lake = Lake.scratch(spark)
    for orders in split_at_date(
        shop.order_history(spark, data_dir), "processed_at", second_delivery
    ):
        bronze.land_orders(orders, lake.bronze)
    return bronze.read_json(spark, lake.bronze, _LANDED_ORDER_SCHEMA)


def bronze_to_silver(
    spark: SparkSession, data_dir: str, run_time: datetime | None = END_OF_CAPTURE
) -> DataFrame:
    """Land all order files and build the typed silver table from them."""
    lake = Lake.scratch(spark)
    bronze.land_files(shop.order_files(spark, data_dir).select("body"), lake.bronze)
    return build_silver(spark, lake.bronze, lake.silver, run_time)


def silver_to_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the gold report of revenue and orders per product from the order history."""
    return build_gold(
        spark, shop.get_table_path(data_dir, "order_history"), Lake.scratch(spark).gold
    )


def top_products_report(
    spark: SparkSession, data_dir: str, count: int = 20
) -> DataFrame:
    """Write the gold report and return the top products by revenue."""
    lake = Lake.scratch(spark)
    build_gold(spark, shop.get_table_path(data_dir, "order_history"), lake.gold)
    return get_top_products(spark, lake.gold, count)


def gold_report_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the full product ranking and the daily revenue as sorted CSV, and read them back."""
    export_path = Lake.scratch(spark).path("export")
    export_reports(spark, shop.get_table_path(data_dir, "order_history"), export_path)
    by_product, by_time = (
        read_report(spark, export_path, name).select(lit(name).alias("report"), "*")
        for name in REPORTS
    )
    return by_product.union(by_time)


def hourly_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gold snapshots from two hourly runs, before and after the last hour's files land."""
    lake = Lake.scratch(spark)
    files = shop.order_files(spark, data_dir)
    last_hour = files.agg(unix_seconds(utc_hour(F.max("landed_at")))).first()[0]
    is_before_cutoff = col("landed_at") < timestamp_seconds(lit(last_hour or 0))
    # Materialize the first result because the second run overwrites gold.
    first_run = materialize(refresh(spark, lake, files.where(is_before_cutoff)), "gold")
    second_run = refresh(spark, lake, files.where(~is_before_cutoff))
    return first_run.select(lit(1).alias("run_no"), "*").union(
        second_run.select(lit(2), "*")
    )


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh from all order files and reconcile the bronze, silver and gold totals."""
    lake = Lake.scratch(spark)
    refresh(spark, lake, shop.order_files(spark, data_dir))
    return reconcile(spark, lake)


def bronze_daily_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the order files by landing date, and return each line with its source metadata."""
    archive_path = Lake.scratch(spark).path("bronze/archive")
    archive_files(shop.order_files(spark, data_dir), archive_path)
    return read_archive(spark, archive_path)


def bronze_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the schema of the order files and report when each field first appeared."""
    return bronze_health.discover_fields(shop.order_files(spark, data_dir))


def bronze_field_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values that would load into silver as null, per landing date and field."""
    return bronze_health.compute_field_quality(shop.order_files(spark, data_dir))


def landing_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the hours in which no order file landed, and the backlog that followed."""
    return bronze_health.find_landing_gaps(shop.order_files(spark, data_dir))
