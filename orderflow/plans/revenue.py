"""Revenue reports over the silver tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from orderflow.lake import Lake
from orderflow.operators import revenue
from orderflow.operators.order_versions import compute_pending_by_age
from orderflow.operators.ranking import (
    ranking_order,
    with_global_rank,
    get_top_n_per_group,
)
from orderflow.sources import shop
from orderflow.sources.tables import replace_table


def revenue_ranked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all products by revenue in descending order."""
    return with_global_rank(
        revenue.aggregate_revenue(shop.order_history(spark, data_dir)), ranking_order()
    )


def revenue_over_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write revenue and order counts by hour, day, week and month to gold."""
    return _write_gold_report(
        revenue.aggregate_revenue_by_period(shop.order_history(spark, data_dir))
    )


def product_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write revenue and order counts by day and product to gold."""
    return _write_gold_report(
        revenue.aggregate_daily_revenue(
            shop.order_history(spark, data_dir), ["product_name"]
        )
    )


def revenue_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each product's revenue by order status."""
    return revenue.aggregate_revenue_by_status(shop.order_history(spark, data_dir))


def revenue_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a revenue cube over product, status and month to gold, including subtotals."""
    return _write_gold_report(
        revenue.build_revenue_cube(shop.order_history(spark, data_dir))
    )


def streamed_units_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write revenue (price times quantity) per product from streamed orders to gold."""
    return _write_gold_report(
        revenue.aggregate_unit_revenue(shop.streamed_orders(spark, data_dir))
    )


def unified_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write daily product revenue to gold, deduplicating orders between batch and streaming."""
    orders = shop.order_history(spark, data_dir)
    return _write_gold_report(
        revenue.aggregate_combined_daily_revenue(
            orders, shop.streamed_orders(spark, data_dir)
        )
    )


def category_monthly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each category's monthly revenue, revenue share and month-over-month growth."""
    orders = shop.order_history(spark, data_dir)
    return revenue.compute_category_growth(
        orders, shop.product_catalog(spark, data_dir)
    )


def product_moving_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's daily revenue with rolling seven-day and cumulative totals."""
    return revenue.compute_rolling_revenue(shop.order_history(spark, data_dir))


def daily_top_products(spark: SparkSession, data_dir: str, count: int = 3) -> DataFrame:
    """Return the top `count` products by revenue for each day."""
    dated_orders = shop.order_history(spark, data_dir).where(
        col("created_at").isNotNull()
    )
    daily_revenue = revenue.aggregate_daily_revenue(dated_orders, ["product_name"])
    return get_top_n_per_group(daily_revenue, ["order_date"], ranking_order(), count)


def pending_order_aging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and total amount of pending orders by age band."""
    return compute_pending_by_age(shop.order_history(spark, data_dir))


def _write_gold_report(report: DataFrame) -> DataFrame:
    return replace_table(report, Lake.scratch(report.sparkSession).gold)
