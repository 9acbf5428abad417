"""Customer analytics reports."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from orderflow.lake import Lake
from orderflow.models.segments import segment_customers
from orderflow.operators import customers, sketches
from orderflow.sources import shop
from orderflow.sources.tables import replace_table


def customer_value_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each customer from 1 to 5 on recency, frequency and monetary value (RFM)."""
    return customers.compute_rfm_scores(shop.order_history(spark, data_dir))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly retention and revenue for customer cohorts by first order month."""
    return customers.compute_cohort_retention(shop.order_history(spark, data_dir))


def approx_rolling_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write daily customer sketches and use them to estimate 1-, 7- and 28-day active customers."""
    daily_sketches = sketches.build_daily_customer_sketches(
        shop.order_history(spark, data_dir)
    )
    path = Lake.scratch(spark).path("gold/customer_sketches")
    sketch_table = replace_table(sketches.materialize_sketches(daily_sketches), path)
    return sketches.estimate_rolling_customers(sketch_table)


def customer_segments(
    spark: SparkSession, data_dir: str, today: date = date(2026, 7, 1)
) -> DataFrame:
    """Cluster customers into five segments by recency, frequency and monetary value."""
    return segment_customers(shop.order_history(spark, data_dir), today)
