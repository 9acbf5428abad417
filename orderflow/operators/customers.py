"""Customer analytics: RFM scoring, cohort retention and sessionization."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, unix_micros, zeroifnull

from orderflow.functions.money import money_sum
from orderflow.functions.times import month_number, time_bucket, utc_month
from orderflow.operators.quantiles import compute_exact_percentiles
from orderflow.operators.revenue import (
    revenue_measures,
    aggregate_revenue,
    rollup_measures,
)
from orderflow.sources.scratch import materialize

SESSION_GAP = timedelta(minutes=30)

_QUINTILES = {"p20": 20, "p40": 40, "p60": 60, "p80": 80}


def filter_attributable_orders(orders: DataFrame) -> DataFrame:
    """Return orders with a non-null `customer_id` and `created_at`."""
    return orders.where(col("customer_id").isNotNull() & col("created_at").isNotNull())


def compute_rfm_scores(orders: DataFrame) -> DataFrame:
    """Score each customer from 1 to 5 on recency, frequency and spend; ties get the same score.

    A score increases by one for each full 20% of customers with a lower value. This needs only the
    four quintile boundaries of each metric, avoiding a global ranking of customers.
    """
    customers = materialize(
        filter_attributable_orders(orders)
        .groupBy("customer_id")
        .agg(
            F.max("created_at").alias("last_order_at"),
            count("order_uuid").alias("total_orders"),
            zeroifnull(money_sum("price")).alias("total_revenue"),
        ),
        "customers",
    )
    metrics = {
        "recency_score": unix_micros("last_order_at").cast("double"),
        "frequency_score": col("total_orders").cast("double"),
        "spend_score": col("total_revenue"),
    }
    unpivoted = customers.withColumns(metrics).unpivot(
        [], list(metrics), "score", "value"
    )
    boundaries = {
        row.score: [row[name] for name in _QUINTILES]
        for row in compute_exact_percentiles(
            unpivoted, ["score"], "value", _QUINTILES
        ).collect()
    }

    def compute_score(name: str) -> Column:
        exceeded = (
            (metrics[name] > boundary).cast("int")
            for boundary in boundaries.get(name, ())
        )
        return sum(exceeded, lit(1))

    return customers.withColumns({name: compute_score(name) for name in metrics})


def compute_cohort_retention(orders: DataFrame) -> DataFrame:
    """Compute monthly retention for customer cohorts defined by first order month."""
    with_month = filter_attributable_orders(orders).withColumn(
        "month", utc_month("created_at")
    )
    monthly = aggregate_revenue(with_month, ["customer_id", "month"])
    activity = (
        monthly.withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("customer_id"))
        )
        .withColumn(
            "months_since", month_number("month") - month_number("cohort_month")
        )
        .groupBy("cohort_month", "months_since")
        .agg(count("*").alias("active_customers"), *rollup_measures())
    )
    # Every customer is active in their first month, so the maximum count is the cohort size.
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_month"))
    return activity.select(
        "cohort_month",
        "months_since",
        "active_customers",
        (col("active_customers") / cohort_size).alias("retention"),
        "total_revenue",
    )


def build_partial_sessions(
    orders: DataFrame, gap: timedelta = SESSION_GAP
) -> DataFrame:
    """Pre-aggregate each customer's orders into time buckets of length `gap`.

    Orders in one bucket always belong to the same session. This limits even the most active
    customer to one row per bucket.
    """
    bucket = time_bucket("created_at", int(gap.total_seconds()))
    return (
        filter_attributable_orders(orders)
        .groupBy("customer_id", bucket.alias("span"))
        .agg(
            F.min("created_at").alias("session_start"),
            F.max("created_at").alias("session_end"),
            *revenue_measures(),
        )
        .drop("span")
    )


def merge_sessions(sessions: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Merge each customer's full or partial sessions that overlap or are at most `gap` apart."""
    window = Window.partitionBy("customer_id").orderBy("session_start")
    previous_end = F.max("session_end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    idle_micros = unix_micros("session_start") - unix_micros(previous_end)
    return (
        sessions.withColumn(
            "after_break", idle_micros > gap // timedelta(microseconds=1)
        )
        .withColumn("session_no", count_if("after_break").over(window))
        .groupBy("customer_id", "session_no")
        .agg(
            F.min("session_start").alias("session_start"),
            F.max("session_end").alias("session_end"),
            *rollup_measures(),
        )
        .drop("session_no")
    )
