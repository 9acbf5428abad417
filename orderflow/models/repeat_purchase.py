"""Repeat purchase probability model."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    datediff,
    lit,
    log1p,
    struct,
    when,
)

from orderflow.functions.times import utc_date
from orderflow.models.logistic import fit_probability
from orderflow.operators.customers import filter_attributable_orders
from orderflow.sources.scratch import materialize


def score_repeat_purchases(
    orders: DataFrame, cutoff: date, horizon_days: int = 30
) -> DataFrame:
    """Predict each existing customer's probability of ordering in the `horizon_days` from `cutoff`.

    Training labels come from the last `horizon_days` before the cutoff, with features as of the
    start of that window. The returned `ordered_again` is the actual outcome, for evaluation.
    """
    day = datediff(utc_date("created_at"), lit(cutoff)).alias("day")
    active_days = (
        filter_attributable_orders(orders).select("customer_id", day).distinct()
    )
    customers = materialize(
        active_days.groupBy("customer_id").agg(
            _aggregate_customer_history(-horizon_days, horizon_days).alias("earlier"),
            _aggregate_customer_history(0, horizon_days).alias("current"),
        ),
        "standings",
    )

    def select_snapshot(snapshot_col: str) -> DataFrame:
        return customers.select("customer_id", f"{snapshot_col}.*").where(
            col("visits") > 0
        )

    days_between_visits = (col("tenure") - col("silence") + horizon_days) / col(
        "visits"
    )
    features = [
        *(log1p(name) for name in ("visits", "recent_visits", "silence", "tenure")),
        log1p(col("silence") / days_between_visits),
    ]
    probability = fit_probability(
        select_snapshot("earlier"), features, col("ordered_again")
    )
    return select_snapshot("current").select(
        "customer_id", "ordered_again", probability.alias("repeat_probability")
    )


def _aggregate_customer_history(as_of_day: int, horizon_days: int) -> Column:
    """Aggregate a customer's active days into features before `as_of_day` and the outcome label."""
    days_ago = as_of_day - col("day")
    days_since_visit = when(days_ago > 0, days_ago)
    return struct(
        count(days_since_visit).alias("visits"),
        count_if(days_ago.between(1, horizon_days)).alias("recent_visits"),
        F.min(days_since_visit).alias("silence"),
        F.max(days_since_visit).alias("tenure"),
        bool_or(days_ago.between(1 - horizon_days, 0)).alias("ordered_again"),
    )
