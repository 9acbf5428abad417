"""Daily revenue forecasts per category."""

import json
from datetime import date, timedelta

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    date_add,
    datediff,
    from_json,
    greatest,
    inline,
    lit,
    percentile,
    try_divide,
)

from orderflow.functions.money import money_sum
from orderflow.functions.times import utc_day_start, utc_date
from orderflow.sources.scratch import materialize

# Huber threshold: a day's influence is capped once its relative error exceeds this value.
_TYPICAL_DEVIATION = 0.05

# Regularization strengths that shrink weekday factors towards 1 and the trend slope towards 0.
_SEASONALITY_PRIOR = 0.1
_TREND_PRIOR = 300.0

_ITERATIONS = 60


def forecast_revenue(
    orders: DataFrame,
    catalog: DataFrame,
    start: date,
    days: int = 14,
    half_life_days: int = 84,
) -> DataFrame:
    """Forecast each category's revenue for `days` days from `start`, alongside actual revenue.

    Weekly seasonality and trend are fitted on total revenue, as a single category is too noisy,
    and the forecast is allocated by each category's typical share. All history is used, with
    weights that halve every `half_life_days`, so bad timestamps from 1970 are harmless. Outliers
    such as peak days and mistyped prices have bounded influence.
    """
    categories = catalog.select("product_name", "category").dropna()
    sales = materialize(_daily_sales(orders, categories, start, days), "daily")
    totals = dict(
        sales.where("day < 0").groupBy("day").agg(money_sum("revenue")).collect()
    )
    calendar = from_json(
        lit(json.dumps(_build_forecast_calendar(totals, days, half_life_days))),
        "array<struct<day: int, expected: double, weight: bigint>>",
    )
    revenue = (
        categories.select("category")
        .distinct()
        .select("category", inline(calendar))
        .join(sales, ["category", "day"], "left")
        .fillna(0.0, "revenue")
    )
    share = try_divide("revenue", "expected")
    quartiles = percentile(share, [0.25, 0.5, 0.75], col("weight"))
    trimean_share = (quartiles[0] + 2 * quartiles[1] + quartiles[2]) / 4
    shares = (
        revenue.where("day < 0").groupBy("category").agg(trimean_share.alias("share"))
    )
    return (
        revenue.where("day >= 0")
        .join(shares, "category", "left")
        .select(
            "category",
            date_add(lit(start), "day").alias("forecast_date"),
            col("revenue").alias("actual_revenue"),
            greatest(col("share") * col("expected"), lit(0.0)).alias(
                "forecast_revenue"
            ),
        )
    )


def _daily_sales(
    orders: DataFrame, categories: DataFrame, start: date, days: int
) -> DataFrame:
    """Sum `revenue` for each category and `day` that has orders, where `start` is day 0."""
    return (
        orders.where(col("created_at") < utc_day_start(start + timedelta(days)))
        .groupBy(
            "product_name", datediff(utc_date("created_at"), lit(start)).alias("day")
        )
        .agg(money_sum("price").alias("revenue"))
        .join(categories, "product_name")
        .groupBy("category", "day")
        .agg(money_sum("revenue").alias("revenue"))
    )


def _build_forecast_calendar(
    totals: dict[int, float | None], horizon_days: int, half_life_days: int
) -> list[dict]:
    """Return the `expected` total revenue and an integer `weight` for each past and future `day`.

    A day without sales counts as zero if the shop was open, i.e. had sales in the preceding week.
    """
    past = np.array(
        sorted({day + n for day in totals for n in range(7) if day + n < 0}), int
    )
    days = np.concatenate([past, np.arange(horizon_days)])
    weights = 0.5 ** ((max(past, default=0) - days).clip(min=0) / half_life_days)
    expected = np.zeros(len(days))
    if len(past):
        actuals = np.array([totals.get(day) or 0.0 for day in past.tolist()])
        expected = _fit_seasonal_trend(days, actuals.clip(min=0), weights[: len(past)])
    return [
        {"day": int(day), "expected": total, "weight": int(1000 * weight) + 1}
        for day, total, weight in zip(days, expected, weights)
    ]


def _fit_seasonal_trend(
    days: np.ndarray, totals: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Fit a linear trend with multiplicative weekly seasonality using Huber loss.

    `totals` covers the leading entries of `days`. Returns predictions for all `days`.
    """
    past = days[: len(totals)]
    weekday = days[: len(totals)] % 7
    seasonality = np.ones(7)
    trend = np.full(len(days), np.average(totals, weights=weights))
    for _ in range(_ITERATIONS):
        level = trend[: len(totals)].clip(min=0.01)
        deviation = np.abs(totals / (level * seasonality[weekday]) - 1)
        huber_weights = weights / np.maximum(deviation / _TYPICAL_DEVIATION, 1)
        seasonality = (
            np.bincount(weekday, huber_weights * totals / level, 7) + _SEASONALITY_PRIOR
        )
        seasonality /= np.bincount(weekday, huber_weights, 7) + _SEASONALITY_PRIOR
        levels = totals / seasonality[weekday]
        centre = np.average(past, weights=huber_weights)
        slope = (
            huber_weights
            * (past - centre)
            @ levels
            / (huber_weights @ (past - centre) ** 2 + _TREND_PRIOR)
        )
        trend = np.average(levels, weights=huber_weights) + slope * (days - centre)
    return trend.clip(min=0) * seasonality[days % 7]
