"""Tests that models beat their baselines on holdout data, avoid leakage and handle edge cases."""

import math
from collections import Counter, defaultdict
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, when

from orderflow import schemas
from orderflow.functions.times import utc_day_start
from orderflow.models.cancellation import score_cancellations
from orderflow.models.forecast import forecast_revenue
from orderflow.models.logistic import fit_probability
from orderflow.models.recommendations import PRIOR_PRODUCTS, recommend
from orderflow.models.repeat_purchase import score_repeat_purchases
from orderflow.models.segments import segment_customers
from orderflow.plans import predictions
from orderflow.plans.common_sql import HISTORY_CTE, money_sum
from orderflow.plans.customers import customer_segments
from orderflow.sources import shop
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    parse_utc,
    connect_duckdb,
    make_df,
    make_history_df,
    order,
)

HOLDOUT_START = predictions.HOLDOUT_START_DATE


def area_under_roc(labels, scores):
    labels = np.array(labels)
    ranks = pd.Series(scores).rank().to_numpy()
    positives = labels.sum()
    return (
        (ranks[labels].sum() - positives * (positives + 1) / 2)
        / positives
        / (~labels).sum()
    )


def replace_values_from_cutoff(orders_df, cutoff, **replacements):
    """Overwrite the given columns for orders created on or after the cutoff."""
    is_holdout = col("created_at") >= utc_day_start(cutoff)
    return orders_df.withColumns(
        {
            name: when(is_holdout, value).otherwise(col(name))
            for name, value in replacements.items()
        }
    )


def load_categories_and_purchases(spark, data_dir):
    """Return each catalog product's category and each customer's training and holdout purchases."""
    categories = dict(
        shop.product_catalog(spark, data_dir)["product_name", "category"].collect()
    )
    train = defaultdict(set)
    holdout = defaultdict(set)
    for row in shop.order_history(spark, data_dir).collect():
        if (
            row.customer_id is not None
            and row.created_at
            and row.product_name in categories
        ):
            (train if row.created_at.date() < HOLDOUT_START else holdout)[
                row.customer_id
            ].add(row.product_name)
    return categories, train, holdout


def collect_recommendation_lists(recommendations_df):
    recommendations = defaultdict(list)
    for customer, rank_no, name in sorted(recommendations_df.collect()):
        recommendations[customer].append(name)
        assert rank_no == len(recommendations[customer])
    return recommendations


def test_fit_probability_recovers_known_rates_on_large_dataset(spark):
    train_df = spark.range(20_000_000).withColumn("flag", col("id") % 2)
    label = floor(col("id") / 2) % 100 < 5 + 25 * col("flag")
    probability = fit_probability(train_df, [col("flag")], label)
    probabilities = dict(train_df.where("id < 2").select("flag", probability).collect())
    assert probabilities == pytest.approx({0: 0.05, 1: 0.3}, abs=0.002)


def test_cancellation_scores_meet_auc_and_calibration_thresholds(spark, sample_dir):
    scored_df = predictions.cancellation_risk(spark, sample_dir)
    labeled_rows = scored_df.where("status IN ('COMPLETED', 'CANCELLED')").collect()
    labels = [row.status == "CANCELLED" for row in labeled_rows]
    probabilities = [row.cancel_probability for row in labeled_rows]
    assert area_under_roc(labels, probabilities) >= 0.65
    assert np.mean(probabilities) == pytest.approx(np.mean(labels), abs=0.03)


def test_all_holdout_orders_are_scored_regardless_of_status(spark, awkward_dir):
    orders_df = shop.order_history(spark, awkward_dir)
    scored_df = score_cancellations(orders_df, HOLDOUT_START)
    holdout_df = orders_df.where(col("created_at") >= utc_day_start(HOLDOUT_START))
    assert_rows_equal(scored_df.drop("cancel_probability"), holdout_df)
    assert all(0 < row.cancel_probability < 1 for row in scored_df.collect())
    modified_df = replace_values_from_cutoff(
        orders_df,
        HOLDOUT_START,
        status="CANCELLED",
        processed_at=parse_utc("2027-01-01"),
    )
    rescored_df = score_cancellations(modified_df, HOLDOUT_START)
    assert_rows_equal(
        rescored_df.drop("status", "processed_at"),
        scored_df.drop("status", "processed_at"),
    )


@pytest.mark.parametrize(
    "statuses",
    [[], ["COMPLETED"], ["CANCELLED", "CANCELLED"], ["COMPLETED", "CANCELLED"]],
)
def test_cancel_probability_is_valid_with_minimal_training_data(spark, statuses):
    train_orders = [
        order(price=10.0**power, status=status) for power, status in enumerate(statuses)
    ]
    order_with_nulls = order(None, None, None, None, None, "2026-06-01")
    [scored_row] = score_cancellations(
        make_history_df(spark, *train_orders, order_with_nulls), HOLDOUT_START
    ).collect()
    assert 0 < scored_row.cancel_probability < 1


def test_repeat_purchase_scores_meet_auc_and_calibration_thresholds(spark, sample_dir):
    _, labels, probabilities = zip(
        *predictions.repeat_purchase_score(spark, sample_dir).collect()
    )
    assert area_under_roc(labels, probabilities) >= 0.85
    assert np.mean(probabilities) == pytest.approx(np.mean(labels), abs=0.05)


def test_repeat_purchase_scores_ignore_holdout_data(spark, data_dir):
    orders_df = shop.order_history(spark, data_dir)
    scored_df = score_repeat_purchases(orders_df, HOLDOUT_START)
    sql = f"""
        WITH {HISTORY_CTE}
        SELECT customer_id, bool_or(date_trunc('month', created_at) = '{HOLDOUT_START}') AS ordered_again
        FROM history WHERE customer_id IS NOT NULL GROUP BY ALL HAVING min(created_at) < '{HOLDOUT_START}'"""
    with connect_duckdb(data_dir) as connection:
        assert_matches_sql(scored_df.drop("repeat_probability"), connection, sql)
    train_only_scores_df = score_repeat_purchases(
        orders_df.where(col("created_at") < utc_day_start(HOLDOUT_START)), HOLDOUT_START
    )
    assert_rows_equal(
        train_only_scores_df.drop("ordered_again"), scored_df.drop("ordered_again")
    )


def test_forecast_beats_seasonal_naive_baseline(spark, sample_dir):
    with connect_duckdb(sample_dir) as connection:
        sales = connection.sql(
            f"""WITH {HISTORY_CTE} SELECT category, CAST(created_at AS DATE), {money_sum()}
                FROM history JOIN product_catalog USING (product_name) GROUP BY ALL"""
        ).fetchall()
    revenue = defaultdict(
        float, {(category, day): total or 0 for category, day, total in sales}
    )
    forecast_start = date(2026, 6, 17)
    rows = predictions.revenue_forecast(spark, sample_dir).collect()
    assert len(set(row[:2] for row in rows)) == len(rows) == 16 * 14
    model_error = naive_error = 0
    for category, day, actual, forecast in rows:
        assert actual == pytest.approx(revenue[category, day])
        model_error += abs(forecast - actual)
        same_weekday = forecast_start + timedelta((day - forecast_start).days % 7 - 7)
        naive_error += abs(revenue[category, same_weekday] - actual)
    assert model_error < 0.8 * naive_error


def test_forecast_captures_seasonality_and_trend_despite_outlier(spark):
    def base_revenue(day):
        return (1000 + 5 * day) * (2 if day % 7 == 3 else 1)

    history_start = parse_utc("2026-01-01")
    sales = [
        order(price=float(base_revenue(day)), created=history_start + timedelta(day))
        for day in range(154)
    ]
    outlier = order(price=50_000.0, created=history_start + timedelta(136))
    catalog_df = make_df(
        spark, schemas.PRODUCT_CATALOG_SCHEMA, [("lamp", "light", 1.0, None)]
    )
    forecast_start = (history_start + timedelta(140)).date()
    rows = forecast_revenue(
        make_history_df(spark, *sales, outlier), catalog_df, forecast_start
    ).collect()
    assert len(rows) == 14
    assert all(
        row.forecast_revenue == pytest.approx(row.actual_revenue, rel=0.02)
        for row in rows
    )


def test_forecast_uses_full_history_and_handles_single_training_day(spark, sample_dir):
    orders_df = shop.order_history(spark, sample_dir)
    catalog_df = shop.product_catalog(spark, sample_dir)

    def compute_forecast_total(history_df):
        forecast_df = forecast_revenue(history_df, catalog_df, date(2026, 6, 17))
        return forecast_df.agg(F.sum("forecast_revenue")).first()[0]

    assert compute_forecast_total(
        orders_df.where("month(created_at) > 1")
    ) != pytest.approx(compute_forecast_total(orders_df), rel=1e-4)
    assert (
        compute_forecast_total(orders_df.where("date(created_at) = '2026-06-16'")) > 0
    )


def test_repeat_probability_decreases_beyond_one_year_of_inactivity(spark, sample_dir):
    inactive_df = make_history_df(
        spark,
        order(customer=-1, created="2025-01-01"),
        order(customer=-2, created="2021-01-01"),
    )
    scored_df = score_repeat_purchases(
        shop.order_history(spark, sample_dir).union(inactive_df), HOLDOUT_START
    )
    less_recent, more_recent = sorted(
        scored_df.where("customer_id IN (-1, -2)").collect()
    )
    assert less_recent.repeat_probability < more_recent.repeat_probability


def test_forecast_ignores_holdout_data(spark, data_dir):
    orders_df = shop.order_history(spark, data_dir)
    catalog_df = shop.product_catalog(spark, data_dir)
    forecast_rows = (
        forecast_revenue(orders_df, catalog_df, HOLDOUT_START)
        .drop("actual_revenue")
        .collect()
    )
    assert all(0 <= row.forecast_revenue < math.inf for row in forecast_rows)
    modified_df = replace_values_from_cutoff(orders_df, HOLDOUT_START, price=1e6)
    assert_rows_equal(
        forecast_revenue(modified_df, catalog_df, HOLDOUT_START).drop("actual_revenue"),
        forecast_rows,
    )


def test_recommendations_beat_popularity_baseline(spark, sample_dir):
    categories, train, holdout = load_categories_and_purchases(spark, sample_dir)
    recommendations = collect_recommendation_lists(
        predictions.product_recommendations(spark, sample_dir)
    )
    buyer_counts = Counter(name for names in train.values() for name in names)
    best_sellers = sorted(categories, key=lambda name: (-buyer_counts[name], name))
    hits = baseline_hits = 0
    for customer, purchased in train.items():
        baseline = [name for name in best_sellers if name not in purchased][:10]
        hits += not holdout[customer].isdisjoint(recommendations[customer])
        baseline_hits += not holdout[customer].isdisjoint(baseline)
    assert hits >= 1.3 * baseline_hits > 0


def test_recommendations_match_brute_force_scoring(spark, data_dir):
    categories, train, _ = load_categories_and_purchases(spark, data_dir)
    buyer_counts = Counter(name for names in train.values() for name in names)
    category_totals = Counter(categories[name] for name in buyer_counts.elements())
    prior = PRIOR_PRODUCTS / buyer_counts.total()
    orders_df = shop.order_history(spark, data_dir)
    catalog_df = shop.product_catalog(spark, data_dir)
    recommendations = collect_recommendation_lists(
        recommend(orders_df, catalog_df, HOLDOUT_START)
    )
    assert recommendations.keys() <= train.keys()
    for customer, purchased in train.items():
        category_affinity = Counter(categories[name] for name in purchased)
        scores = {
            name: buyer_counts[name]
            * (category_affinity[category] / (category_totals[category] or 1) + prior)
            for name, category in categories.items()
            if name not in purchased
        }
        top_products = sorted(
            (-score, -buyer_counts[name], name) for name, score in scores.items()
        )[:10]
        assert recommendations[customer] == [name for *_, name in top_products]


def test_segments_form_compact_clusters(spark, sample_dir):
    rows = np.array(customer_segments(spark, sample_dir).drop("customer_id").collect())
    features, segments = np.log1p(rows[:, :3]), rows[:, 3].astype(int)
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    assert set(segments) == set(range(5))
    centroids = np.array(
        [features[segments == segment].mean(axis=0) for segment in range(5)]
    )
    nearest_centroid = ((features[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
    assert (nearest_centroid == segments).mean() >= 0.95
    assert ((features - centroids[segments]) ** 2).sum() <= 0.3 * (features**2).sum()


def test_every_paying_customer_is_in_a_segment(spark, awkward_dir):
    sql = f"""
        WITH {HISTORY_CTE}
        SELECT customer_id,
               CAST(greatest(0, DATE '2026-07-01' - CAST(max(created_at) AS DATE)) AS INTEGER)
                   AS recency_days,
               count(*) AS row_count, {money_sum()} AS total_revenue
        FROM history WHERE customer_id NOTNULL AND created_at NOTNULL AND price > 0 GROUP BY ALL"""
    segments_df = customer_segments(spark, awkward_dir).where(
        col("segment").between(0, 4)
    )
    with connect_duckdb(awkward_dir) as connection:
        assert_matches_sql(segments_df.drop("segment"), connection, sql)


def test_identical_customers_share_a_segment(spark):
    segments_df = segment_customers(
        make_history_df(spark, order(customer=1), order(customer=2)), HOLDOUT_START
    )
    assert_rows_equal(segments_df, [(1, 61, 1, 10.0, 0), (2, 61, 1, 10.0, 0)])


@pytest.mark.parametrize(
    "plan",
    [
        customer_segments,
        predictions.cancellation_risk,
        predictions.repeat_purchase_score,
        predictions.product_recommendations,
        predictions.revenue_forecast,
    ],
    ids=lambda plan: plan.__name__,
)
def test_empty_input_returns_no_rows(spark, empty_dir, plan):
    assert plan(spark, empty_dir).collect() == []
