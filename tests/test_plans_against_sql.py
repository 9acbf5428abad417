"""Tests that every deterministic plan returns the same rows as its reference SQL in DuckDB."""

import pytest

from orderflow.plans import (
    batch,
    batch_sql,
    customers,
    customers_sql,
    live,
    live_sql,
    products,
    products_sql,
    revenue,
    revenue_sql,
    topic,
    topic_sql,
    upkeep,
    upkeep_sql,
)
from tests.awkward import STRESS_TEST_CONF
from tests.support import assert_matches_sql, connect_duckdb, run_cases_concurrently

SQL_BY_JOB = {
    batch.land_orders_json: batch_sql.LANDED_ORDERS,
    batch.bronze_to_silver: batch_sql.SILVER_ORDERS,
    batch.silver_to_gold: batch_sql.REVENUE_BY_PRODUCT,
    batch.top_products_report: batch_sql.TOP_PRODUCTS,
    batch.hourly_refresh: batch_sql.REVENUE_AFTER_EACH_RUN,
    batch.layer_reconciliation: batch_sql.LAYER_TOTALS,
    batch.bronze_schema_inference: batch_sql.DISCOVERED_FIELDS,
    batch.bronze_field_quality: batch_sql.FIELD_QUALITY,
    batch.landing_gaps: batch_sql.LANDING_GAPS,
    batch.gold_report_export: batch_sql.EXPORTED_REPORTS,
    topic.publish_and_ingest: topic_sql.REPLAYED_ORDERS,
    topic.stream_ingest: topic_sql.DECODED_ORDERS,
    topic.stream_ingest_restart: topic_sql.ORDERS_WITH_OFFSETS,
    topic.stream_ingest_from_latest: topic_sql.SECOND_WEEK_ORDERS,
    topic.broker_live_ingest: topic_sql.ORDERS_WITH_ARRIVAL,
    topic.stream_dedup_orders: topic_sql.FIRST_MESSAGES,
    topic.stream_dead_letters: topic_sql.DEAD_LETTERS,
    topic.topic_backfill_with_raw: topic_sql.ORDERS_WITH_CORRUPT_PAYLOADS,
    topic.topic_offset_gaps: topic_sql.OFFSET_GAPS,
    topic.ingest_lag_by_hour: topic_sql.HOURLY_LAG,
    topic.topic_disorder_profile: topic_sql.OUT_OF_ORDER_STATS,
    topic.topic_retry_audit: topic_sql.DAILY_RETRIES,
    upkeep.silver_validate_quarantine: upkeep_sql.QUARANTINED_LINES,
    upkeep.silver_incremental_load: upkeep_sql.ORDERS_BY_LOAD,
    upkeep.silver_schema_evolution: upkeep_sql.REVENUE_BY_CHANNEL,
    upkeep.silver_latest_orders: upkeep_sql.LATEST_ORDERS,
    upkeep.silver_upsert_landed: upkeep_sql.UPSERTED_ORDERS,
    upkeep.silver_apply_changes: upkeep_sql.CHANGED_ORDERS,
    upkeep.purge_deleted_orders: upkeep_sql.PURGE_RECEIPT,
    upkeep.order_status_periods: upkeep_sql.STATUS_PERIODS,
    upkeep.open_orders_by_day: upkeep_sql.PENDING_BY_DAY,
    upkeep.streamed_orders_compaction: upkeep_sql.DATED_STREAM_ORDERS,
    upkeep.gold_incremental_merge: upkeep_sql.REVENUE_OF_HISTORY_AND_FILES,
    upkeep.gold_apply_changes: upkeep_sql.CHANGED_REVENUE_BY_STATUS,
    upkeep.daily_gold_restatement: upkeep_sql.RESTATED_DAYS,
    upkeep.flow_reconciliation: upkeep_sql.BATCH_STREAM_RECONCILIATION,
    upkeep.duplicate_order_audit: upkeep_sql.DUPLICATE_ORDERS,
    upkeep.monthly_revenue_bridge: upkeep_sql.REVENUE_BRIDGE,
    revenue.revenue_ranked: revenue_sql.RANKED_REVENUE,
    revenue.revenue_over_time: revenue_sql.REVENUE_BY_PERIOD,
    revenue.product_daily_revenue: revenue_sql.DAILY_PRODUCT_REVENUE,
    revenue.revenue_by_status: revenue_sql.STATUS_SPLIT,
    revenue.revenue_cube: revenue_sql.REVENUE_CUBE,
    revenue.streamed_units_revenue: revenue_sql.UNITS_REVENUE,
    revenue.unified_revenue: revenue_sql.COMBINED_DAILY_REVENUE,
    revenue.category_monthly_growth: revenue_sql.CATEGORY_GROWTH,
    revenue.product_moving_revenue: revenue_sql.MOVING_REVENUE,
    revenue.daily_top_products: revenue_sql.DAILY_TOP_PRODUCTS,
    revenue.pending_order_aging: revenue_sql.PENDING_BY_AGE,
    products.revenue_by_clean_name: products_sql.REVENUE_BY_CLEAN_NAME,
    products.product_lineage_revenue: products_sql.REVENUE_BY_SUCCESSOR,
    products.product_abc_classes: products_sql.ABC_CLASSES,
    products.price_outliers: products_sql.PRICE_OUTLIERS,
    products.price_elasticity: products_sql.ELASTICITIES,
    products.products_bought_together: products_sql.PAIRS_WITH_LIFT,
    products.frequent_product_sets: products_sql.FREQUENT_ITEMSETS,
    products.product_families: products_sql.PRODUCT_FAMILIES,
    products.next_purchase_rank: products_sql.NEXT_PURCHASE_SCORES,
    customers.customer_value_scores: customers_sql.RFM_SCORES,
    customers.cohort_retention: customers_sql.COHORTS,
    live.stream_gold_revenue: live_sql.TOPIC_REVENUE,
    live.stream_hourly_revenue: live_sql.HOURLY_REVENUE,
    live.stream_category_revenue: live_sql.CATEGORY_REVENUE,
    live.stream_trending_products: live_sql.TRENDING_PRODUCTS,
    live.stream_demand_spikes: live_sql.DEMAND_SPIKES,
    live.stream_match_landed_orders: live_sql.CONFIRMED_MESSAGES,
    live.stream_customer_sessions: live_sql.CUSTOMER_SESSIONS,
    live.stream_order_state: live_sql.ORDER_STATES,
}


@pytest.fixture(scope="module")
def compared(request, spark, sample_dir, awkward_dir, empty_dir):
    stress_session = spark.newSession()
    for key, value in STRESS_TEST_CONF.items():
        stress_session.conf.set(key, value)
    inputs = {
        "sample": (spark, sample_dir),
        "awkward": (stress_session, awkward_dir),
        "empty": (spark, empty_dir),
    }

    def assert_plan_matches_sql(data, plan):
        session, data_dir = inputs[data]
        with connect_duckdb(data_dir) as connection:
            assert_matches_sql(plan(session, data_dir), connection, SQL_BY_JOB[plan])

    return run_cases_concurrently(request, assert_plan_matches_sql)


@pytest.mark.parametrize("plan", SQL_BY_JOB, ids=lambda plan: plan.__name__)
@pytest.mark.parametrize("data", ["sample", "awkward", "empty"])
def test_plan_matches_reference_sql(compared, data, plan):
    compared(data=data, plan=plan)
