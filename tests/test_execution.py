"""Tests for the physical plan properties that the jobs rely on to scale."""

from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, when

from orderflow.operators import messages, order_lines, order_versions, revenue, sketches
from orderflow.operators.joins import lookup_join
from orderflow.operators.quantiles import compute_exact_percentiles
from orderflow.operators.ranking import ranking_order, with_global_rank, get_top_n
from orderflow.session import get_session
from orderflow.settings import HOT_KEY_ROWS, CHECKPOINT_DIR, SKETCH_AGGREGATION_CONF
from orderflow.sources import shop
from orderflow.sources.bronze import land_files, read_raw_orders
from orderflow.sources.folders import Folder
from orderflow.sources.scratch import materialize, new_scratch_path, staged
from tests.support import get_executed_plan


@pytest.fixture
def orders(spark, sample_dir):
    return shop.order_history(spark, sample_dir)


def test_silver_load_has_no_shuffle_or_python_udf(spark, sample_dir, lake):
    land_files(shop.order_files(spark, sample_dir), lake.bronze)
    plan = get_executed_plan(
        order_lines.conform_orders(read_raw_orders(spark, lake.bronze))
    )
    assert "Exchange" not in plan and "Python" not in plan


def test_report_prunes_columns_and_preaggregates_before_single_shuffle(orders):
    plan = get_executed_plan(revenue.aggregate_revenue(orders))
    assert (
        "ReadSchema: struct<order_uuid:string,product_name:string,price:double>" in plan
    )
    assert plan.count("Exchange") == 1
    assert "partial_sum" in plan.split("Exchange")[1]


def test_report_filter_is_pushed_down_to_scan(orders):
    plan = get_executed_plan(
        revenue.aggregate_revenue(orders).where("product_name > 'M'")
    )
    assert "GreaterThan(product_name,M)" in plan


def test_period_report_and_cube_each_use_single_scan(orders):
    for report in (
        revenue.aggregate_revenue_by_period(orders),
        revenue.build_revenue_cube(orders),
    ):
        assert get_executed_plan(report).count("FileScan") == 1


def test_top_n_avoids_global_sort(orders):
    plan = get_executed_plan(
        get_top_n(revenue.aggregate_revenue(orders), ranking_order())
    )
    assert "TakeOrderedAndProject" in plan and "rangepartitioning" not in plan


def test_global_rank_avoids_single_partition(orders):
    assert "SinglePartition" not in get_executed_plan(
        with_global_rank(revenue.aggregate_revenue(orders), ranking_order())
    )


def test_duplicate_orders_are_dropped_before_shuffle(orders):
    before_shuffle = get_executed_plan(
        order_versions.get_latest_versions(orders)
    ).split("Exchange")[1]
    assert "WindowGroupLimit" in before_shuffle


def test_filters_on_decoded_fields_do_not_reparse_json(spark, sample_dir):
    raw_messages = shop.order_messages(spark, sample_dir)
    baseline_plan = get_executed_plan(messages.decode_messages(raw_messages))
    filtered_plan = get_executed_plan(
        messages.decode_orders_without_clock_skew(raw_messages, "price").where(
            "price > 0"
        )
    )
    assert filtered_plan.count("from_json") == baseline_plan.count("from_json")


def test_only_required_fields_are_parsed(spark, sample_dir):
    plan = get_executed_plan(
        messages.decode_timestamped_orders(
            shop.order_messages(spark, sample_dir), "price"
        )
    )
    assert "StructField(price" in plan and "product_name" not in plan


def test_percentiles_sort_each_group_once(orders):
    plan = get_executed_plan(
        compute_exact_percentiles(orders, ["product_name"], "price", {"median": 50})
    )
    assert plan.count("Sort [") == 1


def test_hot_keys_are_not_recomputed_per_window(spark, orders, sample_dir, configure):
    configure({HOT_KEY_ROWS: "1"})
    periods = order_versions.build_status_periods(
        orders, shop.order_changes(spark, sample_dir)
    )
    assert 2 < get_executed_plan(periods).count("FileScan") <= 4


def test_sketch_aggregation_config_is_applied_and_restored(spark, monkeypatch):
    session, [conf_key] = spark.newSession(), SKETCH_AGGREGATION_CONF
    monkeypatch.setattr(sketches, "materialize", lambda *_: session.conf.get(conf_key))
    assert sketches.materialize_sketches(session.range(1)) == "2048"
    assert session.conf.get(conf_key) == "128"


def test_lookup_join_splits_skewed_partition(spark, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10KB",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10KB",
            "spark.sql.shuffle.partitions": "40",
        }
    )
    skewed_key = when(col("id") % 3 == 0, 0).otherwise(col("id"))
    df = spark.range(60_000, numPartitions=8).withColumn("key", skewed_key)
    assert "skew=true" in get_executed_plan(
        lookup_join(df, df.groupBy("key").count(), ["key"])
    )


def test_deployment_config_overrides_session_defaults(spark, configure):
    configure({"spark.sql.session.timeZone": "Europe/Oslo"})
    assert get_session().conf.get("spark.sql.session.timeZone") == "Europe/Oslo"
    assert "RocksDB" in spark.conf.get("spark.sql.streaming.stateStore.providerClass")


def test_scratch_tables_are_written_to_checkpoint_dir(spark):
    [file] = materialize(spark.range(1, numPartitions=1)).inputFiles()
    assert spark.conf.get(CHECKPOINT_DIR) in file


def test_staged_deletes_only_its_own_files_on_exit(spark):
    materialized_df = materialize(spark.range(3))
    with staged(spark.range(1, numPartitions=1)) as staged_df:
        [file] = staged_df.inputFiles()
        assert Folder(spark, file).exists()
    assert not Folder(spark, file).exists()
    assert materialized_df.count() == 3


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="spark://host:7077", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR):
        new_scratch_path(SimpleNamespace(conf={}, sparkContext=context), "rows")
