"""Approximate aggregations using sketches whose size does not grow with the number of orders."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    count,
    date_add,
    desc,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    sequence,
    when,
    xxhash64,
)

from orderflow.functions.times import utc_date
from orderflow.operators.customers import filter_attributable_orders
from orderflow.operators.ranking import get_top_n
from orderflow.settings import SKETCH_AGGREGATION_CONF, overridden, get_unset_defaults
from orderflow.sources.scratch import materialize

# 2^14 HyperLogLog registers: at most 16 KB per sketch, with a standard error of 0.8%.
_SKETCH_BITS = 14

# Bounds a quantile's rank error to 1/2,000 of the group size.
_QUANTILE_ACCURACY = 2000

# At this capacity, a product is undercounted by less than 0.05% of all orders.
DEFAULT_COUNTER_CAPACITY = 2000


def distinct_sketch(name: str) -> Column:
    """Aggregate the column's non-null values into a HyperLogLog sketch."""
    # Hash first, because the sketch ignores empty strings.
    return hll_sketch_agg(when(col(name).isNotNull(), xxhash64(name)), _SKETCH_BITS)


def estimate_distinct(name: str) -> Column:
    """Aggregate the column's non-null values into an approximate distinct count."""
    return hll_sketch_estimate(distinct_sketch(name))


def materialize_sketches(sketches: DataFrame) -> DataFrame:
    """Materialize a sketch aggregation, avoiding Spark's sort fallback past 128 groups per task."""
    spark = sketches.sparkSession
    with overridden(spark, get_unset_defaults(spark, SKETCH_AGGREGATION_CONF)):
        return materialize(sketches, "sketches")


def estimate_product_buyers(orders: DataFrame) -> DataFrame:
    """Return each product's exact order count and approximate number of distinct `buyers`."""
    return orders.groupBy("product_name").agg(
        count("order_uuid").alias("total_orders"),
        estimate_distinct("customer_id").alias("buyers"),
    )


def build_daily_customer_sketches(orders: DataFrame) -> DataFrame:
    """Build a HyperLogLog `sketch` of the active customers for each UTC day."""
    by_day = filter_attributable_orders(orders).groupBy(
        utc_date("created_at").alias("order_date")
    )
    return by_day.agg(distinct_sketch("customer_id").alias("sketch"))


def estimate_rolling_customers(
    sketches: DataFrame, spans: Sequence[int] = (1, 7, 28)
) -> DataFrame:
    """Estimate distinct customers over the trailing `spans` calendar days for each sketch date."""
    age = col("age")

    def estimate_customers(days: int) -> Column:
        merged_sketch = hll_union_agg(when(age < days, col("sketch")))
        return hll_sketch_estimate(merged_sketch).alias(f"customers_{days}d")

    return (
        sketches.withColumn("age", explode(sequence(lit(0), lit(max(spans) - 1))))
        .withColumn("order_date", date_add("order_date", age))
        .join(sketches.select("order_date"), "order_date", "left_semi")
        .groupBy("order_date")
        .agg(*(estimate_customers(days) for days in spans))
    )


def estimate_price_percentiles(
    orders: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Return each product's exact price range and approximate, non-interpolated percentiles."""
    fractions = [percent / 100 for percent in percentiles]
    quantiles = percentile_approx("price", fractions, _QUANTILE_ACCURACY)
    return (
        orders.where(col("price").isNotNull())
        .groupBy("product_name")
        .agg(
            count("*").alias("price_count"),
            F.min("price").alias("min_price"),
            F.max("price").alias("max_price"),
            *(
                quantiles[index].alias(f"p{percent}_price")
                for index, percent in enumerate(percentiles)
            ),
        )
    )


def update_product_counters(
    orders: DataFrame,
    prev_counters: DataFrame | None = None,
    capacity: int = DEFAULT_COUNTER_CAPACITY,
) -> DataFrame:
    """Merge orders into a Misra-Gries summary of at most `capacity` counters plus the exact total.

    The total is the `count` of the row with a null product name. When over capacity, every counter
    is decremented by the largest evicted count. This bounds the undercount to
    total / (capacity + 1), regardless of how many summaries are merged.
    """
    counts = (
        orders.where(col("product_name").isNotNull()).rollup("product_name").count()
    )
    if prev_counters is not None:
        combined = counts.unionByName(prev_counters)
        counts = combined.groupBy("product_name").agg(F.sum("count").alias("count"))
    order_by = [desc("count"), asc_nulls_first("product_name")]
    top_counts = get_top_n(counts, order_by, capacity + 2)
    is_retained = col("rank_no") <= capacity + 1
    max_evicted = F.max(when(is_retained, 0).otherwise(col("count"))).over(
        Window.partitionBy()
    )
    decrement = when(col("product_name").isNull(), 0).otherwise(max_evicted)
    return (
        top_counts.withColumn("count", col("count") - decrement)
        .where(is_retained)
        .drop("rank_no")
    )


def find_frequent_products(
    counters: DataFrame, share: float = 0.01, capacity: int = DEFAULT_COUNTER_CAPACITY
) -> DataFrame:
    """Return products that may have at least `share` of all orders, with no false negatives."""
    is_total = col("product_name").isNull()
    estimates = counters.where(~is_total).select(
        "product_name",
        col("count").alias("estimated_orders"),
        counters.where(is_total).select("count").scalar().alias("message_total"),
    )
    min_share = share - 1 / (capacity + 1)
    return estimates.where(col("estimated_orders") >= min_share * col("message_total"))
