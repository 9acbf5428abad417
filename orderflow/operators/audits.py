"""Silver table audits: duplicates, overstated revenue and batch/stream reconciliation."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, lit, when, zeroifnull

from orderflow.functions.money import cents, money_sum
from orderflow.functions.times import utc_month
from orderflow.operators.order_versions import (
    filter_orders_with_id,
    get_latest_versions,
    compute_net_changes,
)
from orderflow.schemas import COMPLETED


def find_duplicate_orders(orders: DataFrame) -> DataFrame:
    """Return duplicated order ids with their row count, version count and counted revenue."""
    versions = (
        filter_orders_with_id(orders)
        .groupBy(
            "order_uuid", "customer_id", "product_name", "price", "status", "created_at"
        )
        .agg(
            count("*").alias("copies"),
            F.min("processed_at").alias("first_seen"),
            F.max("processed_at").alias("last_seen"),
        )
    )
    return (
        versions.groupBy("order_uuid")
        .agg(
            F.sum("copies").alias("row_count"),
            count("*").alias("version_count"),
            money_sum(col("price") * col("copies")).alias("counted_revenue"),
            F.min("first_seen").alias("first_processed_at"),
            F.max("last_seen").alias("last_processed_at"),
        )
        .where(col("row_count") > 1)
    )


def build_revenue_bridge(orders: DataFrame, changes: DataFrame) -> DataFrame:
    """Build a monthly bridge from reported revenue to earned revenue.

    `reported_revenue` sums every row. `latest_revenue` sums only the latest version of each order
    with an id. `corrected_revenue` then applies updates and deletes, and `completed_revenue`
    further restricts to orders whose final status is completed.
    """
    month = utc_month("created_at").alias("order_month")
    net_changes = compute_net_changes(changes).withColumnsRenamed(
        {"status": "to_status", "price": "to_price"}
    )
    corrected_price = when(
        ~col("deleted").eqNullSafe(True), coalesce("to_price", "price")
    )
    is_completed = coalesce("to_status", "status") == COMPLETED
    adjusted = (
        get_latest_versions(orders)
        .join(net_changes, "order_uuid", "left")
        .select(
            month,
            col("price").alias("latest_revenue"),
            corrected_price.alias("corrected_revenue"),
            when(is_completed, corrected_price).alias("completed_revenue"),
        )
    )
    reported = orders.select(month, col("price").alias("reported_revenue"))
    amounts = reported.unionByName(adjusted, allowMissingColumns=True)
    sums = (zeroifnull(money_sum(name)).alias(name) for name in amounts.columns[1:])
    return amounts.groupBy("order_month").agg(*sums)


def reconcile_batch_and_stream(
    batch_orders: DataFrame, stream_orders: DataFrame
) -> DataFrame:
    """Return batch and stream row counts per order id, with a `verdict` on the best-matching pair.

    A join would fan out on duplicate ids. Instead, the sources are unioned and rolled up by price,
    then product, then id, tracking at each level whether both sources are present.
    """

    def normalize_source(df: DataFrame, id_col: str, is_batch: int) -> DataFrame:
        return df.where(col(id_col).isNotNull()).select(
            col(id_col).alias("order_id"),
            "product_name",
            cents("price").alias("cents"),
            lit(is_batch).alias("batch_rows"),
            lit(1 - is_batch).alias("stream_rows"),
        )

    def any_true(name: str) -> Column:
        return bool_or(name).alias(name)

    counts = [F.sum(name).alias(name) for name in ("batch_rows", "stream_rows")]
    in_both = (F.sum("batch_rows") > 0) & (F.sum("stream_rows") > 0)
    match_status = (
        when(col("stream_rows") == 0, "batch_only")
        .when(col("batch_rows") == 0, "stream_only")
        .when(col("same_price"), "match")
        .when(col("same_product"), "price_differs")
        .otherwise("product_differs")
    )
    return (
        normalize_source(batch_orders, "order_uuid", 1)
        .unionByName(normalize_source(stream_orders, "order_id", 0))
        .groupBy("order_id", "product_name", "cents")
        .agg(*counts, in_both.alias("same_price"))
        .groupBy("order_id", "product_name")
        .agg(*counts, any_true("same_price"), in_both.alias("same_product"))
        .groupBy("order_id")
        .agg(*counts, any_true("same_price"), any_true("same_product"))
        .select("order_id", "batch_rows", "stream_rows", match_status.alias("verdict"))
    )
