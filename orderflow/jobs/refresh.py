"""Batch pipeline from bronze files to silver orders to the gold revenue report."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import floor, lit

from orderflow.functions.money import decimal_cents
from orderflow.lake import Lake
from orderflow.operators.order_lines import conform_orders, with_run_timestamp
from orderflow.operators.ranking import ranking_order, get_top_n
from orderflow.operators.revenue import (
    revenue_measures,
    aggregate_revenue,
    rollup_measures,
)
from orderflow.schemas import REVENUE_FIELDS
from orderflow.sources.bronze import finish_landing, land_new_files, read_raw_orders
from orderflow.sources.scratch import materialize
from orderflow.sources.tables import read_table, replace_table

# Maximum relative error from the four roundings in converting cents to a stored double and back.
_DOUBLE_ROUNDING = 4 * 2.0**-53


class LayerMismatchError(RuntimeError):
    """Bronze, silver and gold do not contain the same orders."""


def build_silver(
    spark: SparkSession, bronze: str, silver: str, run_time: datetime | None = None
) -> DataFrame:
    """Overwrite silver with one typed row per bronze line. Requires no shuffle."""
    return replace_table(
        with_run_timestamp(conform_orders(read_raw_orders(spark, bronze)), run_time),
        silver,
    )


def build_gold(spark: SparkSession, silver: str, gold: str) -> DataFrame:
    """Overwrite gold with the revenue and order count of each product in silver."""
    return replace_table(aggregate_revenue(read_table(spark, silver)), gold)


def refresh(
    spark: SparkSession,
    lake: Lake,
    new_files: DataFrame | None = None,
    run_time: datetime | None = None,
) -> DataFrame:
    """Land any new files, rebuild silver from all of bronze, rebuild gold, and return gold.

    Each step runs only after the previous one succeeds. Retrying the same call after a failure at
    any point produces the same gold table.
    """
    if new_files is None:
        finish_landing(spark, lake.bronze)
    else:
        land_new_files(new_files, lake.bronze)
    build_silver(spark, lake.bronze, lake.silver, run_time)
    return build_gold(spark, lake.silver, lake.gold)


def get_top_products(spark: SparkSession, gold: str, count: int = 20) -> DataFrame:
    """Return the top products by revenue from the stored gold report."""
    return get_top_n(read_table(spark, gold), ranking_order(), count)


def reconcile(spark: SparkSession, lake: Lake) -> DataFrame:
    """Compute each layer's totals from its own files and raise `LayerMismatchError` if they differ.

    Bronze and silver must match to the cent. Gold may differ by at most the rounding error of its
    doubles, which is zero for a product with less than 20 trillion in revenue.
    """

    def summarize_layer(
        layer: str, df: DataFrame, amount_col: str, measures: list[Column]
    ) -> DataFrame:
        return df.agg(
            lit(layer).alias("layer"),
            F.count("*").alias("row_count"),
            *measures,
            F.sum(decimal_cents(amount_col)).alias("cents"),
            F.sum(
                floor(F.abs(amount_col) * 100 * _DOUBLE_ROUNDING).cast("double")
            ).alias("rounding"),
        ).fillna(0, ["total_orders", "rounding"])

    bronze_orders = conform_orders(
        read_raw_orders(spark, lake.bronze, REVENUE_FIELDS), REVENUE_FIELDS
    )
    report = materialize(
        summarize_layer("bronze", bronze_orders, "price", revenue_measures())
        .union(
            summarize_layer(
                "silver", read_table(spark, lake.silver), "price", revenue_measures()
            )
        )
        .union(
            summarize_layer(
                "gold", read_table(spark, lake.gold), "total_revenue", rollup_measures()
            )
        ),
        "reconciliation",
    )
    layers = {row.layer: row for row in report.collect()}
    bronze = layers["bronze"]
    silver = layers["silver"]
    gold = layers["gold"]
    same_totals = _totals_match(bronze, silver, 0) and _totals_match(
        silver, gold, gold.rounding
    )
    if bronze.row_count != silver.row_count or not same_totals:
        raise LayerMismatchError(f"in {lake.root}: {bronze}, {silver}, {gold}")
    return report.drop("cents", "rounding")


def _totals_match(left: Row, right: Row, tolerance_cents: float) -> bool:
    if None in (left.cents, right.cents):
        return (left.total_orders, left.cents) == (right.total_orders, right.cents)
    return (
        left.total_orders == right.total_orders
        and abs(left.cents - right.cents) <= tolerance_cents
    )
