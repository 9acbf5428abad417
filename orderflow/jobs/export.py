"""Export full reports as sorted CSV files for consumers outside Spark."""

from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    asc,
    asc_nulls_last,
    col,
    format_string,
    monotonically_increasing_id,
    substring_index,
    when,
)

from orderflow.functions.times import period_start, format_wire_time
from orderflow.operators.ranking import ranking_order, with_global_rank
from orderflow.operators.revenue import aggregate_revenue
from orderflow.sources.tables import read_table

REPORTS = ("product", "time")

# RFC 4180 quoting. Null is written as an empty field, and an empty string as a pair of quotes.
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "lineSep": "\n",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_REPORT_SCHEMA = "label string, total_revenue double, total_orders bigint"


def export_reports(
    spark: SparkSession, silver_path: str, export_path: str, grain: str = "day"
) -> None:
    """Overwrite `product` and `time` under `export_path` with full revenue reports from silver.

    Products are sorted by rank and UTC periods of the given `grain` chronologically, with nulls
    last. Each report is written in parallel; reading its files in name order preserves the sort.
    """
    orders = read_table(spark, silver_path)
    period = period_start("created_at", grain).alias("period")
    product_revenue = aggregate_revenue(orders).orderBy(*ranking_order())
    _write(product_revenue, col("product_name"), f"{export_path}/product")
    period_revenue = aggregate_revenue(orders, [period]).orderBy(
        asc_nulls_last("period")
    )
    formatted_start = format_wire_time("period")
    label = (
        formatted_start if grain == "hour" else substring_index(formatted_start, " ", 1)
    )
    _write(period_revenue, label, f"{export_path}/time")


def read_report(spark: SparkSession, export_path: str, report_name: str) -> DataFrame:
    """Read an exported report, adding each record's position across the files as `record_no`."""
    # Spark reads empty fields as null. A unique nullValue keeps quoted empty strings non-null.
    reader = spark.read.options(**_CSV_OPTIONS, multiLine=True, nullValue=uuid4().hex)
    records = reader.csv(f"{export_path}/{report_name}", _REPORT_SCHEMA)
    row_id = monotonically_increasing_id().alias("row")
    with_position = records.select("*", "_metadata.file_name", row_id)
    ranked = with_global_rank(with_position, [asc("file_name"), asc("row")])
    return ranked.select(col("rank_no").alias("record_no"), *records.columns)


def _write(report: DataFrame, label: Column, path: str) -> None:
    amount = when(
        col("total_revenue").isNotNull(), format_string("%.2f", "total_revenue")
    )
    records = report.select(
        label.alias("label"), amount.alias("total_revenue"), "total_orders"
    )
    records.write.options(**_CSV_OPTIONS).csv(path, mode="overwrite")
