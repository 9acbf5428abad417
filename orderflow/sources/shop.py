"""Readers for the shop dataset, a directory with one Parquet table per record type."""

from pyspark.sql import DataFrame, SparkSession

from orderflow import schemas
from orderflow.sources.tables import stream_table

TABLE_SCHEMAS = {
    "order_files": schemas.ORDER_FILES_SCHEMA,
    "order_messages": schemas.ORDER_MESSAGES_SCHEMA,
    "order_history": schemas.ORDER_HISTORY_SCHEMA,
    "streamed_orders": schemas.STREAMED_ORDERS_SCHEMA,
    "order_changes": schemas.ORDER_CHANGES_SCHEMA,
    "product_catalog": schemas.PRODUCT_CATALOG_SCHEMA,
}


def get_table_path(data_dir: str, table_name: str) -> str:
    """Return the path of a table, which may be a single file or a directory."""
    return f"{data_dir}/{table_name}.parquet"


def read(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table from the dataset using its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[table_name]).parquet(
        get_table_path(data_dir, table_name)
    )


def stream(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Stream a table's existing and new files without copying them."""
    # The streaming file source only accepts a single file through a glob pattern.
    return stream_table(
        spark,
        get_table_path(data_dir, "{" + table_name + "}"),
        TABLE_SCHEMAS[table_name],
    )


def order_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the name, landing time and contents of each captured order file."""
    return read(spark, data_dir, "order_files")


def order_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read messages captured from the order topic."""
    return read(spark, data_dir, "order_messages")


def order_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read silver orders from the batch pipeline."""
    return read(spark, data_dir, "order_history")


def streamed_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read silver orders from the streaming pipeline. `order_time` is the message's `timestamp`."""
    return read(spark, data_dir, "streamed_orders")


def order_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read CDC updates and deletes for the order history."""
    return read(spark, data_dir, "order_changes")


def product_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the shop's product catalog, with one row per product name."""
    return read(spark, data_dir, "product_catalog")
