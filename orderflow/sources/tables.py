"""Readers and writers for silver and gold Parquet tables."""

from pyspark.sql import DataFrame, SparkSession

from orderflow.sources.file_streams import create_file_stream_reader
from orderflow.sources.folders import Folder
from orderflow.sources.versioned import VersionedTable


def read_table(spark: SparkSession, path: str, merge_schema: bool = False) -> DataFrame:
    """Read any table that this library writes: plain, streamed or versioned.

    Use `merge_schema` for schema evolution; columns added later are null in older rows.
    """
    versioned_table = VersionedTable(spark, path)
    if versioned_table.exists():
        return versioned_table.read()
    return spark.read.parquet(path, mergeSchema=merge_schema)


def stream_table(
    spark: SparkSession, path: str, schema: str | None = None
) -> DataFrame:
    """Stream existing and new rows from an append-only table."""
    return (
        create_file_stream_reader(spark)
        .schema(schema or spark.read.parquet(path).schema)
        .parquet(path)
    )


def replace_table(df: DataFrame, path: str) -> DataFrame:
    """Overwrite a table with `df` and return the stored table. Reruns are idempotent.

    The overwrite is not atomic, and `df` must not read from the target table. Use a
    `VersionedTable` if either limitation matters.
    """
    df.write.parquet(path, mode="overwrite")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def publish_table(
    df: DataFrame, path: str, partition_by: str, expected_rows: int
) -> DataFrame:
    """Replace a partitioned table after validating the row count against `expected_rows`.

    Data is written to a sibling staging directory and counted. If the table exists, it is
    overwritten with the staged rows; otherwise the staging directory is renamed into place.
    """
    spark = df.sparkSession
    parent_path, separator, table_name = path.rstrip("/").rpartition("/")
    parent_dir = Folder(spark, f"{parent_path}{separator}.")
    staging_path = f"{parent_dir.new_name('_draft')}/table"
    try:
        df.write.parquet(parent_dir.child(staging_path), partitionBy=partition_by)
        staged_df = spark.read.schema(df.schema).parquet(parent_dir.child(staging_path))
        if (actual_rows := staged_df.count()) != expected_rows:
            raise RuntimeError(
                f"wrote {actual_rows} rows for {path}, not {expected_rows}"
            )
        if parent_dir.exists(table_name):
            staged_df.write.parquet(path, mode="overwrite", partitionBy=partition_by)
        else:
            parent_dir.rename(staging_path, table_name)
    finally:
        parent_dir.discard_own(keep=set())
    return spark.read.schema(df.schema).parquet(path)


def append_table(df: DataFrame, path: str) -> None:
    """Append `df` to a table without modifying existing files."""
    df.write.parquet(path, mode="append")
