"""Bronze layer I/O for raw order files in JSON Lines format, named `*.json`.

Captured files are compacted into larger packed files. Each delivery is staged in a hidden
directory before its packed files move into bronze, so data visible to a load is never rolled back:

    00000007-part-*.packed.json  compacted contents of many source files
    _deliveries/00000007/files   one row per source file, with its name and landing time
    _deliveries/00000007/packs   packed files waiting to be moved; normally empty

Only one writer may add deliveries at a time.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql.functions import col, monotonically_increasing_id, row_number
from pyspark.sql.streaming import DataStreamReader

from orderflow.functions.json_text import WRITE_OPTIONS
from orderflow.operators.order_lines import parse_raw_orders, split_lines
from orderflow.schemas import ORDER_FIELDS, ORDER_FILES_SCHEMA, Field
from orderflow.sources.file_streams import create_file_stream_reader
from orderflow.sources.folders import Folder
from orderflow.sources.scratch import materialize

_DELIVERIES_DIR = "_deliveries"
_DELIVERED_FILES_GLOB = f"{_DELIVERIES_DIR}/*/files"
_PACKED_SUFFIX = ".packed.json"


def read_json(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """Read JSON Lines from a directory or glob. Omitting `schema` adds an inference pass."""
    return _create_json_file_reader(spark, stream=False).json(path, schema=schema)


def read_raw_orders(
    spark: SparkSession,
    path: str,
    fields: Sequence[Field] = ORDER_FIELDS,
    stream: bool = False,
) -> DataFrame:
    """Read the order fields of each non-blank line as strings. Malformed lines yield all nulls.

    A fixed string schema avoids an inference pass, tolerates fields missing from every file, and
    preserves quoted numbers that a typed schema would lose. With `stream`, each file is read once.
    """
    lines = (
        _create_json_file_reader(spark, stream)
        .text(path)
        .select(col("value").alias("raw_line"))
    )
    return parse_raw_orders(lines, fields).select(*(field.source for field in fields))


def read_files(spark: SparkSession, path: str) -> DataFrame:
    """Read each small source file as one row with its `file_name`, `landed_at` and full `body`."""
    files = _create_json_file_reader(spark, stream=False).text(path, wholetext=True)
    return _with_file_metadata(files).withColumnRenamed("raw_line", "body")


def read_stored_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read each `raw_line` with the physical file's `file_name`, `landed_at` and `line_no`."""
    return _with_line_numbers(_create_json_file_reader(spark, stream=False).text(path))


def read_lines(spark: SparkSession, path: str, stream: bool = False) -> DataFrame:
    """Like `read_stored_lines`, but packed lines retain the metadata of their source file.

    Streaming reads omit `line_no`.
    """
    if not stream and not has_delivered_files(spark, path):
        return read_stored_lines(spark, path)
    unpacked_lines = _read_unpacked_text(spark, path, stream)
    lines = (
        _with_file_metadata(unpacked_lines)
        if stream
        else _with_line_numbers(unpacked_lines)
    )
    delivered_lines = split_lines(read_delivered_files(spark, path, stream))
    return lines.union(delivered_lines.select(*lines.columns))


def has_delivered_files(spark: SparkSession, path: str) -> bool:
    """Return whether any delivery includes source file metadata."""
    return Folder(spark, path).has_match(_DELIVERED_FILES_GLOB)


def read_delivered_files(
    spark: SparkSession, path: str, stream: bool = False
) -> DataFrame:
    """Read the `file_name`, `landed_at` and `body` of each file delivered with its metadata."""
    reader = create_file_stream_reader(spark) if stream else spark.read
    return reader.schema(ORDER_FILES_SCHEMA).parquet(f"{path}/{_DELIVERED_FILES_GLOB}")


def read_untracked_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read each `raw_line` from files not covered by `read_delivered_files`."""
    return _read_unpacked_text(spark, path, stream=False).select(
        col("value").alias("raw_line")
    )


def land_orders(
    orders: DataFrame, path: str, fields: Sequence[Field] = ORDER_FIELDS
) -> None:
    """Append typed orders to bronze in the format expected by the silver load.

    Each task writes one file with a unique name, so no delivery can overwrite another.
    """
    records = orders.select(
        *(col(field.target).alias(field.source) for field in fields)
    )
    records.write.options(**WRITE_OPTIONS).json(path, mode="append")


def land_files(files: DataFrame, path: str) -> None:
    """Append each captured file's `body` to bronze unchanged, compacted into packed files.

    If present, `file_name` and `landed_at` are preserved for `read_lines`.
    """
    spark = files.sparkSession
    finish_landing(spark, path)
    deliveries_dir = Folder(spark, f"{path}/{_DELIVERIES_DIR}")
    with deliveries_dir.drafting(
        f"{int(max(deliveries_dir.names(), default=0)) + 1:08d}"
    ) as staging_path:
        if "file_name" in files.columns:
            files.select("file_name", "landed_at", "body").write.parquet(
                f"{staging_path}/files"
            )
            files = spark.read.schema(ORDER_FILES_SCHEMA).parquet(
                f"{staging_path}/files"
            )
        files.select("body").write.text(f"{staging_path}/packs", compression="none")
    finish_landing(spark, path)


def land_new_files(files: DataFrame, path: str) -> None:
    """Like `land_files`, but skip any `file_name` that has already been ingested.

    Only file names are compared against previous deliveries. Usually none match, which avoids
    a join involving the file contents.
    """
    spark = files.sparkSession
    if has_delivered_files(spark, path):
        ingested_names = read_delivered_files(spark, path).select("file_name")
        duplicate_names = materialize(
            ingested_names.join(files.select("file_name"), "file_name", "left_semi")
        )
        if not duplicate_names.isEmpty():
            files = files.join(duplicate_names, "file_name", "left_anti")
    land_files(files, path)


def finish_landing(spark: SparkSession, path: str) -> None:
    """Move any pending packed files from the latest delivery into bronze."""
    bronze_dir = Folder(spark, path)
    for delivery_id in bronze_dir.names(_DELIVERIES_DIR)[-1:]:
        delivery_path = f"{_DELIVERIES_DIR}/{delivery_id}"
        suffix = (
            _PACKED_SUFFIX if bronze_dir.exists(f"{delivery_path}/files") else ".json"
        )
        for part_file in bronze_dir.names(f"{delivery_path}/packs"):
            bronze_dir.rename(
                f"{delivery_path}/packs/{part_file}",
                f"{delivery_id}-{part_file.removesuffix('.txt')}{suffix}",
            )


def _create_json_file_reader(
    spark: SparkSession, stream: bool
) -> DataFrameReader | DataStreamReader:
    reader = create_file_stream_reader(spark) if stream else spark.read
    return reader.options(
        recursiveFileLookup=True, pathGlobFilter="*.json", lineSep="\n"
    )


def _read_unpacked_text(spark: SparkSession, path: str, stream: bool) -> DataFrame:
    is_packed_file = col("_metadata.file_name").endswith(_PACKED_SUFFIX)
    return _create_json_file_reader(spark, stream).text(path).where(~is_packed_file)


def _with_line_numbers(lines: DataFrame) -> DataFrame:
    """Number each file's lines by block offset, then row ID, as a file may span several tasks."""
    indexed_lines = lines.select(
        "value", "_metadata", monotonically_increasing_id().alias("row")
    )
    file_window = Window.partitionBy("_metadata.file_path").orderBy(
        "_metadata.file_block_start", "row"
    )
    return _with_file_metadata(
        indexed_lines.withColumn("line_no", row_number().over(file_window)), "line_no"
    )


def _with_file_metadata(df: DataFrame, *extra_columns: str) -> DataFrame:
    return df.select(
        col("_metadata.file_name").alias("file_name"),
        col("_metadata.file_modification_time").alias("landed_at"),
        *extra_columns,
        col("value").alias("raw_line"),
    )
