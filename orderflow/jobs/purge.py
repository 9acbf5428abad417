"""Purge deleted orders from the raw files and both silver tables, and write an audit receipt.

Deleting an order from silver alone is not enough: the next rebuild would restore it from bronze.
All three stores are therefore rewritten without it. This job does not delete the old stores. The
deployment expires them once its jobs use the new lake, and only then is the deletion permanent.
"""

from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_join,
    col,
    collect_set,
    count_if,
    lit,
    split,
    transform,
    when,
    zeroifnull,
)

from orderflow.lake import Lake
from orderflow.operators.order_lines import parse_raw_orders, split_lines
from orderflow.schemas import Field
from orderflow.sources import bronze
from orderflow.sources.folders import Folder
from orderflow.sources.scratch import materialize
from orderflow.sources.tables import read_table

RECEIPT_TABLE = "purge_receipt"

_ID_FIELD = [Field("order_id", "order_uuid")]
_COUNT_COLUMNS = ("bronze_lines", "batch_rows", "stream_rows")


class PurgeMismatchError(RuntimeError):
    """The receipt does not match the stores' row counts or the requested deletes."""


class Stores(NamedTuple):
    """Paths of the raw files and of the batch and streaming silver tables."""

    bronze: str
    silver: str
    stream_silver: str

    @classmethod
    def of(cls, lake: Lake) -> "Stores":
        """Return the store paths for the standard lake layout."""
        return cls(lake.bronze, lake.silver, lake.stream_silver)


def purge_orders(changes: DataFrame, stores: Stores, target: Lake) -> DataFrame:
    """Copy the stores to the `target` lake, excluding every order with a DELETE in `changes`.

    IDs are matched exactly, regardless of when a row arrived or of updates after the delete.
    Duplicates, rows without an ID and lines that are not JSON objects are retained. The silver
    copies are plain Parquet with no version history. No job may write to the stores during a purge.

    Returns the stored receipt: for each deleted `order_uuid`, its earliest `deleted_at` and the
    number of `bronze_lines`, `batch_rows` and `stream_rows` removed. The lake is published
    atomically, and only if each store shrank by exactly its total in the receipt. Rerunning with
    the same deletes is a no-op; different deletes require a new target.
    """
    spark = changes.sparkSession
    deletes_by_order = changes.where(col("change_kind") == "DELETE").groupBy(
        "order_uuid"
    )
    deleted = materialize(
        deletes_by_order.agg(F.min("changed_at").alias("deleted_at")), "deleted"
    )
    parent, slash, name = target.root.rstrip("/").rpartition("/")
    folder = Folder(spark, f"{parent}{slash}.")
    if not folder.exists(name):
        with folder.drafting(name) as staging_path:
            _write_lake(deleted, stores, Lake(staging_path))
        return spark.read.parquet(target.path(RECEIPT_TABLE))

    receipt = spark.read.parquet(target.path(RECEIPT_TABLE))
    purged = receipt.select(*deleted.columns)
    if not purged.subtract(deleted).union(deleted.subtract(purged)).isEmpty():
        raise PurgeMismatchError(
            f"{target.root} was made for other deletes; name a new location"
        )
    return receipt


def _write_lake(deleted: DataFrame, stores: Stores, lake: Lake) -> None:
    """Write the purged stores and the receipt, then reconcile their row counts.

    Each store is read once to copy it and once for its IDs. The copies are only counted.
    """
    spark = deleted.sparkSession
    ids = deleted.select("order_uuid")
    silver = read_table(spark, stores.silver)
    stream_silver = read_table(spark, stores.stream_silver)
    _copy_bronze_excluding_ids(ids.toDF("order_id"), stores.bronze, lake.bronze)
    target_rows = _union_stores(
        split_lines(bronze.read_stored_lines(spark, lake.bronze)).select(),
        _copy_table_excluding_ids(ids, silver, lake.silver).select(),
        _copy_table_excluding_ids(
            ids.toDF("order_id"), stream_silver, lake.stream_silver
        ).select(),
    )
    source_rows = _union_stores(
        bronze.read_raw_orders(spark, stores.bronze, _ID_FIELD).toDF("order_uuid"),
        silver.select("order_uuid"),
        stream_silver.select("order_id"),
    )

    count_exprs = [
        count_if(col("store") == name).alias(name) for name in _COUNT_COLUMNS
    ]
    entries = _build_receipt_entries(source_rows, deleted).groupBy(
        "order_uuid", "is_deleted"
    )
    counts = materialize(
        entries.agg(F.min("deleted_at").alias("deleted_at"), *count_exprs), "tally"
    )
    receipt = _read_back(
        counts.where("is_deleted").drop("is_deleted"), lake.path(RECEIPT_TABLE)
    )

    sum_exprs = [zeroifnull(F.sum(name)).alias(name) for name in _COUNT_COLUMNS]
    source_totals = counts.agg(*sum_exprs).first()
    target_totals = target_rows.agg(*count_exprs).first()
    receipt_totals = receipt.agg(*sum_exprs).first()
    if any(
        source_totals[name] - target_totals[name] != receipt_totals[name]
        for name in _COUNT_COLUMNS
    ):
        raise PurgeMismatchError(
            f"the stores went from {source_totals} to {target_totals}, but the receipt has {receipt_totals}"
        )


def _union_stores(*store_dfs: DataFrame) -> DataFrame:
    """Union the three stores, setting `store` to the name of each one's receipt column."""
    tagged = (
        df.withColumn("store", lit(name)) for df, name in zip(store_dfs, _COUNT_COLUMNS)
    )
    return reduce(DataFrame.union, tagged)


def _build_receipt_entries(source_rows: DataFrame, deleted: DataFrame) -> DataFrame:
    """Union the deletes with all source rows. Retained rows get a null ID to form a single group."""
    deleted = deleted.withColumn("is_deleted", lit(True))
    flagged = source_rows.join(deleted.drop("deleted_at"), "order_uuid", "left")
    flagged = flagged.withColumn(
        "order_uuid", when(col("is_deleted"), col("order_uuid"))
    )
    return deleted.unionByName(flagged, allowMissingColumns=True)


def _read_back(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _copy_table_excluding_ids(
    ids: DataFrame, rows: DataFrame, target: str
) -> DataFrame:
    return _read_back(
        rows.join(ids, ids.columns, "left_anti").select(*rows.columns), target
    )


def _copy_bronze_excluding_ids(ids: DataFrame, source: str, target: str) -> None:
    """Copy the bronze files without the given orders.

    Delivered files keep their names so they are not landed again; untracked files are repacked.
    """
    spark = ids.sparkSession
    bronze.finish_landing(spark, source)
    untracked = parse_raw_orders(bronze.read_untracked_lines(spark, source), _ID_FIELD)
    retained = untracked.join(ids, "order_id", "left_anti")
    bronze.land_files(retained.select(col("raw_line").alias("body")), target)
    if bronze.has_delivered_files(spark, source):
        bronze.land_files(
            _blanked(bronze.read_delivered_files(spark, source), ids), target
        )


def _blanked(files: DataFrame, ids: DataFrame) -> DataFrame:
    """Blank out the lines of the given orders, preserving the line numbers of the rest."""

    def blank_if_purged(line: Column) -> Column:
        return when(array_contains("purged", line), "").otherwise(line)

    purged_lines = parse_raw_orders(files, _ID_FIELD).join(ids, "order_id", "left_semi")
    by_file = materialize(
        purged_lines.groupBy("file_name").agg(collect_set("raw_line").alias("purged"))
    )
    body = array_join(transform(split("body", "\n"), blank_if_purged), "\n")
    return (
        files.join(by_file, "file_name", "left").withColumn("body", body).drop("purged")
    )
