"""Scratch storage for intermediate results that must survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from orderflow.settings import CHECKPOINT_DIR, is_local_mode
from orderflow.sources.folders import Folder

# Scratch directories, keyed by (application ID, shared directory).
_app_scratch_dirs: dict[tuple[str, str], str] = {}


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in shared storage that is cleaned up on application exit."""
    return f"{_get_app_scratch_dir(spark)}/{prefix}-{uuid4().hex}"


def materialize(rows: DataFrame, prefix: str = "rows") -> DataFrame:
    """Write `rows` to a scratch table and read it back, so it is computed only once.

    This truncates the lineage and gives the planner accurate size statistics, so it broadcasts
    the result only if it is actually small.
    """
    return _materialize_to_parquet(rows, new_scratch_path(rows.sparkSession, prefix))


@contextmanager
def staged(rows: DataFrame) -> Iterator[DataFrame]:
    """Like `materialize`, but delete the table on exit. Use for steps run in every micro-batch."""
    scratch_dir = Folder(rows.sparkSession, _get_app_scratch_dir(rows.sparkSession))
    try:
        yield _materialize_to_parquet(
            rows, scratch_dir.child(scratch_dir.new_name("staged"))
        )
    finally:
        scratch_dir.discard_own(keep=set())


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` for reuse across actions and unpersist on exit. Lost blocks are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def _materialize_to_parquet(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _get_app_scratch_dir(spark: SparkSession) -> str:
    shared_dir = _get_shared_dir(spark)
    cache_key = spark.sparkContext.applicationId, shared_dir
    if cache_key not in _app_scratch_dirs:
        _app_scratch_dirs[cache_key] = Folder(spark, shared_dir).new_temporary_folder(
            "orderflow"
        )
    return _app_scratch_dirs[cache_key]


def _get_shared_dir(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR, None) or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local_mode(spark):
        raise RuntimeError(f"set {CHECKPOINT_DIR} to a folder that all executors share")
    return tempfile.gettempdir()
