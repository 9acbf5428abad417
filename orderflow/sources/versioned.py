"""Versioned Parquet tables with atomic upserts.

Spark cannot overwrite a Parquet directory that it is reading, and a failed overwrite loses the
table. Each write therefore goes to a new directory (a layer) and is committed by creating a small
version file that lists the table's layers:

    _layers/layer-<id>/*.parquet
    _versions/0000000007.json

Tables are merge-on-read: a merge writes only the changed rows, which supersede rows with the same
key in older layers. The version file also records committed load IDs, so that replayed loads can
be detected. Concurrent writers are not supported.
"""

import json
from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from orderflow.sources.folders import Folder

TOMBSTONE_COLUMN = "_removed"
_LAYER_COLUMN = "_layer"

# Above this size, a layer's keys may be too large to broadcast, forcing a shuffle on every read.
_LARGE_LAYER_BYTES = 64 << 20


class Load(NamedTuple):
    """Idempotency key for a load: a name, plus a sequence `number` for recurring loads."""

    name: str
    number: int = 0


class _Version(NamedTuple):
    number: int
    schema: dict
    keys: list[str]
    layers: list[str]
    # Maps each load name to the inclusive [start, end] ranges of its committed load numbers.
    loads: dict[str, list[list[int]]]

    @property
    def file_name(self) -> str:
        return f"{self.number:010d}.json"


class VersionedTable:
    """A Parquet table with atomic commits.

    Rows with equal `keys` are replaced together, using null-safe comparison. Without keys, merges
    are append-only. Layers are compacted when their count exceeds `max_layers`, to keep reads fast.
    Each layer is partitioned by the `partition_by` columns.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str] = (),
        max_layers: int = 10,
        partition_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.path = path
        self._max_layers = max_layers
        self._partition_by = partition_by
        self._layers = Folder(spark, f"{path}/_layers")
        self._versions = Folder(spark, f"{path}/_versions")
        self._version = _Version(0, {}, list(keys), [], {})
        if version_files := self._versions.names():
            self._version = _Version(
                **json.loads(self._versions.read_text(version_files[-1]))
            )
        if keys and list(keys) != self.keys:
            raise ValueError(f"{path} is keyed by {self.keys}, not by {list(keys)}")

    @property
    def version(self) -> int:
        """The number of commits so far."""
        return self._version.number

    @property
    def keys(self) -> list[str]:
        """The merge key columns."""
        return self._version.keys

    def exists(self) -> bool:
        """Return whether the table has at least one commit."""
        return self.version > 0

    def holds(self, load_id: Load) -> bool:
        """Return whether the load has already been committed."""
        return any(
            lo <= load_id.number <= hi
            for lo, hi in self._version.loads.get(load_id.name, ())
        )

    def read(self, key_filter: Column | None = None) -> DataFrame:
        """Read the snapshot that this instance opened or last committed.

        `key_filter` is a predicate on key columns, pushed down to each layer before any join.
        """
        if not self.exists():
            raise FileNotFoundError(f"no versioned table at {self.path}")
        return _drop_tombstones(self._newest_rows(self._version.layers, key_filter))

    def replace(self, df: DataFrame, load_id: Load | None = None) -> None:
        """Overwrite the table with `df`."""
        if not self.exists() and Folder(self.spark, self.path).names():
            raise FileExistsError(f"{self.path} holds files, but no versioned table")
        self._commit([self._write(df)], df.schema.jsonValue(), load_id)

    def merge(self, changes: DataFrame, load_id: Load | None = None) -> None:
        """Upsert `changes`, replacing all rows for existing keys and inserting rows for new keys.

        A row whose optional `TOMBSTONE_COLUMN` is true deletes its key and is not inserted.
        """
        if TOMBSTONE_COLUMN not in changes.columns:
            changes = changes.withColumn(TOMBSTONE_COLUMN, lit(False))
        if not self.exists():
            self.replace(_drop_tombstones(changes), load_id)
            return
        expected_dtypes = {
            field.name: field.dataType.simpleString() for field in self._schema()
        }
        if dict(changes.drop(TOMBSTONE_COLUMN).dtypes) != expected_dtypes:
            raise ValueError(
                f"{self.path} has the columns {expected_dtypes}, not {changes.dtypes}"
            )
        layers = [*self._version.layers, self._write(changes)]
        if len(layers) > self._max_layers:
            layers = self._combine(layers)
        elif self.keys and self._layers.size(layers[-1]) > _LARGE_LAYER_BYTES:
            layers = self._combine(layers, at_least=1)
        self._commit(layers, self._version.schema, load_id)

    def unused_layers(self) -> list[str]:
        """Return layer paths unreferenced by the current version, for a retention policy to expire."""
        unused = set(self._layers.names()) - set(self._version.layers)
        return [self._layers.child(name) for name in sorted(unused)]

    def _schema(self) -> StructType:
        return StructType.fromJson(self._version.schema)

    def _newest_rows(
        self, layers: Sequence[str], key_filter: Column | None = None
    ) -> DataFrame:
        """Return the rows and tombstones that are not superseded by a later layer."""
        schema = self._schema().add(TOMBSTONE_COLUMN, "boolean")
        layer_dfs = [
            self.spark.read.schema(schema)
            .parquet(self._layers.child(layer))
            .where(lit(True) if key_filter is None else key_filter)
            .withColumn(_LAYER_COLUMN, lit(index))
            for index, layer in enumerate(layers)
        ]
        df = reduce(DataFrame.unionByName, layer_dfs)
        if self.keys and len(layer_dfs) > 1:
            layer = col(_LAYER_COLUMN)
            last_index = len(layer_dfs) - 1
            latest = (
                df.where(layer > 0)
                .groupBy(*self.keys)
                .agg(F.max(layer).alias(_LAYER_COLUMN))
            )
            older = df.where(layer < last_index).alias("row")
            df = older.join(latest.alias("newest"), _is_hidden(self.keys), "left_anti")
            df = df.unionByName(layer_dfs[last_index])
        return df.select(*schema.names)

    def _combine(self, layers: list[str], at_least: int = 2) -> list[str]:
        """Compact the newest layers into one, stopping at a layer over four times their total size.

        This size-tiered policy keeps write amplification logarithmic in the number of changes.
        """
        sizes = [self._layers.size(layer) for layer in layers]
        start = len(layers) - at_least
        while start > 0 and sizes[start - 1] <= 4 * sum(sizes[start:]):
            start -= 1
        if start == len(layers) - 1:
            return layers
        compacted = self._newest_rows(layers[start:])
        # Retain tombstones while older layers may still contain the deleted rows.
        return [
            *layers[:start],
            self._write(compacted if start > 0 else _drop_tombstones(compacted)),
        ]

    def _write(self, df: DataFrame) -> str:
        layer = self._layers.new_name("layer")
        df = df.hint("rebalance", *self._partition_by) if self._partition_by else df
        df.write.partitionBy(*self._partition_by).parquet(self._layers.child(layer))
        return layer

    def _commit(self, layers: list[str], schema: dict, load_id: Load | None) -> None:
        previous = self._version
        loads = _record_load(previous.loads, load_id) if load_id else previous.loads
        version = _Version(previous.number + 1, schema, previous.keys, layers, loads)
        self._versions.create_text(version.file_name, json.dumps(version._asdict()))
        self._version = version
        if not set(previous.layers) <= set(layers):
            # Retain the superseded layers until the next rewrite, for in-flight readers.
            self._layers.discard_own(keep={*previous.layers, *layers})
            self._versions.discard_own(keep={previous.file_name, version.file_name})


def _record_load(
    loads: dict[str, list[list[int]]], load_id: Load
) -> dict[str, list[list[int]]]:
    ranges: list[list[int]] = []
    for start, end in sorted(
        [*loads.get(load_id.name, ()), [load_id.number, load_id.number]]
    ):
        if ranges and start <= ranges[-1][1] + 1:
            ranges[-1][1] = max(ranges[-1][1], end)
        else:
            ranges.append([start, end])
    return {**loads, load_id.name: ranges}


def _drop_tombstones(df: DataFrame) -> DataFrame:
    return df.where(~col(TOMBSTONE_COLUMN).eqNullSafe(True)).drop(TOMBSTONE_COLUMN)


def _is_hidden(keys: Sequence[str]) -> Column:
    is_superseded = col(f"row.{_LAYER_COLUMN}") < col(f"newest.{_LAYER_COLUMN}")
    for key in keys:
        is_superseded &= col(f"row.{key}").eqNullSafe(col(f"newest.{key}"))
    return is_superseded
