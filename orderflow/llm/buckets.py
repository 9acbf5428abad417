"""Pack many small records into a few rows of arrays to reduce shuffle time and disk usage."""

from collections.abc import Callable, Mapping
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from orderflow.llm.arrays import run_offsets
from orderflow.llm.batches import binary_array, concat_text_bytes, list_array


def bucketed_schema(fields: Mapping[str, str]) -> str:
    """Return the DDL schema that `pack_into_buckets` produces for these field names and types."""
    packed_types = {"binary": "struct<sizes: array<smallint>, data: binary>"}
    columns = (
        f"{name} {packed_types.get(dtype, f'array<{dtype}>')}"
        for name, dtype in fields.items()
    )
    return ", ".join(["bucket bigint", *columns])


def pack_into_buckets(
    records: pa.RecordBatch, hashes: np.ndarray, n_buckets: int
) -> pa.RecordBatch:
    """Hash-partition records into one row per non-empty bucket, with values packed per field.

    Binary values, of up to 32,767 bytes each, are compressed together. Spark's own codec is
    optimized for speed and barely compresses short strings.
    """
    buckets = (hashes % n_buckets).astype(np.min_scalar_type(n_buckets))
    order = buckets.argsort(kind="stable")
    bucket_offsets = run_offsets(buckets[order])
    columns = {
        name: _pack(records[name].take(order), bucket_offsets)
        for name in records.schema.names
    }
    return pa.record_batch(
        {"bucket": buckets[order[bucket_offsets[:-1]]].astype(np.int64), **columns}
    )


def map_buckets(
    bucketed: DataFrame,
    n_buckets: int,
    func: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Apply `func` to all records of each bucket. The caller must ensure buckets fit in memory."""

    def process_bucket(table):
        fields = [name for name in table.schema.names if name != "bucket"]
        records = pa.record_batch(
            {name: _unpack(table[name].combine_chunks()) for name in fields}
        )
        return pa.Table.from_batches([func(records)])

    return (
        bucketed.repartition(n_buckets, "bucket")
        .groupBy("bucket")
        .applyInArrow(process_bucket, schema)
    )


def _pack(values: pa.Array, bucket_offsets: np.ndarray) -> pa.Array:
    if not pa.types.is_binary(values.type):
        return list_array(bucket_offsets, values)
    data, offsets = concat_text_bytes(values)
    compress = zstandard.ZstdCompressor(level=1).compress
    compressed = pa.array(
        [compress(data[start:end]) for start, end in pairwise(offsets[bucket_offsets])],
        pa.binary(),
    )
    sizes = list_array(bucket_offsets, pa.array(np.diff(offsets), pa.int16()))
    return pa.StructArray.from_arrays([sizes, compressed], ["sizes", "data"])


def _unpack(column: pa.Array) -> pa.Array:
    if not pa.types.is_struct(column.type):
        return column.flatten()
    sizes, compressed = column.flatten()
    data = b"".join(
        map(zstandard.ZstdDecompressor().decompress, compressed.to_pylist())
    )
    return binary_array(data, sizes.flatten().to_numpy())
