"""Exact substring deduplication across documents, using sharded suffix arrays.

Follows Lee et al., "Deduplicating Training Data Makes Language Models Better" (2022).
A suffix array of the whole corpus would not fit on one machine, so suffixes are partitioned such
that those starting with the same byte window always go to the same shard:

1. Each window is keyed by its minimizer. Only keys are shuffled at first, because a key that
   occurs in a single document cannot start a duplicate.
2. Adjacent windows with the same shared key are shuffled to that key's shard as one text segment.
3. Each shard is suffix-sorted, which makes identical windows adjacent. Only the occurrences in the
   earliest document are kept.

To limit skew, hot keys (those shared by very many documents) are combined map-side before both
shuffles, and their windows are partitioned individually by a hash of all their bytes.
"""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    lit,
    octet_length,
    pmod,
    substring,
    transform,
    zeroifnull,
    zip_with,
)

from orderflow.llm import segments
from orderflow.llm.arrays import high_bits, mix, run_offsets
from orderflow.llm.batches import blocks, list_array
from orderflow.llm.buckets import pack_into_buckets, bucketed_schema, map_buckets
from orderflow.llm.columns import let, total, text_or_empty
from orderflow.llm.minimizers import minimizer_runs
from orderflow.settings import overridden, get_shuffle_partitions
from orderflow.sources.scratch import materialize

_KEY_FIELDS = {"key": "bigint", "doc_id": "bigint", "weight": "int"}
_REMOVED_SPANS_SCHEMA = (
    "doc_id bigint, spans array<struct<digest: int, start: int, end: int>>"
)

# Cap on the number of hot keys (16 MB). Larger corpora raise the hot-key threshold instead.
_MAX_HOT_KEYS = 1 << 22
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def remove_duplicate_substrings(
    docs: DataFrame,
    length: int = 50,
    bucket_bytes: int = 1 << 24,
    hot_documents: int = 2000,
    n_passes: int = 2,
) -> DataFrame:
    """Remove every window of `length` bytes that also occurs in a document with a smaller id.

    Returns one row per input row: `doc_id`, `n_bytes`, `n_removed`, the merged `removed` spans
    (`start`, `end`) and the `kept` bytes, which may begin or end mid-character. Duplicates are
    detected on the original input, never within one document or across a document boundary.

    Null text is treated as empty. Rows with the same id are not deduplicated against each other,
    and rows with a null id are never compared. The other parameters only affect performance: each
    task's bucket covers `bucket_bytes` of the corpus, and a key is hot if it occurs in more than
    `hot_documents` documents. Shards are processed in `n_passes` passes to reduce peak disk usage.
    """
    texts = docs.select(col("doc_id").cast("bigint"), text_or_empty().alias("text"))
    corpus_bytes = texts.agg(zeroifnull(F.sum(octet_length("text")))).first()[0]
    n_buckets = max(
        corpus_bytes // bucket_bytes + 1, get_shuffle_partitions(docs.sparkSession)
    )
    size_kwargs = {"length": length, "n_buckets": n_buckets}

    keys = texts.where(col("doc_id").isNotNull()).mapInArrow(
        partial(_bucket_keys, block_bytes=bucket_bytes // 2, **size_kwargs),
        bucketed_schema(_KEY_FIELDS),
    )
    find_shared = partial(
        _find_shared_keys, hot=max(hot_documents, corpus_bytes // _MAX_HOT_KEYS)
    )
    shared_keys = _materialize(
        map_buckets(keys, n_buckets, find_shared, "doc_id bigint, key int")
    )
    hot_keys = shared_keys.where(col("doc_id").isNull()).toArrow()["key"].to_numpy()
    hot_keys = docs.sparkSession.sparkContext.broadcast(np.sort(hot_keys))

    def find_spans_for_pass(pass_index: int) -> DataFrame:
        pass_keys = shared_keys.where(pmod("key", lit(n_passes)) == pass_index)
        keys_by_doc = (
            pass_keys.repartition("doc_id").groupBy("doc_id").agg(collect_list("key"))
        )
        candidates = texts.join(keys_by_doc.toDF("doc_id", "keys"), "doc_id")
        bucketed = candidates.withColumn("digest", F.hash("text")).mapInArrow(
            partial(_bucket_segments, hot=hot_keys, **size_kwargs),
            bucketed_schema(segments.SEGMENT_FIELDS),
        )
        find_duplicates = partial(_find_duplicates_in_bucket, **size_kwargs)
        return _materialize(
            map_buckets(
                bucketed,
                n_buckets,
                find_duplicates,
                bucketed_schema(segments.SPAN_FIELDS),
            )
        )

    spans = reduce(DataFrame.union, map(find_spans_for_pass, range(n_passes)))
    return _remove_spans(
        texts.join(
            map_buckets(
                spans, n_buckets, _group_spans_by_document, _REMOVED_SPANS_SCHEMA
            ),
            "doc_id",
            "left",
        )
    )


def _materialize(df: DataFrame) -> DataFrame:
    """Materialize `df` and immediately delete its upstream shuffle files to free disk space."""
    with overridden(df.sparkSession, {_SHUFFLE_CLEANUP_CONF: "true"}):
        return materialize(df, "repeats")


def _bucket_keys(
    batches: Iterator[pa.RecordBatch], length: int, n_buckets: int, block_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Emit each key to its bucket once per block, with its document count as `weight`.

    That count is enough to tell whether the key is shared, so the records for its other documents
    get weight 0 and are spread over all buckets by `doc_id`.
    """
    for batch in batches:
        for block_slice in blocks(batch["text"], block_bytes):
            runs = minimizer_runs(batch["text"][block_slice], length)
            order = runs.key.argsort(kind="stable")
            order = order[run_offsets(runs.key[order], runs.text[order])[:-1]]
            key = runs.key[order]
            doc_id = batch["doc_id"][block_slice].to_numpy()[runs.text[order]]
            key_offsets = run_offsets(key)
            weight = np.zeros(len(key), np.int32)
            weight[key_offsets[:-1]] = np.diff(key_offsets)
            records = {"key": key.view(np.int64), "doc_id": doc_id, "weight": weight}
            bucket_hash = np.where(
                weight > 0, _partition_hash(key), _partition_hash(doc_id)
            )
            text_indices = runs.text[order].astype(np.min_scalar_type(len(batch)))
            # Sort by document, because runs of equal ids compress well.
            doc_order = text_indices.argsort(kind="stable")
            yield pack_into_buckets(
                pa.record_batch(records).take(doc_order),
                bucket_hash[doc_order],
                n_buckets,
            )


def _find_shared_keys(records: pa.RecordBatch, hot: int) -> pa.RecordBatch:
    """Return (`doc_id`, low 32 key bits) for shared keys, plus a null-id row for each hot key."""
    key, doc_id, weight = (records[name].to_numpy() for name in _KEY_FIELDS)
    order = key.argsort()
    key_offsets = run_offsets(key[order])
    n_documents = np.add.reduceat(weight[order], key_offsets[:-1], dtype=np.int64)
    shared_indices = np.sort(order[np.repeat(n_documents != 1, np.diff(key_offsets))])
    indices = np.concatenate(
        [shared_indices, order[key_offsets[:-1][n_documents > hot]]]
    )
    ids = pa.array(doc_id[indices], mask=np.arange(len(indices)) >= len(shared_indices))
    return pa.record_batch({"doc_id": ids, "key": key[indices].astype(np.int32)})


def _bucket_segments(
    batches: Iterator[pa.RecordBatch], length: int, n_buckets: int, hot: Broadcast
) -> Iterator[pa.RecordBatch]:
    """Partition shared-key segments by key, and known duplicates by `doc_id`."""
    candidates = (
        segments.extract_shared_key_segments(batch[block_slice], length)
        for batch in batches
        for block_slice in blocks(batch["text"], 1 << 22)
    )
    for records in segments.split_hot_keys(candidates, hot.value, length):
        is_duplicate = pc.binary_length(records["bytes"]).to_numpy() == 0
        partition_key = np.where(
            is_duplicate, records["doc_id"].to_numpy(), records["key"].to_numpy()
        )
        yield pack_into_buckets(records, _partition_hash(partition_key), n_buckets)


def _find_duplicates_in_bucket(
    records: pa.RecordBatch, length: int, n_buckets: int
) -> pa.RecordBatch:
    spans = segments.find_duplicate_spans(records, length)
    return pack_into_buckets(
        spans, _partition_hash(spans["doc_id"].to_numpy()), n_buckets
    )


def _group_spans_by_document(spans: pa.RecordBatch) -> pa.RecordBatch:
    merged = segments.merge_document_spans(spans)
    doc_id = merged["doc_id"].to_numpy()
    offsets = run_offsets(doc_id)
    spans_by_doc = list_array(offsets, merged.drop_columns("doc_id").to_struct_array())
    return pa.record_batch({"doc_id": doc_id[offsets[:-1]], "spans": spans_by_doc})


def _partition_hash(values: np.ndarray) -> np.ndarray:
    return high_bits(mix(0, values), 32)


def _remove_spans(texts: DataFrame) -> DataFrame:
    """Remove `spans` from each text, matching on digest because rows may share an id."""

    def get_matching_spans(digest: Column) -> Column:
        matching = F.filter("spans", lambda span: span["digest"] == digest)
        return coalesce(
            transform(matching, lambda span: span.dropFields("digest")), array()
        )

    def get_remaining_bytes(data: Column) -> Column:
        fragments = zip_with(
            concat(array(lit(0)), "removed.end"),
            concat("removed.start", array(F.length(data))),
            lambda start, end: substring(data, start + 1, end - start).cast("string"),
        )
        return array_join(fragments, "").cast("binary")

    return texts.withColumn("removed", let(F.hash("text"), get_matching_spans)).select(
        "doc_id",
        octet_length("text").cast("bigint").alias("n_bytes"),
        total(transform("removed", lambda span: span["end"] - span["start"])).alias(
            "n_removed"
        ),
        "removed",
        let(col("text").cast("binary"), get_remaining_bytes).alias("kept"),
    )
