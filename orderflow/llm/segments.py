"""Executor-side operations on segments: document byte ranges that may contain duplicate windows.

A segment covers `start` to `end` in the text identified by `doc_id` and `digest`. Once the whole
segment is known to be a duplicate, it is shuffled with empty `bytes`.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from orderflow.llm.arrays import (
    chunk_by_size,
    uint64_prefixes,
    merge_spans,
    sizes_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    run_offsets,
)
from orderflow.llm.batches import binary_array, concat_text_bytes
from orderflow.llm.minimizers import minimizer_runs, window_hashes
from orderflow.llm.suffix_array import build_suffix_array

SPAN_FIELDS = {"doc_id": "bigint", "digest": "int", "start": "int", "end": "int"}
SEGMENT_FIELDS = {**SPAN_FIELDS, "key": "int", "bytes": "binary"}

_SHARD_BYTES = 1 << 19
_MAX_BUFFERED_HOT_SEGMENTS = 10_000


def extract_shared_key_segments(docs: pa.RecordBatch, length: int) -> pa.RecordBatch:
    """Extract the segments whose minimizer key is in their document's `keys`."""
    runs = minimizer_runs(docs["text"], length)
    key = runs.key.astype(np.int32)
    key_text_indices = offsets_to_segment_ids(
        sizes_to_offsets(docs["keys"].value_lengths().fill_null(0).to_numpy())
    )
    composite_keys = np.sort(
        (key_text_indices << 32) + docs["keys"].flatten().to_numpy()
    )
    run_indices = _isin_sorted((runs.text << 32) + key, composite_keys).nonzero()[0]
    text_indices = runs.text[run_indices]
    start = runs.start[run_indices]
    sizes = runs.n_windows[run_indices] + length - 1
    data, offsets = concat_text_bytes(docs["text"])
    segment_bytes = _slice_bytes(data, offsets[text_indices] + start, sizes)
    source_docs = docs.select(["doc_id", "digest"]).take(text_indices)
    return _build_segment_batch(
        source_docs, start, sizes, key[run_indices], segment_bytes
    )


def split_hot_keys(
    blocks: Iterable[pa.RecordBatch], hot_keys: np.ndarray, length: int
) -> Iterator[pa.RecordBatch]:
    """Combine hot-key segments map-side and explode them into single windows.

    Other segments pass through unchanged. `hot_keys` must be sorted.
    """
    buffer: list[pa.RecordBatch] = []

    def flush() -> Iterator[pa.RecordBatch]:
        while buffer:
            pending = buffer.pop()
            for start in range(0, len(pending), _MAX_BUFFERED_HOT_SEGMENTS):
                yield from _combine(
                    _explode_windows(
                        pending.slice(start, _MAX_BUFFERED_HOT_SEGMENTS), length
                    )
                )

    for block in blocks:
        is_hot = _isin_sorted(block["key"].to_numpy(), hot_keys)
        yield block.filter(~is_hot)
        if is_hot.any():
            duplicates, earliest = _combine(
                pa.concat_batches([*buffer, block.filter(is_hot)])
            )
            buffer[:] = [earliest]
            yield duplicates
            if len(earliest) > _MAX_BUFFERED_HOT_SEGMENTS:
                yield from flush()
    yield from flush()


def find_duplicate_spans(segments: pa.RecordBatch, length: int) -> pa.RecordBatch:
    """Return the merged spans covered by windows that also occur in an earlier document."""
    is_known_duplicate = pc.binary_length(segments["bytes"]).to_numpy() == 0
    span_batches = [segments.select(list(SPAN_FIELDS)).filter(is_known_duplicate)]
    segments = segments.filter(~is_known_duplicate).sort_by("key")
    key_offsets = run_offsets(segments["key"].to_numpy())
    encoded = segments["bytes"].dictionary_encode()
    content_id = encoded.indices.to_numpy()
    doc_id = segments["doc_id"].to_numpy()
    min_doc_id = _earliest_per_content(content_id, doc_id)

    # Identical bytes have the same key, so a key range maps to a contiguous dictionary range.
    dict_offsets = np.append(content_id[key_offsets[:-1]], len(encoded.dictionary))
    bytes_per_key = np.diff(
        sizes_to_offsets(pc.binary_length(encoded.dictionary).to_numpy())[dict_offsets]
    )
    for shard in chunk_by_size(bytes_per_key, _SHARD_BYTES):
        row_slice = slice(key_offsets[shard.start], key_offsets[shard.stop])
        dict_slice = slice(dict_offsets[shard.start], dict_offsets[shard.stop])
        first_seen = _min_doc_id_per_window(
            encoded.dictionary[dict_slice], min_doc_id[dict_slice], length
        )
        is_duplicate = (
            first_seen[content_id[row_slice] - dict_slice.start]
            < doc_id[row_slice, None]
        )
        start = segments["start"][row_slice].to_numpy()
        first = is_duplicate.argmax(axis=1)
        last = is_duplicate.shape[1] - 1 - is_duplicate[:, ::-1].argmax(axis=1)
        # A segment has at most `length` windows, so its first and last duplicates touch or overlap.
        spans = _build_span_batch(
            segments[row_slice], start + first, start + last + length
        )
        span_batches.append(spans.filter(is_duplicate.any(axis=1)))
    return merge_document_spans(pa.concat_batches(span_batches))


def merge_document_spans(spans: pa.RecordBatch) -> pa.RecordBatch:
    """Merge overlapping or adjacent spans within each text, sorted by text and position."""
    spans = spans.take(
        np.lexsort([spans["digest"].to_numpy(), spans["doc_id"].to_numpy()])
    )
    text_offsets = run_offsets(spans["doc_id"].to_numpy(), spans["digest"].to_numpy())
    base_offset = offsets_to_segment_ids(text_offsets) << 32
    starts, ends = merge_spans(
        base_offset + spans["start"].to_numpy(), base_offset + spans["end"].to_numpy()
    )
    return _build_span_batch(
        spans.take(text_offsets[starts >> 32]), starts & 0xFFFFFFFF, ends & 0xFFFFFFFF
    )


def _min_doc_id_per_window(
    contents: pa.Array, doc_id: np.ndarray, length: int
) -> np.ndarray:
    """Return the smallest id of any document with each window, indexed by segment and offset."""
    data, offsets = concat_text_bytes(contents, b"\xff")
    # 0xFF never occurs in UTF-8. Adding one wraps it to 0, the string terminator.
    text = np.frombuffer(data, np.uint8) + np.uint8(1)
    n_windows = np.diff(offsets) - length
    is_window_start = np.zeros(len(text), bool)
    is_window_start[concat_ranges(offsets[:-1], n_windows)] = True
    suffixes = build_suffix_array(text)
    suffixes = suffixes.compress(is_window_start[suffixes])

    prefixes = uint64_prefixes(text)
    window_chunks = [
        prefixes[suffixes + depth] >> np.uint64(8 * max(depth + 8 - length, 0))
        for depth in range(0, length, 8)
    ]
    group_offsets = run_offsets(*window_chunks)
    segment_indices = offsets_to_segment_ids(offsets)[suffixes]
    min_doc_id = np.minimum.reduceat(doc_id[segment_indices], group_offsets[:-1])
    first_seen = np.full((len(contents), n_windows.max()), np.iinfo(np.int64).max)
    first_seen[segment_indices, suffixes - offsets[segment_indices]] = np.repeat(
        min_doc_id, np.diff(group_offsets)
    )
    return first_seen


def _combine(segments: pa.RecordBatch) -> tuple[pa.RecordBatch, pa.RecordBatch]:
    """Split identical segments into duplicates (with empty `bytes`) and earliest occurrences."""
    content_id = segments["bytes"].dictionary_encode().indices.to_numpy()
    doc_id = segments["doc_id"].to_numpy()
    is_duplicate = doc_id > _earliest_per_content(content_id, doc_id)[content_id]
    duplicates = merge_document_spans(
        segments.select(list(SPAN_FIELDS)).filter(is_duplicate)
    )
    zeros = np.zeros(len(duplicates), np.int32)
    duplicates = duplicates.append_column("key", pa.array(zeros))
    duplicates = duplicates.append_column("bytes", binary_array(b"", zeros))
    earliest = pa.table(segments.filter(~is_duplicate)).group_by(
        list(SEGMENT_FIELDS), use_threads=False
    )
    return duplicates, pa.concat_batches(earliest.aggregate([]).to_batches())


def _explode_windows(segments: pa.RecordBatch, length: int) -> pa.RecordBatch:
    """Explode segments into one segment per window, keyed by a hash of all its bytes."""
    data, offsets = concat_text_bytes(segments["bytes"])
    n_windows = np.diff(offsets) - length + 1
    segment_indices = offsets_to_segment_ids(sizes_to_offsets(n_windows))
    positions = concat_ranges(offsets[:-1], n_windows)
    key = window_hashes(np.frombuffer(data, np.uint8), length)[positions].astype(
        np.int32
    )
    start = (
        segments["start"].to_numpy()[segment_indices]
        + positions
        - offsets[segment_indices]
    )
    sizes = np.full(len(positions), length)
    source_docs = segments.select(["doc_id", "digest"]).take(segment_indices)
    return _build_segment_batch(
        source_docs, start, sizes, key, _slice_bytes(data, positions, sizes)
    )


def _earliest_per_content(content_id: np.ndarray, doc_id: np.ndarray) -> np.ndarray:
    min_doc_id = np.full(content_id.max(initial=0) + 1, np.iinfo(np.int64).max)
    np.minimum.at(min_doc_id, content_id, doc_id)
    return min_doc_id


def _isin_sorted(values: np.ndarray, sorted_values: np.ndarray) -> np.ndarray:
    return sorted_values.searchsorted(values) < sorted_values.searchsorted(
        values, "right"
    )


def _slice_bytes(data: bytes, starts: np.ndarray, sizes: np.ndarray) -> pa.Array:
    width = int(sizes.max(initial=1))
    padded = np.frombuffer(data + bytes(width), np.uint8)
    rows = np.lib.stride_tricks.sliding_window_view(padded, width)[starts]
    return binary_array(rows[np.arange(width) < sizes[:, None]], sizes)


def _build_span_batch(
    source_docs: pa.RecordBatch, starts: np.ndarray, ends: np.ndarray
) -> pa.RecordBatch:
    columns = [
        source_docs["doc_id"],
        source_docs["digest"],
        starts.astype(np.int32),
        ends.astype(np.int32),
    ]
    return pa.record_batch(dict(zip(SPAN_FIELDS, columns)))


def _build_segment_batch(
    source_docs: pa.RecordBatch,
    starts: np.ndarray,
    sizes: np.ndarray,
    keys: np.ndarray,
    data: pa.Array,
) -> pa.RecordBatch:
    spans = _build_span_batch(source_docs, starts, starts + sizes)
    return spans.append_column("key", pa.array(keys)).append_column("bytes", data)
