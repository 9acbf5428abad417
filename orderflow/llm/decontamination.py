"""Detect and remove benchmark passages in training data using a per-shard FM-index."""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    asc,
    coalesce,
    collect_list,
    concat_ws,
    flatten,
    floor,
    get,
    lit,
    monotonically_increasing_id,
    octet_length,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from orderflow.llm.arrays import (
    merge_spans,
    sizes_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
)
from orderflow.llm.batches import TokenizedTexts, list_array, map_text_blocks
from orderflow.llm.columns import (
    split_around_spans,
    let,
    total,
    unique_column_name,
    text_or_empty,
    expand_struct,
)
from orderflow.llm.fm_index import ABSENT, PADDING, FMIndex
from orderflow.operators.ranking import with_running_total
from orderflow.sources.scratch import materialize

# All non-alphanumeric ASCII characters.
SEPARATORS = bytes(code for code in range(128) if not chr(code).isalnum())

_SPANS_SCHEMA = "array<struct<start: int, end: int, first_word: int, end_word: int>>"
_CONTAMINATION_SCHEMA = f"n_words bigint, item_ids array<string>, spans {_SPANS_SCHEMA}"
_END_OF_TEXT = 1


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_size: int = 10,
    shard_bytes: int = 1 << 21,
    benchmark_bytes: int = 1 << 22,
) -> DataFrame:
    """Add columns describing each `text`'s overlap with the benchmark items (`item_id`, `text`).

    Matching ignores ASCII case and punctuation. Every sliding window of `window_size` words in an
    item is searched; shorter items are searched whole. The new columns are `n_words`, `n_hit`
    (words covered by a match), the sorted `item_ids` as strings, and the merged `spans` to remove,
    each with code point offsets (`start`, `end`) and word offsets (`first_word`, `end_word`).

    Null and empty texts in either table never match. An item with a null ID still matches but is
    omitted from `item_ids`, which is deduplicated. Duplicate documents get identical results.

    Tasks index `shard_bytes` of whole documents at a time. The benchmark is broadcast in blocks of
    up to `benchmark_bytes` plus one item; if it fits in a single block, no shuffle is needed.
    """
    sc = docs.sparkSession.sparkContext

    def build_search_column(items: pa.Table) -> Column:
        windows_bc = sc.broadcast(_build_benchmark_windows(items, window_size))
        return map_text_blocks(
            text_or_empty(),
            lambda texts: _search_shard(texts, **windows_bc.value),
            _CONTAMINATION_SCHEMA,
            shard_bytes,
        )

    search_cols = [
        build_search_column(items)
        for items in _iter_benchmark_blocks(benchmark, benchmark_bytes)
    ]
    annotated_docs = (
        expand_struct(docs, search_cols[0])
        if len(search_cols) == 1
        else _search_in_passes(docs, search_cols)
    )
    n_hit = total(
        transform("spans", lambda span: span["end_word"] - span["first_word"])
    )
    return annotated_docs.withColumn("n_hit", n_hit)


def remove_passages(annotated_docs: DataFrame) -> DataFrame:
    """Remove the `spans` found by `find_contamination` from each `text`, preserving nulls."""
    cleaned_text = array_join(split_around_spans(text_or_empty(), F.col("spans")), "")
    return annotated_docs.withColumn(
        "text", when(size("spans") > 0, cleaned_text).otherwise(F.col("text"))
    )


def _iter_benchmark_blocks(
    benchmark: DataFrame, block_bytes: int
) -> Iterator[pa.Table]:
    items = benchmark.select(
        F.col("item_id").cast("string"), text_or_empty().alias("text")
    )
    item_bytes = (octet_length(concat_ws(" ", "item_id", "text")) + 1).cast("bigint")
    if items.agg(zeroifnull(F.sum(item_bytes))).first()[0] <= block_bytes:
        yield items.toArrow()
        return
    items_with_offsets, _ = with_running_total(
        items, [asc("item_id"), xxhash64("text")], item_bytes, "end"
    )
    items_with_offsets = materialize(
        items_with_offsets.withColumn("block", floor(F.col("end") / block_bytes)),
        "items",
    )
    for (block_id,) in items_with_offsets.select("block").distinct().collect():
        yield items_with_offsets.where(F.col("block") == block_id).toArrow()


def _build_benchmark_windows(items: pa.Table, window_size: int) -> dict:
    """Encode the distinct windows as rows of word IDs and map each to its item indices."""
    words = TokenizedTexts.of(items["text"].combine_chunks(), SEPARATORS)
    encoded = words.strings().dictionary_encode()
    n_words = np.diff(words.offsets)
    widths = np.minimum(n_words, window_size)
    n_windows = (n_words - widths + 1) * (n_words > 0)
    item_idx = offsets_to_segment_ids(sizes_to_offsets(n_windows))
    ends = concat_ranges(words.offsets[:-1] + widths, n_windows)
    windows = np.full((len(item_idx), window_size), PADDING, np.int32)
    for offset_from_end in range(1, window_size + 1):
        has_word = widths[item_idx] >= offset_from_end
        windows[has_word, -offset_from_end] = encoded.indices.to_numpy()[
            ends[has_word] - offset_from_end
        ]
    windows, window_idx = np.unique(windows, axis=0, return_inverse=True)
    return {
        "vocabulary": encoded.dictionary,
        "windows": windows,
        "items_of": list_array(
            sizes_to_offsets(np.bincount(window_idx)), item_idx[window_idx.argsort()]
        ),
        "item_ids": items["item_id"].combine_chunks(),
    }


def _search_shard(
    texts: pa.Array,
    vocabulary: pa.Array,
    windows: np.ndarray,
    items_of: pa.Array,
    item_ids: pa.Array,
) -> tuple:
    """Build an FM-index with a shard-local vocabulary and search it for all benchmark windows."""
    words = TokenizedTexts.of(texts, SEPARATORS)
    encoded = words.strings().dictionary_encode()
    first_symbol = _END_OF_TEXT + 1
    word_ids = encoded.indices.to_numpy() + first_symbol
    index = FMIndex(np.insert(word_ids, words.offsets[1:], _END_OF_TEXT))
    symbols = pc.add(
        pc.index_in(vocabulary, encoded.dictionary), first_symbol
    ).fill_null(ABSENT)
    # PADDING is -1, so it indexes the appended last entry and maps to itself.
    matched_windows, starts = index.find(
        np.append(symbols.to_numpy(), PADDING).astype(np.int32)[windows]
    )

    text_idx = np.searchsorted(words.closed_offsets(), starts, "right") - 1
    text_idx, window_idx = np.divmod(
        np.unique(text_idx * len(windows) + matched_windows), max(len(windows), 1)
    )
    matched_ids = _collect_item_ids(
        len(texts), text_idx, items_of.take(window_idx), item_ids
    )
    spans = _runs_to_spans(
        words,
        *merge_spans(
            starts, starts + (windows[matched_windows] != PADDING).sum(axis=1)
        ),
    )
    return np.diff(words.offsets), matched_ids, spans


def _collect_item_ids(
    n_texts: int, text_idx: np.ndarray, item_lists: pa.Array, item_ids: pa.Array
) -> pa.Array:
    """Group `item_lists` by text and return each text's sorted, distinct item IDs."""
    exploded_text_idx = text_idx[item_lists.value_parent_indices().to_numpy()]
    pairs = pa.table(
        {"text": exploded_text_idx, "id": item_ids.take(item_lists.flatten())}
    ).drop_null()
    pairs = pairs.group_by(["text", "id"], use_threads=False).aggregate([])
    pairs = pairs.sort_by([("text", "ascending"), ("id", "ascending")])
    offsets = np.searchsorted(pairs["text"].to_numpy(), np.arange(n_texts + 1))
    return list_array(offsets, pairs["id"].combine_chunks())


def _runs_to_spans(
    words: TokenizedTexts, starts: np.ndarray, ends: np.ndarray
) -> pa.Array:
    """Convert FM-index position ranges to per-text spans with code point and word offsets."""
    text_idx = np.searchsorted(words.closed_offsets(), starts, "right") - 1
    first_word = starts - text_idx
    end_word = ends - text_idx
    continuation_offsets = (
        np.frombuffer(words.data, np.uint8) & 0xC0 == 0x80
    ).nonzero()[0]

    def to_code_point_offsets(byte_offsets: np.ndarray) -> np.ndarray:
        return byte_offsets - np.searchsorted(continuation_offsets, byte_offsets)

    text_starts = to_code_point_offsets(words.text_offsets[text_idx])
    fields = {
        "start": to_code_point_offsets(words.starts[first_word]) - text_starts,
        "end": to_code_point_offsets(words.ends[end_word - 1]) - text_starts,
        "first_word": first_word - words.offsets[text_idx],
        "end_word": end_word - words.offsets[text_idx],
    }
    spans = pa.StructArray.from_arrays(
        [values.astype(np.int32) for values in fields.values()], [*fields]
    )
    return list_array(np.searchsorted(text_idx, np.arange(len(words.offsets))), spans)


def _search_in_passes(docs: DataFrame, search_cols: list[Column]) -> DataFrame:
    """Run one search pass per benchmark block and merge the matches for each document."""
    row_id_col = unique_column_name(docs, "row")
    result_col = unique_column_name(docs, "found")
    docs_with_id = materialize(
        docs.withColumn(row_id_col, monotonically_increasing_id()), "documents"
    )
    pass_results = [
        docs_with_id.select(row_id_col, col.alias(result_col)).select(
            row_id_col, f"{result_col}.*"
        )
        for col in search_cols
    ]
    matches = reduce(
        DataFrame.union,
        [df.where(size("spans") > 0) for df in pass_results[1:]],
        pass_results[0],
    )
    merged = struct(
        F.max("n_words").alias("n_words"),
        sort_array(array_distinct(flatten(collect_list("item_ids")))).alias("item_ids"),
        let(flatten(collect_list("spans")), _merge_spans).alias("spans"),
    )
    joined = docs_with_id.join(
        matches.groupBy(row_id_col).agg(merged.alias(result_col)), row_id_col
    )
    return expand_struct(joined, F.col(result_col)).drop(row_id_col, result_col)


def _merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans.

    Starts and ends are sorted independently; a merged span closes where the next start exceeds
    the current end.
    """

    def sort_boundaries(word_field: str, code_point_field: str) -> Column:
        return sort_array(
            transform(
                spans, lambda span: array(span[word_field], span[code_point_field])
            )
        )

    def merge_boundaries(starts: Column, ends: Column) -> Column:
        def has_gap_after(i: Column) -> Column:
            return coalesce(get(starts, i + 1)[0] > get(ends, i)[0], lit(True))

        return zip_with(
            F.filter(starts, lambda _, i: has_gap_after(i - 1)),
            F.filter(ends, lambda _, i: has_gap_after(i)),
            lambda start, end: struct(start[1], end[1], start[0], end[0]),
        ).cast(_SPANS_SCHEMA)

    boundaries = array(
        sort_boundaries("first_word", "start"), sort_boundaries("end_word", "end")
    )
    return let(boundaries, lambda bounds: merge_boundaries(bounds[0], bounds[1]))
