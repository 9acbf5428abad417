"""Near-duplicate detection with SimHash fingerprints."""

from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, struct

from orderflow.llm.anchors import find_near_duplicate_edges
from orderflow.llm.arrays import sizes_to_offsets, concat_ranges
from orderflow.llm.batches import TokenizedTexts, concat_text_bytes, map_text_blocks
from orderflow.llm.columns import document_key, unique_column_name, text_or_empty
from orderflow.llm.components import label_components
from orderflow.operators.joins import lookup_join
from orderflow.operators.ranking import get_first_per_group
from orderflow.sources.scratch import materialize

_SEED = 42
_BLOCK_BYTES = 1 << 18


def fingerprint(text: Column, shingle_words: int = 4) -> Column:
    """Compute a 64-bit SimHash by bitwise majority vote over the XXH64 hashes of word shingles.

    Tied bits are 0. Only A to Z are lowercased. A text with fewer than `shingle_words` words forms
    a single shingle, and a text with no words has fingerprint 0.
    """
    fingerprint_block = partial(_compute_fingerprints, shingle_words=shingle_words)
    return map_text_blocks(text, fingerprint_block, "bits bigint", _BLOCK_BYTES)["bits"]


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return the `doc_id`, `fingerprint` and near-duplicate `component_id` of each input row.

    Every pair of fingerprints within Hamming distance `max_distance` is linked, and each connected
    component forms a group. `component_id` is its smallest id, or null if all its ids are null.
    Null and empty texts have fingerprint 0, which is matched like any other. Exact duplicates,
    including duplicate rows, are reduced to one fingerprint before comparison.
    """
    members = _assign_groups(docs, shingle_words, max_distance)
    component_ids = members.groupBy("group").agg(
        F.min("key.doc_id").alias("component_id")
    )
    return lookup_join(members, component_ids, ["group"]).select(
        "key.doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep exactly one row per near-duplicate group: the first by id, with nulls last.

    Texts are shuffled once, by document key, and duplicate rows are deduplicated map-side.
    """
    first_key = F.min(struct(col("key.doc_id").isNull(), "key"))["key"]
    key_col = unique_column_name(docs, "key")
    canonical_keys = (
        _assign_groups(docs, shingle_words, max_distance)
        .groupBy("group")
        .agg(first_key.alias(key_col))
    )
    # Casting in the join, or using a semi join (which Spark pushes down), would add a shuffle.
    keyed = docs.withColumn(
        key_col, document_key().cast(canonical_keys.schema[key_col].dataType)
    )
    return (
        get_first_per_group(keyed, [key_col], [col(key_col)])
        .join(canonical_keys.select(key_col), key_col)
        .drop(key_col)
    )


def _assign_groups(docs: DataFrame, shingle_words: int, max_distance: int) -> DataFrame:
    simhash = fingerprint(text_or_empty(), shingle_words).alias("fingerprint")
    fingerprints = materialize(
        docs.select(document_key().alias("key"), simhash), "fingerprints"
    )
    components = label_components(find_near_duplicate_edges(fingerprints, max_distance))
    groups = materialize(components.toDF("fingerprint", "group"), "groups")
    group_id = coalesce("group", "fingerprint")
    return lookup_join(fingerprints, groups, ["fingerprint"], "left").withColumn(
        "group", group_id
    )


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> tuple[np.ndarray]:
    words = TokenizedTexts.of(texts)
    joined_words, word_offsets = concat_text_bytes(words.strings(), b" ")
    n_words = np.diff(words.offsets)
    widths = np.minimum(n_words, shingle_words)
    n_shingles = (n_words - widths + 1) * (n_words > 0)
    first_words = concat_ranges(words.offsets[:-1], n_shingles)
    starts = word_offsets[first_words].tolist()
    ends = (word_offsets[first_words + np.repeat(widths, n_shingles)] - 1).tolist()
    hash_fn = xxhash.xxh64_intdigest
    hashes = np.array(
        [hash_fn(joined_words[a:b], _SEED) for a, b in zip(starts, ends)], np.uint64
    )

    nonempty = n_shingles.nonzero()[0]
    shingle_offsets = sizes_to_offsets(n_shingles)[nonempty]
    threshold = n_shingles[nonempty] // 2
    fingerprints = np.zeros(len(texts), np.int64)
    for bit in range(64):
        votes = np.add.reduceat(hashes.view(np.int64) >> bit & 1, shingle_offsets)
        fingerprints[nonempty] |= (votes > threshold).astype(np.int64) << bit
    return (fingerprints,)
