"""Importance resampling (DSIR) for selecting documents similar to a target corpus.

Follows Xie et al., "Data Selection for Language Models via Importance Resampling" (2023).
"""

from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    desc,
    lit,
    log,
    shiftrightunsigned,
    xxhash64,
)

from orderflow.llm.arrays import mix, offsets_to_segment_ids
from orderflow.llm.batches import BLOCK_BYTES, TokenizedTexts, map_text_blocks
from orderflow.llm.columns import text_or_empty, expand_struct
from orderflow.llm.hashed_features import (
    SparseCounts,
    count_by_label,
    count_hashed_features,
)
from orderflow.operators.ranking import with_global_rank
from orderflow.sources.scratch import materialize


def learn_log_ratios(
    target: DataFrame, raw: DataFrame, bits: int = 14, prior: float = 16.0
) -> np.ndarray:
    """Return the log ratio of target to raw probability for each of 2^bits hash buckets.

    Both models are bags of hashed unigrams and bigrams, counted over every `text`. The target model
    is smoothed towards the raw one: `prior` is added both to a bucket's count and to its expected
    count in raw text of the target's size. Low-count buckets therefore have a ratio near 1, and an
    empty target makes all ratios 1. More buckets need a larger target, or the model will overfit
    and favour the target's own documents over equally good ones.
    """
    texts = [
        docs.select(text_or_empty().alias("text"), lit(label).alias("label"))
        for label, docs in enumerate([target, raw])
    ]
    extract_features = partial(word_ngrams, bits=bits)
    target_counts, raw_counts = count_by_label(
        texts[0].union(texts[1]), col("label"), 2, extract_features, bits, BLOCK_BYTES
    )
    raw_probs = (raw_counts + 1) / (raw_counts + 1).sum()
    smoothed = (
        raw_probs * (target_counts + prior) / (raw_probs * target_counts.sum() + prior)
    )
    return np.log(smoothed / smoothed.sum() / raw_probs)


def add_importance_weights(docs: DataFrame, log_ratios: np.ndarray) -> DataFrame:
    """Add `n_features` and `log_weight`, the log importance weight (0 if `text` has no words)."""
    broadcast_ratios = docs.sparkSession.sparkContext.broadcast(log_ratios)
    bits = len(log_ratios).bit_length() - 1

    def score_block(texts: pa.Array) -> tuple:
        features = word_ngrams(texts, bits)
        return features.sizes(), features.dot(broadcast_ratios.value)

    return expand_struct(
        docs,
        map_text_blocks(
            text_or_empty(), score_block, "n_features bigint, log_weight double"
        ),
    )


def resample(
    docs: DataFrame, log_ratios: np.ndarray, sample_size: int, seed: int = 0
) -> DataFrame:
    """Sample `sample_size` documents without replacement, in proportion to importance weight.

    Returns one row per input row: `doc_id`, the columns from `add_importance_weights`, `sample_key`
    (the log weight plus Gumbel noise), its `rank_no`, and `selected`, which is true for the top
    `sample_size` keys, or for all rows if there are fewer. The noise is derived from a hash of the
    seed and the id (even if null), so reruns are deterministic. Ties go to the smaller id, and
    duplicate rows get consecutive ranks. Ranking uses a range-partitioned sort, so the sample may
    be as large as the corpus.
    """
    weighted = add_importance_weights(docs.select("doc_id", "text"), log_ratios).drop(
        "text"
    )
    sample_key = col("log_weight") + _gumbel_noise(xxhash64(lit(seed), "doc_id"))
    keyed = materialize(weighted.withColumn("sample_key", sample_key), "weights")
    order = [desc("sample_key"), asc_nulls_last("doc_id")]
    selected = (col("rank_no") <= sample_size).alias("selected")
    return with_global_rank(keyed, order).select(*keyed.columns, "rank_no", selected)


def word_ngrams(texts: pa.Array, bits: int) -> SparseCounts:
    """Count the hashed word unigrams and bigrams in each text."""
    words = TokenizedTexts.of(texts)
    encoded = words.strings().dictionary_encode()
    vocab_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, encoded.dictionary.to_pylist()), np.uint64
    )
    hashes = vocab_hashes[encoded.indices.to_numpy()]
    text_indices = offsets_to_segment_ids(words.offsets)
    is_same_text = text_indices[1:] == text_indices[:-1]
    bigrams = text_indices[1:][is_same_text], mix(hashes[:-1], hashes[1:])[is_same_text]
    return count_hashed_features(len(texts), [(text_indices, hashes), bigrams], bits)


def _gumbel_noise(random_bits: Column) -> Column:
    uniform = (shiftrightunsigned(random_bits, 12) + 0.5) / float(1 << 52)
    return -log(-log(uniform))
