"""Scoring texts with a class-factored maximum-entropy language model.

    P(word | context) = P(class | context) P(subclass | class, context) P(word | subclass)

The first two factors come from the hashed model in `maxent`. The most frequent words each get a
dedicated subclass; the rest share subclasses in proportion to their smoothed counts. The counts
table has one row per distinct word in the corpus. Only its head (the frequent words) is broadcast,
and rare words are looked up with a join. This covers the full vocabulary while avoiding skew from
frequent words as join keys. Context features are hashed from the raw word bytes, so rare words
work as context just like frequent ones.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate
from math import log10

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    lit,
    monotonically_increasing_id,
    pmod,
    xxhash64,
    zeroifnull,
)

from orderflow.llm.batches import TokenizedTexts, blocks, list_array, map_text_blocks
from orderflow.llm.columns import text_or_empty
from orderflow.llm.maxent import (
    BRANCHES,
    N_SUBCLASSES,
    Examples,
    MaxEnt,
    compute_averaged_update,
    choose_hash_bits,
    context_features,
    zero_weights,
)
from orderflow.operators.joins import lookup_join
from orderflow.sources.scratch import materialize

# Additive smoothing pseudocount, applied to every word and to a single unknown word.
SMOOTHING = 0.1

_SHARED_SUBCLASSES = 2 * BRANCHES
_BLOCK_BYTES = 1 << 22


@dataclass(frozen=True)
class LanguageModel:
    """A trained model. A text's tokens are its words plus an end-of-text token (the empty string).

    `head` lists the frequent words. `head_counts` and `subclasses` have one extra entry that
    represents all other words. `tail` holds the `word` and `count` of those other words.
    """

    n_tokens: int
    n_words: int
    head: pa.Array
    head_counts: np.ndarray
    subclasses: np.ndarray
    tail: DataFrame
    maxent: MaxEnt


def train_language_model(
    docs: DataFrame,
    head_words: int = 1 << 17,
    bits: int | None = None,
    n_updates: int = 2,
    rate: float = 8.0,
    delay: float = 80.0,
) -> LanguageModel:
    """Train a model on all tokens in `text`. A null or empty text is a single end-of-text token.

    At most `head_words` words are broadcast. The texts are split into `n_updates` shards. For each
    shard, all tasks take gradient steps from the same initial weights, and the results are averaged.
    See `maxent` for `bits`, `rate` and `delay`; by default `bits` is derived from the token count.
    If `docs` is empty, every token has probability 1.
    """
    texts = docs.select(text_or_empty().alias("text"))
    counts = texts.mapInArrow(_count_tokens, "word binary, count bigint")
    counts = materialize(
        counts.groupBy("word").agg(F.sum("count").alias("count")), "words"
    )
    # Safe to collect: N tokens produce at most sqrt(2 N) distinct counts.
    histogram = sorted(
        counts.groupBy("count").agg(F.count("*")).collect(), reverse=True
    )
    n_tokens = sum(count * n for count, n in histogram)
    n_words = sum(n for _, n in histogram)
    ranks = accumulate(n for _, n in histogram)
    max_tail_count = next(
        (count for (count, _), rank in zip(histogram, ranks) if rank > head_words), 0
    )

    head_table = counts.where(col("count") > max_tail_count).toArrow()
    head_table = head_table.sort_by([("count", "descending"), ("word", "ascending")])
    head = head_table["word"].combine_chunks()
    head_counts = head_table["count"].to_numpy()
    masses = head_counts + SMOOTHING
    masses = np.append(
        masses, n_tokens - head_counts.sum() + SMOOTHING * (n_words - len(head) + 1)
    )
    subclasses = _assign_subclasses(masses)
    bits = choose_hash_bits(n_tokens) if bits is None else bits
    maxent = MaxEnt(zero_weights(bits), np.bincount(subclasses, masses, N_SUBCLASSES))
    broadcast_vocab = docs.sparkSession.sparkContext.broadcast((head, subclasses))

    def generate_examples(batch: pa.Array) -> Iterator[Examples]:
        head, subclasses = broadcast_vocab.value
        for block_slice in blocks(batch, _BLOCK_BYTES):
            _, hashes, token_ids, offsets = _tokenize(batch[block_slice], head)
            yield context_features(hashes, offsets), subclasses[token_ids]

    for shard in range(n_updates):
        shard_texts = texts.where(pmod(xxhash64("text"), lit(n_updates)) == shard)
        maxent.weights += compute_averaged_update(
            shard_texts, generate_examples, maxent, rate, delay
        )
    tail = counts.where(col("count") <= max_tail_count)
    head_counts = np.append(head_counts, 0)
    return LanguageModel(n_tokens, n_words, head, head_counts, subclasses, tail, maxent)


def score_texts(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return `doc_id`, `n_tokens`, `n_known` (tokens seen in training) and two scores per row.

    `score` is the log10 probability of the whole text under the model, and `base_score` is the
    smoothed unigram baseline. A null or empty text is a single end-of-text token. Duplicate rows
    and rows with a null id are scored like any other.
    """
    unknown_log_count = log10(SMOOTHING)
    row_id = monotonically_increasing_id().alias("row")
    scored = _score_with_head_vocabulary(docs, model).select(
        row_id, "doc_id", "scored.*"
    )
    scored = materialize(scored, "scores")
    corrections = (
        lookup_join(
            scored.select("row", explode("rare").alias("word")), model.tail, ["word"]
        )
        .groupBy("row")
        .agg(
            F.count("*").alias("n_rare"),
            F.sum(F.log10(col("count") + SMOOTHING) - unknown_log_count).alias(
                "correction"
            ),
        )
    )
    corrected_log_counts = col("log_counts") + zeroifnull("correction")
    log_total_mass = log10(model.n_tokens + SMOOTHING * (model.n_words + 1))
    return scored.join(corrections, "row", "left").select(
        "doc_id",
        "n_tokens",
        (col("n_frequent") + zeroifnull("n_rare")).alias("n_known"),
        (corrected_log_counts - col("n_tokens") * log_total_mass).alias("base_score"),
        (corrected_log_counts + col("log_shares")).alias("score"),
    )


def _score_with_head_vocabulary(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Score texts, treating words outside the head vocabulary as unknown and listing them in `rare`."""
    broadcast_model = docs.sparkSession.sparkContext.broadcast(
        (
            model.head,
            model.head_counts,
            model.subclasses,
            model.maxent.weights,
            model.maxent.masses,
        )
    )

    def score_block(texts: pa.Array) -> tuple:
        head, head_counts, subclasses, weights, masses = broadcast_model.value
        tokens, hashes, token_ids, offsets = _tokenize(texts, head)
        token_subclasses = subclasses[token_ids]
        features = context_features(hashes, offsets)
        log_probs = MaxEnt(weights, masses).log10_probabilities(
            features, token_subclasses
        )
        rare_indices = (token_ids == len(head)).nonzero()[0]
        rare_offsets = np.searchsorted(rare_indices, offsets)
        return (
            np.diff(offsets),
            np.diff(offsets - rare_offsets),
            np.add.reduceat(np.log10(head_counts + SMOOTHING)[token_ids], offsets[:-1]),
            np.add.reduceat(
                log_probs - np.log10(masses[token_subclasses]), offsets[:-1]
            ),
            list_array(rare_offsets, tokens.take(rare_indices)),
        )

    schema = "n_tokens bigint, n_frequent bigint, log_counts double, log_shares double"
    scored = map_text_blocks(
        text_or_empty(), score_block, f"{schema}, rare array<binary>", _BLOCK_BYTES
    )
    return docs.select("doc_id", scored.alias("scored"))


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block_slice in blocks(batch["text"], 2 * _BLOCK_BYTES):
            counts = (
                TokenizedTexts.of(batch["text"][block_slice])
                .strings(closed=True)
                .value_counts()
            )
            yield pa.record_batch(counts.flatten(), ["word", "count"])


def _tokenize(
    texts: pa.Array, head: pa.Array
) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    """Return the tokens, their hashes, their `head` indices (`len(head)` if absent) and text offsets."""
    tokenized = TokenizedTexts.of(texts)
    tokens = tokenized.strings(closed=True)
    encoded = tokens.dictionary_encode()
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, encoded.dictionary.to_pylist()), np.uint64
    )
    token_ids = pc.index_in(encoded.dictionary, head).fill_null(len(head)).to_numpy()
    codes = encoded.indices.to_numpy()
    return tokens, hashes[codes], token_ids[codes], tokenized.closed_offsets()


def _assign_subclasses(masses: np.ndarray) -> np.ndarray:
    """Assign dedicated subclasses to the top words and the tail entry; bin the rest by equal mass."""
    n_dedicated = min(N_SUBCLASSES - _SHARED_SUBCLASSES, len(masses) - 1)
    shared_masses = masses[n_dedicated:-1]
    bins = (
        (np.cumsum(shared_masses) - shared_masses)
        * (_SHARED_SUBCLASSES - 1)
        // max(shared_masses.sum(), 1)
    )
    return np.concatenate(
        [np.arange(n_dedicated), n_dedicated + bins, [N_SUBCLASSES - 1]]
    ).astype(np.int32)
