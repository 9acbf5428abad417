"""A hashed maximum-entropy model that predicts the next word's class, with distributed training.

Based on Mikolov et al., "Strategies for Training Large Scale Neural Network Language Models" (2011)
and Goodman, "Classes for Fast Maximum Entropy Training" (2001). The softmax is hierarchical: it
predicts one of 16 classes, then one of that class's 16 subclasses. Each context feature is hashed
together with the parent class to select a row of 16 weights.
"""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from orderflow.llm.arrays import high_bits, mix, offsets_to_segment_ids
from orderflow.operators.joins import spread

BRANCHES = 16
LEVELS = 2
N_SUBCLASSES = BRANCHES**LEVELS

# Lookback distances of each feature's context words: a bigram, a trigram and a one-word skip-gram.
FEATURES = ((1,), (2, 1), (2,))

# Cap the weights at 48 MiB, since they are broadcast and every task emits a dense update.
_MIN_BITS, _MAX_BITS = 15, 17
_TOKENS_PER_ROW = 16

_BATCH_TOKENS = 4096
_LOGIT_LIMIT = 25

# Task updates are quantized to 16-bit multiples of this unit, so their sum is order-independent.
_UPDATE_UNIT = 2.0**-10
_UPDATE_PARTS = 64

Examples = tuple[np.ndarray, np.ndarray]


def context_features(word_hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return one row of context hashes per feature. Contexts never cross text boundaries."""
    positions = np.arange(len(word_hashes)) - offsets[offsets_to_segment_ids(offsets)]
    features = np.zeros((len(FEATURES), len(word_hashes)), np.uint64)
    for hashes, distances in zip(features, FEATURES):
        for distance in distances:
            hashes[:] = mix(
                hashes, (np.roll(word_hashes, distance) + 1) * (positions >= distance)
            )
    return features


def choose_hash_bits(n_tokens: int) -> int:
    """Choose `bits` to give one weight row per few training tokens, within the broadcast limit."""
    return min(max((n_tokens // _TOKENS_PER_ROW).bit_length(), _MIN_BITS), _MAX_BITS)


def zero_weights(bits: int) -> np.ndarray:
    """Return zero weights (2^bits rows per level and feature), so the model predicts its prior."""
    return np.zeros((LEVELS, len(FEATURES), 1 << bits, BRANCHES), np.float32)


class MaxEnt:
    """A task-local model. `masses` holds each subclass's frequency in the training data."""

    def __init__(self, weights: np.ndarray, masses: np.ndarray):
        self.weights, self.masses = weights, masses
        self._times_seen = np.zeros(weights.shape[:-1], np.float32)
        self._priors = [
            (masses / masses.sum())
            .reshape(BRANCHES**level, BRANCHES, -1)
            .sum(2, dtype=np.float32)
            for level in range(LEVELS)
        ]

    def log10_probabilities(
        self, features: np.ndarray, subclasses: np.ndarray
    ) -> np.ndarray:
        """Return the log10 probability of each token's subclass given its context."""
        log_probs = np.zeros(len(subclasses))
        for batch_slice, _, _, probs, target_indices in self._predictions(
            features, subclasses
        ):
            log_probs[batch_slice] += np.log10(probs.ravel()[target_indices])
        return log_probs

    def learn(
        self, features: np.ndarray, subclasses: np.ndarray, rate: float, delay: float
    ) -> None:
        """Run mini-batch SGD on the log loss. A row seen n times has step size rate / (delay + n)."""
        # Scatter-adds dominate the cost. A complex view updates two weights per addition.
        width = BRANCHES // 2
        column_offsets = np.tile(np.arange(width), _BATCH_TOKENS)
        for _, level, rows, probs, target_indices in self._predictions(
            features, subclasses
        ):
            probs.ravel()[target_indices] -= 1
            for table, times_seen, row in zip(
                self.weights[level], self._times_seen[level], rows
            ):
                np.add.at(times_seen, row, np.float32(1))
                steps = probs * (-rate / (delay + times_seen[row]))[:, None]
                flat_indices = (row * width).repeat(width) + column_offsets[
                    : len(row) * width
                ]
                np.add.at(
                    table.ravel().view(np.complex64),
                    flat_indices,
                    steps.ravel().view(np.complex64),
                )

    def _predictions(
        self, features: np.ndarray, subclasses: np.ndarray
    ) -> Iterator[tuple]:
        """Yield (slice, level, weight rows, softmax, flat target indices) per batch and level."""
        for start in range(0, len(subclasses), _BATCH_TOKENS):
            batch_slice = slice(start, start + _BATCH_TOKENS)
            for level in range(LEVELS):
                node_ids = subclasses[batch_slice] // BRANCHES ** (LEVELS - 1 - level)
                parent_ids, branch = np.divmod(node_ids, BRANCHES)
                bits = self.weights.shape[2].bit_length() - 1
                rows = high_bits(mix(features[:, batch_slice], parent_ids), bits)
                tables = self.weights[level]
                logits = sum(
                    table.take(row, axis=0) for table, row in zip(tables, rows)
                )
                probs = np.exp(logits.clip(-_LOGIT_LIMIT, _LOGIT_LIMIT, out=logits))
                probs *= self._priors[level].take(parent_ids, axis=0)
                probs /= np.einsum("ij->i", probs)[:, None]
                yield batch_slice, level, rows, probs, np.arange(
                    len(branch)
                ) * BRANCHES + branch


def compute_averaged_update(
    texts: DataFrame,
    generate_examples: Callable[[pa.Array], Iterable[Examples]],
    model: MaxEnt,
    rate: float,
    delay: float,
) -> np.ndarray:
    """Train a copy of the model on each partition and return the token-weighted mean update.

    The averaging is sharded across tasks by weight range, so the driver collects only one set of
    weights regardless of the number of training tasks.
    """
    broadcast_weights = texts.sparkSession.sparkContext.broadcast(model.weights)
    masses = model.masses

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        local_model = MaxEnt(broadcast_weights.value.copy(), masses)
        n_tokens = 0
        for batch in batches:
            for features, subclasses in generate_examples(batch["text"]):
                local_model.learn(features, subclasses, rate, delay)
                n_tokens += len(subclasses)
        if n_tokens:
            local_model.weights -= broadcast_weights.value
            deltas = [
                np.rint(shard / _UPDATE_UNIT)
                .clip(-32768, 32767)
                .astype(np.int16)
                .tobytes()
                for shard in local_model.weights.reshape(_UPDATE_PARTS, -1)
            ]
            token_counts = [n_tokens] * _UPDATE_PARTS
            yield pa.record_batch(
                {"part": range(len(deltas)), "tokens": token_counts, "units": deltas}
            )

    task_updates = texts.mapInArrow(
        train_partition, "part bigint, tokens bigint, units binary"
    )
    update = np.zeros_like(model.weights)
    means = spread(task_updates, "part").mapInArrow(
        _average_updates, "part bigint, mean binary"
    )
    for shard_id, mean in means.collect():
        update.reshape(_UPDATE_PARTS, -1)[shard_id] = np.frombuffer(mean, np.float32)
    broadcast_weights.destroy()
    return update


def _average_updates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals: dict[int, tuple] = {}
    for batch in batches:
        for shard_id, token_count, quantized_delta in zip(*batch.columns):
            weighted_delta = np.frombuffer(
                quantized_delta.as_buffer(), np.int16
            ) * np.int64(token_count.as_py())
            delta_sum, n_tokens = totals.get(shard_id.as_py(), (0, 0))
            totals[shard_id.as_py()] = (
                delta_sum + weighted_delta,
                n_tokens + token_count.as_py(),
            )
    for shard_id, (delta_sum, n_tokens) in totals.items():
        mean = (delta_sum / n_tokens * _UPDATE_UNIT).astype(np.float32)
        yield pa.record_batch({"part": [shard_id], "mean": [mean.tobytes()]})
