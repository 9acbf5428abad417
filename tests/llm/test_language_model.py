"""Tests for the maximum-entropy language model."""

import random
from collections import Counter
from math import log10

import numpy as np
import pytest

from orderflow.llm.language_model import score_texts, train_language_model
from orderflow.llm.maxent import (
    N_SUBCLASSES,
    MaxEnt,
    choose_hash_bits,
    context_features,
    zero_weights,
)
from orderflow.llm.queries import language_model_scores
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_doc,
    documents,
    lower,
    prose,
    with_conflicting_columns,
    split_words,
)
from tests.support import collect_sorted_rows


def reference_tokens(text):
    return [*split_words(lower(text)), None]


def test_tail_counts_are_exact_and_untrained_model_matches_unigram_baseline(spark):
    train_rows = [*(make_doc(n, prose(n, 300)) for n in range(20)), *EDGE_CASE_ROWS[:8]]
    counts = Counter(token for row in train_rows for token in reference_tokens(row[1]))
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)
    model = train_language_model(
        documents(spark, train_rows), head_words=500, n_updates=0
    )
    assert 0 < len(model.head) <= 500 < model.n_words == len(counts)

    def build_expected_row(doc_id, text):
        base_score = sum(
            log10((counts[token] + 0.1) / smoothed_total)
            for token in reference_tokens(text)
        )
        return (
            doc_id,
            len(reference_tokens(text)),
            sum(token in counts for token in reference_tokens(text)),
            base_score,
            base_score,
        )

    actual_rows = collect_sorted_rows(
        score_texts(with_conflicting_columns(documents(spark, EDGE_CASE_ROWS)), model)
    )
    expected_rows = collect_sorted_rows(
        [build_expected_row(*row[:2]) for row in EDGE_CASE_ROWS]
    )
    for actual, expected in zip(actual_rows, expected_rows, strict=True):
        assert actual[:3] == expected[:3]
        assert actual[3] == pytest.approx(expected[3], rel=1e-10)
        assert actual[4] == pytest.approx(expected[4], rel=1e-5)


def test_probabilities_sum_to_one_after_training():
    rng = np.random.default_rng(0)
    sequence = rng.integers(0, N_SUBCLASSES, 5000)
    features = context_features(sequence, np.array([0, len(sequence)]))
    model = MaxEnt(zero_weights(8), rng.random(N_SUBCLASSES))
    model.learn(features, sequence, rate=8, delay=10)
    fixed_context = features[:, [77] * N_SUBCLASSES]
    probabilities = 10 ** model.log10_probabilities(
        fixed_context, np.arange(N_SUBCLASSES)
    )
    assert model.weights.any() and probabilities.sum() == pytest.approx(1, abs=1e-5)


def test_learns_skip_gram_dependencies(spark):
    rng = random.Random(0)

    def make_text(shift):
        context_ids = rng.choices(range(10), k=100)
        return " ".join(
            f"a{n} x{rng.randrange(2000)} b{(n + shift) % 10}" for n in context_ids
        )

    model = train_language_model(
        documents(
            spark, [make_doc(n, make_text(0)) for n in range(900)] + EDGE_CASE_ROWS
        )
    )
    held_out_df = documents(
        spark, [make_doc(0, make_text(0)), make_doc(1, make_text(1))]
    )
    unshifted, shifted = sorted(score_texts(held_out_df, model).collect())
    assert unshifted.score > unshifted.base_score + 100
    assert (
        unshifted.score - unshifted.base_score
        > shifted.score - shifted.base_score + 100
    )


def test_tail_words_are_distinct_contexts(spark):
    rng = random.Random(0)

    def make_text(shift):
        return " ".join(
            f"rare{n} b{(n + shift) % 4}" for n in rng.choices(range(200), k=100)
        )

    model = train_language_model(
        documents(spark, [make_doc(n, make_text(0)) for n in range(900)]), 5
    )
    assert not any(word.startswith(b"rare") for word in model.head.to_pylist())
    held_out_df = documents(
        spark, [make_doc(0, make_text(0)), make_doc(1, make_text(1))]
    )
    unshifted, shifted = sorted(score_texts(held_out_df, model).collect())
    assert (
        unshifted.score - unshifted.base_score > shifted.score - shifted.base_score + 50
    )


def test_weight_table_scales_with_corpus_up_to_size_limit(spark):
    docs = documents(spark, [make_doc(n, "a " * 100_000) for n in range(6)])
    assert train_language_model(docs, n_updates=0).maxent.weights.shape[2] == 1 << 16
    assert zero_weights(choose_hash_bits(10**12)).nbytes == 48 << 20


def test_outperforms_unigram_baseline_on_held_out_text(spark, sample_dir):
    held_out = language_model_scores(spark, sample_dir).where("held_out").collect()
    gain = sum(row.score - row.base_score for row in held_out)
    assert gain > 0.05 * sum(row.n_tokens for row in held_out) > 0


def test_handles_empty_training_set_or_input(spark):
    model = train_language_model(documents(spark, []))
    assert score_texts(documents(spark, []), model).collect() == []
    assert score_texts(documents(spark, [make_doc(1, "a b")]), model).collect() == [
        (1, 3, 0, 0.0, 0.0)
    ]
