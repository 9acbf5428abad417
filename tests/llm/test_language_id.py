"""Tests for Naive Bayes language identification."""

import re
import unicodedata
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from orderflow.llm.arrays import high_bits, mix
from orderflow.llm.hashed_features import count_by_label
from orderflow.llm.language_id import (
    character_ngrams,
    identify_language,
    train_language_profiles,
)
from orderflow.llm.queries import predicted_languages, read
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    SYLLABLES,
    make_doc,
    documents,
    prose,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal


@pytest.fixture(scope="module")
def profiles(spark):
    rows = [
        make_doc(n, prose(n, lang=lang), lang) for n in range(5) for lang in SYLLABLES
    ]
    return train_language_profiles(
        with_conflicting_columns(documents(spark, rows + EDGE_CASE_ROWS))
    )


def collect_predictions(spark, profiles, rows):
    predictions_df = identify_language(
        with_conflicting_columns(documents(spark, rows)), profiles
    )
    return predictions_df.select("doc_id", "lang_pred", "score").collect()


def reference_ngram_counts(text, longest, bits):
    letters = (
        char.lower()[0] if unicodedata.category(char)[0] in "LM" else " "
        for char in text or ""
    )
    code_points = np.array(
        [ord(char) for char in re.sub(" +", " ", f" {''.join(letters)} ")]
    )
    counts = np.zeros(1 << bits, np.int64)
    for size in range(1, min(longest, len(code_points)) + 1):
        hashes = reduce(
            mix, np.lib.stride_tricks.sliding_window_view(code_points, size).T, 0
        )
        np.add.at(counts, high_bits(hashes, bits), 1)
    return counts


def test_accuracy_on_held_out_documents(spark, sample_dir):
    lang_by_id = dict(
        read(spark, sample_dir, "documents").select("doc_id", "lang").collect()
    )
    held_out = predicted_languages(spark, sample_dir).where("held_out").collect()
    assert (
        sum(row.lang_pred == lang_by_id[row.doc_id] for row in held_out)
        >= 0.99 * len(held_out)
        > 0
    )


def test_prediction_uses_full_text_and_ignores_case_symbols_and_label(spark, profiles):
    rows = [
        make_doc(1, prose(50, 500, "en") + prose(51, 5000, "de"), "en"),
        make_doc(2, prose(52, 8, "ru").upper().replace(" ", "$$$ 123 "), "de"),
    ]
    assert_rows_equal(
        collect_predictions(spark, profiles, rows), [(1, "de", 1.0), (2, "ru", 1.0)]
    )


def test_returns_prediction_for_every_edge_case_row(spark, profiles):
    predictions = collect_predictions(spark, profiles, EDGE_CASE_ROWS)
    assert len(predictions) == len(EDGE_CASE_ROWS)
    undetermined_ids = {row.doc_id for row in predictions if row.lang_pred == "und"}
    assert undetermined_ids == {None, 900, 901, 902, 903, 909}
    assert all(
        (row.score == 0) == (row.lang_pred == "und") and row.score <= 1
        for row in predictions
    )


def test_breaks_ties_alphabetically(spark):
    tied_profiles = train_language_profiles(
        documents(spark, [make_doc(1, "abc", "zz"), make_doc(2, "abc", "aa")])
    )
    assert collect_predictions(spark, tied_profiles, [make_doc(3, "abc")]) == [
        (3, "aa", 0.5)
    ]


def test_handles_empty_training_set_or_input(spark, profiles):
    empty_profiles = train_language_profiles(documents(spark, []))
    assert collect_predictions(spark, empty_profiles, [make_doc(1, "text")]) == [
        (1, "und", 0.0)
    ]
    assert collect_predictions(spark, profiles, []) == []


def test_rejects_oversized_model(spark):
    with pytest.raises(ValueError, match="fewer bits"):
        train_language_profiles(
            documents(spark, [make_doc(n, "a", str(n)) for n in range(3)]), bits=24
        )


def test_ngrams_do_not_cross_text_boundaries():
    batch_ngrams = character_ngrams(
        pa.array(["ab, c", "", "Ab  C!"]), longest=2, bits=17
    )
    single_ngrams = character_ngrams(pa.array(["ab c"]), longest=2, bits=17)
    assert batch_ngrams.sizes().tolist() == [6 + 5, 1, 6 + 5]
    for text_idx in (0, 2):
        assert (
            batch_ngrams.bucket[batch_ngrams.text == text_idx].tolist()
            == single_ngrams.bucket.tolist()
        )


def test_grouped_ngrams_deduplicate_repeated_windows():
    small_batch, large_batch = (
        pa.array(["the thing " * repeats] * repeats) for repeats in (2, 50)
    )
    members = [
        character_ngrams(texts, 4, 17, grouped=True).members
        for texts in (small_batch, large_batch)
    ]
    assert members[0].bucket.tolist() == members[1].bucket.tolist()


@pytest.mark.parametrize("longest", [1, 4, 8])
def test_grouped_ngram_dot_product_matches_reference(longest):
    large_alphabet = "".join(map(chr, [*range(0x4E00, 0x5000), 0x1D41B]))
    texts = [*(row[1] or "" for row in EDGE_CASE_ROWS), large_alphabet, "a", " b "]
    weights = np.linspace(-30, -1, 1 << 12, dtype=np.float32)
    ngrams = character_ngrams(pa.array(texts), longest, 12, grouped=True)
    assert ngrams.dot(weights).tolist() == [
        reference_ngram_counts(text, longest, 12) @ weights for text in texts
    ]


def test_count_by_label_matches_reference_on_edge_cases(spark):
    featurize = partial(character_ngrams, longest=4, bits=12, grouped=True)
    label = col("lang").isNull().cast("int")
    counts = count_by_label(
        documents(spark, EDGE_CASE_ROWS), label, 3, featurize, 12, block_bytes=1000
    )
    expected = np.zeros_like(counts)
    for _, text, lang, _, _ in EDGE_CASE_ROWS:
        expected[int(lang is None)] += reference_ngram_counts(text, 4, 12)
    assert counts.tolist() == expected.tolist()


def test_ngram_counts_are_independent_of_chunk_size(monkeypatch):
    texts = pa.array([prose(1), "", prose(2)])
    weights = np.arange(1 << 17)
    unchunked = character_ngrams(texts, longest=4, bits=17)
    monkeypatch.setattr("orderflow.llm.language_id._PIECE", 7)
    chunked = character_ngrams(texts, longest=4, bits=17)
    assert chunked.dot(weights).tolist() == unchunked.dot(weights).tolist()
