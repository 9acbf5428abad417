"""Tests for importance resampling."""

import math
import os
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from orderflow.llm.queries import importance_sample, read
from orderflow.llm.resampling import learn_log_ratios, resample, word_ngrams
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_doc,
    documents,
    lower,
    prose,
    with_conflicting_columns,
    split_words,
)


def reference_features(text):
    words = split_words(lower(text))
    return [*words, *zip(words, words[1:])]


def test_log_weights_match_target_to_raw_log_likelihood_ratio(spark):
    rows = [make_doc(n, text) for n, text in enumerate(["a b A", "b c", "c c c", None])]
    target_counts = Counter(reference_features(rows[0][1]))
    raw_counts = Counter(
        feature for row in rows for feature in reference_features(row[1])
    )
    n_buckets, prior = 1 << 14, 1e-4

    def raw_prob(feature):
        return (raw_counts[feature] + 1) / (raw_counts.total() + n_buckets)

    def target_weight(feature):
        expected_count = raw_prob(feature) * target_counts.total()
        return (
            raw_prob(feature)
            * (target_counts[feature] + prior)
            / (expected_count + prior)
        )

    def log_ratio(feature):
        normalizer = sum(map(target_weight, raw_counts)) + (
            n_buckets - len(raw_counts)
        ) * target_weight("unseen")
        return math.log(target_weight(feature) / normalizer / raw_prob(feature))

    docs = documents(spark, rows)
    sample_df = resample(
        docs, learn_log_ratios(docs.where("doc_id = 0"), docs, prior=prior), 1
    )
    expected = {row[0]: sum(map(log_ratio, reference_features(row[1]))) for row in rows}
    assert dict(sample_df.select("doc_id", "log_weight").collect()) == pytest.approx(
        expected
    )


def test_word_missing_from_target_is_penalized_only_if_frequent(spark):
    docs = documents(
        spark,
        [
            make_doc(0, "fine " * 20_000),
            make_doc(1, "junk " * 20_000),
            make_doc(2, "rare"),
        ],
    )
    log_ratios = learn_log_ratios(docs.where("doc_id = 0"), docs)
    fine_score, junk_score, rare_score = word_ngrams(
        pa.array(["fine", "junk", "rare"]), 14
    ).dot(log_ratios)
    assert fine_score > 0.5 and junk_score < -5 and abs(rare_score) < 0.25


def test_selects_unseen_documents_similar_to_target(spark):
    target_df = documents(
        spark, [make_doc(n, prose(n, 400, "de")) for n in range(100, 140)]
    )
    raw_df = documents(
        spark, [make_doc(n, prose(n, 400, "de" if n < 10 else "en")) for n in range(60)]
    )
    sample_df = resample(raw_df, learn_log_ratios(target_df, raw_df, bits=12), 10)
    assert sorted(row.doc_id for row in sample_df.where("selected").collect()) == list(
        range(10)
    )


def test_selection_probability_is_proportional_to_weight(spark):
    log_ratios = np.zeros(1 << 10)
    log_ratios[word_ngrams(pa.array(["thrice"]), 10).bucket] = math.log(3)
    docs = documents(
        spark, [make_doc(n, "thrice" if n % 2 else "once") for n in range(40_000)]
    )
    selected_rows = resample(docs, log_ratios, 1000).where("selected").collect()
    assert len(selected_rows) == 1000
    assert sum(row.doc_id % 2 for row in selected_rows) == pytest.approx(750, abs=45)


def test_edge_case_ranking_is_independent_of_partitioning(spark):
    docs = with_conflicting_columns(documents(spark, EDGE_CASE_ROWS))
    log_ratios = learn_log_ratios(documents(spark, []), docs)
    assert np.abs(log_ratios).max() < 1e-9
    baseline, repartitioned = (
        resample(df, log_ratios.round(), 99).orderBy("rank_no").collect()
        for df in (docs, docs.repartition(5))
    )
    assert baseline == repartitioned
    assert [row.rank_no for row in baseline if row.selected] == list(
        range(1, len(EDGE_CASE_ROWS) + 1)
    )
    assert resample(documents(spark, []), log_ratios, 5).collect() == []


def test_rarely_selects_low_quality_documents(spark, sample_dir):
    labels = read(spark, sample_dir, "labels")
    sample_df = importance_sample(spark, sample_dir, share=0.75).join(labels, "doc_id")
    selection_df = sample_df.selectExpr("quality", "int(selected) AS n")
    selection_rates = dict(selection_df.groupBy("quality").avg("n").collect())
    assert selection_rates[1] > 0.9 and selection_rates[0] < 0.2


def test_selection_generalizes_to_held_out_quality_labels(spark, tmp_path):
    large_data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    labels = read(spark, large_data_dir, "labels")
    labels.where("doc_id % 5 > 0").write.parquet(f"{tmp_path}/labels.parquet")
    read(spark, large_data_dir, "documents").repartition(4).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    sample_df = importance_sample(spark, str(tmp_path)).join(
        labels.where("doc_id % 5 = 0"), "doc_id"
    )
    selection_df = sample_df.selectExpr("quality", "int(selected) AS n")
    selection_rates = dict(selection_df.groupBy("quality").avg("n").collect())
    assert selection_rates[1] > 0.97 and selection_rates[0] < 0.1
