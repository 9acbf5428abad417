"""Tests for line-level cleaning and document quality filtering."""

import random
import re
from collections import Counter

from orderflow.llm.line_rules import QualityRules, clean_lines
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_doc,
    documents,
    prose,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_rows_equal, get_executed_plan

METRIC_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def reference_metrics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall(r"[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 50 or 2 * len(repeated_positions) > len(words),
    )


def test_metrics_match_reference(spark):
    rng, fragments = random.Random(1), [
        "a",
        "b",
        "A",
        "#",
        "é<",
        " ",
        " ",
        "\n",
        "\n",
        "\t",
        "\r",
    ]
    rows = [
        make_doc(n, "".join(rng.choices(fragments, k=3 * n))) for n in range(120)
    ] + EDGE_CASE_ROWS
    result = clean_lines(with_conflicting_columns(documents(spark, rows))).select(
        "doc_id", *METRIC_COLUMNS
    )
    assert_rows_equal(result, [(row[0], *reference_metrics(row[1])) for row in rows])


def test_rules_remove_matching_lines_and_preserve_prose(spark):
    valid_lines = [prose(1, 100), "", "She asked: “Why?”", "Is 3 > 2? Call me at home"]
    navigation = [
        "Home | News | Sport | Contact.",
        "Shop > Lamps > Desk lamps",
        " Read more…",
    ]
    boilerplate = ["© 2026 Example. All Rights Reserved."]
    punctuation = [
        "a heading without an end",
        "BUY!! NOW!! OR!! NEVER!!",
        "win$$$ big*** today.",
    ]
    text = "\n".join(
        [*navigation, *valid_lines[:2], *punctuation, *valid_lines[2:], *boilerplate]
    )
    [row] = clean_lines(documents(spark, [make_doc(1, text)])).collect()
    assert row.clean_text == "\n".join(valid_lines)
    assert (
        row.n_navigation_lines,
        row.n_boilerplate_lines,
        row.n_punctuation_lines,
    ) == (3, 1, 3)
    assert row.kept


def test_thresholds_are_inclusive(spark):
    valid_text = prose(2, 50)
    repeated_text = prose(3, 20)
    expected_by_text = {
        valid_text: True,
        prose(2, 49): False,
        f"{valid_text}\n{'x' * len(valid_text)}": True,
        f"{valid_text}\n{'x' * (len(valid_text) + 1)}": False,
        f"{repeated_text} {prose(4, 40)} {repeated_text}": True,
        f"{repeated_text} {prose(4, 39)} {repeated_text}": False,
        None: False,
    }
    docs = documents(spark, [make_doc(1, text) for text in expected_by_text])
    result = clean_lines(docs, QualityRules(max_lost_share=0.5))
    assert dict(result.select("text", "kept").collect()) == expected_by_text


def test_filter_matches_quality_labels_without_shuffle_or_python_udfs(
    spark, sample_dir
):
    result = clean_lines(spark.read.parquet(f"{sample_dir}/documents.parquet"))
    result = result.select("doc_id", "n_words", "kept")
    assert not re.search("Exchange|Python|Arrow", get_executed_plan(result))
    labels = dict(
        row[:2] for row in spark.read.parquet(f"{sample_dir}/labels.parquet").collect()
    )
    eligible_rows = result.where("n_words >= 50").collect()
    label_matches = [
        kept == labels[doc_id] for doc_id, _, kept in eligible_rows if doc_id in labels
    ]
    assert sum(label_matches) >= 0.99 * len(label_matches) > 0


def test_empty_input_returns_no_rows(spark):
    assert clean_lines(documents(spark, [])).collect() == []
