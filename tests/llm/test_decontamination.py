"""Tests for the FM-index and benchmark decontamination against a brute-force window scan."""

import random
import re

import numpy as np
import pytest

from orderflow.llm.decontamination import find_contamination, remove_passages
from orderflow.llm.fm_index import ABSENT, PADDING, FMIndex
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_doc,
    documents,
    lower,
    prose,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, get_executed_plan, make_df

ITEM_SCHEMA = "item_id bigint, text string"
ITEMS = [
    *((n, prose(n, 25)) for n in (2, 9, 10)),
    (2, prose(2, 25)),
    (3, prose(9, 25)),
    (4, "Été 🌿"),
    (5, "one"),
    (6, "ha " * 12),
    (7, None),
    (8, "?!"),
    (None, "no id"),
]
ROWS = [
    *EDGE_CASE_ROWS,
    make_doc(
        1,
        f"Ünï {prose(50, 20)} {prose(2, 25).upper().replace(' ', ' -- ')} 🌿 {prose(10, 10)}",
    ),
    make_doc(2, prose(9, 9)),
    make_doc(3, " ".join(prose(9, 25).split()[9:])),
    make_doc(4, f"{prose(9, 25)}{prose(10, 25)} one, NO ID; someone"),
    make_doc(5, "ha " * 5000),
]


def reference_contamination_scan(text):
    def tokenize(text):
        return list(re.finditer(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text)))

    matches = tokenize(text)
    doc_tokens = [match[0] for match in matches]
    hits = set()
    item_ids = set()
    for item_id, item_text in ITEMS:
        item_tokens = [match[0] for match in tokenize(item_text)]
        width = min(10, len(item_tokens))
        windows = {
            tuple(item_tokens[i : i + width])
            for i in range(len(item_tokens) - width + 1)
            if width
        }
        for i in range(len(doc_tokens)):
            if tuple(doc_tokens[i : i + width]) in windows:
                hits.update(range(i, i + width))
                item_ids.add(item_id)
    run_starts, run_ends = (
        sorted(i for i in hits if i + step not in hits) for step in (-1, 1)
    )
    spans = [
        (matches[a].start(), matches[b].end(), a, b + 1)
        for a, b in zip(run_starts, run_ends)
    ]
    return len(doc_tokens), len(hits), sorted(map(str, item_ids - {None})), spans


@pytest.mark.parametrize("seed", range(30))
def test_fm_index_finds_all_occurrences(seed):
    rng = random.Random(seed)
    text = rng.choices(range(1, rng.randint(2, 9)), k=rng.randint(1, 70)) * rng.randint(
        1, 4
    )
    patterns = [rng.choices([*text, ABSENT], k=rng.randint(1, 4)) for _ in range(40)]
    padded = np.array(
        [[PADDING] * (4 - len(pattern)) + pattern for pattern in patterns]
    )
    matches = FMIndex(np.array(text), sample_every=rng.choice([1, 5, 500])).find(padded)
    assert sorted(zip(*matches)) == [
        (pattern_idx, offset)
        for pattern_idx, pattern in enumerate(patterns)
        for offset in range(len(text))
        if text[offset : offset + len(pattern)] == pattern
    ]


@pytest.mark.parametrize("sizes", [{}, {"shard_bytes": 300, "benchmark_bytes": 400}])
def test_hits_match_reference_across_shard_and_benchmark_block_sizes(spark, sizes):
    docs = with_conflicting_columns(documents(spark, ROWS, partitions=1))
    result = find_contamination(docs, make_df(spark, ITEM_SCHEMA, ITEMS), **sizes)
    expected = [(row[0], *reference_contamination_scan(row[1])) for row in ROWS]
    assert_rows_equal(
        result.select("doc_id", "n_words", "n_hit", "item_ids", "spans"), expected
    )


def test_removes_only_contaminated_passages(spark):
    expected_by_text = {
        "🌿 Say: one, no id! Or none? One": "🌿 Say: ! Or none? ",
        "clean": "clean",
        None: None,
    }
    docs = documents(
        spark, [make_doc(n, text) for n, text in enumerate(expected_by_text)]
    )
    cleaned_df = remove_passages(
        find_contamination(docs, make_df(spark, ITEM_SCHEMA, ITEMS))
    )
    assert_rows_equal(
        cleaned_df.select("doc_id", "text"), list(enumerate(expected_by_text.values()))
    )


def test_indexes_corpus_once_without_shuffle(spark, sample_dir):
    docs = spark.read.parquet(f"{sample_dir}/documents.parquet")
    result = find_contamination(
        docs, spark.read.parquet(f"{sample_dir}/benchmark.parquet")
    )
    plan = get_executed_plan(result.where("n_hit > 0").select("doc_id", "spans"))
    assert "Exchange" not in plan and plan.count("ArrowEvalPython") == 1


def test_handles_empty_corpus_or_benchmark(spark):
    assert (
        find_contamination(
            documents(spark, []), make_df(spark, ITEM_SCHEMA, ITEMS)
        ).collect()
        == []
    )
    docs = documents(spark, [make_doc(1, "a b"), make_doc(2, "")])
    result = find_contamination(docs, make_df(spark, ITEM_SCHEMA, []))
    assert_rows_equal(
        result.select("n_words", "n_hit", "item_ids"), [(2, 0, []), (0, 0, [])]
    )
