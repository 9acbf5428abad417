"""Tests for suffix arrays and substring deduplication against brute-force references."""

import random
from itertools import groupby

import numpy as np
import pyarrow as pa
import pytest

from orderflow.llm import segments
from orderflow.llm.minimizers import minimizer_runs
from orderflow.llm.repeats import remove_duplicate_substrings
from orderflow.llm.suffix_array import build_suffix_array
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_doc,
    documents,
    prose,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal


def reference_substring_dedup(rows, length):
    encoded_docs = [(row[0], (row[1] or "").encode()) for row in rows]
    min_id_by_window = {}
    for doc_id, data in sorted(doc for doc in encoded_docs if doc[0] is not None):
        for offset in range(len(data) - length + 1):
            min_id_by_window.setdefault(data[offset : offset + length], doc_id)
    for doc_id, data in encoded_docs:
        duplicate_mask = np.zeros(len(data), bool)
        for offset in range(len(data) - length + 1):
            if (
                doc_id is not None
                and min_id_by_window[data[offset : offset + length]] < doc_id
            ):
                duplicate_mask[offset : offset + length] = True
        runs = [
            list(run)
            for is_duplicate, run in groupby(range(len(data)), duplicate_mask.item)
            if is_duplicate
        ]
        kept_bytes = np.frombuffer(data, np.uint8)[~duplicate_mask].tobytes()
        yield doc_id, len(data), int(duplicate_mask.sum()), [
            (run[0], run[-1] + 1) for run in runs
        ], kept_bytes


@pytest.mark.parametrize("alphabet", [b"a", b"ab", b"abc", bytes(range(1, 256))])
def test_suffix_array_matches_naive_sort(alphabet):
    rng = random.Random(alphabet)
    for _ in range(150):
        sizes = rng.choices(range(12), k=rng.randrange(7))
        patterns = (bytes(rng.choices(alphabet, k=size)) for size in sizes)
        text = b"".join(pattern * rng.randint(1, 5) + b"\0" for pattern in patterns)
        expected = sorted(range(len(text)), key=lambda i: text[i : text.index(0, i)])
        assert build_suffix_array(np.frombuffer(text, np.uint8)).tolist() == expected


PASSAGE = prose("shared", 30, "ru")
ROWS = [
    *EDGE_CASE_ROWS,
    *(
        make_doc(n, f"{prose(n, n % 7)}{PASSAGE}{prose(-n, n % 5)}")
        for n in range(10, 70)
    ),
    *(
        make_doc(70 + size, "<" + prose("long", 30)[:size] + ">")
        for size in (49, 50, 51)
    ),
    make_doc(None, PASSAGE),
    make_doc(1000, "x" * 120 + "-" + "x" * 49 + "-" + "x" * 50 + "7" * 50),
    make_doc(1001, prose("one id") + prose("self") * 2),
    make_doc(1001, prose("self") + prose("no id")),
]


@pytest.mark.parametrize("settings", [{}, {"hot_documents": 3, "bucket_bytes": 50_000}])
def test_substring_dedup_matches_reference(spark, settings):
    result = remove_duplicate_substrings(
        with_conflicting_columns(documents(spark, ROWS)), **settings
    )
    assert_rows_equal(result, list(reference_substring_dedup(ROWS, 50)))


@pytest.mark.parametrize("length", [1, 12])
def test_short_window_lengths_match_reference_on_random_text(spark, length):
    rng = random.Random(length)
    rows = [
        make_doc(n // 2, "".join(rng.choices("abé", k=rng.randrange(150))))
        for n in range(200)
    ]
    result = remove_duplicate_substrings(
        documents(spark, rows), length, hot_documents=100
    )
    assert_rows_equal(result, list(reference_substring_dedup(rows, length)))


def test_split_hot_keys_emits_each_window_once_per_task_with_distinct_key():
    keys = minimizer_runs(pa.array([PASSAGE]), 50).key.astype(np.int32)
    columns = {
        "doc_id": range(500),
        "digest": np.zeros(500, np.int32),
        "keys": [keys] * 500,
    }
    docs = pa.record_batch({**columns, "text": [PASSAGE] * 500})
    blocks = (
        segments.extract_shared_key_segments(docs.slice(offset, 100), 50)
        for offset in range(0, 500, 100)
    )
    emitted = pa.Table.from_batches(
        segments.split_hot_keys(blocks, np.sort(keys), 50)
    ).to_pylist()
    payload_keys = [record["key"] for record in emitted if record["bytes"]]
    assert len(payload_keys) == len(set(payload_keys)) == len(PASSAGE.encode()) - 49


def test_empty_input_returns_no_rows(spark):
    assert remove_duplicate_substrings(documents(spark, [])).collect() == []
