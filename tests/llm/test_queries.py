"""Tests for the report queries against reference implementations on the sample data."""

from hashlib import sha256

import duckdb
import pytest

from orderflow.llm import queries, queries_sql
from tests.llm.test_repeats import reference_substring_dedup
from tests.llm.test_sanitising import REFERENCE_PATTERNS, reference_spans
from tests.llm.test_simhash import (
    groups,
    find_near_duplicate_pairs,
    reference_fingerprint,
)
from tests.support import assert_matches_sql, assert_rows_equal


@pytest.fixture(scope="module")
def texts(spark, sample_dir):
    return dict(
        queries.read(spark, sample_dir, "documents").select("doc_id", "text").collect()
    )


def test_benchmark_overlap_matches_reference_sql(spark, sample_dir):
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark"):
            connection.read_parquet(f"{sample_dir}/{table}.parquet").create_view(table)
        result = queries.benchmark_overlap(spark, sample_dir)
        assert_matches_sql(result, connection, queries_sql.BENCHMARK_OVERLAP)


def test_pii_counts_and_spans_match_reference(spark, sample_dir, texts):
    rows = queries.personal_data_spans(spark, sample_dir).collect()
    assert sorted(row.doc_id for row in rows) == sorted(texts)
    for row in rows:
        spans = reference_spans(texts[row.doc_id])
        serialized = ",".join(":".join(map(str, span)) for span in spans)
        assert list(row[1:5]) == [
            sum(span[0] == kind for span in spans) for kind in REFERENCE_PATTERNS
        ]
        assert row.base_sha256 == sha256(serialized.encode()).hexdigest()
        assert (
            ",".join(
                span for span in row.spans.split(",") if not span.startswith("term")
            )
            == serialized
        )
        assert bool(row.spans) == bool(spans)


def test_simhash_groups_match_all_pairs_comparison(spark, sample_dir, texts):
    fingerprints = {
        doc_id: reference_fingerprint(text) % (1 << 64)
        for doc_id, text in texts.items()
    }
    clusters = groups(find_near_duplicate_pairs(fingerprints.values(), 4))
    min_doc_ids = {
        simhash: doc_id
        for doc_id, simhash in sorted(fingerprints.items(), reverse=True)
    }
    expected = [
        (
            doc_id,
            f"{simhash:016x}",
            min(min_doc_ids[member] for member in clusters.get(simhash, [simhash])),
        )
        for doc_id, simhash in fingerprints.items()
    ]
    assert_rows_equal(queries.simhash_groups(spark, sample_dir), expected)


def test_repeated_passages_match_reference(spark, sample_dir, texts):
    expected = [
        (*counts, len(spans), sha256(kept_bytes).hexdigest())
        for *counts, spans, kept_bytes in reference_substring_dedup(texts.items(), 50)
    ]
    assert_rows_equal(queries.repeated_passages(spark, sample_dir), expected)


def test_page_main_texts_keep_title_and_paragraphs_and_drop_footer(spark, sample_dir):
    html_by_id = dict(
        queries.read(spark, sample_dir, "pages").select("page_id", "html").collect()
    )
    rows = queries.page_main_texts(spark, sample_dir).collect()
    assert len(rows) == len(html_by_id)
    for row in rows:
        assert row.n_chars == len(row.text) > 0 and "©" not in row.text
        assert row.text.count("\n\n") == html_by_id[row.page_id].count("<p>")
