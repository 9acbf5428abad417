"""Tests for the pipeline from raw documents to data mix. The name and addresses are synthetic."""

import re

import pytest

import corpus_pipeline
from orderflow.sources.scratch import materialize
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_doc,
    documents,
    prose,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_rows_equal, make_df, run_cases_concurrently

STAGES = dict(corpus_pipeline.STAGES)
QUESTION = prose("question", 20)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("corpus")
    benchmark = make_df(spark, "item_id bigint, text string", [(1, QUESTION)])
    benchmark.write.parquet(f"{path}/benchmark.parquet")
    return str(path)


def test_applies_every_stage_and_preserves_clean_documents(spark, folder):
    clean_rows = [
        make_doc(n, prose(n, 900, lang), lang)
        for n, lang in enumerate(["en", "de"] * 5)
    ]
    dirty_rows = [
        make_doc(20, "12 34 56"),
        make_doc(21, clean_rows[0][1]),
        make_doc(22, clean_rows[1][1] + " Ende.", "de"),
        make_doc(23, f"{prose(23)} {QUESTION} {prose(24)}"),
        make_doc(24, f"{prose(25)} me@example.org"),
    ]
    documents(spark, clean_rows + dirty_rows).write.parquet(
        f"{folder}/documents.parquet"
    )
    mixed_df = corpus_pipeline.run(spark, folder)
    clean_vocab = {
        term for row in clean_rows for term in re.findall(r"\w+", row[1].lower())
    }

    def redact_if_unique(match):
        placeholder = "[name]" if match[0].istitle() else "[word]"
        return match[0] if match[0].lower() in clean_vocab else placeholder

    expected = [
        *clean_rows,
        make_doc(24, re.sub(r"\w+", redact_if_unique, prose(25)) + " [email]"),
    ]
    assert_rows_equal(
        mixed_df.where("epoch = 1").select(corpus_pipeline.DOCUMENT_COLUMNS), expected
    )
    total_words = sum(len(split_words(row[1])) for row in expected)
    sampled_words = sum(len(split_words(row.text)) for row in mixed_df.collect())
    assert sampled_words == pytest.approx(1.5 * total_words, abs=450)


def test_redacts_unique_name_next_to_email_after_deduplication(spark, folder):
    clean_rows = [
        make_doc(n, prose(n, 900, lang), lang)
        for n, lang in enumerate(["en", "de"] * 2)
    ]
    duplicate_rows = [
        make_doc(n, f"{prose(0)} Quillon: qa@example.org") for n in (10, 11)
    ]
    docs = documents(spark, clean_rows + duplicate_rows)
    for stage in STAGES.values():
        docs = materialize(stage(spark, docs, folder))
    result = docs.where("epoch = 1 AND doc_id >= 10").select("doc_id", "text")
    assert_rows_equal(result, [(10, f"{prose(0)} [name]: [email]")])


@pytest.fixture(scope="module")
def after(request, spark, folder):
    def run_stage(stage, rows):
        docs = with_conflicting_columns(
            documents(spark, EDGE_CASE_ROWS if rows == "odd" else [])
        )
        result = materialize(STAGES[stage](spark, materialize(docs), folder))
        return result.columns, result.collect()

    return run_cases_concurrently(request, run_stage)


EXPECTED_EDGE_CASE_IDS = {
    "language_id": [904, 905, 906, 906, 907, 907, None, -5, 908],
    "simhash_near_dedup": [900, 903, 904, 905, 906, 907, 907, None, -5, 908, 909],
    "benchmark_decontamination": [row[0] for row in EDGE_CASE_ROWS],
    "pii": [row[0] for row in EDGE_CASE_ROWS],
    "mixing": [row[0] for row in EDGE_CASE_ROWS if split_words(row[1])],
}


@pytest.mark.parametrize("rows", ["odd", "none"])
@pytest.mark.parametrize("stage", STAGES)
def test_stage_handles_edge_cases_conflicting_columns_and_empty_input(
    after, stage, rows
):
    columns, output_rows = after(stage=stage, rows=rows)
    added_columns = ["epoch", "position"] if stage == "mixing" else []
    assert columns == [*corpus_pipeline.DOCUMENT_COLUMNS, *added_columns]
    assert all(row[:5] in EDGE_CASE_ROWS for row in output_rows)
    first_epoch_ids = [
        row[:1] for row in output_rows if not added_columns or row.epoch == 1
    ]
    assert_rows_equal(
        first_epoch_ids,
        [(doc_id,) for doc_id in EXPECTED_EDGE_CASE_IDS[stage] if rows == "odd"],
    )
