"""Tests for mixing sources with weighted fair queueing."""

import re
from collections import Counter
from itertools import accumulate, cycle

import pytest

from orderflow.llm.mixing import plan_mix
from orderflow.settings import overridden
from orderflow.sources.scratch import materialize
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_doc,
    documents,
    count_shuffles_with_column,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_rows_equal, get_executed_plan

SOURCE_DOC_COUNTS = {
    "B": 40,
    "a": 900,
    "b": 300,
    "～": 250,
    "\U0001f33f": 200,
    None: 110,
}
MAX_DOC_WORDS = 9
ROWS = [
    make_doc(1000 * source_idx + n, "word " * (n % (MAX_DOC_WORDS + 1)), source=source)
    for source_idx, (source, count) in enumerate(SOURCE_DOC_COUNTS.items())
    for n in range(count)
]


def reference_budget_allocation(sizes, weights, budget):
    targets = {}
    while remaining := [source for source in sizes if source not in targets]:
        unit_budget = (budget - sum(targets.values())) / sum(
            weights[source] for source in remaining
        )
        capped = {
            src: 2 * sizes[src]
            for src in remaining
            if unit_budget * weights[src] > 2 * sizes[src]
        }
        targets |= capped or {
            source: unit_budget * weights[source] for source in remaining
        }
    return targets


@pytest.fixture(scope="module")
def mix(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "4")
    return plan_mix(documents(session, ROWS), (3, 1, 2), budget_share=1.5, max_epochs=2)


def test_sources_meet_reallocated_targets_without_python_udfs(mix):
    assert not re.search("Python|Arrow", get_executed_plan(mix.by_document()))
    rows = mix.by_document().collect()
    sizes = Counter()
    sampled_words = Counter()
    for _, text, _, source, _ in ROWS:
        sizes[source] += len(split_words(text))
    targets = reference_budget_allocation(
        sizes, dict(zip(SOURCE_DOC_COUNTS, cycle([3, 1, 2]))), 1.5 * sizes.total()
    )
    assert len(rows) == len(ROWS)
    for row in rows:
        sampled_words[row.source] += row.taken
        assert row.taken in (0, row.size, 2 * row.size)
        assert row.source_size == sizes[row.source]
        assert row.target == pytest.approx(targets[row.source])
    assert sampled_words == pytest.approx(targets, abs=2 * MAX_DOC_WORDS)
    assert sampled_words.total() == pytest.approx(
        1.5 * sizes.total(), abs=MAX_DOC_WORDS / 2
    )


def test_schedule_is_contiguous_and_prefix_follows_weights(mix):
    entries = mix.schedule.orderBy("position").collect()
    assert [entry.position for entry in entries] == [
        0,
        *accumulate(entry.size for entry in entries[:-1]),
    ]
    prefix_words = Counter()
    for entry in entries:
        prefix_words[entry.key.source] += entry.size * (entry.position < 1200)
    assert prefix_words == pytest.approx(
        dict(zip(SOURCE_DOC_COUNTS, cycle([300, 100, 200]))), abs=2 * MAX_DOC_WORDS
    )
    for source in SOURCE_DOC_COUNTS:
        epochs = [entry.epoch for entry in entries if entry.key.source == source]
        assert epochs == sorted(epochs)


def test_mix_is_independent_of_row_order_and_partitioning(spark, mix):
    repartitioned_mix = plan_mix(
        documents(spark, ROWS[::-1], 5), (3, 1, 2), budget_share=1.5, max_epochs=2
    )
    assert_rows_equal(repartitioned_mix.by_document(), mix.by_document())


def test_handles_edge_cases_with_named_weights_and_oversized_budget(spark):
    docs = with_conflicting_columns(
        documents(spark, [*EDGE_CASE_ROWS, make_doc(1, "left out", source="other")])
    )
    mixed_df = plan_mix(
        docs, {"web": 1, None: 2}, budget_share=9, max_epochs=2
    ).documents(docs)
    expected = [
        (*row[:2], epoch)
        for row in EDGE_CASE_ROWS
        if split_words(row[1])
        for epoch in (1, 2)
    ]
    assert_rows_equal(mixed_df.select("doc_id", "text", "epoch"), expected)


def test_shuffles_text_once_when_broadcast_is_disabled(mix):
    spark = mix.sizes.sparkSession
    with overridden(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert (
            count_shuffles_with_column(
                "text", mix.documents(materialize(documents(spark, ROWS)))
            )
            == 1
        )


@pytest.mark.parametrize("rows", [[], [make_doc(1, None)]])
def test_samples_nothing_from_corpus_without_words(spark, rows):
    mix_plan = plan_mix(documents(spark, rows), (1,), budget_share=1.5, max_epochs=2)
    assert mix_plan.by_document().collect() == [(1, 0, 0, 0.0, 0, "web")] * len(rows)
