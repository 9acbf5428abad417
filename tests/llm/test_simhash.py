"""Tests for SimHash fingerprints, anchor search and grouping against a brute-force reference."""

import random
from itertools import combinations

import pytest
import xxhash

from orderflow.llm.anchors import find_near_duplicate_edges
from orderflow.llm.components import label_components
from orderflow.llm.simhash import drop_near_duplicates, near_duplicate_groups
from orderflow.operators.joins import spread
from orderflow.sources.scratch import materialize
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_doc,
    documents,
    lower,
    prose,
    count_shuffles_with_column,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_rows_equal, make_df


def to_signed_int64(bits):
    return (bits + (1 << 63)) % (1 << 64) - (1 << 63)


def reference_fingerprint(text):
    words = split_words(lower(text))
    shingles = [
        " ".join(words[i : i + 4]) for i in range(max(len(words) - 3, 1)) if words
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    bit_counts = [sum(value >> bit & 1 for value in hashes) for bit in range(64)]
    return to_signed_int64(
        sum(1 << bit for bit in range(64) if 2 * bit_counts[bit] > len(hashes))
    )


def groups(edges):
    group_by_node = {}
    for a, b in edges:
        if b not in group_by_node.get(a, ()):
            merged = group_by_node.get(a, frozenset([a])) | group_by_node.get(b, {b})
            group_by_node |= dict.fromkeys(merged, merged)
    return group_by_node


def find_near_duplicate_pairs(fingerprints, distance):
    pairs = combinations(set(fingerprints), 2)
    return [(a, b) for a, b in pairs if ((a ^ b) % (1 << 64)).bit_count() <= distance]


@pytest.mark.parametrize("distance", [0, 3, 4])
def test_anchor_search_matches_brute_force_within_hamming_distance(spark, distance):
    rng, fingerprints = random.Random(distance), [0, -1, 1 << 31, -(1 << 63)]
    for _ in range(500):
        base = rng.getrandbits(64)
        flipped_bits = rng.sample(
            range(64), rng.choice([1, distance, distance, distance + 1])
        )
        fingerprints += [
            to_signed_int64(base),
            to_signed_int64(base ^ sum(1 << bit for bit in flipped_bits)),
        ]
    edges = find_near_duplicate_edges(
        make_df(spark, "fingerprint bigint", [(fp,) for fp in fingerprints]), distance
    )
    assert groups(edges.collect()) == groups(
        find_near_duplicate_pairs(fingerprints, distance)
    )


@pytest.mark.parametrize("distance", [1, 2, 4, 5, 6, 7])
def test_splitting_every_anchor_into_cells_preserves_groups(spark, configure, distance):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "101"})
    rng, fingerprints = random.Random(distance), []
    for _ in range(400):
        base, flipped_bits = rng.getrandbits(64), rng.sample(range(64), distance)
        fingerprints += [
            to_signed_int64(base),
            to_signed_int64(base ^ sum(1 << bit for bit in flipped_bits)),
        ]
    df = make_df(
        spark,
        "fingerprint bigint",
        [(fp,) for fp in [*fingerprints, *fingerprints[:9]]],
    )
    edges = find_near_duplicate_edges(df, distance, cell_residents=1)
    assert groups(edges.collect()) == groups(
        find_near_duplicate_pairs(fingerprints, distance)
    )


def test_average_fan_out_is_below_thirty_anchors_per_fingerprint(spark, monkeypatch):
    shuffle_row_counts = []

    def spy_spread(df, *keys):
        shuffle_row_counts.append(df.count())
        return spread(df, *keys)

    monkeypatch.setattr("orderflow.llm.anchors.spread", spy_spread)
    find_near_duplicate_edges(
        spark.range(1000).selectExpr("xxhash64(id) AS fingerprint"), 4
    )
    assert 1000 < max(shuffle_row_counts) < 30 * 1000


def test_splitting_dense_cluster_into_cells_preserves_groups(spark, configure):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "997"})
    rng = random.Random(9)
    fingerprints = [rng.getrandbits(25) << 32 | rng.getrandbits(2) for _ in range(600)]
    df = make_df(spark, "fingerprint bigint", [(fp,) for fp in fingerprints])
    edges = find_near_duplicate_edges(df, 4, cell_residents=16)
    assert groups(edges.collect()) == groups(find_near_duplicate_pairs(fingerprints, 4))


def test_long_paths_and_large_stars_are_contracted_over_several_passes(spark):
    edges = (
        [(n, n + 1) for n in range(150)]
        + [(9999, n) for n in range(1000, 1100)]
        + [(-1, -2)]
    )
    labels = label_components(
        make_df(spark, "a bigint, b bigint", edges), last_links=60
    ).collect()
    assert groups(labels) == groups(edges)
    assert len({component for _, component in labels}) == 3


ROWS = [
    *EDGE_CASE_ROWS,
    *(make_doc(n, prose(n, 2000)) for n in range(4)),
    *(make_doc(10 + n, f"{prose(n % 2, 2000)} edit {n}") for n in range(6)),
    *(make_doc(100 + n, prose(2, 2000).upper().replace(" ", "\n ")) for n in range(10)),
    make_doc(None, prose(3, 2000)),
]


@pytest.fixture(scope="module")
def expected():
    fingerprints = [reference_fingerprint(row[1]) for row in ROWS]
    group_by_node = groups(find_near_duplicate_pairs(fingerprints, 4))

    def get_group_id(fp):
        ids = (
            row[0]
            for row, other_fp in zip(ROWS, fingerprints)
            if other_fp in group_by_node.get(fp, {fp})
        )
        return min((doc_id for doc_id in ids if doc_id is not None), default=None)

    return [(row[0], fp, get_group_id(fp)) for row, fp in zip(ROWS, fingerprints)]


def test_near_duplicate_groups_match_brute_force(spark, expected):
    assert {
        group_id for doc_id, _, group_id in expected if doc_id in range(10, 110)
    } == {0, 1, 2}
    assert_rows_equal(
        near_duplicate_groups(with_conflicting_columns(documents(spark, ROWS))),
        expected,
    )


def test_deduplication_keeps_one_row_per_group(spark, expected):
    docs = with_conflicting_columns(documents(spark, ROWS))
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    # Two different texts share doc_id 907, so they form two groups with the same group ID.
    assert_rows_equal(
        deduplicated.select("doc_id"),
        [*{(group_id,) for _, _, group_id in expected}, (907,)],
    )


def test_text_is_shuffled_once_when_broadcast_is_disabled(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    unique_docs = [
        make_doc(0, "a text with very many copies"),
        make_doc(None, prose(1)),
        make_doc(-1, prose(2)),
    ]
    duplicates = [make_doc(n, unique_docs[0][1]) for n in range(5000)]
    deduplicated = drop_near_duplicates(
        materialize(documents(spark, [*unique_docs, unique_docs[1], *duplicates * 2]))
    )
    assert count_shuffles_with_column("text", deduplicated) == 1
    assert_rows_equal(deduplicated, unique_docs)


def test_empty_input_returns_no_rows(spark):
    assert near_duplicate_groups(documents(spark, [])).collect() == []
