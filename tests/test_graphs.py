"""Tests for graph algorithms on topologies that break naive implementations."""

import random

import numpy as np
import pytest

from orderflow.operators.graphs import (
    find_terminal_nodes,
    connected_components,
    page_rank,
)
from tests.support import assert_rows_equal, make_df


def test_find_terminal_nodes_resolves_long_chains_and_excludes_cycles(spark):
    chain = [(node, node + 1) for node in range(600)]
    cycle = [(1000 + node, 1000 + (node + 1) % 8) for node in range(8)]
    edges_df = make_df(
        spark,
        "node int, next int",
        [*chain, *cycle, (2000, 1000), (3000, 3000), (-1, 5)],
    )
    expected = [(node, 600, 600 - node) for node in range(600)]
    assert_rows_equal(find_terminal_nodes(edges_df), [*expected, (-1, 600, 596)])


def test_connected_components_of_path_star_and_cycle(spark):
    path = [(node, node + 1) for node in range(200)]
    star = [(1000, 1001 + leaf) for leaf in range(300)]
    cycle = [(2000, 2001), (2001, 2002), (2002, 2000), (2001, 2000)]
    edges_df = make_df(
        spark, "a bigint, b bigint", [*path, *star, *cycle, (3000, 3000)]
    )
    nodes_by_component = {}
    for node, component in connected_components(edges_df).collect():
        nodes_by_component.setdefault(component, []).append(node)
    expected = [range(201), range(1000, 1301), range(2000, 2003), [3000]]
    assert sorted(map(sorted, nodes_by_component.values())) == [
        list(nodes) for nodes in expected
    ]


@pytest.mark.parametrize("iterations", [1, 9])
def test_page_rank_matches_power_iteration(spark, iterations):
    rng, num_nodes = random.Random(4), 30
    weights = {
        (rng.randrange(20), rng.randrange(28)): rng.randint(1, 5) for _ in range(70)
    }
    matrix = np.zeros((num_nodes, num_nodes))
    for edge, weight in weights.items():
        matrix[edge] = weight
    matrix[matrix.sum(axis=1) == 0] = 1
    matrix /= matrix.sum(axis=1, keepdims=True)
    scores = np.full(num_nodes, 1 / num_nodes)
    for _ in range(iterations):
        scores = 0.15 / num_nodes + 0.85 * scores @ matrix

    nodes_df = make_df(spark, "node int", [(node,) for node in range(num_nodes)])
    rows = [(*edge, weight) for edge, weight in weights.items()]
    edges_df = make_df(spark, "source int, target int, weight int", rows)
    assert_rows_equal(
        page_rank(nodes_df, edges_df, iterations), list(enumerate(scores.tolist()))
    )
