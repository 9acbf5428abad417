"""Connected components over 64-bit node IDs, computed by iterative graph contraction."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    struct,
    xxhash64,
)

from orderflow.sources.scratch import materialize


def label_components(edges: DataFrame, last_links: int = 1 << 16) -> DataFrame:
    """Label each `node` in the edge list (`a`, `b`) with a `component`, the ID of one member node.

    Each iteration maps every node to its minimum neighbour and drops edges within a group. The
    first iteration orders nodes by ID, which collapses the star graphs from `spanning_forest` in
    one step. Later iterations use a random order, which shrinks any graph by a constant factor.
    Once at most `last_links` edges remain between groups, a single task finishes the labelling.
    """
    mappings: list[DataFrame] = []
    edges = materialize(edges, "links")
    while not mappings or edges.count() > last_links:
        mapping = materialize(
            _pick_first_neighbours(edges, seed=len(mappings)), "moves"
        )
        mappings.append(mapping)
        contracted_edges = (
            edges.join(mapping.toDF("a", "new_a"), "a")
            .join(mapping.toDF("b", "new_b"), "b")
            .where(col("new_a") != col("new_b"))
            .select(
                least("new_a", "new_b").alias("a"),
                greatest("new_a", "new_b").alias("b"),
            )
        )
        edges = materialize(contracted_edges.distinct(), "links")
    labels = materialize(
        edges.coalesce(1).mapInArrow(
            _label_components_locally, "node bigint, component bigint"
        )
    )
    for mapping in reversed(mappings):
        labels = mapping.join(
            labels.toDF("component", "final"), "component", "left"
        ).select("node", coalesce("final", "component").alias("component"))
    return labels


def spanning_forest(edges: np.ndarray) -> np.ndarray:
    """Reduce a (2, n) edge array to edges from each non-root node to its component's minimum."""
    nodes, endpoints = np.unique(edges, return_inverse=True)
    root = np.arange(len(nodes))
    while (root[endpoints[0]] != root[endpoints[1]]).any():
        np.minimum.at(root, root[endpoints].max(axis=0), root[endpoints].min(axis=0))
        while (root != root[root]).any():
            root = root[root]
    return np.array([nodes, nodes[root]])[:, nodes != nodes[root]]


def _pick_first_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    def with_sort_key(col_name: str) -> Column:
        sort_key = xxhash64(lit(seed), col_name) if seed else col(col_name)
        return struct(sort_key.alias("place"), col(col_name).alias("node"))

    min_endpoint = least(with_sort_key("a"), with_sort_key("b")).alias("first")
    endpoints = edges.select(explode(array("a", "b")).alias("node"), min_endpoint)
    return endpoints.groupBy("node").agg(
        min_by("first.node", "first.place").alias("component")
    )


def _label_components_locally(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    edges = [[batch["a"].to_numpy(), batch["b"].to_numpy()] for batch in batches]
    if edges:
        yield pa.record_batch(
            list(spanning_forest(np.hstack(edges))), ["node", "component"]
        )
