"""Iterative join-based graph algorithms, materialized to limit recomputation on executor loss."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
    zeroifnull,
)

from orderflow.operators.joins import lookup_join, with_surrogate_ids
from orderflow.sources.scratch import materialize

# Number of joins to chain before materializing the result.
_JOINS_PER_PASS = 7

# Sentinel id that cannot collide with a real node.
_HUB_NODE_ID = -1


def find_terminal_nodes(edges: DataFrame) -> DataFrame:
    """Follow edges from `node` to `next`; return each node's terminal `end` and hop count `steps`.

    Each node may have at most one outgoing edge. Nodes that lead into a cycle are excluded. Uses
    pointer jumping: each pass follows the previous pass's paths, multiplying the distance covered.
    If a pass resolves no new paths, all remaining ones lead into cycles.
    """
    initial_paths = edges.select("node", "next", lit(1).cast("bigint"), lit(False))
    paths = initial_paths.toDF("node", "end", "steps", "ended")
    unresolved_count = None
    while True:
        jumps = paths.select("node", "end", "steps").toDF(
            "end", "further_end", "further_steps"
        )
        extended_path_cols = [
            coalesce("further_end", "end").alias("end"),
            (col("steps") + zeroifnull("further_steps")).alias("steps"),
            col("further_end").isNull().alias("ended"),
        ]
        for _ in range(_JOINS_PER_PASS):
            paths = paths.join(jumps, "end", "left").select("node", *extended_path_cols)
        paths = materialize(paths, "chains")
        previous_count = unresolved_count
        unresolved_count = paths.where(~col("ended")).count()
        if unresolved_count in (0, previous_count):
            return paths.where("ended").drop("ended")


def connected_components(edges: DataFrame) -> DataFrame:
    """Return a `component` label for each `node` of the undirected edges between `a` and `b`.

    Uses randomized contraction: each node maps to the node with the smallest hash among itself and
    its neighbours. On average this shrinks any graph by a constant factor, including long paths.
    """
    mappings: list[DataFrame] = []
    edges = materialize(edges, "edges")
    while not mappings or not edges.isEmpty():
        mapping = materialize(
            _build_contraction_mapping(edges, seed=len(mappings)), "moves"
        )
        mappings.append(mapping)
        contracted = (
            edges.join(mapping.toDF("a", "new_a"), "a")
            .join(mapping.toDF("b", "new_b"), "b")
            .where(col("new_a") != col("new_b"))
            .select(
                least("new_a", "new_b").alias("a"),
                greatest("new_a", "new_b").alias("b"),
            )
        )
        edges = materialize(contracted.distinct(), "edges")
    labels = mappings.pop()
    for mapping in reversed(mappings):
        labels = mapping.join(
            labels.toDF("component", "final"), "component", "left"
        ).select("node", coalesce("final", "component").alias("component"))
    return labels


def _build_contraction_mapping(edges: DataFrame, seed: int) -> DataFrame:
    endpoints = array("a", "b")
    candidates = edges.select(explode(endpoints).alias("node"), "a", "b").select(
        "node", explode(endpoints).alias("choice")
    )
    representative = min_by("choice", xxhash64(lit(seed), "choice"))
    return candidates.groupBy("node").agg(representative.alias("component"))


def page_rank(
    nodes: DataFrame, edges: DataFrame, iterations: int, damping: float = 0.85
) -> DataFrame:
    """Compute a weighted PageRank `score` per `node` from (`source`, `target`, `weight`) edges.

    Rank lost to damping or dangling nodes is redistributed uniformly across all nodes
    (teleportation). Each iteration takes one join and one aggregation.
    """
    weights = nodes.select("node", lit(0).alias("weight")).union(
        edges.select("source", "weight")
    )
    out_weights = weights.groupBy("node").agg(F.sum("weight").alias("outgoing"))
    indexed_nodes = materialize(with_surrogate_ids(out_weights, "node", "id"), "nodes")
    teleport_prob = when(col("outgoing") > 0, 1 - damping).otherwise(1.0)
    indexed_nodes = indexed_nodes.withColumn("leak", teleport_prob)
    node_count, mean_teleport_prob = indexed_nodes.agg(count("*"), avg("leak")).first()
    if node_count == 0:
        return indexed_nodes.select("node", lit(0.0).alias("score"))

    transitions = materialize(
        _build_transition_weights(indexed_nodes, edges, damping, node_count), "shares"
    )
    hub = nodes.sparkSession.range(
        _HUB_NODE_ID, _HUB_NODE_ID + 1, numPartitions=1
    ).select("id", lit(mean_teleport_prob))
    scores = indexed_nodes.select("id", lit(1 / node_count).alias("score")).union(hub)
    target = col("target").alias("id")
    new_score = F.sum(col("share") * col("score"))
    for iteration in range(1, iterations + 1):
        scores = (
            lookup_join(transitions, scores, ["id"])
            .groupBy(target)
            .agg(new_score.alias("score"))
        )
        if iteration % _JOINS_PER_PASS == 0 or iteration == iterations:
            scores = materialize(scores, "scores")
    return indexed_nodes.join(scores, "id").select("node", "score")


def _build_transition_weights(
    nodes: DataFrame, edges: DataFrame, damping: float, node_count: int
) -> DataFrame:
    """Return the `share` of its score that each `id` contributes to each `target` per iteration.

    Teleportation is routed through a virtual hub node to avoid a global sum in every iteration.
    To keep the hub from lagging by one iteration, its score is computed in advance: each
    contribution to a node is also sent to the hub, scaled by that node's teleport probability
    (`leak`).
    """
    sources = nodes.select(col("node").alias("source"), "id", "outgoing")
    targets = nodes.select(
        col("node").alias("target"), col("id").alias("target_id"), "leak"
    )
    edge_transitions = (
        edges.join(sources, "source")
        .join(targets, "target")
        .select("id", "target_id", damping * col("weight") / col("outgoing"), "leak")
    )
    from_hub = targets.select(
        lit(_HUB_NODE_ID), "target_id", lit(1 / node_count), "leak"
    )
    transitions = edge_transitions.union(from_hub).toDF("id", "target", "share", "leak")
    to_hub = transitions.groupBy("id").agg(
        lit(_HUB_NODE_ID), F.sum(col("share") * col("leak"))
    )
    return transitions.drop("leak").union(to_hub)
