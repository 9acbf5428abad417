"""Hamming-distance similarity join on 64-bit fingerprints, using anchor-point covering.

Based on Afrati et al., "Anchor-Points Algorithms for Hamming and Edit Distances Using MapReduce"
(2014). The anchors form a covering code: every bit string has an anchor within the covering radius.
If each point is replicated to all anchors within that radius plus half the threshold, any two
neighbours share the anchor of a midpoint between them, so comparing per anchor finds every pair.

A code for all 64 bits would need thousands of replicas per fingerprint, or have so few anchors that
each received a fixed fraction of the corpus. Fingerprints are therefore split into parts of 33 and
31 bits that are covered separately, 31 bits of each by the perfect Hamming code of radius 1. Two
fingerprints within distance 4 are within 2 in the first part or 1 in the second, which gives a
replication factor of about 26.
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import combinations
from math import comb
from operator import xor

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    broadcast,
    coalesce,
    col,
    explode,
    floor,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    shiftright,
    shiftrightunsigned,
    when,
    xxhash64,
)

from orderflow.llm.arrays import (
    chunk_by_size,
    sizes_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    run_offsets,
)
from orderflow.llm.components import spanning_forest
from orderflow.operators.joins import spread
from orderflow.sources.scratch import materialize

# Up to this distance no part's threshold exceeds 3, so a midpoint is at most one bit from a point.
MAX_DISTANCE = 7

_PART_BITS = (33, 31)
_CODE_BITS = 31
_CHECK_BITS = 5
_COVERING_RADIUS = 1
_PAIR_BATCH_SIZE = 1 << 18


def find_near_duplicate_edges(
    fingerprints: DataFrame, max_distance: int, cell_residents: int = 8192
) -> DataFrame:
    """Return edges (`a`, `b`) that connect all `fingerprint` pairs within `max_distance`.

    Tasks emit a spanning forest of their matches rather than all pairs. An anchor skewed by a dense
    cluster of near-duplicates is split into grid cells handled by separate tasks, each with about
    `cell_residents` build-side rows and as many stream-side rows.
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(f"max_distance must be between 0 and {MAX_DISTANCE}")
    # The bit above the first part distinguishes the two parts, and therefore their anchors.
    part_flag = 1 << _PART_BITS[0]
    low = col("fingerprint").bitwiseAND(part_flag - 1)
    high = shiftrightunsigned("fingerprint", _PART_BITS[0]) + part_flag
    # Repartition on a different key than `distinct` uses, or Spark would reuse its few partitions.
    distinct = spread(
        fingerprints.select("fingerprint").distinct(), xxhash64("fingerprint")
    )
    points = distinct.withColumn("point", explode(array(low, high)))
    probes = _build_anchor_probes(fingerprints.sparkSession, max_distance)
    grids = materialize(_plan_skew_grids(points, probes, cell_residents), "grids")

    cells = _assign_grid_cells(
        _assign_to_anchors(points, probes).join(grids, "anchor", "left")
    )
    point = when(col("anchor") < part_flag, low).otherwise(high)
    return (
        spread(cells, "anchor", "cell")
        .withColumn("flip", point.bitwiseXOR(col("anchor")))
        .sortWithinPartitions(
            "anchor", "cell", bit_count("flip"), "flip", "fingerprint"
        )
        .mapInArrow(
            partial(_compare_candidates, max_distance=max_distance),
            "a bigint, b bigint",
        )
    )


def _syndrome() -> Column:
    """Return the 1-based position of the bit where `point` differs from an anchor; 0 for anchors."""
    terms = []
    for check_bit in range(_CHECK_BITS):
        parity_mask = sum(
            1 << bit for bit in range(_CODE_BITS) if (bit + 1) >> check_bit & 1
        )
        terms.append(
            bit_count(col("point").bitwiseAND(parity_mask)) % 2 * (1 << check_bit)
        )
    return sum(terms)


def _build_anchor_probes(spark: SparkSession, max_distance: int) -> DataFrame:
    """Build a lookup table of the XOR masks (`flip`) to anchors in range, by `part` and `syndrome`.

    `resident` is true within the covering radius plus half the threshold, rounded down. Points
    farther from the anchor appear only on the stream side of the join.
    """
    probes = []
    for part, threshold in enumerate([max_distance // 2, (max_distance - 1) // 2]):
        for n_flips in range(_COVERING_RADIUS + (threshold + 1) // 2 + 1):
            probe = {
                "part": part,
                "resident": n_flips <= _COVERING_RADIUS + threshold // 2,
            }
            for positions in combinations(range(1, _PART_BITS[part] + 1), n_flips):
                flip = sum(1 << (pos - 1) for pos in positions)
                syndrome = reduce(
                    xor, (pos for pos in positions if pos <= _CODE_BITS), 0
                )
                probes.append(probe | {"syndrome": syndrome, "flip": flip})
    return spark.createDataFrame(pa.Table.from_pylist(probes))


def _assign_to_anchors(points: DataFrame, probes: DataFrame) -> DataFrame:
    """Replicate each row to every `anchor` that its `point` must probe."""
    part = shiftright("point", _PART_BITS[0])
    # Of two points an odd distance apart, only the one with even parity probes the larger radius.
    should_probe = col("resident") | (bit_count("point") % 2 == 0)
    return (
        points.withColumns({"part": part, "syndrome": _syndrome()})
        .join(broadcast(probes), ["part", "syndrome"])
        .where(should_probe)
        .withColumn("anchor", col("point").bitwiseXOR(col("flip")))
    )


def _plan_skew_grids(
    points: DataFrame, probes: DataFrame, cell_residents: int
) -> DataFrame:
    """Compute the grid size (`rows`, `columns`) used to split each skewed `anchor`.

    An anchor has only hundreds of `resident` points and a few thousand that can probe it, so skew
    must come from points shared by many fingerprints. Only those hot points are mapped to anchors.
    """
    resident_points = sum(
        comb(_PART_BITS[0], n_flips) for n_flips in range(_COVERING_RADIUS + 2)
    )
    hot_points = (
        points.groupBy("point")
        .count()
        .where(col("count") * resident_points > cell_residents)
    )
    resident_count = when(col("resident"), col("count")).otherwise(0)
    grid_sizes = (
        _assign_to_anchors(hot_points, probes)
        .groupBy("anchor")
        .agg(
            (floor(F.sum(resident_count) / cell_residents) + 1).alias("rows"),
            (floor(F.sum("count") / cell_residents) + 1).alias("columns"),
        )
    )
    return grid_sizes.where(col("rows") * col("columns") > 1)


def _assign_grid_cells(assignments: DataFrame) -> DataFrame:
    """Replicate records across their anchor's grid for a fragment-and-replicate join.

    `resident` records are copied along a grid row as the build side, and all records down a grid
    column as the stream side. Within a `cell`, `role` is negative for the build side, positive for
    the stream side, and 0 for both.
    """
    n_rows, n_columns = (coalesce(name, lit(1)) for name in ("rows", "columns"))
    min_role = when(col("resident"), 1 - n_columns).otherwise(1)
    max_role = when(col("resident"), n_rows - 1).otherwise(n_rows)
    salt = shiftright(xxhash64("fingerprint"), 1)
    role = col("role")
    row = pmod(salt + greatest(role, lit(0)), n_rows)
    column = pmod(salt + least(role, lit(0)), n_columns)
    return assignments.withColumn("role", explode(sequence(min_role, max_role))).select(
        "anchor", (row * n_columns + column).alias("cell"), "role", "fingerprint"
    )


def _compare_candidates(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Yield edges connecting the pairs from `_generate_candidate_pairs` within `max_distance`.

    Build-side rows of a batch's last cell are carried over, as the cell may span batches.
    """
    carryover = np.empty((5, 0), np.int64)
    for batch in batches:
        assignments = np.hstack(
            [carryover, [column.to_numpy() for column in batch.columns]]
        )
        edges = np.empty((2, 0), np.int64)
        for stream_side, build_side in _generate_candidate_pairs(
            assignments, max_distance // 2
        ):
            is_match = (
                np.bitwise_count((stream_side ^ build_side).view(np.uint64))
                <= max_distance
            )
            if is_match.any():
                edges = spanning_forest(
                    np.hstack([edges, [stream_side[is_match], build_side[is_match]]])
                )
        yield pa.record_batch({"a": edges[0], "b": edges[1]})

        anchor, cell, role = assignments[:3]
        carryover_mask = (anchor == anchor[-1]) & (cell == cell[-1]) & (role <= 0)
        role[carryover_mask] = -1
        carryover = assignments[:, carryover_mask]


def _generate_candidate_pairs(
    assignments: np.ndarray, threshold: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pair each stream-side fingerprint with the preceding build-side fingerprints in its cell.

    A pair is emitted only at its canonical anchor, and only if its points are within `threshold`.
    Rows with the same point form a run, which is included or skipped as a whole.
    """
    anchor, cell, role, fingerprints, flip = assignments
    cells = run_offsets(anchor, cell)
    runs = run_offsets(anchor, cell, flip)
    stream_rows = (role >= 0).nonzero()[0]
    run_ids = offsets_to_segment_ids(runs)
    run_flip = flip[runs[:-1]]
    build_side = fingerprints[role <= 0]
    build_offsets = sizes_to_offsets(role <= 0)
    for stream_idx, run in _iter_pair_batches(
        stream_rows,
        run_ids[cells[offsets_to_segment_ids(cells)[stream_rows]]],
        run_ids[stream_rows] + 1,
    ):
        matches = (
            np.bitwise_count(flip[stream_idx] ^ run_flip[run]) <= threshold
        ).nonzero()[0]
        matches = matches[
            _is_canonical_anchor(
                anchor[stream_idx[matches]],
                flip[stream_idx[matches]],
                run_flip[run[matches]],
            )
        ]
        start = runs[run[matches]]
        stop = np.minimum(runs[run[matches] + 1], stream_idx[matches])
        for stream_side, build_idx in _iter_pair_batches(
            fingerprints[stream_idx[matches]], build_offsets[start], build_offsets[stop]
        ):
            yield stream_side, build_side[build_idx]


def _is_canonical_anchor(
    anchor: np.ndarray, flip: np.ndarray, other_flip: np.ndarray
) -> np.ndarray:
    """Check whether `anchor` covers the deterministically chosen midpoint of two points.

    Two points share several anchors; selecting one avoids duplicate comparisons.
    """
    a = anchor ^ flip
    b = anchor ^ other_flip
    diff_bits = flip ^ other_flip
    distance = np.bitwise_count(diff_bits)
    base_point = np.where(
        distance % 2, np.where(np.bitwise_count(a) % 2, a, b), np.minimum(a, b)
    )
    lowest_bit = diff_bits & -diff_bits
    midpoint = np.where(distance > 1, base_point ^ lowest_bit, base_point)
    return np.bitwise_count(midpoint ^ anchor) <= _COVERING_RADIUS


def _iter_pair_batches(
    values: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> Iterator[tuple]:
    """Pair each value with every index in its [start, stop) range, in batches of bounded size."""
    sizes = stops - starts
    for chunk in chunk_by_size(sizes, _PAIR_BATCH_SIZE):
        yield np.repeat(values[chunk], sizes[chunk]), concat_ranges(
            starts[chunk], sizes[chunk]
        )
