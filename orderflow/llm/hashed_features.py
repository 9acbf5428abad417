"""Count and weight hashed features, for models whose size is independent of the corpus."""

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderflow.llm.arrays import chunk_by_size, high_bits, run_offsets
from orderflow.llm.columns import text_or_empty

# Maximum size of a collected or broadcast table: 128 MB as 32-bit floats.
MAX_CELLS = 1 << 25


class SparseCounts(NamedTuple):
    """A block's sparse text-by-bucket count matrix in COO format. Duplicate entries are summed."""

    n_texts: int
    text: np.ndarray
    bucket: np.ndarray
    count: np.ndarray

    def sizes(self) -> np.ndarray:
        """Return the total feature count for each text."""
        return np.bincount(self.text, self.count, self.n_texts).astype(np.int64)

    def dot(self, weights: np.ndarray) -> np.ndarray:
        """Return the dot product of each text's feature counts with `weights`."""
        return np.bincount(self.text, weights[self.bucket] * self.count, self.n_texts)

    def add_to(self, totals: np.ndarray) -> None:
        """Add the counts from all texts to the per-bucket `totals` in place."""
        np.add.at(totals, self.bucket, self.count)


class GroupedCounts(NamedTuple):
    """A text-by-bucket count matrix that stores each recurring group of features only once.

    Text t has the groups `groups[offsets[t]:offsets[t + 1]]`, which must be non-empty. Each group
    is a row index into `members`.
    """

    offsets: np.ndarray
    groups: np.ndarray
    members: SparseCounts

    def dot(self, weights: np.ndarray) -> np.ndarray:
        """Return the dot product of each text's feature counts with `weights`."""
        return np.add.reduceat(
            self.members.dot(weights).take(self.groups), self.offsets[:-1]
        )

    def add_to(self, totals: np.ndarray) -> None:
        """Add the counts from all texts to the per-bucket `totals` in place."""
        group_counts = np.bincount(self.groups)[self.members.text]
        np.add.at(totals, self.members.bucket, self.members.count * group_counts)


def count_hashed_features(
    n_texts: int,
    features: Iterable[tuple[np.ndarray, np.ndarray]],
    bits: int,
    merge: bool = True,
) -> SparseCounts:
    """Count features given as pairs of arrays: text indices and 64-bit hashes.

    `merge` combines duplicate entries. This requires a sort, which is wasteful if there are few.
    """
    if not merge:
        text_idx, hashes = map(np.concatenate, zip(*features))
        return SparseCounts(
            n_texts,
            text_idx,
            high_bits(hashes, bits),
            np.broadcast_to(1, len(text_idx)),
        )
    cells = np.concatenate(
        [text_idx << bits | high_bits(hashes, bits) for text_idx, hashes in features]
    )
    cells = cells.astype(np.min_scalar_type(n_texts << bits))
    cells.sort()
    runs = run_offsets(cells)
    cells = cells[runs[:-1]].astype(np.int64)
    return SparseCounts(
        n_texts, cells >> bits, cells & ((1 << bits) - 1), np.diff(runs)
    )


def count_by_label(
    docs: DataFrame,
    label: Column,
    n_labels: int,
    extract_features: Callable[[pa.Array], SparseCounts | GroupedCounts],
    bits: int,
    block_bytes: int,
) -> np.ndarray:
    """Return a label-by-bucket matrix of feature counts. Labels must be zero-based indices.

    Counts are pre-aggregated within each partition, so label skew does not skew the shuffle.
    """
    n_cells = n_labels << bits
    if n_cells > MAX_CELLS:
        raise ValueError(
            f"{n_labels} labels of 2^{bits} buckets are too many; use fewer bits"
        )

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(n_cells, np.int64)
        for batch in batches:
            texts = batch["text"]
            labels = batch["label"].to_numpy()
            sizes = pc.binary_length(texts).to_numpy() + 1
            for label_idx in np.unique(labels):
                rows = (labels == label_idx).nonzero()[0]
                for chunk in chunk_by_size(sizes[rows], block_bytes):
                    extract_features(texts.take(rows[chunk])).add_to(
                        counts.reshape(n_labels, -1)[label_idx]
                    )
        cells = counts.nonzero()[0]
        yield pa.record_batch({"cell": cells, "count": counts[cells]})

    totals = (
        docs.select(text_or_empty().alias("text"), label.cast("bigint").alias("label"))
        .mapInArrow(aggregate_partition, "cell bigint, count bigint")
        .groupBy("cell")
        .agg(F.sum("count").alias("count"))
        .toArrow()
    )
    counts = np.zeros(n_cells, np.int64)
    counts[totals["cell"].to_numpy()] = totals["count"].to_numpy()
    return counts.reshape(n_labels, 1 << bits)
