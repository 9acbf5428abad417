"""Minimizer keys for sliding byte windows.

A window's key is its minimizer (Roberts et al., 2004): the smallest hash among its k-grams, where
k is about half the window length. Identical windows always share a key, and adjacent windows
usually do.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from orderflow.llm.arrays import (
    GOLDEN_RATIO_64,
    uint64_prefixes,
    sizes_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    run_offsets,
)
from orderflow.llm.batches import blocks, concat_text_bytes

_BLOCK_BYTES = 1 << 16


class MinimizerRuns(NamedTuple):
    """Runs of `n_windows` consecutive windows sharing a `key`, from byte `start` of text index `text`."""

    key: np.ndarray
    text: np.ndarray
    start: np.ndarray
    n_windows: np.ndarray


def minimizer_runs(texts: pa.Array, length: int) -> MinimizerRuns:
    """Group all `length`-byte windows of one or more texts into runs of at most `length` windows."""
    block_runs = [
        _compute_block_runs(texts[block], length, block.start)
        for block in blocks(texts, _BLOCK_BYTES)
    ]
    return MinimizerRuns(*map(np.concatenate, zip(*block_runs)))


def window_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """Hash the `length`-byte window starting at each position, zero-padding past the end."""
    chunks = uint64_prefixes(np.pad(data, (0, length))) >> np.uint64(
        8 * max(8 - length, 0)
    )
    chunks ^= chunks >> np.uint64(31)
    chunks *= GOLDEN_RATIO_64
    chunks ^= chunks >> np.uint64(32)
    hashes = np.zeros(len(data), np.uint64)
    for offset in [*range(0, length - 8, 8), max(length - 8, 0)]:
        hashes *= GOLDEN_RATIO_64
        hashes += chunks[offset : offset + len(data)]
    return hashes


def _compute_block_runs(
    texts: pa.Array, length: int, first_text_id: int
) -> MinimizerRuns:
    data, offsets = concat_text_bytes(texts)
    kgram_length = max((length - 1) // 2, 1)
    keys = window_hashes(np.frombuffer(data, np.uint8), kgram_length)
    n_covered = 1
    while (step := min(n_covered, length - kgram_length + 1 - n_covered)) > 0:
        keys = np.minimum(keys[:-step], keys[step:])
        n_covered = n_covered + step

    # Windows that would extend past the end of their text are split into separate runs and dropped.
    first_invalid_start = np.maximum(offsets[1:] - length + 1, offsets[:-1])
    boundaries = np.sort(
        np.concatenate([run_offsets(keys), offsets, first_invalid_start])
    )
    boundaries = boundaries[run_offsets(boundaries)[:-1]]
    text_ids = offsets_to_segment_ids(np.searchsorted(boundaries, offsets))
    run_lengths = np.diff(boundaries) * (
        boundaries[:-1] < first_invalid_start[text_ids]
    )

    n_chunks = -(-run_lengths // length)
    run_ids = offsets_to_segment_ids(sizes_to_offsets(n_chunks))
    chunk_offsets = concat_ranges(np.zeros_like(n_chunks), n_chunks) * length
    starts = boundaries[run_ids] + chunk_offsets
    text_ids = text_ids[run_ids]
    n_windows = np.minimum(run_lengths[run_ids] - chunk_offsets, length)
    return MinimizerRuns(
        keys[starts], text_ids + first_text_id, starts - offsets[text_ids], n_windows
    )
