"""A single-shard FM-index (Ferragina and Manzini, 2000) with vectorized multi-pattern search."""

import numpy as np

from orderflow.llm.arrays import sizes_to_offsets, concat_ranges, run_offsets

# Pattern sentinels: left padding, and a symbol that does not occur in the indexed text.
PADDING = -1
ABSENT = -2


class BitVector:
    """A packed bit vector that stores the cumulative popcount before each 64-bit word."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self._words = np.concatenate(
            [packed, np.zeros(8 - len(packed) % 8, np.uint8)]
        ).view("<u8")
        self._ones_before = sizes_to_offsets(np.bitwise_count(self._words))

    def get(self, positions: np.ndarray) -> np.ndarray:
        """Return the bit at each position."""
        return (
            self._words[positions >> 6].view(np.int64) >> (positions & 63) & 1
        ).astype(bool)

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Return the number of set bits before each position."""
        low_mask = ~(-1 << (positions & 63)).view(np.uint64)
        return self._ones_before[positions >> 6] + np.bitwise_count(
            self._words[positions >> 6] & low_mask
        )


class WaveletTree:
    """A balanced wavelet tree with one bit vector per level (Claude and Navarro's matrix layout).

    Each level stably partitions the symbols on one bit, zeros first, starting from the least
    significant bit, so the leaves are in sorted order. Descending with position i and symbol c
    therefore yields the number of symbols smaller than c, plus the rank of c before i.
    """

    def __init__(self, symbols: np.ndarray):
        self._levels: list[tuple[BitVector, int]] = []
        for level in range(int(symbols.max()).bit_length()):
            bits = (symbols & (1 << level)) != 0
            zeros = symbols.compress(~bits)
            ones = symbols.compress(bits)
            self._levels.append((BitVector(bits), len(zeros)))
            symbols = np.concatenate([zeros, ones])

    def leaf_rank(
        self, positions: np.ndarray, symbols: np.ndarray | None = None
    ) -> np.ndarray:
        """Map positions to leaf indices using `symbols`, or the stored symbols if omitted."""
        for level, (bits, n_zeros) in enumerate(self._levels):
            goes_right = (
                bits.get(positions) if symbols is None else (symbols >> level & 1) != 0
            )
            n_ones = bits.rank(positions)
            positions = np.where(goes_right, n_zeros + n_ones, positions - n_ones)
        return positions


class FMIndex:
    """A full-text index over positive symbols, based on the Burrows-Wheeler transform.

    The suffix array is sampled at every `sample_every`-th text position.
    """

    def __init__(self, symbols: np.ndarray, sample_every: int = 8):
        text = np.append(symbols, 0).astype(np.int32)
        suffix_array = _build_suffix_array(text)
        is_sampled = suffix_array % sample_every == 0
        self._size = len(text)
        self._transform = WaveletTree(text[suffix_array - 1])
        self._sampled = BitVector(is_sampled)
        self._samples = suffix_array.compress(is_sampled)

    def find(self, patterns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the pattern index and start of each match. `patterns` has left-padded rows."""
        bounds = self._backward_search(patterns)
        counts = bounds[1] - bounds[0]
        return np.repeat(np.arange(len(patterns)), counts), self._locate(
            concat_ranges(bounds[0], counts)
        )

    def _backward_search(self, patterns: np.ndarray) -> np.ndarray:
        """Return the suffix array range of the suffixes that start with each pattern."""
        bounds = np.repeat([[0], [self._size]], len(patterns), axis=1)
        active = (patterns != ABSENT).all(axis=1).nonzero()[0]
        bounds[1] *= np.bincount(active, minlength=len(patterns))
        for symbols in patterns.T[::-1]:
            active = active[
                (bounds[0, active] < bounds[1, active]) & (symbols[active] != PADDING)
            ]
            bounds[:, active] = self._transform.leaf_rank(
                bounds[:, active], symbols[active]
            )
        return bounds

    def _locate(self, rows: np.ndarray) -> np.ndarray:
        """Resolve suffix array rows to text positions by LF-mapping back to a sampled position."""
        starts = np.empty(len(rows), np.int64)
        pending = np.arange(len(rows))
        steps = 0
        while len(rows):
            is_sampled = self._sampled.get(rows)
            starts[pending[is_sampled]] = (
                self._samples[self._sampled.rank(rows[is_sampled])] + steps
            )
            rows = self._transform.leaf_rank(rows[~is_sampled])
            pending = pending[~is_sampled]
            steps += 1
        return starts


def _build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Build a suffix array by prefix doubling, re-sorting only the suffixes that are still tied.

    `text` must end with a 0 sentinel that occurs nowhere else.
    """
    size = len(text)
    symbol_bits = max(int(text.max()).bit_length(), 1)
    prefix_len = 63 // symbol_bits
    padded = np.pad(text, (0, prefix_len))
    keys = np.zeros(size, np.int64)
    for shift in range(prefix_len):
        keys = keys << symbol_bits | padded[shift : shift + size]

    suffix_array = np.empty(size, np.int64)
    rank = np.empty(size, np.int64)
    slots = tied = np.arange(size)
    while len(tied):
        sort_order = keys.argsort()
        suffix_array[slots] = tied = tied[sort_order]
        runs = run_offsets(keys[sort_order])
        run_sizes = np.diff(runs)
        rank[tied] = np.repeat(slots[runs[:-1]], run_sizes)
        still_tied = np.repeat(run_sizes > 1, run_sizes).nonzero()[0]
        slots, tied = slots[still_tied], tied[still_tied]
        keys = rank[tied] * size + rank[tied + prefix_len]
        prefix_len *= 2
    return suffix_array
