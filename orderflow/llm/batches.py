"""Helpers for running NumPy code over small blocks of texts inside Spark tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from orderflow.llm.arrays import chunk_by_size, sizes_to_offsets

WHITE_SPACE = b" \t\n\v\f\r"

# Intermediate arrays take tens of times as much memory as the block itself.
BLOCK_BYTES = 1 << 20


def blocks(texts: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[slice]:
    """Yield slices of whole texts totalling at most `block_bytes`; a longer text gets its own."""
    return chunk_by_size(pc.binary_length(texts).to_numpy() + 1, block_bytes)


def map_text_blocks(
    text: Column,
    func: Callable[[pa.Array], Sequence],
    schema: str,
    block_bytes: int = BLOCK_BYTES,
) -> Column:
    """Map each text to a struct. `func` takes a block of texts and returns one column per field."""
    struct_type = StructType.fromDDL(schema)
    fields = list(to_arrow_schema(struct_type))

    def to_struct_array(columns: Sequence) -> pa.Array:
        arrays = [
            pa.array(column, field.type)
            for column, field in zip(columns, fields, strict=True)
        ]
        return pa.StructArray.from_arrays(arrays, fields=fields)

    def process_blocks(texts):
        return pa.concat_arrays(
            [
                to_struct_array(func(texts[block]))
                for block in blocks(texts, block_bytes)
            ]
        )

    return arrow_udf(process_blocks, struct_type)(text)


def concat_text_bytes(
    texts: pa.Array, terminator: bytes = b""
) -> tuple[bytes, np.ndarray]:
    """Concatenate the texts, each followed by `terminator`, and return the bytes and offsets."""
    texts = texts.cast(pa.large_binary())
    if terminator:
        empty, separator = pa.array([b"", terminator], pa.large_binary())
        texts = pc.binary_join_element_wise(texts, empty, separator)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return data[offsets[0] : offsets[-1]].to_pybytes(), offsets - offsets[0]


def binary_array(data: bytes | np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Build an Arrow binary array by splitting `data` into segments of the given sizes."""
    buffers = [None, pa.py_buffer(sizes_to_offsets(sizes)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(sizes), buffers).cast(
        pa.binary()
    )


def list_array(offsets: np.ndarray, values: pa.Array | np.ndarray) -> pa.Array:
    """Build an Arrow list array by splitting `values` at the given offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


@dataclass(frozen=True)
class TokenizedTexts:
    """A block of texts tokenized into words, with ASCII letters lowercased.

    Word i is `data[starts[i]:ends[i]]`. Text t starts at byte `text_offsets[t]` and contains the
    words from `offsets[t]` up to, but not including, `offsets[t + 1]`.
    """

    data: bytes
    separators: bytes
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray
    text_offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, separators: bytes = WHITE_SPACE) -> TokenizedTexts:
        """Tokenize the texts by splitting on runs of the ASCII `separators`."""
        data, text_offsets = concat_text_bytes(texts, separators[:1])
        data = data.lower()
        is_word_byte = np.ones(256, bool)
        is_word_byte[list(separators)] = False
        word_mask = np.frombuffer(data.translate(is_word_byte.tobytes()), bool)
        starts, ends = (
            np.diff(word_mask, prepend=False).nonzero()[0].reshape(-1, 2).T.copy()
        )
        offsets = np.searchsorted(starts, text_offsets)
        return cls(data, separators, starts, ends, offsets, text_offsets)

    def strings(self, closed: bool = False) -> pa.Array:
        """Return all words in order. If `closed`, add an empty sentinel word after each text."""
        sizes = self.ends - self.starts
        if closed:
            sizes = np.insert(sizes, self.offsets[1:], 0)
        return binary_array(self.data.translate(None, self.separators), sizes)

    def closed_offsets(self) -> np.ndarray:
        """Return the offsets of the texts in `strings(closed=True)`."""
        return self.offsets + np.arange(len(self.offsets))
