"""Vectorized tokenization and hashing on flat arrays, so tasks process megabyte batches instead of single words."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import DataType

SLICE_BYTES = 1 << 20
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class Tokens(NamedTuple):
    """Flattened tokens for a batch of texts. The tokens of text ``i`` are at ``bounds[i]:bounds[i + 1]``."""

    data: np.ndarray
    text_starts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def owners(self) -> np.ndarray:
        """Return the index of the text that each token belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))

    def hashes(self, ignore_case: bool = False) -> np.ndarray:
        """Compute a 64-bit hash of each token in 8-byte chunks. ``ignore_case`` only affects ASCII letters."""
        data = self.data.tobytes().lower() if ignore_case else self.data.tobytes()
        uint64_view = np.ndarray(len(data) + 1, "<u8", data + bytes(8), strides=(1,))
        token_idx, chunk_idx = expand_counts((self.ends - self.starts + 7) // 8)
        offsets = self.starts[token_idx] + 8 * chunk_idx
        remaining_bytes = (self.ends[token_idx] - offsets).astype(np.uint64)
        chunks = uint64_view[offsets] << 8 * (8 - np.minimum(remaining_bytes, 8))
        return np.add.reduceat(
            combine_hashes(chunks, remaining_bytes), np.flatnonzero(chunk_idx == 0)
        )

    def fold(self, ufunc: np.ufunc, byte_values: np.ndarray) -> np.ndarray:
        """Reduce per-byte values to one value per token. Values between tokens must be zero."""
        return ufunc.reduceat(byte_values, self.starts)

    def neighbours(
        self, values: np.ndarray, offset: int, fill_value: int = 0
    ) -> np.ndarray:
        """Return the value ``offset`` positions from each token, or ``fill_value`` if that is outside its text."""
        shifted = np.roll(values, -offset)
        for step in range(abs(offset)):
            boundary_idx = (
                self.bounds[1:] - 1 - step if offset > 0 else self.bounds[:-1] + step
            )
            shifted[boundary_idx[np.diff(self.bounds) > step]] = fill_value
        return shifted


def byte_table(values: dict[bytes, int]) -> np.ndarray:
    """Build a lookup table that maps each byte to the summed values of the character classes it matches."""
    return np.array(
        [
            sum(
                value
                for pattern, value in values.items()
                if re.match(pattern, bytes([byte]))
            )
            for byte in range(256)
        ],
        np.uint8,
    )


def tokenize(
    texts: pa.Array, class_table: np.ndarray, single: int | None = None
) -> Tokens:
    """Split texts into runs of same-class bytes. Class 0 is a delimiter; class ``single`` yields one-byte tokens."""
    texts = texts.cast(pa.large_binary())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
    offsets = offsets - offsets[0]
    byte_classes = class_table.take(data)
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = byte_classes[1:] != byte_classes[:-1]
    is_boundary[offsets] = True
    if single:
        is_boundary[:-1] |= byte_classes == single
    starts = np.flatnonzero(is_boundary[:-1] & (byte_classes > 0))
    ends = np.flatnonzero(is_boundary[1:] & (byte_classes > 0)) + 1
    return Tokens(data, offsets, starts, ends, np.searchsorted(starts, offsets))


def combine_hashes(first: np.ndarray, second: np.ndarray | int) -> np.ndarray:
    """Combine two unsigned values into a well-distributed, order-dependent 64-bit hash."""
    value = first.astype(np.uint64) * _HASH_MULTIPLIER
    value ^= value >> 32
    value += np.asarray(second, np.uint64) * _HASH_MULTIPLIER
    value ^= value >> 29
    value *= _HASH_MULTIPLIER
    return value ^ (value >> 32)


def expand_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return all index pairs ``i, j`` with ``j < counts[i]``, in order, as two parallel arrays."""
    group_idx = np.repeat(np.arange(len(counts)), counts)
    return (
        group_idx,
        np.arange(len(group_idx)) - (np.cumsum(counts) - counts)[group_idx],
    )


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values. For integers, sorting is faster than the hash table ``np.unique`` uses."""
    values = np.sort(values)
    return np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])


def batch_by_cost(costs: np.ndarray, budget: int) -> Iterator[slice]:
    """Split items into contiguous batches that each cost less than ``budget``, excluding their first item."""
    split_points = np.flatnonzero(np.diff(np.cumsum(costs) // budget)) + 1
    return (
        slice(start, stop)
        for start, stop in pairwise([0, *split_points.tolist(), len(costs)])
    )


def text_slices(texts: pa.Array) -> Iterator[slice]:
    """Batch whole texts into slices of about ``SLICE_BYTES`` to limit a task's memory usage."""
    return batch_by_cost(pc.binary_length(texts).to_numpy() + 64, SLICE_BYTES)


def map_texts(
    function: Callable[[pa.Array], pa.Array], result_type: DataType | str, text: Column
) -> Column:
    """Apply ``function`` to batches of the ``text`` column in an Arrow UDF. The column must not contain nulls."""

    def apply_in_batches(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [function(texts[batch]) for batch in text_slices(texts)]
        )

    return arrow_udf(apply_in_batches, result_type)(text)
