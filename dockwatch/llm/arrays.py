"""Vectorized helpers for variable-length sequences stored in one flat array."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))

# A few arrays of this length fit in the CPU cache, which makes NumPy several times faster.
CACHE_VALUES = 1 << 15


def mix64(values: np.ndarray) -> np.ndarray:
    """Map integers to uniformly distributed 64-bit hashes. The mapping is bijective."""
    mixed = values.astype(np.uint64) + GOLDEN_RATIO_64
    for shift, multiplier in zip((30, 27), _MULTIPLIERS):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= multiplier
    mixed ^= mixed >> np.uint64(31)
    return mixed


_PASS_MULTIPLIERS = mix64(np.arange(32)) | np.uint64(1)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each sequence, followed by the total length."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the first row and every row that differs from the previous one in any column."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return is_run_start


def run_start_indices(is_run_start: np.ndarray) -> np.ndarray:
    """Return the start index of the run that contains each row."""
    return np.flatnonzero(is_run_start)[np.cumsum(is_run_start) - 1]


def split_by_weight(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Split rows into consecutive slices whose total weight, excluding the last row, is at most ``limit``."""
    starts = np.flatnonzero(
        run_start_mask(lengths_to_offsets(weights)[:-1] // limit)
    ).tolist()
    return map(slice, starts, [*starts[1:], len(weights)])


def reduce_windows(
    values: np.ndarray,
    width: int,
    combine: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> np.ndarray:
    """Reduce each sliding window of ``width`` values in ``log2(width)`` passes. The combined halves may overlap."""
    if len(values) < width:
        return values[:0]
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = combine(values[:-step], values[step:])
        covered += step
    return values


def hash_windows(values: np.ndarray, width: int) -> np.ndarray:
    """Return a 64-bit hash of each sliding window of ``width`` values. Only the upper bits are well mixed."""
    multipliers = iter(_PASS_MULTIPLIERS)

    def combine(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        hashed = left * next(multipliers)
        hashed += right
        return hashed

    return reduce_windows(values.astype(np.uint64) * GOLDEN_RATIO_64, width, combine)


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end of each maximal run of true values."""
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return edges[::2], edges[1::2]


def merge_intervals(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent half-open intervals and return them in sorted order."""
    starts, ends = np.sort(starts), np.sort(ends)
    is_new_interval = np.ones(len(starts), bool)
    is_new_interval[1:] = starts[1:] > ends[:-1]
    return starts[is_new_interval], ends[np.roll(is_new_interval, -1)]


@dataclass(frozen=True)
class RaggedArray:
    """Variable-length sequences in a flat array: sequence ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_bytes(cls, column: pa.Array | pa.ChunkedArray) -> RaggedArray:
        """Build one byte sequence per value of a string or binary column. Nulls become empty sequences."""
        column = column.cast(pa.large_binary()).fill_null(b"")
        if isinstance(column, pa.ChunkedArray):
            column = column.combine_chunks()
        if not len(column):
            return cls(np.empty(0, np.uint8), np.zeros(1, np.int64))
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64)[
            column.offset : column.offset + len(column) + 1
        ]
        return cls(
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.offsets[row] : self.offsets[row + 1]]

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the sequence index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def owner_of(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the sequence that contains each position."""
        return np.searchsorted(self.offsets, positions, "right") - 1

    def cut(self, starts: np.ndarray, lengths: np.ndarray) -> RaggedArray:
        """Copy the given ranges of ``values`` into new sequences."""
        chunks = (
            self.values[concat_ranges(starts[batch], lengths[batch])]
            for batch in split_by_weight(lengths, CACHE_VALUES)
        )
        return RaggedArray(
            np.concatenate([self.values[:0], *chunks]), lengths_to_offsets(lengths)
        )

    def take(self, indices: np.ndarray) -> RaggedArray:
        """Return the sequences at the given indices."""
        return self.cut(
            self.offsets[indices], self.offsets[indices + 1] - self.offsets[indices]
        )

    def keep(self, mask: np.ndarray) -> RaggedArray:
        """Filter the values within each sequence by a boolean mask."""
        non_empty = self.lengths > 0
        lengths = np.zeros(len(self), np.int64)
        lengths[non_empty] = np.add.reduceat(
            mask, self.offsets[:-1][non_empty], dtype=np.uint32
        )
        return RaggedArray(self.values[mask], lengths_to_offsets(lengths))

    def to_binary(self) -> pa.Array:
        """Return an Arrow binary array with the raw bytes of each sequence."""
        values = np.ascontiguousarray(self.values)
        buffers = [
            None,
            pa.py_buffer(self.offsets * values.itemsize),
            pa.py_buffer(values.view(np.uint8)),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers).cast(
            pa.binary()
        )
