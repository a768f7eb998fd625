"""Data structures shared by both full-text indexes: suffix arrays and bit vectors with rank support."""

from __future__ import annotations

import numpy as np

from dockwatch.llm.arrays import RaggedArray, run_start_mask

# Indexed sequences and search patterns use different terminators, so no match crosses a sequence boundary.
END_OF_TEXT = 0
END_OF_PATTERN = 1


def add_terminators(sequences: RaggedArray, terminator: int) -> RaggedArray:
    """Shift symbols past the two reserved terminator values and append ``terminator`` to each sequence."""
    values = np.insert(
        sequences.values.astype(np.int64) + 2, sequences.offsets[1:], terminator
    )
    return RaggedArray(values, sequences.offsets + np.arange(len(sequences) + 1))


def build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling. Each pass sorts only the suffixes that are still tied."""
    size = len(text)
    symbol_bits = int(text.max(initial=0) + 1).bit_length()
    index_bits = size.bit_length()
    prefix_length = max((63 - index_bits) // symbol_bits, 1)
    padded = np.append(text + 1, np.zeros(prefix_length, np.int64))
    keys = np.zeros(size, np.int64)
    for offset in range(prefix_length):
        keys <<= symbol_bits
        keys |= padded[offset : offset + size]
    suffix_array = np.empty(size, np.int64)
    ranks = np.zeros(size + 1, np.int32)
    rows = suffixes = np.arange(size)
    while len(rows):
        keys, order = _sort_with_indices(keys, index_bits)
        suffix_array[rows] = suffixes = suffixes[order]
        is_run_start = run_start_mask(keys)
        ranks[suffixes] = current_ranks = np.maximum.accumulate(rows * is_run_start) + 1
        tied = np.flatnonzero(~(is_run_start & np.roll(is_run_start, -1)))
        rows, suffixes = rows[tied], suffixes[tied]
        keys = current_ranks[tied] << index_bits | ranks.take(
            suffixes + prefix_length, mode="clip"
        )
        prefix_length *= 2
    return suffix_array


def _sort_with_indices(
    keys: np.ndarray, index_bits: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted keys and their original indices.

    If the indices fit, they are packed into the keys to avoid an argsort.
    """
    if keys.max() >> (63 - index_bits):
        order = np.argsort(keys)
        return keys[order], order
    packed = keys << index_bits | np.arange(len(keys))
    packed.sort()
    return packed >> index_bits, packed & ((1 << index_bits) - 1)


class BitVector:
    """A bit vector with constant-time rank. Each 32-bit word is stored with the number of set bits before it."""

    def __init__(self, bits: np.ndarray) -> None:
        padded = np.zeros((len(bits) // 32 + 1) * 32, bool)
        padded[: len(bits)] = bits
        words = np.packbits(padded, bitorder="little").view("<u4").astype(np.int64)
        popcounts = np.bitwise_count(words).astype(np.int64)
        self._cells = (np.cumsum(popcounts) - popcounts) << 32 | words

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Return the number of set bits before each position."""
        cells = self._cells[positions >> 5]
        return (cells >> 32) + np.bitwise_count(cells & ((1 << (positions & 31)) - 1))
