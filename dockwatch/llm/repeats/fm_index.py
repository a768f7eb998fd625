"""An FM-index: backward search over a Burrows-Wheeler transform stored in a wavelet tree.

It stores neither the text nor its suffix array, only two bits per symbol per tree level.
See Ferragina and Manzini (2005), and Claude, Navarro and Ordonez (2015) for the tree's layout.
"""

from __future__ import annotations

import numpy as np

from dockwatch.llm.arrays import RaggedArray, concat_ranges
from dockwatch.llm.repeats.succinct import (
    END_OF_PATTERN,
    END_OF_TEXT,
    BitVector,
    build_suffix_array,
    add_terminators,
)


class WaveletTree:
    """A wavelet tree with one bit vector per level, in which all left children precede all right children.

    It branches on the least significant bit first, so the leaves are sorted by symbol.
    """

    def __init__(self, symbols: np.ndarray) -> None:
        self._levels = []
        for bit in range(int(symbols.max(initial=0)).bit_length()):
            right_mask = (symbols & (1 << bit)) != 0
            left_indices = np.flatnonzero(~right_mask)
            self._levels.append((BitVector(right_mask), len(left_indices)))
            symbols = symbols[
                np.concatenate([left_indices, np.flatnonzero(right_mask)])
            ]

    def sorted_rank(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Count all smaller symbols plus the symbol's occurrences before the position; 0 if it exceeds the bit width."""
        for bit, (level, left_size) in enumerate(self._levels):
            ones = level.rank(positions)
            zeros = positions - ones
            positions = zeros + ((symbols >> bit) & 1) * (left_size + ones - zeros)
        return positions * (symbols >> len(self._levels) == 0)


class FMIndex:
    """A full-text index over one or more sequences of non-negative integers."""

    def __init__(self, sequences: RaggedArray) -> None:
        text = add_terminators(sequences, END_OF_TEXT).values
        self._size = len(text)
        self._transform = WaveletTree(text[build_suffix_array(text) - 1])

    def matching_statistics(
        self, patterns: RaggedArray, end_positions: np.ndarray
    ) -> np.ndarray:
        """Return the length of the longest indexed substring ending at each given pattern position (inclusive).

        The backward searches are vectorised, and each runs until its suffix array interval is empty.
        """
        query = add_terminators(patterns, END_OF_PATTERN).values
        positions = end_positions + patterns.owner_of(end_positions)
        lengths = np.zeros(len(end_positions), np.int64)
        active_searches = np.arange(len(end_positions))
        intervals = np.repeat([[0], [self._size]], len(end_positions), axis=1)
        while len(active_searches):
            intervals = self._transform.sorted_rank(query[positions], intervals)
            nonempty = np.flatnonzero(intervals[0] < intervals[1])
            active_searches = active_searches[nonempty]
            positions = positions[nonempty] - 1
            intervals = intervals.take(nonempty, axis=1)
            lengths[active_searches] += 1
        return lengths

    def match_starts(self, patterns: RaggedArray, length: int) -> np.ndarray:
        """Return the pattern positions where an indexed substring of ``length`` symbols starts.

        One search from a pattern's end confirms every window inside its match. Only the rest need their own search.
        """
        long_enough = patterns.lengths >= length
        starts = patterns.offsets[:-1][long_enough]
        ends = patterns.offsets[1:][long_enough]
        n_confirmed = np.maximum(
            self.matching_statistics(patterns, ends - 1) - length + 1, 0
        )
        n_remaining = ends - starts - length + 1 - n_confirmed
        remaining_starts = concat_ranges(starts, n_remaining)
        remaining_starts = remaining_starts[
            self.matching_statistics(patterns, remaining_starts + length - 1) >= length
        ]
        return np.concatenate(
            [concat_ranges(starts + n_remaining, n_confirmed), remaining_starts]
        )
