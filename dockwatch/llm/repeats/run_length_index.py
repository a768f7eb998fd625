"""A run-length compressed Burrows-Wheeler transform (BWT) with the suffix array sampled at run boundaries.

Apart from the text and one bit per row, its size is proportional to the number of runs, which is
small for repetitive text. See Gagie, Navarro and Prezza (2020) for the index, and Bannai, Gagie and
I (2020) for computing matching statistics from the samples.
"""

from __future__ import annotations

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from dockwatch.llm.arrays import RaggedArray, lengths_to_offsets, run_start_mask
from dockwatch.llm.repeats.succinct import (
    END_OF_PATTERN,
    END_OF_TEXT,
    BitVector,
    build_suffix_array,
    add_terminators,
)

_LOOKAHEAD_SYMBOLS = 12


def _lookahead(text: np.ndarray, terminator: int) -> np.ndarray:
    """Return a view of ``_LOOKAHEAD_SYMBOLS`` symbols from each position, padded with ``terminator``."""
    padded = np.append(text, np.full(_LOOKAHEAD_SYMBOLS, terminator))
    return sliding_window_view(
        padded.astype(np.min_scalar_type(padded.max())), _LOOKAHEAD_SYMBOLS
    )


class RunLengthIndex:
    """A full-text index over one or more sequences of non-negative integers."""

    def __init__(self, sequences: RaggedArray) -> None:
        text = add_terminators(sequences, END_OF_TEXT).values
        suffix_array = build_suffix_array(text)
        bwt = text[suffix_array - 1]
        is_run_start = run_start_mask(bwt)
        run_starts = np.flatnonzero(is_run_start)
        run_lengths = np.diff(run_starts, append=len(text))
        self._text = _lookahead(text, END_OF_TEXT)
        self._run_heads = BitVector(is_run_start)
        self._symbols = bwt[run_starts].astype(self._text.dtype)
        self._end_rows = np.stack([run_starts + run_lengths - 1, run_starts])
        self._end_samples = suffix_array[self._end_rows]
        # Sort runs by symbol, then position, to match their order in the first column of the BWT matrix.
        self._by_symbol = np.sort(
            bwt[run_starts] * len(run_starts) + np.arange(len(run_starts))
        )
        run_order = self._by_symbol % len(run_starts)
        self._shifts = np.empty(len(run_starts), np.int32)
        self._shifts[run_order] = (
            lengths_to_offsets(run_lengths[run_order])[:-1] - run_starts[run_order]
        )

    def matching_statistics(
        self, patterns: RaggedArray, min_length: int = 1
    ) -> np.ndarray:
        """Return the length of the longest indexed substring starting at each pattern position.

        The backward search is vectorized across patterns. Each tracks a row whose suffix is its best match,
        and stops once a match of ``min_length`` symbols is no longer possible; its remaining positions stay 0.
        """
        query = add_terminators(patterns, END_OF_PATTERN)
        lookahead = _lookahead(query.values, END_OF_PATTERN)
        statistics = np.zeros(len(query.values), np.int32)
        starts = query.offsets[:-1]
        positions = query.offsets[1:] - 1
        rows, lengths = np.zeros((2, len(patterns)), np.int64)
        while (
            active := positions - starts >= np.maximum(min_length - lengths, 1)
        ).any():
            if not active.all():
                starts = starts[active]
                positions = positions[active]
                rows = rows[active]
                lengths = lengths[active]
            positions -= 1
            symbols = lookahead[:, 0].take(positions)
            runs = self._run_heads.rank(rows + 1) - 1
            mismatches = np.flatnonzero(self._symbols[runs] != symbols)
            if len(mismatches):
                jump_targets = self._jump(
                    symbols[mismatches],
                    runs[mismatches],
                    lookahead,
                    positions[mismatches] + 1,
                )
                runs[mismatches], rows[mismatches], lengths[mismatches] = jump_targets
            rows += self._shifts[runs]
            lengths += 1
            statistics[positions] = lengths
        return statistics[query.values != END_OF_PATTERN]

    def match_starts(self, patterns: RaggedArray, length: int) -> np.ndarray:
        """Return the pattern positions where an indexed substring of ``length`` symbols starts."""
        return np.flatnonzero(self.matching_statistics(patterns, length) >= length)

    def _jump(
        self,
        symbols: np.ndarray,
        runs: np.ndarray,
        lookahead: np.ndarray,
        positions: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the run, row and match length from which each search resumes after a mismatch.

        The best row is the last of the symbol's preceding run or the first of its following run.
        The match length is -1 if the symbol is not in the index.
        """
        num_runs = len(self._symbols)
        successor = np.searchsorted(
            self._by_symbol, symbols.astype(np.int64) * num_runs + runs
        )
        run_symbols, nearest = np.divmod(
            self._by_symbol.take([successor - 1, successor], mode="clip"), num_runs
        )
        side, query = np.nonzero(run_symbols == symbols)
        lcp = np.full(nearest.shape, -1)
        lcp[side, query] = self._common(
            self._end_samples[side, nearest[side, query]], lookahead, positions[query]
        )
        best_side = (lcp[1] > lcp[0]).astype(np.int64)
        runs = np.where(best_side, nearest[1], nearest[0])
        return runs, self._end_rows[best_side, runs], np.maximum(*lcp)

    def _common(
        self, samples: np.ndarray, lookahead: np.ndarray, positions: np.ndarray
    ) -> np.ndarray:
        """Return the longest common prefix (LCP) length for each pair of text sample and pattern position."""
        lengths = np.zeros(len(samples), np.int64)
        active = np.arange(len(samples))
        while len(active):
            is_mismatch = self._text[samples] != lookahead[positions]
            first_mismatch = is_mismatch.argmax(axis=1)
            full_match = (first_mismatch == 0) & ~is_mismatch[:, 0]
            lengths[active] += first_mismatch + full_match * _LOOKAHEAD_SYMBOLS
            active = active[full_match]
            samples = samples[full_match] + _LOOKAHEAD_SYMBOLS
            positions = positions[full_match] + _LOOKAHEAD_SYMBOLS
        return lengths
