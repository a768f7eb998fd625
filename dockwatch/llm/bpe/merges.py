"""Apply BPE merges to independent fragments, lowest rank first, breaking ties by leftmost position."""

from __future__ import annotations

import heapq

import numpy as np
import pandas as pd

from dockwatch.llm.arrays import RaggedArray, concat_ranges, split_by_weight

GAP = -1

_NO_RANK = np.iinfo(np.uint32).max

# Fragments are bucketed by these maximum lengths into padded matrices. Longer ones are rare and merged individually.
_WIDTHS = (1, 7, 11, 15, 31, 63)
_MATRIX_CELLS = 1 << 17


class MergeRules:
    """BPE merge rules, where row ``r`` holds the left, right and merged token ids for rank ``r``."""

    def __init__(self, rules: np.ndarray) -> None:
        self._pairs = pd.Index((rules[:, 0] << 32) + rules[:, 1])
        self._results = rules[:, 2].astype(np.int32)

    def apply(self, fragments: RaggedArray) -> np.ndarray:
        """Return the flat ids after all merges. Each merged span holds its new id followed by :data:`GAP` padding."""
        merged = fragments.values.copy()
        starts = fragments.offsets[:-1]
        lengths = fragments.lengths
        for prev_width, width in zip(_WIDTHS, _WIDTHS[1:]):
            bucket_rows = np.flatnonzero((lengths > prev_width) & (lengths <= width))
            for batch in split_by_weight(
                np.full(len(bucket_rows), width), _MATRIX_CELLS
            ):
                rows = bucket_rows[batch]
                positions = concat_ranges(starts[rows], lengths[rows])
                is_token = np.arange(width + 1) < lengths[rows, None]
                matrix = np.full(is_token.shape, GAP, np.int32)
                matrix[is_token] = merged[positions]
                self._merge_rows(matrix)
                merged[positions] = matrix[is_token]
        long_rows = np.flatnonzero(lengths > _WIDTHS[-1])
        pair_ranks = (
            dict(zip(self._pairs.tolist(), range(len(self._pairs))))
            if len(long_rows)
            else {}
        )
        for row in long_rows:
            merged[starts[row] : starts[row] + lengths[row]] = self._merge_long(
                fragments[row].tolist(), pair_ranks
            )
        return merged

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self._pairs.get_indexer((left.astype(np.int64) << 32) + right).astype(
            np.uint32
        )

    def _merge_rows(self, matrix: np.ndarray) -> None:
        """Apply merges in place, one per row per iteration. Each row ends in ``GAP``, so merges never cross rows."""
        width, ids = matrix.shape[1], matrix.reshape(-1)
        next_pos = np.arange(1, len(ids) + 1)
        prev_pos = np.arange(-1, len(ids) - 1)
        next_pos[-1] = 0
        ranks = np.full(len(ids), _NO_RANK, np.uint32)
        pair_starts = np.flatnonzero(ids[1:] != GAP)
        ranks[pair_starts] = self._ranks(ids[pair_starts], ids[pair_starts + 1])
        active_rows = np.arange(len(matrix))
        while len(active_rows):
            left = active_rows * width + ranks.reshape(-1, width).take(
                active_rows, axis=0
            ).argmin(axis=1)
            can_merge = ranks[left] != _NO_RANK
            active_rows = active_rows[can_merge]
            left = left[can_merge]
            right = next_pos[left]
            ids[left], ids[right], ranks[right] = (
                self._results[ranks[left]],
                GAP,
                _NO_RANK,
            )
            next_pos[left] = next_pos[right]
            prev_pos[next_pos[left]] = left
            changed = np.concatenate([prev_pos[left], left])
            ranks[changed] = self._ranks(ids[changed], ids[next_pos[changed]])

    def _merge_long(self, fragment: list[int], pair_ranks: dict[int, int]) -> list[int]:
        """Merge one fragment with a heap, in O(n log n)."""
        ids = [*fragment, GAP]
        next_pos = list(range(1, len(ids) + 1))
        prev_pos = list(range(-1, len(ids)))

        def get_rank(left: int) -> int | None:
            return (
                None
                if ids[left] == GAP
                else pair_ranks.get((ids[left] << 32) + ids[next_pos[left]])
            )

        heap = sorted(
            (rank, left)
            for left in range(len(fragment))
            if (rank := get_rank(left)) is not None
        )
        while heap:
            rank, left = heapq.heappop(heap)
            if get_rank(left) != rank:
                continue
            right = next_pos[left]
            ids[left], ids[right] = int(self._results[rank]), GAP
            next_pos[left] = next_pos[right]
            prev_pos[next_pos[left]] = left
            for changed in (prev_pos[left], left):
                if (rank := get_rank(changed)) is not None:
                    heapq.heappush(heap, (rank, changed))
        return ids[:-1]
