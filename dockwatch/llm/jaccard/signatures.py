"""Shingle sets and partition-based signatures for set similarity joins.

Sets are grouped by size into *bands*, and all sets in a band hash-partition their shingles into the
same *segments*. Two similar sets differ in at most ``H`` shingles. If each segment is allocated 0, 1
or 2 units of a budget of ``H + 1``, then by the pigeonhole principle some segment differs in fewer
shingles than its allocation: its subsets are equal, or equal after one deletion.
See Deng, Li, Wen and Feng (2015).
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa

from dockwatch.llm.arrays import (
    RaggedArray,
    reduce_windows,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    run_start_mask,
    hash_windows,
)
from dockwatch.llm.batches import iter_chunk_slices
from dockwatch.llm.words import Words, lower_ascii

KeyCountFn = Callable[[np.ndarray], np.ndarray]


@dataclass(frozen=True)
class Similarity:
    """Two texts match if their sets of ``shingle_words``-word shingles have a Jaccard index of ``percent`` or more.

    ASCII letters are lowercased first. A text with fewer words forms a single shingle, and a text
    without words has an empty set and never matches.
    """

    shingle_words: int = 5
    percent: int = 80

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "Expected at least one word in a shingle, and a percentage from 1 to 100"
            )

    def links(
        self, overlap: np.ndarray, sizes: np.ndarray, other_sizes: np.ndarray
    ) -> np.ndarray:
        """Return whether sets of these sizes meet the Jaccard threshold, given the size of their intersection."""
        return 100 * overlap >= self.percent * (sizes + other_sizes - overlap)

    def max_difference(self, sizes: np.ndarray, other_sizes: np.ndarray) -> np.ndarray:
        """Return the maximum size of the symmetric difference between matching sets of these sizes."""
        return (100 - self.percent) * (sizes + other_sizes) // (100 + self.percent)

    def band_floors(self, max_size: int) -> np.ndarray:
        """Return the minimum set size of each band. Matching sets are in the same band or in adjacent ones."""
        lower_bounds = [1]
        while lower_bounds[-1] <= max_size:
            lower_bounds.append(lower_bounds[-1] * 100 // min(self.percent, 95) + 1)
        return np.array(lower_bounds)

    def hashed_sets(
        self, texts: pa.ChunkedArray
    ) -> Iterator[tuple[slice, RaggedArray]]:
        """Yield the row slice of each batch of texts, with each text's shingle set as sorted 64-bit hashes."""
        for row_slice in iter_chunk_slices(texts):
            words = Words(lower_ascii(RaggedArray.of_bytes(texts[row_slice])))
            yield row_slice, self._sets(
                RaggedArray(words.hashes(), words.offsets),
                lambda *args: mix64(hash_windows(*args)),
            )

    def exact_sets(self, texts: pa.ChunkedArray) -> RaggedArray:
        """Return each text's shingle set as sorted, collision-free ids, comparable only within this call."""

        def encode_shingles(word_ids: np.ndarray, width: int) -> np.ndarray:
            return reduce_windows(
                word_ids,
                width,
                lambda left, right: pd.factorize(mix64(left << 32 | right))[0],
            )

        words = Words(lower_ascii(RaggedArray.of_bytes(texts)))
        return self._sets(
            RaggedArray(words.symbols().astype(np.int64) + 1, words.offsets),
            encode_shingles,
        )

    def _sets(
        self,
        words: RaggedArray,
        encode_windows: Callable[[np.ndarray, int], np.ndarray],
    ) -> RaggedArray:
        width, lengths = self.shingle_words, words.lengths
        padding = np.where(lengths > 0, np.maximum(width - lengths, 0), 0)
        padded = (
            np.insert(words.values, np.repeat(words.offsets[1:], padding), 0)
            if padding.any()
            else words.values
        )
        counts = np.maximum(lengths + padding - width + 1, 0)
        starts = concat_ranges(lengths_to_offsets(lengths + padding)[:-1], counts)
        shingles = RaggedArray(
            encode_windows(padded, width)[starts], lengths_to_offsets(counts)
        )
        for row in range(len(shingles)):
            shingles[row].sort()
        distinct = run_start_mask(shingles.values)
        distinct[shingles.offsets[:-1][counts > 0]] = True
        return shingles.keep(distinct)


def _to_deletion_keys(keys: np.ndarray) -> np.ndarray:
    """Return the keys under which subsets are indexed as one-deletion neighbours of other subsets."""
    return ~keys


class Signatures:
    """Segment subset signatures for a batch of shingle sets.

    Each set has one *view* in its own band, used for indexing and probing, and a second, probe-only
    view if it can match sets in the band below. A subset's key is the sum of its hashes, salted by band
    and segment, so deleting a shingle just subtracts its hash.
    """

    def __init__(self, sets: RaggedArray, similarity: Similarity) -> None:
        sizes = sets.lengths
        lower_bounds = similarity.band_floors(int(sizes.max(initial=1)))
        bands = np.searchsorted(lower_bounds, sizes, "right") - 1
        nonempty = np.flatnonzero(sizes)
        cross_band = nonempty[
            100 * (lower_bounds[bands[nonempty]] - 1)
            >= similarity.percent * sizes[nonempty]
        ]
        self._rows = np.append(nonempty, cross_band)
        self._indexed = np.arange(len(nonempty) + len(cross_band)) < len(nonempty)
        sizes = sizes[self._rows]
        bands = np.append(bands[nonempty], bands[cross_band] - 1)
        upper_bounds = lower_bounds[bands + 1] - 1
        self._credits = (
            similarity.max_difference(sizes, np.minimum(sizes, upper_bounds)) + 1
        )
        max_match_sizes = np.where(
            self._indexed, sizes * 100 // similarity.percent, upper_bounds
        )
        self._tolerated = similarity.max_difference(sizes, max_match_sizes)

        # Use 25% more segments than allowed differences, so that probing can skip frequent subsets.
        counts = (
            similarity.max_difference(
                upper_bounds, upper_bounds * 100 // similarity.percent
            )
            * 5
            // 4
            + 4
        )
        self._offsets = lengths_to_offsets(counts)
        self._views = np.repeat(np.arange(len(counts)), counts)
        self._shingles = np.append(sets.values, sets.take(cross_band).values)
        high_bits = (self._shingles >> np.uint64(33)).view(np.int64)
        self._segments = np.repeat(self._offsets[:-1], sizes) + (
            high_bits * np.repeat(counts, sizes) >> 31
        )
        self.subsets = mix64(concat_ranges(bands << 32, counts))
        np.add.at(self.subsets, self._segments, self._shingles)

    def may_link(self, subset_counts: KeyCountFn) -> np.ndarray:
        """Return the rows that may have a match. Each unique subset implies a difference from every other set."""
        unique_counts = np.bincount(
            self._views, subset_counts(self.subsets) < 2, len(self._rows)
        )
        return np.unique(self._rows[unique_counts <= self._tolerated])

    def index_keys(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the row and posting list key of each indexed subset and each of its one-deletion neighbours."""
        indexed = self._indexed[self._views]
        segments = np.append(
            np.flatnonzero(indexed), self._segments[indexed[self._segments]]
        )
        keys = np.append(
            self.subsets[indexed],
            _to_deletion_keys(self._deletions()[indexed[self._segments]]),
        )
        return self._rows[self._views[segments]], keys

    def listings(self, probe_counts: KeyCountFn) -> tuple[np.ndarray, np.ndarray]:
        """Return the :meth:`index_keys` that another set could probe, ignoring a set's probes of its own subsets."""
        rows, keys = self.index_keys()
        selected = np.flatnonzero(
            probe_counts(keys)
            > (np.arange(len(keys)) < self._indexed[self._views].sum())
        )
        return rows[selected], keys[selected]

    def probe_keys(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the step and key of every possible probe. Step ``2 * segment + n`` needs ``n + 1`` budget units."""
        exact_steps = 2 * np.arange(len(self.subsets))
        steps = np.concatenate([exact_steps, exact_steps + 1, 2 * self._segments + 1])
        return steps, np.concatenate(
            [self.subsets, _to_deletion_keys(self.subsets), self._deletions()]
        )

    def cheapest_probes(self, list_sizes: KeyCountFn) -> tuple[np.ndarray, np.ndarray]:
        """Greedily allocate each view's budget to the shortest posting lists, and return the rows and keys to probe."""
        steps, keys = self.probe_keys()
        candidate_counts = list_sizes(keys)
        candidate_counts[: len(self.subsets)] -= self._indexed[self._views]
        costs = np.bincount(steps, candidate_counts, 2 * len(self.subsets))
        # A segment's second step can only be selected after its first.
        costs[1::2] = np.maximum(costs[1::2], costs[::2])
        cost_order = np.lexsort([costs, np.repeat(self._views, 2)])
        selected = np.zeros(len(costs), bool)
        selected[cost_order[concat_ranges(2 * self._offsets[:-1], self._credits)]] = (
            True
        )
        probed = np.flatnonzero(selected[steps] & (candidate_counts > 0))
        return self._rows[self._views[steps[probed] // 2]], keys[probed]

    def centrality(self, list_sizes: KeyCountFn, row_count: int) -> np.ndarray:
        """Return the mean posting list size of each row's subsets. The least edited near-duplicate scores highest."""
        means = np.bincount(
            self._views, list_sizes(self.subsets), len(self._rows)
        ) / np.diff(self._offsets)
        return np.bincount(self._rows, means * self._indexed, row_count)

    def _deletions(self) -> np.ndarray:
        return self.subsets[self._segments] - self._shingles
