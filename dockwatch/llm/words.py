"""Vectorized tokenization of texts into word byte ranges. Words are delimited by ASCII whitespace."""

from __future__ import annotations

import numpy as np

from dockwatch.llm.arrays import (
    CACHE_VALUES,
    GOLDEN_RATIO_64,
    RaggedArray,
    mix64,
    lengths_to_offsets,
    concat_ranges,
)

_PREFIX_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)


def is_white_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of ASCII whitespace bytes: space, and tab through carriage return."""
    return (data == 0x20) | (data - np.uint8(0x09) <= 0x0D - 0x09)


def lower_ascii(texts: RaggedArray) -> RaggedArray:
    """Lowercase A to Z, leaving all other bytes unchanged."""
    is_upper = texts.values - np.uint8(ord("A")) < 26
    return RaggedArray(
        texts.values + is_upper.view(np.uint8) * np.uint8(ord("a") - ord("A")),
        texts.offsets,
    )


class Words:
    """Word boundaries for a batch of texts.

    Word ``i`` spans bytes ``starts[i]:ends[i]``, and text ``t`` contains words ``offsets[t]:offsets[t + 1]``.
    ``classes`` optionally gives each byte a character class (0 for whitespace); words then end where the class changes.
    """

    def __init__(self, texts: RaggedArray, classes: np.ndarray | None = None) -> None:
        classes = ~is_white_space(texts.values) if classes is None else classes
        in_word = classes.astype(bool, copy=False)
        is_boundary = np.ones(len(classes) + 1, bool)
        is_boundary[1:-1] = classes[1:] != classes[:-1]
        is_boundary[texts.offsets] = True
        self._data = texts.values
        self.starts = np.flatnonzero(is_boundary[:-1] & in_word)
        self.ends = np.flatnonzero(is_boundary[1:] & in_word) + 1
        self.offsets = np.searchsorted(self.starts, texts.offsets)

    def byte_ranges(
        self, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Convert half-open word index ranges to byte ranges."""
        return self.starts[starts], self.ends[ends - 1]

    def symbols(self) -> np.ndarray:
        """Dictionary-encode the words as small integer IDs. IDs are only comparable within this batch."""
        if not len(self.starts):
            return np.empty(0, np.int32)
        words_and_gaps = RaggedArray(
            self._data, np.column_stack([self.starts, self.ends]).reshape(-1)
        ).to_binary()
        return (
            words_and_gaps.take(np.arange(0, len(words_and_gaps), 2))
            .dictionary_encode()
            .indices.to_numpy()
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word that is stable across tasks, reading eight bytes at a time."""
        padded = np.append(self._data, np.zeros(8, np.uint8))
        uint64_view = np.ndarray(len(self._data), "<u8", padded, strides=(1,))

        def hash_at(starts: np.ndarray, remaining: np.ndarray) -> np.ndarray:
            return mix64(
                (uint64_view[starts] & _PREFIX_BYTE_MASKS[np.minimum(remaining, 8)])
                + remaining.view(np.uint64) * GOLDEN_RATIO_64
            )

        hashes = np.empty(len(self.starts), np.uint64)
        for chunk_start in range(0, len(hashes), CACHE_VALUES):
            chunk = slice(chunk_start, chunk_start + CACHE_VALUES)
            starts, lengths = self.starts[chunk], self.ends[chunk] - self.starts[chunk]
            hashes[chunk] = hash_at(starts, lengths)
            long_words = np.flatnonzero(lengths > 8)
            tail_counts = (lengths[long_words] - 1) >> 3
            word_indices = np.repeat(long_words, tail_counts)
            byte_offsets = 8 * concat_ranges(np.ones_like(tail_counts), tail_counts)
            tail_hashes = hash_at(
                starts[word_indices] + byte_offsets,
                lengths[word_indices] - byte_offsets,
            )
            hashes[chunk_start + long_words] += np.add.reduceat(
                tail_hashes, lengths_to_offsets(tail_counts)[:-1]
            )
        return hashes
