"""Detect benchmark contamination in documents using approximate matching with a q-gram lemma filter.

If a passage of ``m`` characters aligns to a text with at most ``k`` edits, the two share at least
``m + 1 - q * (k + 1)`` q-grams, all within ``k + 1`` adjacent diagonals of the alignment matrix
(Jokinen and Ukkonen 1991; Rasmussen, Stoye and Myers 2006). Shared q-grams are therefore counted in
overlapping diagonal bands, and only bands that reach this threshold are aligned. The filter has no
false negatives.

Texts are lowercased before comparison, and each run of non-alphanumeric characters is collapsed to
one space. Texts are never truncated. Null text is treated as empty and has no matches, and an empty
benchmark matches nothing. Documents are processed independently without a shuffle: duplicate rows
and null ids are preserved, empty input gives empty output, and other columns pass through. Each
benchmark row is searched independently and reported under its ``item_id``, even if that id is
duplicated or null.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockwatch.llm.arrays import (
    CACHE_VALUES,
    RaggedArray,
    lengths_to_offsets,
    concat_ranges,
    run_start_mask,
    split_by_weight,
    hash_windows,
)
from dockwatch.llm.batches import with_derived_columns, decode_texts
from dockwatch.scratch import materialize

_LEAKS_SCHEMA = "array<struct<item_id: long, start: long, end: long, edits: int>>"

_SPACE = ord(" ")

# A code point reserved for internal use. Texts are separated by a run of it that is longer than the
# maximum edit distance, so no match can span two texts.
_BOUNDARY_SENTINEL = 0xFFFF


@dataclass(frozen=True)
class LeakRule:
    """Matching thresholds for contamination detection.

    A document leaks an item if it contains one of the item's passages with at most ``error_rate``
    edits per character. Each item is split into passages of ``passage_chars`` (about 13 words) that
    start every ``stride`` characters and cover the whole item. A shorter item is a single passage,
    with its edits capped so that two q-grams stay intact. Items shorter than ``min_chars`` are
    ignored because they can match by chance.
    """

    passage_chars: int = 80
    stride: int = 16
    error_rate: float = 0.075
    q: int = 10
    min_chars: int = 25

    def __post_init__(self) -> None:
        if (
            not 2 * self.q <= self.min_chars <= self.passage_chars
            or not 0 < self.stride <= self.passage_chars
        ):
            raise ValueError(
                "Expected 2 * q <= min_chars <= passage_chars and 0 < stride <= passage_chars"
            )
        if self.edits(self.passage_chars) < int(self.passage_chars * self.error_rate):
            raise ValueError(
                "This error rate leaves too few whole q-grams; choose a smaller q"
            )

    def edits(self, lengths: np.ndarray | int) -> np.ndarray:
        """Return the maximum edit distance allowed for each passage length."""
        return np.minimum(np.int64(lengths * self.error_rate), lengths // self.q - 2)

    def shared_grams(self, lengths: np.ndarray) -> np.ndarray:
        """Return the q-gram lemma's lower bound on shared q-grams for each passage length."""
        return lengths + 1 - self.q * (self.edits(lengths) + 1)


def _build_normalization_table() -> np.ndarray:
    """Build a lookup table from each Basic Multilingual Plane code point to its normalized form."""
    table = np.array(
        [
            ord(char.lower()[0]) if char.isalnum() else _SPACE
            for char in map(chr, range(_BOUNDARY_SENTINEL))
        ]
    )
    return np.append(table, _BOUNDARY_SENTINEL).astype(np.uint32)


def _find_candidate_bands(bin_keys: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
    """Return the bands (pairs of adjacent diagonal bins) whose hit count reaches the threshold.

    Each key packs an item or passage index into the high 32 bits and a diagonal bin into the low 32 bits.
    """
    bin_keys = np.sort(bin_keys)
    min_hits = int(thresholds.min())
    candidates = bin_keys[: max(len(bin_keys) - min_hits + 1, 0)]
    bands = np.unique(candidates[bin_keys[min_hits - 1 :] - candidates <= 1])
    return bands[
        np.searchsorted(bin_keys, bands + 2) - np.searchsorted(bin_keys, bands)
        >= thresholds[bands >> 32]
    ]


class BenchmarkIndex:
    """An inverted q-gram index over the passages of a set of benchmark items."""

    def __init__(
        self, item_ids: Sequence[int | None], texts: Sequence[str], rule: LeakRule
    ) -> None:
        self._rule = rule
        self._item_ids = list(item_ids)
        self._folding = _build_normalization_table()
        self._budget = int(rule.edits(rule.passage_chars))
        self._bin_bits = self._budget.bit_length()
        self._chars, keep_mask, text_starts = self._normalize(texts)
        alnum_positions = np.flatnonzero(
            (self._chars != _SPACE) & (self._chars != _BOUNDARY_SENTINEL)
        )
        bounds = np.append(
            np.searchsorted(np.flatnonzero(keep_mask)[alnum_positions], text_starts),
            len(alnum_positions),
        )

        passages = []
        for item in np.flatnonzero(np.diff(bounds)):
            item_start, item_end = (
                alnum_positions[bounds[item]],
                alnum_positions[bounds[item + 1] - 1] + 1,
            )
            length = min(item_end - item_start, rule.passage_chars)
            if length >= rule.min_chars:
                last_start = item_end - length
                passages += [
                    (item, start, length)
                    for start in (
                        *range(item_start, last_start, rule.stride),
                        last_start,
                    )
                ]
        self._items, self._starts, self._lengths = (
            np.array(passages, np.int64).reshape(-1, 3).T
        )
        self._needed = rule.shared_grams(self._lengths)
        self._item_needs = np.full(len(texts), rule.passage_chars)
        self._item_needs[self._items] = self._needed

        self._item_at = np.full(len(self._chars), -1, np.int64)
        gram_counts = self._lengths - rule.q + 1
        self._item_at[concat_ranges(self._starts, gram_counts)] = np.repeat(
            self._items, gram_counts
        )
        positions = np.flatnonzero(self._item_at >= 0)
        gram_hashes = hash_windows(self._chars, rule.q)[positions]
        order = np.argsort(gram_hashes)
        is_run_start = run_start_mask(gram_hashes[order])
        self._grams = pd.Index(gram_hashes[order][is_run_start])
        self._places = RaggedArray(
            positions[order], np.append(np.flatnonzero(is_run_start), len(order))
        )
        # A prefilter on the leading hash bits rejects most q-grams before the exact lookup.
        prefilter_bits = len(self._grams).bit_length() + 3
        self._sieve = np.zeros(1 << prefilter_bits, bool)
        self._sieve_shift = np.uint64(64 - prefilter_bits)
        self._sieve[gram_hashes >> self._sieve_shift] = True

    def find(self, texts: Sequence[str]) -> list[list[dict]]:
        """Return the leaked items for each text.

        Each entry has the code point range spanning the item's matches and their minimum edit distance.
        """
        leaks = [{} for _ in texts]
        chars, keep_mask, text_starts = self._normalize(texts)
        alignments = [
            self._align(chars, bands)
            for bands in self._candidate_bands(chars)
            if len(bands)
        ]
        if alignments:
            passages, ends, edits = map(np.concatenate, zip(*alignments))
            source_positions = np.flatnonzero(keep_mask)
            lengths = self._lengths[passages]
            rows = (
                np.searchsorted(
                    text_starts, source_positions[ends - lengths // 2], "right"
                )
                - 1
            )
            first_offsets, last_offsets = (
                source_positions.take([ends - lengths, ends - 1], mode="clip")
                - text_starts[rows]
            )
            matches = np.column_stack(
                [rows, self._items[passages], first_offsets, last_offsets, edits]
            )
            for row, item, first_offset, last_offset, cost in matches.tolist():
                item_id = self._item_ids[item]
                start = max(first_offset, 0)
                end = min(last_offset + 1, len(texts[row]))
                leak = leaks[row].setdefault(
                    item_id,
                    {"item_id": item_id, "start": start, "end": end, "edits": cost},
                )
                leak.update(
                    start=min(leak["start"], start),
                    end=max(leak["end"], end),
                    edits=min(leak["edits"], cost),
                )
        return [list(leaks_by_item.values()) for leaks_by_item in leaks]

    def _normalize(
        self, texts: Sequence[str]
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the concatenated normalized characters, a mask of retained characters and the original text offsets."""
        separator = chr(_BOUNDARY_SENTINEL) * (self._budget + 1)
        code_points = np.frombuffer(
            separator.join([*texts, ""]).encode("utf-32-le"), "<u4"
        )
        normalized = self._folding.take(code_points, mode="clip")
        np.copyto(normalized, code_points, where=code_points > _BOUNDARY_SENTINEL)
        mask = normalized != _SPACE
        mask[1:] |= mask[:-1]
        return (
            normalized[mask],
            mask,
            lengths_to_offsets(np.fromiter(map(len, texts), np.int64) + len(separator))[
                :-1
            ],
        )

    def _shared_grams(self, chars: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions and ids of the q-grams that also occur in the benchmark."""
        positions, gram_hashes = [], []
        for offset in range(0, len(chars), CACHE_VALUES):
            hashes = hash_windows(
                chars[offset : offset + CACHE_VALUES + self._rule.q - 1], self._rule.q
            )
            candidates = np.flatnonzero(
                self._sieve.take((hashes >> self._sieve_shift).view(np.int64))
            )
            positions.append(offset + candidates)
            gram_hashes.append(hashes[candidates])
        gram_ids = self._grams.get_indexer(np.concatenate(gram_hashes))
        matched = np.flatnonzero(gram_ids >= 0)
        return np.concatenate(positions)[matched], gram_ids[matched]

    def _candidate_bands(self, chars: np.ndarray) -> Iterator[np.ndarray]:
        """Yield batches of bands in which a passage reaches the q-gram threshold.

        Hits are filtered per item first, which leaves few to recount per passage.
        """
        text_positions, gram_ids = self._shared_grams(chars)
        counts = self._places.lengths[gram_ids]
        for batch in split_by_weight(counts, 8 * CACHE_VALUES):
            overlap_end = (
                text_positions[batch.stop - 1] + self._rule.passage_chars + self._budget
            )
            window = slice(batch.start, np.searchsorted(text_positions, overlap_end))
            postings = self._places.take(gram_ids[window]).values
            bins = (
                np.repeat(text_positions[window], counts[window])
                - postings
                + len(self._chars)
            ) >> self._bin_bits
            bin_keys = self._item_at[postings] << 32 | bins
            bands = _find_candidate_bands(bin_keys, self._item_needs)
            candidate_hits = np.flatnonzero(
                pd.Index(bin_keys).isin(np.append(bands, bands + 1))
            )
            postings = postings[candidate_hits]
            bins = bins[candidate_hits]
            first_passage = np.searchsorted(
                self._starts + self._lengths, postings + self._rule.q
            )
            n_passages = (
                np.searchsorted(self._starts, postings, "right") - first_passage
            )
            yield _find_candidate_bands(
                concat_ranges(first_passage, n_passages) << 32
                | np.repeat(bins, n_passages),
                self._needed,
            )

    def _align(
        self, chars: np.ndarray, bands: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Run a banded alignment of each band's full passage.

        Return the passage index, end position and edit distance of each match within the edit limit.
        Edits before the first or after the last shared q-gram can move the alignment outside the band,
        so the band is widened by the maximum edit distance.
        """
        passages = bands >> 32
        band_offsets = np.arange(
            (2 << self._bin_bits) + 2 * self._budget, dtype=np.int16
        )[:, None]
        diagonals = (
            ((bands & 0xFFFFFFFF) << self._bin_bits) - len(self._chars) - self._budget
        )
        costs = np.zeros((len(band_offsets), len(bands)), np.int16)
        matches = []
        for row in range(self._rule.passage_chars):
            positions = self._starts[passages] + row
            next_costs = costs + (
                chars.take(positions + diagonals + band_offsets, mode="wrap")
                != self._chars[positions]
            )
            np.minimum(next_costs[:-1], costs[1:] + 1, out=next_costs[:-1])
            costs = np.minimum.accumulate(next_costs - band_offsets) + band_offsets
            min_costs = costs.min(axis=0)
            lengths = self._lengths[passages]
            within_limit = min_costs <= self._rule.edits(lengths)
            done = within_limit & (lengths == row + 1)
            active = within_limit & (lengths > row + 1)
            matches.append(
                (
                    passages[done],
                    (positions + diagonals)[done] + costs[:, done].argmin(axis=0) + 1,
                    min_costs[done],
                )
            )
            passages = passages[active]
            diagonals = diagonals[active]
            costs = costs[:, active]
        return tuple(map(np.concatenate, zip(*matches)))


def _build_indexes(
    benchmark: DataFrame, rule: LeakRule, index_chars: int
) -> Iterator[BenchmarkIndex]:
    """Stream the benchmark into one or more index shards, each covering at most ``index_chars`` plus one item."""
    item_ids, texts, shard_chars = [], [], 0
    for item_id, text in (
        benchmark.select("item_id", "text").dropna(subset="text").toLocalIterator()
    ):
        if shard_chars >= index_chars:
            yield BenchmarkIndex(item_ids, texts, rule)
            item_ids, texts, shard_chars = [], [], 0
        item_ids.append(item_id)
        texts.append(text)
        shard_chars += len(text) + 1
    yield BenchmarkIndex(item_ids, texts, rule)


def find_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    rule: LeakRule = LeakRule(),
    index_chars: int = 1_000_000,
) -> DataFrame:
    """Add or replace the ``leaks`` column, with one ``(item_id, start, end, edits)`` per matched benchmark item.

    Tasks receive an index of at most ``index_chars`` benchmark characters plus one item. A larger
    benchmark is sharded and requires one pass over the documents per shard.
    """
    df = documents.select(
        F.struct("*").alias("document"),
        "text",
        F.array().cast(_LEAKS_SCHEMA).alias("leaks"),
    )
    df = df.withColumn("document", F.col("document").withField("text", F.lit("")))
    for shard_id, index in enumerate(_build_indexes(benchmark, rule, index_chars)):
        df = _append_leaks(materialize(df, "leaks") if shard_id else df, index)
    document_col = (
        F.col("document")
        .withField("text", F.col("text"))
        .withField("leaks", F.sort_array("leaks"))
    )
    return df.select(document_col.alias("document")).select("document.*")


def _append_leaks(df: DataFrame, index: BenchmarkIndex) -> DataFrame:
    def search_batch(column: pa.Array) -> list[list]:
        return [index.find(decode_texts(column))]

    matches_df = with_derived_columns(
        df, "text", f"found {_LEAKS_SCHEMA}", search_batch, piece_bytes=2 << 20
    )
    return matches_df.select(
        "document", "text", F.array_union("leaks", "found").alias("leaks")
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, rule: LeakRule = LeakRule()
) -> DataFrame:
    """Filter out documents that match any benchmark item. An input column named ``leaks`` is dropped."""
    return (
        find_leaks(documents, benchmark, rule).where(F.size("leaks") == 0).drop("leaks")
    )
