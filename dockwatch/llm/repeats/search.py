"""Substring deduplication that shards a corpus to co-locate identical windows in one small index.

1. A window's *anchor* is its minimizer (the shorter substring with the lowest hash), so identical
   windows have identical anchors. Consecutive windows with the same anchor form a *fragment*.
2. Anchors are counted across the corpus. A fragment with a unique anchor can't repeat and is not shuffled.
3. The other fragments are deduplicated within each block and partitioned by anchor. The windows of a hot
   anchor are partitioned individually by their own hash, so a frequent passage doesn't cause skew.
4. Each shard indexes its earlier fragments and matches the later ones against them.
5. The matches are shuffled back to their source blocks and removed from the documents.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from dockwatch.llm.arrays import (
    CACHE_VALUES,
    GOLDEN_RATIO_64,
    RaggedArray,
    reduce_windows,
    run_start_indices,
    merge_intervals,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    run_start_mask,
    find_true_runs,
    split_by_weight,
    hash_windows,
)
from dockwatch.llm.blocks import CorpusBlocks, KeyCounter, assign_partitions
from dockwatch.llm.parcels import SCHEMA, RecordBatchCodec
from dockwatch.llm.repeats.fm_index import FMIndex
from dockwatch.llm.repeats.run_length_index import RunLengthIndex
from dockwatch.llm.words import Words

# A match flags ``count`` windows starting at ``first`` as repeats. If ``twin`` is not ``_NO_DUPLICATE``,
# they instead inherit the repeat status of the windows starting at ``twin``.
_MATCH_FIELDS = {"first": np.uint32, "count": np.uint32, "twin": np.uint32}
_NO_DUPLICATE = np.iinfo(np.uint32).max

# Matches found locally in a block are shuffled along with its fragments. Fragment records have no ``count``.
_FRAGMENT_FIELDS = {
    "key": np.uint32,
    "doc_id": np.int64,
    "place": np.uint32,
    "block": np.int32,
    **_MATCH_FIELDS,
}

_RESULT_SCHEMA = "doc_id long, n_units long, n_removed long, spans array<struct<start: long, end: long>>, kept binary"

_UPPER_32_BITS_MASK = np.uint64(0xFFFFFFFF00000000)
_INDEX_SYMBOLS = 1 << 18
_SLICE_BYTES = 1 << 24


class Bytes:
    """A byte-level view of a batch of texts, with the same interface as :class:`Words`."""

    def __init__(self, texts: RaggedArray) -> None:
        self._data = texts.values
        self.offsets = texts.offsets

    def byte_ranges(
        self, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        return starts, ends

    def symbols(self) -> np.ndarray:
        return self._data

    hashes = symbols


class _Fragments(NamedTuple):
    """Runs of ``count`` windows starting at ``first``, with their anchor's position and hash key."""

    first: np.ndarray
    count: np.ndarray
    anchor: np.ndarray
    key: np.ndarray

    def take(self, rows: np.ndarray | slice) -> _Fragments:
        return _Fragments(*(column[rows] for column in self))


class _Block:
    """One block's documents as a single array of units (bytes or words)."""

    def __init__(self, search: RepeatSearch, rows: pa.Table) -> None:
        self._search, self._rows = search, rows
        self._texts = RaggedArray.of_bytes(rows["text"])
        self._units = search.units(self._texts)
        self._doc_ids = rows["doc_id"].fill_null(np.iinfo(np.int64).max).to_numpy()

    def fragments(self) -> _Fragments:
        """Group all of the block's windows into fragments."""
        window = self._search.window
        anchor_size = self._search.anchor
        hashes = self._units.hashes()
        offsets = self._units.offsets
        is_boundary = np.zeros(len(hashes) + 1, bool)
        is_boundary[offsets] = is_boundary[
            np.maximum(offsets[1:] - window + 1, offsets[:-1])
        ] = True
        batches = [_Fragments(*np.empty((3, 0), np.int64), np.empty(0, np.uint64))]
        for base in range(0, len(hashes) - window + 1, CACHE_VALUES):
            ngrams = hash_windows(
                hashes[base : base + CACHE_VALUES + window - 1], anchor_size
            )
            packed = ngrams & _UPPER_32_BITS_MASK | np.arange(
                len(ngrams), dtype=np.uint64
            )
            minimizers = reduce_windows(packed, window - anchor_size + 1, np.minimum)
            starts = np.flatnonzero(
                run_start_mask(minimizers) | is_boundary[base : base + len(minimizers)]
            )
            anchors = (minimizers[starts] & ~_UPPER_32_BITS_MASK).view(np.int64)
            runs = _Fragments(
                base + starts,
                np.diff(starts, append=len(minimizers)),
                base + anchors,
                mix64(ngrams[anchors]),
            )
            batches.append(
                runs.take(
                    runs.first + window <= offsets[self._document_of(runs.first) + 1]
                )
            )
        return _Fragments(*map(np.concatenate, zip(*batches)))

    def dispatch(
        self,
        get_counts: Callable[[np.ndarray], np.ndarray],
        num_shards: int,
        hot_threshold: int,
    ) -> Iterator[dict]:
        """Yield shuffle records for candidate fragments and for matches found locally in the block."""
        fragments = self.fragments()
        counts = get_counts(fragments.key)
        matches = []
        batches = list(
            self._distinct(
                fragments.take((counts > 1) & (counts <= hot_threshold)), matches
            )
        )
        for hot_fragments, _ in self._distinct(
            fragments.take(counts > hot_threshold), matches
        ):
            batches += self._distinct(self._single_windows(hot_fragments), matches)
        for batch, texts in batches:
            doc_ids, positions = self._precedence(batch)
            fields = {
                "key": batch.key,
                "doc_id": doc_ids,
                "place": positions,
                "first": batch.first,
                "text": texts,
            }
            yield fields | {"destination": assign_partitions(batch.key, num_shards)}
        for duplicates, duplicate_of in matches:
            any_shard = np.repeat(
                assign_partitions(duplicates.key.sum(keepdims=True), num_shards),
                len(duplicate_of),
            )
            yield {
                "destination": any_shard,
                "first": duplicates.first,
                "count": duplicates.count,
                "twin": duplicate_of,
            }

    def without_repeats(
        self, positions: np.ndarray, counts: np.ndarray, duplicate_of: np.ndarray
    ) -> pa.Table:
        """Return the block's result rows with repeated spans removed, given all of its matches."""
        offsets = self._units.offsets
        positions = positions.astype(np.int64)
        counts = counts.astype(np.int64)
        confirmed = duplicate_of == _NO_DUPLICATE
        is_repeat = _intervals_to_mask(
            *merge_intervals(positions[confirmed], (positions + counts)[confirmed]),
            offsets[-1],
        )
        duplicates = concat_ranges(positions[~confirmed], counts[~confirmed])
        duplicate_of = concat_ranges(duplicate_of[~confirmed], counts[~confirmed])
        # Propagate twice: a hot fragment's original was split into windows, which may be duplicates themselves.
        for _ in range(2):
            is_repeat[duplicates] = is_repeat[duplicate_of]
        starts, ends = find_true_runs(is_repeat)
        # Insert a one-unit gap between documents so spans aren't merged across document boundaries.
        gaps = self._document_of(starts)
        starts, ends = merge_intervals(
            starts + gaps, ends + gaps + self._search.window - 1
        )
        doc_indices = (
            np.searchsorted(offsets + np.arange(len(offsets)), starts, "right") - 1
        )
        starts = starts - doc_indices
        ends = ends - doc_indices

        span_offsets = np.searchsorted(doc_indices, np.arange(len(offsets)))
        spans = pa.StructArray.from_arrays(
            [starts - offsets[doc_indices], ends - offsets[doc_indices]],
            ["start", "end"],
        )
        is_removed = _intervals_to_mask(
            *self._units.byte_ranges(starts, ends), len(self._texts.values)
        )
        return pa.table(
            {
                "doc_id": self._rows["doc_id"],
                "n_units": np.diff(offsets),
                "n_removed": np.diff(lengths_to_offsets(ends - starts)[span_offsets]),
                "spans": pa.ListArray.from_arrays(span_offsets, spans),
                "kept": self._texts.keep(~is_removed).to_binary(),
            }
        )

    def _document_of(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self._units.offsets, positions, "right") - 1

    def _precedence(self, fragments: _Fragments) -> np.ndarray:
        """Return sort keys for identical windows: document ID, then anchor position (0 unless ``within_documents``)."""
        doc_indices = self._document_of(fragments.first)
        positions = (
            fragments.anchor - self._units.offsets[doc_indices]
        ) * self._search.within_documents
        return np.stack([self._doc_ids[doc_indices], positions])

    def _distinct(
        self, fragments: _Fragments, matches: list
    ) -> Iterator[tuple[_Fragments, RaggedArray]]:
        """Deduplicate fragments per batch. Yield the earliest with their texts and append the rest to ``matches``."""
        ends = fragments.first + fragments.count + self._search.window - 1
        starts, ends = self._units.byte_ranges(fragments.first, ends)
        for chunk in split_by_weight(ends - starts, _SLICE_BYTES):
            batch = fragments.take(chunk)
            texts = self._texts.cut(starts[chunk], ends[chunk] - starts[chunk])
            encoded = texts.to_binary().dictionary_encode()
            precedence = self._precedence(batch)
            text_ids = encoded.indices.to_numpy()
            order = np.lexsort([*precedence[::-1], text_ids])
            earliest = order[run_start_mask(text_ids[order])]
            duplicates = np.flatnonzero(earliest[text_ids] != np.arange(len(text_ids)))
            originals = earliest[text_ids[duplicates]]
            tied = (precedence[:, duplicates] == precedence[:, originals]).all(axis=0)
            if len(duplicates):
                matches.append(
                    (
                        batch.take(duplicates),
                        np.where(tied, batch.first[originals], _NO_DUPLICATE),
                    )
                )
            yield batch.take(earliest), RaggedArray.of_bytes(encoded.dictionary)

    def _single_windows(self, fragments: _Fragments) -> _Fragments:
        """Explode the fragments into one fragment per window, keyed by a hash of the whole window."""
        starts = concat_ranges(fragments.first, fragments.count)
        hashes = self._units.hashes()
        keys = np.zeros(len(starts), np.uint64)
        for offset in range(self._search.window):
            keys = keys * GOLDEN_RATIO_64 + hashes[starts + offset]
        return _Fragments(
            starts,
            np.ones_like(starts),
            np.repeat(fragments.anchor, fragments.count),
            mix64(keys),
        )


def _intervals_to_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Convert sorted, disjoint intervals to a boolean mask of length ``size``."""
    boundaries = np.column_stack([starts, ends]).reshape(-1)
    return np.repeat(
        np.arange(len(boundaries) + 1) % 2 == 1,
        np.diff(boundaries, prepend=0, append=size),
    )


def _dense_rank_in_group(
    groups: np.ndarray, *columns: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's dense rank by ``columns`` within its group, and the group's max rank. Rows must be sorted."""
    is_group_start = run_start_mask(groups)
    global_ranks = np.cumsum(run_start_mask(groups, *columns))
    ranks = global_ranks - global_ranks[run_start_indices(is_group_start)]
    return ranks, ranks[np.roll(is_group_start, -1)][np.cumsum(is_group_start) - 1]


def _find_representative_rows(
    contents: pa.Array, keys: np.ndarray, ranks: np.ndarray
) -> np.ndarray:
    """Map each sorted row to the row searched in its place. All later duplicates of a fragment share one result."""
    text_ids = contents.dictionary_encode().indices.to_numpy()
    order = np.argsort(text_ids, kind="stable")
    originals = run_start_indices(run_start_mask(text_ids[order], keys[order]))
    is_later = ranks[order] > ranks[order[originals]]
    representatives = np.empty_like(order)
    representatives[order] = order[
        run_start_indices(run_start_mask(is_later) | ~is_later)
    ]
    return representatives


@dataclass(frozen=True)
class RepeatSearch:
    """Finds windows of ``window`` units that duplicate an earlier window, using anchors of ``anchor`` units."""

    units: type[Bytes | Words]
    index: type[RunLengthIndex | FMIndex]
    window: int
    anchor: int
    within_documents: bool

    def run(self, documents: DataFrame, block_bytes: int) -> DataFrame:
        """Return each document's unit count, removed unit count, removed spans and remaining bytes."""
        if self.window < 2:
            raise ValueError("A repeat must be at least two units long")
        blocks = CorpusBlocks(documents, block_bytes)
        num_shards = blocks.count
        # A fragment is about 100 bytes, so at this threshold one anchor can at most double its shard's size.
        hot_threshold = max(blocks.total_bytes // num_shards // 100, 2)
        key_counter = KeyCounter(blocks)
        fragment_codec = RecordBatchCodec(blocks.routes, **_FRAGMENT_FIELDS)
        match_codec = RecordBatchCodec(blocks.routes, **_MATCH_FIELDS)

        def dispatch_fragments(
            block: int, rows: pa.Table, key_counts: pa.Table
        ) -> pa.Table:
            batches = [
                *_Block(self, rows).dispatch(
                    *key_counter.counters(key_counts), num_shards, hot_threshold
                )
            ]
            batches = batches or [{"destination": np.empty(0, np.int64)}]
            return pa.concat_tables(
                fragment_codec.pack(block, block=block, **records)
                for records in batches
            )

        def find_matches(shard_key: tuple, packed: pa.Table) -> pa.Table:
            field_names = ("block", *_MATCH_FIELDS, "key", "doc_id", "place", "text")
            block_ids, starts, counts, duplicate_of, *fragments = fragment_codec.unpack(
                packed, *field_names
            )
            rows, offsets, lengths = self._search_shard(
                np.flatnonzero(counts == 0), *fragments
            )
            shard_id = shard_key[0].as_py()
            is_match = counts > 0
            new_matches = match_codec.pack(
                shard_id,
                block_ids[rows],
                first=starts[rows] + offsets,
                count=lengths,
                twin=_NO_DUPLICATE,
            )
            forwarded = match_codec.pack(
                shard_id,
                block_ids[is_match],
                first=starts[is_match],
                count=counts[is_match],
                twin=duplicate_of[is_match],
            )
            return pa.concat_tables([new_matches, forwarded])

        def remove_repeats(_: int, rows: pa.Table, packed: pa.Table) -> pa.Table:
            return _Block(self, rows).without_repeats(
                *match_codec.unpack(packed, *_MATCH_FIELDS)
            )

        key_counts = key_counter.take(
            blocks, lambda rows: [_Block(self, rows).fragments().key]
        )
        shards = fragment_codec.deliver(
            blocks.map_with(key_counts, dispatch_fragments, SCHEMA)
        )
        return blocks.map_rows(
            match_codec.deliver(shards.applyInArrow(find_matches, SCHEMA)),
            remove_repeats,
            _RESULT_SCHEMA,
        )

    def _search_shard(
        self,
        rows: np.ndarray,
        keys: np.ndarray,
        doc_ids: np.ndarray,
        positions: np.ndarray,
        texts: RaggedArray,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the row, start offset and length of each run of windows that also occur in an earlier row."""
        rows = rows[np.lexsort([positions[rows], doc_ids[rows], keys[rows]])]
        ranks, max_ranks = _dense_rank_in_group(
            keys[rows], doc_ids[rows], positions[rows]
        )
        rows = rows[max_ranks > 0]
        ranks = ranks[max_ranks > 0]
        contents = texts.to_binary().take(rows)
        representatives, inverse = np.unique(
            _find_representative_rows(contents, keys[rows], ranks), return_inverse=True
        )
        units = self.units(RaggedArray.of_bytes(contents.take(representatives)))
        fragments = RaggedArray(units.symbols(), units.offsets)
        starts, ends = find_true_runs(
            self._repeated_windows(
                fragments, keys[rows[representatives]], ranks[representatives]
            )
        )
        runs = RaggedArray(
            np.arange(len(starts)), np.searchsorted(starts, fragments.offsets)
        ).take(inverse)
        offsets = starts - fragments.offsets[fragments.owner_of(starts)]
        return rows[runs.owners()], offsets[runs.values], (ends - starts)[runs.values]

    def _repeated_windows(
        self, fragments: RaggedArray, keys: np.ndarray, ranks: np.ndarray
    ) -> np.ndarray:
        """Flag the start of each window that also occurs in a lower-ranked fragment with the same key.

        As in a merge sort, adjacent ranks are paired, the later is matched against an index of the
        earlier, and the pair is merged into one rank. Fragments containing only repeats are dropped.
        """
        is_repeat = np.zeros(len(fragments.values), bool)
        active = np.arange(len(fragments))
        lengths = fragments.lengths
        unmatched_counts = lengths - self.window + 1
        while len(active):
            ranks, max_ranks = _dense_rank_in_group(keys[active], ranks)
            paired = np.flatnonzero(ranks | 1 <= max_ranks)
            paired = paired[np.argsort(ranks[paired] >> 1, kind="stable")]
            bounds = np.append(
                np.flatnonzero(
                    run_start_mask(keys[active[paired]], ranks[paired] >> 1)
                ),
                len(paired),
            )
            for chunk in split_by_weight(
                np.diff(lengths_to_offsets(lengths[active[paired]])[bounds]),
                _INDEX_SYMBOLS,
            ):
                batch = paired[bounds[chunk.start] : bounds[chunk.stop]]
                matched_rows, starts = self._match_pairs(
                    fragments, active[batch], ranks[batch]
                )
                np.subtract.at(unmatched_counts, matched_rows[~is_repeat[starts]], 1)
                is_repeat[starts] = True
            still_active = (unmatched_counts[active] > 0) & (max_ranks > 1)
            active = active[still_active]
            ranks = ranks[still_active] >> 1
        return is_repeat

    def _match_pairs(
        self, fragments: RaggedArray, rows: np.ndarray, ranks: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Match odd-ranked rows against even-ranked rows, and return each match's row and position.

        Each pair of ranks gets a disjoint alphabet, so all pairs can share one index without cross-pair matches.
        """
        is_odd = ranks & 1 == 1
        pair_ids = (ranks >> 1) - (ranks.min() >> 1)

        def remap_symbols(mask: np.ndarray) -> RaggedArray:
            subset = fragments.take(rows[mask])
            if not pair_ids.any():
                return subset
            return RaggedArray(
                subset.values * (pair_ids.max() + 1)
                + np.repeat(pair_ids[mask], subset.lengths),
                subset.offsets,
            )

        patterns = remap_symbols(is_odd)
        starts = self.index(remap_symbols(~is_odd)).match_starts(patterns, self.window)
        pattern_indices = patterns.owner_of(starts)
        matched_rows = rows[is_odd][pattern_indices]
        return (
            matched_rows,
            fragments.offsets[matched_rows]
            + starts
            - patterns.offsets[pattern_indices],
        )
