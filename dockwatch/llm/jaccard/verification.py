"""Exact verification of candidates from posting lists, without materializing all candidate pairs.

A *tile* is a unit of work that receives a bounded amount of text, each text once, and returns only
edges that merge two of its components. A cluster of near-duplicates is therefore spread over many
tasks, and each tile yields a spanning forest.

In the first pass, a pivot and the texts that probe it form a *star*. Large stars are split into parts,
and the parts are packed into tiles. In the second, texts are hashed into *chunks*, and the tile of
two chunks holds the probing texts of the first and the indexed texts of the second.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockwatch.llm.arrays import RaggedArray, lengths_to_offsets, concat_ranges
from dockwatch.llm.jaccard.signatures import Similarity
from dockwatch.llm.stages import settle, get_shuffle_partitions
from dockwatch.operators.skew import join_group_totals

_MIN_CHUNK_BYTES = 1 << 16

# Keep parts much smaller than a tile, so that hashing distributes them evenly.
_PARTS_PER_TILE = 8


def _find_spanning_edges(tile: pa.Table, similarity: Similarity) -> pa.Table:
    """Compare each probing text with its candidates in other components, and return the edges that merge components."""
    sets = similarity.exact_sets(tile["text"])
    components = tile["component"].to_numpy()
    sizes, labels = sets.lengths, components.copy()
    shared_shingles = sets.keep((np.bincount(sets.values) > 1)[sets.values])
    max_overlap = shared_shingles.lengths
    in_probe = np.zeros(sets.values.max() + 1, bool)

    probe_keys, index_keys = (
        tile[name].combine_chunks() for name in ("probed", "listed")
    )
    key_ids, unique_keys = pd.factorize(index_keys.flatten().to_numpy())
    posting_rows = index_keys.value_parent_indices().to_numpy()[np.argsort(key_ids)]
    postings = RaggedArray(
        posting_rows,
        lengths_to_offsets(np.bincount(key_ids, minlength=len(unique_keys) + 1)),
    )
    probe_ids = pd.Index(unique_keys).get_indexer(
        probe_keys.flatten().to_numpy()
    ) % len(postings)
    probes = RaggedArray(
        probe_ids, lengths_to_offsets(probe_keys.value_lengths().to_numpy())
    )
    list_sizes = postings.lengths

    edges = []
    for row in np.flatnonzero(probes.lengths):
        candidates = posting_rows[
            concat_ranges(postings.offsets[probes[row]], list_sizes[probes[row]])
        ]
        candidates = np.unique(candidates[labels[candidates] != labels[row]])
        candidates = candidates[
            similarity.links(
                np.minimum(max_overlap[row], max_overlap[candidates]),
                sizes[row],
                sizes[candidates],
            )
        ]
        if not len(candidates):
            continue
        in_probe[shared_shingles[row]] = True
        candidate_sets = shared_shingles.take(candidates)
        matches = candidates[
            similarity.links(
                candidate_sets.keep(in_probe[candidate_sets.values]).lengths,
                sizes[row],
                sizes[candidates],
            )
        ]
        in_probe[shared_shingles[row]] = False
        for match_row in matches:
            if labels[match_row] != labels[row]:
                labels[labels == labels[row]] = labels[match_row]
                edges.append((row, match_row))
    endpoints = components[np.array(edges, np.int64).reshape(-1, 2)]
    return pa.table({"node": endpoints[:, 0], "other": endpoints[:, 1]})


class CandidateVerifier:
    """Verifies the candidate pairs implied by posting list entries.

    Each entry has a ``node``, its text size in ``bytes`` and a posting ``list`` key. ``probes`` is true
    if the node probes that list, and false if it is indexed in it.
    """

    def __init__(
        self,
        texts: DataFrame,
        similarity: Similarity,
        total_bytes: int,
        chunk_bytes: int,
    ) -> None:
        self._texts = texts.select("node", "text")
        self._similarity = similarity
        bytes_per_partition = max(
            total_bytes // get_shuffle_partitions(texts), _MIN_CHUNK_BYTES
        )
        self._chunk_bytes = min(chunk_bytes, bytes_per_partition)
        self._chunk_count = math.ceil(total_bytes / self._chunk_bytes)

    def pivot_links(self, entries: DataFrame) -> DataFrame:
        """Return verified edges between each probing text and the pivot (most central text) of each list it probes."""
        pivot = F.max_by(F.struct("node", "bytes"), "centrality").alias("central")
        pairs = (
            join_group_totals(
                entries.where("probes"),
                entries.where("NOT probes").groupBy("list").agg(pivot),
                ["list"],
            )
            .selectExpr(
                "node", "central.node AS pivot", "bytes + central.bytes AS bytes"
            )
            .where(F.col("node") != F.col("pivot"))
        )
        endpoints = F.array(
            F.struct("node", F.lit(True).alias("probes")),
            F.struct(F.col("pivot").alias("node"), F.lit(False).alias("probes")),
        )
        tiled = self._tiles_by_star(settle(pairs.distinct(), "stars")).select(
            "tile", "pivot", F.inline(endpoints)
        )
        members = tiled.groupBy("tile", "node").agg(*self._lists_by_role("pivot"))
        return self._verify(members.withColumn("component", F.col("node")))

    def remaining_links(self, entries: DataFrame) -> DataFrame:
        """Return verified edges between components, from all candidates whose ``component`` differs.

        Most of a posting list is already in its pivot's component, and only has to be compared with the
        chunks that contain *outliers*, the texts outside that component.
        """
        is_probe, chunk = F.col("probes"), F.col("chunk")
        list_stats = entries.groupBy("list").agg(
            F.max_by("component", F.when(~is_probe, F.col("centrality"))).alias("main"),
            (
                (F.min("component") < F.max("component"))
                & F.max(is_probe)
                & ~F.min(is_probe)
            ).alias("mixed"),
            F.count("*").alias("length"),
        )
        entries = settle(
            join_group_totals(entries, list_stats.where("mixed"), ["list"]),
            "mixed-lists",
        )
        entries = entries.join(self._chunks_by_family(entries), "node")
        is_outlier = F.col("component") != F.col("main")
        cases = [
            is_probe & is_outlier,
            is_probe & ~is_outlier,
            ~is_probe & is_outlier,
            ~is_probe & ~is_outlier,
        ]
        candidate_filters = [
            ~is_probe,
            ~is_probe & is_outlier,
            is_probe,
            is_probe & is_outlier,
        ]
        chunks = entries.groupBy("list").agg(
            F.array(
                *(
                    F.sort_array(F.collect_set(F.when(case, chunk)))
                    for case in candidate_filters
                )
            ).alias("chunks")
        )
        candidate_chunks = F.coalesce(
            *(F.when(case, F.col("chunks")[index]) for index, case in enumerate(cases))
        )
        nodes = (
            join_group_totals(entries, chunks, ["list"])
            .where(F.size(candidate_chunks) > 0)
            .groupBy("node", "component", "chunk")
            .agg(
                *self._lists_by_role("list"),
                F.flatten(F.collect_set(F.when(is_probe, candidate_chunks))).alias(
                    "to_probe"
                ),
                F.flatten(F.collect_set(F.when(~is_probe, candidate_chunks))).alias(
                    "probed_by"
                ),
            )
        )
        tiles = F.array_union(
            F.transform("to_probe", lambda other: self._tile(chunk, other)),
            F.transform("probed_by", lambda other: self._tile(other, chunk)),
        )
        return self._verify(
            nodes.select(
                F.explode(tiles).alias("tile"), "node", "component", "probed", "listed"
            )
        )

    def _tiles_by_star(self, pairs: DataFrame) -> DataFrame:
        """Assign each pair a ``tile``. A pivot is shuffled once per part of its star rather than once per pair."""
        tile_bytes = 2 * self._chunk_bytes
        tile_count = math.ceil((pairs.agg(F.sum("bytes")).first()[0] or 1) / tile_bytes)
        part_counts = pairs.groupBy("pivot").agg(
            F.ceil(_PARTS_PER_TILE * F.sum("bytes") / tile_bytes).alias("parts")
        )
        tile = F.pmod(
            F.xxhash64("pivot", F.pmod(F.xxhash64("node"), F.col("parts"))),
            F.lit(tile_count),
        )
        return join_group_totals(pairs, part_counts, ["pivot"]).withColumn("tile", tile)

    def _chunks_by_family(self, entries: DataFrame) -> DataFrame:
        """Assign each node a ``chunk``, co-locating the outliers of each component in few chunks.

        If hashed independently, each outlier would replicate the whole component to another tile.
        """
        group_cols = ["family", "belongs"]
        nodes = (
            entries.groupBy("node", "component", "bytes")
            .agg(F.max_by("main", F.struct("length", "main")).alias("family"))
            .withColumn("belongs", F.col("component") == F.col("family"))
        )
        part_counts = nodes.groupBy(group_cols).agg(
            F.ceil(2 * F.sum("bytes") / self._chunk_bytes).alias("parts")
        )
        chunk = F.pmod(
            F.xxhash64(*group_cols, F.pmod(F.xxhash64("node"), F.col("parts"))),
            F.lit(self._chunk_count),
        )
        return settle(
            join_group_totals(nodes, part_counts, group_cols).select(
                "node", chunk.alias("chunk")
            ),
            "chunks",
        )

    def _verify(self, members: DataFrame) -> DataFrame:
        similarity = self._similarity
        tiles = members.join(self._texts, "node").groupBy("tile")
        return tiles.applyInArrow(
            lambda tile: _find_spanning_edges(tile, similarity), "node long, other long"
        )

    def _tile(self, probe_chunk: Column, index_chunk: Column) -> Column:
        return (probe_chunk * self._chunk_count + index_chunk).alias("tile")

    @staticmethod
    def _lists_by_role(column: str) -> list[Column]:
        roles = {"probed": F.col("probes"), "listed": ~F.col("probes")}
        return [
            F.collect_set(F.when(role, F.col(column))).alias(name)
            for name, role in roles.items()
        ]
