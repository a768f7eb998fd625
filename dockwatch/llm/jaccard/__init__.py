"""An exact Jaccard self-join on word shingles, returned as connected components.

1. Prefilter: count segment subsets across the corpus to prune documents that cannot match any other.
2. Candidate generation: index the subsets of each remaining distinct text, and their one-deletion
   neighbourhoods. A second count gives the posting list sizes, so each text can probe the cheapest lists.
3. Verification: compare candidates on their exact shingles, first against each posting list's pivot,
   which connects most near-duplicates, then wherever two candidates are still in different components.

Null or blank texts have no words and never match; long texts are never truncated. Duplicate rows
match each other, but rows that only share an id don't. If the smallest id of a component has several
texts, their digests break the tie. A null ``doc_id`` is never the id of a component that has a
non-null one. Other columns are ignored, and an empty input gives an empty result.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockwatch.llm.arrays import mix64
from dockwatch.llm.blocks import CorpusBlocks, KeyCounter
from dockwatch.llm.jaccard.components import connected_components, relabel
from dockwatch.llm.jaccard.signatures import Signatures, Similarity
from dockwatch.llm.jaccard.verification import CandidateVerifier
from dockwatch.llm.stages import settle
from dockwatch.operators.skew import join_group_totals

__all__ = ["Similarity", "drop_near_duplicates", "similarity_components"]

BLOCK_BYTES = 6 << 20


def _digest(text: Column) -> Column:
    return F.unhex(F.sha2(text, 256))


def _prefilter_documents(
    documents: DataFrame, similarity: Similarity, block_bytes: int
) -> DataFrame:
    """Return each row's ``doc_id`` and ``n_shingles``, with ``text`` and ``digest`` null unless it may have a match."""
    blocks = CorpusBlocks(documents, block_bytes)
    key_counter = KeyCounter(blocks)

    def extract_subset_keys(rows: pa.Table) -> list[np.ndarray]:
        batches = similarity.hashed_sets(rows["text"])
        return [
            np.concatenate(
                [Signatures(sets, similarity).subsets for _, sets in batches]
            )
        ]

    def prefilter_block(_: int, rows: pa.Table, counts: pa.Table) -> pa.Table:
        (subset_counts,) = key_counter.counters(counts)
        sizes = np.zeros(len(rows), np.int64)
        is_candidate = np.zeros(len(rows), bool)
        for row_slice, sets in similarity.hashed_sets(rows["text"]):
            sizes[row_slice] = sets.lengths
            is_candidate[
                row_slice.start + Signatures(sets, similarity).may_link(subset_counts)
            ] = True
        is_candidate |= (rows["copies"].to_numpy() > 1) & (sizes > 0)
        texts = pc.if_else(is_candidate, rows["text"], None)
        return pa.table({"doc_id": rows["doc_id"], "n_shingles": sizes, "text": texts})

    prefiltered = blocks.map_rows(
        key_counter.take(blocks, extract_subset_keys),
        prefilter_block,
        "doc_id long, n_shingles long, text string",
    )
    return settle(prefiltered.withColumn("digest", _digest(F.col("text"))), "screened")


def _build_posting_entries(blocks: CorpusBlocks, similarity: Similarity) -> DataFrame:
    """Return each text's probe entries, and its index entries for posting lists that another text might probe."""
    key_counter = KeyCounter(blocks, least_counts=(1, 1))

    def extract_keys(rows: pa.Table) -> list[np.ndarray]:
        batches = (
            Signatures(sets, similarity)
            for _, sets in similarity.hashed_sets(rows["text"])
        )
        return list(
            map(
                np.concatenate,
                zip(
                    *(
                        (batch.index_keys()[1], batch.probe_keys()[1])
                        for batch in batches
                    )
                ),
            )
        )

    def build_entries(_: int, rows: pa.Table, counts: pa.Table) -> pa.Table:
        (list_sizes, probe_counts), entries = key_counter.counters(counts), []
        for row_slice, sets in similarity.hashed_sets(rows["text"]):
            signatures = Signatures(sets, similarity)
            nodes = rows["doc_id"][row_slice].to_numpy()
            # Break ties with a tiny hash-based offset, so that all posting lists choose the same pivot among tied nodes.
            centrality = (
                signatures.centrality(list_sizes, len(nodes)) + mix64(nodes) / 2.0**80
            )
            sizes = (
                pc.binary_length(rows["text"][row_slice]).to_numpy().astype(np.int64)
            )
            keys_by_role = {
                False: signatures.listings(probe_counts),
                True: signatures.cheapest_probes(list_sizes),
            }
            for is_probe, (row_ids, keys) in keys_by_role.items():
                columns = {
                    "list": keys.view(np.int64),
                    "node": nodes[row_ids],
                    "centrality": centrality[row_ids],
                }
                entries.append(
                    pa.table(
                        columns
                        | {
                            "bytes": sizes[row_ids],
                            "probes": np.full(len(row_ids), is_probe),
                        }
                    )
                )
        return pa.concat_tables(entries)

    schema = "list long, node long, centrality double, bytes long, probes boolean"
    return settle(
        blocks.map_with(key_counter.take(blocks, extract_keys), build_entries, schema),
        "entries",
    )


def _find_text_components(
    prefiltered: DataFrame, similarity: Similarity, block_bytes: int
) -> DataFrame:
    """Map each candidate text's ``digest`` to ``first``, its component's canonical row as ``(doc_id, digest)``."""
    candidates = prefiltered.filter(F.col("digest").isNotNull())
    distinct = candidates.groupBy("digest").agg(
        F.min("doc_id").alias("doc_id"), F.first("text").alias("text")
    )
    texts = settle(
        distinct.withColumn("node", F.monotonically_increasing_id()), "texts"
    )
    # Use smaller sizes because these blocks generate several keys per shingle, and a tile holds two chunks.
    blocks = CorpusBlocks(
        texts.select(F.col("node").alias("doc_id"), "text"), block_bytes // 4
    )
    verifier = CandidateVerifier(
        texts, similarity, blocks.total_bytes, block_bytes // 2
    )

    entries = _build_posting_entries(blocks, similarity)
    pivot_labels = connected_components(verifier.pivot_links(entries))
    cross_edges = verifier.remaining_links(
        relabel(
            entries.withColumn("component", F.col("node")), "component", pivot_labels
        )
    )
    labelled = texts.select("digest", "doc_id", F.col("node").alias("component"))
    labelled = relabel(
        relabel(labelled, "component", pivot_labels),
        "component",
        connected_components(cross_edges),
    )
    canonical = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "digest")).alias(
        "first"
    )
    with_canonical = join_group_totals(
        labelled, labelled.groupBy("component").agg(canonical), ["component"]
    )
    return settle(with_canonical.select("digest", "first"), "firsts")


def similarity_components(
    documents: DataFrame,
    similarity: Similarity = Similarity(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id in its connected component."""
    prefiltered = _prefilter_documents(documents, similarity, block_bytes)
    candidates = prefiltered.join(
        _find_text_components(prefiltered, similarity, block_bytes), "digest"
    )
    singletons = prefiltered.filter(F.col("digest").isNull()).selectExpr(
        "doc_id", "n_shingles", "doc_id AS component_id"
    )
    return singletons.union(candidates.select("doc_id", "n_shingles", "first.doc_id"))


def drop_near_duplicates(
    documents: DataFrame,
    similarity: Similarity = Similarity(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Keep only the row with the smallest id in each component, preserving all its columns."""

    def build_row_key(digest: Column) -> Column:
        return F.concat_ws(":", "doc_id", F.hex(digest)).alias("row")

    prefiltered = _prefilter_documents(documents, similarity, block_bytes)
    candidates = prefiltered.join(
        _find_text_components(prefiltered, similarity, block_bytes), "digest"
    )
    is_canonical = F.col("doc_id").eqNullSafe(F.col("first.doc_id")) & (
        F.col("digest") == F.col("first.digest")
    )
    key_stats = candidates.groupBy(build_row_key(F.col("digest"))).agg(
        F.max(is_canonical).alias("stays"), F.count("*").alias("times")
    )
    duplicate_keys = settle(
        key_stats.filter("NOT stays OR times > 1").select("row", "stays"), "surplus"
    )
    keyed = documents.select(
        build_row_key(_digest(F.col("text"))), F.struct("*").alias("document")
    )
    # If the canonical row is itself duplicated, each task deduplicates its own copies before the shuffle.
    deduplicated = keyed.join(
        duplicate_keys.filter("stays"), "row", "left_semi"
    ).dropDuplicates(["row"])
    return (
        keyed.join(duplicate_keys, "row", "left_anti")
        .union(deduplicated)
        .select("document.*")
    )
