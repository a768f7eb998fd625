"""Tests for the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
import re
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from dockwatch.llm import queries
from dockwatch.llm.blocks import MAX_FAN_OUT_SETTING
from dockwatch.llm.jaccard import (
    Similarity,
    drop_near_duplicates,
    similarity_components,
)
from dockwatch.llm.jaccard.components import connected_components
from dockwatch.llm.jaccard.signatures import Signatures
from dockwatch.llm.jaccard.verification import CandidateVerifier
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    generate_text,
    read_rows,
    with_conflicting_columns,
    split_words,
)
from tests.support.rows import assert_rows, collect_tuples


def shingles(text, width):
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    return {
        " ".join(words[start : start + width])
        for start in range(max(len(words) - width, 0) + 1)
    } - {""}


def find_similar_pairs(shingle_sets, threshold_percent):
    for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2):
        overlap = len(a & b)
        if a and 100 * overlap >= threshold_percent * (len(a) + len(b) - overlap):
            yield i, j


def brute_force_clusters(rows, similarity):
    shingle_sets = [shingles(text, similarity.shingle_words) for _, text in rows]
    labels = np.arange(len(rows))
    for i, j in find_similar_pairs(shingle_sets, similarity.percent):
        labels[labels == labels[i]] = labels[j]
    ids_by_label = defaultdict(list)
    for (doc_id, _), label in zip(rows, labels):
        ids_by_label[label] += [] if doc_id is None else [doc_id]
    return [
        (doc_id, len(shingle_set), min(ids_by_label[label], default=None))
        for (doc_id, _), shingle_set, label in zip(rows, shingle_sets, labels)
    ]


def make_edge_case_texts():
    """Generate near-threshold variants, chained edits, growing prefixes, shared boilerplate, duplicates and edge cases."""
    rng = random.Random(4)
    base = generate_text("base", 120)
    boilerplate = generate_text("boilerplate", 80)
    chain = [generate_text("chain", 150)]
    for seed in range(25):
        chain.append(apply_random_edits(chain[-1], seed, 2))
    texts = [
        *chain,
        *(apply_random_edits(base, seed, rng.randint(1, 4)) for seed in range(120)),
    ]
    texts += [
        " ".join(generate_text("prefix", 70).split()[:size])
        for size in (*range(1, 30), 33, 36, 41, 50, 55, 70)
    ]
    texts += [
        f"{boilerplate} {generate_text(seed, rng.randint(0, 30))}" for seed in range(60)
    ] + [generate_text("copy", 40)] * 30
    texts += [
        apply_random_edits(
            generate_text(seed // 2, 20 + seed // 2 * 7),
            seed,
            seed % 2 * (1 + seed // 16),
        )
        for seed in range(100)
    ]
    texts += [*EDGE_CASE_TEXTS * 2, "ONE", "one two", "One\n two ", "é a b", "É a b"]
    texts += [generate_text("long", 8000), generate_text("long", 7600)]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    "similarity",
    [Similarity(3, 90), Similarity(5, 80), Similarity(1, 50), Similarity(2, 100)],
)
def test_signatures_have_no_false_negatives(similarity):
    texts = [text for text in make_edge_case_texts() if len(text or "") < 1200][:330]
    ((_, shingle_sets),) = similarity.hashed_sets(pa.chunked_array([texts]))
    signatures = Signatures(shingle_sets, similarity)

    def make_count_lookup(keys):
        counts = Counter(keys.tolist())
        return lambda query_keys: np.array(
            [counts[key] for key in query_keys.tolist()], np.int64
        )

    posting_lists = defaultdict(set)
    for row, key in zip(
        *signatures.listings(make_count_lookup(signatures.probe_keys()[1]))
    ):
        posting_lists[key].add(row)
    probes = zip(
        *signatures.cheapest_probes(make_count_lookup(signatures.index_keys()[1]))
    )
    candidates = {
        (min(row, other), max(row, other))
        for row, key in probes
        for other in posting_lists[key]
    }
    similar_pairs = set(
        find_similar_pairs(
            [shingles(text, similarity.shingle_words) for text in texts],
            similarity.percent,
        )
    )
    assert similar_pairs and similar_pairs <= candidates
    # Half of all pairs share many unigrams, so only longer shingles can be selective here.
    assert similarity.shingle_words == 1 or len(candidates) < len(texts) ** 2 / 6
    assert {row for pair in similar_pairs for row in pair} <= set(
        signatures.may_link(make_count_lookup(signatures.subsets))
    )


@pytest.mark.parametrize(
    ("similarity", "block_bytes"),
    [(Similarity(3, 90), 150_000), (Similarity(5, 80), 1 << 22)],
)
def test_components_match_brute_force_on_edge_cases(
    spark, settings, similarity, block_bytes
):
    settings({MAX_FAN_OUT_SETTING: 8})
    id_edge_cases = [
        (5, generate_text("same id", 30)),
        (None, generate_text("copy", 40)),
        *[(None, "only null ids")] * 2,
    ]
    rows = [*enumerate(make_edge_case_texts()), *id_edge_cases]
    components_df = similarity_components(
        with_conflicting_columns(documents(spark, rows)), similarity, block_bytes
    )
    assert_rows(components_df, brute_force_clusters(rows, similarity))


def test_finds_similar_pairs_missed_by_pivots(spark, monkeypatch):
    pivot_links = CandidateVerifier.pivot_links
    monkeypatch.setattr(
        CandidateVerifier,
        "pivot_links",
        lambda *args: pivot_links(*args).filter("node % 3 = 0"),
    )
    rows = list(enumerate(make_edge_case_texts()))
    assert_rows(
        similarity_components(documents(spark, rows), block_bytes=60_000),
        brute_force_clusters(rows, Similarity()),
    )


def test_tiling_splits_large_pivot_groups_and_packs_small_ones(spark, monkeypatch):
    monkeypatch.setattr(CandidateVerifier, "_verify", lambda _, members_df: members_df)
    pivot_by_node = {node: 0 for node in range(1, 2000)} | {
        node: -node for node in range(2000, 4000)
    }
    rows = [(pivot, node, 0.0, 100, True) for node, pivot in pivot_by_node.items()]
    rows += [(pivot, pivot, 1.0, 100, False) for pivot in set(pivot_by_node.values())]
    entries_df = spark.createDataFrame(
        rows, "list long, node long, centrality double, bytes long, probes boolean"
    )
    verifier = CandidateVerifier(
        spark.createDataFrame([], "node long, text string"),
        Similarity(),
        600_000,
        chunk_bytes=10_000,
    )
    tile_sizes = Counter(collect_tuples(verifier.pivot_links(entries_df), "tile"))
    assert (
        len(tile_sizes) == 40
        and max(tile_sizes.values()) < 300
        and tile_sizes.total() <= len(rows) + len(tile_sizes)
    )


def test_deduplication_keeps_one_row_per_cluster_and_preserves_columns(spark):
    text = generate_text(1, 100)
    other_text = generate_text(2, 100)
    at_threshold, below_threshold = (
        " ".join(generate_text(3, 14).split()[:size]) for size in (12, 10)
    )
    expected = [
        (1, text),
        (2, other_text),
        (3, None),
        (4, None),
        (5, ""),
        (6, generate_text(3, 14)),
        (8, below_threshold),
        (None, "no id"),
    ]
    duplicates = [
        (1, text),
        (2, apply_random_edits(text, 1, 1)),
        (None, text),
        (7, at_threshold),
        (None, "no id"),
    ]
    input_df = with_conflicting_columns(documents(spark, expected + duplicates))
    deduplicated_df = drop_near_duplicates(input_df)
    assert deduplicated_df.columns == input_df.columns
    assert_rows(collect_tuples(deduplicated_df, "doc_id", "text"), expected)


def test_path_and_star_graphs_each_form_one_component(spark):
    edges = (
        [(node, node + 1) for node in range(12)]
        + [(100, leaf) for leaf in range(101, 300)]
        + [(1, 0), (7, 7)]
    )
    members = defaultdict(list)
    for node, component in collect_tuples(
        connected_components(spark.createDataFrame(edges, "node long, other long"))
    ):
        members[component].append(node)
    assert sorted(members.values()) == [list(range(13)), list(range(100, 300))]


def test_near_duplicate_groups_match_brute_force_on_sample(spark, sample):
    expected = brute_force_clusters(
        read_rows(sample, "documents", "doc_id", "text"), Similarity(3, 90)
    )
    assert_rows(queries.near_duplicate_groups(spark, sample), expected)
