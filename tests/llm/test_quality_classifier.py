"""Tests for the quality classifier's held-out accuracy and calibration. The low-quality texts are synthetic."""

import zlib

import numpy as np
import pyarrow as pa
import pytest

from dockwatch.llm import queries
from dockwatch.llm.numerics import sigmoid
from dockwatch.llm.quality_classifier import QualityClassifier
from dockwatch.llm.quality_classifier.network import Network, fit_temperature
from dockwatch.llm.quality_classifier.vectors import EMBEDDING_DIM, WordVectors
from dockwatch.llm.tables import LABELS
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    read_rows,
    with_conflicting_columns,
    write_corpus,
)
from tests.support.rows import assert_rows, make_df, collect_tuples

TEXTS = [
    generate_text(seed, 40).replace(" ", "$$ " if seed % 4 == 0 else " ")
    for seed in range(120)
]
TRUE_LABELS = [(seed, int(seed % 4 > 0), None) for seed in range(120)]


def is_held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 3 == 1


def test_word_vectors_reflect_shared_context_regardless_of_partitioning(spark):
    corpus_df = documents(
        spark, enumerate(["the cat sleeps", "the dog sleeps", "we sing loudly", None])
    )
    vectors = WordVectors.fit(corpus_df.coalesce(1))
    cat, dog, sing = vectors.pool(pa.array(["cat", "dog", "sing"]))[:, :EMBEDDING_DIM]
    assert cat @ dog > cat @ sing + 0.4
    assert np.array_equal(
        vectors.table, WordVectors.fit(corpus_df.repartition(3)).table
    )


def test_network_learns_nonlinear_decision_boundary():
    features = np.random.default_rng(3).normal(size=(3000, 2))
    labels = (features.prod(axis=1) > 0).astype(float)
    probabilities = Network(features[:2000], labels[:2000]).probabilities(
        features[2000:]
    )
    assert np.mean((probabilities >= 0.5) == labels[2000:]) > 0.93


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(4)
    logits = rng.normal(0, 2, 20_000)
    labels = (rng.random(20_000) < sigmoid(logits)).astype(float)
    assert fit_temperature(3 * logits, labels) == pytest.approx(3, rel=0.06)


def test_handles_edge_case_rows_and_labels(spark):
    edge_case_rows = [
        (500 + i, text)
        for i, text in enumerate([*EDGE_CASE_TEXTS, generate_text(1, 100_000)])
    ]
    corpus_df = with_conflicting_columns(
        documents(
            spark, [*enumerate(TEXTS), *edge_case_rows, (1, TEXTS[1]), (None, TEXTS[0])]
        )
    )
    labels_df = make_df(
        spark,
        LABELS,
        [*TRUE_LABELS[:80], (1, 1, 0), (2, None, None), (None, 0, 0), (9999, 0, 0)],
    )
    scores = collect_tuples(
        QualityClassifier.fit(corpus_df, labels_df, max_examples=70).score(corpus_df),
        "doc_id",
        "score",
    )
    scores_by_id = dict(scores)
    assert len(scores) == corpus_df.count() and all(
        0 <= score <= 1 for _, score in scores
    )
    assert [round(scores_by_id[doc_id]) for doc_id in range(120)] == [
        label for _, label, _ in TRUE_LABELS
    ]
    assert scores_by_id[500] == pytest.approx(scores_by_id[501]) and scores_by_id[
        None
    ] == pytest.approx(scores_by_id[0])
    assert set(
        collect_tuples(
            QualityClassifier.fit(corpus_df, labels_df.limit(0)).score(corpus_df),
            "score",
        )
    ) == {(0.5,)}


def test_held_out_labels_do_not_affect_scores(spark, tmp_path_factory):
    flipped_labels = [
        (doc_id, label ^ is_held_out(doc_id)) for doc_id, label, _ in TRUE_LABELS
    ]
    true_folder, flipped_folder = (
        write_corpus(
            tmp_path_factory.mktemp("corpus"), documents=enumerate(TEXTS), labels=labels
        )
        for labels in (TRUE_LABELS, flipped_labels)
    )
    assert_rows(
        queries.quality_scores(spark, flipped_folder),
        collect_tuples(queries.quality_scores(spark, true_folder)),
    )


def test_held_out_accuracy_on_sample(spark, sample):
    labels = {
        doc_id: label
        for doc_id, label in read_rows(sample, "labels", "doc_id", "quality")
        if label is not None
    }
    rows = collect_tuples(queries.quality_scores(spark, sample))
    for doc_id, held_out, score, predicted in rows:
        assert held_out == is_held_out(doc_id) and predicted == (score >= 0.5)
    true_labels, scores = np.array(
        [(labels[row[0]], row[2]) for row in rows if row[1] and row[0] in labels]
    ).T
    assert np.mean((scores >= 0.5) != true_labels) < 0.5 * np.mean(true_labels == 0)
    assert abs(scores.mean() - true_labels.mean()) < 0.05
