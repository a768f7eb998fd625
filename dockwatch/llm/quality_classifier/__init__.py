"""Score text quality with pooled random-indexing vectors and a small neural network.

A score depends only on the document's full text. Null text is treated as empty. Rows are scored
independently without a shuffle, so duplicate rows and null ids are preserved, and ``score``
overwrites an input column of that name. Null labels are ignored and multiple labels for a document
are averaged. With no labels, every score is 0.5. Empty input produces an empty result.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockwatch.llm.batches import with_derived_columns
from dockwatch.llm.quality_classifier.network import Network
from dockwatch.llm.quality_classifier.vectors import POOLED_SIZE, WordVectors
from dockwatch.llm.sampling import sample_by_hash


def is_held_out() -> Column:
    """Flag a deterministic third of the ids as the holdout set for evaluation. Null ids are never held out."""
    return (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1)


@dataclass(frozen=True)
class QualityClassifier:
    """Word vectors and a network over their pooled features. The model is about 8 MB regardless of corpus size."""

    vectors: WordVectors
    network: Network

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        label_col: str = "quality",
        max_examples: int = 20_000,
        seed: int = 0,
    ) -> QualityClassifier:
        """Fit the vectors on all documents and the network on up to ``max_examples`` labelled ones, sampled by hash."""
        vectors = WordVectors.fit(documents, seed)

        def pool_to_bytes(texts: pa.Array) -> list[list[bytes]]:
            return [[row.tobytes() for row in vectors.pool(texts)]]

        targets = (
            labels.dropna(subset=["doc_id", label_col])
            .groupBy("doc_id")
            .agg(F.avg(label_col).alias("target"))
        )
        sampled_targets = F.broadcast(
            sample_by_hash(targets, max_examples, "doc_id", F.lit(seed))
        )
        training_documents = documents.select("doc_id", "text").join(
            sampled_targets, "doc_id"
        )
        pooled = with_derived_columns(
            training_documents,
            "text",
            "pooled binary",
            pool_to_bytes,
            keep_source=False,
        )
        examples = (
            pooled.distinct()
            .orderBy(F.xxhash64("doc_id", "pooled"))
            .limit(max_examples)
            .collect()
        )
        features = np.frombuffer(
            b"".join(row.pooled for row in examples), np.float32
        ).reshape(-1, POOLED_SIZE)
        return cls(
            vectors, Network(features, np.array([row.target for row in examples]), seed)
        )

    def score(self, documents: DataFrame) -> DataFrame:
        """Replace the ``text`` column with ``score``, the predicted probability of label 1."""

        def score_batch(texts: pa.Array) -> list[np.ndarray]:
            return [self.network.probabilities(self.vectors.pool(texts))]

        return with_derived_columns(
            documents, "text", "score double", score_batch, keep_source=False
        )
