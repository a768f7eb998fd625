"""Build word vectors with random indexing (Kanerva, Kristoferson and Holst 2000).

Every word has a sparse random *index vector*, and its *context vector* is the sum of the index
vectors of its neighbours throughout the corpus. Words are hashed into a fixed number of buckets, so
the size of the embedding table is independent of the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from dockwatch.llm.arrays import RaggedArray, run_start_mask
from dockwatch.llm.batches import iter_chunk_slices
from dockwatch.llm.words import Words, is_white_space

NUM_HASH_BUCKETS = 1 << 15
EMBEDDING_DIM = 64
POOLED_SIZE = 2 * EMBEDDING_DIM + 3

_NONZEROS = 4
_NUM_SHARDS = 256


def _hash_words_to_buckets(texts: pa.Array) -> RaggedArray:
    """Return the hash bucket of each word in each text. A run of ASCII punctuation counts as a separate word."""
    text_bytes = RaggedArray.of_bytes(texts)
    values = text_bytes.values
    is_word_byte = (
        (values >= 0x80)
        | ((values | 0x20) - np.uint8(ord("a")) < 26)
        | (values - np.uint8(ord("0")) < 10)
    )
    words = Words(text_bytes, (~is_white_space(values)).view(np.uint8) + is_word_byte)
    return RaggedArray(
        (words.hashes() % np.uint64(NUM_HASH_BUCKETS)).view(np.int64), words.offsets
    )


def _build_index_vectors(seed: int) -> np.ndarray:
    """Return the nonzero dimensions of each bucket's index vector. Their values alternate between 1 and -1."""
    shuffled = np.random.default_rng(seed).permuted(
        np.tile(np.arange(EMBEDDING_DIM, dtype=np.uint8), (NUM_HASH_BUCKETS, 1)), axis=1
    )
    return shuffled[:, :_NONZEROS].T.copy()


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)


@dataclass(frozen=True)
class WordVectors:
    """An embedding table with one row per hash bucket: the sum of its L2-normalised context and index vectors."""

    table: np.ndarray

    @classmethod
    def fit(cls, documents: DataFrame, seed: int = 0) -> WordVectors:
        """Aggregate context vectors over all texts. Integer sums make the result independent of partitioning."""
        nonzero_dims = _build_index_vectors(seed)

        def sum_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            sums = np.zeros(NUM_HASH_BUCKETS * EMBEDDING_DIM, np.int64)
            has_rows = False
            for texts in (
                batch["text"][chunk]
                for batch in batches
                for chunk in iter_chunk_slices(batch["text"])
            ):
                word_buckets = _hash_words_to_buckets(texts)
                has_rows = True
                right_indices = np.flatnonzero(~run_start_mask(word_buckets.owners()))
                left = word_buckets.values[right_indices - 1]
                right = word_buckets.values[right_indices]
                # Sort the pairs to improve CPU cache locality during accumulation.
                pairs = np.sort(
                    np.append(
                        left * NUM_HASH_BUCKETS + right, right * NUM_HASH_BUCKETS + left
                    ).astype(np.uint32)
                ).astype(np.int64)
                row_offsets = pairs // NUM_HASH_BUCKETS * EMBEDDING_DIM
                neighbours = pairs % NUM_HASH_BUCKETS
                for i, dimensions in enumerate(nonzero_dims):
                    np.add.at(sums, row_offsets + dimensions[neighbours], (-1) ** i)
            if has_rows:
                shards = RaggedArray(
                    sums, np.linspace(0, len(sums), _NUM_SHARDS + 1, dtype=np.int64)
                ).to_binary()
                yield pa.record_batch({"slab": np.arange(_NUM_SHARDS), "sums": shards})

        def merge_partial_sums(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            totals = {}
            for batch in batches:
                for shard_id, sums in zip(
                    batch["slab"].to_pylist(), batch["sums"].to_pylist()
                ):
                    totals[shard_id] = totals.get(shard_id, 0) + np.frombuffer(
                        sums, np.int64
                    )
            for shard_id, sums in totals.items():
                yield pa.record_batch({"slab": [shard_id], "sums": [sums.tobytes()]})

        schema = "slab long, sums binary"
        partial_sums = documents.select("text").mapInArrow(sum_contexts, schema)
        totals = partial_sums.repartition("slab").mapInArrow(merge_partial_sums, schema)
        context_vectors, index_vectors = np.zeros(
            (2, NUM_HASH_BUCKETS, EMBEDDING_DIM), np.float32
        )
        for shard_id, sums in totals.collect():
            context_vectors.reshape(_NUM_SHARDS, -1)[shard_id] = np.frombuffer(
                sums, np.int64
            )
        for i, dimensions in enumerate(nonzero_dims):
            index_vectors[np.arange(NUM_HASH_BUCKETS), dimensions] = (-1) ** i
        return cls(_l2_normalize(context_vectors) + _l2_normalize(index_vectors))

    def pool(self, texts: pa.Array) -> np.ndarray:
        """Return the mean and standard deviation of each text's word vectors, plus three count-based features.

        These are the fraction of hashed words equal to the one two positions earlier, and log1p of the total and distinct counts.
        """
        word_buckets = _hash_words_to_buckets(texts)
        pooled = np.zeros((len(texts), POOLED_SIZE), np.float32)
        text_bucket_keys = (
            word_buckets.owners() * NUM_HASH_BUCKETS + word_buckets.values
        )
        unique_keys, counts = np.unique(text_bucket_keys, return_counts=True)
        unique_buckets = RaggedArray(
            unique_keys % NUM_HASH_BUCKETS,
            np.searchsorted(unique_keys, np.arange(len(texts) + 1) * NUM_HASH_BUCKETS),
        )
        term_frequencies = RaggedArray(
            (counts / word_buckets.lengths[unique_keys // NUM_HASH_BUCKETS]).astype(
                np.float32
            ),
            unique_buckets.offsets,
        )
        means = pooled[:, :EMBEDDING_DIM]
        stds = pooled[:, EMBEDDING_DIM:-3]
        for i in range(len(texts)):
            vectors = self.table.take(unique_buckets[i], axis=0)
            means[i] = term_frequencies[i] @ vectors
            stds[i] = term_frequencies[i] @ np.square(vectors, out=vectors)
        stds[:] = np.sqrt(np.maximum(stds - means**2, 0))
        repeat_counts = np.bincount(
            text_bucket_keys[2:][text_bucket_keys[2:] == text_bucket_keys[:-2]]
            // NUM_HASH_BUCKETS,
            minlength=len(texts),
        )
        pooled[:, -3] = repeat_counts / np.maximum(word_buckets.lengths, 1)
        pooled[:, -2], pooled[:, -1] = np.log1p(word_buckets.lengths), np.log1p(
            unique_buckets.lengths
        )
        return pooled
