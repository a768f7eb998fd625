"""Deduplicate passages across a corpus with compressed full-text indexes, keeping the first occurrence.

Both operators are exact: hashes only assign passages to shards, and each shard's index compares the
passages themselves. Duplicates are detected in the original input, before anything is removed.

They read ``doc_id`` and ``text``, ignore all other columns, and return one row per input row. Null
text is treated as empty, and long texts are never truncated. A null ``doc_id`` sorts last. Rows
with the same ``doc_id`` don't count as earlier than each other, so duplicate rows get identical
results. Empty input gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockwatch.llm.repeats.fm_index import FMIndex
from dockwatch.llm.repeats.run_length_index import RunLengthIndex
from dockwatch.llm.repeats.search import Bytes, RepeatSearch
from dockwatch.llm.words import Words

BLOCK_BYTES = 6 << 20


def remove_repeated_bytes(
    documents: DataFrame, min_bytes: int = 50, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Remove every substring of ``min_bytes`` bytes that also occurs in a document with a smaller id.

    Matches come from a :class:`RunLengthIndex`. The result has ``doc_id``, ``n_bytes``, ``n_removed``,
    ``spans`` (the maximal removed byte ranges) and ``kept`` (the remaining UTF-8 bytes). ``kept`` is binary
    because a span can end inside a multi-byte character.
    """
    search = RepeatSearch(
        Bytes,
        RunLengthIndex,
        min_bytes,
        max(1, min_bytes * 3 // 5),
        within_documents=False,
    )
    return search.run(documents, block_bytes).withColumnRenamed("n_units", "n_bytes")


def remove_repeated_words(
    documents: DataFrame, min_words: int = 20, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Remove every sequence of ``min_words`` words that also starts at an earlier position, even in the same document.

    Matches come from an :class:`FMIndex` and ignore the whitespace between words. The result has
    ``doc_id``, ``n_words``, ``n_removed``, ``spans`` (the maximal removed word ranges) and ``kept``
    (the remaining text). Whitespace outside the spans is preserved.
    """
    search = RepeatSearch(
        Words, FMIndex, min_words, max(1, min_words * 2 // 5), within_documents=True
    )
    deduplicated = search.run(documents, block_bytes).withColumnRenamed(
        "n_units", "n_words"
    )
    return deduplicated.withColumn("kept", F.col("kept").cast("string"))
