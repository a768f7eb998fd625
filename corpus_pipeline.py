"""Corpus pipeline from raw documents to token ids: filter, deduplicate, decontaminate, redact and encode.

Each stage takes the Spark session, the previous stage's output, and the input table directory.
All but the last return only the columns of the documents schema. The first stage filters out
null and blank texts; if later stages receive one, they pass it through, and the last encodes it as
empty. Nulls in other columns are preserved, text is never truncated, and empty input gives empty output.
Duplicate rows are processed identically, except in the second stage, which deduplicates them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockwatch.llm import bpe, decontamination, jaccard, pii, quality_rules
from dockwatch.llm.stages import settle
from dockwatch.llm.tables import BENCHMARK, DOCUMENTS, open_corpus, prepare_session


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the standard quality policy. Duplicate rows get the same result."""
    prepare_session(spark)
    return quality_rules.drop_rejected(DOCUMENTS.conform(docs))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates (five-word shingles, Jaccard threshold 0.8), keeping the smallest id."""
    prepare_session(spark)
    return jaccard.drop_near_duplicates(
        DOCUMENTS.conform(docs), jaccard.Similarity(shingle_words=5, percent=80)
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a passage from the benchmark table in ``sf_dir``."""
    return decontamination.drop_contaminated(
        DOCUMENTS.conform(docs), open_corpus(spark, sf_dir).read(BENCHMARK)
    )


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars``. No rows are dropped."""
    prepare_session(spark)
    redacted = pii.redact(DOCUMENTS.conform(docs), pii.fit_span_model(docs))
    return DOCUMENTS.conform(redacted.withColumn("n_chars", F.length("text")))


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its ``token_ids``, the token count and a SHA-256 hash of the decoded text."""
    prepare_session(spark)
    codec = bpe.BytePairCodec(bpe.tokenizer_file(bpe.WORD_TOKENIZER))
    decoded = bpe.decode(bpe.encode(DOCUMENTS.conform(docs), codec), codec)
    summary_columns = {
        "n_tokens": F.size("token_ids").cast("long"),
        "decoded_sha256": F.sha2("decoded", 256),
    }
    return decoded.withColumns(summary_columns).drop("decoded")


STAGES = [
    ("quality_rules", keep_good_documents),
    ("jaccard_join", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("pii", redact_personal_data),
    ("bpe", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result in the shared directory."""
    docs = open_corpus(spark, sf_dir).documents(DOCUMENTS)
    for name, stage in STAGES:
        docs = settle(stage(spark, docs, sf_dir), name)
    return docs
