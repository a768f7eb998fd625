"""Queries that apply each operator to a full table in a corpus folder, reducing long outputs to digests."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dockwatch.llm import (
    bpe,
    chat,
    decontamination,
    html,
    jaccard,
    pii,
    quality_rules,
    repeats,
)
from dockwatch.llm.quality_classifier import QualityClassifier, is_held_out
from dockwatch.llm.tables import (
    BENCHMARK,
    CONVERSATIONS,
    DOCUMENTS,
    LABELS,
    PAGES,
    open_corpus,
)


def _texts(spark: SparkSession, folder: str) -> DataFrame:
    return open_corpus(spark, folder).documents(DOCUMENTS).select("doc_id", "text")


def _read_texts_without_repartition(spark: SparkSession, folder: str) -> DataFrame:
    """Read documents without repartitioning, for operators that start with their own shuffle."""
    return open_corpus(spark, folder).read(DOCUMENTS).select("doc_id", "text")


def _sha256(column: Column | str) -> Column:
    return F.sha2(column, 256)


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded text."""
    codec = bpe.BytePairCodec(bpe.tokenizer_file(bpe.WORD_TOKENIZER))
    return bpe.decode(bpe.encode(_texts(spark, folder), codec), codec).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        _sha256(F.concat_ws(" ", F.col("token_ids").cast("array<string>"))).alias(
            "ids_sha256"
        ),
        _sha256("decoded").alias("decoded_sha256"),
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality metrics, failed rules and outcomes under the base and standard policies."""
    return quality_rules.apply_policy(
        quality_rules.evaluate_rules(_texts(spark, folder))
    ).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        (~quality_rules.BASE.keeps()).alias("base_failed"),
        "kept",
        "failed_rules",
        "policy",
    )


def quality_rule_ablations(spark: SparkSession, folder: str) -> DataFrame:
    """Count the documents and words each policy would keep with each rule removed or added."""
    return quality_rules.compute_rule_ablations(
        quality_rules.evaluate_rules(_texts(spark, folder))
    )


def repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """Remove 50-byte substrings found in earlier documents, returning counts and a digest of the remaining bytes."""
    return repeats.remove_repeated_bytes(
        _read_texts_without_repartition(spark, folder)
    ).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("spans").cast("long").alias("n_spans"),
        _sha256("kept").alias("kept_sha256"),
    )


def repeated_words(spark: SparkSession, folder: str) -> DataFrame:
    """Remove previously seen 20-word sequences, returning counts and a digest of each document's remaining words."""
    single_spaced = F.trim(F.regexp_replace("kept", r"\s(?:\s+|(?<! ))", " "))
    return repeats.remove_repeated_words(
        _read_texts_without_repartition(spark, folder)
    ).select(
        "doc_id", "n_words", "n_removed", _sha256(single_spaced).alias("kept_sha256")
    )


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's PII spans as ``kind:start:end``, with per-kind counts and a digest of its base spans."""

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_base_spans(kind: str) -> Column:
        return (
            F.size(F.filter(base_spans, lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    texts = _texts(spark, folder)
    base_spans = F.filter("spans", lambda span: span.base)
    return pii.find_spans(texts, pii.fit_span_model(texts)).select(
        "doc_id",
        *map(count_base_spans, pii.BASE_KINDS),
        _sha256(format_spans(base_spans)).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def compute_chat_digests(turns: DataFrame) -> DataFrame:
    """Format conversations with the default template, decode them from the ids and masks, and compute digests."""
    chat_format = chat.ChatFormat(
        bpe.BytePairCodec(bpe.tokenizer_file(bpe.BYTE_TOKENIZER))
    )
    return chat.compute_conversation_digests(
        chat.decode_conversations(
            chat.format_conversations(turns, chat_format), chat_format
        )
    )


def chat_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Return digests of each conversation's turns and masked text, decoded from its formatted tokens."""
    return compute_chat_digests(open_corpus(spark, folder).read(CONVERSATIONS))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Flag documents that contain a benchmark passage and list their leaks as ``item_id:start:end:edits``."""
    with_leaks = decontamination.find_leaks(
        _texts(spark, folder), open_corpus(spark, folder).read(BENCHMARK)
    )
    formatted_leaks = F.transform(
        "leaks",
        lambda leak: F.concat_ws(":", leak.item_id, leak.start, leak.end, leak.edits),
    )
    return with_leaks.select(
        "doc_id",
        (F.size("leaks") > 0).alias("contaminated"),
        F.size(F.array_distinct("leaks.item_id")).cast("long").alias("n_items"),
        F.array_join(formatted_leaks, ",").alias("leaks"),
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of every page."""
    pages = open_corpus(spark, folder).documents(PAGES)
    extracted = html.extract_main_text(
        pages, html.fit_content_model(html.label_by_markup(pages))
    )
    return extracted.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's quality with a classifier trained without the labels of the held-out third."""
    texts = _texts(spark, folder)
    labels = open_corpus(spark, folder).read(LABELS)
    scored = QualityClassifier.fit(texts, labels.filter(~is_held_out())).score(texts)
    predicted = (F.col("score") >= 0.5).cast("int")
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted.alias("predicted")
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents into connected components using a Jaccard threshold of 0.9 on three-word shingle sets."""
    similarity = jaccard.Similarity(shingle_words=3, percent=90)
    return jaccard.similarity_components(
        _read_texts_without_repartition(spark, folder), similarity
    )


QUERIES = (
    token_digests,
    personal_data,
    repeated_bytes,
    chat_digests,
    benchmark_leaks,
    page_texts,
    repeated_words,
    quality_scores,
    quality_verdicts,
    quality_rule_ablations,
    near_duplicate_groups,
)
