"""Tests for each pipeline stage on a synthetic corpus with known cases, and for every query on empty tables."""

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from dockwatch.llm import bpe, queries
from dockwatch.llm.__main__ import main
from dockwatch.llm.tables import DOCUMENTS
from tests.llm.support import (
    apply_random_edits,
    generate_text,
    with_conflicting_columns,
    write_corpus,
)
from tests.support.rows import assert_rows, make_df, collect_tuples

ITEM = generate_text("item", 30)
ORIGINAL = generate_text("original", 200)
LONG = generate_text("long", 30_000)
CONTACT_TEMPLATE = f"{generate_text('contact', 40)} {{}} or {{}}"

CLEAN_DOCS = {
    1: ORIGINAL,
    2: generate_text(2, 12),
    3: f"{ORIGINAL[:600]} {generate_text(3, 100)}",
    4: LONG,
    None: generate_text("no id", 50),
}
LOW_QUALITY_DOCS = {
    0: "too short",
    10: None,
    11: "",
    12: "again " * 50,
    13: generate_text(13, 60).replace(" ", "### "),
}
DUPLICATE_DOCS = {
    20: ORIGINAL,
    21: apply_random_edits(ORIGINAL, 1, 2),
    22: apply_random_edits(LONG, 2, 100),
}
CONTAMINATED_DOCS = {
    30: f"{generate_text(30, 50)} {ITEM} {generate_text(-30, 5)}",
    31: f"{generate_text(31, 90)} {apply_random_edits(ITEM, 3, 1).title()}",
}
PII_DOCS = {40: CONTACT_TEMPLATE.format("kim@example.org", "+1 (415) 555-0134")}
REDACTED_DOCS = {40: CONTACT_TEMPLATE.format("[EMAIL]", "[PHONE]")}


def to_document_rows(texts_by_id):
    return [
        (doc_id, text, None, "web", None if text is None else len(text))
        for doc_id, text in texts_by_id.items()
    ]


@pytest.fixture(scope="module")
def corpus(tmp_path_factory):
    rows = to_document_rows(
        CLEAN_DOCS | LOW_QUALITY_DOCS | DUPLICATE_DOCS | CONTAMINATED_DOCS | PII_DOCS
    ) + to_document_rows({2: CLEAN_DOCS[2]})
    return write_corpus(
        tmp_path_factory.mktemp("corpus"), documents=rows, benchmark=[(1, ITEM)]
    )


@pytest.fixture(scope="module")
def no_corpus(tmp_path_factory):
    return write_corpus(tmp_path_factory.mktemp("no-corpus"))


def test_each_stage_affects_only_targeted_documents(spark, corpus, monkeypatch):
    outputs = []
    original_settle = corpus_pipeline.settle

    def capture_stage_output(df, name):
        outputs.append(original_settle(df, name))
        return outputs[-1]

    monkeypatch.setattr(corpus_pipeline, "settle", capture_stage_output)
    encoded_df = corpus_pipeline.run(spark, corpus)
    assert all(output.columns == DOCUMENTS.columns for output in outputs[:-1])
    assert_rows(
        outputs[0],
        to_document_rows(CLEAN_DOCS | DUPLICATE_DOCS | CONTAMINATED_DOCS | PII_DOCS)
        + to_document_rows({2: CLEAN_DOCS[2]}),
    )
    assert_rows(outputs[1], to_document_rows(CLEAN_DOCS | CONTAMINATED_DOCS | PII_DOCS))
    assert_rows(outputs[2], to_document_rows(CLEAN_DOCS | PII_DOCS))
    assert_rows(outputs[3], to_document_rows(CLEAN_DOCS | REDACTED_DOCS))

    reference_tokenizer = Tokenizer.from_file(
        str(bpe.tokenizer_file(bpe.WORD_TOKENIZER))
    )
    expected = {
        doc_id: reference_tokenizer.encode(text).ids
        for doc_id, text in (CLEAN_DOCS | REDACTED_DOCS).items()
    }
    assert dict(collect_tuples(encoded_df, "doc_id", "token_ids")) == expected


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_nulls_and_conflicting_columns(spark, corpus, name, stage):
    null_rows = [(None,) * 5, (None,) * 5, (1, "", None, None, 0)]
    result_df = stage(
        spark, with_conflicting_columns(make_df(spark, DOCUMENTS, null_rows)), corpus
    )
    if name == "bpe":
        assert collect_tuples(result_df, "n_tokens") == [(0,)] * 3
    else:
        assert_rows(result_df, [] if name == "quality_rules" else null_rows)


@pytest.mark.parametrize("query", [*queries.QUERIES, corpus_pipeline.run])
def test_query_returns_no_rows_for_empty_tables(spark, no_corpus, query):
    assert query(spark, no_corpus).collect() == []


def test_cli_writes_query_result_to_parquet(spark, corpus, tmp_path):
    main(["benchmark_leaks", "--folder", corpus, "--output", f"{tmp_path}/leaks"])
    assert collect_tuples(
        spark.read.parquet(f"{tmp_path}/leaks").filter("contaminated"), "doc_id"
    ) == [(30,), (31,)]
