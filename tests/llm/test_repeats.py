"""Tests for the FM-index, run-length index and repeated passage removal against brute-force references."""

import random
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st

from dockwatch.llm import queries, repeats, sql
from dockwatch.llm.arrays import RaggedArray, lengths_to_offsets
from dockwatch.llm.blocks import MAX_FAN_OUT_SETTING
from dockwatch.llm.repeats.fm_index import FMIndex
from dockwatch.llm.repeats.run_length_index import RunLengthIndex
from dockwatch.llm.repeats.succinct import build_suffix_array
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_matches,
    documents,
    apply_random_edits,
    generate_text,
    sha256,
    read_rows,
    with_conflicting_columns,
    split_words,
    write_corpus,
)
from tests.support.rows import assert_rows

property_test_settings = hypothesis_settings(
    max_examples=100, deadline=None, derandomize=True, database=None
)


def sequences(symbols):
    return st.lists(
        st.lists(st.sampled_from(symbols), max_size=40), min_size=1, max_size=5
    )


def make_ragged(lists):
    return RaggedArray(
        np.array(sum(lists, []), np.int64),
        lengths_to_offsets(np.array(list(map(len, lists)))),
    )


def longest_matching_prefix_length(texts, pattern):
    return max(
        size
        for size in range(len(pattern) + 1)
        if any(bytes(pattern[:size]) in bytes(text) for text in texts)
    )


@property_test_settings
@given(st.lists(st.sampled_from([0, 0, 0, 1, 2**20, 2**60]), max_size=200))
def test_suffixes_are_sorted(text):
    assert build_suffix_array(np.array(text, np.int64)).tolist() == sorted(
        range(len(text)), key=lambda start: text[start:]
    )


@property_test_settings
@given(sequences([0, 0, 0, 1, 2]), sequences([0, 0, 0, 0, 1, 2, 200]))
def test_both_indexes_compute_matching_statistics(texts, patterns):
    patterns = patterns + [[1, *text[1:]] for text in texts]
    forward_lengths = [
        longest_matching_prefix_length(texts, pattern[start:])
        for pattern in patterns
        for start in range(len(pattern))
    ]
    assert (
        RunLengthIndex(make_ragged(texts))
        .matching_statistics(make_ragged(patterns))
        .tolist()
        == forward_lengths
    )

    reversed_texts = [text[::-1] for text in texts]
    backward_lengths = [
        longest_matching_prefix_length(reversed_texts, pattern[end::-1])
        for pattern in patterns
        for end in range(len(pattern))
    ]
    assert (
        FMIndex(make_ragged(texts))
        .matching_statistics(make_ragged(patterns), np.arange(len(backward_lengths)))
        .tolist()
        == backward_lengths
    )


def brute_force_repeats(rows, tokenize, window, within_documents):
    """Yield each row's ID, token count, removed token count, removed spans and remaining tokens (bytes or words)."""
    rows = [(doc_id, tokenize(text)) for doc_id, text in rows]

    def iter_windows(doc_id, tokens):
        for start in range(len(tokens) - window + 1):
            yield start, tokens[start : start + window], (
                doc_id is None,
                doc_id or 0,
                start * within_documents,
            )

    first_occurrence = {}
    for row in rows:
        for _, content, position in iter_windows(*row):
            first_occurrence[content] = min(
                first_occurrence.get(content, position), position
            )
    for doc_id, tokens in rows:
        removed_mask = bytearray(len(tokens))
        for start, content, position in iter_windows(doc_id, tokens):
            if first_occurrence[content] < position:
                removed_mask[start : start + window] = [1] * window
        runs = (
            list(run)
            for is_removed, run in groupby(range(len(tokens)), removed_mask.__getitem__)
            if is_removed
        )
        remaining = [
            token for token, is_removed in zip(tokens, removed_mask) if not is_removed
        ]
        yield doc_id, len(tokens), sum(removed_mask), [
            (run[0], run[-1] + 1) for run in runs
        ], type(tokens)(remaining)


def bytes_of(text):
    return (text or "").encode()


def make_edge_case_corpus():
    """Generate exact and near duplicates, a widely shared passage, periodic and very long texts, and edge-case rows and IDs."""
    rng = random.Random(3)
    passage = generate_text("passage", 60)
    long_text = generate_text("long", 12_000)
    originals = [generate_text(seed, rng.randint(5, 200)) for seed in range(30)]
    texts = [
        *originals,
        *originals[:5] * 8,
        *(apply_random_edits(rng.choice(originals[:8]), seed, 3) for seed in range(60)),
    ]
    texts += [
        f"{generate_text(n, n % 9)} {passage[: rng.randint(30, 400)]} {generate_text(-n, n % 7)}"
        for n in range(300)
    ]
    texts += ["ab " * size for size in (16, 17, 19, 20, 21, 22, 300, 40)] + [
        passage.replace(" ", " \n\t"),
        passage,
    ]
    texts += [
        long_text,
        apply_random_edits(long_text, 1, 40),
        originals[0][:70],
        originals[0][70:],
        *EDGE_CASE_TEXTS * 2,
    ]
    rng.shuffle(texts)
    duplicate_text = generate_text("twice", 50)
    id_edge_cases = [
        (-9, "x" * 300),
        (-9, "x" * 200),
        (-5, duplicate_text),
        (-5, duplicate_text),
        (-5, f"a {duplicate_text}"),
        (None, duplicate_text),
    ]
    return [
        *enumerate(texts),
        *id_edge_cases,
        *[(None, generate_text("no id", 40))] * 2,
    ]


@pytest.mark.parametrize(
    ("block_bytes", "fan_out"),
    [(1 << 20, 64), (12_000, 4)],
    ids=["direct", "relayed twice"],
)
def test_remove_repeated_bytes_matches_brute_force(
    spark, settings, block_bytes, fan_out
):
    settings({MAX_FAN_OUT_SETTING: fan_out})
    rows = make_edge_case_corpus()
    result_df = repeats.remove_repeated_bytes(
        with_conflicting_columns(documents(spark, rows)), block_bytes=block_bytes
    )
    actual = [
        (*row[:3], list(map(tuple, row.spans)), bytes(row.kept))
        for row in result_df.collect()
    ]
    assert_rows(actual, brute_force_repeats(rows, bytes_of, 50, within_documents=False))


@pytest.mark.parametrize(
    ("window", "block_bytes"), [(20, 1 << 20), (20, 12_000), (2, 50_000)]
)
def test_remove_repeated_words_matches_brute_force(spark, window, block_bytes):
    rows = make_edge_case_corpus()
    result_df = repeats.remove_repeated_words(
        with_conflicting_columns(documents(spark, rows)), window, block_bytes
    )
    actual = [
        (*row[:3], list(map(tuple, row.spans)), tuple(split_words(row.kept)))
        for row in result_df.collect()
    ]
    assert_rows(
        actual,
        brute_force_repeats(
            rows, lambda text: tuple(split_words(text)), window, within_documents=True
        ),
    )


def test_preserves_rows_when_all_texts_are_null(spark):
    nulls_df = documents(spark, [(1, None), (None, None)])
    for remove_repeats, empty_text in (
        (repeats.remove_repeated_bytes, b""),
        (repeats.remove_repeated_words, ""),
    ):
        assert_rows(
            remove_repeats(nulls_df),
            [(1, 0, 0, [], empty_text), (None, 0, 0, [], empty_text)],
        )


def test_all_passes_reuse_one_text_shuffle(spark, tmp_path):
    result_df = queries.repeated_words(
        spark, write_corpus(tmp_path, documents=enumerate([generate_text(1, 30)] * 2))
    )
    assert sorted(row.n_removed for row in result_df.collect()) == [0, 30]
    assert (
        result_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .count("ReusedExchange")
        == 2
    )


def test_repeated_bytes_match_brute_force_on_sample(spark, sample):
    reference_rows = brute_force_repeats(
        read_rows(sample, "documents", "doc_id", "text"),
        bytes_of,
        50,
        within_documents=False,
    )
    expected = [
        (*row, len(spans), sha256(remaining))
        for *row, spans, remaining in reference_rows
    ]
    assert_rows(queries.repeated_bytes(spark, sample), expected)


def test_repeated_words_match_reference_sql(spark, sample, tmp_path):
    for folder in (sample, write_corpus(tmp_path, documents=make_edge_case_corpus())):
        assert_matches(
            queries.repeated_words(spark, folder), folder, sql.REPEATED_WORDS
        )
