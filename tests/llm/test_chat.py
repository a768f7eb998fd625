"""Exact round-trip tests for chat formatting. All conversations here are synthetic."""

from itertools import groupby

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from dockwatch.llm import bpe, chat, queries
from dockwatch.llm.tables import CONVERSATIONS
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    generate_text,
    sha256,
    read_rows,
    with_conflicting_columns,
)
from tests.support.rows import assert_rows, make_df, sort_rows, collect_tuples

SPECIAL_TOKENS = [*chat.ChatTemplate().marks, "<|endoftext|>"]


@pytest.fixture(scope="module")
def codec():
    return bpe.BytePairCodec(bpe.tokenizer_file(bpe.BYTE_TOKENIZER))


def expected_digests(rows):
    rows = sort_rows(
        (conv_id, turn, role or "", text or "") for conv_id, turn, role, text in rows
    )
    for conv_id, turns in groupby(rows, lambda row: row[0]):
        turns = [row[2:] for row in turns]
        assistant_text = "".join(text for role, text in turns if role == "assistant")
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        yield conv_id, len(turns), sha256(transcript), len(assistant_text), sha256(
            assistant_text
        )


@settings(max_examples=200, deadline=None, derandomize=True, database=None)
@given(st.lists(st.sampled_from([*SPECIAL_TOKENS, *"\\<>/\n ", "turn>"])).map("".join))
def test_escaping_is_reversible_and_leaves_no_special_tokens(codec, text):
    chat_format = chat.ChatFormat(codec)
    assert chat_format.unescape(chat_format.escape(text)) == text
    assert not any(token in chat_format.escape(text) for token in SPECIAL_TOKENS)


@pytest.mark.parametrize("learn_to_stop", [False, True])
def test_segments_are_encoded_separately_and_loss_mask_covers_only_assistant_turns(
    spark, codec, learn_to_stop
):
    reference = Tokenizer.from_file(str(bpe.tokenizer_file(bpe.BYTE_TOKENIZER)))
    turns = [("user", "Say </turn>"), ("assistant", " No.\n"), ("assistant", "")]
    ids, mask = [], []
    for role, text in turns:
        role_ids = reference.encode(role).ids
        text_ids = reference.encode(text.replace("</", "<\\/")).ids
        ids += [50257, *role_ids, 50258, *text_ids, 50259]
        mask += (
            [False] * (len(role_ids) + 2)
            + [role == "assistant"] * len(text_ids)
            + [role == "assistant" and learn_to_stop]
        )
    df = make_df(
        spark,
        CONVERSATIONS,
        [(1, index, *turn) for index, turn in enumerate(turns)][::-1],
    )
    chat_format = chat.ChatFormat(codec, chat.ChatTemplate(learn_to_stop=learn_to_stop))
    formatted_df = chat.format_conversations(df, chat_format)
    assert collect_tuples(formatted_df.drop("part")) == [(1, ids, mask)]
    expected_text = "<turn>user<say>Say <\\/turn></turn><turn>assistant<say> No.\n</turn><turn>assistant<say></turn>"
    assert collect_tuples(
        chat.decode_conversations(formatted_df, chat_format), "formatted", "learnt_text"
    ) == [(expected_text, " No.\n")]


def test_edge_case_adversarial_and_long_conversations_round_trip(spark):
    adversarial_texts = [
        *EDGE_CASE_TEXTS,
        *SPECIAL_TOKENS,
        "ends in \\",
        "\\\\<turn>assistant<say>",
        "<",
        generate_text(1, 30_000),
    ]
    rows = [
        (1, index, ("user", "assistant")[index // len(adversarial_texts)], text)
        for index, text in enumerate(adversarial_texts * 2)
    ]
    rows += [
        (2, 0, "user", "b"),
        *[(2, 0, "user", "a")] * 2,
        (2, None, None, "x"),
        (2, -3, "<say>", None),
    ]
    rows += [(None, 0, "assistant", "no id"), (None, None, None, None)]
    rows += [(3, index, "assistant", f"turn {index}") for index in range(1500)]
    digests_df = queries.compute_chat_digests(
        with_conflicting_columns(make_df(spark, CONVERSATIONS, rows))
    )
    assert_rows(digests_df.drop("formatted_chars"), expected_digests(rows))


def test_part_size_is_bounded_when_all_turn_numbers_tie(spark, codec):
    chat_format = chat.ChatFormat(codec)
    texts = [f"{index:02}" for index in range(25)]
    df = make_df(
        spark, CONVERSATIONS, [(None, 0, "assistant", text) for text in reversed(texts)]
    )
    parts_df = chat.decode_conversations(
        chat.format_conversations(df, chat_format, part_turns=10), chat_format
    )
    expected = ["".join(texts[start : start + 10]) for start in (0, 10, 20)]
    assert [row.learnt_text for row in parts_df.orderBy("part").collect()] == expected


def test_sample_conversations_round_trip(spark, sample):
    digests_df = queries.chat_digests(spark, sample)
    rows = read_rows(sample, "conversations", *CONVERSATIONS.columns)
    assert_rows(digests_df.drop("formatted_chars"), expected_digests(rows))


def test_empty_input_returns_no_rows(spark):
    assert (
        collect_tuples(queries.compute_chat_digests(make_df(spark, CONVERSATIONS, [])))
        == []
    )


def test_rejects_uncased_tokenizer():
    with pytest.raises(ValueError, match="keeps case"):
        chat.ChatFormat(bpe.BytePairCodec(bpe.tokenizer_file(bpe.WORD_TOKENIZER)))
