"""Test byte-pair encoding using the tokenizers library as the reference implementation."""

import json
import pickle

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from dockwatch.llm import bpe, queries
from dockwatch.llm.arrays import RaggedArray
from dockwatch.llm.bpe.memo import ChunkCache
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    sha256,
    read_rows,
    with_conflicting_columns,
)
from tests.support.rows import assert_rows, collect_tuples

EDGE_CASE_FRAGMENTS = [
    *"aeéßİΣσς'sltd  \n\t\x1c\x85\xa0\N{EM SPACE}\N{IDEOGRAPHIC SPACE}0½²!<|>_\N{COMBINING ACUTE ACCENT}😀日ǅ",
    *[
        "<|endoftext|>",
        "<|startoftext|>",
        "<|ENDOFTEXT|>",
        "'LL",
        " the",
        "ing",
        "aaaa",
    ],
]


@pytest.fixture(scope="module", params=[bpe.WORD_TOKENIZER, bpe.BYTE_TOKENIZER])
def both(request):
    path = bpe.tokenizer_file(request.param)
    return bpe.BytePairCodec(path), Tokenizer.from_file(str(path))


def assert_matches_reference_tokenizer(tokenizer_pair, texts):
    codec, reference = tokenizer_pair
    ids = codec.encode(pa.array(texts, pa.string()))
    expected = [
        reference.encode(text or "", add_special_tokens=False).ids for text in texts
    ]
    assert [ids[row].tolist() for row in range(len(ids))] == expected
    assert codec.decode(ids).to_pylist() == [
        reference.decode(row, skip_special_tokens=False) for row in expected
    ]


@settings(max_examples=60, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.lists(
            st.sampled_from(EDGE_CASE_FRAGMENTS) | st.characters(codec="utf-8"),
            max_size=30,
        ).map("".join)
    )
)
def test_encode_and_decode_match_reference_for_arbitrary_text(both, texts):
    assert_matches_reference_tokenizer(both, texts)


def test_latin_character_normalization_and_splitting_match_reference(both):
    assert_matches_reference_tokenizer(
        both,
        [
            f"a{char}b {char}{char} 1{char}.{char}  {char}"
            for char in map(chr, range(0x400))
        ],
    )


def test_edge_case_and_long_texts_match_reference(both):
    unspaced_texts = [
        generate_text(length, length).replace(" ", "")
        for length in (*range(1, 20), 20_000)
    ]
    assert_matches_reference_tokenizer(
        both, [*EDGE_CASE_TEXTS, *unspaced_texts, generate_text(1, 50_000)]
    )


def test_words_split_only_at_byte_pairs_absent_from_all_tokens(both):
    words = RaggedArray.of_bytes(pa.array(["the\x01ring", "string"]))
    assert both[0].fragment_offsets(words).tolist() == [0, 3, 4, 8, 14]


def test_trailing_punctuation_after_latin_characters_matches_reference(both):
    assert_matches_reference_tokenizer(
        both,
        [
            f"a{char}. b{char},{char} it's!{char} é?!{char}"
            for char in map(chr, range(0x400))
        ],
    )


def test_chunk_cache_is_reused_across_tasks_in_same_process(monkeypatch):
    path = bpe.tokenizer_file(bpe.WORD_TOKENIZER)
    pickled_codec = pickle.dumps(bpe.BytePairCodec(path))
    reference = Tokenizer.from_file(str(path))
    encode_chunks = bpe.BytePairCodec._encode_chunks
    calls = []

    def encode_chunks_spy(codec, chunks, allow_special):
        calls.append(chunks.to_pylist())
        return encode_chunks(codec, chunks, allow_special)

    monkeypatch.setattr(bpe.BytePairCodec, "_encode_chunks", encode_chunks_spy)
    for text in (
        "The rain, the café and the bikes.",
        "The bikes and the café, the rain. docks",
    ):
        assert_matches_reference_tokenizer(
            (pickle.loads(pickled_codec), reference), [text]
        )
    assert calls[1:] == [[b" docks"]]


def test_chunk_cache_is_cleared_when_full():
    cache = ChunkCache(max_bytes=100)
    cache_misses = []

    def encode(chunks):
        cache_misses.extend(chunks.to_pylist())
        return RaggedArray.of_bytes(chunks)

    for chunks in ([b"a"], [b"b" * 100, b"a"], [b"a"]):
        ids = cache.ids_of(pa.array(chunks), encode)
        assert [bytes(ids[row].tolist()) for row in range(len(ids))] == chunks
    assert cache_misses == [b"a", b"b" * 100, b"a"]


def test_special_tokens_are_encoded_as_plain_text_when_disallowed(both):
    codec = both[0]
    ids = codec.encode(pa.array(["a <|endoftext|> b"]), allow_special=False)
    assert not set(codec.special_ids.values()) & set(ids.values.tolist())


def test_rejects_unsupported_tokenizer_config(tmp_path):
    config = json.loads(bpe.tokenizer_file(bpe.BYTE_TOKENIZER).read_text())
    config["pre_tokenizer"]["add_prefix_space"] = True
    (tmp_path / "other.json").write_text(json.dumps(config))
    with pytest.raises(ValueError, match="alphabet"):
        bpe.BytePairCodec(tmp_path / "other.json")


def test_round_trip_preserves_edge_case_rows_and_extra_columns(spark):
    codec = bpe.BytePairCodec(bpe.tokenizer_file(bpe.BYTE_TOKENIZER))
    rows = [*enumerate(EDGE_CASE_TEXTS), (3, "one"), (None, "no id")]
    decoded_df = bpe.decode(
        bpe.encode(with_conflicting_columns(documents(spark, rows)), codec), codec
    )
    assert_rows(
        collect_tuples(decoded_df, "doc_id", "decoded", "a.b"),
        [(doc_id, text or "", "mine") for doc_id, text in rows],
    )

    invalid_rows = [(None, "old"), ([None, 64, 99_999, -5], "old")]
    invalid_df = spark.createDataFrame(
        invalid_rows, "token_ids array<int>, decoded string"
    )
    assert collect_tuples(bpe.decode(invalid_df, codec), "decoded") == [("",), ("a",)]


def test_token_digests_match_reference_on_sample_data(spark, sample):
    reference = Tokenizer.from_file(str(bpe.tokenizer_file(bpe.WORD_TOKENIZER)))
    doc_ids, texts = zip(*read_rows(sample, "documents", "doc_id", "text"))
    encoded = (
        row.ids
        for row in reference.encode_batch(
            [text or "" for text in texts], add_special_tokens=False
        )
    )
    expected = [
        (
            doc_id,
            len(ids),
            sha256(" ".join(map(str, ids))),
            sha256(reference.decode(ids, skip_special_tokens=False)),
        )
        for doc_id, ids in zip(doc_ids, encoded)
    ]
    assert_rows(queries.token_digests(spark, sample), expected)
