"""A byte-level BPE tokenizer that splits words at forced boundaries before applying merges.

A forced boundary lies between two bytes that are not adjacent in any vocabulary token. No merge can
cross it, so splitting a word there does not change its encoding. The fragments are encoded independently,
thousands at a time, and their ids are concatenated.
"""

from __future__ import annotations

import json
import os
import re
import uuid
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from tokenizers import Tokenizer

from dockwatch.llm.arrays import RaggedArray, lengths_to_offsets, concat_ranges
from dockwatch.llm.batches import decode_texts
from dockwatch.llm.bpe.memo import process_memo
from dockwatch.llm.bpe.merges import GAP, MergeRules
from dockwatch.llm.words import is_white_space

# Supported pre-tokenizer patterns: the byte-level default, and one that drops whitespace.
_DEFAULT_WORD_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
_NO_SPACE_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_NO_SPACE_PRETOKENIZER = {
    "type": "Split",
    "pattern": {"Regex": _NO_SPACE_WORD_PATTERN},
    "behavior": "Removed",
    "invert": True,
}
_LOWERCASE_NORMALIZER = {"type": "Lowercase"}
_WHITESPACE_NORMALIZER = {
    "type": "Replace",
    "pattern": {"Regex": r"\s+"},
    "content": " ",
}

# Byte-level vocabularies represent these bytes as themselves and map the rest to code points starting at U+0100.
_PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))

# UTF-8 lead bytes of the non-ASCII whitespace characters.
_UNICODE_SPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)

# Characters that don't match this pattern are stable across Unicode versions and unaffected by normalization.
_NON_LATIN_PATTERN = r"[^\t-\r -~\xa1-\N{LATIN SMALL LETTER Y WITH STROKE}]"

# Matches the UTF-8 bytes of a word of lowercase Latin-1 letters.
_PLAIN_WORD_PATTERN = r"^ ?(?:[a-z]|\xC3[\x9F-\xB6\xB8-\xBF])+$"

# After a letter, each of these starts a new word under both pre-tokenizer patterns.
_TRAILING_PUNCTUATION = ".,;:!?"


def tokenizer_file(name: str, directory: str | None = None) -> Path:
    """Return the path of a tokenizer file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return Path(directory or os.environ["TOKENIZER_DIR"]) / name


def ids_of(column: pa.Array) -> RaggedArray:
    """Convert Arrow id lists to a ragged array. Null lists become empty and null ids become the out-of-vocabulary ``GAP``."""
    lengths = pc.list_value_length(column).fill_null(0).to_numpy()
    return RaggedArray(
        column.flatten().fill_null(GAP).to_numpy(), lengths_to_offsets(lengths)
    )


class BytePairCodec:
    """A BPE codec that loads a ``tokenizers`` JSON file and produces the same ids and text as that library.

    The library is only used to normalize and pre-tokenize words that aren't plain Latin, where the
    result depends on its Unicode tables. Files with unsupported features raise ``ValueError``.
    """

    def __init__(self, path: str | Path) -> None:
        settings = json.loads(Path(path).read_text(encoding="utf-8"))
        _validate_tokenizer_settings(settings)
        model = settings["model"]
        vocabulary = model["vocab"]
        word_suffix = model["end_of_word_suffix"] or ""
        self.special_ids = {
            token["content"]: token["id"] for token in settings["added_tokens"]
        }
        self.size = max([*vocabulary.values(), *self.special_ids.values()]) + 1
        preserves_text = (
            not settings["normalizer"]
            and _word_pattern(settings).pattern == _DEFAULT_WORD_PATTERN
        )
        self.is_lossless = bool(
            preserves_text and settings["decoder"] and not word_suffix
        )

        preprocessor = Tokenizer.from_str(
            json.dumps(settings | {"model": model | {"vocab": {}, "merges": []}})
        )
        self._normalizer = preprocessor.normalizer
        self._pre_tokenizer = preprocessor.pre_tokenizer
        self._lowercase = _LOWERCASE_NORMALIZER in _get_stage_steps(
            settings["normalizer"]
        )
        self._word_pattern = _word_pattern(settings)
        self._dropped_prefix = (
            " " if self._word_pattern.pattern == _NO_SPACE_WORD_PATTERN else ""
        )
        special_pattern = (
            "|".join(map(re.escape, sorted(self.special_ids, key=len, reverse=True)))
            or "(?!)"
        )
        self._special = re.compile(f"({special_pattern})")
        self._unusual = re.compile(f"{_NON_LATIN_PATTERN}|{special_pattern}")
        self._closing_marks = [
            ord(char)
            for char in _TRAILING_PUNCTUATION
            if char not in "".join(self.special_ids)
        ]
        self._id = uuid.uuid4().hex

        non_printable_bytes = (
            byte for byte in range(256) if byte not in _PRINTABLE_BYTES
        )
        codepoint_to_byte = {byte: byte for byte in _PRINTABLE_BYTES} | {
            256 + n: byte for n, byte in enumerate(non_printable_bytes)
        }
        alphabet = [
            chr(codepoint)
            for codepoint in sorted(codepoint_to_byte, key=codepoint_to_byte.get)
        ]
        self._inner_ids = np.array([vocabulary[char] for char in alphabet], np.int32)
        self._final_ids = np.array(
            [vocabulary[char + word_suffix] for char in alphabet], np.int32
        )
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        rules = [
            (vocabulary[left], vocabulary[right], vocabulary[left + right])
            for left, right in pairs
        ]
        self._merges = MergeRules(np.array(rules, np.int64).reshape(-1, 3))

        token_literals = [b""] * self.size
        token_bytes = [b""] * self.size
        for token, token_id in (vocabulary | self.special_ids).items():
            token_literals[token_id] = token_bytes[token_id] = token.encode()
            if token not in self.special_ids:
                token_bytes[token_id] = (
                    token.removesuffix(word_suffix)
                    .translate(codepoint_to_byte)
                    .encode("latin-1")
                )
        tokens = RaggedArray.of_bytes(pa.array(token_bytes, pa.binary()))
        pair_starts = concat_ranges(
            tokens.offsets[:-1], np.maximum(tokens.lengths - 1, 0)
        )
        self._joinable = np.zeros((256, 256), bool)
        self._joinable[tokens.values[pair_starts], tokens.values[pair_starts + 1]] = (
            True
        )
        # Without a decoder, tokens are emitted as written in the vocabulary, separated by spaces.
        self._decoded = pa.array(
            token_bytes if settings["decoder"] else token_literals, pa.binary()
        )
        self._separator = b"" if settings["decoder"] else b" "

    def encode(self, texts: pa.Array, allow_special: bool = True) -> RaggedArray:
        """Encode each text to token ids, splitting at whitespace and trailing punctuation and reusing cached chunks."""
        data = RaggedArray.of_bytes(texts)
        is_space = is_white_space(data.values)
        last_spaces = np.flatnonzero(is_space[:-1] & ~is_space[1:])
        is_boundary = np.zeros(len(is_space) + 1, bool)
        is_boundary[
            last_spaces[
                ~np.isin(data.values[last_spaces + 1], _UNICODE_SPACE_LEAD_BYTES)
            ]
        ] = is_boundary[data.offsets] = True
        is_boundary[self._marks_after_letters(data.values)] = True
        chunk_offsets = np.flatnonzero(is_boundary)
        chunks = RaggedArray(data.values, chunk_offsets).to_binary().dictionary_encode()
        cache = process_memo(self._id, allow_special)
        encoded_chunks = cache.ids_of(
            chunks.dictionary,
            lambda uncached: self._encode_chunks(uncached, allow_special),
        )
        ids = encoded_chunks.take(chunks.indices.to_numpy())
        return RaggedArray(
            ids.values, ids.offsets[np.searchsorted(chunk_offsets, data.offsets)]
        )

    def decode(self, ids: RaggedArray) -> pa.Array:
        """Decode each id sequence to text. Unknown ids are skipped and invalid UTF-8 becomes U+FFFD."""
        valid_ids = ids.keep((ids.values >= 0) & (ids.values < self.size))
        tokens = pa.LargeListArray.from_arrays(
            valid_ids.offsets, self._decoded.take(valid_ids.values)
        )
        joined = pc.binary_join(tokens, self._separator)
        try:
            return joined.cast(pa.string())
        except pa.ArrowInvalid:
            return pa.array(decode_texts(joined), pa.string())

    def fragment_offsets(self, words: RaggedArray) -> np.ndarray:
        """Return the byte offsets of all word boundaries and forced boundaries."""
        is_boundary = np.ones(len(words.values) + 1, bool)
        is_boundary[1:-1] = ~self._joinable[words.values[:-1], words.values[1:]]
        is_boundary[words.offsets] = True
        return np.flatnonzero(is_boundary)

    def _marks_after_letters(self, data: np.ndarray) -> np.ndarray:
        """Find punctuation that follows a lowercase Latin-1 letter. Splitting there keeps the word on the fast path."""
        is_punctuation = np.zeros(len(data), bool)
        for byte in self._closing_marks:
            is_punctuation |= data == byte
        positions = np.flatnonzero(is_punctuation[2:]) + 2
        lead_byte = data[positions - 2]
        last_byte = data[positions - 1]
        is_accented = (
            (lead_byte == 0xC3)
            & (last_byte >= 0x9F)
            & (last_byte <= 0xBF)
            & (last_byte != 0xB7)
        )
        return positions[
            is_accented | ((last_byte >= ord("a")) & (last_byte <= ord("z")))
        ]

    def _encode_chunks(self, chunks: pa.Array, allow_special: bool) -> RaggedArray:
        """Encode chunks. Most are a single lowercase word and skip normalization and pre-tokenization."""
        is_plain = pc.match_substring_regex(chunks, _PLAIN_WORD_PATTERN).to_numpy(
            zero_copy_only=False
        )
        plain_words = pc.ascii_ltrim(
            chunks.filter(is_plain).cast(pa.string()), self._dropped_prefix
        )
        pretokenized = [
            self._words(chunk, allow_special)
            for chunk in decode_texts(chunks.filter(~is_plain))
        ]
        encoded_words = self._encode_words(
            pa.concat_arrays(
                [plain_words, pa.array(chain.from_iterable(pretokenized), pa.string())]
            )
        )
        word_counts = np.append(
            np.ones(len(plain_words), np.int64),
            np.fromiter(map(len, pretokenized), np.int64),
        )
        input_order = (
            np.where(
                is_plain, np.cumsum(is_plain), len(plain_words) + np.cumsum(~is_plain)
            )
            - 1
        )
        return RaggedArray(
            encoded_words.values, encoded_words.offsets[lengths_to_offsets(word_counts)]
        ).take(input_order)

    def _encode_words(self, word_strings: pa.Array) -> RaggedArray:
        words = RaggedArray.of_bytes(word_strings)
        ids = self._inner_ids[words.values]
        last_positions = words.offsets[1:] - 1
        ids[last_positions] = self._final_ids[words.values[last_positions]]
        ids = self._merges.apply(RaggedArray(ids, self.fragment_offsets(words)))
        for token, token_id in self.special_ids.items():
            special_indices = np.flatnonzero(pc.equal(word_strings, token))
            ids[
                concat_ranges(
                    words.offsets[special_indices], words.lengths[special_indices]
                )
            ] = GAP
            ids[words.offsets[special_indices]] = token_id
        return RaggedArray(ids, words.offsets).keep(ids != GAP)

    def _words(self, chunk: str, allow_special: bool) -> tuple[str, ...]:
        """Normalize a chunk and split it into words. With ``allow_special``, each special token is a separate word."""
        if not self._unusual.search(chunk):
            return tuple(
                self._word_pattern.findall(chunk.lower() if self._lowercase else chunk)
            )
        words = []
        for index, part in enumerate(
            self._special.split(chunk) if allow_special else [chunk]
        ):
            if index % 2:
                words.append(part)
            else:
                normalized = (
                    self._normalizer.normalize_str(part) if self._normalizer else part
                )
                words += [
                    normalized[start:end]
                    for _, (start, end) in self._pre_tokenizer.pre_tokenize_str(
                        normalized
                    )
                ]
        return tuple(words)


def _get_stage_steps(stage: dict | None) -> list[dict]:
    return (
        stage.get("normalizers", stage.get("pretokenizers", [stage])) if stage else []
    )


def _word_pattern(settings: dict) -> regex.Pattern:
    return regex.compile(
        _NO_SPACE_WORD_PATTERN
        if _NO_SPACE_PRETOKENIZER in _get_stage_steps(settings["pre_tokenizer"])
        else _DEFAULT_WORD_PATTERN
    )


def _validate_tokenizer_settings(settings: dict) -> None:
    model = settings["model"]
    *split_steps, byte_level_step = _get_stage_steps(settings["pre_tokenizer"]) or [{}]
    supported_normalizers = [
        {"type": "NFC"},
        _LOWERCASE_NORMALIZER,
        *[_WHITESPACE_NORMALIZER] * len(split_steps),
    ]

    def is_supported_token(token: dict) -> bool:
        has_options = any(
            token[option]
            for option in ("single_word", "lstrip", "rstrip", "normalized")
        )
        is_word = _word_pattern(settings).fullmatch(token["content"])
        return not (has_options or is_word or re.search(r"\s", token["content"]))

    unsupported = {
        "model": model["type"] != "BPE",
        "model options": any(
            map(model.get, ("dropout", "continuing_subword_prefix", "ignore_merges"))
        ),
        "normalizer": any(
            step not in supported_normalizers
            for step in _get_stage_steps(settings["normalizer"])
        ),
        "word pattern": split_steps
        != ([] if byte_level_step.get("use_regex") else [_NO_SPACE_PRETOKENIZER]),
        "alphabet": byte_level_step.get("type") != "ByteLevel"
        or byte_level_step["add_prefix_space"],
        "decoder": settings["decoder"] and settings["decoder"]["type"] != "ByteLevel",
        "special tokens": not all(map(is_supported_token, settings["added_tokens"])),
    }
    if any(unsupported.values()):
        raise ValueError(
            f"Unsupported in this tokenizer: {', '.join(filter(unsupported.get, unsupported))}"
        )
