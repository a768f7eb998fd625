"""Byte-pair encoding (BPE) and decoding using forced-boundary splitting.

Null text is encoded as an empty string, and null ids decode to an empty string. Texts are never
truncated. Rows are processed independently without a shuffle, so duplicates and rows with null ids are
preserved and empty input gives empty output. The output column replaces any input column of the same name.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame

from dockwatch.llm.batches import with_derived_columns
from dockwatch.llm.bpe.codec import BytePairCodec, ids_of, tokenizer_file

__all__ = [
    "BYTE_TOKENIZER",
    "WORD_TOKENIZER",
    "BytePairCodec",
    "decode",
    "encode",
    "tokenizer_file",
]

# Tokenizer files used by the queries: a lossless vocabulary, and a lowercase one with an end-of-word suffix.
BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"

# Each distinct word in a chunk is encoded once, so larger chunks save work.
_CHUNK_BYTES = 8 << 20


def encode(
    df: DataFrame,
    codec: BytePairCodec,
    text_col: str = "text",
    allow_special: bool = True,
) -> DataFrame:
    """Replace ``text_col`` with ``token_ids``. No special tokens are added.

    With ``allow_special``, special tokens in the text map to their ids; otherwise they are encoded as ordinary text.
    """

    def encode_batch(column: pa.Array) -> list[pa.Array]:
        ids = codec.encode(column, allow_special)
        return [pa.ListArray.from_arrays(ids.offsets, ids.values)]

    return with_derived_columns(
        df,
        text_col,
        "token_ids array<int>",
        encode_batch,
        keep_source=False,
        piece_bytes=_CHUNK_BYTES,
    )


def decode(
    df: DataFrame, codec: BytePairCodec, ids_col: str = "token_ids"
) -> DataFrame:
    """Decode ``ids_col`` into a new ``decoded`` column, keeping special tokens."""
    return with_derived_columns(
        df, ids_col, "decoded string", lambda column: [codec.decode(ids_of(column))]
    )
