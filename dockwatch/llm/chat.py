"""Format conversations as token sequences with a loss mask.

Each turn is formatted as ``<turn>`` role ``<say>`` text ``</turn>``. Role and text are encoded separately
and the three delimiters are inserted as reserved ids, so no token spans a boundary and no text can
produce a delimiter id. Delimiters in the text are also escaped, so the decoded string is unambiguous.

Turns are ordered by ``turn`` (nulls first), then by role and text. Duplicate rows are kept as separate
turns. A null role or text is treated as empty, and all rows with a null ``conv_id`` form one
conversation. Text is never truncated, other columns are ignored, and empty input gives empty output.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, groupby, islice, starmap
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from dockwatch.llm.arrays import (
    RaggedArray,
    lengths_to_offsets,
    concat_ranges,
    find_true_runs,
)
from dockwatch.llm.batches import with_derived_columns, decode_texts
from dockwatch.llm.bpe.codec import BytePairCodec, ids_of

_ESCAPE_PATTERN = re.compile(r"\\(.)", re.DOTALL)

_DIGEST_SCHEMA = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"


@dataclass(frozen=True)
class ChatTemplate:
    """The turn-start, role-end and turn-end delimiters. Their ids are assigned in that order after the vocabulary.

    The loss mask covers the text of ``learnt_roles`` and, with ``learn_to_stop``, their turn-end delimiters.
    """

    marks: tuple[str, str, str] = ("<turn>", "<say>", "</turn>")
    learnt_roles: tuple[str, ...] = ("assistant",)
    learn_to_stop: bool = False


class ChatFormat:
    """Encode and decode conversations with a chat template. The tokenizer must be lossless."""

    def __init__(
        self, codec: BytePairCodec, template: ChatTemplate = ChatTemplate()
    ) -> None:
        control_tokens = [*template.marks, *codec.special_ids]
        if not codec.is_lossless:
            raise ValueError(
                "Chat formatting needs a tokenizer that keeps case and white space"
            )
        if any(len(token) < 2 or "\\" in token for token in control_tokens):
            raise ValueError("A mark needs two characters or more, and no backslash")
        self._codec, self._template = codec, template
        first_char_patterns = (
            f"{re.escape(token[0])}(?={re.escape(token[1:])})"
            for token in control_tokens
        )
        self._to_escape = re.compile("|".join([r"\\", *first_char_patterns]))

    def escape(self, text: str) -> str:
        """Double each backslash and insert a backslash after the first character of each control token."""
        return self._to_escape.sub(r"\g<0>\\", text)

    @staticmethod
    def unescape(text: str) -> str:
        """Reverse :meth:`escape`."""
        return _ESCAPE_PATTERN.sub(r"\1", text)

    def assemble(self, conversations: pa.Array) -> list[pa.Array]:
        """Return the token ids and loss mask for each list of turns."""
        roles, texts = (
            decode_texts(conversations.flatten().field(name))
            for name in ("role", "text")
        )
        segments = [
            self.escape(segment) for turn in zip(roles, texts) for segment in turn
        ]
        encoded = self._codec.encode(
            pa.array(segments, pa.large_string()), allow_special=False
        )

        lengths = np.ones((len(roles), 5), np.int64)
        lengths[:, 1::2] = encoded.lengths.reshape(-1, 2)
        bounds = lengths_to_offsets(lengths.reshape(-1))
        starts = bounds[:-1].reshape(-1, 5)
        ids = np.empty(bounds[-1], np.int32)
        ids[starts[:, ::2]] = self._codec.size + np.arange(3)
        ids[concat_ranges(starts[:, 1::2].reshape(-1), encoded.lengths)] = (
            encoded.values
        )

        loss_turn_starts = starts[
            np.fromiter((role in self._template.learnt_roles for role in roles), bool)
        ]
        mask_deltas = np.zeros(len(ids) + 1, np.int8)
        mask_deltas[loss_turn_starts[:, 3]] += 1
        mask_deltas[loss_turn_starts[:, 4] + self._template.learn_to_stop] -= 1
        offsets = bounds[
            5 * lengths_to_offsets(conversations.value_lengths().to_numpy())
        ]
        return [
            pa.ListArray.from_arrays(offsets, values)
            for values in (ids, np.cumsum(mask_deltas[:-1]) > 0)
        ]

    def disassemble(self, sequences: pa.Array) -> list[list]:
        """Decode each sequence into its formatted string, its turns and the text covered by its loss mask."""
        ids = ids_of(sequences.field("token_ids"))
        first_delimiter_id = self._codec.size
        is_delimiter = ids.values >= first_delimiter_id
        delimiter_positions = np.flatnonzero(is_delimiter)
        delimiters = [
            self._template.marks[index]
            for index in ids.values[delimiter_positions] - first_delimiter_id
        ]
        segments = self._codec.decode(
            RaggedArray(ids.values, np.append(delimiter_positions, len(is_delimiter)))
        ).to_pylist()
        starts, ends = find_true_runs(
            sequences.field("loss_mask").flatten().to_numpy(zero_copy_only=False)
            & ~is_delimiter
        )
        loss_texts = self._codec.decode(ids.cut(starts, ends - starts)).to_pylist()

        def group_by_sequence(
            values: list[str], positions: np.ndarray
        ) -> list[list[str]]:
            bounds = np.searchsorted(positions, ids.offsets)
            return [values[start:end] for start, end in zip(bounds, bounds[1:])]

        unescaped = group_by_sequence(
            list(map(self.unescape, segments)), delimiter_positions
        )
        return [
            list(
                map(
                    "".join,
                    group_by_sequence(
                        [
                            delimiter + segment
                            for delimiter, segment in zip(delimiters, segments)
                        ],
                        delimiter_positions,
                    ),
                )
            ),
            [
                list(zip(sequence_segments[::3], sequence_segments[1::3]))
                for sequence_segments in unescaped
            ],
            list(
                map(
                    "".join,
                    group_by_sequence(list(map(self.unescape, loss_texts)), starts),
                )
            ),
        ]


def format_conversations(
    turns_df: DataFrame, chat_format: ChatFormat, part_turns: int = 128
) -> DataFrame:
    """Encode rows of turn, role and text into one row of ``token_ids`` and ``loss_mask`` per ``conv_id`` and ``part``.

    A part has at most ``part_turns`` turns, so very long conversations are spread across tasks and
    rows. Concatenating the rows in ``part`` order gives the full sequence; most conversations have one part.
    """
    role, text = (F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text"))
    section = F.floor(F.greatest("turn", F.lit(0)) / part_turns).alias("section")
    entries_df = turns_df.select(
        "conv_id", section, F.struct("turn", role, text).alias("entry")
    )
    # A section only needs to be split further when it has duplicate turn numbers.
    row_number = F.row_number().over(
        Window.partitionBy("conv_id", "section").orderBy("entry")
    )
    parts_df = (
        entries_df.withColumn("piece", F.floor((row_number - 1) / part_turns))
        .groupBy("conv_id", "section", "piece")
        .agg(F.sort_array(F.collect_list("entry")).alias("turns"))
        .select("conv_id", F.struct("section", "piece").alias("part"), "turns")
    )
    derived_ddl = "token_ids array<int>, loss_mask array<boolean>"
    return with_derived_columns(
        parts_df,
        "turns",
        derived_ddl,
        chat_format.assemble,
        keep_source=False,
        piece_bytes=4 << 20,
    )


def decode_conversations(sequences_df: DataFrame, chat_format: ChatFormat) -> DataFrame:
    """Decode each formatted part into its ``formatted`` string, its ``turns`` and its ``learnt_text``."""
    packed_df = sequences_df.select(
        "conv_id", "part", F.struct("token_ids", "loss_mask").alias("sequence")
    )
    derived_ddl = "formatted string, turns array<struct<role: string, text: string>>, learnt_text string"
    return with_derived_columns(
        packed_df,
        "sequence",
        derived_ddl,
        chat_format.disassemble,
        keep_source=False,
        piece_bytes=2 << 20,
    )


def compute_conversation_digests(parts_df: DataFrame) -> DataFrame:
    """Compute sizes and SHA-256 digests per conversation from :func:`decode_conversations`, to audit a formatted corpus.

    Hashing is sequential, so each conversation's parts are sorted and streamed through the hash in order.
    """

    def digest_conversation(conv_id: int | None, parts: Iterator[dict]) -> tuple:
        turns_hash = hashlib.sha256()
        loss_hash = hashlib.sha256()
        sizes = np.zeros(3, np.int64)
        for part in parts:
            turns_hash.update(part["transcript"].encode())
            loss_hash.update(part["learnt_text"].encode())
            sizes += (
                part["n_turns"],
                len(part["learnt_text"]),
                part["formatted_chars"],
            )
        return (
            conv_id,
            sizes[0],
            turns_hash.hexdigest(),
            sizes[1],
            loss_hash.hexdigest(),
            sizes[2],
        )

    def digest_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = chain.from_iterable(batch.to_pylist() for batch in batches)
        digests = starmap(digest_conversation, groupby(rows, itemgetter("conv_id")))
        while digest_batch := list(islice(digests, 10_000)):
            yield pa.RecordBatch.from_struct_array(pa.array(digest_batch, row_type))

    row_type = to_arrow_type(StructType.fromDDL(_DIGEST_SCHEMA))
    lines = F.transform(
        "turns",
        lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")),
    )
    digest_input_df = parts_df.select(
        "conv_id",
        "part",
        "learnt_text",
        F.size("turns").alias("n_turns"),
        F.concat_ws("", lines).alias("transcript"),
        F.length("formatted").alias("formatted_chars"),
    )
    return (
        digest_input_df.repartition("conv_id")
        .sortWithinPartitions("conv_id", "part")
        .mapInArrow(digest_partition, _DIGEST_SCHEMA)
    )
