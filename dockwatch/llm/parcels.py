"""Batching of small records into a few rows to reduce shuffle size.

Deduplication emits about one record per word. With one row per record, the shuffle would be many
times the size of the corpus, so each block packs all its records for a target into one compressed row.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, GroupedData

from dockwatch.llm.arrays import RaggedArray, lengths_to_offsets, run_start_mask
from dockwatch.llm.stages import group_round_robin

SCHEMA = "target int, records binary, texts binary"

_COLUMNS = ["target", "records", "texts"]
_ROUTING_FIELDS = {"destination": np.int32, "text_size": np.uint32}


@dataclass(frozen=True)
class ShuffleRouter:
    """Routes records between blocks in ``hops`` shuffles, each resolving one digit of the destination block id.

    With a direct shuffle to millions of targets, each batch would hold a single record. Limiting the
    fan-out to ``base`` keeps batches large, and each intermediate target handles about one block's records.
    """

    base: int
    hops: int

    @classmethod
    def between(cls, block_count: int, max_fan_out: int) -> ShuffleRouter:
        """Create a router with the fewest hops in which no block sends more than ``max_fan_out`` batches."""
        hops = next(
            hops for hops in count(1) if max(max_fan_out, 2) ** hops >= block_count
        )
        return cls(next(base for base in count(1) if base**hops >= block_count), hops)

    def next_stops(
        self, current_block: int, destinations: np.ndarray, hop: int
    ) -> np.ndarray:
        """Return each record's target block for the given hop (1-based)."""
        stride = self.base ** (self.hops - hop)
        return destinations // stride * stride + current_block % stride


class RecordBatchCodec:
    """Encodes and decodes batches of records with the given numeric fields and an optional text each."""

    def __init__(self, router: ShuffleRouter, **fields: type) -> None:
        self._routes = router
        self._fields = {
            name: np.dtype(dtype) for name, dtype in (fields | _ROUTING_FIELDS).items()
        }

    def pack(
        self,
        current_block: int,
        destination: np.ndarray,
        text: RaggedArray | None = None,
        hop: int = 1,
        **fields: np.ndarray | int,
    ) -> pa.Table:
        """Pack records into one :data:`SCHEMA` row per next-hop target. Fields may be scalars, and default to 0."""
        next_hops = self._routes.next_stops(current_block, destination, hop)
        order = np.argsort(
            next_hops.astype(np.min_scalar_type(next_hops.max(initial=0))),
            kind="stable",
        )
        bounds = np.append(np.flatnonzero(run_start_mask(next_hops[order])), len(order))
        fields |= {
            "destination": destination,
            "text_size": 0 if text is None else text.lengths,
        }
        # Split fields into byte planes for better compression, since most byte positions hardly vary.
        planes = np.concatenate(
            [
                _to_byte_planes(fields.get(name, 0), dtype, order)
                for name, dtype in self._fields.items()
            ]
        )
        compress = zstandard.ZstdCompressor(level=1).compress
        records = [
            compress(planes[:, start:end].tobytes())
            for start, end in zip(bounds, bounds[1:])
        ]
        texts = [None] * len(records)
        if text is not None and len(text.values):
            ordered = RaggedArray.of_bytes(text.to_binary().take(order))
            texts = list(
                map(compress, np.split(ordered.values, ordered.offsets[bounds[1:-1]]))
            )
        targets = next_hops[order[bounds[:-1]]].astype(np.int32)
        return pa.table(
            [targets, pa.array(records, pa.binary()), pa.array(texts, pa.binary())],
            _COLUMNS,
        )

    def unpack(self, batches: pa.Table, *names: str) -> list[np.ndarray | RaggedArray]:
        """Decode the named fields, which may include ``text``, from all records in the batches."""
        decompress = zstandard.ZstdDecompressor().decompress
        offsets = lengths_to_offsets(
            np.array([dtype.itemsize for dtype in self._fields.values()])
        )
        buffers = [b"", *map(decompress, batches["records"].to_pylist())]
        planes = np.concatenate(
            [
                np.frombuffer(data, np.uint8).reshape(offsets[-1], -1)
                for data in buffers
            ],
            axis=1,
        )
        planes_by_field = dict(zip(self._fields, np.split(planes, offsets[1:-1])))

        def decode_field(name: str) -> np.ndarray | RaggedArray:
            if name != "text":
                return (
                    np.stack(planes_by_field[name], axis=1)
                    .reshape(-1)
                    .view(self._fields[name])
                )
            data = b"".join(map(decompress, batches["texts"].drop_null().to_pylist()))
            return RaggedArray(
                np.frombuffer(data, np.uint8),
                lengths_to_offsets(decode_field("text_size")),
            )

        return list(map(decode_field, names))

    def deliver(self, batches: DataFrame) -> GroupedData:
        """Shuffle newly packed batches through every hop, and group them by their records' final destination."""
        for hop in range(2, self._routes.hops + 1):
            batches = self._relay(batches, hop)
        return group_round_robin(batches, "target")

    def _relay(self, batches: DataFrame, hop: int) -> DataFrame:
        def repack(key: tuple, group: pa.Table) -> pa.Table:
            names = [*self._fields, "text"]
            return self.pack(
                key[0].as_py(), hop=hop, **dict(zip(names, self.unpack(group, *names)))
            )

        return group_round_robin(batches, "target").applyInArrow(repack, SCHEMA)


def _to_byte_planes(
    values: np.ndarray | int, dtype: np.dtype, order: np.ndarray
) -> np.ndarray:
    """Return a matrix with one row per byte of a field, and one column per record in the given order."""
    ordered = (
        values.astype(dtype, copy=False)[order]
        if np.ndim(values)
        else np.array([values], dtype)
    )
    return np.broadcast_to(
        ordered.view(np.uint8).reshape(-1, dtype.itemsize).T.copy(),
        (dtype.itemsize, len(order)),
    )
