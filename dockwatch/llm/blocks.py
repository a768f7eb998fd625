"""Hash-partition a corpus into size-bounded blocks and count keys across them."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from dockwatch.llm.arrays import run_start_mask
from dockwatch.llm.parcels import SCHEMA, RecordBatchCodec, ShuffleRouter
from dockwatch.llm.stages import group_round_robin, get_shuffle_partitions

# With 6 MB blocks, the default supports 25 GB of text in one shuffle hop and 100 TB in two.
MAX_FAN_OUT_SETTING = "spark.dockwatch.llm.maxFanOut"
DEFAULT_MAX_FAN_OUT = 4096

_MIN_BLOCK_BYTES = 1 << 16

# Per-row overhead added to the text size, which bounds the number of empty rows in a block.
_ROW_BYTES = 32

# Deduplicated rows are expanded again in batches of this size, which are spread across tasks.
_BATCH_ROWS = 4096


def assign_partitions(keys: np.ndarray, num_partitions: int) -> np.ndarray:
    """Assign each 64-bit hash to a partition based on its upper 32 bits."""
    return ((keys >> np.uint64(32)) * np.uint64(num_partitions) >> np.uint64(32)).view(
        np.int64
    )


class KeyCounter:
    """Count 64-bit keys per role, keeping those that reach the minimum in ``least_counts`` for every role.

    Keys are identified by their partition and lower 32 bits, so collisions can overcount but never
    undercount. Each block pre-aggregates its counts, so even a key found in every document causes little skew.
    """

    def __init__(
        self, blocks: CorpusBlocks, least_counts: Sequence[int] = (2,)
    ) -> None:
        self._block_count = blocks.count
        self._least_counts = least_counts
        self._parcels = RecordBatchCodec(
            blocks.routes,
            source=np.int32,
            key=np.uint32,
            role=np.uint8,
            count=np.uint32,
        )

    def take(
        self,
        blocks: CorpusBlocks,
        extract_keys: Callable[[pa.Table], Sequence[np.ndarray]],
    ) -> GroupedData:
        """Count the keys that ``extract_keys`` returns per block and role, and shuffle the totals back to the blocks."""
        partial_counts = self._parcels.deliver(
            blocks.map(
                lambda block_id, rows: self._submit(block_id, extract_keys(rows)),
                SCHEMA,
            )
        )
        return self._parcels.deliver(
            partial_counts.applyInArrow(
                lambda key, table: self._add_up(key[0].as_py(), table), SCHEMA
            )
        )

    def counters(self, totals: pa.Table) -> list[Callable[[np.ndarray], np.ndarray]]:
        """Return one lookup function per role that maps a block's keys to their counts. Filtered-out keys map to 0."""
        sources, keys, roles, counts = self._parcels.unpack(
            totals, "source", "key", "role", "count"
        )

        def build_lookup(role_mask: np.ndarray) -> Callable[[np.ndarray], np.ndarray]:
            key_index = pd.Index(
                sources[role_mask].astype(np.int64) << 32 | keys[role_mask]
            )
            role_counts = np.append(counts[role_mask], 0).astype(np.int64)
            return lambda lookup_keys: role_counts[
                key_index.get_indexer(self._shortened(lookup_keys))
            ]

        return [build_lookup(roles == role) for role in range(len(self._least_counts))]

    def _shortened(self, keys: np.ndarray) -> np.ndarray:
        return assign_partitions(keys, self._block_count) << 32 | keys.astype(np.uint32)

    def _submit(self, block_id: int, keys_by_role: Sequence[np.ndarray]) -> pa.Table:
        counts_by_role = [
            np.unique(self._shortened(keys), return_counts=True)
            for keys in keys_by_role
        ]
        keys, counts = map(np.concatenate, zip(*counts_by_role))
        roles = np.repeat(
            np.arange(len(counts_by_role), dtype=np.uint8),
            [len(unique_keys) for unique_keys, _ in counts_by_role],
        )
        return self._parcels.pack(
            block_id, keys >> 32, source=block_id, key=keys, role=roles, count=counts
        )

    def _add_up(self, partition_id: int, partial_counts: pa.Table) -> pa.Table:
        sources, keys, roles, counts = self._parcels.unpack(
            partial_counts, "source", "key", "role", "count"
        )
        num_roles = len(self._least_counts)
        # Sorting keys packed with their indices is several times faster than argsort.
        packed_keys = np.sort(
            keys.astype(np.uint64) << np.uint64(32)
            | np.arange(len(keys), dtype=np.uint64)
        )
        order = packed_keys.astype(np.uint32)
        is_run_start = run_start_mask(packed_keys >> np.uint64(32))
        group_ids = np.cumsum(is_run_start) - 1
        totals = np.bincount(
            group_ids * num_roles + roles[order],
            counts[order],
            is_run_start.sum() * num_roles,
        )
        totals = np.minimum(totals, np.iinfo(np.uint32).max).reshape(-1, num_roles)
        meets_threshold = (totals >= self._least_counts).all(axis=1)[group_ids]
        responses = np.sort(
            sources[order[meets_threshold]].astype(np.int64) << 32
            | group_ids[meets_threshold]
        )
        responses = np.repeat(responses[run_start_mask(responses)], num_roles)
        group_id = responses.astype(np.uint32)
        role = np.arange(len(responses)) % num_roles
        key = keys[order[is_run_start]][group_id]
        return self._parcels.pack(
            partition_id,
            responses >> 32,
            source=partition_id,
            key=key,
            role=role,
            count=totals[group_id, role],
        )


class CorpusBlocks:
    """A corpus's ``doc_id`` and ``text``, hash-partitioned into blocks of up to about ``block_bytes``.

    Rows are sorted within each block before a function is applied, so positions are deterministic
    across passes and task retries. All passes of a query reuse a single shuffle of the texts.

    Duplicate rows always hash to the same block, so rows are deduplicated before partitioning if a single
    id would overflow a block. ``copies`` holds the number of input rows that each block row represents.
    """

    def __init__(self, documents: DataFrame, block_bytes: int) -> None:
        df = documents.select(
            F.col("doc_id").cast("long"), F.col("text").cast("string")
        )
        row_size = (
            F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + _ROW_BYTES
        )
        doc_sizes_df = df.groupBy("doc_id").agg(
            F.sum(row_size).alias("bytes"),
            (F.sum(row_size) - F.max(row_size)).alias("surplus"),
        )
        total_bytes, max_duplicate_bytes = doc_sizes_df.agg(
            F.sum("bytes"), F.max("surplus")
        ).first()
        self.total_bytes = total_bytes or 1
        self._merged = (max_duplicate_bytes or 0) > block_bytes
        if self._merged:
            df = df.groupBy("doc_id", "text").agg(F.count("*").alias("copies"))
        else:
            df = df.withColumn("copies", F.lit(1))
        min_parallelism = min(
            get_shuffle_partitions(df), math.ceil(self.total_bytes / _MIN_BLOCK_BYTES)
        )
        self.count = max(math.ceil(self.total_bytes / block_bytes), min_parallelism)
        max_fan_out = int(
            df.sparkSession.conf.get(MAX_FAN_OUT_SETTING, str(DEFAULT_MAX_FAN_OUT))
        )
        self.routes = ShuffleRouter.between(self.count, max_fan_out)
        block_id = F.pmod(F.xxhash64("doc_id", "text"), F.lit(self.count)).cast("int")
        self._blocks = group_round_robin(df.withColumn("block", block_id), "block")

    def map(self, func: Callable[[int, pa.Table], pa.Table], schema: str) -> DataFrame:
        """Call ``func`` with each block's id and rows."""
        return self._blocks.applyInArrow(
            lambda key, rows: func(*_sort_block(key, rows)), schema
        )

    def map_with(
        self,
        messages: GroupedData,
        func: Callable[[int, pa.Table, pa.Table], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Call ``func`` with each block's id, its rows and the messages routed to it."""
        cogrouped = self._blocks.cogroup(messages)
        return cogrouped.applyInArrow(
            lambda key, rows, block_messages: func(
                *_sort_block(key, rows), block_messages
            ),
            schema,
        )

    def map_rows(
        self,
        messages: GroupedData,
        func: Callable[[int, pa.Table, pa.Table], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Run :meth:`map_with` with a function that returns one row per input row, then restore duplicate rows."""
        if not self._merged:
            return self.map_with(messages, func, schema)

        def apply_with_copies(
            block_id: int, rows: pa.Table, block_messages: pa.Table
        ) -> pa.Table:
            return func(block_id, rows, block_messages).append_column(
                "copies", rows["copies"]
            )

        results_df = self.map_with(
            messages, apply_with_copies, f"{schema}, copies long"
        )
        batches_df = results_df.withColumn(
            "copies", F.explode(F.sequence("copies", F.lit(1), F.lit(-_BATCH_ROWS)))
        )
        batches_df = batches_df.repartition(
            get_shuffle_partitions(batches_df), "doc_id", "copies"
        )
        copy_index = F.explode(
            F.sequence(F.lit(1), F.least("copies", F.lit(_BATCH_ROWS)))
        )
        return batches_df.withColumn("copies", copy_index).drop("copies")


def _sort_block(key: tuple, rows: pa.Table) -> tuple[int, pa.Table]:
    return key[0].as_py(), rows.sort_by(
        [("doc_id", "ascending"), ("text", "ascending")]
    )
