"""Apply Python functions to a column in size-bounded Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from dockwatch.llm.arrays import split_by_weight

# Small enough for a chunk's intermediate arrays to stay in the CPU cache.
CHUNK_BYTES = 1 << 18


def decode_texts(column: pa.Array) -> list[str]:
    """Decode a text column to Python strings. Nulls become empty strings and invalid UTF-8 becomes U+FFFD."""
    return [
        text.decode("utf-8", "replace")
        for text in column.cast(pa.large_binary()).fill_null(b"").to_pylist()
    ]


def iter_chunk_slices(
    column: pa.Array | pa.ChunkedArray, target_bytes: int = CHUNK_BYTES
) -> Iterator[slice]:
    """Split a column into consecutive row slices of about ``target_bytes`` each."""
    if pa.types.is_nested(column.type):
        row_sizes = np.full(len(column), column.nbytes // max(len(column), 1))
    else:
        row_sizes = pc.binary_length(column).fill_null(0).to_numpy()
    return split_by_weight(row_sizes + 1, target_bytes)


def with_derived_columns(
    df: DataFrame,
    source_col: str,
    derived_ddl: str,
    compute: Callable[[pa.Array], Sequence],
    keep_source: bool = True,
    piece_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Add columns by applying ``compute`` to chunks of ``source_col``, without a shuffle.

    ``derived_ddl`` is their DDL schema. They replace input columns of the same name; all others pass through.
    """
    derived_schema = StructType.fromDDL(derived_ddl)
    arrow_types = [to_arrow_type(field.dataType) for field in derived_schema]
    input_names = [name.lower() for name in df.columns]
    source_index = input_names.index(source_col.lower())
    dropped_names = {name.lower() for name in derived_schema.names} | (
        set() if keep_source else {source_col.lower()}
    )
    passthrough_indices = [
        index for index, name in enumerate(input_names) if name not in dropped_names
    ]
    positional_df = df.toDF(*(f"_{index}" for index in range(len(input_names))))
    schema = StructType(
        [
            *(positional_df.schema[index] for index in passthrough_indices),
            *derived_schema,
        ]
    )

    def append_columns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk_slice in iter_chunk_slices(
                batch.column(source_index), piece_bytes
            ):
                chunk = batch[chunk_slice]
                derived = [
                    pa.array(values, dtype)
                    for values, dtype in zip(
                        compute(chunk.column(source_index)), arrow_types
                    )
                ]
                yield pa.record_batch(
                    [*(chunk.column(index) for index in passthrough_indices), *derived],
                    names=schema.names,
                )

    return positional_df.mapInArrow(append_columns, schema).toDF(
        *(df.columns[index] for index in passthrough_indices), *derived_schema.names
    )
