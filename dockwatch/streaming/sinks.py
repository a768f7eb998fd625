"""Streaming sinks that write to a table, a log or the console.

Every query stores its offsets and state in a checkpoint directory and resumes from there. A
``trigger`` is an interval such as ``"10 minutes"``; without one, micro-batches run back to back.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from dockwatch.scratch import scratch_scope
from dockwatch.sources.logs import AppendOnlyLog
from dockwatch.sources.tables import Table


def _build_writer(
    stream_df: DataFrame, output_mode: str, checkpoint: str, trigger: str | None
) -> DataStreamWriter:
    writer = stream_df.writeStream.outputMode(output_mode).option(
        "checkpointLocation", checkpoint
    )
    return writer.trigger(processingTime=trigger) if trigger else writer


def for_each_batch(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    checkpoint: str,
    trigger: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Call ``process_batch`` with each micro-batch and its id. The same batch is redelivered after a failure."""

    def process_in_scratch_scope(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(batch_df.sparkSession):
            process_batch(batch_df, batch_id)

    return (
        _build_writer(stream_df, output_mode, checkpoint, trigger)
        .foreachBatch(process_in_scratch_scope)
        .start()
    )


def stream_upsert(
    stream_df: DataFrame, table: Table, checkpoint: str, trigger: str | None = None
) -> StreamingQuery:
    """Upsert the rows that each batch changed."""
    table.prepare()
    return for_each_batch(
        stream_df,
        lambda batch_df, _: table.upsert_increment(batch_df),
        checkpoint,
        trigger,
        "update",
    )


def stream_replace(
    stream_df: DataFrame, table: Table, checkpoint: str, trigger: str | None = None
) -> StreamingQuery:
    """Overwrite the table with the complete aggregation result after each batch."""
    table.prepare()
    return for_each_batch(
        stream_df,
        lambda batch_df, _: table.replace(batch_df),
        checkpoint,
        trigger,
        "complete",
    )


def stream_append(
    stream_df: DataFrame,
    log: AppendOnlyLog,
    checkpoint: str,
    trigger: str | None = None,
) -> StreamingQuery:
    """Append every row to a log exactly once."""
    return _build_writer(
        stream_df.select(*log.schema.names), "append", checkpoint, trigger
    ).start(log.path, "parquet")


def stream_preview(
    stream_df: DataFrame, checkpoint: str, trigger: str | None = None
) -> StreamingQuery:
    """Print the first rows of each batch, untruncated."""
    return _build_writer(stream_df, "append", checkpoint, trigger).start(
        format="console", truncate=False
    )
