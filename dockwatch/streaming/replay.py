"""Replay a stored log as a stream to reprocess history with the live jobs."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from itertools import accumulate
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from dockwatch import files
from dockwatch.functions.times import timestamp_literal
from dockwatch.scratch import materialize, new_scratch_path
from dockwatch.streaming.control import catch_up, stopping

DEFAULT_BATCHES = 3

_MIN_ROWS_PER_FILE = 1000


class Replay:
    """Replays a log through a file stream source, one batch at a time.

    The log is staged in one parallel write, partitioned by batch. Releasing a batch moves its
    directory into the stream's source path, so all of its files become visible together.
    """

    def __init__(
        self,
        log_df: DataFrame,
        batch_number: Column,
        batches: int,
        size: int | None = None,
    ) -> None:
        self._spark = log_df.sparkSession
        self._no_rows = log_df.limit(0)
        self._folder = new_scratch_path(self._spark, "replay")
        self._unreleased = [f"batch={index}" for index in range(batches)]
        # Cap files at twice a batch's rows per core, so reads stay parallel even if the log is stored in arrival order.
        target_file_count = batches * self._spark.sparkContext.defaultParallelism
        rows_per_file = max(
            2 * (log_df.count() if size is None else size) // target_file_count,
            _MIN_ROWS_PER_FILE,
        )
        writer = log_df.withColumn("batch", batch_number).write.option(
            "maxRecordsPerFile", rows_per_file
        )
        writer.partitionBy("batch").parquet(f"{self._folder}/held")
        files.create_directory(self._spark, f"{self._folder}/released")

    @classmethod
    def in_order(
        cls,
        log_df: DataFrame,
        arrival_col: str,
        batches: int = DEFAULT_BATCHES,
        reverse: bool = False,
    ) -> Replay:
        """Split a log into roughly equal batches by an integer or timestamp column."""
        position = F.col(arrival_col).cast("long")
        quantiles = F.percentile_approx(
            position, [(index + 1) / batches for index in range(batches)], 100
        )
        row_count, upper_bounds = log_df.agg(F.count("*"), quantiles).first()
        batch_number = sum(
            ((position > bound).cast("int") for bound in (upper_bounds or [])[:-1]),
            F.lit(0),
        )
        return cls(
            log_df,
            batches - 1 - batch_number if reverse else batch_number,
            batches,
            row_count,
        )

    @classmethod
    def cut_at(
        cls, log_df: DataFrame, arrival_col: str, cutoffs: Sequence[datetime]
    ) -> Replay:
        """Split a log so that a new batch starts at each cutoff timestamp."""
        batch_number = sum(
            (
                (F.col(arrival_col) >= timestamp_literal(cutoff)).cast("int")
                for cutoff in cutoffs
            ),
            F.lit(0),
        )
        return cls(log_df, batch_number, len(cutoffs) + 1)

    @classmethod
    def paced(
        cls, log_df: DataFrame, order_cols: Sequence[str], max_rows: int
    ) -> Replay:
        """Sort a log and split it into batches of exactly ``max_rows`` rows. The last batch may be smaller."""
        id_cols = {
            "shard": F.spark_partition_id(),
            "row": F.monotonically_increasing_id(),
        }
        sorted_df = materialize(
            log_df.orderBy(*order_cols).withColumns(id_cols), "ordered"
        )
        shard_stats = sorted(
            sorted_df.groupBy("shard").agg(F.min("row"), F.count("*")).collect()
        )
        starts = list(
            accumulate((row_count for _, _, row_count in shard_stats), initial=0)
        )
        offsets = {
            shard: start - first_id
            for (shard, first_id, _), start in zip(shard_stats, starts)
        }
        offset_by_shard = F.lit(
            [offsets.get(shard, 0) for shard in range(max(offsets, default=0) + 1)]
        )
        batch_number = F.floor(
            (F.col("row") + offset_by_shard[F.col("shard")]) / max_rows
        )
        return cls(sorted_df, batch_number, ceil(starts[-1] / max_rows), starts[-1])

    def stream(self) -> DataFrame:
        """Return a streaming DataFrame over the released batches."""
        reader = self._spark.readStream.schema(self._no_rows.schema).option(
            "recursiveFileLookup", "true"
        )
        return reader.parquet(f"{self._folder}/released")

    def release(self) -> None:
        """Move the next batch into the stream's source path."""
        batch_dir = self._unreleased.pop(0)
        staged_path = f"{self._folder}/held/{batch_dir}"
        released_path = f"{self._folder}/released/{batch_dir}"
        if not files.list_data_names(self._spark, staged_path):
            # Write an empty file so that sinks still receive a batch with no rows.
            self._no_rows.write.parquet(staged_path)
        files.move(self._spark, staged_path, released_path)

    def feed(self, *queries: StreamingQuery) -> None:
        """Release the remaining batches one at a time to running queries, then stop the queries."""
        with stopping(queries):
            while self._unreleased:
                self.release()
                catch_up(queries)
