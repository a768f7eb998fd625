"""State persisted between micro-batches as a DataFrame.

Spark's built-in stateful functions pass a key's entire batch to one Python call. Storing the state as
rows lets a batch be processed with ordinary window functions in the JVM, where a hot key can be split.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockwatch import files


class BatchStateStore:
    """Stores state in two alternating folders under a query's checkpoint location.

    Each batch reads the previous batch's folder and writes to the other one, so a retry starts from
    the same state as the failed attempt.
    """

    def __init__(self, checkpoint: str) -> None:
        self._folder = f"{checkpoint.rstrip('/')}/handover"

    def prepend(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Union a batch with the previous batch's state. ``fresh`` is true for rows from the current batch."""
        current_df = batch_df.withColumn("fresh", F.lit(True))
        if batch_id == 0:
            return current_df
        state_df = batch_df.sparkSession.read.schema(batch_df.schema).parquet(
            self._slot(batch_id - 1)
        )
        return current_df.unionByName(state_df.withColumn("fresh", F.lit(False)))

    def leave(self, state_df: DataFrame, batch_id: int) -> None:
        """Save state for the next batch. The columns must match those that batch passes to :meth:`prepend`."""
        state_df.write.mode("overwrite").parquet(self._slot(batch_id))

    def _slot(self, batch_id: int) -> str:
        return f"{self._folder}/{batch_id % 2}"


def get_or_compute_changes(
    batch_df: DataFrame,
    batch_id: int,
    checkpoint: str,
    compute_changes: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Return the result of ``compute_changes``, saved on the batch's first attempt and reused on retries.

    Changes computed from a table can then be safely reapplied to that table after a failure.
    """
    spark = batch_df.sparkSession
    folder = f"{checkpoint.rstrip('/')}/decided"
    if not files.exists(spark, f"{folder}/_BATCH_{batch_id}"):
        changes = compute_changes(batch_df)
        changes.write.mode("overwrite").parquet(folder)
        files.create_marker(spark, f"{folder}/_BATCH_{batch_id}")
        return spark.read.schema(changes.schema).parquet(folder)
    return spark.read.parquet(folder)
