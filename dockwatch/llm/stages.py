"""Helpers for partitioning and materializing the stages of a long-running job."""

from __future__ import annotations

from pyspark.sql import DataFrame, GroupedData

from dockwatch.scratch import materialize

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def get_shuffle_partitions(rows: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def group_round_robin(rows: DataFrame, id_column: str) -> GroupedData:
    """Group by a column of consecutive IDs, assigning groups to partitions round-robin.

    Each task gets only a few equally sized groups, so hash partitioning would cause significant skew.
    """
    return rows.repartitionById(get_shuffle_partitions(rows), id_column).groupBy(
        id_column
    )


def settle(rows: DataFrame, label: str) -> DataFrame:
    """Run :func:`~dockwatch.scratch.materialize` and have Spark clean up the upstream shuffle files.

    They are never read again, but would otherwise fill the executors' disks until the next garbage collection.
    """
    conf = rows.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_SETTING)
    conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        return materialize(rows, label)
    finally:
        conf.set(_SHUFFLE_CLEANUP_SETTING, previous_value)
