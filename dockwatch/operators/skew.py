"""Mitigate data skew when one city, station or poll accounts for much of the data."""

from __future__ import annotations

from collections.abc import Sequence
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockwatch.scratch import materialize

MAX_GROUP_ROWS_SETTING = "spark.dockwatch.maxGroupRows"
DEFAULT_MAX_GROUP_ROWS = 500_000

ROWS_PER_TASK_SETTING = "spark.dockwatch.rowsPerTask"
DEFAULT_ROWS_PER_TASK = 500_000


def get_max_group_rows(spark: SparkSession) -> int:
    """Return the maximum number of rows per key that a single task may sort."""
    return int(spark.conf.get(MAX_GROUP_ROWS_SETTING, str(DEFAULT_MAX_GROUP_ROWS)))


def get_shuffle_partition_count(spark: SparkSession, row_count: int) -> int:
    """Return a shuffle partition count that keeps rows per task bounded as ``row_count`` grows.

    Spark sizes partitions by compressed bytes, but these narrow rows are twenty times larger in a sort or hash table.
    """
    rows_per_task = int(
        spark.conf.get(ROWS_PER_TASK_SETTING, str(DEFAULT_ROWS_PER_TASK))
    )
    return max(ceil(row_count / rows_per_task), spark.sparkContext.defaultParallelism)


def can_broadcast(df: DataFrame) -> bool:
    """Check if the estimated size is within the auto-broadcast threshold, so a join won't shuffle the other side."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() <= threshold


def find_skewed_keys(
    df: DataFrame, keys: Sequence[str], max_rows: int
) -> DataFrame | None:
    """Return keys with more than ``max_rows`` rows and the number of ``parts`` each needs, or None if there are none.

    Triggers a count that reads only the key columns and is partially aggregated before the shuffle.
    """
    skewed_keys = df.groupBy(*keys).count().filter(F.col("count") > max_rows)
    if skewed_keys.isEmpty():
        return None
    return materialize(
        skewed_keys.select(*keys, F.ceil(F.col("count") / max_rows).alias("parts")),
        "oversized",
    )


def join_group_totals(
    df: DataFrame, totals: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join each row to its group's aggregates, avoiding a window over the group.

    AQE splits a skewed join only if both sides come directly from a shuffle. An aggregate
    on the join keys doesn't, so the small totals table is shuffled again with a rebalance hint.
    """
    return df.join(totals.hint("rebalance"), list(keys), how)


def repartition_if_skewed(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition a scan across all cores only if a partition has more than twice the average rows per core.

    For Parquet, counting rows per partition reads only the file footers.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    max_partition_rows, total_rows = (
        df.groupBy(F.spark_partition_id())
        .count()
        .agg(F.max("count"), F.sum("count"))
        .first()
    )
    return (
        df.repartition(parallelism, *keys)
        if total_rows and max_partition_rows > 2 * total_rows / parallelism
        else df
    )
