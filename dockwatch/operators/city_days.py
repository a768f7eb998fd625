"""Partitioning of hourly rows that lets joins by city, station and hour reuse a single shuffle."""

from __future__ import annotations

from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockwatch.operators.skew import (
    DEFAULT_ROWS_PER_TASK,
    ROWS_PER_TASK_SETTING,
    get_shuffle_partition_count,
)
from dockwatch.scratch import materialize

# Large cities are salted into buckets well below the target task size, so that several fit in one task.
_PARTS_PER_TASK = 4


class CityDayPartitioner:
    """Partitions rows by ``day`` and ``city``. Co-partitioned tables join on ``task`` without another shuffle.

    ``row_counts`` holds the number of ``rows`` per city and day. It is only used to balance partitions,
    so estimates are sufficient. Large days are split by city and large cities by station, and each
    partition holds as few days as possible.
    """

    def __init__(self, row_counts: DataFrame) -> None:
        spark = row_counts.sparkSession
        rows_per_task = int(
            spark.conf.get(ROWS_PER_TASK_SETTING, str(DEFAULT_ROWS_PER_TASK))
        )
        row_counts = row_counts.withColumn(
            "parts", F.ceil(F.col("rows") * _PARTS_PER_TASK / rows_per_task)
        )
        daily_stats = (
            row_counts.groupBy("day")
            .agg(F.sum("rows").alias("rows"), F.max("parts").alias("parts"))
            .collect()
        )
        self._per_day = max(
            (ceil(day.rows / rows_per_task) for day in daily_stats), default=1
        )
        # Give each day dedicated partitions, unless that would leave them below half the target size.
        max_partitions = get_shuffle_partition_count(
            spark, 2 * sum(day.rows for day in daily_stats)
        )
        self._tasks = min(self._per_day * max(len(daily_stats), 1), max_partitions)
        self._large_cities = None
        if self._per_day > 1 and any(day.parts > 1 for day in daily_stats):
            num_buckets = F.least(F.max("parts"), F.lit(self._per_day)).alias("parts")
            self._large_cities = materialize(
                row_counts.filter("parts > 1").groupBy("city").agg(num_buckets),
                "large-cities",
            )

    def deal(self, station_df: DataFrame) -> DataFrame:
        """Shuffle each row to the partition (``task``) for its station and day."""
        salt = F.pmod(F.xxhash64("station_id"), "parts")
        return self._shuffle(self._with_parts(station_df), salt)

    def copy(self, city_df: DataFrame) -> DataFrame:
        """Replicate each row to every partition (``task``) for its city and day."""
        salt = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
        return self._shuffle(self._with_parts(city_df), salt)

    def _with_parts(self, df: DataFrame) -> DataFrame:
        if self._large_cities is None:
            return df.withColumn("parts", F.lit(1))
        return df.join(self._large_cities, "city", "left").fillna({"parts": 1})

    def _shuffle(self, df: DataFrame, salt: Column) -> DataFrame:
        partition_offset = F.pmod(
            F.hash("city").cast("long") + F.col("part"), self._per_day
        )
        partition_id = F.pmod(
            F.col("day") * self._per_day + partition_offset, self._tasks
        ).cast("int")
        assigned_df = (
            df.withColumn("part", salt)
            .withColumn("task", partition_id)
            .drop("part", "parts")
        )
        return assigned_df.repartitionById(self._tasks, "task")
