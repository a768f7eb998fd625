"""Tests that skew handling splits hot keys across tasks without changing results."""

import random
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from dockwatch.operators.skew import MAX_GROUP_ROWS_SETTING, join_group_totals
from dockwatch.operators.timeline import Timeline
from dockwatch.schemas import INT, LONG, TEXT, struct_of
from tests.support.rows import assert_rows, make_df


def test_timeline_matches_python_reference(spark, group_sizes):
    rng = random.Random(3)
    rows, expected = [], []
    for key, size in {"hot": 150, "cold": 5, "lone": 1}.items():
        positions = sorted([-(10**12)] + [rng.randrange(60) for _ in range(size - 1)])
        values = [
            None if 40 < index < 90 else rng.choice([None, 1, 2])
            for index in range(size)
        ]
        forward_filled = accumulate(
            values, lambda acc, value: acc if value is None else value
        )
        running_counts = accumulate(int(value == 1) for value in values)
        series = [
            (key, position, index, value)
            for index, (position, value) in enumerate(zip(positions, values))
        ]
        rows += series
        expected += [
            (*row, *derived)
            for row, *derived in zip(
                series,
                [None, *values],
                [*values[1:], None],
                forward_filled,
                running_counts,
            )
        ]
    rng.shuffle(rows)

    df = make_df(spark, struct_of(key=TEXT, position=LONG, tie=INT, value=INT), rows)
    timeline = Timeline(df, ["key"], ["position", "tie"])
    value = F.col("value")
    df = timeline.following(timeline.previous(df, before=value), after=value)
    df = timeline.running_count(timeline.carried(df, held=value), ones=value == 1)
    assert_rows(
        df.select("key", "position", "tie", "value", "before", "after", "held", "ones"),
        expected,
    )


def test_timeline_splits_hot_key_across_tasks(spark, settings):
    settings(
        {
            MAX_GROUP_ROWS_SETTING: 500,
            "spark.sql.adaptive.coalescePartitions.enabled": False,
        }
    )
    df = spark.range(60_000).withColumn(
        "key", F.when(F.col("id") % 3 == 0, -1).otherwise(F.col("id") % 1000)
    )
    lagged_df = Timeline(df, ["key"], ["id"]).previous(df, before=F.col("id"))
    counts_df = lagged_df.groupBy(F.spark_partition_id()).agg(
        F.count_if((F.col("key") == -1) & (F.col("before") >= 0))
    )
    hot_rows_per_task = [count for _, count in counts_df.collect()]
    assert sum(hot_rows_per_task) == 19_999
    assert max(hot_rows_per_task) < 20_000 / 3


def test_join_group_totals_uses_aqe_skew_join_for_hot_key(spark, settings):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    df = spark.range(100_000).withColumn(
        "city", F.when(F.col("id") % 2 == 0, -1).otherwise(F.col("id") % 1000)
    )
    joined_df = join_group_totals(df, df.groupBy("city").count(), ["city"])
    assert joined_df.toArrow().num_rows == 100_000
    assert "skew=true" in joined_df._jdf.queryExecution().executedPlan().toString()
