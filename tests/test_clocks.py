"""Tests for converting history to UTC with minimal shuffling."""

from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from dockwatch.operators.clocks import convert_to_utc
from dockwatch.operators.skew import ROWS_PER_TASK_SETTING
from dockwatch.plans.maintenance import convert_history_to_utc
from dockwatch.schemas import FEED_REGISTRY, FEED_RESPONSES, UTC_HOURS
from dockwatch.sources.parquet import ParquetTable
from tests.support.failures import SimulatedCrash
from tests.support.rows import assert_rows, at, make_df
from tests.test_task_sizes import (
    make_single_city_df,
    count_shuffled_rows,
    get_partition_sizes,
)

BROADCAST_THRESHOLD_KEY = "spark.sql.autoBroadcastJoinThreshold"


def with_null_offset(hourly_df):
    return hourly_df.withColumn("offset_minutes", F.lit(None).cast("int"))


@pytest.fixture
def offsets(spark):
    return spark.sql("SELECT 'a' AS city, 60 AS offset_minutes")


@pytest.mark.parametrize(("limit", "shuffles"), [("10m", 0), ("-1", 1)])
def test_shuffles_history_only_when_offsets_are_not_broadcast(
    spark, table, settings, monkeypatch, limit, shuffles
):
    hourly_table = table(UTC_HOURS)
    shuffled_counts = []
    original_write = DataFrameWriter.parquet
    hourly_table.replace(with_null_offset(make_single_city_df(spark, 50, 120)))
    settings({BROADCAST_THRESHOLD_KEY: limit})

    def record_shuffle_and_write(writer, path):
        shuffled_counts.append(count_shuffled_rows(writer._df))
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_shuffle_and_write)
    convert_history_to_utc(
        make_df(spark, FEED_RESPONSES, []),
        make_df(spark, FEED_REGISTRY, []),
        hourly_table,
    )
    assert (
        hourly_table.read().count() == 6000
        and 0 < sum(shuffled_counts) < (shuffles + 0.1) * 6000
    )


def test_shuffle_partitions_have_bounded_size_and_span_under_one_day(
    spark, settings, offsets
):
    settings({BROADCAST_THRESHOLD_KEY: -1, ROWS_PER_TASK_SETTING: 1200})
    utc_df = convert_to_utc(
        with_null_offset(make_single_city_df(spark, 200, 120)), offsets
    )
    spans = (
        utc_df.groupBy(F.spark_partition_id())
        .agg(F.max("updated_at") - F.min("updated_at"))
        .collect()
    )
    assert (
        all(span.days == 0 for _, span in spans)
        and max(get_partition_sizes(utc_df)) <= 1800
    )


@pytest.mark.parametrize("limit", ["10m", "-1"])
@pytest.mark.parametrize(
    ("stored", "expected"),
    [
        ([], []),
        (
            [("a", "1", at(time), None) for time in ("00:30", "00:30", "00:30:00.5")]
            + [("a", "1", at("10:00", 16), None)],
            [("a", "1", at(time, 14), 60) for time in ("23:30", "23:30:00.5")]
            + [("a", "1", at("09:00", 16), 60)],
        ),
        (
            [
                (None, "1", at("10:00"), None),
                ("a", None, at("10:00", 16), None),
                ("a", "1", None, None),
            ]
            * 2,
            [
                (None, "1", at("10:00"), 0),
                ("a", None, at("09:00", 16), 60),
                ("a", "1", None, 60),
            ],
        ),
        (
            [
                ("a", "1", at("00:00"), None),
                ("a", "1", at("23:00", 14), 60),
                ("b", "1", at("10:00"), 30),
            ],
            [("a", "1", at("23:00", 14), 60), ("b", "1", at("10:00"), 30)],
        ),
    ],
    ids=["empty", "repeated keys", "null keys", "partly moved"],
)
def test_converts_each_key_exactly_once(
    spark, settings, offsets, limit, stored, expected
):
    settings({BROADCAST_THRESHOLD_KEY: limit})
    hourly_df = make_df(
        spark, UTC_HOURS, [(*row[:3], 1.0, None, row[3]) for row in stored]
    )
    assert_rows(
        UTC_HOURS.conform(convert_to_utc(hourly_df, offsets)),
        [(*row[:3], 1.0, None, row[3]) for row in expected],
    )


def test_next_job_completes_interrupted_replace_of_rows_grouped_by_day(
    spark, table, monkeypatch
):
    old_rows, new_rows = (
        [("a", "1", at("10:00", day), bikes, None, 0) for day in (14, 15)]
        for bikes in (1.0, 2.0)
    )
    hourly_table = table(UTC_HOURS, old_rows)
    max_writers = spark.conf.get("spark.sql.maxConcurrentOutputFileWriters")

    def clear_and_crash(_):
        hourly_table._empty(["2024-01-15"])
        raise SimulatedCrash("replace")

    monkeypatch.setattr(hourly_table, "_write", clear_and_crash)
    with pytest.raises(SimulatedCrash):
        hourly_table.replace(make_df(spark, UTC_HOURS, new_rows), grouped_by_day=True)
    reopened_table = ParquetTable(spark, hourly_table.path, UTC_HOURS)
    reopened_table.prepare()
    assert_rows(reopened_table.read(), new_rows)
    assert {folder.name for folder in Path(hourly_table.path).glob("day=*")} == {
        "day=2024-01-14",
        "day=2024-01-15",
    }
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == max_writers
