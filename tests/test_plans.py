"""Tests for physical plan properties that affect performance at scale."""

import re
from datetime import date

import pytest

from dockwatch.cli import jobs, main
from dockwatch.functions.times import day_bounds
from dockwatch.queries.index import discover_queries
from dockwatch.schemas import (
    FEED_REGISTRY,
    FEED_RESPONSES,
    PUBLISHED_MESSAGES,
    STATION_HOURS,
)
from dockwatch.sources.topics import FolderTopic
from tests.support.rows import at, make_df, collect_tuples


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def plan(spark, settings, awkward):
    """Return a function that gets a named query's physical plan, with auto-broadcast joins disabled."""
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.maxMetadataStringLength": 2000,
        }
    )
    return lambda name: get_executed_plan(discover_queries()[name](spark, awkward))


def test_time_range_read_prunes_partitions_and_pushes_down_filters(table, settings):
    settings({"spark.sql.maxMetadataStringLength": 2000})
    hourly = table(STATION_HOURS, [("a", "1", at("10:00"), 1.0, 2.0)])
    physical_plan = get_executed_plan(
        hourly.read(*day_bounds(date(2024, 1, 16), 1)).select("bikes")
    )
    assert re.search(
        r"PartitionFilters: \[.*day#\d+ >= 2024-01-15.*day#\d+ <= 2024-01-15",
        physical_plan,
    )
    assert "LessThan(updated_at,2024-01-15" in physical_plan
    assert "ReadSchema: struct<updated_at:timestamp,bikes:double>" in physical_plan


def test_publish_prunes_old_partitions_and_payload_column(spark, settings, tmp_path):
    settings({"spark.sql.maxMetadataStringLength": 2000})
    topic = FolderTopic(spark, f"{tmp_path}/topic")
    topic.publish(
        make_df(spark, PUBLISHED_MESSAGES, [(1, at("23:59", 14), b"a", b"{}", 1)])
    )
    topic.publish(
        make_df(spark, PUBLISHED_MESSAGES, [(2, at("00:01"), b"a", b"{}", 1)])
    )
    assert collect_tuples(topic.read(), "message_id") == [(1,)]
    physical_plan = get_executed_plan(topic.sent_polls(19_736))
    assert re.search(r"PartitionFilters: \[.*day#\d+\) >= 19736", physical_plan)
    assert "payload" not in physical_plan.partition("ReadSchema")[2]


def test_ingest_since_prunes_partitions_without_splitting_polls(
    table, settings, monkeypatch, tmp_path
):
    settings({"spark.sql.maxMetadataStringLength": 2000})
    fetches = [
        (1, at("10:00", 14)),
        (2, at("09:30")),
        (3, at("09:59")),
        (3, at("10:01")),
    ]
    rows = [
        (i, poll_id, "a", "page", 0, fetched_at, "{}")
        for i, (poll_id, fetched_at) in enumerate(fetches)
    ]
    input_args = f"--responses {table(FEED_RESPONSES, rows).path} --registry {table(FEED_REGISTRY, []).path}"
    captured_dfs = []
    monkeypatch.setattr(
        jobs, "ingest_feeds", lambda responses_df, *_: captured_dfs.append(responses_df)
    )
    output_args = f"--topic {tmp_path}/topic --quarantine {tmp_path}/rejects"
    main(f"ingest {input_args} {output_args} --since 2024-01-15T10:00".split())
    assert collect_tuples(captured_dfs[0], "response_id") == [(2,), (3,)]
    assert re.search(
        r"PartitionFilters: \[.*day#\d+ >= 2024-01-15",
        get_executed_plan(captured_dfs[0]),
    )


@pytest.mark.parametrize(
    "name",
    [
        "hourly_availability",
        "daily_occupancy",
        "daily_station_summary",
        "hour_of_week_profile",
        "rolling_station_occupancy",
        "availability_anomalies",
        "station_hourly_flows",
        "time_weighted_availability",
        "empty_full_episodes",
        "stuck_counters",
        "latest_status",
    ],
)
def test_per_station_reports_shuffle_once(plan, name):
    assert plan(name).count("Exchange ") == 1


@pytest.mark.parametrize(
    "name", ["station_catalog", "corrected_paged_hourly_means", "forecast_revisions"]
)
def test_filters_do_not_reparse_json(spark, awkward, name):
    optimized_plan = (
        discover_queries()[name](spark, awkward)
        ._jdf.queryExecution()
        .optimizedPlan()
        .toString()
    )
    assert optimized_plan.count("parseJson") == 1


def test_gbfs_join_pushes_down_kind_filter_on_each_side(plan):
    physical_plan = plan("conform_gbfs_feeds")
    assert (
        "EqualTo(kind,status)" in physical_plan
        and "EqualTo(kind,information)" in physical_plan
    )


def test_ranking_applies_window_group_limit_before_shuffle(plan):
    assert re.search(r"WindowGroupLimit .* Partial", plan("busiest_stations"))


@pytest.mark.parametrize(
    "name",
    [
        "conform_gbfs_feeds",
        "forecast_records",
        "rain_adjusted_baselines",
        "prediction_backtest",
        "tune_prediction_rule",
        "station_hour_grid",
        "history_gaps",
        "occupancy_rollup",
        "weekly_station_report",
        "nearest_stations_with_bikes",
    ],
)
def test_plan_has_no_forced_broadcast_cross_join_single_partition_or_python_udf(
    plan, name
):
    assert not re.search(
        r"Broadcast|CartesianProduct|SinglePartition|BatchEvalPython", plan(name)
    )


def test_seeded_rows_are_read_without_broadcast(spark, awkward):
    assert "Broadcast" not in get_executed_plan(
        discover_queries()["seed_station_history"](spark, awkward)
    )
