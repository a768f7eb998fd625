"""Test streaming queries across micro-batch boundaries, late data, crashes and restarts."""

import json
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from dockwatch import schemas
from dockwatch.functions.times import as_utc
from dockwatch.operators.snapshots import to_observations
from dockwatch.queries import live
from dockwatch.session import CLUSTER_SETTINGS
from dockwatch.sources.dataset import Dataset
from dockwatch.streaming import aggregates, monitors
from dockwatch.streaming.alerts import start_empty_alerts
from dockwatch.streaming.control import catch_up, drain, format_progress, supervise
from dockwatch.streaming.gbfs import split_gbfs_streams, start_gbfs_join
from dockwatch.streaming.handover import BatchStateStore
from dockwatch.streaming.live import CATCH_UP_TRIGGERS, LiveJob
from dockwatch.streaming.replay import Replay
from dockwatch.streaming.sessions import start_reporting_sessions
from dockwatch.streaming.sinks import stream_append
from dockwatch.streaming.weather import merge_forecasts
from tests.support.failures import crash_after
from tests.support.rows import (
    assert_matches_sql,
    assert_rows,
    at,
    make_df,
    run_sql,
    collect_tuples,
)


def replay_one_row_per_batch(spark, spec, rows):
    """Create a replay with one row per micro-batch. The first column must be a zero-based sequence number."""
    return Replay(make_df(spark, spec, rows), F.col(spec.columns[0]), len(rows))


def make_message(message_id, published_at, *reports):
    stations = [
        {
            "station_id": "1",
            "num_bikes_available": bikes,
            "last_reported": as_utc(reported_at).timestamp(),
        }
        for reported_at, bikes in reports
    ]
    return (
        message_id,
        published_at,
        b"a",
        json.dumps({"stations": stations, "city": "a"}).encode(),
    )


@pytest.fixture
def data(spark, awkward):
    return Dataset(spark, awkward)


def test_live_job_recovers_from_crash_between_write_and_commit(
    data, monkeypatch, tmp_path
):
    job = LiveJob(
        data.new_table(schemas.COUNTED_HOURS),
        data.new_table(schemas.STATION_STATE),
        str(tmp_path),
    )
    replay = live.create_message_replay(data)
    crash_after(monkeypatch, job.hourly, "upsert_increment", call=2)
    with pytest.raises(StreamingQueryException):
        replay.feed(*job.start(replay.stream(), CATCH_UP_TRIGGERS))

    resumed_queries = job.start(replay.stream(), CATCH_UP_TRIGGERS)
    replay.feed(*resumed_queries)
    assert_matches_sql(job.hourly.read(), data.folder, "streamed_hours")
    assert_matches_sql(job.state.read(), data.folder, "streamed_state")
    assert_matches_sql(job.log("readings").read(), data.folder, "message_readings")
    rows_read_after_restart = sum(
        progress.numInputRows for progress in resumed_queries[0].recentProgress
    )
    assert (
        0 < rows_read_after_restart < data.read(schemas.SNAPSHOT_MESSAGES).count() / 2
    )


def test_query_failure_stops_all_live_queries(data, monkeypatch, tmp_path):
    tables = data.new_table(schemas.STATION_HOURS), data.new_table(
        schemas.STATION_STATE
    )
    job = LiveJob(*tables, str(tmp_path), watermark="2 hours", console=True)
    replay = live.create_message_replay(data)
    crash_after(monkeypatch, job.state, "replace")
    replay.release()
    queries = job.start(replay.stream(), CATCH_UP_TRIGGERS)
    with pytest.raises(StreamingQueryException):
        supervise(queries)
    assert len(queries) == 5 and not any(query.isActive for query in queries)


def test_alerts_are_logged_exactly_once_on_batch_retry(data, monkeypatch):
    replay = Replay.in_order(data.read(schemas.STATION_READINGS), "seq", batches=5)
    alerts = data.new_log(schemas.ALERT_SCHEMA)
    checkpoint = data.new_checkpoint()
    crash_after(monkeypatch, BatchStateStore, "leave", call=3)
    with pytest.raises(StreamingQueryException):
        replay.feed(start_empty_alerts(replay.stream(), alerts, checkpoint))
    replay.feed(start_empty_alerts(replay.stream(), alerts, checkpoint))
    assert_matches_sql(alerts.read(), data.folder, "stream_empty_station_alerts")


def test_late_report_merges_sessions_despite_batch_retry(spark, data, monkeypatch):
    times = [at("10:00", 3), at("23:40", 14), at("00:40"), at("01:10:01"), at("00:10")]
    rows = [
        (seq, "a", "1", 1, 9, reported_at, at("12:00"))
        for seq, reported_at in enumerate(times)
    ]
    readings_df = make_df(spark, schemas.STATION_READINGS, rows)
    replay = Replay(readings_df, F.greatest(F.col("seq") - 2, F.lit(0)), 3)
    sessions = data.new_table(schemas.REPORTING_SESSIONS)
    checkpoint = data.new_checkpoint()
    replay.release()
    drain([start_reporting_sessions(replay.stream(), sessions, checkpoint)])
    (unaffected_file,) = Path(sessions.path).glob("day=2024-01-03/*.parquet")

    crash_after(monkeypatch, sessions, "supersede", call=2)
    with pytest.raises(StreamingQueryException):
        replay.feed(start_reporting_sessions(replay.stream(), sessions, checkpoint))
    drain([start_reporting_sessions(replay.stream(), sessions, checkpoint)])
    expected = [
        (times[0], times[0], 1),
        (times[1], times[2], 3),
        (times[3], times[3], 1),
    ]
    assert (
        collect_tuples(sessions.read(), "started_at", "ended_at", "readings")
        == expected
    )
    assert unaffected_file.exists()


def test_hourly_means_use_no_state_store_and_write_only_affected_hours(spark, data):
    reports = [("10:05", 2), ("11:05", 9), ("10:55", 5)]
    rows = [
        (seq, "a", "1", bikes, None, at(time_str), at("12:00"))
        for seq, (time_str, bikes) in enumerate(reports)
    ]
    replay = replay_one_row_per_batch(spark, schemas.STATION_READINGS, rows)
    hourly = data.new_table(schemas.COUNTED_HOURS)
    query = monitors.start_hourly_means(replay.stream(), hourly, data.new_checkpoint())
    replay.feed(query)
    assert_rows(
        hourly.read(),
        [("a", "1", at("10:00"), 2, 3.5, None), ("a", "1", at("11:00"), 1, 9.0, None)],
    )
    assert collect_tuples(
        spark.read.parquet(f"{hourly.path}/_changes/version=3"), "updated_at"
    ) == [(at("10:00"),)]
    assert not query.lastProgress.stateOperators and "consumed" in format_progress(
        query
    )


def test_prediction_monitor_reloads_replaced_table(spark, data, table):
    predictions = table(schemas.PREDICTIONS, [("a", "1", at("10:00"), 5, 4.0)])
    rows = [
        (seq, "a", "1", 3, 9, at(time_str), at(time_str))
        for seq, time_str in enumerate(["10:30", "22:30"])
    ]
    replay = replay_one_row_per_batch(spark, schemas.STATION_READINGS, rows)
    errors = data.new_table(schemas.PREDICTION_ERRORS)
    query = monitors.start_prediction_errors(
        replay.stream(), predictions, errors, data.new_checkpoint()
    )
    replay.release()
    catch_up([query])
    predictions.replace(
        make_df(spark, schemas.PREDICTIONS, [("a", "1", at("22:00"), 5, 8.0)])
    )
    replay.feed(query)
    assert collect_tuples(errors.read(), "forecast_at", "mae") == [
        (at("10:00"), 1.0),
        (at("22:00"), 5.0),
    ]


@pytest.mark.parametrize("state_store", [{}, CLUSTER_SETTINGS], ids=["heap", "rocksdb"])
def test_watermark_closes_old_windows_and_ignores_future_timestamps(
    spark, data, settings, state_store
):
    settings(state_store)
    messages = [
        make_message(0, at("10:10"), (at("10:05"), 2), (at("10:05", 30), 99)),
        make_message(1, at("13:10"), (at("10:50"), 4), (at("13:05"), 1)),
        make_message(2, at("13:20"), (at("10:55"), 99), (at("11:55"), 7)),
    ]
    replay = replay_one_row_per_batch(spark, schemas.SNAPSHOT_MESSAGES, messages)
    hourly = data.new_table(schemas.STATION_HOURS)
    diverted_log = data.new_log(schemas.DIVERTED_OBSERVATION_SCHEMA)
    query = monitors.start_watermarked_hours(
        to_observations(replay.stream()), hourly, diverted_log, data.new_checkpoint()
    )
    replay.feed(query)
    assert collect_tuples(hourly.read(), "updated_at", "bikes") == [
        (at("10:00"), 3.0),
        (at("11:00"), 7.0),
        (at("13:00"), 1.0),
    ]
    assert collect_tuples(diverted_log.read(), "message_id", "pos", "reason") == [
        (0, 1, "too_early"),
        (2, 0, "too_late"),
    ]
    assert query.lastProgress.stateOperators[0].numRowsTotal == 2


@pytest.mark.parametrize("tables", ["sample", "awkward"])
def test_watermarked_hours_account_for_every_reading(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    expected_by_key = {
        row[:3]: row for row in collect_tuples(run_sql(data_dir, "streamed_hours"))
    }
    rows = collect_tuples(live.stream_hourly_watermarked(spark, data_dir))
    assert {row[:3]: row[3] + row[6] + row[7] for row in rows} == {
        key: row[3] for key, row in expected_by_key.items()
    }
    complete_rows = [row[:6] for row in rows if row[6:8] == (0, 0)]
    assert_rows(complete_rows, [expected_by_key[row[:3]] for row in complete_rows])
    assert {is_closed for *_, is_closed in rows} == {True, False} and all(
        is_closed for *_, late_count, is_closed in rows if late_count
    )


def test_live_job_counted_and_diverted_readings_reconcile_with_input(data, tmp_path):
    tables = data.new_table(schemas.COUNTED_HOURS), data.new_table(
        schemas.STATION_STATE
    )
    job = LiveJob(*tables, str(tmp_path), watermark="10 minutes")
    replay = live.create_message_replay(data)
    replay.feed(*job.start(replay.stream(), CATCH_UP_TRIGGERS))
    aggregated_count = sum(
        readings for (readings,) in collect_tuples(job.hourly.read(), "readings")
    )
    reasons = [
        reason
        for (reason,) in collect_tuples(
            job.log("diverted", schemas.DIVERTED_OBSERVATION_SCHEMA).read(), "reason"
        )
    ]
    assert (
        aggregated_count + len(reasons)
        == run_sql(data.folder, "message_readings").num_rows
    )
    assert aggregated_count and {"no_station", "no_time", "too_late"} <= set(reasons)


def test_deduplicates_reports_with_bounded_state(spark, data):
    messages = [
        make_message(0, at("10:10"), (at("10:05"), 2)),
        make_message(1, at("10:12"), (at("10:05"), 2), (at("10:05"), 3)),
    ]
    replay = replay_one_row_per_batch(spark, schemas.SNAPSHOT_MESSAGES, messages)
    report_log = data.new_log(schemas.REPORT_SCHEMA)
    reports_df = aggregates.deduplicate_reports(
        to_observations(replay.stream()), remember="1 hour"
    )
    replay.feed(stream_append(reports_df, report_log, data.new_checkpoint()))
    assert collect_tuples(report_log.read(), "bikes") == [(2,), (3,)]


def test_joins_status_to_information_across_batches_and_restart(spark, data):
    def make_response(response_id, feed_type, time_str):
        body = json.dumps(
            {"data": {"stations": [{"station_id": 1, "capacity": response_id}]}}
        )
        return response_id, response_id, "Ville", feed_type, None, at(time_str), body

    arrivals = [
        ("status", "10:00"),
        ("information", "10:00"),
        ("status", "10:10"),
        ("status", "10:10:00.001"),
    ]
    replay = replay_one_row_per_batch(
        spark,
        schemas.FEED_RESPONSES,
        [make_response(index, *row) for index, row in enumerate(arrivals)],
    )
    enriched = data.new_table(schemas.ENRICHED_STATUS)
    checkpoint = data.new_checkpoint()

    def start_query():
        return start_gbfs_join(
            *split_gbfs_streams(replay.stream(), data.read(schemas.FEED_REGISTRY)),
            enriched,
            checkpoint,
        )

    replay.release()
    drain([start_query()])
    replay.feed(start_query())
    joined_rows = collect_tuples(
        enriched.read(), "response_id", "information_at", "capacity"
    )
    assert joined_rows == [(0, at("10:00"), 1), (2, at("10:00"), 1), (3, None, None)]


def test_merge_forecasts_handles_out_of_order_and_duplicate_batches(data):
    responses_df = data.read(schemas.FORECAST_RESPONSES)
    history = data.new_table(schemas.SOURCED_WEATHER_HISTORY)
    history.prepare()
    for batch_filter in ("day(run_at) = 17", "day(run_at) = 16", "day(run_at) = 16"):
        merge_forecasts(
            responses_df.filter(batch_filter), data.read(schemas.CITY_CODES), history
        )
    assert_matches_sql(
        history.read().drop("response_id", "pos"), data.folder, "newest_forecasts"
    )
