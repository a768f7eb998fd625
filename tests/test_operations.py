"""Tests for outage recovery, the monitoring pipeline, service levels and the UTC migration."""

import json
import math
from collections import Counter
from datetime import timedelta

import pyarrow.parquet as pq
import pytest

from dockwatch import schemas
from dockwatch.cli import main
from dockwatch.queries import network, operations
from dockwatch.sources.parquet import ParquetTable
from tests.support.failures import SimulatedCrash, crash_after
from tests.support.rows import assert_rows, at, run_sql, collect_tuples, write_tables

POLL_TOTALS_SQL = "SELECT city, poll_id, max(stations), CAST(sum(bikes) AS BIGINT) FROM result GROUP BY ALL"
READING_LOG_SQL = """
    SELECT row_number() OVER (ORDER BY message_id, pos) AS seq, city, station_id, bikes, capacity, last_reported,
        date_trunc('second', published_at) AS polled_at
    FROM result
"""
COUNTED_PARTS = ("logged_readings", "stream_reporting_sessions")


def make_message(message_id, time_str, *stations, key=b"a"):
    return (
        message_id,
        at(time_str),
        key,
        json.dumps({"city": "a", "stations": stations}).encode(),
    )


def test_monitoring_pipeline_derives_alerts_sessions_and_state_from_one_log(
    spark, tmp_path
):
    def make_reading(bikes, minutes):
        return {
            "station_id": "1",
            "num_bikes_available": bikes,
            "last_reported": 1705312800 + 60 * minutes,
        }

    messages = [
        make_message(1, "10:00:00.9", make_reading(0, 0), {"num_bikes_available": 1}),
        make_message(2**45, "10:30:00.1", make_reading(0, 30)),
        make_message(2**62, "11:30", make_reading(4, 61), make_reading(7, 30)),
    ]
    state = [("a", "1", at("09:00"), 9, 9), ("a", "silent", None, 2, 5)]
    folder = write_tables(tmp_path, snapshot_messages=messages, station_state=state)
    result_df = operations.messages_to_monitors(spark, folder)
    assert_rows(
        result_df,
        [
            ("a", "1", at("11:01"), 4, None, 4, 2, 1, 1, at("11:30")),
            (*state[1], 0, 0, 0, 0, None),
        ],
    )


def test_monitoring_pipeline_matches_per_stage_reference_sql(spark, sample, tmp_path):
    folder = write_tables(
        tmp_path,
        station_readings=collect_tuples(
            run_sql(sample, "message_readings", READING_LOG_SQL)
        ),
    )
    pq.write_table(
        pq.read_table(f"{sample}/station_state.parquet"),
        f"{folder}/station_state.parquet",
    )
    alerts = collect_tuples(run_sql(folder, "stream_empty_station_alerts"))
    counters = [
        *(
            Counter(collect_tuples(run_sql(folder, name), *schemas.STATION_KEYS))
            for name in COUNTED_PARTS
        ),
        *(
            Counter(alert[1:3] for alert in alerts if alert[3] == event)
            for event in ("raised", "cleared")
        ),
    ]
    last_alerts = {alert[1:3]: alert[4] for alert in alerts}
    state = collect_tuples(run_sql(folder, "merge_station_state").drop("outcome"))
    expected = [
        (*row, *(counter[row[:2]] for counter in counters), last_alerts.get(row[:2]))
        for row in state
    ]
    assert_rows(operations.messages_to_monitors(spark, sample), expected)


def test_service_levels_parse_all_boolean_flag_formats(spark, tmp_path):
    base_record = {
        "station_id": "1",
        "num_bikes_available": 1,
        "num_docks_available": 1,
    }
    records = [
        base_record | {"is_renting": value}
        for value in (0, False, "NON", "non", "0", 0.0, "false", None, 1)
    ]
    records += [
        {"station_id": "1"},
        {"station_id": "2"},
        {"station_id": "3", "is_installed": 0},
        {"is_renting": 0},
    ]
    records += [
        base_record
        | {"station_id": "3", "is_returning": "NON", "num_bikes_available": 0}
    ]
    messages = [
        make_message(1, "23:59", *records),
        make_message(2, "10:00", 7, *records),
    ]
    folder = write_tables(tmp_path, snapshot_messages=messages)
    expected = [
        ("1", 20, 6, 6 / 9, 1.0),
        ("2", 2, 0, None, None),
        ("3", 4, 4, 0.0, 0.0),
    ]
    assert_rows(
        network.station_service_levels(spark, folder).drop("city", "report_day"),
        expected,
    )


def test_consumer_lag_is_computed_from_receipts(spark, tmp_path):
    (tmp_path / "topic").mkdir()

    def publish(*messages):
        write_tables(tmp_path, snapshot_messages=messages)
        (tmp_path / "snapshot_messages.parquet").rename(
            tmp_path / f"topic/{messages[0][0]}.parquet"
        )

    publish(make_message(2, "10:00"), make_message(3, "10:00", key=None))
    output_args = f"--output {tmp_path}/read --job-folder {tmp_path}/job"
    main(f"watch-receipts --topic {tmp_path}/topic {output_args} --catch-up".split())
    publish(make_message(1, "10:02:00.5"), make_message(4, "10:05", key=b"\xff"))
    main(
        f"lag --topic {tmp_path}/topic --receipts {tmp_path}/read --output {tmp_path}/lag".split()
    )
    assert_rows(
        spark.read.parquet(f"{tmp_path}/lag"),
        [("a", 1, 1, 2, 2, 179), (None, 1, 1, 3, 4, 0)],
    )


def test_utc_migration_applies_exactly_once_after_crash(
    spark, table, tmp_path, monkeypatch
):
    offsets = {
        "east": ["+01:00", "+01:00", "Z", ""],
        "west": ["-03:30"],
        "plain": [""],
        "unregistered": ["+02:00"],
    }
    pages = {
        city: [{"duedate": f"2024-01-19T08:00:00{offset}"} for offset in offsets[city]]
        for city in offsets
    }
    responses = [
        (
            i,
            1,
            city,
            "page",
            0,
            at("10:00"),
            json.dumps({"total_count": 1, "results": records}),
        )
        for i, (city, records) in enumerate(pages.items())
    ]
    registry = [
        (city, "https://a.example/records", None) for city in ("east", "west", "plain")
    ]
    hourly_rows = [
        (city, "1", at(time_str), 1.0, None)
        for city in offsets
        for time_str in ("10:00", "11:00")
    ]
    hourly_rows += [("east", "1", at("00:30:00.5", 3), None, 9.0)]
    folder = write_tables(
        tmp_path,
        feed_responses=responses,
        feed_registry=registry,
        station_hours=hourly_rows,
    )
    offset_minutes = {"east": 60, "west": -210, "plain": 0, "unregistered": 0}
    expected = [
        (
            *row[:2],
            row[2] - timedelta(minutes=offset_minutes[row[0]]),
            *row[3:],
            offset_minutes[row[0]],
        )
        for row in hourly_rows
    ]
    assert_rows(operations.hourly_history_to_utc(spark, folder), expected)

    path = table(schemas.STATION_HOURS, hourly_rows).path
    input_args = f"--responses {folder}/feed_responses.parquet --registry {folder}/feed_registry.parquet"
    command = f"to-utc {input_args} --hourly {path}".split()
    crash_after(monkeypatch, ParquetTable, "_apply_staged")
    with pytest.raises(SimulatedCrash):
        main(command)
    for _ in range(2):
        main(command)
        assert_rows(ParquetTable(spark, path, schemas.UTC_HOURS).read(), expected)
