"""Tests for batch job idempotency, crash recovery and history seeding."""

from collections import Counter
from datetime import date, timedelta
from pathlib import Path

import pytest

from dockwatch import schemas, scratch
from dockwatch.operators import feeds
from dockwatch.plans import maintenance
from dockwatch.plans.daily import backfill_days, report_previous_day
from dockwatch.plans.quarantine import Quarantine, RejectedInputError
from dockwatch.plans.weather import reload_and_predict
from dockwatch.queries import upkeep
from dockwatch.queries.stages import table_stages
from dockwatch.sources.dataset import Dataset
from dockwatch.sources.parquet import ParquetTable
from tests.support.failures import SimulatedCrash, crash_after
from tests.support.rows import (
    assert_matches_sql,
    assert_rows,
    at,
    make_df,
    run_sql,
    collect_tuples,
)

HOURLY_ROWS = [
    ("a", "1", at(clock, day), float(day), 20.0)
    for day in (8, 9, 10, 11)
    for clock in ("00:00", "23:00")
]

LISTED_STATIONS_SQL = """
    SELECT DISTINCT city, id ->> '$' AS station_id
    FROM (
        SELECT city, unnest(arg_max(doc -> '$.data.stations[*].station_id', response_id)) AS id
        FROM result WHERE kind = 'information' AND json_type(doc -> '$.data.stations') = 'ARRAY' GROUP BY city
    )
    WHERE json_type(id) IN ('VARCHAR', 'BIGINT', 'UBIGINT')
"""


@pytest.fixture
def data(spark, awkward):
    return Dataset(spark, awkward)


def test_daily_report_retry_is_idempotent(data, monkeypatch):
    hourly = data.table(schemas.STATION_HOURS)
    daily = data.working_copy(schemas.STATION_DAYS)
    crash_after(monkeypatch, daily, "upsert")
    with pytest.raises(SimulatedCrash):
        report_previous_day(hourly, daily, date(2024, 1, 16))
    report_previous_day(hourly, daily, date(2024, 1, 16))
    assert_matches_sql(daily.read(), data.folder, "daily_report")


def test_full_backfill_completes_partial_backfill(table):
    hourly = table(schemas.STATION_HOURS, HOURLY_ROWS)
    daily = table(schemas.STATION_DAYS)
    backfill_days(hourly, daily, date(2024, 1, 9), date(2024, 1, 11))
    assert collect_tuples(daily.read(), "avg_bikes") == [(9.0,), (10.0,)]
    backfill_days(hourly, daily)
    assert collect_tuples(daily.read(), "avg_bikes") == [
        (8.0,),
        (9.0,),
        (10.0,),
        (11.0,),
    ]


@pytest.mark.parametrize(
    "stop", ["never", "after archiving", "with one of two days taken out"]
)
def test_archiving_does_not_lose_or_duplicate_rows(
    spark, table, monkeypatch, tmp_path, stop
):
    live, archive = table(schemas.STATION_HOURS, HOURLY_ROWS), table(
        schemas.STATION_HOURS
    )
    retained_files = set(Path(live.path).glob("day=2024-01-1?/*.parquet"))
    clear_partitions = live._empty

    def clear_first_partition_and_crash(days):
        clear_partitions([min(days)])
        raise SimulatedCrash(stop)

    if stop == "never":
        maintenance.archive_history(live, archive, date(2024, 1, 17))
    else:
        if stop == "after archiving":
            crash_after(monkeypatch, archive, "upsert")
        else:
            monkeypatch.setattr(live, "_empty", clear_first_partition_and_crash)
        with pytest.raises(SimulatedCrash):
            maintenance.archive_history(live, archive, date(2024, 1, 17))

    monkeypatch.setattr(scratch, "scratch_root", lambda _: f"{tmp_path}/next-process")
    live, archive = (
        ParquetTable(spark, old_table.path, old_table.spec)
        for old_table in (live, archive)
    )
    maintenance.archive_history(live, archive, date(2024, 1, 17))
    assert_rows(archive.read(), HOURLY_ROWS[:4])
    assert_rows(live.read(), HOURLY_ROWS[4:])
    assert retained_files and all(path.exists() for path in retained_files)
    assert sorted(folder.name for folder in Path(archive.path).glob("day=*")) == [
        "day=2024-01-08",
        "day=2024-01-09",
    ]


def test_state_merge_is_idempotent(data):
    state = data.working_copy(schemas.STATION_STATE)
    for _ in range(2):
        maintenance.merge_readings_into_state(
            data.read(schemas.STATION_READINGS), state
        )
        assert_rows(
            state.read(),
            collect_tuples(run_sql(data.folder, "merge_station_state").drop("outcome")),
        )


def test_failed_refresh_preserves_existing_weather_and_predictions(
    spark, data, table, tmp_path
):
    old_weather = [("a", at("10:00"), 5)]
    old_predictions = [("a", "1", at("10:00"), 5, 1.0)]
    weather = table(schemas.WEATHER, old_weather)
    predictions = table(schemas.PREDICTIONS, old_predictions)
    inputs = (
        data.read(schemas.FORECAST_RESPONSES),
        data.read(schemas.CITY_CODES),
        data.table(schemas.STATION_HOURS),
    )
    quarantine = Quarantine(spark, f"{tmp_path}/rejects", strict=True)
    with pytest.raises(RejectedInputError):
        reload_and_predict(*inputs, weather, predictions, quarantine)
    assert_rows(weather.read(), old_weather)
    assert_rows(predictions.read(), old_predictions)
    latest_rejects_sql = (
        "SELECT * FROM result WHERE verdict <> 'accepted' AND run_at = '2024-01-17'"
    )
    expected_rejects = run_sql(data.folder, "forecast_records", latest_rejects_sql)
    assert_rows(
        quarantine.table(schemas.REJECTED_FORECASTS).read(),
        collect_tuples(expected_rejects),
    )


@pytest.mark.parametrize(
    ("query", "tables", "first_day", "steps"),
    [
        (upkeep.seed_station_history, "sample", 16, 49),
        (upkeep.seed_station_history, "awkward", 16, 49),
        (table_stages.seeded_week, "awkward", 12, 169),
    ],
)
def test_seeding_covers_every_listed_station_and_hour(
    spark, request, query, tables, first_day, steps
):
    folder = request.getfixturevalue(tables)
    stations = collect_tuples(
        run_sql(folder, "screened_responses", LISTED_STATIONS_SQL)
    )
    timestamps = [
        at("09:30", first_day) + timedelta(hours=step) for step in range(steps)
    ]
    rows = collect_tuples(query(spark, folder))
    assert (
        [row[:3] for row in rows]
        == [(*station, ts) for station in stations for ts in timestamps]
        != []
    )
    assert {row[3] for row in rows} == set(range(21))
    assert {row[4] for row in rows} == {20.0}


def test_seeding_parses_older_documents_only_if_latest_is_malformed(spark, monkeypatch):
    listings = [
        ("a", 0, "1"),
        ("a", 1, "2"),
        ("a", 2, "3"),
        ("b", 0, "4"),
        ("b", 1, "5"),
        ("b", 2, "not JSON"),
    ]
    rows = [
        (
            i,
            poll_id,
            city,
            "information",
            None,
            at("10:00"),
            '{"data": {"stations": [{"station_id": %s}]}}' % raw_id,
        )
        for i, (city, poll_id, raw_id) in enumerate(listings)
    ]
    parsed_polls = []
    original_parse = feeds._station_lists

    def parse_spy(information_df):
        parsed_polls.extend(collect_tuples(information_df, "city", "poll_id"))
        return original_parse(information_df)

    monkeypatch.setattr(feeds, "_station_lists", parse_spy)
    assert collect_tuples(
        feeds.get_latest_listed_stations(make_df(spark, schemas.FEED_RESPONSES, rows))
    ) == [("a", "3"), ("b", "5")]
    assert set(parsed_polls) == {("a", 2), ("b", 0), ("b", 1), ("b", 2)}


def test_placeholder_counts_cover_hourly_keys_and_are_uniformly_distributed(
    spark, awkward
):
    rows = collect_tuples(table_stages.placeholder_counts(spark, awkward))
    assert [row[:3] for row in rows] == collect_tuples(
        run_sql(awkward, "stored_hours"), *schemas.STATION_HOURS.keys
    )
    frequencies = Counter(row[3] for row in rows)
    assert [frequencies[bikes] for bikes in range(21)] == pytest.approx(
        [len(rows) / 21] * 21, rel=0.25
    )
