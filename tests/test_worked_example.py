"""Test the pipeline from readings to predictions against hand-computed results for a small network."""

from datetime import date

import pytest

from dockwatch import schemas
from dockwatch.operators.availability import compute_hourly_means, latest_status
from dockwatch.operators.prediction import RainRule
from dockwatch.plans.daily import report_previous_day
from dockwatch.plans.weather import rebuild_predictions
from tests.support.rows import assert_rows, at, make_df

READINGS = [
    (1, "ayton", "1", 4, 20, at("10:00"), at("10:02")),
    (2, "ayton", "1", 4, 20, at("10:00"), at("10:04")),
    (3, "ayton", "1", 10, 10, at("11:00"), at("11:02")),
    (4, "ayton", "1", 20, 20, at("23:30"), at("23:32")),
    (5, "beeton", "1", 5, 0, at("10:15"), at("23:34")),
    (6, "ceeton", "7", 3, 12, None, at("23:36")),
    (7, "ayton", "1", 10, 20, at("10:59:59"), at("23:38")),
]
FORECASTS = [
    ("ayton", at("08:00", 22), 49),
    ("ayton", at("09:00", 22), 50),
    ("ayton", at("10:00", 22), None),
]


@pytest.fixture
def readings(spark):
    return make_df(spark, schemas.STATION_READINGS, READINGS)


@pytest.fixture
def hourly(readings, table):
    hourly_table = table(schemas.STATION_HOURS)
    hourly_table.upsert(compute_hourly_means(readings))
    return hourly_table


def test_hourly_means_include_duplicate_and_late_readings_but_skip_null_timestamps(
    readings,
):
    expected = [
        ("ayton", "1", at("10:00"), 3, 6.0, 20.0),
        ("ayton", "1", at("11:00"), 1, 10.0, 10.0),
        ("ayton", "1", at("23:00"), 1, 20.0, 20.0),
        ("beeton", "1", at("10:00"), 1, 5.0, 0.0),
    ]
    assert_rows(compute_hourly_means(readings), expected)
    assert_rows(compute_hourly_means(readings.repartition(5)), expected)


def test_latest_status_orders_by_event_time_or_arrival_sequence(readings):
    other_stations = [("beeton", "1", at("10:15"), 5, 0), ("ceeton", "7", None, 3, 12)]
    assert_rows(
        latest_status(readings), [("ayton", "1", at("23:30"), 20, 20), *other_stations]
    )
    assert_rows(
        latest_status(readings, order=["seq"]),
        [("ayton", "1", at("10:59:59"), 10, 20), *other_stations],
    )


def test_daily_report_averages_hourly_ratios_and_excludes_last_hour(
    hourly, table, capsys
):
    daily = table(schemas.STATION_DAYS)
    report_previous_day(hourly, daily, date(2024, 1, 16))
    assert_rows(
        daily.read(),
        [
            ("ayton", "1", at("23:00"), 8.0, 0.65),
            ("beeton", "1", at("23:00"), 5.0, None),
        ],
    )
    assert "beeton" in capsys.readouterr().out


def test_daily_report_covers_full_day_when_end_hour_is_24(hourly, table):
    daily = table(schemas.STATION_DAYS)
    report_previous_day(hourly, daily, date(2024, 1, 16), end_hour=24)
    assert_rows(
        daily.read(),
        [
            ("ayton", "1", at("23:00"), 12.0, 2.3 / 3),
            ("beeton", "1", at("23:00"), 5.0, None),
        ],
    )


@pytest.mark.parametrize(
    ("day", "options", "expected"),
    [
        (22, {}, [4.0, 8.0, 8.0]),
        (22, {"rule": RainRule(threshold=51, dry_factor=0.25)}, [2.0, 2.0, 8.0]),
        (21, {}, []),
        (21, {"span_days": 2}, [4.0, 8.0, 8.0]),
    ],
)
def test_predictions_scale_last_weeks_baseline_when_rain_is_unlikely(
    hourly, table, day, options, expected
):
    predictions = table(schemas.PREDICTIONS, [("stale", "1", at("08:00"), 1, 1.0)])
    rebuild_predictions(
        hourly,
        table(schemas.WEATHER, FORECASTS),
        predictions,
        date(2024, 1, day),
        **options
    )
    expected_rows = [
        (city, "1", hour, rain_probability, bikes)
        for (city, hour, rain_probability), bikes in zip(FORECASTS, expected)
    ]
    assert_rows(predictions.read(), expected_rows)
