"""Tests for joining hourly history to baselines and weather in a single shuffle."""

import pytest
from pyspark.sql import functions as F

from dockwatch.operators.prediction import backtest, build_backtest_cases
from dockwatch.operators.skew import ROWS_PER_TASK_SETTING
from dockwatch.schemas import STATION_HOURS, WEATHER_HISTORY
from tests.support.rows import assert_rows, at, make_df, collect_tuples
from tests.test_task_sizes import (
    make_single_city_df,
    count_shuffled_rows,
    get_partition_sizes,
)


@pytest.fixture
def history(spark, settings):
    """Return ten days of hourly data and weather for a 200-station city, with auto-broadcast joins disabled."""
    settings({"spark.sql.autoBroadcastJoinThreshold": -1})
    weather_df = (
        make_single_city_df(spark, 1, 240)
        .select("city", "updated_at", F.lit(10))
        .toDF(*WEATHER_HISTORY.columns)
    )
    return make_single_city_df(spark, 200, 240), weather_df


def test_backtest_shuffles_only_eligible_hours_once(history):
    errors_df = backtest(build_backtest_cases(*history))
    assert 0 < count_shuffled_rows(errors_df) < 1.25 * 3 * 4800
    assert_rows(errors_df.drop("report_day"), [("a", 4800, 0.5, 0.5, 0.0)] * 3)


def test_large_city_is_split_into_small_partitions_without_duplicates(
    history, settings
):
    settings({ROWS_PER_TASK_SETTING: 600})
    cases_df = build_backtest_cases(*history)
    partition_sizes = get_partition_sizes(cases_df)
    assert (
        sum(partition_sizes) == len(set(collect_tuples(cases_df))) == 3 * 4800
        and max(partition_sizes) <= 1200
    )


@pytest.mark.parametrize("rows_per_task", [500_000, 1])
def test_backtest_cases_drop_null_keys_and_preserve_duplicates(
    spark, settings, rows_per_task
):
    settings({ROWS_PER_TASK_SETTING: rows_per_task})
    stations = [("a", "1"), ("a", None), (None, "1"), ("without weather", "1")]
    readings = [
        (at("10:00", 8), 2.0),
        (at("10:00", 8), 4.0),
        (at("23:00", 8), 99.0),
        (None, 7.0),
        (at("10:00", 16), 7.0),
    ]
    readings += [
        (at("09:00"), None),
        (at("10:00"), 5.0),
        (at("10:00"), 5.0),
        (at("10:30"), 7.0),
        (at("23:00"), 6.0),
    ]
    hourly_df = make_df(
        spark,
        STATION_HOURS,
        [(*station, *row, None) for station in stations for row in readings],
    )
    forecasts = [
        (at("09:00"), 1),
        (at("10:00"), None),
        (at("23:00"), 49),
        (at("23:00"), 50),
        (at("10:00", 16), 1),
    ]
    weather_df = make_df(
        spark,
        WEATHER_HISTORY,
        [(city, *row) for city in ("a", None) for row in [*forecasts, (None, 1)]],
    )
    expected = [("a", at("10:00"), "1", 5.0, 3.0, None)] * 2
    expected += [
        ("a", at("23:00"), "1", 6.0, 3.0, rain_probability)
        for rain_probability in (49, 50)
    ]
    assert_rows(build_backtest_cases(hourly_df, weather_df), expected)
    assert_rows(build_backtest_cases(hourly_df.limit(0), weather_df), [])
    assert_rows(build_backtest_cases(hourly_df, weather_df.limit(0)), [])
