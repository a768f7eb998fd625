"""Tests for column expressions, with expected values calculated by hand."""

from collections import Counter
from datetime import date, datetime, timedelta, timezone

from pyspark.sql import functions as F

from dockwatch.functions import geo, times
from dockwatch.functions.measures import deterministic_randint
from dockwatch.schemas import DOUBLE, INT, TEXT, TIME, struct_of
from tests.support.rows import at, make_df, collect_tuples


def apply_to_values(spark, function, values, data_type=TEXT):
    df = make_df(spark, struct_of(index=INT, value=data_type), enumerate(values))
    return {
        values[index]: result
        for index, result in collect_tuples(
            df.select("index", function(F.col("value")))
        )
    }


def assert_function_results(spark, function, expected, data_type=TEXT):
    assert apply_to_values(spark, function, list(expected), data_type) == expected


def test_epoch_to_timestamp_truncates_fraction_and_returns_null_for_invalid_input(
    spark,
):
    timestamp = datetime(2023, 11, 14, 22, 13, 20)
    valid = {
        "1700000000": timestamp,
        "1700000000.0": timestamp,
        "1700000000.99999999999": timestamp,
        "253402300799": datetime(9999, 12, 31, 23, 59, 59),
    }
    invalid = [
        None,
        "",
        "253402300800",
        "9" * 30,
        "1.7e9",
        " 1700000000",
        "1700000000\n",
        "2024-01-15",
        "٣",
    ]
    assert_function_results(
        spark, times.epoch_to_timestamp, valid | dict.fromkeys(invalid)
    )


def test_iso_to_epoch_uses_wall_clock_time_unless_honour_offset_is_set(spark):
    with_offset = "2024-01-15T10:00:00+01:00"
    zulu = "2024-01-15T10:00:00Z"
    invalid_date = "2024-02-30T10:00:00+01:00"
    assert_function_results(
        spark,
        times.iso_to_epoch,
        {with_offset: "1705312800.0", zulu: None, invalid_date: None, "": None},
    )
    assert_function_results(
        spark,
        lambda text: times.iso_to_epoch(text, honour_offset=True),
        {with_offset: "1705309200.0", zulu: "1705312800.0", invalid_date: None},
    )


def test_forecast_timestamps_require_utc_offset(spark):
    offsets = {
        "+0100": at("09:30"),
        "+01:00": at("09:30"),
        "-04:00": at("14:30"),
        "Z": at("10:30"),
        "": None,
    }
    assert_function_results(
        spark,
        times.parse_offset_timestamp,
        {f"2024-01-15T10:30:00{offset}": ts for offset, ts in offsets.items()},
    )


def test_calendar_fields_use_utc_in_any_session_time_zone_and_before_1970(
    spark, settings
):
    settings({"spark.sql.session.timeZone": "Asia/Kathmandu"})
    timestamps = [
        at("23:59:59.999999", 14),
        at("00:00"),
        datetime(1969, 12, 31, 23, 30),
    ]
    assert_function_results(
        spark, times.day_of, {ts: ts.date() for ts in timestamps}, TIME
    )
    assert_function_results(
        spark, times.hour_of_day, {ts: ts.hour for ts in timestamps}, TIME
    )
    assert_function_results(
        spark, times.day_of_week, {ts: ts.isoweekday() for ts in timestamps}, TIME
    )
    assert_function_results(
        spark, times.on_full_hour, dict(zip(timestamps, [False, True, False])), TIME
    )


def test_day_bounds_end_at_hour_23_by_default():
    start = datetime(2024, 1, 15, tzinfo=timezone.utc)
    assert times.day_bounds(date(2024, 1, 16), 1) == (
        start,
        start + timedelta(hours=23),
    )
    assert times.day_bounds(date(2024, 1, 22), 7, span_days=7, end_hour=24) == (
        start,
        start + timedelta(days=7),
    )


def test_hour_series_is_inclusive_and_not_hour_aligned(spark):
    def build_hour_labels(end):
        return F.transform(
            times.hour_series(times.timestamp_literal(at("09:30")), end),
            times.window_label,
        )

    labels = ["2024-01-15 09:30:00", "2024-01-15 10:30:00", "2024-01-15 11:30:00"]
    assert_function_results(
        spark,
        build_hour_labels,
        {at("11:30"): labels, at("11:29"): labels[:2], at("09:00"): None},
        TIME,
    )


def test_deterministic_randint_is_uniform_and_depends_only_on_keys_and_seed(spark):
    def generate_counts(seed, partitions):
        return collect_tuples(
            spark.range(21_000, numPartitions=partitions).select(
                "id", deterministic_randint(["id"], 20, seed)
            )
        )

    counts = generate_counts(seed=1, partitions=1)
    assert (
        counts
        == generate_counts(seed=1, partitions=5)
        != generate_counts(seed=2, partitions=1)
    )
    frequencies = Counter(value for _, value in counts)
    assert set(frequencies) == set(range(21))
    assert all(850 < frequency < 1150 for frequency in frequencies.values())


def test_haversine_distance_handles_antimeridian_and_poles(spark):
    cases = [
        (0, 0, 1, 0, 111_195),
        (0, 179.999, 0, -179.999, 222),
        (90, 0, 90, 180, 0),
        (10, 0, -10, 180, 20_015_087),
    ]
    df = make_df(
        spark, struct_of(a=DOUBLE, b=DOUBLE, c=DOUBLE, d=DOUBLE, metres=INT), cases
    )
    distances = collect_tuples(
        df.select("metres", geo.haversine_distance_m(*map(F.col, "abcd")))
    )
    assert all(expected == actual for expected, actual in distances)
