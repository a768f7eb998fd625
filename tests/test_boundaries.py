"""Tests for reports at exact boundary values, with ties and nulls. All expected rows are calculated by hand."""

import json

import pytest

from dockwatch.queries import intake, occupancy, readings, upkeep
from tests.support.rows import assert_rows, at, write_tables


@pytest.fixture
def report(spark, tmp_path):
    return lambda query, **rows: query(spark, write_tables(tmp_path, **rows))


def make_reading_log(*reports):
    """Build one city's reading log from ``(station_id, report time, bikes)`` tuples given in arrival order."""
    indexed = enumerate(reports)
    return [
        (seq, "a", station, bikes, 9, time and at(time), at("23:00"))
        for seq, (station, time, bikes) in indexed
    ]


def test_gap_of_exactly_300_seconds_is_not_an_outage(report):
    def make_message(message_id, city, time, station_count):
        payload = json.dumps(
            {"city": city, "stations": [{"station_id": "1"}] * station_count}
        )
        return message_id, at(time), b"key", payload.encode()

    sent = [
        ("a", "10:00", 1),
        ("a", "10:05", 1),
        ("a", "10:05", 1),
        ("a", "10:08", 0),
        ("a", "10:10:01", 1),
    ]
    sent += [("b", "10:10", 1), (None, "10:15:01", 1)]
    outages = report(
        intake.feed_outages,
        snapshot_messages=[make_message(i, *row) for i, row in enumerate(sent)],
    )
    assert_rows(
        outages,
        [("a", at("10:05"), at("10:10:01"), 301), ("b", at("10:10"), None, 301)],
    )


def test_availability_forward_fills_3600_seconds_and_breaks_ties_by_latest_arrival(
    report,
):
    invalid = [("1", "10:45", None), ("1", "10:50", -1), ("1", None, 7)]
    log = make_reading_log(
        ("1", "10:30", 9),
        ("1", "10:30", 4),
        *invalid,
        ("1", "11:30", 0),
        ("1", "12:30:01", 6)
    )
    expected = [
        ("a", "1", at("10:00"), 1800, 4.0, 0),
        ("a", "1", at("11:00"), 3600, 2.0, 1800),
        ("a", "1", at("12:00"), 3599, 6 * 1799 / 3599, 1800),
        ("a", "1", at("13:00"), 1801, 6.0, 0),
    ]
    assert_rows(
        report(readings.time_weighted_availability, station_readings=log), expected
    )


def test_fleet_snapshot_includes_reports_aged_zero_to_under_two_hours(report):
    log = make_reading_log(
        ("1", "10:00", 5),
        ("1", "10:00", 3),
        ("2", "10:00:01", 0),
        ("2", "10:30", None),
        (None, "10:00", 8),
    )
    expected = [
        ("a", at("10:00"), 1, 3, 0, 0),
        ("a", at("11:00"), 2, 3, 1, 3600),
        ("a", at("12:00"), 1, 0, 1, 7199),
    ]
    assert_rows(report(readings.fleet_as_of_hour, station_readings=log), expected)


def test_history_gaps_treat_null_hours_as_missing_and_mid_hour_rows_as_present(report):
    hours = [
        ("1", "08:00", None),
        ("1", "09:00", 1),
        ("1", "10:59:59", 1),
        ("1", "11:00", None),
        ("1", "14:00", 0),
    ]
    hours += [("2", "12:30", 1.0), ("2", "13:00", None)]
    rows = [("a", station, at(time), bikes, 9.0) for station, time, bikes in hours] + [
        ("b", "1", at("11:00"), 1.0, 9.0)
    ]
    assert_rows(
        report(occupancy.history_gaps, station_hours=rows),
        [("a", "1", at("11:00"), at("13:00"), 3, 2)],
    )


def test_missed_rentals_are_extrapolated_from_in_stock_rental_rate(report):
    always_empty = [("2", "10:00", 0), ("2", "10:10", 0)]
    log = make_reading_log(
        ("1", "10:00", 4),
        ("1", "10:10", 1),
        ("1", "10:20", 0),
        ("1", "10:50", 5),
        *always_empty
    )
    expected = [("a", "1", 4, 1200, 1800, 6.0), ("a", "2", 0, 0, 600, None)]
    assert_rows(report(readings.missed_rentals, station_readings=log), expected)


def test_clock_offsets_deduplicate_reports_and_break_ties_by_smaller_offset(report):
    reports = [
        ("1", "11:00", "10:00"),
        ("1", "11:00", "10:01"),
        ("2", "09:59", "10:00"),
    ]
    log = [
        (seq, "a", station, 1, 9, at(reported), at(polled))
        for seq, (station, reported, polled) in enumerate(reports)
    ]
    assert_rows(
        report(readings.city_clock_offsets, station_readings=log), [("a", 0, 2, 0.5)]
    )


def test_daily_audit_uses_null_safe_equality_and_excludes_last_hour(report):
    hours = [
        ("1", "10:00", 2.0),
        ("1", "23:00", 8.0),
        ("2", "10:00", None),
        ("3", "10:00", 2.0),
        ("4", "22:00", 1.0),
    ]
    days = [
        ("a", "1", at("23:00"), 2.0, 0.25),
        ("a", "2", at("23:00"), None, None),
        ("a", "3", at("23:00"), 2.0, None),
    ]
    rows = [("a", station, at(time), bikes, 8.0) for station, time, bikes in hours]
    audit = report(upkeep.daily_table_audit, station_hours=rows, station_days=days)
    assert_rows(audit, [("a", at("00:00").date(), 2, 1, 1)])
