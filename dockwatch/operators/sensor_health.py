"""Checks on what stations report: impossible readings, stopped clocks and stuck counters."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockwatch.functions.measures import has_station_key
from dockwatch.functions.times import DAY, HOUR, seconds_between
from dockwatch.operators.activity import deduplicate_reports
from dockwatch.operators.availability import filter_valid_readings
from dockwatch.schemas import STATION_KEYS
from dockwatch.scratch import materialize


def with_rejection_reason(
    readings: DataFrame, max_lead_seconds: int = 300, max_age_seconds: int = DAY
) -> DataFrame:
    """Add ``reason``: the first thing wrong with a reading, or null if it is clean."""
    age = seconds_between("last_reported", "polled_at")
    bikes = F.col("bikes")
    capacity = F.col("capacity")
    reason = (
        F.when(~has_station_key(), "no_station")
        .when(F.col("last_reported").isNull(), "no_time")
        .when(age < -max_lead_seconds, "future_time")
        .when(age > max_age_seconds, "stale_time")
        .when(bikes.isNull() | (bikes < 0), "bad_bikes")
        .when(capacity.isNull() | (capacity <= 0), "bad_capacity")
        .when(bikes > capacity, "over_capacity")
    )
    return readings.withColumn("reason", reason)


def stale_stations(readings: DataFrame, max_silence_seconds: int = HOUR) -> DataFrame:
    """Stations that are still polled but no longer report, and how often their last report was echoed."""
    located = readings.filter(has_station_key())
    silence = F.col("silent_seconds")
    # Few stations are stale. Once that is known, the second scan usually needs no shuffle.
    stale = materialize(
        located.groupBy(*STATION_KEYS)
        .agg(
            F.max("polled_at").alias("last_polled"),
            F.max("last_reported").alias("newest_report"),
        )
        .withColumn("silent_seconds", seconds_between("newest_report", "last_polled"))
        .filter(silence.isNull() | (silence > max_silence_seconds))
    )
    echoes = (
        located.withColumnRenamed("last_reported", "newest_report")
        .join(stale, [*STATION_KEYS, "newest_report"], "left_semi")
        .groupBy(*STATION_KEYS)
        .agg(F.count_distinct("seq").alias("echoes"))
    )
    return stale.join(echoes, list(STATION_KEYS), "left").fillna({"echoes": 0})


def stuck_counters(
    readings: DataFrame, min_reports: int = 10, min_seconds: int = 12 * HOUR
) -> DataFrame:
    """Long runs of fresh reports that all give the same positive bike count."""
    reports, timeline = deduplicate_reports(readings)
    return (
        timeline.runs(reports, "bikes")
        .filter(F.col("bikes") > 0)
        .groupBy(*STATION_KEYS, "run", "bikes")
        .agg(
            F.min("last_reported").alias("started_at"),
            F.max("last_reported").alias("ended_at"),
            F.count("*").alias("reports"),
        )
        .filter(
            (F.col("reports") >= min_reports)
            & (seconds_between("started_at", "ended_at") >= min_seconds)
        )
        .select(*STATION_KEYS, "started_at", "ended_at", "bikes", "reports")
    )


def estimate_clock_offsets(readings: DataFrame, step_seconds: int = 1800) -> DataFrame:
    """Each city's most common lead of report time over poll time, to the nearest ``step_seconds``.

    A feed that publishes local time as if it were UTC shows up as a whole time zone offset that
    nearly all its reports share. Each distinct report counts once, at its first poll.
    """
    lead = seconds_between(F.min("polled_at"), "last_reported")
    offset = (F.floor(lead / step_seconds + 0.5) * step_seconds).alias("offset_seconds")
    votes = (
        filter_valid_readings(readings)
        .groupBy(*STATION_KEYS, "last_reported")
        .agg(offset)
    )
    most_votes_then_smallest = F.struct(
        "count", -F.abs("offset_seconds"), "offset_seconds"
    )
    return (
        votes.groupBy("city", "offset_seconds")
        .count()
        .groupBy("city")
        .agg(
            F.max_by("offset_seconds", most_votes_then_smallest).alias(
                "offset_seconds"
            ),
            F.sum("count").alias("reports"),
            (F.max("count") / F.sum("count")).alias("agreeing_share"),
        )
    )
