"""Station activity metrics derived from sequences of readings.

The number of readings per station is unbounded, so all sequence operations use a
:class:`~dockwatch.operators.timeline.Timeline` to handle skew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dockwatch.functions.measures import has_station_key
from dockwatch.functions.times import (
    HOUR,
    day_of,
    epoch_hour_to_timestamp,
    epoch_hour,
    hour_start,
    ceil_epoch_hour,
    seconds_between,
)
from dockwatch.operators.availability import filter_valid_readings
from dockwatch.operators.timeline import Timeline
from dockwatch.schemas import STATION_KEYS
from dockwatch.scratch import materialize


def deduplicate_reports(readings: DataFrame) -> tuple[DataFrame, Timeline]:
    """Return the last valid bike count received per station and report time, along with the reports' timeline."""
    valid_readings = filter_valid_readings(readings).filter(F.col("bikes") >= 0)
    timeline = Timeline(valid_readings, STATION_KEYS, ["last_reported"])
    reports = timeline.cluster(valid_readings).groupBy(*STATION_KEYS, "last_reported")
    return reports.agg(F.max_by("bikes", "seq").alias("bikes")), timeline


def compute_report_deltas(
    readings: DataFrame, max_gap_seconds: int = HOUR
) -> DataFrame:
    """Compute the ``change`` in bike count between consecutive reports at most ``max_gap_seconds`` apart."""
    reports, timeline = deduplicate_reports(readings)
    return (
        timeline.previous(
            reports, earlier_at=F.col("last_reported"), earlier_bikes=F.col("bikes")
        )
        .filter(seconds_between("earlier_at", "last_reported") <= max_gap_seconds)
        .withColumn("change", F.col("bikes") - F.col("earlier_bikes"))
    )


def estimate_hourly_flows(readings: DataFrame) -> DataFrame:
    """Estimate bikes taken and returned per station and hour from the deltas between reports."""
    change = F.col("change")
    return (
        compute_report_deltas(readings)
        .groupBy(*STATION_KEYS, hour_start("last_reported").alias("hour_start"))
        .agg(
            F.count("*").alias("step_count"),
            F.sum(F.greatest(-change, F.lit(0))).alias("taken"),
            F.sum(F.greatest(change, F.lit(0))).alias("returned"),
        )
    )


def estimate_missed_rentals(readings: DataFrame) -> DataFrame:
    """Estimate the rentals each station missed while empty, using its rental rate while bikes were available."""
    seconds = seconds_between("earlier_at", "last_reported")
    was_empty = F.col("earlier_bikes") == 0
    return (
        compute_report_deltas(readings)
        .groupBy(*STATION_KEYS)
        .agg(
            F.sum(F.greatest(-F.col("change"), F.lit(0))).alias("taken"),
            F.sum(F.when(was_empty, 0).otherwise(seconds)).alias("stocked_seconds"),
            F.sum(F.when(was_empty, seconds).otherwise(0)).alias("empty_seconds"),
        )
        .filter(F.col("empty_seconds") > 0)
        .withColumn(
            "missed_rentals",
            F.try_divide("taken", "stocked_seconds") * F.col("empty_seconds"),
        )
    )


def busiest_stations(readings: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` stations by bike movements per city and day, with their share of the city's total."""
    city_day_keys = ["city", "report_day"]
    daily_movements = materialize(
        compute_report_deltas(readings)
        .filter(F.col("change") != 0)
        .groupBy(*STATION_KEYS, day_of("last_reported").alias("report_day"))
        .agg(F.sum(F.abs("change")).alias("movements"))
    )
    # Spark also applies the rank limit before the shuffle, so even a very large city shuffles few rows.
    rank = F.row_number().over(
        Window.partitionBy(*city_day_keys).orderBy(F.desc("movements"), "station_id")
    )
    top_stations = daily_movements.withColumn("place", rank).filter(
        F.col("place") <= top_n
    )
    totals = daily_movements.groupBy(*city_day_keys).agg(
        F.sum("movements").alias("total")
    )
    share = (F.col("movements") / F.col("total")).alias("city_share")
    return top_stations.join(totals, city_day_keys).select(
        *city_day_keys, "place", "station_id", "movements", share
    )


def build_validity_intervals(readings: DataFrame, max_seconds: int) -> DataFrame:
    """Return each report with its validity end, ``until``: the next report's time, capped at ``max_seconds`` later."""
    reports, timeline = deduplicate_reports(readings)
    expiry = F.timestamp_micros(
        F.unix_micros("last_reported") + max_seconds * 1_000_000
    )
    intervals = timeline.following(reports, until=F.col("last_reported"))
    return intervals.withColumn("until", F.least("until", expiry))


def time_weighted_availability(
    readings: DataFrame, max_hold_seconds: int = HOUR
) -> DataFrame:
    """Compute hourly mean bike counts, weighted by each count's duration rather than by polling frequency."""
    hours = F.sequence(epoch_hour("last_reported"), ceil_epoch_hour("until") - 1)
    hour, seconds = F.col("hour"), F.col("seconds")
    overlap = seconds_between(
        F.greatest("last_reported", epoch_hour_to_timestamp(hour)),
        F.least("until", epoch_hour_to_timestamp(hour + 1)),
    )
    return (
        build_validity_intervals(readings, max_hold_seconds)
        .withColumn("hour", F.explode(hours))
        .withColumn("seconds", overlap)
        .groupBy(*STATION_KEYS, epoch_hour_to_timestamp(hour).alias("hour_start"))
        .agg(
            F.sum(seconds).alias("covered_seconds"),
            F.try_divide(F.sum(seconds * F.col("bikes")), F.sum(seconds)).alias(
                "bikes"
            ),
            F.sum(F.when(F.col("bikes") == 0, seconds).otherwise(0)).alias(
                "empty_seconds"
            ),
        )
    )


def compute_hourly_fleet_snapshots(
    readings: DataFrame, max_age_seconds: int = 2 * HOUR
) -> DataFrame:
    """Compute each city's docked fleet at every hour boundary from the reports valid at that time.

    Each report is exploded into the few hour boundaries it spans, which avoids an as-of join.
    """
    first_hour = ceil_epoch_hour("last_reported")
    last_hour = ceil_epoch_hour("until") - 1
    return (
        build_validity_intervals(readings, max_age_seconds)
        .filter(first_hour <= last_hour)
        .withColumn("hour", F.explode(F.sequence(first_hour, last_hour)))
        .withColumn("as_of", epoch_hour_to_timestamp(F.col("hour")))
        .groupBy("city", "as_of")
        .agg(
            F.count("*").alias("stations"),
            F.sum("bikes").alias("bikes"),
            F.count_if(F.col("bikes") == 0).alias("empty_stations"),
            F.max(seconds_between("last_reported", "as_of")).alias("oldest_seconds"),
        )
    )


def empty_full_episodes(readings: DataFrame) -> DataFrame:
    """Find runs of consecutive readings in which a station was empty or full, with their start and end times."""
    valid_readings = readings.filter(
        has_station_key() & (F.col("bikes") >= 0) & (F.col("capacity") > 0)
    )
    shortage = F.when(F.col("bikes") == 0, "empty").when(
        F.col("bikes") >= F.col("capacity"), "full"
    )
    states = valid_readings.select(
        *STATION_KEYS, "polled_at", "seq", shortage.alias("shortage")
    )
    timeline = Timeline(states, STATION_KEYS, ["polled_at", "seq"])
    intervals = timeline.following(
        timeline.cluster(states).distinct(), next_at=F.col("polled_at")
    )
    episodes = (
        timeline.runs(intervals, "shortage")
        .filter(F.col("shortage").isNotNull())
        .groupBy(*STATION_KEYS, "run", "shortage")
        .agg(
            F.max(F.when(F.col("changed"), F.col("seq"))).alias("first_seq"),
            F.min("polled_at").alias("started_at"),
            F.when(F.bool_and(F.col("next_at").isNotNull()), F.max("next_at")).alias(
                "ended_at"
            ),
            F.count("*").alias("readings"),
        )
    )
    duration = seconds_between("started_at", "ended_at").alias("duration_seconds")
    return episodes.select(
        "first_seq",
        *STATION_KEYS,
        "shortage",
        "started_at",
        "ended_at",
        duration,
        "readings",
    )


def build_change_log(readings: DataFrame) -> DataFrame:
    """Collapse a station's consecutive readings with the same bikes and capacity into one row with a reading count."""
    keyed_readings = readings.filter(has_station_key()).drop("last_reported")
    timeline = Timeline(keyed_readings, STATION_KEYS, ["seq"])
    return (
        timeline.runs(timeline.cluster(keyed_readings).distinct(), "bikes", "capacity")
        .groupBy(*STATION_KEYS, "run", "bikes", "capacity")
        .agg(
            F.min("seq").alias("seq"),
            F.min_by("polled_at", "seq").alias("polled_at"),
            F.min_by("before.bikes", "seq").alias("previous_bikes"),
            F.count("*").alias("readings"),
        )
        .drop("run")
    )
