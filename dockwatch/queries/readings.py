"""Reports over the log of station readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dockwatch.functions.times import window_label
from dockwatch.operators import activity, sensor_health, sketches
from dockwatch.operators.availability import compute_hourly_means
from dockwatch.schemas import READING_CHANGES, STATION_KEYS, STATION_READINGS
from dockwatch.sources.dataset import Dataset


def _load_readings(spark: SparkSession, folder: str) -> DataFrame:
    return Dataset(spark, folder).read(STATION_READINGS)


def hourly_availability(spark: SparkSession, folder: str) -> DataFrame:
    """Compute mean bikes and capacity per station and hour, with the hour formatted as a string."""
    hour_label = window_label("updated_at").alias("hour_label")
    return compute_hourly_means(_load_readings(spark, folder)).select(
        *STATION_KEYS, hour_label, "readings", "bikes", "capacity"
    )


def time_weighted_availability(spark: SparkSession, folder: str) -> DataFrame:
    """Compute hourly availability, weighting each bike count by its duration."""
    return activity.time_weighted_availability(_load_readings(spark, folder))


def fleet_as_of_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Compute a point-in-time snapshot of each city's docked fleet at every hour boundary."""
    return activity.compute_hourly_fleet_snapshots(_load_readings(spark, folder))


def station_hourly_flows(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate bike rentals and returns per station and hour."""
    return activity.estimate_hourly_flows(_load_readings(spark, folder))


def busiest_stations(spark: SparkSession, folder: str) -> DataFrame:
    """Rank each city's ten busiest stations per day by bike movements."""
    return activity.busiest_stations(_load_readings(spark, folder))


def empty_full_episodes(spark: SparkSession, folder: str) -> DataFrame:
    """Find the periods in which a station had no available bikes or no available docks."""
    return activity.empty_full_episodes(_load_readings(spark, folder))


def reading_change_log(spark: SparkSession, folder: str) -> DataFrame:
    """Write a change log containing only the readings where a station's bike count or capacity changed."""
    data = Dataset(spark, folder)
    return data.new_table(
        READING_CHANGES, activity.build_change_log(data.read(STATION_READINGS))
    ).read()


def stale_stations(spark: SparkSession, folder: str) -> DataFrame:
    """Find stations that are still listed in a feed but have stopped reporting."""
    return sensor_health.stale_stations(_load_readings(spark, folder))


def stuck_counters(spark: SparkSession, folder: str) -> DataFrame:
    """Find likely faulty sensors that report the same positive count for 12 hours."""
    return sensor_health.stuck_counters(_load_readings(spark, folder))


def approx_report_delay(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate report latency per city to help tune allowed lateness and detect clock skew."""
    return sketches.estimate_report_delays(_load_readings(spark, folder))


def city_clock_offsets(spark: SparkSession, folder: str) -> DataFrame:
    """Infer the UTC offset of each city's report timestamps so that its hourly data can be corrected."""
    return sensor_health.estimate_clock_offsets(_load_readings(spark, folder))


def missed_rentals(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the rentals each station missed while empty to help prioritise restocking."""
    return activity.estimate_missed_rentals(_load_readings(spark, folder))
