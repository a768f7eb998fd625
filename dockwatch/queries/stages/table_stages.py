"""Intermediate stages of the nightly report and the table maintenance jobs."""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockwatch.functions.measures import has_station_key, deterministic_randint
from dockwatch.functions.times import (
    day_bounds,
    hour_series,
    hour_start,
    timestamp_literal,
    window_label,
)
from dockwatch.operators import availability
from dockwatch.operators.history import PLACEHOLDER_CAPACITY
from dockwatch.operators.prediction import BASELINE_DAYS_BACK
from dockwatch.plans.maintenance import seed_history
from dockwatch.queries import defaults
from dockwatch.schemas import (
    FEED_RESPONSES,
    STATION_KEYS,
    STATION_HOURS,
    STATION_READINGS,
    STATION_STATE,
)
from dockwatch.sources.console import PREVIEW_ROWS, preview
from dockwatch.sources.dataset import Dataset


def stored_hours(spark: SparkSession, folder: str) -> DataFrame:
    """Read the hourly table with its declared schema."""
    return Dataset(spark, folder).table(STATION_HOURS).read()


def hours_with_occupancy(spark: SparkSession, folder: str) -> DataFrame:
    """Add the unclamped occupancy rate to every hourly row."""
    return availability.with_occupancy(stored_hours(spark, folder))


def previous_day(
    spark: SparkSession, folder: str, run_date: date = defaults.REPORT_RUN_DATE
) -> DataFrame:
    """Select the hourly rows that the nightly report reads."""
    return (
        Dataset(spark, folder)
        .table(STATION_HOURS)
        .read(*day_bounds(run_date, days_back=1))
    )


def daily_occupancy(spark: SparkSession, folder: str) -> DataFrame:
    """Average hourly bike counts and occupancy per station and reporting day."""
    daily_averages = availability.daily_occupancy(stored_hours(spark, folder))
    return daily_averages.withColumn(
        "report_day", F.date_from_unix_date(F.col("day").cast("int"))
    ).drop("day")


def nightly_rows(
    spark: SparkSession, folder: str, run_date: date = defaults.REPORT_RUN_DATE
) -> DataFrame:
    """Compute the timestamped rows that the nightly report would upsert."""
    return availability.build_daily_rows(previous_day(spark, folder, run_date))


def nightly_preview(
    spark: SparkSession, folder: str, run_date: date = defaults.REPORT_RUN_DATE
) -> DataFrame:
    """Print and return the first rows of the nightly report, ordered by station key."""
    preview_df = (
        nightly_rows(spark, folder, run_date).orderBy(*STATION_KEYS).limit(PREVIEW_ROWS)
    )
    preview(preview_df)
    return preview_df


def job_input_spans(
    spark: SparkSession, folder: str, run_date: date = defaults.RUN_DATE
) -> DataFrame:
    """Return the input time ranges and per-city row counts of the report and prediction jobs, as a pre-run check."""
    hourly = Dataset(spark, folder).table(STATION_HOURS)

    def summarise_input(job: str, days_back: int) -> DataFrame:
        start, end = day_bounds(run_date, days_back)
        counts = (
            hourly.read(start, end)
            .groupBy("city")
            .agg(F.count("*").alias("hourly_rows"))
        )
        return counts.withColumns(
            {
                "job": F.lit(job),
                "span_start": timestamp_literal(start),
                "span_end": timestamp_literal(end),
            }
        )

    return summarise_input("report", 1).unionByName(
        summarise_input("prediction", BASELINE_DAYS_BACK)
    )


def readings_per_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Count valid readings per city and event-time hour, labelling each hourly window."""
    readings = availability.filter_valid_readings(
        Dataset(spark, folder).read(STATION_READINGS)
    )
    counts = readings.groupBy(
        "city", hour_start("last_reported").alias("start")
    ).count()
    return counts.select(
        "city",
        window_label("start").alias("hour_label"),
        F.col("count").alias("readings"),
    )


def latest_status(spark: SparkSession, folder: str) -> DataFrame:
    """Return each station's latest status from the reading log in batch mode."""
    return availability.latest_status(Dataset(spark, folder).read(STATION_READINGS))


def rebuilt_state(spark: SparkSession, folder: str) -> DataFrame:
    """Overwrite a copy of the current state table with each station's latest reading by arrival order."""
    data = Dataset(spark, folder)
    state = data.working_copy(STATION_STATE)
    state.replace(
        availability.latest_status(data.read(STATION_READINGS), order=["seq"])
    )
    return state.read()


def polled_hours(spark: SparkSession, folder: str) -> DataFrame:
    """Generate hourly timestamps from each station's first poll to its last."""
    readings = Dataset(spark, folder).read(STATION_READINGS).filter(has_station_key())
    series_by_station = readings.groupBy(*STATION_KEYS).agg(
        hour_series(F.min("polled_at"), F.max("polled_at")).alias("steps")
    )
    return series_by_station.select(*STATION_KEYS, F.explode("steps").alias("step_at"))


def placeholder_counts(spark: SparkSession, folder: str, seed: int = 0) -> DataFrame:
    """Generate a deterministic placeholder bike count for every key in the hourly table."""
    keys = STATION_HOURS.keys
    return stored_hours(spark, folder).select(
        *keys, deterministic_randint(keys, PLACEHOLDER_CAPACITY, seed).alias("bikes")
    )


def seeded_week(
    spark: SparkSession, folder: str, now: datetime = defaults.SEEDED_AT, seed: int = 0
) -> DataFrame:
    """Seed an empty hourly table with enough history for the prediction job to compute a baseline."""
    data = Dataset(spark, folder)
    hourly = data.new_table(STATION_HOURS)
    seed_history(
        data.read(FEED_RESPONSES),
        hourly,
        now - timedelta(days=BASELINE_DAYS_BACK),
        now,
        seed,
    )
    return hourly.read()
