"""Batch jobs that write the daily, hourly and current state tables."""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from dockwatch import schemas
from dockwatch.operators import history
from dockwatch.operators.availability import audit_daily_rows
from dockwatch.plans import maintenance
from dockwatch.plans.daily import backfill_days, report_previous_day
from dockwatch.plans.quarantine import Quarantine, validate_readings
from dockwatch.queries import defaults
from dockwatch.schemas import (
    STATION_KEYS,
    STATION_DAYS,
    STATION_HOURS,
    STATION_READINGS,
)
from dockwatch.sources.dataset import Dataset


def daily_report(
    spark: SparkSession, folder: str, run_date: date = defaults.REPORT_RUN_DATE
) -> DataFrame:
    """Upsert the nightly report into a copy of the daily table, and return that table."""
    data = Dataset(spark, folder)
    daily = data.working_copy(STATION_DAYS)
    report_previous_day(data.table(STATION_HOURS), daily, run_date)
    return daily.read()


def daily_report_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill a copy of the daily table from the full hourly history."""
    data = Dataset(spark, folder)
    daily = data.working_copy(STATION_DAYS)
    backfill_days(data.table(STATION_HOURS), daily)
    return daily.read()


def daily_table_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Audit the daily table against the hourly history to find days that need a backfill."""
    data = Dataset(spark, folder)
    return audit_daily_rows(data.read(STATION_DAYS), data.read(STATION_HOURS))


def seed_station_history(
    spark: SparkSession, folder: str, now: datetime = defaults.SEEDED_AT, seed: int = 0
) -> DataFrame:
    """Seed a copy of the hourly table with two days of placeholders, and return the seeded rows."""
    data = Dataset(spark, folder)
    hourly = data.working_copy(STATION_HOURS)
    start, end = maintenance.get_default_seed_range(now)
    seeded = maintenance.seed_history(
        data.read(schemas.FEED_RESPONSES), hourly, start, end, seed
    )
    stored = hourly.read(start, end + timedelta.resolution)
    # Force a sort-merge join: a regular key grid compresses so well that its file size could wrongly trigger a broadcast.
    return stored.join(seeded.hint("merge"), list(STATION_HOURS.keys), "left_semi")


def hourly_history_repair(spark: SparkSession, folder: str) -> DataFrame:
    """Repair a copy of the hourly table from the reading log, and report what was inserted or replaced."""
    data = Dataset(spark, folder)
    hourly = data.working_copy(STATION_HOURS)
    repaired = maintenance.repair_history(data.read(STATION_READINGS), hourly)
    return history.build_repair_report(
        repaired, before=data.read(STATION_HOURS), after=hourly.read()
    )


def archive_hourly_history(
    spark: SparkSession, folder: str, run_date: date = defaults.RUN_DATE
) -> DataFrame:
    """Archive old day partitions from a copy of the hourly table, and return a manifest of both tables."""
    data = Dataset(spark, folder)
    live = data.working_copy(STATION_HOURS)
    archive = data.new_table(STATION_HOURS)
    maintenance.archive_history(live, archive, run_date)
    return history.build_daily_manifest(archive.read(), "archive").unionByName(
        history.build_daily_manifest(live.read(), "live")
    )


def merge_station_state(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the reading log into a copy of the current state table, recording each station's merge outcome."""
    data = Dataset(spark, folder)
    state = data.working_copy(schemas.STATION_STATE, extended=schemas.MERGED_STATE)
    maintenance.merge_readings_into_state(data.read(STATION_READINGS), state)
    return state.read()


def quarantine_bad_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Split the reading log into valid and quarantine tables, and return each reading's rejection reason, if any."""
    data = Dataset(spark, folder)
    valid_table = data.new_table(STATION_READINGS)
    quarantine = Quarantine(spark, data.new_folder("quarantine"))
    validate_readings(data.read(STATION_READINGS), valid_table, quarantine)
    all_readings = (
        quarantine.table(schemas.REJECTED_READINGS)
        .read()
        .unionByName(valid_table.read(), allowMissingColumns=True)
    )
    return all_readings.select("seq", *STATION_KEYS, "reason")
