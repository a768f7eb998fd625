"""Maintenance jobs that seed, repair and archive the stored tables."""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame

from dockwatch.operators.availability import (
    compute_hourly_means,
    latest_status,
    merge_state,
)
from dockwatch.operators.clocks import convert_to_utc, infer_utc_offsets
from dockwatch.operators.feeds import get_latest_listed_stations
from dockwatch.operators.history import generate_placeholder_hours
from dockwatch.operators.prediction import BASELINE_DAYS_BACK
from dockwatch.scratch import materialize
from dockwatch.sources.tables import Table


def get_default_seed_range(now: datetime) -> tuple[datetime, datetime]:
    """Return the default time range for placeholder rows: three days to one day before ``now``."""
    return now - timedelta(days=3), now - timedelta(days=1)


def seed_history(
    responses: DataFrame, hourly: Table, start: datetime, end: datetime, seed: int = 0
) -> DataFrame:
    """Upsert and return hourly placeholder rows for every GBFS station to bootstrap a new deployment."""
    stations = materialize(get_latest_listed_stations(responses), "stations")
    # Materialize because Spark's size estimate ignores the explode, so a later join would broadcast all rows.
    placeholders = materialize(
        generate_placeholder_hours(stations, start, end, seed), "placeholders"
    )
    hourly.upsert(placeholders)
    return placeholders


def repair_history(readings: DataFrame, hourly: Table) -> DataFrame:
    """Recompute hourly means from a reading log, upsert them into the hourly table, and return them."""
    hourly_means = materialize(compute_hourly_means(readings), "repaired-hours")
    hourly.upsert(hourly_means)
    return hourly_means


def merge_readings_into_state(readings: DataFrame, state: Table) -> None:
    """Merge readings into the current state, retaining stations with no readings and ignoring older reports."""
    state.compact()
    state.replace(merge_state(state.read(), latest_status(readings)))


def archive_history(
    live: Table,
    archive: Table,
    run_date: date,
    retention_days: int = BASELINE_DAYS_BACK,
) -> None:
    """Move days no longer needed for predictions from the live hourly table to the archive.

    The archive is upserted first, so an interrupted run leaves every row in at least
    one table, and a rerun leaves it in exactly one. Retained days are not rewritten.
    """
    cutoff = run_date - timedelta(days=retention_days)
    live.prepare()
    archive.upsert(live.read(end=cutoff))
    live.expire(cutoff)


def convert_history_to_utc(
    responses: DataFrame, registry: DataFrame, hourly: Table
) -> None:
    """Convert a ``UTC_HOURS`` table from each city's local time to UTC. Idempotent, as rows store their offset."""
    hourly.compact()
    hourly.replace(
        convert_to_utc(hourly.read(), infer_utc_offsets(responses, registry)),
        grouped_by_day=True,
    )
