"""Nightly report and backfill jobs."""

from __future__ import annotations

from datetime import date

from dockwatch.functions.times import REPORT_END_HOUR, day_bounds
from dockwatch.operators.availability import build_daily_rows
from dockwatch.sources.console import PREVIEW_ROWS, preview
from dockwatch.sources.tables import Table


def report_previous_day(
    hourly: Table,
    daily: Table,
    run_date: date,
    end_hour: int = REPORT_END_HOUR,
    preview_rows: int = PREVIEW_ROWS,
) -> None:
    """Upsert each station's mean bikes and occupancy for the day before ``run_date``, and print a preview."""
    start, end = day_bounds(run_date, days_back=1, end_hour=end_hour)
    daily.upsert(build_daily_rows(hourly.read(start, end), end_hour))
    if preview_rows:
        preview(daily.read(start, run_date), preview_rows)


def backfill_days(
    hourly: Table,
    daily: Table,
    start: date | None = None,
    end: date | None = None,
    end_hour: int = REPORT_END_HOUR,
) -> None:
    """Backfill the daily report for ``[start, end)`` in one pass. Defaults to the full history."""
    daily.upsert(build_daily_rows(hourly.read(start, end), end_hour))
