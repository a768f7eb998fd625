"""Provider timestamp parsing and calendar arithmetic in UTC.

Calendar fields are computed from epoch seconds. This is cheaper than Spark's timezone-aware
functions and is independent of the session time zone.
"""

from __future__ import annotations

from datetime import date, datetime, time, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

HOUR = 3600
DAY = 24 * HOUR

# A reporting day ends at 23:00: the last hour is excluded, and the day's rows are timestamped 23:00.
REPORT_END_HOUR = 23

# Epoch seconds of 0001-01-01 00:00:00 and 9999-12-31 23:59:59.
_EPOCH_RANGE = (-62_135_596_800, 253_402_300_799)
_LOCAL_DATETIME_PATTERN = r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d"


def as_utc(moment: date | datetime) -> datetime:
    """Convert to a timezone-aware UTC datetime. Dates map to midnight; naive values are assumed to be UTC."""
    if not isinstance(moment, datetime):
        moment = datetime.combine(moment, time())
    return (
        moment.astimezone(timezone.utc)
        if moment.tzinfo
        else moment.replace(tzinfo=timezone.utc)
    )


def timestamp_literal(moment: date | datetime) -> Column:
    """Return a timestamp literal that doesn't depend on the time zone of the Python process."""
    return F.lit(as_utc(moment))


def day_bounds(
    run_date: date, days_back: int, span_days: int = 1, end_hour: int = REPORT_END_HOUR
) -> tuple[datetime, datetime]:
    """Return the ``[start, end)`` bounds of the date range that begins ``days_back`` days before ``run_date``."""
    start = as_utc(run_date) - timedelta(days=days_back)
    return start, start + timedelta(days=span_days - 1, hours=end_hour)


def within(
    moment: Column, start: date | datetime | None, end: date | datetime | None
) -> Column:
    """Return whether ``start <= moment < end``. A bound of ``None`` leaves that side unbounded."""
    condition = F.lit(True)
    if start is not None:
        condition &= moment >= timestamp_literal(start)
    if end is not None:
        condition &= moment < timestamp_literal(end)
    return condition


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of seconds from ``start`` to ``end``, rounded down."""
    return F.unix_seconds(F.timestamp_micros(F.unix_micros(end) - F.unix_micros(start)))


def epoch_hour(moment: Column | str) -> Column:
    """Return the number of hours since the epoch, rounded down."""
    return F.floor(F.unix_seconds(moment) / HOUR)


def ceil_epoch_hour(moment: Column | str) -> Column:
    """Return the number of hours since the epoch, rounded up."""
    return epoch_hour(moment) + (~on_full_hour(moment)).cast("int")


def epoch_hour_to_timestamp(epoch_hours: Column) -> Column:
    """Convert an :func:`epoch_hour` value to the timestamp at the start of that hour."""
    return F.timestamp_seconds(epoch_hours * HOUR)


def hour_start(moment: Column | str) -> Column:
    """Truncate a timestamp to the hour."""
    return epoch_hour_to_timestamp(epoch_hour(moment))


def on_full_hour(moment: Column | str) -> Column:
    """Return whether a timestamp falls exactly on an hour boundary."""
    return F.unix_micros(moment) % (HOUR * 1_000_000) == 0


def hour_of_day(moment: Column | str) -> Column:
    """Return the hour of day, from 0 to 23."""
    return F.pmod(epoch_hour(moment), F.lit(24)).cast("int")


def epoch_day(moment: Column | str) -> Column:
    """Return the number of days since the epoch, rounded down."""
    return F.floor(F.unix_seconds(moment) / DAY)


def day_of(moment: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(epoch_day(moment).cast("int"))


def day_of_week(moment: Column | str) -> Column:
    """Return the ISO weekday, from 1 (Monday) to 7 (Sunday). The epoch fell on a Thursday."""
    return (F.pmod(epoch_day(moment) + 3, F.lit(7)) + 1).cast("int")


def is_weekend(moment: Column | str) -> Column:
    """Return whether a timestamp falls on Saturday or Sunday."""
    return day_of_week(moment) >= 6


def seasonal_slot(moment: Column | str) -> Column:
    """Return the hour of day, plus 24 on weekends. Station usage is similar within each slot."""
    return hour_of_day(moment) + 24 * is_weekend(moment).cast("int")


def week_start(day: Column) -> Column:
    """Return the Monday on or before a date."""
    return F.trunc(day, "week")


def window_label(start: Column | str) -> Column:
    """Format a window's start time as a string, such as ``2024-01-15 10:00:00``."""
    return F.date_format(start, "yyyy-MM-dd HH:mm:ss")


def hour_series(start: Column, end: Column) -> Column:
    """Return an array of hourly timestamps from ``start`` to ``end`` inclusive, or null if ``end`` is earlier."""
    return F.when(start <= end, F.sequence(start, end, F.expr("INTERVAL 1 HOUR")))


def epoch_to_timestamp(text: Column) -> Column:
    """Parse a string of epoch seconds, truncating any fraction. Return null for invalid input."""
    seconds = F.substring_index(text, ".", 1).try_cast("long")
    is_valid = text.rlike(r"\A-?\d+(\.\d+)?\z") & seconds.between(*_EPOCH_RANGE)
    return F.when(is_valid, F.timestamp_seconds(seconds))


def parse_offset_timestamp(text: Column, compact_offsets: bool = True) -> Column:
    """Parse an ISO timestamp ending in ``Z``, ``+01:00`` or, if allowed, ``+0100``. Return null otherwise."""
    colon_pattern = ":?" if compact_offsets else ":"
    is_valid = text.rlike(
        rf"\A{_LOCAL_DATETIME_PATTERN}(Z|[+-]\d\d{colon_pattern}\d\d)\z"
    )
    return F.when(is_valid, text.try_cast("timestamp"))


def iso_to_epoch(text: Column, honour_offset: bool = False) -> Column:
    """Turn a paged feed's ISO time into the epoch text of a message, such as ``1705312800.0``.

    Published history carries each city's wall clock: by default the six characters of the offset
    are dropped and the rest is read as UTC. ``honour_offset`` gives the true instant instead.
    """
    if honour_offset:
        moment = parse_offset_timestamp(text, compact_offsets=False)
    else:
        local_time = F.concat(F.substring(text, 1, 19), F.lit("Z")).try_cast(
            "timestamp"
        )
        moment = F.when(
            text.rlike(rf"(?s)\A{_LOCAL_DATETIME_PATTERN}.{{6}}\z"), local_time
        )
    return F.concat(F.unix_seconds(moment).cast("string"), F.lit(".0"))
