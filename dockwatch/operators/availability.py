"""Core availability aggregates: hourly means, current state and the daily report."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockwatch.functions.measures import has_station_key, occupancy_rate
from dockwatch.functions.times import (
    REPORT_END_HOUR,
    epoch_day,
    day_of,
    epoch_hour_to_timestamp,
    hour_of_day,
)
from dockwatch.operators.keyed import get_latest_per_key
from dockwatch.schemas import STATION_KEYS

# Order readings by event time (as reported by the station), then by arrival.
REPORT_TIME_ORDER = ("last_reported", "seq")


def filter_valid_readings(readings: DataFrame) -> DataFrame:
    """Keep readings that have a station key and a report timestamp."""
    return readings.filter(has_station_key() & F.col("last_reported").isNotNull())


def aggregate_by_station_window(
    readings: DataFrame, *aggregates: Column, width: str = "1 hour"
) -> DataFrame:
    """Aggregate a batch or stream per station and tumbling window, with the window start as ``updated_at``."""
    windowed_df = (
        filter_valid_readings(readings)
        .groupBy(*STATION_KEYS, F.window("last_reported", width))
        .agg(*aggregates)
    )
    return windowed_df.select(
        *STATION_KEYS,
        F.col("window.start").alias("updated_at"),
        *windowed_df.columns[3:],
    )


def compute_hourly_means(readings: DataFrame, width: str = "1 hour") -> DataFrame:
    """Compute mean bikes and capacity per station and hour. Reports polled more than once are not deduplicated."""
    return aggregate_by_station_window(
        readings,
        F.count("*").alias("readings"),
        F.avg("bikes").alias("bikes"),
        F.avg("capacity").alias("capacity"),
        width=width,
    )


def latest_status(
    readings: DataFrame, order: Sequence[str] = REPORT_TIME_ORDER
) -> DataFrame:
    """Return each station's state from its latest reading by ``order``. Nulls are not forward-filled."""
    required_columns = dict.fromkeys(
        [*STATION_KEYS, "last_reported", "bikes", "capacity", *order]
    )
    latest_readings = get_latest_per_key(
        readings.filter(has_station_key()).select(*required_columns),
        STATION_KEYS,
        order,
    )
    return latest_readings.select(
        *STATION_KEYS, F.col("last_reported").alias("updated_at"), "bikes", "capacity"
    )


def merge_state(stored_df: DataFrame, updates_df: DataFrame) -> DataFrame:
    """Upsert updates into the stored state, setting each station's ``outcome`` to ``inserted``, ``updated`` or ``kept``.

    An update is applied unless it is older than the stored state. Null timestamps are treated as oldest.
    """
    state = F.struct("updated_at", "bikes", "capacity")
    joined_df = stored_df.select(*STATION_KEYS, state.alias("old")).join(
        updates_df.select(*STATION_KEYS, state.alias("new")), list(STATION_KEYS), "full"
    )
    old, new = F.col("old"), F.col("new")
    should_update = new.isNotNull() & (
        old.updated_at.isNull() | (new.updated_at >= old.updated_at)
    )
    outcome = (
        F.when(old.isNull(), "inserted")
        .when(should_update, "updated")
        .otherwise("kept")
    )
    merged_df = joined_df.withColumns(
        {"state": F.when(should_update, new).otherwise(old), "outcome": outcome}
    )
    return merged_df.select(*STATION_KEYS, "state.*", "outcome")


def with_occupancy(df: DataFrame) -> DataFrame:
    """Add the ``occupancy_rate`` column."""
    return df.withColumn("occupancy_rate", occupancy_rate())


def daily_occupancy(hourly_df: DataFrame, end_hour: int = REPORT_END_HOUR) -> DataFrame:
    """Compute unweighted means of hourly bike counts and occupancy per station and epoch ``day``.

    Rows at or after ``end_hour`` are excluded, and missing hours are not imputed.
    """
    return (
        with_occupancy(hourly_df.filter(hour_of_day("updated_at") < end_hour))
        .groupBy(*STATION_KEYS, epoch_day("updated_at").alias("day"))
        .agg(
            F.count("*").alias("hourly_rows"),
            F.avg("bikes").alias("avg_bikes"),
            F.avg("occupancy_rate").alias("avg_occupancy_rate"),
        )
    )


def build_daily_rows(
    hourly_df: DataFrame, end_hour: int = REPORT_END_HOUR
) -> DataFrame:
    """Build daily table rows from :func:`daily_occupancy`, timestamped at 23:00 on their day."""
    updated_at = epoch_hour_to_timestamp(F.col("day") * 24 + REPORT_END_HOUR).alias(
        "updated_at"
    )
    return daily_occupancy(hourly_df, end_hour).select(
        *STATION_KEYS, updated_at, "hourly_rows", "avg_bikes", "avg_occupancy_rate"
    )


def audit_daily_rows(
    stored_df: DataFrame, hourly_df: DataFrame, tolerance: float = 1e-9
) -> DataFrame:
    """Reconcile the daily table with the hourly history, counting correct, wrong and missing rows per city and day."""

    def matches_expected(column: str) -> Column:
        actual = F.col("stored")[column]
        expected = F.col(column)
        return actual.eqNullSafe(expected) | F.coalesce(
            F.abs(actual - expected) <= tolerance, F.lit(False)
        )

    join_keys = [*STATION_KEYS, "updated_at"]
    actual_df = stored_df.select(
        *join_keys, F.struct("avg_bikes", "avg_occupancy_rate").alias("stored")
    )
    is_present = F.col("stored").isNotNull()
    is_match = matches_expected("avg_bikes") & matches_expected("avg_occupancy_rate")
    return (
        build_daily_rows(hourly_df)
        .join(actual_df, join_keys, "left")
        .groupBy("city", day_of("updated_at").alias("report_day"))
        .agg(
            F.count_if(is_present & is_match).alias("correct"),
            F.count_if(is_present & ~is_match).alias("wrong"),
            F.count_if(~is_present).alias("missing"),
        )
    )
