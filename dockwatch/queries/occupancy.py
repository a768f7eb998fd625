"""Reports and models over the hourly and daily history."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from dockwatch.models.smoothing import forecast_with_smoothing
from dockwatch.models.trends import station_trends
from dockwatch.models.usage_types import cluster_stations_by_usage
from dockwatch.operators import history, reports, sketches
from dockwatch.queries import defaults
from dockwatch.schemas import STATION_DAYS, STATION_HOURS, STATION_SKETCHES
from dockwatch.sources.dataset import Dataset


def _load_station_hours(spark: SparkSession, folder: str) -> DataFrame:
    return Dataset(spark, folder).read(STATION_HOURS)


def daily_station_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise each station's full 24-hour day, including min/max values and hours spent empty or full."""
    return reports.daily_station_summary(_load_station_hours(spark, folder))


def city_hourly_availability(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate bikes, capacity and empty stations by city and hour, with a week-over-week comparison."""
    return reports.compute_city_hourly_availability(_load_station_hours(spark, folder))


def occupancy_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise occupancy by city and day, with per-city and per-day subtotals and a grand total."""
    return reports.occupancy_rollup(_load_station_hours(spark, folder))


def weekly_station_report(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate the daily report by week, and compare each station with its previous week and its city."""
    return reports.weekly_station_report(Dataset(spark, folder).read(STATION_DAYS))


def hour_of_week_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each station's typical bike count and probability of being empty, by day of week and hour."""
    return reports.hour_of_week_profile(_load_station_hours(spark, folder))


def rolling_station_occupancy(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each station's rolling occupancy over trailing 24-hour and seven-day windows."""
    return reports.compute_rolling_occupancy(_load_station_hours(spark, folder))


def availability_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Flag hours in which a station's bike count was far above or below its baseline."""
    return reports.availability_anomalies(_load_station_hours(spark, folder))


def station_hour_grid(
    spark: SparkSession,
    folder: str,
    start: datetime = defaults.HISTORY_START,
    end: datetime = defaults.HISTORY_END,
) -> DataFrame:
    """Build a dense hourly time series for each station, forward-filling missing hours."""
    return history.forward_fill_hours(_load_station_hours(spark, folder), start, end)


def history_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Find gaps in each station's history and classify them as station-level or city-wide outages."""
    return history.history_gaps(_load_station_hours(spark, folder))


def station_roster_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Find stations added to or removed from each city's network between consecutive days."""
    return history.find_roster_changes(_load_station_hours(spark, folder))


def approx_station_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Store daily sketches and estimate distinct station counts per period from the sketches alone."""
    data = Dataset(spark, folder)
    daily_sketches = data.new_table(
        STATION_SKETCHES,
        sketches.build_daily_station_sketches(data.read(STATION_HOURS)),
    )
    return sketches.estimate_station_counts(daily_sketches.read())


def approx_occupancy_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate station occupancy quantiles by city and hour of day."""
    return sketches.estimate_occupancy_quantiles(_load_station_hours(spark, folder))


def fit_station_trends(
    spark: SparkSession, folder: str, origin: date = defaults.TREND_ORIGIN
) -> DataFrame:
    """Fit a linear trend to each station's daily mean bike count to detect steady increases or decreases."""
    return station_trends(Dataset(spark, folder).read(STATION_DAYS), origin)


def seasonal_smoothing_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast each station's next day using exponential smoothing with level and daily seasonal components."""
    return forecast_with_smoothing(_load_station_hours(spark, folder))


def station_usage_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster all stations into four usage types by their weekday occupancy profile."""
    return cluster_stations_by_usage(_load_station_hours(spark, folder))
