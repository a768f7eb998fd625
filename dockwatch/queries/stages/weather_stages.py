"""Intermediate stages from raw forecast responses to predictions."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockwatch.functions.times import day_bounds, parse_offset_timestamp
from dockwatch.operators import forecasts, prediction
from dockwatch.queries import defaults
from dockwatch.queries.weather import forecast_records
from dockwatch.schemas import (
    CITY_CODES,
    FORECAST_RESPONSES,
    STATION_HOURS,
    WEATHER,
    WEATHER_HISTORY,
)
from dockwatch.sources.dataset import Dataset


def forecast_elements(spark: SparkSession, folder: str) -> DataFrame:
    """Explode the forecast array of every parseable response."""
    return forecasts.explode_forecasts(
        Dataset(spark, folder).documents(FORECAST_RESPONSES)
    )


def forecast_cities(spark: SparkSession, folder: str) -> DataFrame:
    """Look up each forecast element's city by municipality code."""
    return forecasts.resolve_city(
        forecast_elements(spark, folder), Dataset(spark, folder).read(CITY_CODES)
    )


def forecast_times(spark: SparkSession, folder: str) -> DataFrame:
    """Return each distinct datetime string in the forecasts with its count and parsed timestamp."""
    datetime_counts = (
        forecast_elements(spark, folder)
        .groupBy("datetime")
        .agg(F.count("*").alias("elements"))
    )
    return datetime_counts.withColumn(
        "forecast_at", parse_offset_timestamp(F.col("datetime"))
    )


def newest_forecasts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest forecast per city and hour across all runs, as weather rows."""
    return forecasts.newest_forecasts(forecast_records(spark, folder)).drop(
        "response_id", "pos"
    )


def extended_weather_history(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the current forecasts into a copy of the weather history."""
    data = Dataset(spark, folder)
    history = data.working_copy(WEATHER_HISTORY)
    history.upsert(data.read(WEATHER))
    return history.read()


def same_day_last_week(
    spark: SparkSession, folder: str, run_date: date = defaults.RUN_DATE
) -> DataFrame:
    """Select the hourly rows that the prediction job reads."""
    return (
        Dataset(spark, folder)
        .table(STATION_HOURS)
        .read(*day_bounds(run_date, prediction.BASELINE_DAYS_BACK))
    )


def station_baseline(
    spark: SparkSession, folder: str, run_date: date = defaults.RUN_DATE
) -> DataFrame:
    """Average each station's bike count over the same weekday last week."""
    return prediction.compute_station_baseline(
        same_day_last_week(spark, folder, run_date)
    )


def baselines_with_weather(
    spark: SparkSession, folder: str, run_date: date = defaults.RUN_DATE
) -> DataFrame:
    """Join each station's baseline to every forecast hour for its city."""
    return prediction.join_weather(
        station_baseline(spark, folder, run_date), Dataset(spark, folder).read(WEATHER)
    )


def rain_adjusted_baselines(
    spark: SparkSession, folder: str, run_date: date = defaults.RUN_DATE
) -> DataFrame:
    """Return each baseline with its rain-adjusted prediction."""
    return prediction.RainRule().apply(baselines_with_weather(spark, folder, run_date))
