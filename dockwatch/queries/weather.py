"""Queries for rain forecasts, availability predictions, and model training and evaluation."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from dockwatch.functions.times import day_bounds
from dockwatch.models import day_ahead, empty_risk
from dockwatch.operators import forecasts, prediction
from dockwatch.plans.quarantine import Quarantine
from dockwatch.plans.weather import (
    rebuild_predictions,
    reload_and_predict,
    reload_forecasts,
)
from dockwatch.queries import defaults
from dockwatch.schemas import (
    CITY_CODES,
    FORECAST_RESPONSES,
    PREDICTIONS,
    STATION_HOURS,
    WEATHER,
    WEATHER_HISTORY,
)
from dockwatch.sources.dataset import Dataset


def _load_backtest_cases(spark: SparkSession, folder: str) -> DataFrame:
    data = Dataset(spark, folder)
    return prediction.build_backtest_cases(
        data.read(STATION_HOURS), data.read(WEATHER_HISTORY)
    )


def refresh_weather(spark: SparkSession, folder: str) -> DataFrame:
    """Overwrite a copy of the weather table with the forecasts from the latest run."""
    data = Dataset(spark, folder)
    weather = data.working_copy(WEATHER)
    quarantine = Quarantine(spark, data.new_folder("quarantine"))
    reload_forecasts(
        data.read(FORECAST_RESPONSES), data.read(CITY_CODES), weather, quarantine
    )
    return weather.read()


def predict_availability(
    spark: SparkSession, folder: str, run_date: date = defaults.RUN_DATE
) -> DataFrame:
    """Predict each station's bike count for every forecast hour, and return the prediction table."""
    data = Dataset(spark, folder)
    predictions = data.new_table(PREDICTIONS)
    rebuild_predictions(
        data.table(STATION_HOURS), data.table(WEATHER), predictions, run_date
    )
    return predictions.read()


def refresh_then_predict(spark: SparkSession, folder: str) -> DataFrame:
    """Reload the forecasts from raw responses, then rebuild the predictions from them."""
    data = Dataset(spark, folder)
    predictions = data.new_table(PREDICTIONS)
    reload_and_predict(
        data.read(FORECAST_RESPONSES),
        data.read(CITY_CODES),
        data.table(STATION_HOURS),
        data.new_table(WEATHER),
        predictions,
        Quarantine(spark, data.new_folder("quarantine")),
    )
    return predictions.read()


def forecast_records(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the forecasts from all runs, resolve their cities and timestamps, and flag rejected records."""
    data = Dataset(spark, folder)
    return forecasts.forecast_records(
        data.documents(FORECAST_RESPONSES), data.read(CITY_CODES)
    )


def forecast_revisions(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise how each forecast changed between runs, and whether it crossed the prediction rule's threshold."""
    return forecasts.forecast_revisions(forecast_records(spark, folder))


def predict_by_hour_of_day(
    spark: SparkSession, folder: str, run_date: date = defaults.RUN_DATE
) -> DataFrame:
    """Predict bike counts from the same hour of day over the past seven days, adjusted for rain."""
    data = Dataset(spark, folder)
    past_week = data.table(STATION_HOURS).read(
        *day_bounds(run_date, days_back=7, span_days=7, end_hour=24)
    )
    return prediction.predict_by_hour_of_day(past_week, data.read(WEATHER))


def prediction_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Backtest the prediction rule over the full history and return its error metrics."""
    return prediction.backtest(_load_backtest_cases(spark, folder))


def fit_rain_factors(spark: SparkSession, folder: str) -> DataFrame:
    """Fit per-city baseline multipliers for dry and wet hours."""
    return prediction.fit_rain_factors(_load_backtest_cases(spark, folder))


def tune_prediction_rule(
    spark: SparkSession, folder: str, split: date = defaults.HOLDOUT_START
) -> DataFrame:
    """Tune the rule's threshold and factor on the training period, and score every candidate on the holdout."""
    return prediction.tune_rule(_load_backtest_cases(spark, folder), split)


def rain_effect(spark: SparkSession, folder: str) -> DataFrame:
    """Compare occupancy and bike turnover between hours with and without likely rain."""
    data = Dataset(spark, folder)
    return prediction.compute_rain_effect(
        data.read(STATION_HOURS), data.read(WEATHER_HISTORY)
    )


def learn_availability_forecast(
    spark: SparkSession, folder: str, split: date = defaults.HOLDOUT_START
) -> DataFrame:
    """Train and save a day-ahead model of bike counts per station and hour, and apply it to the holdout set."""
    data = Dataset(spark, folder)
    hourly = data.read(STATION_HOURS)
    weather = data.read(WEATHER_HISTORY)
    return day_ahead.train_and_forecast(
        hourly, weather, split, data.new_folder("day-ahead-model")
    )


def learn_empty_risk(
    spark: SparkSession, folder: str, split: date = defaults.HOLDOUT_START
) -> DataFrame:
    """Train and save a model predicting whether a station will be empty in three hours, and score the holdout set."""
    data = Dataset(spark, folder)
    hourly = data.read(STATION_HOURS)
    weather = data.read(WEATHER_HISTORY)
    return empty_risk.train_and_score(
        hourly, weather, split, data.new_folder("empty-risk-model")
    )
