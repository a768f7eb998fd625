"""Twice-daily pipeline that reloads the weather forecasts and rebuilds the predictions."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockwatch.functions.times import day_bounds, day_of
from dockwatch.operators.feeds import is_accepted
from dockwatch.operators.forecasts import forecast_records, newest_forecasts
from dockwatch.operators.prediction import BASELINE_DAYS_BACK, RainRule, predict
from dockwatch.plans.quarantine import Quarantine
from dockwatch.schemas import REJECTED_FORECASTS
from dockwatch.scratch import staged
from dockwatch.sources.console import PREVIEW_ROWS, preview
from dockwatch.sources.tables import Table


def reload_forecasts(
    responses: DataFrame, city_codes: DataFrame, weather: Table, quarantine: Quarantine
) -> date | None:
    """Overwrite the weather table with the latest run's forecasts, and return that run's date, if any.

    There is no fallback to earlier runs when a city's request fails, as a stale forecast would appear current.
    """
    latest_run_micros, run_date = responses.agg(
        F.unix_micros(F.max("run_at")), day_of(F.max("run_at"))
    ).first()
    latest_responses = responses.filter(
        F.col("run_at") == F.timestamp_micros(F.lit(latest_run_micros).cast("long"))
    )
    with staged(forecast_records(latest_responses, city_codes)) as records:
        quarantine.add(REJECTED_FORECASTS, records.filter(~is_accepted()))
        weather.replace(newest_forecasts(records))
    return run_date


def rebuild_predictions(
    hourly: Table,
    weather: Table,
    predictions: Table,
    run_date: date,
    rule: RainRule = RainRule(),
    span_days: int = 1,
    preview_rows: int = PREVIEW_ROWS,
) -> None:
    """Overwrite the predictions using a baseline of ``span_days`` days starting a week before ``run_date``."""
    baseline_hours = hourly.read(*day_bounds(run_date, BASELINE_DAYS_BACK, span_days))
    predictions.replace(predict(baseline_hours, weather.read(), rule))
    if preview_rows:
        preview(predictions.read(), preview_rows)


def reload_and_predict(
    responses: DataFrame,
    city_codes: DataFrame,
    hourly: Table,
    weather: Table,
    predictions: Table,
    quarantine: Quarantine,
    rule: RainRule = RainRule(),
) -> None:
    """Reload forecasts and rebuild predictions for the latest run date. A failed reload leaves predictions unchanged."""
    run_date = reload_forecasts(responses, city_codes, weather, quarantine)
    # With no runs the weather table is empty, so any fallback date yields empty predictions.
    rebuild_predictions(hourly, weather, predictions, run_date or date.today(), rule)
