"""Build a weather history incrementally from a stream of forecasts."""

from __future__ import annotations

from datetime import datetime, time

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from dockwatch.functions.times import day_of
from dockwatch.operators.forecasts import (
    forecast_records,
    newest_forecasts,
    filter_newer_forecasts,
)
from dockwatch.scratch import staged
from dockwatch.sources.tables import Table
from dockwatch.streaming.sinks import for_each_batch


def merge_forecasts(responses: DataFrame, codes: DataFrame, history: Table) -> None:
    """Upsert the forecasts that are newer than those stored in a ``SOURCED_WEATHER_HISTORY`` table.

    Each stored row records its source, so out-of-order and duplicate responses are safe to merge.
    """
    with staged(newest_forecasts(forecast_records(responses, codes))) as forecasts_df:
        # Clamp the date, since an offset can push a forecast just outside Python's supported date range.
        day = F.greatest(
            F.least(day_of("forecast_at"), F.lit("9999-12-31").cast("date")),
            F.lit("0001").cast("date"),
        )
        first_day, last_day = forecasts_df.agg(F.min(day), F.max(day)).first()
        if first_day is not None:
            stored_df = history.read(first_day, datetime.combine(last_day, time.max))
            history.upsert_increment(filter_newer_forecasts(forecasts_df, stored_df))


def start_weather_history(
    responses: DataFrame,
    codes: DataFrame,
    history: Table,
    checkpoint: str,
    trigger: str | None = None,
) -> StreamingQuery:
    """Run :func:`merge_forecasts` on every batch. The table is the only state."""
    history.prepare()
    return for_each_batch(
        responses,
        lambda batch_df, _: merge_forecasts(batch_df, codes, history),
        checkpoint,
        trigger,
    )
