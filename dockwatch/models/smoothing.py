"""Exponential smoothing of each station's level and daily seasonality."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockwatch.functions.times import epoch_hour
from dockwatch.functions.workers import runs_on_workers
from dockwatch.operators.history import observed_hours
from dockwatch.schemas import STATION_KEYS


@runs_on_workers
def _smooth(
    series: pa.ListArray, level_gain: float, season_gain: float
) -> pa.StructArray:
    """Apply exponential smoothing to a batch of series, vectorized across stations at each time step."""
    lengths = series.value_lengths().to_numpy()
    starts = np.cumsum(lengths) - lengths
    points = series.flatten()
    hours = points.field("hour").to_numpy()
    bikes = points.field("bikes").to_numpy()
    sort_indices = np.lexsort((hours, np.repeat(starts, lengths)))
    hours_of_day = hours[sort_indices] % 24
    bikes = bikes[sort_indices]

    level = bikes[starts]
    season = np.zeros((len(series), 24))
    for step in range(1, lengths.max(initial=0)):
        station_indices = np.flatnonzero(lengths > step)
        point_indices = starts[station_indices] + step
        error = (
            bikes[point_indices]
            - level[station_indices]
            - season[station_indices, hours_of_day[point_indices]]
        )
        level[station_indices] += level_gain * error
        season[station_indices, hours_of_day[point_indices]] += season_gain * error
    seasonal_terms = pa.array(list(season), pa.list_(pa.float64()))
    return pa.StructArray.from_arrays(
        [pa.array(level), seasonal_terms], ["level", "season"]
    )


def forecast_with_smoothing(
    hourly_df: DataFrame, level_gain: float = 0.2, season_gain: float = 0.1
) -> DataFrame:
    """Forecast each station's next day by hour, as its final level plus the hour's seasonal term.

    The recurrence is sequential, so each station's series (at most one point per hour of history)
    is collected into a single row. Stations are processed in parallel across the cluster.
    """

    @F.arrow_udf("struct<level: double, season: array<double>>")
    def smooth(series: pa.Array) -> pa.Array:
        return _smooth(series, level_gain, season_gain)

    point = F.struct(epoch_hour("updated_at").alias("hour"), "bikes")
    return (
        observed_hours(hourly_df)
        .groupBy(*STATION_KEYS)
        .agg(F.count("*").alias("samples"), F.collect_list(point).alias("series"))
        .withColumn("state", smooth("series"))
        .select(
            *STATION_KEYS,
            "samples",
            F.col("state.level").alias("final_level"),
            F.posexplode_outer("state.season").alias("hour_of_day", "term"),
        )
        .withColumn("forecast", F.col("final_level") + F.col("term"))
        .select(*STATION_KEYS, "hour_of_day", "samples", "final_level", "forecast")
    )
