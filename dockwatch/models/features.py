"""Features shared by the models. None of them uses data from after its row's timestamp."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from dockwatch.functions.measures import RAIN_THRESHOLD
from dockwatch.functions.times import epoch_hour, seasonal_slot
from dockwatch.operators.history import observed_hours
from dockwatch.operators.skew import get_shuffle_partition_count
from dockwatch.schemas import STATION_KEYS


def build_station_series(hours: DataFrame) -> DataFrame:
    """Return the valid full-hour bike counts with their epoch ``hour`` and seasonal ``slot``.

    The result is repartitioned by station so that all downstream window functions share one shuffle.
    """
    counts_df = (
        observed_hours(hours)
        .filter(F.col("bikes") >= 0)
        .select(*STATION_KEYS, "updated_at", "bikes")
    )
    time_columns = {
        "hour": epoch_hour("updated_at"),
        "slot": seasonal_slot("updated_at"),
    }
    return counts_df.repartition(
        get_shuffle_partition_count(hours.sparkSession, hours.count()), *STATION_KEYS
    ).withColumns(time_columns)


def slot_history_window() -> WindowSpec:
    """Return a window over a station's earlier rows with the same hour and day type, all at least a day old."""
    return (
        Window.partitionBy(*STATION_KEYS, "slot")
        .orderBy("hour")
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def rain_indicator() -> Column:
    """Return 1 if the rain probability is at least ``RAIN_THRESHOLD``, or 0 if it is lower or null."""
    return F.when(F.col("proba_rain") >= RAIN_THRESHOLD, 1.0).otherwise(0.0)
