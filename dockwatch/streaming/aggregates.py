"""Streaming aggregates for live monitoring.

Those defined as an :class:`~dockwatch.streaming.totals.AdditiveAggregate` include readings of any age.
Watermarked ones keep their state in Spark instead, and bound it by dropping late readings.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockwatch.functions.times import HOUR, hour_start, seconds_between
from dockwatch.operators.availability import (
    compute_hourly_means,
    aggregate_by_station_window,
    filter_valid_readings,
)
from dockwatch.schemas import STATION_KEYS
from dockwatch.streaming.totals import AdditiveAggregate

_MEANS = {name: (f"{name}_sum", f"{name}_count") for name in ("bikes", "capacity")}


def _sum_and_count_columns(condition: Column) -> list[Column]:
    values = {name: F.when(condition, F.col(name)) for name in _MEANS}
    return [
        agg_fn(values[name]).alias(alias)
        for name in _MEANS
        for agg_fn, alias in zip((F.sum, F.count), _MEANS[name])
    ]


def hourly_totals() -> AdditiveAggregate:
    """Build the streaming equivalent of :func:`~dockwatch.operators.availability.compute_hourly_means`."""
    agg_exprs = [F.count("*").alias("readings"), *_sum_and_count_columns(F.lit(True))]
    return AdditiveAggregate(
        lambda readings: aggregate_by_station_window(readings, *agg_exprs), _MEANS
    )


def is_future_dated(max_lead_seconds: int = 2 * HOUR) -> Column:
    """Return whether a report is dated more than ``max_lead_seconds`` after its message was published."""
    return (
        seconds_between("published_at", "last_reported") > max_lead_seconds
    ).eqNullSafe(True)


def watermarked_hourly_means(
    observations: DataFrame, watermark_delay: str = "2 hours"
) -> DataFrame:
    """Compute hourly means, evicting state once event time is ``watermark_delay`` past the end of the hour.

    The watermark follows the latest report from any station, so one clock set to next year would close
    every open window. Reports matching :func:`is_future_dated` are therefore dropped, like late ones.
    """
    return compute_hourly_means(
        filter_valid_readings(observations.filter(~is_future_dated())).withWatermark(
            "last_reported", watermark_delay
        )
    )


def is_late(grace_seconds: int = HOUR) -> Column:
    """Return whether a reading was polled ``grace_seconds`` or more after the end of the hour it reports on."""
    return (
        seconds_between(hour_start("last_reported"), "polled_at")
        >= HOUR + grace_seconds
    )


def on_time_hourly_means(grace_seconds: int = HOUR) -> AdditiveAggregate:
    """Build hourly means that are final ``grace_seconds`` after the hour ends, counting late readings separately.

    Unlike a watermark, this cutoff depends only on the reading itself, so a replay produces the same table.
    """
    late = is_late(grace_seconds)
    agg_exprs = [
        F.count_if(~late).alias("on_time"),
        F.count_if(late).alias("late"),
        *_sum_and_count_columns(~late),
    ]
    return AdditiveAggregate(
        lambda readings: aggregate_by_station_window(readings, *agg_exprs), _MEANS
    )


def deduplicate_reports(
    observations: DataFrame, remember: str | None = None
) -> DataFrame:
    """Deduplicate valid reports. If ``remember`` is set, duplicates are only detected for that long after arrival."""
    dedup_keys = [*STATION_KEYS, "last_reported", "bikes", "capacity"]
    readings = filter_valid_readings(observations)
    if remember is None:
        return readings.select(dedup_keys).dropDuplicates()
    return (
        readings.withWatermark("published_at", remember)
        .dropDuplicatesWithinWatermark(dedup_keys)
        .select(dedup_keys)
    )


def sliding_city_occupancy(
    window_duration: str = "1 hour", slide_duration: str = "10 minutes"
) -> AdditiveAggregate:
    """Aggregate each city's occupancy rate (total bikes / total capacity) over sliding event-time windows."""

    def compute_sums(readings: DataFrame) -> DataFrame:
        valid_df = readings.filter(
            F.col("city").isNotNull() & (F.col("bikes") >= 0) & (F.col("capacity") > 0)
        )
        windowed_df = valid_df.groupBy(
            "city", F.window("last_reported", window_duration, slide_duration)
        ).agg(
            F.count("*").alias("readings"),
            F.count_if(F.col("bikes") == 0).alias("empty_readings"),
            *(F.sum(name).alias(name) for name in ("bikes", "capacity")),
        )
        return windowed_df.withColumn("window_start", F.col("window.start")).drop(
            "window"
        )

    return AdditiveAggregate(compute_sums, {"occupancy_rate": ("bikes", "capacity")})


def prediction_errors(load_predictions: Callable[[], DataFrame]) -> AdditiveAggregate:
    """Aggregate mean absolute error per city and hour, using the predictions current when each reading arrived."""

    def compute_sums(readings: DataFrame) -> DataFrame:
        actuals = readings.filter(F.col("bikes").isNotNull()).withColumn(
            "forecast_at", hour_start("last_reported")
        )
        return (
            actuals.join(
                load_predictions().filter(F.col("prediction").isNotNull()),
                [*STATION_KEYS, "forecast_at"],
            )
            .withColumn("error", F.abs(F.col("bikes") - F.col("prediction")))
            .groupBy("city", "forecast_at")
            .agg(
                F.count("*").alias("readings"),
                *(F.sum(name).alias(name) for name in sum_column_by_mean.values()),
            )
        )

    sum_column_by_mean = {
        "avg_bikes": "bikes",
        "avg_prediction": "prediction",
        "mae": "error",
    }
    return AdditiveAggregate(
        compute_sums,
        {mean: (name, "readings") for mean, name in sum_column_by_mean.items()},
    )
