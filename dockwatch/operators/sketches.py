"""Approximate distinct counts and quantiles using mergeable, bounded-size sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockwatch.functions.measures import has_occupancy, is_empty, occupancy_rate
from dockwatch.functions.times import day_of, hour_of_day, seconds_between, week_start
from dockwatch.operators.availability import filter_valid_readings
from dockwatch.schemas import STATION_KEYS

# 2^14 HyperLogLog registers: a standard error of 0.8% in at most 16 KB.
_REGISTER_BITS = 14


def build_daily_station_sketches(hourly_df: DataFrame) -> DataFrame:
    """Build daily row counts and HyperLogLog sketches of reporting stations and empty stations."""
    station_hash = F.xxhash64(*STATION_KEYS)
    return (
        hourly_df.filter(F.col("bikes").isNotNull())
        .groupBy(day_of("updated_at").alias("report_day"))
        .agg(
            F.count("*").alias("samples"),
            F.hll_sketch_agg(station_hash, _REGISTER_BITS).alias("stations"),
            F.hll_sketch_agg(F.when(is_empty(), station_hash), _REGISTER_BITS).alias(
                "empty_stations"
            ),
        )
    )


def estimate_station_counts(sketches: DataFrame) -> DataFrame:
    """Estimate daily, weekly and overall distinct stations using only :func:`build_daily_station_sketches` output."""
    day = F.col("report_day")
    periods = F.create_map(
        F.lit("day"), day, F.lit("week"), week_start(day), F.lit("all"), F.lit(None)
    )
    sketch_cols = ("stations", "empty_stations")
    return (
        sketches.select("*", F.explode(periods).alias("grain", "period"))
        .groupBy("grain", "period")
        .agg(
            F.coalesce("period", F.min(day)).alias("period_start"),
            F.sum("samples").alias("samples"),
            *(
                F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
                for name in sketch_cols
            ),
        )
        .drop("period")
    )


def estimate_occupancy_quantiles(
    hourly_df: DataFrame, accuracy: int = 500
) -> DataFrame:
    """Estimate p10, p50 and p90 occupancy per city and hour of day, with rank error at most ``1 / accuracy``."""
    quantiles = F.percentile_approx(occupancy_rate(), [0.1, 0.5, 0.9], accuracy)
    return (
        hourly_df.filter(has_occupancy())
        .groupBy("city", hour_of_day("updated_at").alias("hour_of_day"))
        .agg(
            F.count("*").alias("samples"),
            *(
                quantiles[index].alias(name)
                for index, name in enumerate(("p10", "p50", "p90"))
            ),
        )
    )


def estimate_report_delays(readings: DataFrame, accuracy: int = 2500) -> DataFrame:
    """Estimate each city's distribution of delays, in seconds from a report to the first poll that returned it."""
    delay = seconds_between("last_reported", F.min("polled_at")).alias("delay")
    quantiles = F.percentile_approx(
        F.col("delay").cast("double"), [0.5, 0.95, 0.99], accuracy
    )
    return (
        filter_valid_readings(readings)
        .groupBy(*STATION_KEYS, "last_reported")
        .agg(delay)
        .groupBy("city")
        .agg(
            F.count("*").alias("reports"),
            F.min("delay").alias("min_delay"),
            F.max("delay").alias("max_delay"),
            *(
                quantiles[index].alias(name)
                for index, name in enumerate(("p50", "p95", "p99"))
            ),
        )
    )
