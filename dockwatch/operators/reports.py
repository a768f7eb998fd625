"""Reports over the hourly and daily tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dockwatch.functions.measures import has_occupancy, is_empty, occupancy_rate
from dockwatch.functions.times import (
    HOUR,
    day_of,
    day_of_week,
    epoch_hour,
    hour_of_day,
    seasonal_slot,
    week_start,
)
from dockwatch.operators.availability import with_occupancy
from dockwatch.operators.history import lag_by_step, observed_hours
from dockwatch.operators.skew import join_group_totals
from dockwatch.operators.timeline import Timeline
from dockwatch.schemas import STATION_KEYS

HOURS_PER_WEEK = 168

# Maps each rolling window's column suffix to its length in hours.
ROLLING_SPANS = {"24h": 24, "7d": HOURS_PER_WEEK}


def daily_station_summary(hourly_df: DataFrame) -> DataFrame:
    """Summarise each station's full day, including the last hour: min/max bikes, peak hour and empty/full hours."""
    # One numeric aggregate per hour lets Spark use a hash aggregate. A struct would force it to sort every row.
    bikes_by_hour = F.array(
        *(F.max(F.when(F.col("hour") == hour, F.col("bikes"))) for hour in range(24))
    )
    return (
        observed_hours(hourly_df)
        .withColumn("hour", hour_of_day("updated_at"))
        .groupBy(*STATION_KEYS, day_of("updated_at").alias("report_day"))
        .agg(
            F.count("*").alias("hours_seen"),
            F.avg("bikes").alias("avg_bikes"),
            F.min("bikes").alias("min_bikes"),
            F.max("bikes").alias("max_bikes"),
            (F.array_position(bikes_by_hour, F.max("bikes")) - 1)
            .cast("int")
            .alias("peak_hour"),
            F.avg(F.when(has_occupancy(), occupancy_rate())).alias(
                "avg_occupancy_rate"
            ),
            F.count_if(is_empty()).alias("empty_hours"),
            F.count_if(has_occupancy() & (F.col("bikes") >= F.col("capacity"))).alias(
                "full_hours"
            ),
        )
    )


def compute_city_hourly_availability(hourly_df: DataFrame) -> DataFrame:
    """Compute hourly totals per city, along with the occupancy rate exactly one week earlier."""
    totals = (
        observed_hours(hourly_df)
        .filter(has_occupancy())
        .groupBy("city", "updated_at")
        .agg(
            F.count("*").alias("stations"),
            F.sum("bikes").alias("bikes"),
            F.sum("capacity").alias("capacity"),
            (F.sum("bikes") / F.sum("capacity")).alias("occupancy_rate"),
            F.count_if(is_empty()).alias("empty_stations"),
        )
    )
    hour = F.col("hour")
    previous_week_rate = lag_by_step(
        F.col("occupancy_rate"), ["city", "hour_of_week"], hour, HOURS_PER_WEEK
    )
    return (
        totals.withColumn("hour", epoch_hour("updated_at"))
        .withColumn("hour_of_week", F.pmod(hour, F.lit(HOURS_PER_WEEK)))
        .withColumn("rate_week_before", previous_week_rate)
        .drop("hour", "hour_of_week")
    )


def occupancy_rollup(hourly_df: DataFrame) -> DataFrame:
    """Roll up occupancy by city and day, by city, by day and overall, with exact station counts.

    Pre-aggregating to one row per station-day, plus one per station across all days, turns the
    distinct station count into a plain row count.
    """
    sum_exprs = [F.sum(name).alias(name) for name in ("samples", "bikes", "rates")]
    station_days = (
        hourly_df.filter(has_occupancy())
        .groupBy(*STATION_KEYS, day_of("updated_at").alias("report_day"))
        .agg(
            F.count("*").alias("samples"),
            F.sum("bikes").alias("bikes"),
            F.sum(occupancy_rate()).alias("rates"),
        )
    )
    station_day_keys = [*STATION_KEYS, "report_day"]
    station_totals = station_days.groupingSets(
        [station_day_keys, list(STATION_KEYS)], *station_day_keys
    ).agg(*sum_exprs)
    rollup_df = station_totals.groupingSets(
        [["city", "report_day"], ["report_day"]], "city", "report_day"
    ).agg(F.count("*").alias("stations"), *sum_exprs)
    has_city = F.col("city").isNotNull()
    has_day = F.col("report_day").isNotNull()
    grain = (
        F.when(has_city & has_day, "city_day")
        .when(has_city, "city")
        .when(has_day, "day")
        .otherwise("all")
    )
    return rollup_df.select(
        grain.alias("grain"),
        "city",
        "report_day",
        "samples",
        "stations",
        (F.col("bikes") / F.col("samples")).alias("avg_bikes"),
        (F.col("rates") / F.col("samples")).alias("avg_occupancy_rate"),
    )


def weekly_station_report(daily_df: DataFrame) -> DataFrame:
    """Aggregate the daily table by station and week, adding the previous week's occupancy and the city mean."""
    rate = F.col("avg_occupancy_rate")
    weekly_df = daily_df.groupBy(
        *STATION_KEYS, week_start(day_of("updated_at")).alias("week_start")
    ).agg(
        F.count("*").alias("days_seen"),
        F.avg("avg_bikes").alias("avg_bikes"),
        F.avg(rate).alias("avg_occupancy_rate"),
    )
    lagged_df = weekly_df.withColumn(
        "previous_rate", lag_by_step(rate, STATION_KEYS, F.col("week_start"), 7)
    )
    city_weeks = weekly_df.groupBy("city", "week_start").agg(
        F.avg(rate).alias("city_rate")
    )
    return join_group_totals(lagged_df, city_weeks, ["city", "week_start"]).select(
        *lagged_df.columns, "city_rate"
    )


def hour_of_week_profile(hourly_df: DataFrame) -> DataFrame:
    """Profile each station by hour of week. The exact median uses one sort instead of collecting a list per group."""
    group_keys = [*STATION_KEYS, "day_of_week", "hour_of_day"]
    median_window = Window.partitionBy(group_keys).orderBy("bikes")
    group_size = F.count("*").over(
        median_window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    return (
        observed_hours(hourly_df)
        .withColumns(
            {
                "day_of_week": day_of_week("updated_at"),
                "hour_of_day": hour_of_day("updated_at"),
            }
        )
        .withColumn(
            "in_middle",
            F.abs(2 * F.row_number().over(median_window) - group_size - 1) <= 1,
        )
        .groupBy(group_keys)
        .agg(
            F.count("*").alias("samples"),
            F.avg("bikes").alias("avg_bikes"),
            F.avg(F.when(F.col("in_middle"), F.col("bikes"))).alias("median_bikes"),
            F.avg(is_empty().cast("int")).alias("empty_share"),
        )
    )


def compute_rolling_occupancy(hourly_df: DataFrame) -> DataFrame:
    """Compute each row's occupancy and its rolling mean over the time-based windows in ``ROLLING_SPANS``.

    Spark re-aggregates a sliding frame for every row. Running totals cost O(1) per row, and a window
    sum is the current total minus the total one window length earlier. Integer and fractional parts are
    summed separately, so that one extreme rate doesn't cause precision loss in later rows.
    """
    rate = F.col("occupancy_rate")
    components = {
        "whole": rate - rate % 1,
        "fraction": rate % 1,
        "known": rate.isNotNull().cast("long"),
    }
    df = with_occupancy(hourly_df).withColumn("micros", F.unix_micros("updated_at"))
    timeline = Timeline(df, STATION_KEYS, ["micros"])
    df = timeline.running_total(df, **components)
    rolling_cols = []
    for suffix, window_hours in ROLLING_SPANS.items():
        df = timeline.as_of(
            df,
            window_hours * HOUR * 1_000_000,
            **{f"{name}_{suffix}": F.col(name) for name in components},
        )
        integer_sum, fractional_sum, sample_count = (
            F.col(name) - F.coalesce(f"{name}_{suffix}", F.lit(0))
            for name in components
        )
        rolling_cols += [
            F.try_divide(integer_sum + fractional_sum, sample_count).alias(
                f"rate_{suffix}"
            ),
            sample_count.alias(f"samples_{suffix}"),
        ]
    return df.select(*STATION_KEYS, "updated_at", rate, *rolling_cols)


def availability_anomalies(
    hourly_df: DataFrame,
    z_threshold: float = 3.0,
    min_samples: int = 10,
    min_stddev: float = 0.01,
) -> DataFrame:
    """Find hours whose bike count is a z-score outlier for the station, hour of day and day type."""
    seasonal_window = Window.partitionBy(*STATION_KEYS, "slot")
    z_score = F.try_divide(F.col("bikes") - F.col("usual_bikes"), "spread")
    return (
        observed_hours(hourly_df)
        .withColumn("slot", seasonal_slot("updated_at"))
        .select(
            *STATION_KEYS,
            "updated_at",
            "bikes",
            F.avg("bikes").over(seasonal_window).alias("usual_bikes"),
            F.stddev_samp("bikes").over(seasonal_window).alias("spread"),
            F.count("*").over(seasonal_window).alias("peers"),
        )
        .withColumn("z_score", z_score)
        .filter(
            (F.col("peers") >= min_samples)
            & (F.col("spread") > min_stddev)
            & (F.abs("z_score") > z_threshold)
        )
    )
