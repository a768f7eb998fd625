"""Predict availability with a rain-based rule and backtest it against historical data."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dockwatch.functions.measures import RAIN_THRESHOLD, has_occupancy, occupancy_rate
from dockwatch.functions.times import (
    epoch_day,
    day_of,
    epoch_hour,
    hour_of_day,
    timestamp_literal,
)
from dockwatch.operators.availability import daily_occupancy
from dockwatch.operators.city_days import CityDayPartitioner
from dockwatch.operators.history import lag_by_step, observed_hours
from dockwatch.schemas import STATION_KEYS
from dockwatch.scratch import materialize

# The baseline is the same weekday one week earlier.
BASELINE_DAYS_BACK = 7


@dataclass(frozen=True)
class RainRule:
    """Scale the baseline by ``dry_factor`` below ``threshold`` percent rain probability, when more people ride."""

    threshold: int = RAIN_THRESHOLD
    dry_factor: float = 0.5

    def is_dry(self) -> Column:
        """Return whether ``proba_rain`` is below the threshold, or false if it is null."""
        return F.coalesce(F.col("proba_rain") < self.threshold, F.lit(False))

    def apply(self, df: DataFrame) -> DataFrame:
        """Add a ``prediction`` column computed from ``baseline`` and ``proba_rain``."""
        baseline = F.col("baseline")
        return df.withColumn(
            "prediction",
            F.when(self.is_dry(), baseline * self.dry_factor).otherwise(baseline),
        )


def compute_station_baseline(hourly_df: DataFrame) -> DataFrame:
    """Compute each station's mean bike count over the given hourly rows."""
    return hourly_df.groupBy(*STATION_KEYS).agg(F.avg("bikes").alias("baseline"))


def join_weather(
    baseline: DataFrame, weather: DataFrame, num_salts: int = 8
) -> DataFrame:
    """Join each station to every forecast hour for its city.

    The join fans out, which AQE skew handling can't detect from the input size. The join key is
    therefore salted with ``num_salts`` values, and the forecasts are replicated for each salt.
    """
    salted_stations = baseline.withColumn(
        "salt", F.pmod(F.hash("station_id"), F.lit(num_salts))
    )
    salted_forecasts = weather.withColumn(
        "salt", F.explode(F.sequence(F.lit(0), F.lit(num_salts - 1)))
    )
    return salted_stations.join(salted_forecasts, ["city", "salt"]).select(
        *STATION_KEYS, "forecast_at", "proba_rain", "baseline"
    )


def predict(
    baseline_hours: DataFrame, weather: DataFrame, rule: RainRule = RainRule()
) -> DataFrame:
    """Apply the rule to each station's baseline, for every forecast hour of its city."""
    return rule.apply(
        join_weather(compute_station_baseline(baseline_hours), weather)
    ).drop("baseline")


def predict_by_hour_of_day(
    hourly_df: DataFrame, weather: DataFrame, rule: RainRule = RainRule()
) -> DataFrame:
    """Predict availability as in :func:`predict`, with a separate baseline for each hour of the day."""
    baselines = (
        hourly_df.filter(F.col("bikes").isNotNull())
        .groupBy(*STATION_KEYS, hour_of_day("updated_at").alias("hour_of_day"))
        .agg(F.count("*").alias("samples"), F.avg("bikes").alias("baseline"))
    )
    joined_df = baselines.join(
        weather.withColumn("hour_of_day", hour_of_day("forecast_at")),
        ["city", "hour_of_day"],
    )
    return rule.apply(
        joined_df.select(
            *STATION_KEYS, "forecast_at", "proba_rain", "samples", "baseline"
        )
    )


def join_rain_probability(
    df: DataFrame,
    weather_history: DataFrame,
    how: str = "inner",
    at: str = "updated_at",
    also_on: Sequence[str] = (),
) -> DataFrame:
    """Add the forecast ``proba_rain`` for each row's city and timestamp. ``also_on`` lists additional join keys."""
    return df.join(
        weather_history.withColumnRenamed("forecast_at", at),
        ["city", at, *also_on],
        how,
    )


def build_backtest_cases(hourly_df: DataFrame, weather_history: DataFrame) -> DataFrame:
    """Return ``bikes``, ``baseline`` and ``proba_rain`` for every past hour the rule could have predicted.

    The hourly rows are shuffled once, by city and day, and the baseline and weather joins reuse that partitioning.
    """
    valid_df = hourly_df.filter(F.col("bikes").isNotNull())
    daily_df = materialize(
        daily_occupancy(valid_df).drop("avg_occupancy_rate"), "station-days"
    )
    baselines = daily_df.select(
        *STATION_KEYS,
        (F.col("day") + BASELINE_DAYS_BACK).alias("day"),
        F.col("avg_bikes").alias("baseline"),
    )
    day_has_baseline = F.col("day").isin(
        [day for (day,) in baselines.select("day").distinct().collect()]
    )
    actuals = valid_df.select(
        *STATION_KEYS, "updated_at", "bikes", epoch_day("updated_at").alias("day")
    ).filter(day_has_baseline)
    weather = weather_history.withColumn("day", epoch_day("forecast_at")).filter(
        day_has_baseline
    )

    # Size partitions using both tables, to bound the baseline and forecast hash tables that each task builds.
    row_counts = daily_df.select("city", "day", "hourly_rows").union(
        weather.select("city", "day", F.lit(1))
    )
    partitioner = CityDayPartitioner(
        row_counts.groupBy("city", "day").agg(F.sum("hourly_rows").alias("rows"))
    )
    cases = partitioner.deal(actuals).join(
        partitioner.deal(baselines).hint("shuffle_hash"), [*STATION_KEYS, "day", "task"]
    )
    return join_rain_probability(
        cases, partitioner.copy(weather).hint("shuffle_hash"), also_on=["day", "task"]
    ).drop("day", "task")


def backtest(cases: DataFrame, rule: RainRule = RainRule()) -> DataFrame:
    """Compute the rule's MAE and RMSE per city and day, along with the MAE of the unadjusted baseline."""
    error = F.col("prediction") - F.col("bikes")
    return (
        rule.apply(cases)
        .groupBy("city", day_of("updated_at").alias("report_day"))
        .agg(
            F.count("*").alias("cases"),
            F.avg(F.abs(error)).alias("mae"),
            F.sqrt(F.avg(error * error)).alias("rmse"),
            F.avg(F.abs(F.col("baseline") - F.col("bikes"))).alias("baseline_mae"),
        )
    )


def fit_rain_factors(cases: DataFrame, rule: RainRule = RainRule()) -> DataFrame:
    """Fit a least-squares scaling factor from baseline to bikes, per city and dry or wet outlook."""
    x, y = F.col("baseline"), F.col("bikes")
    factor = F.try_divide(F.sum(x * y), F.sum(x * x))
    # Central moments suffer less floating-point cancellation than raw sums of squares when the fit is close.
    residual_variance = (
        F.var_pop(y) - 2 * factor * F.covar_pop(x, y) + factor * factor * F.var_pop(x)
    )
    mse = F.abs(residual_variance) + F.pow(F.avg(y) - factor * F.avg(x), 2)
    return cases.groupBy(
        "city", F.when(rule.is_dry(), "dry").otherwise("wet").alias("outlook")
    ).agg(
        F.count("*").alias("cases"), factor.alias("factor"), F.sqrt(mse).alias("rmse")
    )


def tune_rule(
    cases: DataFrame,
    split_date: date,
    thresholds: Sequence[int] = range(10, 100, 10),
    factor_percents: Sequence[int] = range(50, 130, 10),
) -> DataFrame:
    """Grid-search thresholds and factors with a train/test split at ``split_date``, flagging the lowest train MAE.

    The cases are scanned once. Each factor's errors are pre-aggregated by rain probability, so
    scoring a threshold only requires summing about a hundred rows.
    """

    def sum_absolute_error(percent: int) -> Column:
        return F.sum(F.abs(F.col("baseline") * (percent / 100) - F.col("bikes")))

    def compute_mae(in_split: Column) -> Column:
        total_error = F.when(
            F.col("chance") < F.col("threshold"), F.col("dry_error")
        ).otherwise(F.col("wet_error"))
        return F.try_divide(
            F.sum(F.when(in_split, total_error)),
            F.sum(F.when(in_split, F.col("cases"))),
        )

    # Clamp probabilities outside the threshold range, since they score the same. Null is treated as the maximum.
    clamped_proba = F.greatest(
        F.least("proba_rain", F.lit(max(thresholds))), F.lit(min(thresholds) - 1)
    )
    error_totals = cases.groupBy(
        (F.col("updated_at") < timestamp_literal(split_date)).alias("trains"),
        clamped_proba.alias("chance"),
    ).agg(
        F.count("*").alias("cases"),
        sum_absolute_error(100).alias("wet_error"),
        F.array(*(sum_absolute_error(percent) for percent in factor_percents)).alias(
            "dry_errors"
        ),
    )
    # A null padding row keeps every parameter combination in the result when the input is empty.
    padded_df = error_totals.unionByName(
        cases.sparkSession.range(1, numPartitions=1).drop("id"),
        allowMissingColumns=True,
    )
    scores = (
        padded_df.withColumn("threshold", F.explode(F.lit(list(thresholds))))
        .select(
            "*",
            F.posexplode(F.lit(list(factor_percents))).alias("index", "factor_percent"),
        )
        .withColumn("dry_error", F.get("dry_errors", F.col("index")))
        .groupBy("threshold", "factor_percent")
        .agg(
            compute_mae(F.col("trains")).alias("train_mae"),
            compute_mae(~F.col("trains")).alias("test_mae"),
        )
    )
    has_score = F.col("train_mae").isNotNull()
    # Round so that floating-point summation error doesn't break ties between equally good combinations.
    ranking_window = Window.partitionBy(has_score).orderBy(
        F.round("train_mae", 9), "threshold", "factor_percent"
    )
    rank = F.row_number().over(ranking_window)
    return scores.withColumn("chosen", has_score & (rank == 1))


def compute_rain_effect(
    hourly_df: DataFrame, weather_history: DataFrame, threshold: int = RAIN_THRESHOLD
) -> DataFrame:
    """Compute mean occupancy and hourly bike turnover per city for dry, wet and unknown weather."""
    previous_hour_bikes = lag_by_step(F.col("bikes"), STATION_KEYS, F.col("hour"), 1)
    turnover_df = (
        observed_hours(hourly_df)
        .filter(has_occupancy())
        .withColumn("hour", epoch_hour("updated_at"))
        .withColumn("turnover", F.abs(F.col("bikes") - previous_hour_bikes))
    )
    proba_rain = F.col("proba_rain")
    outlook = (
        F.when(proba_rain < threshold, "dry")
        .when(proba_rain >= threshold, "wet")
        .otherwise("unknown")
    )
    return (
        join_rain_probability(turnover_df, weather_history, "left")
        .groupBy("city", outlook.alias("outlook"))
        .agg(
            F.count("*").alias("samples"),
            F.avg(occupancy_rate()).alias("avg_occupancy_rate"),
            F.avg("turnover").alias("avg_turnover"),
        )
    )
