"""A day-ahead forecast of bikes per station and hour.

Station-specific effects are captured by features from each station's history, so one small linear
model covers the whole network and is fitted in a single pass.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dockwatch.functions.times import timestamp_literal
from dockwatch.models.features import (
    slot_history_window,
    build_station_series,
    rain_indicator,
)
from dockwatch.models.linear import fit_and_save, linear_score
from dockwatch.operators.prediction import join_rain_probability
from dockwatch.schemas import STATION_KEYS
from dockwatch.scratch import materialize

_OUTPUT_COLUMNS = (*STATION_KEYS, "updated_at", "bikes", "baseline", "prediction")


def build_examples(
    hours: DataFrame, weather_history: DataFrame, split: date
) -> DataFrame:
    """Build hourly examples for stations observed before ``split``, with features available a day earlier."""
    is_training = F.col("updated_at") < timestamp_literal(split)
    examples = (
        build_station_series(hours)
        .withColumns(
            {
                "usual": F.avg("bikes").over(slot_history_window()),
                "seen": F.count("*").over(slot_history_window()),
            }
        )
        .withColumn(
            "baseline",
            F.avg(F.when(is_training, F.col("bikes"))).over(
                Window.partitionBy(*STATION_KEYS)
            ),
        )
        .filter(F.col("baseline").isNotNull())
        .drop("hour", "slot")
    )
    return join_rain_probability(examples, weather_history, "left").withColumn(
        "trains", is_training
    )


def _build_features() -> list[Column]:
    """Build features for the seasonal deviation from the station's mean, rain, and their interaction."""
    deviation = F.coalesce("usual", "baseline") - F.col("baseline")
    # This term lets the model shrink deviations estimated from only a few days.
    shrinkage_term = deviation / (F.col("seen") + 1)
    return [deviation, shrinkage_term, rain_indicator(), rain_indicator() * deviation]


def train(examples: DataFrame, model_path: str) -> None:
    """Fit the deviation from the baseline and save the model to ``model_path``, which must not exist yet."""
    fit_and_save(
        examples,
        _build_features(),
        F.col("bikes") - F.col("baseline"),
        "gaussian",
        model_path,
    )


def forecast(examples: DataFrame, model_path: str) -> DataFrame:
    """Apply a saved model, clipping negative predictions to zero."""
    predicted_bikes = F.col("baseline") + linear_score(model_path, _build_features())
    return examples.withColumn(
        "prediction", F.greatest(predicted_bikes, F.lit(0.0))
    ).select(*_OUTPUT_COLUMNS)


def train_and_forecast(
    hours: DataFrame, weather_history: DataFrame, split: date, model_path: str
) -> DataFrame:
    """Train on the hours before ``split``, and forecast the remaining hours with the saved model."""
    examples = materialize(
        build_examples(hours, weather_history, split), "day-ahead-examples"
    )
    if examples.isEmpty():
        return examples.withColumn("prediction", F.col("baseline")).select(
            *_OUTPUT_COLUMNS
        )
    train(examples.filter("trains"), model_path)
    return forecast(examples.filter(~F.col("trains")), model_path)
