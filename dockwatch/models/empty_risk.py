"""A model of the probability that a station will be empty a few hours from now."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dockwatch.functions.measures import is_empty
from dockwatch.functions.times import epoch_hour_to_timestamp, timestamp_literal
from dockwatch.models.features import (
    slot_history_window,
    build_station_series,
    rain_indicator,
)
from dockwatch.models.linear import fit_and_save, linear_score
from dockwatch.operators.prediction import join_rain_probability
from dockwatch.schemas import STATION_KEYS
from dockwatch.scratch import materialize

HORIZON_HOURS = 3

_OUTPUT_COLUMNS = (*STATION_KEYS, "updated_at", "empty_now", "empty_later", "risk")


def build_examples(hours: DataFrame, weather_history: DataFrame) -> DataFrame:
    """Build an example for each hour with a label at ``later_at``, using features available when the hour ended.

    Historical aggregates use only earlier days, whose outcomes are already known, to avoid label leakage.
    """
    horizon_window = (
        Window.partitionBy(*STATION_KEYS)
        .orderBy("hour")
        .rangeBetween(HORIZON_HOURS, HORIZON_HOURS)
    )
    history_window = slot_history_window()
    bikes_later = F.col("bikes_later")
    examples = (
        build_station_series(hours)
        .withColumn("bikes_later", F.max("bikes").over(horizon_window))
        .filter(bikes_later.isNotNull())
        .select(
            *STATION_KEYS,
            "updated_at",
            "bikes",
            is_empty().alias("empty_now"),
            epoch_hour_to_timestamp(F.col("hour") + HORIZON_HOURS).alias("later_at"),
            (bikes_later < 1).alias("empty_later"),
            F.avg("bikes").over(history_window).alias("usual"),
            F.avg(bikes_later).over(history_window).alias("usual_later"),
            # Smooth with a weak prior of one empty hour in ten to keep the rate away from 0 and 1.
            (
                (F.count_if(bikes_later < 1).over(history_window) + 0.2)
                / (F.count("*").over(history_window) + 2)
            ).alias("empty_share_later"),
        )
    )
    return join_rain_probability(examples, weather_history, "left", at="later_at")


def _build_features() -> list[Column]:
    """Build features: current, typical future and projected bike counts, historical empty log-odds, and rain."""
    empty_rate = F.col("empty_share_later")
    avg_change = F.coalesce(F.col("usual_later") - F.col("usual"), F.lit(0.0))
    bike_counts = [
        F.col("bikes"),
        F.coalesce("usual_later", "bikes"),
        F.greatest(F.col("bikes") + avg_change, F.lit(0.0)),
    ]
    # The square root transform emphasizes differences near zero, where a single bike can change the outcome.
    return [
        *map(F.sqrt, bike_counts),
        F.log(empty_rate / (1 - empty_rate)),
        rain_indicator(),
    ]


def train(examples: DataFrame, model_path: str) -> None:
    """Fit a logistic regression and save it to ``model_path``, which must not exist yet."""
    fit_and_save(
        examples,
        _build_features(),
        F.col("empty_later").cast("double"),
        "binomial",
        model_path,
    )


def score(examples: DataFrame, model_path: str) -> DataFrame:
    """Apply a saved model to compute each example's ``risk``."""
    log_odds = linear_score(model_path, _build_features())
    return examples.withColumn("risk", 1 / (1 + F.exp(-log_odds))).select(
        *_OUTPUT_COLUMNS
    )


def train_and_score(
    hours: DataFrame, weather_history: DataFrame, split: date, model_path: str
) -> DataFrame:
    """Train on the outcomes known before ``split``, and score the hours from ``split`` onwards.

    If the training set is empty, no model is saved and each station's current state is used as the prediction.
    """
    examples = materialize(
        build_examples(hours, weather_history), "empty-risk-examples"
    )
    train_df = examples.filter(F.col("later_at") < timestamp_literal(split))
    scoring_df = examples.filter(F.col("updated_at") >= timestamp_literal(split))
    if train_df.isEmpty():
        return scoring_df.withColumn("risk", F.col("empty_now").cast("double")).select(
            *_OUTPUT_COLUMNS
        )
    train(train_df, model_path)
    return score(scoring_df, model_path)
