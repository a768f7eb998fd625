"""Parse rain forecasts from weather API responses."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from dockwatch.functions.documents import (
    with_columns_evaluated_once,
    with_parsed_document,
)
from dockwatch.functions.measures import RAIN_THRESHOLD
from dockwatch.functions.times import parse_offset_timestamp
from dockwatch.operators.feeds import is_accepted
from dockwatch.operators.keyed import get_latest_per_key
from dockwatch.operators.skew import join_group_totals
from dockwatch.schemas import INT, TEXT, struct_of

FORECAST_KEYS = ("city", "forecast_at")

# Deduplication order: the last forecast in this order is kept for each city and hour.
RECENCY_ORDER = ("run_at", "response_id", "pos")

_RESPONSE_SCHEMA = struct_of(
    forecast=ArrayType(struct_of(insee=TEXT, datetime=TEXT, probarain=INT))
)


def explode_forecasts(responses: DataFrame) -> DataFrame:
    """Explode each parseable response into one row per forecast, leaving the timestamp as a string."""
    parsed_df = with_parsed_document(responses, F.col("body"), _RESPONSE_SCHEMA)
    exploded_df = parsed_df.select(
        "response_id",
        "run_at",
        F.posexplode("document.forecast").alias("pos", "element"),
    )
    return exploded_df.select(
        "response_id", "pos", "run_at", "element.*"
    ).withColumnRenamed("probarain", "proba_rain")


def resolve_city(forecasts: DataFrame, city_codes: DataFrame) -> DataFrame:
    """Look up ``city`` by municipality code. Shared codes map to the first listed city, unknown codes to null."""
    city_lookup = city_codes.groupBy("insee").agg(
        F.min_by("city", F.struct("list_pos", "city")).alias("city")
    )
    return join_group_totals(forecasts, city_lookup, ["insee"], "left")


def forecast_records(responses: DataFrame, city_codes: DataFrame) -> DataFrame:
    """Return each forecast with its city, timestamp and verdict: ``unknown_code``, ``bad_time`` or ``accepted``."""
    verdict = (
        F.when(F.col("city").isNull(), "unknown_code")
        .when(F.col("forecast_at").isNull(), "bad_time")
        .otherwise("accepted")
    )
    forecasts = with_columns_evaluated_once(
        explode_forecasts(responses),
        {"forecast_at": parse_offset_timestamp(F.col("datetime"))},
    )
    return resolve_city(forecasts, city_codes).select(
        "response_id",
        "pos",
        "run_at",
        "insee",
        *FORECAST_KEYS,
        "proba_rain",
        verdict.alias("verdict"),
    )


def newest_forecasts(records: DataFrame) -> DataFrame:
    """Return the latest accepted forecast per city and hour, even if its rain probability is null."""
    accepted_df = records.filter(is_accepted()).select(
        *FORECAST_KEYS, "proba_rain", *RECENCY_ORDER
    )
    return get_latest_per_key(accepted_df, FORECAST_KEYS, RECENCY_ORDER)


def filter_newer_forecasts(forecasts: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Keep forecasts that are newer than the existing row for their city and hour, or have no existing row."""
    existing_versions = existing_df.select(
        *FORECAST_KEYS, F.struct(*RECENCY_ORDER).alias("held")
    )
    joined_df = forecasts.join(existing_versions, list(FORECAST_KEYS), "left")
    return joined_df.filter(
        F.col("held").isNull() | (F.struct(*RECENCY_ORDER) > F.col("held"))
    ).drop("held")


def forecast_revisions(
    records: DataFrame, threshold: int = RAIN_THRESHOLD
) -> DataFrame:
    """Summarise run-to-run changes in rain probability per city and hour, including ``threshold`` crossings."""
    valid_df = records.filter(is_accepted() & F.col("proba_rain").isNotNull())
    latest_per_run = get_latest_per_key(
        valid_df.select(*FORECAST_KEYS, "proba_rain", *RECENCY_ORDER),
        [*FORECAST_KEYS, "run_at"],
        RECENCY_ORDER,
    )
    # Deduplication leaves one row per scheduled run, so the window partitions are small.
    lagged_proba = F.lag("proba_rain").over(
        Window.partitionBy(*FORECAST_KEYS).orderBy("run_at")
    )
    current_proba = F.col("proba_rain")
    previous_proba = F.col("before")
    return (
        latest_per_run.withColumn("before", lagged_proba)
        .groupBy(*FORECAST_KEYS)
        .agg(
            F.count("*").alias("runs"),
            F.min_by(current_proba, "run_at").alias("first_proba"),
            F.max_by(current_proba, "run_at").alias("last_proba"),
            F.max(F.abs(current_proba.cast("long") - previous_proba))
            .try_cast("int")
            .alias("largest_change"),
            F.count_if(
                (current_proba < threshold) != (previous_proba < threshold)
            ).alias("flips"),
        )
    )
