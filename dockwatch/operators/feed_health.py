"""Data quality checks for provider feeds: incomplete polls, outages, schema drift and missing values."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import MapType

from dockwatch.functions.documents import VARIANT_TYPE, json_type
from dockwatch.functions.times import seconds_between
from dockwatch.operators.feeds import (
    POLL_KEYS,
    is_accepted,
    is_first_response_row,
    filter_by_kind,
    is_poll_delivered,
    route_feeds,
    validate_responses,
)
from dockwatch.operators.skew import join_group_totals
from dockwatch.operators.snapshots import decode_snapshots, decode_station_elements
from dockwatch.operators.timeline import Timeline
from dockwatch.schemas import STATION_KEYS, STATION_FIELDS, TEXT
from dockwatch.scratch import materialize


def compute_poll_completeness(records: DataFrame) -> DataFrame:
    """Compare each paged poll's declared station count with the records and distinct stations received."""
    return (
        records.filter(F.col("route") == "paged")
        .groupBy(*POLL_KEYS)
        .agg(
            F.count_if(is_first_response_row()).alias("responses"),
            F.count_if(~is_accepted()).alias("failed"),
            F.max("total_count").alias("announced"),
            F.count("pos").alias("received"),
            F.count_distinct("station_id").alias("stations"),
        )
        .withColumn("complete", F.col("stations").eqNullSafe(F.col("announced")))
    )


def find_gbfs_mismatches(records: DataFrame) -> DataFrame:
    """Find stations listed in only one of the two GBFS documents, in polls that delivered both."""
    accepted_records = filter_by_kind(records, "information", "status").filter(
        is_accepted()
    )
    station_ids = materialize(accepted_records.select(*POLL_KEYS, "kind", "station_id"))
    complete_polls = (
        station_ids.groupBy(*POLL_KEYS)
        .agg(is_poll_delivered().alias("delivered"))
        .filter("delivered")
    )
    is_status = F.col("kind") == "status"
    mismatch_type = F.when(F.bool_and(is_status), "no_information").when(
        F.bool_and(~is_status), "no_status"
    )
    unmatched_stations = (
        station_ids.groupBy(*POLL_KEYS, "station_id")
        .agg(mismatch_type.alias("problem"))
        .dropna()
    )
    return (
        join_group_totals(unmatched_stations, complete_polls, POLL_KEYS, "left_semi")
        .groupBy(*STATION_KEYS, "problem")
        .agg(
            F.count("*").alias("polls"),
            F.min("poll_id").alias("first_poll"),
            F.max("poll_id").alias("last_poll"),
        )
    )


def extract_raw_records(responses: DataFrame, registry: DataFrame) -> DataFrame:
    """Explode accepted responses into one row per record, with its ``pos`` and the full ``record`` as a variant."""
    validated_responses = validate_responses(
        route_feeds(responses, registry), VARIANT_TYPE
    )
    return validated_responses.select(
        "*", F.posexplode("records").alias("pos", "record")
    )


def profile_fields(responses: DataFrame, registry: DataFrame) -> DataFrame:
    """Profile the top-level fields and JSON types in each provider's records, with first and last seen times."""
    return (
        extract_raw_records(responses, registry)
        .select(
            "*",
            F.explode(F.col("record").try_cast(MapType(TEXT, VARIANT_TYPE))).alias(
                "field_name", "value"
            ),
        )
        .groupBy("city", "kind", "field_name", json_type("value").alias("json_type"))
        .agg(
            F.count("*").alias("records"),
            F.min("fetched_at").alias("first_seen"),
            F.max("fetched_at").alias("last_seen"),
        )
    )


def compute_field_quality(messages: DataFrame) -> DataFrame:
    """Count values that are missing, null or of the wrong type, per city and schema field."""
    null_counts = (
        decode_station_elements(messages)
        .filter(F.col("city").isNotNull())
        .groupBy("city")
        .agg(
            F.count("*").alias("elements"),
            *(
                F.count_if(F.col(column).isNull()).alias(field)
                for column, field in STATION_FIELDS.items()
            ),
        )
    )
    field_counts = null_counts.unpivot(
        ["city", "elements"], list(STATION_FIELDS.values()), "field_name", "missing"
    )
    missing_share = (F.col("missing") / F.col("elements")).alias("missing_share")
    return field_counts.select(
        "city", "field_name", "elements", "missing", missing_share
    )


def find_feed_outages(messages: DataFrame, max_gap_seconds: int = 300) -> DataFrame:
    """Find gaps over ``max_gap_seconds`` between a city's valid snapshots. ``back_at`` is null for ongoing outages."""
    snapshots = decode_snapshots(messages, ["station_id"])
    valid_snapshots = snapshots.filter(
        F.col("city").isNotNull() & (F.array_size("stations") > 0)
    )
    heartbeats = materialize(
        valid_snapshots.select(
            "city", F.col("published_at").alias("last_alive")
        ).distinct()
    )
    max_published_micros = messages.agg(F.max(F.unix_micros("published_at"))).first()[0]
    gap_end = F.coalesce(
        "back_at", F.timestamp_micros(F.lit(max_published_micros).cast("long"))
    )
    return (
        Timeline(heartbeats, ["city"], ["last_alive"])
        .following(heartbeats, back_at=F.col("last_alive"))
        .filter(
            F.unix_micros(gap_end) - F.unix_micros("last_alive")
            > max_gap_seconds * 1_000_000
        )
        .select(
            "city",
            "last_alive",
            "back_at",
            seconds_between("last_alive", gap_end).alias("gap_seconds"),
        )
    )
