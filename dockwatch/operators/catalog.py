"""Station catalog, attribute history and map tile aggregates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockwatch.functions.geo import is_valid_location, map_tile
from dockwatch.operators.keyed import get_latest_per_key
from dockwatch.operators.snapshots import decode_distinct_stations
from dockwatch.operators.timeline import Timeline
from dockwatch.schemas import STATION_KEYS
from dockwatch.scratch import materialize

TRACKED_ATTRIBUTES = ("station_name", "lat", "lon", "capacity")

# The Web Mercator projection does not cover the poles.
MAX_MAP_LATITUDE = 85


def station_catalog(messages: DataFrame) -> DataFrame:
    """Return each station's latest streamed name, location, capacity and bike count, with first and last seen times."""
    columns = (*TRACKED_ATTRIBUTES, "bikes")
    stations = (
        decode_distinct_stations(messages, columns)
        .groupBy(*STATION_KEYS)
        .agg(
            F.max_by(F.struct(*columns), "message_id").alias("last"),
            F.min("published_at").alias("first_seen"),
            F.max("published_at").alias("last_seen"),
            F.count("*").alias("messages"),
        )
        .select(*STATION_KEYS, "last.*", "first_seen", "last_seen", "messages")
    )
    return stations.withColumn("located", is_valid_location(F.col("lat"), F.col("lon")))


def get_geolocated_stations(messages: DataFrame) -> DataFrame:
    """Return the latest streamed location, capacity and bike count of stations whose latest location is valid."""
    station_records = decode_distinct_stations(
        messages, ["lat", "lon", "capacity", "bikes"]
    ).drop("published_at")
    latest_records = get_latest_per_key(station_records, STATION_KEYS, ["message_id"])
    return latest_records.filter(is_valid_location(F.col("lat"), F.col("lon"))).drop(
        "message_id"
    )


def build_attribute_history(messages: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history, with a new numbered version whenever a station's ``TRACKED_ATTRIBUTES`` change."""
    station_records = materialize(
        decode_distinct_stations(messages, TRACKED_ATTRIBUTES), "listings"
    )
    timeline = Timeline(station_records, STATION_KEYS, ["message_id"])
    versions = timeline.changes(station_records, *TRACKED_ATTRIBUTES).filter("changed")
    numbered_versions = timeline.running_count(versions, version_no=F.lit(True))
    return timeline.following(numbered_versions, valid_to=F.col("published_at")).select(
        *STATION_KEYS,
        F.col("version_no").cast("int"),
        *TRACKED_ATTRIBUTES,
        F.col("published_at").alias("valid_from"),
        "valid_to",
    )


def aggregate_map_tiles(
    stations: DataFrame, zooms: Sequence[int] = (10, 13, 16)
) -> DataFrame:
    """Aggregate station counts, bikes and capacity per web map tile at each zoom level."""
    tiles = []
    for zoom in zooms:
        x, y = map_tile(F.col("lat"), F.col("lon"), zoom)
        tiles.append(
            F.struct(F.lit(zoom).alias("zoom"), x.alias("tile_x"), y.alias("tile_y"))
        )
    return (
        stations.filter(F.abs("lat") <= MAX_MAP_LATITUDE)
        .select("bikes", "capacity", F.inline(F.array(*tiles)))
        .groupBy("zoom", "tile_x", "tile_y")
        .agg(
            F.count("*").alias("stations"),
            F.sum("bikes").alias("bikes"),
            F.sum("capacity").alias("capacity"),
            F.count_if(F.col("bikes") == 0).alias("empty_stations"),
        )
    )
