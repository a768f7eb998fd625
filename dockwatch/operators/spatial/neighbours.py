"""Nearest stations with available bikes, and availability correlation between neighbouring stations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockwatch.functions.times import epoch_day, hour_of_day
from dockwatch.operators.history import observed_hours
from dockwatch.operators.skew import join_group_totals
from dockwatch.operators.spatial.links import (
    DISTANCE_ORDER,
    LOCATION_KEYS,
    find_dense_cells,
    get_top_n_per_key,
    join_within_radius,
    find_nearest_links,
)
from dockwatch.schemas import STATION_KEYS
from dockwatch.scratch import materialize


def nearest_with_bikes(
    stations: DataFrame, places: int = 3, radius_m: int = 1000
) -> DataFrame:
    """For each station, return the nearest other stations in the same city with at least one bike.

    The search runs once per location and fetches one extra neighbour because self-matches are excluded.
    """
    stations = materialize(stations)
    stocked_stations = stations.filter(F.col("bikes") >= 1).select(
        *LOCATION_KEYS, "station_id", "bikes"
    )
    nearest_links = find_nearest_links(
        stations.select(*LOCATION_KEYS).distinct(),
        stocked_stations,
        places + 1,
        radius_m,
    )
    candidates = join_group_totals(stations, nearest_links, LOCATION_KEYS).filter(
        F.col("station_id") != F.col("other_station_id")
    )
    return get_top_n_per_key(candidates, STATION_KEYS, DISTANCE_ORDER, places).select(
        *STATION_KEYS,
        "place",
        F.col("other_station_id").alias("other_id"),
        "distance_m",
        "other_bikes",
    )


def compute_neighbour_correlation(
    stations: DataFrame,
    hourly_history: DataFrame,
    radius_m: int = 300,
    min_shared_hours: int = 24,
) -> DataFrame:
    """Compute the Pearson correlation of hourly bike counts for each pair of nearby stations.

    Only stations with at least ``min_shared_hours`` observed hours are paired. Histories are aggregated
    into one array per day before the join to the pairs, which shuffles 24 times fewer rows.
    """
    eligible_stations = (
        observed_hours(hourly_history)
        .groupBy(*STATION_KEYS)
        .count()
        .filter(F.col("count") >= min_shared_hours)
    )
    locations = materialize(
        stations.join(eligible_stations, list(STATION_KEYS), "left_semi").select(
            *LOCATION_KEYS, "station_id"
        )
    )
    pair_columns = ["city", "station_a", "station_b", "distance_m"]
    pairs = (
        join_within_radius(
            locations, locations, radius_m, find_dense_cells(locations, radius_m)
        )
        .withColumnsRenamed(
            {"station_id": "station_a", "other_station_id": "station_b"}
        )
        .filter(F.col("station_a") < F.col("station_b"))
        .select(pair_columns)
    )
    bikes_by_hour = F.array(
        *(F.expr(f"max(bikes) FILTER (WHERE hour = {hour})") for hour in range(24))
    )
    daily_history = (
        observed_hours(hourly_history)
        .withColumn("hour", hour_of_day("updated_at"))
        .groupBy(*STATION_KEYS, epoch_day("updated_at").alias("day"))
        .agg(bikes_by_hour)
    )
    both_have_variance = (F.min("a") < F.max("a")) & (F.min("b") < F.max("b"))
    pearson = F.try_divide(F.covar_pop("a", "b"), F.stddev_pop("a") * F.stddev_pop("b"))
    return (
        pairs.join(
            daily_history.toDF("city", "station_a", "day", "a"), ["city", "station_a"]
        )
        .join(
            daily_history.toDF("city", "station_b", "day", "b"),
            ["city", "station_b", "day"],
        )
        .select(*pair_columns, F.inline(F.arrays_zip("a", "b")))
        .filter(F.col("a").isNotNull() & F.col("b").isNotNull())
        .groupBy(pair_columns)
        .agg(
            F.count("*").alias("shared_hours"),
            F.when(both_have_variance, pearson).alias("correlation"),
        )
        .filter(F.col("shared_hours") >= min_shared_hours)
    )
