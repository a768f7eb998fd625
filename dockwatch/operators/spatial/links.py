"""Grid-based spatial joins that avoid a cross join, and tile partitioning for large cities.

Feeds often assign the same default coordinates to many stations. Co-located stations are therefore
grouped into a *site* before pairing, and results are joined back to the stations afterwards.
Where distinct locations are dense, a search starts with a small radius and expands it incrementally.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from itertools import product
from math import isqrt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dockwatch.functions.geo import haversine_distance_m, grid_cell
from dockwatch.operators.skew import (
    join_group_totals,
    get_max_group_rows,
    find_skewed_keys,
)
from dockwatch.scratch import materialize

LOCATION_KEYS = ("city", "lat", "lon")
TILE_KEYS = ("city", "tile")
CELL_KEYS = ("city", "cell")
DISTANCE_ORDER = ("distance_m", "other_station_id")

# Tile width in multiples of the link radius, large enough that most links fall within one tile.
TILE_RADII = 16

# High estimate of links per station, used to convert a row limit into a station limit.
_LINKS_PER_STATION = 100

_SHORT_RADII_M = (2, 16, 128)


def group_into_sites(stations: DataFrame, *extra_keys: str) -> DataFrame:
    """Group stations by location and ``extra_keys``, using the minimum station id as the ``site`` id."""
    return stations.groupBy(*LOCATION_KEYS, *extra_keys).agg(
        F.min("station_id").alias("site")
    )


def with_cell(df: DataFrame, radius_m: int) -> DataFrame:
    """Add the grid ``cell`` that :func:`join_within_radius` uses to index each row."""
    return df.withColumn(
        "cell", grid_cell(F.col("lat"), F.col("lon"), 2 * (radius_m + 1))
    )


def find_dense_cells(
    df: DataFrame, radius_m: int, max_rows: int | None = None
) -> DataFrame | None:
    """Return cells exceeding ``max_rows``, with their ``parts``. The default limit is what one task can self-join."""
    max_rows = max_rows or isqrt(get_max_group_rows(df.sparkSession))
    return find_skewed_keys(with_cell(df, radius_m), CELL_KEYS, max_rows)


def join_within_radius(
    left: DataFrame,
    right: DataFrame,
    radius_m: int,
    dense_cells: DataFrame | None = None,
) -> DataFrame:
    """Join rows in the same city whose ``distance_m`` is at most ``radius_m``.

    Columns from ``right`` are prefixed with ``other_``. The join key is a cubic grid cell two radii
    wide, so all matches for a position lie in eight cells. Pass the :func:`find_dense_cells` result
    for ``right`` as ``dense_cells`` to salt those cells across multiple tasks.
    """
    padded_radius_m = radius_m + 1
    prefixed_right = right.withColumnsRenamed(
        {name: f"other_{name}" for name in right.columns if name != "city"}
    )
    indexed_right = prefixed_right.withColumn(
        "cell", grid_cell(F.col("other_lat"), F.col("other_lon"), 2 * padded_radius_m)
    )
    corner_cell = F.col("cell")
    probe_cells = [
        F.array(*(corner_cell[axis] + offset[axis] for axis in range(3)))
        for offset in product((0, 1), repeat=3)
    ]
    probes = left.withColumn(
        "cell",
        grid_cell(
            F.col("lat"), F.col("lon"), 2 * padded_radius_m, shift_m=-padded_radius_m
        ),
    )
    distance = haversine_distance_m(
        F.col("lat"), F.col("lon"), F.col("other_lat"), F.col("other_lon")
    )
    probes, join_keys = probes.withColumn(
        "cell", F.explode(F.array(*probe_cells))
    ), list(CELL_KEYS)
    if dense_cells is not None:
        num_partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        num_salts = F.least(F.coalesce("parts", F.lit(1)), F.lit(4 * num_partitions))
        salts = F.explode(F.sequence(F.lit(0), num_salts - 1)), F.pmod(
            F.xxhash64(*prefixed_right.columns), num_salts
        )
        # Pin the partition count, or Spark would coalesce partitions that are small before the join fans out.
        probes, indexed_right = (
            df.join(dense_cells, join_keys, "left")
            .withColumn("salt", salt)
            .drop("parts")
            .repartition(num_partitions, *join_keys, "salt")
            for df, salt in zip((probes, indexed_right), salts)
        )
        join_keys.append("salt")
    pairs = probes.join(indexed_right, join_keys).drop("cell", "salt")
    return pairs.withColumn("distance_m", distance).filter(
        F.col("distance_m") <= radius_m
    )


def choose_preliminary_radii(stations: DataFrame, radius_m: int) -> list[int]:
    """Return the smaller radii to search before ``radius_m``; empty unless a grid cell would overload a task."""
    if find_dense_cells(stations.select(*LOCATION_KEYS).distinct(), radius_m) is None:
        return []
    return [radius for radius in _SHORT_RADII_M if radius < radius_m]


def get_top_n_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], n: int
) -> DataFrame:
    """Return the first ``n`` rows per key, ranked in ``place``. Spark also applies the limit before the shuffle."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(F.col("place") <= n)


def find_nearest_links(
    locations: DataFrame, stations: DataFrame, k: int, radius_m: int
) -> DataFrame:
    """Return links from each distinct location to its ``k`` nearest stations, breaking ties by id."""
    candidates = get_top_n_per_key(stations, LOCATION_KEYS, ["station_id"], k).drop(
        "place"
    )

    def find_nearest(query_locations: DataFrame, radius: int) -> DataFrame:
        return get_top_n_per_key(
            join_within_radius(query_locations, candidates, radius),
            LOCATION_KEYS,
            DISTANCE_ORDER,
            k,
        )

    resolved_links = []
    for radius in choose_preliminary_radii(stations, radius_m):
        nearest_links = materialize(find_nearest(locations, radius))
        resolved_locations = nearest_links.filter(F.col("place") == k).select(
            *LOCATION_KEYS
        )
        resolved_links.append(
            nearest_links.join(resolved_locations, list(LOCATION_KEYS), "left_semi")
        )
        locations = locations.join(resolved_locations, list(LOCATION_KEYS), "left_anti")
    return reduce(
        DataFrame.unionByName, resolved_links, find_nearest(locations, radius_m)
    )


def flag_large_cities(stations: DataFrame) -> DataFrame:
    """Add a ``tiled`` flag for cities with too many stations to process their links in one task."""
    max_stations = get_max_group_rows(stations.sparkSession) // _LINKS_PER_STATION
    city_flags = stations.groupBy("city").agg(
        (F.count("*") > max_stations).alias("tiled")
    )
    return join_group_totals(stations, city_flags, ["city"])


def compute_tile_id(tile_size_m: float, shift_m: float = 0, prefix: str = "") -> Column:
    """Return the tile id of a position or a link's ``other_`` endpoint. A city that isn't ``tiled`` is a single tile."""
    cell = grid_cell(F.col(f"{prefix}lat"), F.col(f"{prefix}lon"), tile_size_m, shift_m)
    return F.when(
        F.col("tiled"), F.array_join(cell.cast("array<string>"), "/")
    ).otherwise("whole")


def crosses_tiles() -> Column:
    """Return whether a link's endpoints are in different tiles."""
    return F.col("tile") != F.col("other_tile")
