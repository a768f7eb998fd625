"""Service areas: connected components of stations linked by short walks."""

from __future__ import annotations

import math

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockwatch.functions.geo import haversine_distance_m, grid_cell
from dockwatch.functions.workers import runs_on_workers
from dockwatch.operators.skew import join_group_totals
from dockwatch.operators.spatial.links import (
    LOCATION_KEYS,
    TILE_KEYS,
    TILE_RADII,
    crosses_tiles,
    flag_large_cities,
    join_within_radius,
    compute_tile_id,
)
from dockwatch.schemas import STATION_KEYS
from dockwatch.scratch import materialize

_BLOCK_KEYS = ("city", "block")

# A power of two, so that the tiles of one level nest exactly in those of the next.
_TILE_GROWTH = 8


@runs_on_workers
def _find_tile_components(links: pa.Table) -> pa.Table:
    """Run union-find on one tile's links, mapping each non-root site to its component's minimum site id."""
    parent: dict[str, str] = {}

    def find(site: str) -> str:
        while site in parent:
            parent[site] = parent.get(parent[site], parent[site])
            site = parent[site]
        return site

    for endpoints in zip(links["site"].to_pylist(), links["other_site"].to_pylist()):
        min_root, max_root = sorted(map(find, endpoints))
        if min_root != max_root:
            parent[max_root] = min_root
    columns = {"city": [links["city"][0].as_py()] * len(parent), "member": list(parent)}
    columns["root"] = [find(site) for site in columns["member"]]
    return pa.table(
        {name: pa.array(values, pa.string()) for name, values in columns.items()}
    )


def _map_to_roots(df: DataFrame, column: str, roots: DataFrame) -> DataFrame:
    with_roots = df.join(
        roots.withColumnRenamed("member", column), ["city", column], "left"
    )
    return with_roots.withColumn(column, F.coalesce("root", column)).drop("root")


def _find_site_links(
    locations: DataFrame, sites: DataFrame, radius_m: int
) -> DataFrame:
    """Return site pairs with any pair of locations within the radius. The semi join stops at the first match."""
    # All locations in a site are within one radius of the site's own position.
    candidates = join_within_radius(locations, sites, 2 * (radius_m + 1)).filter(
        F.col("block") < F.col("other_block")
    )
    targets = locations.toDF("target_city", "target_lat", "target_lon", "target_block")
    in_block = (F.col("city") == F.col("target_city")) & (
        F.col("other_block") == F.col("target_block")
    )
    within_radius = (
        haversine_distance_m(*map(F.col, ("lat", "lon", "target_lat", "target_lon")))
        <= radius_m
    )
    matches = candidates.join(targets, in_block & within_radius, "left_semi")
    return (
        matches.select(*_BLOCK_KEYS, "other_site", "other_lat", "other_lon")
        .distinct()
        .join(sites, list(_BLOCK_KEYS))
    )


def service_areas(stations: DataFrame, radius_m: int = 300) -> DataFrame:
    """Label each station with its connected component's minimum station id, size and total bikes.

    All stations in a cube whose diagonal equals the radius are linked, so each such block collapses
    to one site, regardless of density. Sites are merged within tiles. The remaining cross-tile links are
    merged within progressively larger tiles, so a chain of any length converges in a few iterations.
    """
    stations = materialize(
        stations.withColumn(
            "block", grid_cell(F.col("lat"), F.col("lon"), radius_m / math.sqrt(3))
        )
    )
    representative = F.min(
        F.struct(F.col("station_id").alias("site"), "lat", "lon")
    ).alias("first")
    sites = materialize(
        flag_large_cities(
            stations.groupBy(*_BLOCK_KEYS)
            .agg(representative)
            .select(*_BLOCK_KEYS, "first.*")
        )
    )
    links = materialize(
        _find_site_links(
            stations.select(*LOCATION_KEYS, "block").distinct(), sites, radius_m
        )
    )
    components = sites.select(*_BLOCK_KEYS, F.col("site").alias("group_id"))
    tile_size_m = TILE_RADII * (radius_m + 1)
    while True:
        links = links.withColumns(
            {
                "tile": compute_tile_id(tile_size_m),
                "other_tile": compute_tile_id(tile_size_m, prefix="other_"),
            }
        )
        intra_tile_links = links.filter(~crosses_tiles()).select(
            *TILE_KEYS, "site", "other_site"
        )
        roots = materialize(
            intra_tile_links.groupBy(*TILE_KEYS).applyInArrow(
                _find_tile_components, "city string, member string, root string"
            )
        )
        components = _map_to_roots(components, "group_id", roots)
        cross_tile_links = links.filter(crosses_tiles())
        if cross_tile_links.isEmpty():
            break
        contracted_links = _map_to_roots(
            _map_to_roots(cross_tile_links, "site", roots), "other_site", roots
        )
        links = materialize(
            contracted_links.dropDuplicates(["city", "site", "other_site"])
        )
        tile_size_m *= _TILE_GROWTH

    members = join_group_totals(stations, components, _BLOCK_KEYS)
    totals = members.groupBy("city", "group_id").agg(
        F.count("*").alias("group_size"),
        F.sum(F.greatest("bikes", F.lit(0))).alias("group_bikes"),
    )
    return join_group_totals(members, totals, ["city", "group_id"]).select(
        *STATION_KEYS, "group_id", "group_size", "group_bikes"
    )
