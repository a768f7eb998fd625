"""Shortest paths, measured in walking hops, from each station to a well-stocked station."""

from __future__ import annotations

import heapq
from collections import defaultdict

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockwatch.functions.workers import runs_on_workers
from dockwatch.operators.skew import join_group_totals, get_max_group_rows
from dockwatch.operators.spatial.links import (
    CELL_KEYS,
    LOCATION_KEYS,
    TILE_KEYS,
    TILE_RADII,
    crosses_tiles,
    find_dense_cells,
    flag_large_cities,
    join_within_radius,
    find_nearest_links,
    group_into_sites,
    compute_tile_id,
    with_cell,
)
from dockwatch.schemas import STATION_KEYS
from dockwatch.scratch import materialize

# Routes are compared by these columns in order; the smallest is best.
ROUTE_COLUMNS = ("hops", "walk_m", "stocked_id")

# A tile spans a bounded number of cells, so this bounds the links passed to one Python UDF call.
_SITES_PER_SPARSE_CELL = 50

_SITE_TILE_PREFIX = "site "


@runs_on_workers
def _find_tile_shortest_paths(offers: pa.Table, links: pa.Table) -> pa.Table:
    """Run Dijkstra's algorithm on one tile from the seed routes in ``offers``; return each reachable site's best route."""
    neighbours = defaultdict(list)
    for link in links.to_pylist():
        neighbours[link["site"]].append((link["other_site"], link["distance_m"]))
    seed_routes = offers.to_pylist()
    heap = sorted(
        (row["hops"], row["walk_m"], row["stocked_id"], row["site"])
        for row in seed_routes
    )
    best_routes = {}
    while heap:
        hops, walk_m, stocked_id, site = heapq.heappop(heap)
        if site not in best_routes:
            best_routes[site] = seed_routes[0] | {
                "site": site,
                "hops": hops,
                "walk_m": walk_m,
                "stocked_id": stocked_id,
            }
            for neighbour, distance in neighbours[site]:
                if neighbour not in best_routes:
                    heapq.heappush(
                        heap, (hops + 1, walk_m + distance, stocked_id, neighbour)
                    )
    return pa.Table.from_pylist(list(best_routes.values()), offers.schema)


def _select_best_routes(routes: DataFrame) -> DataFrame:
    return (
        routes.groupBy(*TILE_KEYS, "site")
        .agg(F.min(F.struct(*ROUTE_COLUMNS)).alias("route"))
        .select(*TILE_KEYS, "site", "route.*")
    )


def _relax_cross_tile_routes(
    frontier: DataFrame,
    best_routes: DataFrame,
    multi_hop_sites: DataFrame,
    radius_m: int,
    dense_cells: DataFrame | None,
) -> DataFrame:
    """Extend routes one hop across tile boundaries, keeping those that improve on the target site's current route.

    Links are aggregated to the best per site as they are generated. Sites of equal depth are never paired.
    """
    current_routes = best_routes.select(
        *TILE_KEYS, "site", F.struct(*ROUTE_COLUMNS).alias("held")
    )
    min_frontier_hops = frontier.groupBy("city").agg(F.min("hops").alias("front"))
    targets = join_group_totals(
        multi_hop_sites.join(current_routes, [*TILE_KEYS, "site"], "left"),
        min_frontier_hops,
        ["city"],
    )
    targets = targets.filter(
        F.col("held").isNull() | (F.col("held.hops") > F.col("front"))
    )
    extended_routes = (
        join_within_radius(frontier, targets, radius_m, dense_cells)
        .filter(crosses_tiles())
        .select(
            "city",
            F.col("other_tile").alias("tile"),
            F.col("other_site").alias("site"),
            (F.col("hops") + 1).alias("hops"),
            (F.col("walk_m") + F.col("distance_m")).alias("walk_m"),
            "stocked_id",
            "other_held",
        )
    )
    return _select_best_routes(
        extended_routes.filter(
            F.col("other_held").isNull()
            | (F.struct(*ROUTE_COLUMNS) < F.col("other_held"))
        )
    )


def _propagate_routes(
    first_hops: DataFrame,
    sites: DataFrame,
    radius_m: int,
    dense_cells: DataFrame | None,
) -> DataFrame:
    """Propagate routes within tiles, then across tile boundaries, repeating until no route improves."""
    multi_hop_sites = sites.join(first_hops, ["city", "site"], "left_anti")
    is_sparse = ~F.col("tile").startswith(_SITE_TILE_PREFIX)
    links = join_within_radius(
        sites.filter(is_sparse), multi_hop_sites.filter(is_sparse), radius_m
    )
    intra_tile_links = materialize(
        links.filter(~crosses_tiles()).select(
            *TILE_KEYS, "site", "other_site", "distance_m"
        )
    )

    def propagate_within_tiles(routes: DataFrame) -> DataFrame:
        tiles = (
            routes.filter(is_sparse)
            .groupBy(*TILE_KEYS)
            .cogroup(
                intra_tile_links.join(routes, list(TILE_KEYS), "left_semi").groupBy(
                    *TILE_KEYS
                )
            )
        )
        return materialize(
            tiles.applyInArrow(_find_tile_shortest_paths, routes.schema).unionByName(
                routes.filter(~is_sparse)
            )
        )

    best_routes = frontier = propagate_within_tiles(first_hops)
    if dense_cells is None and sites.filter("tiled").isEmpty():
        return best_routes
    while True:
        improved_routes = materialize(
            _relax_cross_tile_routes(
                frontier.join(sites, [*TILE_KEYS, "site"]),
                best_routes,
                multi_hop_sites,
                radius_m,
                dense_cells,
            )
        )
        if improved_routes.isEmpty():
            return best_routes
        frontier = propagate_within_tiles(improved_routes)
        best_routes = materialize(
            _select_best_routes(best_routes.unionByName(frontier))
        )


def shortage_depth(
    stations: DataFrame, radius_m: int = 500, min_bikes: int = 5
) -> DataFrame:
    """Find each station's best route to one with at least ``min_bikes``, ranked by hops, distance, then id.

    Sites adjacent to a stocked station are resolved by nearest-neighbour search, so only links into the
    remaining sites are needed. Sparse tiles are traversed in one pass, regardless of hop count. In dense
    cells each site is its own tile, so routes advance one hop per iteration and no links are materialized.
    """
    stations = materialize(stations)
    is_stocked = F.coalesce(F.col("bikes") >= min_bikes, F.lit(False))
    sites = flag_large_cities(group_into_sites(stations.filter(~is_stocked)))
    sites = materialize(
        sites.withColumn("tile", compute_tile_id(TILE_RADII * (radius_m + 1)))
    )
    dense_cells = find_dense_cells(
        sites,
        radius_m,
        min(get_max_group_rows(sites.sparkSession), _SITES_PER_SPARSE_CELL),
    )
    if dense_cells is not None:
        tile = F.when(F.col("parts").isNull(), F.col("tile")).otherwise(
            F.concat(F.lit(_SITE_TILE_PREFIX), "site")
        )
        retiled_sites = (
            with_cell(sites, radius_m)
            .join(dense_cells, list(CELL_KEYS), "left")
            .withColumn("tile", tile)
        )
        sites = materialize(retiled_sites.select(sites.columns))
    one_hop_columns = {
        "hops": F.lit(1),
        "walk_m": F.col("distance_m").cast("long"),
        "stocked_id": F.col("other_station_id"),
    }
    nearest_links = find_nearest_links(sites, stations.filter(is_stocked), 1, radius_m)
    first_hops = materialize(
        nearest_links.withColumns(one_hop_columns).select(
            *TILE_KEYS, "site", *ROUTE_COLUMNS
        )
    )
    routes = _propagate_routes(first_hops, sites, radius_m, dense_cells)
    zero_hop_columns = {
        "hops": F.lit(0),
        "walk_m": F.lit(0),
        "stocked_id": F.col("station_id"),
    }
    return join_group_totals(
        stations, sites.join(routes, [*TILE_KEYS, "site"]), LOCATION_KEYS, "left"
    ).select(
        *STATION_KEYS,
        *(
            F.when(is_stocked, value).otherwise(F.col(name)).alias(name)
            for name, value in zero_hop_columns.items()
        ),
    )
