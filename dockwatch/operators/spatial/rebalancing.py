"""Greedy allocation of bike transfers from surplus to deficit stations, shortest distance first."""

from __future__ import annotations

import heapq
from collections import defaultdict
from functools import reduce
from itertools import cycle

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dockwatch.functions.workers import runs_on_workers
from dockwatch.operators.skew import (
    join_group_totals,
    get_max_group_rows,
    find_skewed_keys,
)
from dockwatch.operators.spatial.links import (
    LOCATION_KEYS,
    TILE_KEYS,
    TILE_RADII,
    get_top_n_per_key,
    flag_large_cities,
    join_within_radius,
    choose_preliminary_radii,
    group_into_sites,
    compute_tile_id,
)
from dockwatch.schemas import STATION_KEYS
from dockwatch.scratch import materialize

_MOVES_SCHEMA = "city string, from_id string, to_id string, distance_m int, moved int"

# A link can cross a boundary on each of three axes, so one of four shifted grids contains it in a single tile.
_GRID_SHIFTS = (0, 0.5, 0.25, 0.75)

# Each queue holds either the surplus stations or the deficit stations at one location.
_QUEUE_KEYS = (*LOCATION_KEYS, "gives")

# The largest window group limit that Spark still applies before the shuffle.
_MAX_MARKS = 1000

# Below this many links per tile, a pass isn't worth the Spark job overhead.
_MIN_LINKS_PER_PASS = 200


@runs_on_workers
def _allocate_tile_moves(stations: pa.Table, links: pa.Table) -> pa.Table:
    """Process one tile's links in order, allocating only the moves that don't depend on other tiles.

    Each site's stations are queued by id. A cross-tile link can't be resolved locally, so both of
    its sites are deferred to a later pass, as is every subsequent link of a deferred site. A site
    with a truncated queue (``cut``) is treated as outside the tile once that queue is exhausted. If
    the links were also truncated, processing stops at the one flagged ``last``.
    """
    remaining = dict(
        zip(stations["station_id"].to_pylist(), stations["amount"].to_pylist())
    )
    queues = defaultdict(list)
    for station_id, site in sorted(
        zip(remaining, stations["site"].to_pylist()), reverse=True
    ):
        queues[site].append(station_id)
    truncated_sites = set(stations.filter(stations["cut"])["site"].to_pylist())
    endpoints = zip(links["site"].to_pylist(), links["other_site"].to_pylist())
    heap = sorted(
        (distance, sites, sites)
        for distance, sites in zip(links["distance_m"].to_pylist(), endpoints)
    )
    cutoff = heap[-1] if any(links["last"].to_pylist()) else None
    deferred_sites, moves = set(), []
    while heap and (cutoff is None or heap[0] <= cutoff):
        distance, expected_heads, sites = heapq.heappop(heap)
        if any(queues.get(site) == [] for site in sites):
            continue
        heads = tuple(queues[site][-1] if site in queues else site for site in sites)
        if heads == expected_heads:
            if any(site in deferred_sites or site not in queues for site in sites):
                deferred_sites.update(sites)
                continue
            bikes_moved = min(remaining[head] for head in heads)
            moves.append((stations["city"][0].as_py(), *heads, distance, bikes_moved))
            for site, head in zip(sites, heads):
                remaining[head] -= bikes_moved
                if not remaining[head]:
                    queues[site].pop()
                if not queues[site] and site in truncated_sites:
                    del queues[site]
        heapq.heappush(heap, (distance, heads, sites))
    string_type, int_type = pa.string(), pa.int32()
    move_type = pa.struct(
        {
            "city": string_type,
            "from_id": string_type,
            "to_id": string_type,
            "distance_m": int_type,
            "moved": int_type,
        }
    )
    return pa.Table.from_struct_array(pa.array(moves, move_type))


def _find_candidate_links(stations: DataFrame, radius_m: int) -> DataFrame:
    sites = group_into_sites(stations, "gives", "tiled")
    return join_within_radius(
        sites.filter("gives"), sites.filter(~F.col("gives")), radius_m
    )


def _truncate_queues(stations: DataFrame) -> DataFrame:
    """Truncate queues that are too large for one task, deferring the remaining stations to a later pass."""
    max_rows = get_max_group_rows(stations.sparkSession)
    if find_skewed_keys(stations, _QUEUE_KEYS, max_rows) is None:
        return stations.withColumn("cut", F.lit(False))
    # Rank a 1-in-n hash sample to find a cutoff id with roughly ``max_rows`` stations before it.
    cutoff_rank = min(max_rows, _MAX_MARKS)
    sample = stations.filter(
        F.pmod(F.xxhash64("station_id"), F.lit(max_rows // cutoff_rank)) == 0
    )
    cutoffs = get_top_n_per_key(
        sample, _QUEUE_KEYS, ["station_id"], cutoff_rank
    ).filter(F.col("place") == cutoff_rank)
    return (
        join_group_totals(
            stations,
            cutoffs.select(*_QUEUE_KEYS, F.col("station_id").alias("last_id")),
            _QUEUE_KEYS,
            "left",
        )
        .withColumn("cut", F.col("last_id").isNotNull())
        .filter(~F.col("cut") | (F.col("station_id") <= F.col("last_id")))
    )


def _keep_shortest_links(links: DataFrame, max_links: int) -> DataFrame:
    """Keep the ``max_links`` shortest links per tile. A distance histogram prunes most others before the shuffle."""
    histogram = links.groupBy(*TILE_KEYS, "distance_m").count()
    shorter_count = F.sum("count").over(
        Window.partitionBy(*TILE_KEYS).orderBy("distance_m")
    ) - F.col("count")
    eligible_distances = histogram.withColumn("shorter", shorter_count).filter(
        F.col("shorter") < max_links
    )
    cutoffs = eligible_distances.groupBy(*TILE_KEYS).agg(
        F.max("distance_m").alias("reach")
    )
    candidates = links.join(materialize(cutoffs), list(TILE_KEYS)).filter(
        F.col("distance_m") <= F.col("reach")
    )
    shortest_links = get_top_n_per_key(
        candidates, TILE_KEYS, ["distance_m", "site", "other_site"], max_links
    )
    return shortest_links.withColumn("last", F.col("place") == max_links).drop(
        "reach", "place"
    )


def _allocate_moves(
    stations: DataFrame,
    links: DataFrame,
    tile_size_m: float,
    shift_m: float,
    max_links: int | None,
) -> DataFrame:
    tile = compute_tile_id(tile_size_m, shift_m)
    tile_stations = join_group_totals(
        _truncate_queues(stations), group_into_sites(stations, "gives"), _QUEUE_KEYS
    ).select("city", tile.alias("tile"), "site", "station_id", "amount", "cut")
    endpoint_tiles = F.array_distinct(
        F.array(tile, compute_tile_id(tile_size_m, shift_m, prefix="other_"))
    )
    # Both sides share lineage, so alias the keys to avoid ambiguous column references in the cogroup.
    tile_links = links.select(
        F.col("city").alias("city"),
        F.explode(endpoint_tiles).alias("tile"),
        "site",
        "other_site",
        "distance_m",
    )
    tile_links = (
        _keep_shortest_links(tile_links, max_links)
        if max_links
        else tile_links.withColumn("last", F.lit(False))
    )
    return (
        tile_stations.groupBy(*TILE_KEYS)
        .cogroup(tile_links.groupBy(*TILE_KEYS))
        .applyInArrow(_allocate_tile_moves, _MOVES_SCHEMA)
    )


def _apply_moves(stations: DataFrame, moves: DataFrame) -> DataFrame:
    endpoints = moves.select(
        "city", F.explode(F.array("from_id", "to_id")).alias("station_id"), "moved"
    )
    with_move_totals = stations.join(
        endpoints.groupBy(*STATION_KEYS).agg(F.sum("moved").alias("moved")),
        list(STATION_KEYS),
        "left",
    )
    remaining = F.col("amount") - F.coalesce("moved", F.lit(0))
    return (
        with_move_totals.withColumn("amount", remaining)
        .filter(F.col("amount") > 0)
        .drop("moved")
    )


def _plan_moves_within_radius(
    imbalances: DataFrame, radius_m: int, tile_size_m: float
) -> DataFrame:
    """Allocate moves over all links within ``radius_m``.

    Tiled cities need extra passes for links deferred at tile boundaries. So do cities with more
    links than fit in one task, where each tile receives only its shortest links per pass.
    """
    max_links = max(get_max_group_rows(imbalances.sparkSession), _MIN_LINKS_PER_PASS)
    dense_cities = find_skewed_keys(
        _find_candidate_links(imbalances, radius_m), ["city"], max_links
    )
    pass_moves = []
    if dense_cities is not None:
        is_tiled = F.col("tiled") | F.col("parts").isNotNull()
        imbalances = materialize(
            imbalances.join(dense_cities, "city", "left")
            .withColumn("tiled", is_tiled)
            .drop("parts")
        )
    for shift in cycle(_GRID_SHIFTS):
        links = _find_candidate_links(imbalances, radius_m)
        pass_moves.append(
            materialize(
                _allocate_moves(
                    imbalances,
                    links,
                    tile_size_m,
                    shift * tile_size_m,
                    None if dense_cities is None else max_links,
                )
            )
        )
        imbalances = imbalances.filter("tiled")
        if imbalances.isEmpty():
            break
        imbalances = materialize(_apply_moves(imbalances, pass_moves[-1]))
        if _find_candidate_links(imbalances, radius_m).isEmpty():
            break
    return reduce(DataFrame.unionByName, pass_moves)


def rebalancing_moves(stations: DataFrame, radius_m: int = 1000) -> DataFrame:
    """Plan transfers that bring stations towards half capacity, allocated by distance and then station ids.

    The result matches a single sequential pass over each city. In dense areas, short links are
    processed first, which balances most stations before their longer links are generated.
    """
    surplus = F.col("bikes") - F.floor(F.col("capacity") / 2)
    eligible_stations = stations.filter(
        (F.col("bikes") >= 0) & (F.col("capacity") > 0) & (surplus != 0)
    )
    imbalances = eligible_stations.select(
        *LOCATION_KEYS,
        "station_id",
        (surplus > 0).alias("gives"),
        F.abs(surplus).alias("amount"),
    )
    imbalances = materialize(imbalances)
    radii = choose_preliminary_radii(imbalances, radius_m)
    imbalances = flag_large_cities(imbalances)
    tile_size_m = TILE_RADII * (radius_m + 1)
    moves = []
    for radius in radii:
        moves.append(_plan_moves_within_radius(imbalances, radius, tile_size_m))
        imbalances = materialize(_apply_moves(imbalances, moves[-1]))
    return reduce(
        DataFrame.unionByName,
        moves,
        _plan_moves_within_radius(imbalances, radius_m, tile_size_m),
    )
