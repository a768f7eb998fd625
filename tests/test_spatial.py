"""Test the spatial operators against brute-force, all-pairs reference implementations."""

import math
import random
from collections import defaultdict
from itertools import permutations, product

import pytest

from dockwatch.operators.skew import MAX_GROUP_ROWS_SETTING
from dockwatch.operators.spatial import neighbours
from dockwatch.operators.spatial.rebalancing import rebalancing_moves
from dockwatch.operators.spatial.service_areas import service_areas
from dockwatch.operators.spatial.shortage import shortage_depth
from dockwatch.queries import network
from dockwatch.schemas import DOUBLE, INT, TEXT, struct_of
from tests.support.rows import assert_rows, make_df, run_sql, collect_tuples

STATION_LOCATION_SCHEMA = struct_of(
    city=TEXT, station_id=TEXT, lat=DOUBLE, lon=DOUBLE, capacity=INT, bikes=INT
)
DEGREES_PER_METRE = 1 / 111_195


def make_edge_case_networks():
    """Yield a long chain, a grid with tied distances, co-located and dense clusters, and polar and date line stations."""
    rng = random.Random(5)
    locations_by_city = {
        "chain": [(45 + 290 * DEGREES_PER_METRE * step, 5.0) for step in range(150)],
        "lattice": [
            (300 * DEGREES_PER_METRE * row, 20 + 300 * DEGREES_PER_METRE * column)
            for row, column in product(range(3), range(70))
        ],
        "piles": [(48.0, 2.0)] * 25
        + [(48 + 0.2 * DEGREES_PER_METRE, 2.0)] * 5
        + [(48.004, 2.0), (47.996, 2.0)] * 15,
        "huddle": [
            (rng.gauss(-20, 0.0002 * spread), rng.gauss(-62, 0.0002 * spread))
            for spread in [1, 1, 30] * 50
        ],
        "pole": [(90 - rng.uniform(0, 0.01), rng.uniform(-180, 180)) for _ in range(30)]
        + [(90, 0), (90, 90)],
        "date line": [
            (rng.uniform(0, 0.01), sign * rng.uniform(179.99, 180))
            for sign in (-1, 1) * 15
        ],
        "lonely": [(45.0, 5.0)],
    }
    for city, locations in locations_by_city.items():
        station_ids = rng.sample(
            [*map(str, range(len(locations))), "ｚ", "\U0001f6b2", "1 ", ""],
            len(locations),
        )
        for index, (station_id, location) in enumerate(zip(station_ids, locations)):
            bikes = rng.choice(
                [None, -1, 0, 0, 0, 1, 2, 4, 4] + ([] if city == "chain" else [5, 9])
            )
            yield city, station_id, *location, rng.choice(
                [None, 0, 3, 4, 4, 5, 5, 6]
            ), (9 if index == 3 else bikes)


def solve_per_city(solve, stations):
    stations_by_city = defaultdict(dict)
    for city, station_id, *values in stations:
        stations_by_city[city][station_id] = values
    for city, city_stations in stations_by_city.items():
        pairs = sorted(
            (haversine_distance(city_stations[a], city_stations[b]), a, b)
            for a, b in permutations(city_stations, 2)
        )
        bikes, capacity = (
            {station_id: values[index] for station_id, values in city_stations.items()}
            for index in (3, 2)
        )
        yield from ((city, *row) for row in solve(bikes, capacity, pairs))


def haversine_distance(a, b):
    lat_a, lon_a, lat_b, lon_b = map(math.radians, (*a[:2], *b[:2]))
    lon_term = math.cos(lat_a) * math.cos(lat_b) * math.sin((lon_b - lon_a) / 2) ** 2
    return round(
        2
        * 6_371_000
        * math.asin(math.sqrt(math.sin((lat_b - lat_a) / 2) ** 2 + lon_term))
    )


def propagate_labels(labels, edges, extend_label):
    changed = True
    while changed:
        changed = False
        for metres, src, dst in edges:
            if src in labels and (
                dst not in labels or extend_label(labels[src], metres) < labels[dst]
            ):
                labels[dst], changed = extend_label(labels[src], metres), True
    return labels


def nearest(bikes, capacity, pairs):
    ranks = defaultdict(int)
    for metres, src, dst in pairs:
        if metres <= 1000 and (bikes[dst] or 0) >= 1 and ranks[src] < 3:
            ranks[src] += 1
            yield src, ranks[src], dst, metres, bikes[dst]


def groups(bikes, capacity, pairs):
    labels = propagate_labels(
        {node: node for node in bikes},
        [pair for pair in pairs if pair[0] <= 300],
        lambda label, _: label,
    )
    for node in bikes:
        members = [other for other in bikes if labels[other] == labels[node]]
        yield node, labels[node], len(members), sum(
            max(bikes[member] or 0, 0) for member in members
        )


def depths(bikes, capacity, pairs):
    seed_routes = {node: (0, 0, node) for node in bikes if (bikes[node] or 0) >= 5}
    edges = [pair for pair in pairs if pair[0] <= 500]
    routes = propagate_labels(
        seed_routes,
        edges,
        lambda route, metres: (route[0] + 1, route[1] + metres, route[2]),
    )
    return [(node, *routes.get(node, (None, None, None))) for node in bikes]


def moves(bikes, capacity, pairs):
    valid_nodes = [
        node
        for node in bikes
        if bikes[node] is not None and bikes[node] >= 0 and (capacity[node] or 0) > 0
    ]
    surplus = defaultdict(
        int, {node: bikes[node] - capacity[node] // 2 for node in valid_nodes}
    )
    for metres, src, dst in pairs:
        if metres <= 1000 and (bikes_moved := min(surplus[src], -surplus[dst])) > 0:
            surplus[src] -= bikes_moved
            surplus[dst] += bikes_moved
            yield src, dst, metres, bikes_moved


@pytest.mark.parametrize(
    ("operator", "solve"),
    [
        (neighbours.nearest_with_bikes, nearest),
        (service_areas, groups),
        (shortage_depth, depths),
        (rebalancing_moves, moves),
    ],
)
def test_operators_match_brute_force_on_edge_cases(spark, group_sizes, operator, solve):
    stations = list(make_edge_case_networks())
    assert_rows(
        operator(make_df(spark, STATION_LOCATION_SCHEMA, stations)),
        solve_per_city(solve, stations),
    )


def test_rebalances_oversized_colocated_groups_in_id_order(spark, settings):
    settings({MAX_GROUP_ROWS_SETTING: 16})
    rng = random.Random(2)
    # The two outer groups are equidistant from the middle one, so ties are broken by station ID.
    station_specs = (
        [(48.0, [5, 6, 9, 1])] * 60
        + [(48.004, [0, 1, 3])] * 40
        + [(47.996, [0, 2, 3])] * 40
    )
    stations = [
        ("a", f"{rng.random():.9f}", lat, 2.0, 8, rng.choice(bikes))
        for lat, bikes in station_specs
    ]
    assert_rows(
        rebalancing_moves(make_df(spark, STATION_LOCATION_SCHEMA, stations)),
        solve_per_city(moves, stations),
    )


def test_rebalances_in_distance_order_when_edges_exceed_task_limit(spark, settings):
    settings({MAX_GROUP_ROWS_SETTING: 1000})
    rng = random.Random(3)
    station_specs = [(48.0, 7)] * 30 + [(48.004, 1)] * 30 + [(47.996, 3)] * 30
    stations = [
        (
            "a",
            f"{rng.random():.9f}",
            lat + rng.randrange(9) * DEGREES_PER_METRE,
            2 + rng.randrange(9) * DEGREES_PER_METRE,
            8,
            bikes,
        )
        for lat, bikes in station_specs
    ]
    assert_rows(
        rebalancing_moves(make_df(spark, STATION_LOCATION_SCHEMA, stations)),
        solve_per_city(moves, stations),
    )


def test_shortage_depth_avoids_self_join_of_large_dense_cluster(spark):
    rng = random.Random(4)
    source = (0.0, 9.0)
    bridge = (490 * DEGREES_PER_METRE, 9.0)
    cluster = [
        (
            rng.uniform(600, 800) * DEGREES_PER_METRE,
            9 + rng.uniform(0, 200) * DEGREES_PER_METRE,
        )
        for _ in range(20_000)
    ]
    stations = [("a", "stock", *source, 9, 9), ("a", "bridge", *bridge, 9, 0)]
    stations += [
        ("a", str(index), *location, 9, 0) for index, location in enumerate(cluster)
    ]
    expected = [
        ("a", str(index), 2, 490 + haversine_distance(bridge, location), "stock")
        for index, location in enumerate(cluster)
    ]
    expected += [("a", "stock", 0, 0, "stock"), ("a", "bridge", 1, 490, "stock")]
    assert_rows(
        shortage_depth(make_df(spark, STATION_LOCATION_SCHEMA, stations)), expected
    )


@pytest.mark.parametrize("tables", ["sample", "empty"])
@pytest.mark.parametrize(
    ("query", "solve"),
    [
        (network.walkable_station_groups, groups),
        (network.shortage_depth, depths),
        (network.rebalancing_moves, moves),
    ],
)
def test_network_queries_match_brute_force(spark, request, tables, query, solve):
    data_dir = request.getfixturevalue(tables)
    stations = collect_tuples(
        run_sql(data_dir, "station_catalog", "SELECT * FROM result WHERE located"),
        *STATION_LOCATION_SCHEMA.names,
    )
    assert_rows(query(spark, data_dir), solve_per_city(solve, stations))
