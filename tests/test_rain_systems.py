"""Test rain systems and connected components against brute-force reference implementations."""

import math
import random
from collections import defaultdict
from itertools import combinations

import pytest
from skygauge.operators.components import connected_components
from skygauge.operators.readings_sql import WET_HOURS_SQL
from tests.building import HOUR, INF, NAN, START, make_document, read_rows, write_tables
from tests.comparing import to_sorted_rows, run_sql


def find_connected_components(nodes, edges) -> list[list]:
    parent = {node: node for node in nodes}

    def find(node):
        while parent[node] != node:
            parent[node] = parent[parent[node]]
            node = parent[node]
        return node

    for a, b in edges:
        parent[find(a)] = find(b)
    members = defaultdict(list)
    for node in parent:
        members[find(node)].append(node)
    return sorted(sorted(group) for group in members.values())


def haversine_km(a, b) -> float:
    lat_a, lon_a, lat_b, lon_b = map(math.radians, (*a, *b))
    lon_term = math.cos(lat_a) * math.cos(lat_b) * math.sin((lon_b - lon_a) / 2) ** 2
    return (
        2 * 6371 * math.asin(math.sqrt(math.sin((lat_b - lat_a) / 2) ** 2 + lon_term))
    )


def brute_force_systems(data_dir: str) -> list[tuple]:
    stations = read_rows(data_dir, "stations")
    coords = {s["station_id"]: (s["latitude"], s["longitude"]) for s in stations}
    coords = {
        s: p for s, p in coords.items() if None not in p and math.isfinite(sum(p))
    }
    neighbor_pairs = {
        (a, b)
        for a in coords
        for b in coords
        if haversine_km(coords[a], coords[b]) <= 25
    }
    wet_hours = [
        (hour, s, rain)
        for s, hour, rain in to_sorted_rows(run_sql(f"FROM {WET_HOURS_SQL}", data_dir))
    ]
    edges = [
        (a, b)
        for a, b in combinations(wet_hours, 2)
        if abs(a[0] - b[0]) <= HOUR and (a[1] == b[1] or (a[1], b[1]) in neighbor_pairs)
    ]
    return [
        (*system[0][:2], system[-1][0], len({s for _, s, _ in system}), len(system))
        + (sum(rain for *_, rain in system),)
        for system in find_connected_components(wet_hours, edges)
    ]


@pytest.fixture
def crowded_dir(folder):
    """Write tables with polar, antimeridian, co-located and invalid station coordinates."""
    rng = random.Random(11)
    coords = [(89.6 + 0.4 * rng.random(), rng.uniform(-180, 180)) for _ in range(25)]
    coords += [
        (rng.uniform(-0.4, 0.4), rng.uniform(-0.4, 0.4) % 360 - 180) for _ in range(30)
    ]
    coords += [(45 + rng.random(), 45 + rng.random()) for _ in range(40)] + [
        (45.5, 45.5)
    ] * 40
    coords += [(-30 + 0.2248 * step, 20) for step in range(6)] + [(-30.2249, 20)]
    coords += [(None, 3.0), (NAN, 3.0), (3.0, INF)]
    stations = [
        {"station_id": n, "latitude": lat, "longitude": lon}
        for n, (lat, lon) in enumerate(coords)
    ]
    readings = [
        (station, START + hour * HOUR, rng.choice([0, 0, 0, 0, 0, 0, 0.5, 2]))
        for station in range(len(coords) + 1)
        for hour in range(40)
    ]
    documents = [
        make_document(n, s, timestamp, rain=rain)
        for n, (s, timestamp, rain) in enumerate(readings)
    ]
    return write_tables(folder, stations=stations, weather_docs=documents)


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(4)
    edges = [(n, n + 1) for n in range(1500)] + [(-1, -n) for n in range(1, 500)]
    edges += [
        (rng.randrange(2000, 3000), rng.randrange(2000, 3000)) for _ in range(500)
    ]
    members = defaultdict(list)
    components_df = connected_components(spark.createDataFrame(edges, "a long, b long"))
    for node, component in to_sorted_rows(components_df):
        members[component].append(node)

    connected_nodes = {node for a, b in edges if a != b for node in (a, b)}
    expected = find_connected_components(
        connected_nodes, [(a, b) for a, b in edges if a != b]
    )
    assert sorted(sorted(group) for group in members.values()) == expected
    assert all(component == min(group) for component, group in members.items())
