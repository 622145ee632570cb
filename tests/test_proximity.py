"""Tests comparing connected components and proximity searches with brute-force results.

Covers dense clusters, the poles and the antimeridian.
"""

import random

import numpy as np
import pytest
from pyspark.sql.functions import col, floor, greatest, least, spark_partition_id

from kerbflow.functions.geo import EARTH_RADIUS_M
from kerbflow.operators import components, proximity
from kerbflow.operators.spatial import find_incident_hotspots
from tests.rows import make_df, collect_sorted_tuples

LOCATION_SCHEMA = "location_id bigint, lat double, lon double"
DEGREES_PER_METRE = np.degrees(1 / EARTH_RADIUS_M)


def distances(a: list[tuple], b: list[tuple]) -> np.ndarray:
    (lat_a, lon_a), (lat_b, lon_b) = (
        np.radians(a).T[:, :, None],
        np.radians(b).T[:, None, :],
    )
    lon_term = np.cos(lat_a) * np.cos(lat_b) * np.sin((lon_b - lon_a) / 2) ** 2
    return (
        2
        * EARTH_RADIUS_M
        * np.arcsin(np.sqrt(np.sin((lat_b - lat_a) / 2) ** 2 + lon_term))
    )


def label_connected_components(adjacency: np.ndarray) -> list[int]:
    labels = np.arange(len(adjacency))
    while not np.array_equal(
        labels, next_labels := np.where(adjacency, labels, labels[:, None]).min(1)
    ):
        labels = next_labels
    return labels.tolist()


def generate_nearby_points(
    rng: random.Random, lat: float, lon: float, max_offset_m: float, count: int
) -> list[tuple]:
    def add_jitter(degrees: float) -> float:
        return degrees + rng.uniform(-max_offset_m, max_offset_m) * DEGREES_PER_METRE

    return [
        (add_jitter(lat), (add_jitter(lon) + 180) % 360 - 180) for _ in range(count)
    ]


def make_locations_df(spark, coordinates: list[tuple]):
    return make_df(
        spark,
        [(location_id, *point) for location_id, point in enumerate(coordinates)],
        LOCATION_SCHEMA,
    )


def collect_component_labels(components_df) -> list[int]:
    min_id_by_component = {}
    rows = collect_sorted_tuples(components_df, "location_id", "component")
    return [
        min_id_by_component.setdefault(component, location_id)
        for location_id, component in rows
    ]


@pytest.fixture(scope="module")
def places() -> list[tuple]:
    rng = random.Random(11)
    coordinates = generate_nearby_points(
        rng, -33, -140, 600, 300
    ) + generate_nearby_points(rng, 0, 180, 200, 60)
    coordinates += [
        (90 - rng.uniform(0, 150) * DEGREES_PER_METRE, rng.uniform(-180, 180))
        for _ in range(30)
    ]
    coordinates += [(90, 0), (90, 77), (-33, -140), (-33, -140)]
    # Dense clusters: at a 50 m radius, the first two are connected and the third is just too far.
    for east_offset_m in (0, 48, 105):
        coordinates += generate_nearby_points(
            rng, 0, 10 + east_offset_m * DEGREES_PER_METRE, 3, 150
        )
    return rng.sample(coordinates, len(coordinates))


@pytest.mark.parametrize("task_edges", [10_000, 60])
def test_components_of_chains_stars_and_random_edges(spark, settings, task_edges):
    settings(components.TASK_EDGES_SETTING, task_edges)
    rng = random.Random(2)
    shuffled_nodes = rng.sample(range(200), 200)
    edges = list(zip(shuffled_nodes, shuffled_nodes[1:], strict=False)) + [
        (n, n + 1) for n in range(200, 399)
    ]
    edges += [(499, n) for n in range(400, 499)] + [(5, 5), (200, 201)]
    edges += [(rng.randrange(500, 700), rng.randrange(500, 700)) for _ in range(90)]
    adjacency = np.eye(700, dtype=bool)
    adjacency[*np.transpose(edges)] = True
    components_df = components.with_components(
        spark.range(700).toDF("node"), make_df(spark, edges, "a bigint, b bigint")
    )
    assert collect_sorted_tuples(components_df) == list(
        enumerate(label_connected_components(adjacency | adjacency.T))
    )


def test_proximity_join(spark, places):
    locations_df = make_locations_df(spark, places)
    pairs_df = proximity.proximity_join(locations_df, locations_df, 80).select(
        "a.location_id", "b.location_id"
    )
    expected = np.argwhere(distances(places, places) <= 80).tolist()
    assert collect_sorted_tuples(pairs_df.toDF("a", "b")) == list(map(tuple, expected))


def test_nearby_pairs_are_unique_and_dense_cluster_spans_partitions(spark, places):
    skewed_points = places + generate_nearby_points(random.Random(1), 10, 10, 20, 600)
    pairs_df = proximity.find_nearby_pairs(make_locations_df(spark, skewed_points), 80)
    id_columns = "a.location_id", "b.location_id"
    actual = (
        pairs_df.select(least(*id_columns), greatest(*id_columns), spark_partition_id())
        .toPandas()
        .values
    )
    expected = np.argwhere(np.triu(distances(skewed_points, skewed_points) <= 80, 1))
    assert sorted(actual[:, :2].tolist()) == expected.tolist()
    assert np.bincount(actual[:, 2]).max() < len(actual) / 2


def test_nearby_pairs_are_limited_to_adjacent_periods(spark):
    locations_df = make_locations_df(spark, [(1.0, 2.0)] * 200)
    pairs_df = proximity.find_nearby_pairs(locations_df, 80, period=col("location_id"))
    assert collect_sorted_tuples(pairs_df, "a.location_id", "b.location_id") == [
        (n, n + 1) for n in range(199)
    ]


def test_proximity_components(spark, places):
    components_df = proximity.with_proximity_components(
        make_locations_df(spark, places), 50
    )
    assert collect_component_labels(components_df) == label_connected_components(
        distances(places, places) <= 50
    )


@pytest.mark.parametrize("bridged", [False, True])
def test_dense_lines_just_outside_radius_connect_only_when_bridged(spark, bridged):
    def make_diagonal_line(offset: float, positions: list[float]) -> list[tuple]:
        return [
            (
                (pos + offset) * DEGREES_PER_METRE / 2**0.5,
                (pos - offset) * DEGREES_PER_METRE / 2**0.5,
            )
            for pos in positions
        ]

    positions = np.linspace(0, 30, 600).tolist()
    coordinates = (
        make_diagonal_line(0, positions)
        + make_diagonal_line(50.2, positions)
        + (make_diagonal_line(49.99, [17.3]) if bridged else [])
    )
    labels = collect_component_labels(
        proximity.with_proximity_components(make_locations_df(spark, coordinates), 50)
    )
    assert labels == label_connected_components(
        distances(coordinates, coordinates) <= 50
    )
    assert len(set(labels)) == (1 if bridged else 2)


def test_proximity_components_with_steps(spark, places):
    steps = np.arange(len(places)) // 90
    adjacency = (distances(places, places) <= 90) & (
        np.abs(steps - steps[:, None]) <= 1
    )
    step_column = floor(col("location_id") / 90)
    components_df = proximity.with_proximity_components(
        make_locations_df(spark, places), 90, step_column
    )
    assert collect_component_labels(components_df) == label_connected_components(
        adjacency
    )


def test_nearest_points(spark, places):
    rng = random.Random(4)
    query_points = generate_nearby_points(
        rng, -33, -140, 900, 100
    ) + generate_nearby_points(rng, 0, 10, 160, 200)
    query_points += (
        generate_nearby_points(rng, 0, 10, 3, 50)
        + generate_nearby_points(rng, 0, 180, 300, 50)
        + [(90.0, -5.0)]
    )
    expected = []
    for query_point, distances_m in zip(
        query_points, distances(query_points, places), strict=True
    ):
        if candidates := [
            (int(distance + 0.5), location_id)
            for location_id, distance in enumerate(distances_m)
            if distance <= 100
        ]:
            expected.append((*query_point, *min(candidates)))
    nearest_df = proximity.find_nearest_points(
        make_locations_df(spark, query_points * 2),
        make_locations_df(spark, places),
        100,
    )
    assert collect_sorted_tuples(nearest_df) == sorted(expected)


def test_hotspots(spark, places):
    incident_counts = np.array(
        [1 + location_id % 4 for location_id in range(len(places))]
    )
    adjacency = distances(places, places) <= 60
    is_core = adjacency @ incident_counts >= 10
    labels = np.array(
        label_connected_components(adjacency & is_core & is_core[:, None])
    )
    expected = []
    for location_id, count in enumerate(incident_counts):
        hotspot_id = min(labels[adjacency[location_id] & is_core], default=None)
        role = (
            "core"
            if is_core[location_id]
            else "isolated" if hotspot_id is None else "border"
        )
        expected.append((location_id, count, role, hotspot_id))
    rows = [
        (int(location_id),)
        for location_id in np.repeat(np.arange(len(places)), incident_counts)
    ]
    incidents_df = make_df(spark, [*rows, (None,), (-1,)], "location_id bigint")
    assert (
        collect_sorted_tuples(
            find_incident_hotspots(incidents_df, make_locations_df(spark, places), 60)
        )
        == expected
    )
    assert {row[2] for row in expected} == {"core", "border", "isolated"}
