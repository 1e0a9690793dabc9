"""Test spatial joins and the operators built on them against brute-force pairwise comparisons."""

import math
import random

import pytest

from hazeline.operators import coverage
from hazeline.operators.graph import find_connected_components
from hazeline.session import settings
from tests.support import make_df, collect_tuples

POINTS_SCHEMA = "latitude double, longitude double"
STATIONS_SCHEMA = f"station string, {POINTS_SCHEMA}"
CENTRES = [(10.0, 20.0), (0.0, 0.0), (-16.5, 180.0), (90.0, 0.0)]


def reference_distance_km(point_a, point_b):
    """Compute the great-circle distance from unit vectors, independently of the formula under test."""

    def to_unit_vector(latitude, longitude):
        lat_rad = math.radians(latitude)
        lon_rad = math.radians(longitude)
        return (
            math.cos(lat_rad) * math.cos(lon_rad),
            math.cos(lat_rad) * math.sin(lon_rad),
            math.sin(lat_rad),
        )

    a = to_unit_vector(*point_a)
    b = to_unit_vector(*point_b)
    return round(
        2
        * 6371.0088
        * math.atan2(math.dist(a, b), math.dist(a, [-component for component in b])),
        2,
    )


def generate_random_positions(seed, count, std_devs):
    rng = random.Random(seed)
    positions = []
    for _ in range(count):
        (latitude, longitude), std_dev = rng.choice(CENTRES), rng.choice(std_devs)
        latitude = max(-90.0, min(90.0, rng.gauss(latitude, std_dev)))
        positions.append((latitude, (rng.gauss(longitude, std_dev) + 180) % 360 - 180))
    return positions


@pytest.fixture(scope="module")
def sites():
    return {
        f"s{index:03d}": position
        for index, position in enumerate(
            generate_random_positions(1, 900, (0, 1e-5, 0.01, 0.1, 30))
        )
    }


@pytest.fixture(scope="module")
def points():
    return sorted(
        {
            *generate_random_positions(2, 150, (0, 1e-4, 0.05, 1, 80)),
            (-10.0, -160.0),
            (-90.0, 0.0),
        }
    )


def create_stations_df(spark, sites):
    return make_df(
        spark, STATIONS_SCHEMA, [(name, *position) for name, position in sites.items()]
    )


def find_nearest_brute_force(points, sites, k, radius_km):
    def rank_sites_by_distance(point):
        return sorted(
            (reference_distance_km(point, position), name)
            for name, position in sites.items()
        )

    return [
        (*point, rank, name, distance)
        for point in points
        for rank, (distance, name) in enumerate(rank_sites_by_distance(point)[:k], 1)
        if distance < radius_km
    ]


def test_finds_connected_components_of_long_shuffled_path_and_cycle(spark):
    path_nodes = random.Random(4).sample(range(10, 210), 200)
    edges = [*zip(path_nodes, path_nodes[1:]), (1, 2), (2, 3), (3, 1), (2, 1), (5, 5)]
    components_df = find_connected_components(
        make_df(spark, "node bigint, other bigint", edges)
    )
    assert collect_tuples(components_df) == [(2, 1), (3, 1)] + [
        (node, 10) for node in range(11, 210)
    ]


def test_coverage_clusters_group_transitively_connected_stations(spark):
    sites = {
        f"s{index:03d}": position
        for index, position in enumerate(
            generate_random_positions(7, 400, (0, 0.02, 0.25, 0.25))
        )
    }
    adjacency = {
        name: {
            other
            for other in sites
            if reference_distance_km(sites[name], sites[other]) < 10
        }
        for name in sites
    }
    expected = []
    for name in sites:
        cluster, frontier = set(), {name}
        while frontier:
            cluster |= frontier
            frontier = (
                set().union(*(adjacency[member] for member in frontier)) - cluster
            )
        expected.append((name, min(cluster), len(cluster), len(adjacency[name]) - 1))
    assert (
        collect_tuples(coverage.coverage_clusters(create_stations_df(spark, sites)))
        == expected
    )


@pytest.mark.parametrize("stations", [{}, {"Alder": (10.0, 20.0)}])
def test_new_monitor_sites_match_greedy_max_coverage(spark, stations):
    requests = generate_random_positions(8, 300, (0, 0.15, 0.4))
    uncovered_requests = [
        point
        for point in requests
        if all(
            reference_distance_km(point, position) >= 25
            for position in stations.values()
        )
    ]
    candidates = sorted(
        {
            tuple(math.floor(degrees * 4) / 4 for degrees in point)
            for point in uncovered_requests
        }
    )
    expected = []
    for pick_no in range(1, 7):
        site = max(
            candidates,
            key=lambda candidate: sum(
                reference_distance_km(candidate, point) < 25
                for point in uncovered_requests
            ),
        )
        remaining_requests = [
            point
            for point in uncovered_requests
            if reference_distance_km(site, point) >= 25
        ]
        expected.append(
            (
                pick_no,
                *site,
                len(uncovered_requests) - len(remaining_requests),
                len(remaining_requests),
            )
        )
        uncovered_requests = remaining_requests
    requests_df = make_df(
        spark, POINTS_SCHEMA, [*requests, (None, 1.0), (math.nan, 1.0), (91.0, 1.0)]
    )
    assert (
        collect_tuples(
            coverage.select_new_monitor_sites(
                requests_df, create_stations_df(spark, stations), 6
            )
        )
        == expected
    )


def test_site_selection_stops_when_no_candidate_adds_coverage(spark):
    # The second request lies in the far corner of its grid cell, over 25 km from that cell's candidate site.
    requests_df = make_df(spark, POINTS_SCHEMA, [(40.01, 40.01), (0.24, 0.24)])
    assert collect_tuples(
        coverage.select_new_monitor_sites(
            requests_df, create_stations_df(spark, {}), 10
        )
    ) == [(1, 40.0, 40.0, 1, 1)]
