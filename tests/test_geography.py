"""Compare neighbour searches and graph operators with brute force, including dense-input paths."""

from collections import defaultdict
from random import Random

import pytest

from spokewise.operators.graphs import connected_components
from spokewise.operators.proximity import (
    estimate_candidate_pairs,
    find_pairs_within_radius,
    with_spatial_component,
    with_nearest,
)
from spokewise.plans.geography import resolve_station_identities
from spokewise.plans.rebalancing import plan_moves
from tests import brute_force
from tests.compare import sorted_rows
from tests.samples import make_df, reading, readings


def scattered_stations(count: int, seed: int) -> list[dict]:
    """Generate stations in a town, on the date line and near a pole, some clustered or co-located."""
    rng, stations = Random(seed), []
    for i in range(count):
        latitude, longitude = rng.choice(
            ((48.25, 11.5), (48.25, 11.5), (-17, 180), (89.97, 0))
        )
        jitter = rng.choice((0, 0, 0.000004, 0.0005, 0.005, 0.03))
        overrides = {
            "network_id": rng.choice(("north", "north", "south")),
            "latitude": latitude + rng.uniform(-jitter, jitter),
            "longitude": (longitude + rng.uniform(-jitter, jitter) + 180) % 360 - 180,
            "docks_available": rng.randrange(20),
        }
        stations.append(reading(i, f"{rng.randrange(999)}-{i}", 0, rng.randrange(20)))
        stations[-1].update(overrides)
    return stations


def collect_groups(members: list[tuple]) -> set[frozenset]:
    groups = defaultdict(set)
    for member, *group_key in members:
        groups[tuple(group_key)].add(member)
    return set(map(frozenset, groups.values()))


def test_nearest_neighbour_matches_brute_force():
    stations = scattered_stations(300, seed=1)
    candidates = stations[::3]
    actual_df = with_nearest(
        readings(stations), readings(candidates), ["network_id"], "station_id", 900
    )
    assert sorted_rows(
        actual_df, "station_id", "distance_m", "nearest.station_id"
    ) == sorted(
        (row["station_id"], *brute_force.nearest(row, candidates, 900))
        for row in stations
    )


@pytest.mark.parametrize("edges_per_task", [1_000_000, 5])
def test_spatial_components_match_brute_force(edges_per_task):
    stations = scattered_stations(300, seed=2)
    actual_df = with_spatial_component(
        readings(stations), ["network_id"], 300, edges_per_task
    )
    members = sorted_rows(actual_df, "station_id", "network_id", "component")
    assert collect_groups(members) == brute_force.find_connected_stations(stations, 300)


def test_connected_components_handles_chains_exceeding_task_limit():
    edges = [("g", node, node + 1) for node in range(999) if node != 399]
    edges_df = make_df("part string, one bigint, other bigint", edges)
    members = sorted_rows(
        connected_components(edges_df, ["part"], edges_per_task=100),
        "node",
        "component",
    )
    assert collect_groups(members) == {
        frozenset(range(400)),
        frozenset(range(400, 1_000)),
    }


def stations_and_depots(count: int) -> list[dict]:
    """Generate scattered stations plus three dense depots, two of them equidistant from the third."""
    rng = Random(4)
    stations = scattered_stations(count, seed=3)
    for i in range(30):
        lat_offset = i % 3 - 1
        bikes = rng.randrange(9) if lat_offset else rng.randrange(12, 40)
        stations.append(
            reading(i, f"d{i}", bikes=bikes, latitude=30 + lat_offset / 1_000)
        )
    return stations


@pytest.mark.parametrize(
    "rows_per_task", [1_000_000, 200], ids=["at once", "in stages"]
)
def test_plan_moves_matches_sequential_greedy_plan(rows_per_task):
    stations = stations_and_depots(300)
    actual_df = plan_moves(readings(stations), rows_per_task=rows_per_task)
    assert sorted_rows(actual_df) == brute_force.moves(stations)


def test_plan_moves_matches_brute_force_when_network_exceeds_task_limit():
    stations = stations_and_depots(60)
    actual_df = plan_moves(readings(stations), radii=[2_000], rows_per_task=45)
    assert sorted_rows(actual_df) == brute_force.moves(stations)


def two_dense_clusters(cluster_size: int) -> list[dict]:
    """Generate surplus and deficit clusters of distinct points, a few metres wide and 56 m apart."""
    rng = Random(5)
    return [
        reading(i, f"station-{i:06}", bikes=i % 2 * 10 + rng.randrange(2, 9))
        | {"latitude": 48 + i % 2 * 0.0005 + rng.uniform(0, 0.00003)}
        | {"longitude": 11 + rng.uniform(0, 0.00003)}
        for i in range(2 * cluster_size)
    ]


def test_candidate_pair_estimate_is_upper_bound():
    stations_df = readings(two_dense_clusters(50))
    join_sides = stations_df.filter("reading_id % 2 = 0"), stations_df.filter(
        "reading_id % 2 = 1"
    )
    for radius, upper_bound in estimate_candidate_pairs(
        *join_sides, ["network_id"], [15, 55, 60, 2_000]
    ).items():
        assert (
            find_pairs_within_radius(*join_sides, ["network_id"], radius).count()
            <= upper_bound
            <= 50 * 50
        )


def test_plan_moves_is_exact_for_dense_clusters_without_materializing_all_pairs():
    assert sorted_rows(
        plan_moves(readings(two_dense_clusters(200)))
    ) == brute_force.moves(two_dense_clusters(200))
    stations = two_dense_clusters(20_000)
    imbalances = [
        row["bikes_available"] - (row["bikes_available"] + 10) // 2 for row in stations
    ]
    movable_bikes = min(
        sum(max(sign * imbalance, 0) for imbalance in imbalances) for sign in (1, -1)
    )
    assert sorted_rows(plan_moves(readings(stations)).groupBy().sum("bikes")) == [
        (movable_bikes,)
    ]


def test_identity_resolution_transitively_links_nearby_stations_with_same_name():
    rows = [
        reading(1, "old", second=1, name="Mill Quay"),
        reading(2, "between", second=3, name=" MILL  quay", latitude=48.2504),
        reading(3, "new", second=2, name="mill quay ", latitude=48.2508),
        reading(4, "far", name="Mill Quay", latitude=48.26),
        reading(5, "other", name="Mill Quáy"),
    ]
    assert sorted_rows(resolve_station_identities(readings(rows))) == [
        ("between", "between", 3),
        ("far", "far", 1),
        ("new", "between", 3),
        ("old", "between", 3),
        ("other", "other", 1),
    ]
