"""Brute-force geospatial reference implementations that compare all pairs. Small inputs only."""

import math
from itertools import combinations, permutations


def haversine_metres(a: dict, b: dict) -> int:
    def to_unit_vector(row: dict) -> tuple[float, float, float]:
        lat = math.radians(row["latitude"])
        lon = math.radians(row["longitude"])
        return (
            math.cos(lat) * math.cos(lon),
            math.cos(lat) * math.sin(lon),
            math.sin(lat),
        )

    half_chord = min(math.dist(to_unit_vector(a), to_unit_vector(b)) / 2, 1)
    return math.floor(2 * 6_371_000 * math.asin(half_chord) + 0.5)


def mean(vectors: list[list[float]]) -> list[float]:
    return [sum(values) / len(values) for values in zip(*vectors)]


def _is_within_radius(a: dict, b: dict, radius: int) -> bool:
    return a["network_id"] == b["network_id"] and haversine_metres(a, b) <= radius


def nearest(origin: dict, candidates: list[dict], radius: int) -> tuple:
    others = (c for c in candidates if c["station_id"] != origin["station_id"])
    matches = (
        (haversine_metres(origin, c), c["station_id"])
        for c in others
        if _is_within_radius(origin, c, radius)
    )
    return min(matches, default=(None, None))


def find_connected_stations(stations: list[dict], radius: int) -> set[frozenset[str]]:
    components = {row["station_id"]: frozenset([row["station_id"]]) for row in stations}
    for a, b in combinations(stations, 2):
        if _is_within_radius(a, b, radius):
            merged = components[a["station_id"]] | components[b["station_id"]]
            components.update(dict.fromkeys(merged, merged))
    return set(components.values())


def moves(stations: list[dict]) -> list[tuple]:
    surplus = {}
    for row in stations:
        bikes = row["bikes_available"]
        docks = row["docks_available"]
        surplus[row["station_id"]] = bikes - (bikes + docks) // 2
    pairs = sorted(
        (haversine_metres(a, b), a["station_id"], b["station_id"], a["network_id"])
        for a, b in permutations(stations, 2)
        if _is_within_radius(a, b, 2_000)
    )
    plan = []
    for distance, source_id, target_id, network_id in pairs:
        if (bikes := min(surplus[source_id], -surplus[target_id])) > 0:
            surplus[source_id] -= bikes
            surplus[target_id] += bikes
            plan.append((network_id, source_id, target_id, bikes, distance))
    return sorted(plan)
