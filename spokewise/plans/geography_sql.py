"""DuckDB reference queries for `geography`, comparing all station pairs in each network."""

from spokewise.plans.readings_sql import (
    HAS_KEYS,
    LATEST_READINGS,
    HAS_VALID_POSITION,
    qualify_latest,
)

_GEOLOCATED_STATIONS = f"SELECT * FROM {LATEST_READINGS} WHERE {HAS_VALID_POSITION}"

_HAVERSINE_METRES = """floor(0.5 + 2 * 6371000 * asin(sqrt(least(1,
    pow(sin(radians(b.latitude - a.latitude) / 2), 2)
    + cos(radians(a.latitude)) * cos(radians(b.latitude))
      * pow(sin(radians(b.longitude - a.longitude) / 2), 2)))))::BIGINT"""


def _reachability_ctes(stations_query: str, edge_condition: str) -> str:
    """Build the CTEs `s` (stations) and `reached` (all stations reachable from each `origin`)."""
    return f"""
    WITH RECURSIVE s AS ({stations_query}),
    links AS (
        SELECT a.station_id AS one, b.station_id AS other
        FROM s AS a JOIN s AS b USING (network_id) WHERE {edge_condition}),
    reached(origin, station_id) AS (
        SELECT station_id, station_id FROM s
        UNION SELECT origin, other FROM reached JOIN links ON one = station_id)"""


def _normalize_name(table_alias: str) -> str:
    return f"regexp_replace(trim(lower({table_alias}.name), ' '), ' +', ' ', 'g')"


NEAREST_BIKES = f"""
    WITH s AS ({_GEOLOCATED_STATIONS}),
    nearest AS (
        SELECT a.station_id, b.station_id AS nearest_station_id, {_HAVERSINE_METRES} AS distance_m,
               b.bikes_available AS nearest_bikes
        FROM s AS a JOIN s AS b USING (network_id)
        WHERE a.station_id != b.station_id AND b.is_renting AND b.bikes_available > 0
          AND distance_m <= 2000
        QUALIFY row_number() OVER (PARTITION BY a.station_id ORDER BY distance_m, b.station_id) = 1)
    SELECT station_id, network_id, bikes_available, nearest_station_id, distance_m, nearest_bikes
    FROM s LEFT JOIN nearest USING (station_id)
"""

WALKABLE_AREAS = f"""
    {_reachability_ctes(_GEOLOCATED_STATIONS, f'{_HAVERSINE_METRES} <= 300')}
    SELECT origin AS station_id, network_id, min(s.station_id) AS area_id,
           count(*) AS area_stations, sum(greatest(bikes_available, 0))::BIGINT AS area_bikes
    FROM reached JOIN s USING (station_id) GROUP BY origin, network_id
"""

_LATEST_STATION_ATTRIBUTES = f"""
    SELECT * FROM station_readings
    WHERE {HAS_KEYS} AND name IS NOT NULL AND {HAS_VALID_POSITION} {qualify_latest('station_id')}
"""
_SAME_STATION = (
    f"{_HAVERSINE_METRES} <= 50 AND {_normalize_name('a')} = {_normalize_name('b')}"
)

STATION_IDENTITIES = f"""
    {_reachability_ctes(_LATEST_STATION_ATTRIBUTES, _SAME_STATION)}
    SELECT origin AS station_id,
           last(s.station_id ORDER BY last_updated, reading_id) AS current_station_id,
           count(*) AS group_size
    FROM reached JOIN s USING (station_id) GROUP BY origin
"""
