"""DuckDB reference queries for `history`."""

from spokewise.plans.readings_sql import (
    DISTINCT_READINGS,
    HAS_KEYS,
    STATION_COLUMNS_SQL,
    DEDUPE_PER_SECOND,
    HAS_VALID_POSITION,
    RECEIVED_SECONDS,
    STATE_COLUMNS_SQL,
    WINDOW_START,
    floor_to_multiple,
)

SINGLE_STATION_READINGS = f"""
    SELECT DISTINCT reading_id, received_at, {STATION_COLUMNS_SQL} FROM station_readings WHERE station_id = '41'
"""

LOCATION_VERSIONS = f"""
    WITH described AS (
        SELECT * FROM station_readings
        WHERE {HAS_KEYS} AND name IS NOT NULL AND {HAS_VALID_POSITION} {DEDUPE_PER_SECOND}),
    changes AS (
        SELECT * FROM described
        QUALIFY (name, latitude, longitude) IS DISTINCT FROM
            lag((name, latitude, longitude)) OVER (PARTITION BY station_id ORDER BY last_updated))
    SELECT station_id, (row_number() OVER station)::INTEGER AS version, name, latitude, longitude,
           last_updated AS valid_from, lead(last_updated) OVER station AS valid_to
    FROM changes WINDOW station AS (PARTITION BY station_id ORDER BY last_updated)
"""

CONFLICTS = f"""
    SELECT station_id, last_updated, count(DISTINCT reading_id) AS readings,
           count(DISTINCT ({STATE_COLUMNS_SQL})) AS states, max(reading_id) AS winner_reading_id,
           min(bikes_available) AS min_bikes, max(bikes_available) AS max_bikes
    FROM station_readings WHERE {HAS_KEYS} GROUP BY station_id, last_updated HAVING states > 1
"""

LATE_ARRIVALS = f"""
    WITH timed AS (
        SELECT *, max(last_updated) OVER (
                   ORDER BY {floor_to_multiple(RECEIVED_SECONDS, 60)}
                   RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 600 AS horizon
        FROM {DISTINCT_READINGS} WHERE last_updated IS NOT NULL)
    SELECT reading_id, network_id, station_id, last_updated, horizon - last_updated AS seconds_late,
           {WINDOW_START} + 600 <= horizon AS window_closed
    FROM timed WHERE last_updated < horizon
"""
