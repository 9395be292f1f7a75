"""DuckDB reference queries for `availability`."""

from spokewise.plans.mart_sql import LATEST_PER_WINDOW
from spokewise.plans.readings_sql import (
    HAS_KEYS,
    LATEST_READINGS,
    DEDUPE_PER_SECOND,
    HAS_VALID_POSITION,
    HAS_VALID_COUNTS,
    STATE_COLUMNS_SQL,
    WINDOW_START,
    day,
    floor_to_multiple,
    qualify_latest,
)

_STATION_WINDOW = "(PARTITION BY station_id ORDER BY last_updated)"

FORWARD_FILLED_SERIES = f"""
    SELECT station_id, shown_in AS window_start, network_id, {STATE_COLUMNS_SQL}, last_updated,
           shown_in > reported_in AS carried
    FROM (SELECT * RENAME (window_start AS reported_in),
                 window_start + 600 * unnest(range(7)) AS shown_in
          FROM ({LATEST_PER_WINDOW}))
    {qualify_latest('station_id, shown_in', 'last_updated')}
"""

NETWORK_TOTALS = f"""
    SELECT network_id, window_start, count(*) AS stations,
           sum(if(is_renting AND bikes_available > 0, bikes_available, 0))::BIGINT
               AS rentable_bikes,
           sum(if(is_returning AND docks_available > 0, docks_available, 0))::BIGINT AS open_docks,
           count(*) FILTER (bikes_available = 0) AS empty_stations,
           count(*) FILTER (docks_available = 0) AS full_stations
    FROM ({FORWARD_FILLED_SERIES}) GROUP BY ALL
"""

HOURLY_PROFILE = f"""
    SELECT station_id, isodow({day('last_updated')}) > 5 AS weekend,
           ((last_updated - {floor_to_multiple('last_updated', 86_400)}) // 3600)::INTEGER AS hour_of_day,
           count(*) AS windows, avg(bikes_available) AS mean_bikes,
           list(bikes_available ORDER BY bikes_available)[(count(*) + 1) // 2] AS median_bikes,
           avg((bikes_available = 0)::INTEGER) AS empty_share
    FROM (SELECT * FROM station_readings WHERE {HAS_KEYS} AND bikes_available >= 0
          {qualify_latest(f'station_id, {WINDOW_START}')})
    GROUP BY station_id, weekend, hour_of_day
"""

SHORTAGES = f"""
    WITH states AS (
        SELECT station_id, last_updated,
               CASE WHEN bikes_available = 0 THEN 'empty'
                    WHEN docks_available = 0 THEN 'full' ELSE 'normal' END AS state
        FROM station_readings WHERE {HAS_KEYS} AND {HAS_VALID_COUNTS} {DEDUPE_PER_SECOND}),
    islands AS (
        SELECT *, lead(last_updated) OVER {_STATION_WINDOW} AS later,
               row_number() OVER {_STATION_WINDOW}
               - row_number() OVER (PARTITION BY station_id, state ORDER BY last_updated) AS island
        FROM states)
    SELECT station_id, state, min(last_updated) AS began,
           last(later ORDER BY last_updated) AS ended, ended - began AS duration_seconds,
           count(*) AS readings
    FROM islands WHERE state != 'normal' GROUP BY station_id, state, island
"""

SERVICE_LEVELS = f"""
    WITH spans AS (
        SELECT *, least(lead(last_updated) OVER {_STATION_WINDOW}, last_updated + 3600) AS held_until
        FROM (SELECT * FROM station_readings WHERE {HAS_KEYS} {DEDUPE_PER_SECOND})),
    parts AS (
        SELECT *, least(held_until, midnight + 86400) - greatest(last_updated, midnight) AS held
        FROM (SELECT *, {floor_to_multiple('last_updated', 86_400)} + unnest([0, 86400]) AS midnight
              FROM spans))
    SELECT station_id, {day('midnight')} AS event_day, sum(held)::BIGINT AS covered_seconds,
           sum(if(is_renting AND bikes_available > 0, held, 0))::BIGINT AS rentable_seconds,
           sum(if(is_returning AND docks_available > 0, held, 0))::BIGINT AS returnable_seconds
    FROM parts WHERE held > 0 GROUP BY ALL
"""

DAILY_FLOWS = f"""
    WITH steps AS (
        SELECT *, bikes_available - lag(bikes_available) OVER {_STATION_WINDOW} AS change
        FROM (SELECT * FROM station_readings
              WHERE {HAS_KEYS} AND bikes_available >= 0 {DEDUPE_PER_SECOND})
        QUALIFY last_updated - lag(last_updated) OVER {_STATION_WINDOW} <= 3600)
    SELECT station_id, {day('last_updated')} AS event_day,
           sum(if(change BETWEEN -7 AND -1, -change, 0))::BIGINT AS pickups,
           sum(if(change BETWEEN 1 AND 7, change, 0))::BIGINT AS dropoffs,
           sum(if(change <= -8, -change, 0))::BIGINT AS van_removed,
           sum(if(change >= 8, change, 0))::BIGINT AS van_added
    FROM steps GROUP BY ALL
"""

BUSIEST_STATIONS = f"""
    SELECT network_id,
           row_number() OVER (PARTITION BY network_id ORDER BY movements DESC, station_id)::INTEGER
               AS place,
           station_id, movements
    FROM (SELECT station_id, sum(pickups + dropoffs)::BIGINT AS movements
          FROM ({DAILY_FLOWS}) GROUP BY station_id)
    JOIN {LATEST_READINGS} USING (station_id)
    WHERE movements > 0 QUALIFY place <= 10
"""

MAP_CELLS = f"""
    SELECT hour_start, floor(latitude * 100)::INTEGER AS cell_y,
           floor(longitude * 100)::INTEGER AS cell_x, count(*) AS stations,
           sum(bikes_available)::BIGINT AS bikes, sum(docks_available)::BIGINT AS docks,
           bikes / nullif(bikes + docks, 0) AS fill_ratio
    FROM (SELECT *, {floor_to_multiple('last_updated', 3_600)} AS hour_start FROM station_readings
          WHERE {HAS_KEYS} AND {HAS_VALID_COUNTS} AND {HAS_VALID_POSITION}
          {qualify_latest('station_id, hour_start')})
    GROUP BY hour_start, cell_y, cell_x
"""
