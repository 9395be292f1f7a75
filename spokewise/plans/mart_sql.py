"""DuckDB SQL equivalents of the `mart` plans."""

from spokewise.plans.ingest_sql import CITY_ROWS
from spokewise.plans.readings_sql import (
    HAS_KEYS,
    LATEST_READINGS,
    STATION_COLUMNS_SQL,
    RECEIVED_SECONDS,
    WINDOW_START,
    qualify_latest,
)

FEED_ORDER = "last_updated, record_id, feed, list_pos"

LATEST_PER_WINDOW = f"""
    SELECT {WINDOW_START} AS window_start, network_id, {STATION_COLUMNS_SQL}
    FROM station_readings WHERE {HAS_KEYS} {qualify_latest('station_id, window_start')}
"""

LATEST_PER_STATION = f"SELECT network_id, {STATION_COLUMNS_SQL} FROM {LATEST_READINGS}"

DAILY_AS_OF_SNAPSHOTS = f"""
    SELECT as_of, {STATION_COLUMNS_SQL}, as_of - last_updated AS age_seconds
    FROM station_readings
    JOIN generate_series(1709596800, 1710115200, 86400) AS midnights(as_of) ON {RECEIVED_SECONDS} < as_of
    WHERE {HAS_KEYS} {qualify_latest('as_of, station_id')}
"""

MERGED_STATIONS = f"""
    SELECT CASE WHEN NOT is_change THEN 'kept'
                WHEN count(*) OVER (PARTITION BY station_id) = 1 THEN 'inserted'
                ELSE 'updated' END AS action, {STATION_COLUMNS_SQL}
    FROM (SELECT false AS is_change, {STATION_COLUMNS_SQL} FROM {LATEST_READINGS}
          UNION ALL
          SELECT true, {STATION_COLUMNS_SQL} FROM ({CITY_ROWS})
          WHERE {HAS_KEYS} {qualify_latest('station_id', FEED_ORDER)})
    {qualify_latest('station_id', 'last_updated, is_change')}
"""
