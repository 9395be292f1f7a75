"""DuckDB reference queries for `enrichment`."""

from spokewise.plans.ingest_sql import INFORMATION_ROWS, STATUS_ROWS
from spokewise.plans.readings_sql import (
    RECEIVED_SECONDS,
    STATE_COLUMNS_SQL,
    floor_to_multiple,
    qualify_latest,
)

_FEED_CTES = f"WITH s AS ({STATUS_ROWS}), i AS ({INFORMATION_ROWS})"
_INTERVAL_JOIN_CONDITION = (
    "s.station_id = i.station_id AND s.last_updated - i.last_updated BETWEEN 0 AND 90"
)

STATUS_LEFT_JOIN_INFORMATION = f"""
    {_FEED_CTES}
    SELECT s.record_id AS status_record_id, s.list_pos AS status_pos,
           i.record_id AS info_record_id, i.list_pos AS info_pos, s.station_id, {STATE_COLUMNS_SQL},
           s.last_updated, name, latitude, longitude, i.last_updated AS info_last_updated
    FROM s LEFT JOIN i ON {_INTERVAL_JOIN_CONDITION}
"""

NAMED_PAIRS = f"SELECT * FROM ({STATUS_LEFT_JOIN_INFORMATION}) WHERE name IS NOT NULL"

JOIN_COVERAGE = f"""
    {_FEED_CTES}
    SELECT station_id, count(*) AS status_rows, count(*) FILTER (in_time) AS matched_rows,
           bool_or(known) AS described,
           max(last_updated) - max(last_updated) FILTER (in_time) AS behind_seconds
    FROM (SELECT *, EXISTS (FROM i WHERE name IS NOT NULL AND {_INTERVAL_JOIN_CONDITION}) AS in_time,
                 EXISTS (FROM i WHERE name IS NOT NULL AND i.station_id = s.station_id) AS known
          FROM s WHERE station_id IS NOT NULL)
    GROUP BY station_id
"""

STATUS_WITH_LAST_KNOWN_LOCATION = f"""
    {_FEED_CTES}
    SELECT s.record_id, s.list_pos, s.station_id, {STATE_COLUMNS_SQL}, s.last_updated, name, latitude,
           longitude, s.last_updated - i.last_updated AS info_age_seconds
    FROM s LEFT JOIN i
      ON s.station_id = i.station_id AND name IS NOT NULL AND i.last_updated <= s.last_updated
    {qualify_latest('s.record_id, s.list_pos', 'i.last_updated, i.record_id, i.list_pos')}
"""

LATE_ROW_COUNTS = f"""
    {_FEED_CTES}, arrivals AS (
        SELECT 'status' AS feed, received_at, last_updated
        FROM s JOIN status_messages USING (record_id)
        UNION ALL
        SELECT 'info', received_at, last_updated FROM i JOIN info_messages USING (record_id)
    ), delays AS (
        SELECT feed, max(last_updated) OVER (
                   PARTITION BY feed ORDER BY {floor_to_multiple(RECEIVED_SECONDS, 10)}
                   RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - last_updated AS behind
        FROM arrivals)
    SELECT feed, allowance_seconds, count(*) AS station_rows,
           count(*) FILTER (behind > allowance_seconds) AS late_rows,
           late_rows / station_rows AS late_share
    FROM (SELECT *, unnest([10, 30, 90, 300, 600, 1800]) AS allowance_seconds FROM delays)
    GROUP BY feed, allowance_seconds
"""
