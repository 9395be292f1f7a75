"""DuckDB reference queries for `feed_health`."""

from spokewise.plans.ingest_sql import (
    CITY_ROWS,
    NETWORK_ENTRIES,
    POLLED_DOCUMENTS,
    documents,
    extract_integer,
    string,
)
from spokewise.plans.readings_sql import (
    HAS_KEYS,
    RECEIVED_SECONDS,
    floor_to_multiple,
    epoch_millis,
    epoch_seconds,
)

_ACCEPTED_POLLS = f"""(
    SELECT feed, record_id, data_time, {string('doc', 'payload.network.id')} AS network_id,
           {extract_integer('doc', 'metadata.ingestion_time')} AS polled
    FROM {documents('coast', 'inland')}
    JOIN (SELECT feed, record_id, max(last_updated) AS data_time
          FROM {NETWORK_ENTRIES} WHERE reason IS NULL GROUP BY ALL) USING (feed, record_id)
    WHERE network_id IS NOT NULL AND polled IS NOT NULL
)"""

OUTAGES = f"""
    SELECT feed, network_id, polled AS last_before_ms, later AS first_after_ms,
           (later - polled + 5000) // 10000 - 1 AS missed_polls
    FROM (SELECT *, lead(polled) OVER (PARTITION BY feed, network_id ORDER BY polled) AS later
          FROM {_ACCEPTED_POLLS})
    WHERE later - polled > 35000
"""

FROZEN_RUNS = f"""
    WITH polls AS (
        SELECT feed, network_id, polled, arg_min(data_time, record_id) AS data_time
        FROM {_ACCEPTED_POLLS} WHERE data_time IS NOT NULL GROUP BY feed, network_id, polled),
    islands AS (
        SELECT *, row_number() OVER (PARTITION BY feed, network_id ORDER BY polled)
                  - row_number() OVER (PARTITION BY feed, network_id, data_time ORDER BY polled)
                  AS island
        FROM polls)
    SELECT feed, network_id, min(polled) AS first_ms, max(polled) AS last_ms, data_time,
           count(*) AS polls
    FROM islands GROUP BY feed, network_id, data_time, island
    HAVING last_ms - first_ms > 60000
"""

VOLUME_AND_LAG = f"""
    SELECT feed, minute_start, count(*) AS messages, sum(bytes)::BIGINT AS payload_bytes,
           max(bytes) AS largest_bytes, count(lag_ms) AS timed_messages,
           list(lag_ms ORDER BY lag_ms NULLS LAST)[(count(lag_ms) + 1) // 2] AS median_lag_ms,
           max(lag_ms) AS max_lag_ms
    FROM (SELECT feed, {floor_to_multiple(RECEIVED_SECONDS, 60)} AS minute_start,
                 coalesce(strlen(raw_payload), 0) AS bytes,
                 {epoch_millis('received_at')} - {extract_integer('doc', 'metadata.ingestion_time')} AS lag_ms
          FROM {POLLED_DOCUMENTS})
    GROUP BY feed, minute_start
"""

SCHEMA_PROFILE = f"""
    WITH entries AS (
        SELECT feed, received_at,
               unnest(json_extract(doc, '$.payload.data.stations[*]')
                      || json_extract(doc, '$.payload.network.stations[*]')) AS entry
        FROM {POLLED_DOCUMENTS}),
    objects AS (
        SELECT feed, received_at, '' AS prefix, entry AS object FROM entries
        UNION ALL
        SELECT feed, received_at, 'extra.', json_extract(entry, '$.extra') FROM entries),
    members AS (
        SELECT feed, received_at, prefix || unnest(json_keys(object)) AS field,
               unnest(json_type(object, '$.*')) AS kind
        FROM objects WHERE json_type(object) = 'OBJECT')
    SELECT feed, field,
           CASE WHEN kind = 'VARCHAR' THEN 'string'
                WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
                ELSE lower(kind) END AS json_type,
           count(*) AS entries, min(received_at) AS first_seen, max(received_at) AS last_seen
    FROM members GROUP BY ALL
"""

LAGGING_STATIONS = f"""
    WITH stations AS (
        SELECT feed, station_id, max(last_updated) AS last_updated, max(received_at) AS last_listed
        FROM ({CITY_ROWS}) WHERE {HAS_KEYS} GROUP BY feed, station_id),
    medians AS (
        SELECT feed, list(last_updated ORDER BY last_updated)[(count(*) + 1) // 2] AS middle
        FROM stations GROUP BY feed)
    SELECT feed, station_id, last_updated, middle - last_updated AS behind_seconds, last_listed
    FROM stations JOIN medians USING (feed) WHERE behind_seconds > 600
"""

POLL_OUTCOMES = f"""
    SELECT producer_id, {floor_to_multiple(epoch_seconds('polled_at'), 600)} AS window_start, count(*) AS polls,
           count(*) FILTER (http_status IS NULL) AS timeouts,
           count(*) FILTER (NOT answered) AS error_statuses,
           count(*) FILTER (answered AND json_valid(body) IS NOT TRUE) AS broken_bodies,
           count(*) FILTER (answered AND content_length != coalesce(strlen(body), 0))
               AS wrong_lengths
    FROM (SELECT *, http_status >= 200 AND http_status < 400 AS answered FROM poll_responses)
    GROUP BY ALL
"""
