"""DuckDB reference queries for each stream's expected output after it consumes the stored tables."""

from spokewise.plans.archive_sql import ARCHIVE_DATE
from spokewise.plans.enrichment_sql import NAMED_PAIRS, STATUS_LEFT_JOIN_INFORMATION
from spokewise.plans.ingest_sql import (
    CITY_ROWS,
    ENVELOPED_POLLS,
    FLAT_ROWS,
    INFORMATION_ROWS,
    NETWORK_ROWS,
    POLLED_DOCUMENTS,
    REJECTED_MESSAGES,
    STATUS_ROWS,
    documents,
)
from spokewise.plans.mart_sql import FEED_ORDER
from spokewise.plans.quality_sql import SNAPSHOT_ROWS
from spokewise.plans.readings_sql import (
    DISTINCT_READINGS,
    HAS_KEYS,
    STATION_COLUMNS_SQL,
    RECEIVED_SECONDS,
    HAS_VALID_COUNTS,
    STATE_COLUMNS_SQL,
    WINDOW_START,
    day,
    floor_to_multiple,
    qualify_latest,
    epoch_seconds,
)

_PAIR_ORDER = "last_updated, status_record_id, status_pos, info_last_updated, info_record_id, info_pos"

_DELIVERED = f"""
    SELECT *, {day(RECEIVED_SECONDS)} AS delivery_day, {WINDOW_START} AS window_start
    FROM station_readings WHERE {HAS_KEYS}
"""

RAW_ARCHIVE = f"""
    SELECT feed, record_id, {ARCHIVE_DATE} AS date, raw_payload FROM {POLLED_DOCUMENTS}
"""

ALL_STATUS_PAIRED = STATUS_LEFT_JOIN_INFORMATION

ENRICHED_STATIONS = f"""
    SELECT station_id, {STATE_COLUMNS_SQL}, last_updated, name, latitude, longitude
    FROM ({NAMED_PAIRS}) {qualify_latest('station_id', _PAIR_ORDER)}
"""

MART_PER_WINDOW = f"""
    SELECT {WINDOW_START} AS window_start, {STATION_COLUMNS_SQL}
    FROM ({CITY_ROWS}) WHERE {HAS_KEYS} {qualify_latest('station_id, window_start', FEED_ORDER)}
"""

MART_PER_STATION = f"""
    SELECT feed, {STATION_COLUMNS_SQL}
    FROM (SELECT 'enriched' AS feed, * FROM ({ENRICHED_STATIONS}) UNION ALL BY NAME {NETWORK_ROWS})
    WHERE station_id IS NOT NULL
    {qualify_latest('station_id', 'last_updated, feed, record_id, list_pos')}
"""

CHANGED_WINDOWS = f"""
    WITH delivered AS ({_DELIVERED})
    SELECT touched.delivery_day, window_start, {STATION_COLUMNS_SQL}
    FROM (SELECT DISTINCT delivery_day, station_id, window_start FROM delivered) AS touched
    JOIN delivered USING (station_id, window_start)
    WHERE delivered.delivery_day <= touched.delivery_day
    {qualify_latest('touched.delivery_day, station_id, window_start')}
"""

CLOSED_WINDOWS = f"""
    WITH judged AS (
        SELECT *, max(last_updated) OVER () - 600 AS final_horizon,
               max(last_updated) OVER (
                   ORDER BY delivery_day
                   RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 DAY PRECEDING) - 600 AS horizon
        FROM ({_DELIVERED}))
    SELECT window_start, {STATION_COLUMNS_SQL},
           count(*) OVER (PARTITION BY station_id, window_start) AS accepted_rows
    FROM judged
    WHERE (horizon IS NULL OR window_start + 600 > horizon) AND window_start + 600 <= final_horizon
    {qualify_latest('station_id, window_start')}
"""

LATEST_FROM_CSV = f"""
    SELECT {WINDOW_START} AS window_start, {STATION_COLUMNS_SQL} FROM ({SNAPSHOT_ROWS}) WHERE {HAS_KEYS}
    {qualify_latest('station_id, window_start', f'last_updated, {STATE_COLUMNS_SQL}, name, latitude, longitude')}
"""

DISTINCT_REPORTS = (
    f"SELECT DISTINCT {STATION_COLUMNS_SQL} FROM ({FLAT_ROWS}) WHERE {HAS_KEYS}"
)

STATE_CHANGES = f"""
    WITH accepted AS (
        SELECT *, CASE WHEN NOT is_renting OR NOT is_returning THEN 'closed'
                       WHEN bikes_available = 0 THEN 'empty'
                       WHEN docks_available = 0 THEN 'full' ELSE 'normal' END AS state
        FROM {DISTINCT_READINGS}
        WHERE {HAS_KEYS} AND {HAS_VALID_COUNTS} AND is_renting IS NOT NULL AND is_returning IS NOT NULL
        QUALIFY last_updated = max(last_updated) OVER (
            PARTITION BY station_id ORDER BY received_at, reading_id))
    SELECT reading_id, station_id, last_updated,
           lag(state) OVER (PARTITION BY station_id ORDER BY received_at, reading_id)
               AS previous_state,
           state
    FROM accepted QUALIFY previous_state IS DISTINCT FROM state
"""

SILENCE_GAPS = f"""
    SELECT station_id, last_updated AS silent_from,
           lead(last_updated) OVER (PARTITION BY station_id ORDER BY last_updated) AS resumed_at,
           coalesce(resumed_at, max(last_updated) OVER ()) - last_updated AS silent_seconds
    FROM (SELECT DISTINCT station_id, last_updated FROM station_readings WHERE {HAS_KEYS})
    QUALIFY silent_seconds > 10800
"""

SLIDING_HOURS = f"""
    SELECT network_id, window_start, count(*) AS readings,
           count(*) FILTER (bikes_available = 0) AS empty_readings,
           avg(bikes_available) AS mean_bikes, max(bikes_available) AS max_bikes
    FROM (SELECT *, {WINDOW_START} - 600 * unnest(range(6)) AS window_start
          FROM {DISTINCT_READINGS} WHERE {HAS_KEYS} AND bikes_available >= 0)
    GROUP BY ALL
"""

FAULTS_PER_MINUTE = f"""
    SELECT feed, {floor_to_multiple(RECEIVED_SECONDS, 60)} AS minute_start, count(DISTINCT record_id) AS messages,
           count(reason) AS rejected_messages, count(list_pos) AS station_rows,
           count(list_pos) - count(latitude) AS null_latitude,
           count(list_pos) - count(longitude) AS null_longitude,
           count(*) FILTER (bikes_available < 0 OR docks_available < 0) AS negative_counts,
           count(*) FILTER ({RECEIVED_SECONDS} - last_updated > 600) AS stale_rows
    FROM {documents('flat', 'coast', 'inland')}
    LEFT JOIN ({CITY_ROWS}) USING (feed, record_id, received_at)
    LEFT JOIN ({REJECTED_MESSAGES}) USING (feed, record_id)
    GROUP BY ALL
"""


def _late_row_ctes(interval_seconds: int) -> str:
    """Build the CTEs `judged` (rows from both feeds with a `late` flag) and `timely_pairs`."""

    def with_delivery_time(feed: str, rows_sql: str) -> str:
        return f"""SELECT '{feed}' AS feed, parsed.*, {floor_to_multiple(RECEIVED_SECONDS, interval_seconds)} AS delivery
                   FROM ({rows_sql}) AS parsed JOIN {feed}_messages USING (record_id)"""

    def is_behind_watermark(feed: str, delay_seconds: int) -> str:
        return f"last_updated <= max(last_updated) FILTER (feed = '{feed}') OVER past - {delay_seconds}"

    return f"""
    judged AS (
        SELECT *, ({is_behind_watermark('status', 30)} AND {is_behind_watermark('info', 90)}) IS TRUE AS late
        FROM ({with_delivery_time('status', STATUS_ROWS)}
              UNION ALL BY NAME {with_delivery_time('info', INFORMATION_ROWS)})
        WINDOW past AS (ORDER BY delivery RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)),
    timely_pairs AS (
        SELECT s.* EXCLUDE (record_id, list_pos, name, latitude, longitude, delivery, feed, late),
               s.record_id AS status_record_id, s.list_pos AS status_pos, i.name, i.latitude,
               i.longitude, i.last_updated AS info_last_updated, i.record_id AS info_record_id,
               i.list_pos AS info_pos, greatest(s.delivery, i.delivery) AS delivery
        FROM judged AS s JOIN judged AS i USING (station_id)
        WHERE s.feed = 'status' AND i.feed = 'info' AND NOT s.late AND NOT i.late
          AND i.name IS NOT NULL AND s.last_updated - i.last_updated BETWEEN 0 AND 90)"""


ENRICHED_BY_MINUTE = f"""
    WITH {_late_row_ctes(60)}
    SELECT station_id, {STATE_COLUMNS_SQL}, last_updated, name, latitude, longitude,
           count(*) OVER (PARTITION BY station_id) AS pairs, late_status_rows, late_info_rows
    FROM timely_pairs JOIN (
        SELECT station_id, count(*) FILTER (late AND feed = 'status') AS late_status_rows,
               count(*) FILTER (late AND feed = 'info') AS late_info_rows
        FROM judged GROUP BY ALL) USING (station_id)
    {qualify_latest('station_id', _PAIR_ORDER)}
"""

_RECEIVED_NETWORK_ROWS = f"""(
    SELECT parsed.*, received_at
    FROM ({NETWORK_ROWS}) AS parsed JOIN {documents('coast', 'inland')} USING (feed, record_id)
    WHERE station_id IS NOT NULL)"""

MART_WITH_ORIGINS = f"""
    SELECT feed, {STATION_COLUMNS_SQL}, count(*) FILTER (archived) OVER station AS archive_rows,
           count(*) FILTER (NOT archived) OVER station AS topic_rows
    FROM (SELECT *, {day(RECEIVED_SECONDS)} < DATE '2024-03-11' AS archived FROM {_RECEIVED_NETWORK_ROWS})
    WINDOW station AS (PARTITION BY station_id)
    {qualify_latest('station_id', FEED_ORDER)}
"""


def _polled_messages_cte(feed: str, topic: str) -> str:
    return f"""{feed}_messages AS (
        SELECT poll_id AS record_id, polled_at AS received_at, message_key, raw_payload
        FROM ({ENVELOPED_POLLS}) JOIN poll_responses USING (poll_id, topic)
        WHERE topic = '{topic}')"""


STATIONS_AFTER_EACH_DELIVERY = f"""
    WITH {_polled_messages_cte('status', 'station_status')}, {_polled_messages_cte('info', 'station_information')},
    {_polled_messages_cte('coast', 'station_data_coast')}, {_polled_messages_cte('inland', 'station_data_inland')},
    {_late_row_ctes(600)}
    SELECT delivery_start, feed, {STATION_COLUMNS_SQL}
    FROM (SELECT DISTINCT {floor_to_multiple(epoch_seconds('polled_at'), 600)} AS delivery_start
          FROM poll_responses)
    JOIN (SELECT 'enriched' AS feed, * FROM timely_pairs UNION ALL BY NAME
          SELECT *, {floor_to_multiple(RECEIVED_SECONDS, 600)} AS delivery FROM {_RECEIVED_NETWORK_ROWS})
      ON delivery <= delivery_start
    {qualify_latest('delivery_start, station_id',
                  f'last_updated, feed, record_id, list_pos, {_PAIR_ORDER}')}
"""
