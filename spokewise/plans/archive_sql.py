"""DuckDB reference queries for `archive`."""

from spokewise.plans.ingest_sql import NETWORK_ROWS, POLLED_DOCUMENTS
from spokewise.plans.mart_sql import FEED_ORDER
from spokewise.plans.readings_sql import (
    HAS_KEYS,
    STATION_COLUMNS_SQL,
    RECEIVED_SECONDS,
    WINDOW_START,
    day,
    qualify_latest,
)

ARCHIVE_DATE = f"{day(RECEIVED_SECONDS)}::VARCHAR"

COMPACTED_ARCHIVE = f"""
    SELECT feed, record_id, {ARCHIVE_DATE} AS date, message_key, raw_payload,
           if(message_key IS NULL, 1, count(*) OVER same) AS copies
    FROM {POLLED_DOCUMENTS}
    WINDOW same AS (PARTITION BY feed, message_key, raw_payload)
    QUALIFY message_key IS NULL OR record_id = min(record_id) OVER same
"""

REBUILT_HISTORY = f"""
    SELECT {day('last_updated')} AS event_day, {WINDOW_START} AS window_start, feed, record_id,
           {STATION_COLUMNS_SQL}
    FROM ({NETWORK_ROWS}) WHERE {HAS_KEYS} {qualify_latest('station_id, window_start', FEED_ORDER)}
"""
