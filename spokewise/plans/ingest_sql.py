"""DuckDB SQL equivalents of the `ingest` plans.

DuckDB uses the first occurrence of a duplicate JSON key and accepts NaN and trailing commas, so
these queries only match for messages without those. The parser tests cover such cases separately.
"""

from spokewise.plans.readings_sql import STATION_COLUMNS_SQL, epoch_millis

_JSON_NUMBER_TYPES = "('BIGINT', 'UBIGINT', 'DOUBLE')"
_JSON_INTEGER_TYPES = "('BIGINT', 'UBIGINT')"


def documents(*feeds: str) -> str:
    """Build a subquery that unions the feeds' messages, with JSON as `doc` (null if invalid)."""
    doc_column = "CASE WHEN json_valid(raw_payload) THEN raw_payload END::JSON AS doc"
    feed_queries = (
        f"SELECT '{feed}' AS feed, *, {doc_column} FROM {feed}_messages"
        for feed in feeds
    )
    return f"({' UNION ALL '.join(feed_queries)})"


def _extract_typed(source: str, path: str, json_types: str, sql_type: str) -> str:
    value = f"TRY_CAST(json_extract_string({source}, '$.{path}') AS {sql_type})"
    return f"CASE WHEN json_type({source}, '$.{path}') IN {json_types} THEN {value} END"


def string(source: str, path: str) -> str:
    return _extract_typed(source, path, "('VARCHAR')", "VARCHAR")


def extract_integer(source: str, path: str, sql_type: str = "BIGINT") -> str:
    return _extract_typed(source, path, _JSON_INTEGER_TYPES, sql_type)


def gbfs_entries(feed: str) -> str:
    """Build a subquery that unnests a feed's GBFS station objects into the JSON column `entry`."""
    return f"""(
        SELECT *, json_extract_string(entry, '$.station_id') AS station_id
        FROM (
            SELECT record_id, last_updated, unnest(entries) AS entry,
                   unnest(range(len(entries)))::INTEGER AS list_pos
            FROM (
                SELECT record_id, {extract_integer('doc', 'payload.last_updated')} AS last_updated,
                       json_extract(doc, '$.payload.data.stations[*]') AS entries
                FROM {documents(feed)}
                WHERE json_type(doc, '$.payload.data.stations') = 'ARRAY'))
        WHERE json_type(entry) = 'OBJECT')"""


def _extract_number(path: str, source: str = "entry") -> str:
    value = _extract_typed(source, path, _JSON_NUMBER_TYPES, "DOUBLE")
    is_null = f"json_type({source}, '$.{path}') = 'NULL'"
    return f"CASE WHEN {is_null} THEN 0 WHEN isfinite({value}) THEN {value} END"


def _extract_truncated_integer(
    path: str, sql_type: str = "INTEGER", source: str = "entry"
) -> str:
    return f"TRY_CAST(trunc({_extract_number(path, source)}) AS {sql_type})"


def _flag_or_default(path: str) -> str:
    flag = f"json_type(entry, '$.{path}') IS NULL OR {_extract_number(path)} = 1"
    return f"CASE WHEN json_type(entry, '$.extra') = 'OBJECT' THEN {flag} END"


_BODY_TIME = _extract_truncated_integer("payload.last_updated", "BIGINT", "doc")
_ENTRY_TIME = rf"""
    CASE WHEN regexp_full_match({string('entry', 'timestamp')},
                                '\d{{4}}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?Z')
    THEN epoch(TRY_CAST(left({string('entry', 'timestamp')}, 19) AS TIMESTAMP))::BIGINT END"""


def _dialect_entries(
    messages: str,
    stations_path: str,
    string_fields: dict[str, str],
    value_exprs: dict[str, str],
    message_check: str = "true",
) -> str:
    """Build a query with a row per entry (or message without any) and the rejection `reason`."""
    columns = [
        f"{string('entry', key)} AS {name}" for name, key in string_fields.items()
    ]
    columns += [f"{expr} AS {name}" for name, expr in value_exprs.items()]
    field_checks = [
        f"json_type(entry, '$.{key}') IN ('VARCHAR', 'NULL')"
        for key in string_fields.values()
    ]
    field_checks += [f"{name} IS NOT NULL" for name in value_exprs]
    return f"""
        SELECT * EXCLUDE (entry, listed, checked),
               CASE WHEN listed IS NOT TRUE THEN 'no_station_list'
                    WHEN NOT checked OR bool_or(
                        list_pos IS NOT NULL AND ({' AND '.join(field_checks)}) IS NOT TRUE
                    ) OVER (PARTITION BY feed, record_id) THEN 'bad_field' END AS reason
        FROM (
            SELECT feed, record_id, listed, {message_check} AS checked, entry, list_pos,
                   {', '.join(columns)}
            FROM (
                SELECT feed, record_id, listed, body_time,
                       unnest(entries) AS entry,
                       unnest(if(len(entries) > 0, range(len(entries)), [NULL]))::INT AS list_pos
                FROM (
                    SELECT feed, record_id, {_BODY_TIME} AS body_time,
                           json_type(doc, '$.{stations_path}') = 'ARRAY' AS listed,
                           if(listed, json_extract(doc, '$.{stations_path}[*]'), []) AS entries
                    FROM {messages})))"""


def _union_dialects(feed: str, producer: str, gbfs: tuple, network: tuple) -> str:
    producer_expr = string("doc", "metadata.producer_id")
    producer_filter_prefix = f"{documents(feed)} WHERE {producer_expr} ="
    has_timestamp = "body_time IS NOT NULL"
    gbfs_query = _dialect_entries(
        f"{producer_filter_prefix} '{producer}'",
        "payload.data.stations",
        *gbfs,
        has_timestamp,
    )
    coast_query = _dialect_entries(
        f"{producer_filter_prefix} 'producer_station-coast'",
        "payload.network.stations",
        *network,
    )
    return f"({gbfs_query} UNION ALL BY NAME {coast_query})"


_NETWORK_COUNTS = {
    "bikes_available": _extract_truncated_integer("free_bikes"),
    "docks_available": _extract_truncated_integer("empty_slots"),
}
_NETWORK_POSITION = {
    "latitude": _extract_number("latitude"),
    "longitude": _extract_number("longitude"),
}

_STATUS_ENTRIES = _union_dialects(
    "status",
    "producer_station_status",
    gbfs=(
        {"station_id": "station_id"},
        {
            "bikes_available": _extract_truncated_integer("num_bikes_available"),
            "docks_available": _extract_truncated_integer("num_docks_available"),
            "is_renting": f"{_extract_number('is_renting')} = 1",
            "is_returning": f"{_extract_number('is_returning')} = 1",
            "last_updated": "body_time",
        },
    ),
    network=(
        {"station_id": "id"},
        {
            **_NETWORK_COUNTS,
            "is_renting": f"{_extract_number('extra.renting')} = 1",
            "is_returning": f"{_extract_number('extra.returning')} = 1",
            "last_updated": _ENTRY_TIME,
        },
    ),
)

_INFORMATION_ENTRIES = _union_dialects(
    "info",
    "producer_station_information",
    gbfs=(
        {"station_id": "station_id", "name": "name"},
        {
            "latitude": _extract_number("lat"),
            "longitude": _extract_number("lon"),
            "last_updated": "body_time",
        },
    ),
    network=(
        {"station_id": "id", "name": "name"},
        {**_NETWORK_POSITION, "last_updated": _ENTRY_TIME},
    ),
)

_NETWORK_VALUES = {
    **_NETWORK_COUNTS,
    **_NETWORK_POSITION,
    "is_renting": _flag_or_default("extra.renting"),
    "is_returning": _flag_or_default("extra.returning"),
    "last_updated": _ENTRY_TIME,
}
NETWORK_ENTRIES = "({})".format(
    _dialect_entries(
        documents("coast", "inland"),
        "payload.network.stations",
        {"station_id": "id", "name": "name"},
        _NETWORK_VALUES,
    )
)

STATUS_ROWS = f"""
    SELECT record_id, list_pos, bikes_available, docks_available, is_renting, is_returning,
           last_updated, station_id
    FROM {_STATUS_ENTRIES} WHERE reason IS NULL AND list_pos IS NOT NULL
"""

INFORMATION_ROWS = f"""
    SELECT record_id, list_pos, station_id, name, latitude, longitude, last_updated
    FROM {_INFORMATION_ENTRIES} WHERE reason IS NULL AND list_pos IS NOT NULL
"""

NETWORK_ROWS = f"""
    SELECT feed, record_id, list_pos, {STATION_COLUMNS_SQL}
    FROM {NETWORK_ENTRIES} WHERE reason IS NULL AND list_pos IS NOT NULL
"""

FLAT_ROWS = f"""
    SELECT record_id,
           {extract_integer('doc', 'bikes_available', 'INTEGER')} AS bikes_available,
           {extract_integer('doc', 'docks_available', 'INTEGER')} AS docks_available,
           {_extract_typed('doc', 'is_renting', "('BOOLEAN')", 'BOOLEAN')} AS is_renting,
           {_extract_typed('doc', 'is_returning', "('BOOLEAN')", 'BOOLEAN')} AS is_returning,
           {extract_integer('doc', 'last_updated')} AS last_updated,
           json_extract_string(doc, '$.station_id') AS station_id,
           json_extract_string(doc, '$.name') AS name,
           {_extract_typed('doc', 'latitude', _JSON_NUMBER_TYPES, 'DOUBLE')} AS latitude,
           {_extract_typed('doc', 'longitude', _JSON_NUMBER_TYPES, 'DOUBLE')} AS longitude
    FROM {documents('flat')}
"""

STATUS_ROWS_WITH_EBIKES = f"""
    SELECT record_id, list_pos, station_id,
           TRY_CAST({extract_integer('entry', 'num_bikes_available', 'INTEGER')}::BIGINT
                    + {extract_integer('entry', 'num_ebikes_available', 'INTEGER')} AS INTEGER)
               AS bikes_available,
           {extract_integer('entry', 'num_docks_available', 'INTEGER')} AS docks_available,
           {extract_integer('entry', 'is_renting', 'INTEGER')} = 1 AS is_renting,
           {extract_integer('entry', 'is_returning', 'INTEGER')} = 1 AS is_returning,
           last_updated
    FROM {gbfs_entries('status')}
"""

CITY_ROWS = f"""
    SELECT feed, record_id, list_pos, received_at, {STATION_COLUMNS_SQL}
    FROM (SELECT 'flat' AS feed, 0 AS list_pos, * FROM ({FLAT_ROWS})
          UNION ALL BY NAME {NETWORK_ROWS})
    JOIN {documents('flat', 'coast', 'inland')} USING (feed, record_id)
"""

POLLED_DOCUMENTS = documents("status", "info", "coast", "inland")

_VALIDATION_RESULTS = f"""(
    SELECT feed, record_id, raw_payload, stations,
           CASE WHEN coalesce(raw_payload, '') = '' THEN 'empty'
                WHEN doc IS NULL THEN 'not_json'
                WHEN stations IS NULL THEN 'unknown_producer' ELSE fault END AS reason
    FROM {POLLED_DOCUMENTS}
    LEFT JOIN (
        SELECT feed, record_id, max(reason) AS fault, count(list_pos) AS stations
        FROM (FROM {_STATUS_ENTRIES} UNION ALL BY NAME FROM {_INFORMATION_ENTRIES}
              UNION ALL BY NAME FROM {NETWORK_ENTRIES})
        GROUP BY ALL
    ) USING (feed, record_id)
)"""

REJECTED_MESSAGES = f"""
    SELECT feed, record_id, reason, raw_payload FROM {_VALIDATION_RESULTS} WHERE reason IS NOT NULL
"""

STRICT_LOAD_PROGRESS = f"""
    WITH marked AS (
        SELECT *, min(record_id) FILTER (reason IS NOT NULL) OVER (PARTITION BY feed) AS stop
        FROM {_VALIDATION_RESULTS})
    SELECT feed, max(stop) IS NULL AS passed, max(stop) AS stopped_at,
           count(record_id) FILTER (stop IS NULL OR record_id < stop) AS messages_loaded,
           coalesce(sum(stations) FILTER (stop IS NULL OR record_id < stop), 0)::BIGINT
               AS rows_loaded,
           count(record_id) FILTER (record_id >= stop) AS messages_waiting
    FROM (VALUES ('status'), ('info'), ('coast'), ('inland')) AS feeds(feed)
    LEFT JOIN marked USING (feed)
    GROUP BY feed
"""

MESSAGE_ROUTES = f"""
    SELECT feed, record_id,
           {string('doc', 'metadata.producer_id')} AS producer_id,
           {extract_integer('doc', 'metadata.size')} AS size,
           {string('doc', 'metadata.message_id')} AS message_id,
           {extract_integer('doc', 'metadata.ingestion_time')} AS ingestion_time,
           CASE WHEN doc IS NULL THEN 'unreadable'
                WHEN producer_id = 'producer_station_status' THEN 'status'
                WHEN producer_id = 'producer_station_information' THEN 'information'
                WHEN producer_id IN ('producer_station-coast', 'producer_station-inland')
                THEN 'network' ELSE 'unknown' END AS route
    FROM {POLLED_DOCUMENTS}
"""

ENVELOPED_POLLS = f"""
    SELECT poll_id, topic, message_id AS message_key,
           '{{"metadata": {{"producer_id": "' || producer_id
           || '", "size": ' || coalesce(content_length, -1)
           || ', "message_id": "' || message_id
           || '", "ingestion_time": ' || {epoch_millis('polled_at')}
           || '}}, "payload": ' || coalesce(body, 'null') || '}}' AS raw_payload
    FROM poll_responses WHERE http_status BETWEEN 200 AND 399
"""
