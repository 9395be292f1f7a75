"""DuckDB reference queries that compute the exact results of the `quality` jobs."""

from spokewise.plans.readings_sql import (
    STATION_COLUMNS_SQL,
    RECEIVED_SECONDS,
    STATE_COLUMNS_SQL,
    day,
    epoch_seconds,
)

_INTEGER_PATTERN = "[+-]?[0-9]+"
_DECIMAL_PATTERN = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"

_LINES = r"""(
    SELECT snapshot_id, line_no,
           list_transform(
               regexp_extract_all(',' || line, ',("(?:\\.|[^"])*"?|[^,]*)', 1),
               lambda field: nullif(
                   if(starts_with(field, '"'),
                      regexp_replace(regexp_extract(field, '"((?:\\.|[^"])*)', 1),
                                     '\\(["\\])', '\1', 'g'),
                      field), '')) AS fields
    FROM (SELECT snapshot_id, unnest(lines) AS line, unnest(range(len(lines))) AS line_no
          FROM (SELECT snapshot_id,
                       list_filter(regexp_split_to_array(content, '\r?\n'),
                                   lambda line: trim(line, ' ') != '') AS lines
                FROM snapshot_files))
)"""


def _parse_field(position: int, pattern: str, sql_type: str) -> str:
    field = f"fields[{position}]"
    return f"if(regexp_full_match({field}, '{pattern}'), TRY_CAST({field} AS {sql_type}), NULL)"


def _inferred_type(position: int) -> str:
    def all_match(pattern: str) -> str:
        return f"bool_and(regexp_full_match(fields[{position}], '{pattern}')) FILTER (line_no > 0)"

    return f"""CASE WHEN {all_match(_INTEGER_PATTERN)} THEN 'integer'
                    WHEN {all_match(_DECIMAL_PATTERN)} THEN 'double' ELSE 'string' END"""


SNAPSHOT_ROWS = f"""
    SELECT snapshot_id,
           {_parse_field(1, _INTEGER_PATTERN, 'INTEGER')} AS bikes_available,
           {_parse_field(2, _INTEGER_PATTERN, 'INTEGER')} AS docks_available,
           {_parse_field(3, '(?i)true|false', 'BOOLEAN')} AS is_renting,
           {_parse_field(4, '(?i)true|false', 'BOOLEAN')} AS is_returning,
           {_parse_field(5, _INTEGER_PATTERN, 'BIGINT')} AS last_updated,
           fields[6] AS station_id, fields[7] AS name,
           {_parse_field(8, _DECIMAL_PATTERN, 'DOUBLE')} AS latitude,
           {_parse_field(9, _DECIMAL_PATTERN, 'DOUBLE')} AS longitude
    FROM {_LINES} WHERE line_no > 0
"""

INFERRED_COORDINATE_SCHEMA = f"""
    SELECT snapshot_id,
           max(fields[8]) FILTER (line_no = 0) AS latitude_header,
           max(fields[9]) FILTER (line_no = 0) AS longitude_header,
           {_inferred_type(8)} AS latitude_type, {_inferred_type(9)} AS longitude_type,
           (latitude_type != 'double')::BIGINT + (longitude_type != 'double')::BIGINT
               AS mistyped_fields,
           (latitude_header IS DISTINCT FROM 'latitude')::BIGINT
           + (longitude_header IS DISTINCT FROM 'longitude')::BIGINT AS misnamed_fields
    FROM snapshot_files LEFT JOIN {_LINES} USING (snapshot_id) GROUP BY snapshot_id
"""

VIOLATIONS = f"""
    WITH r AS ({SNAPSHOT_ROWS})
    SELECT snapshot_id, 'null-latitude' AS probe, {STATION_COLUMNS_SQL} FROM r WHERE latitude IS NULL
    UNION ALL SELECT snapshot_id, 'null-longitude', {STATION_COLUMNS_SQL} FROM r WHERE longitude IS NULL
    UNION ALL SELECT snapshot_id, 'negative-counts', {STATION_COLUMNS_SQL} FROM r
    WHERE bikes_available < 0 OR docks_available < 0
    UNION ALL SELECT snapshot_id, 'duplicated-station-ids', {STATION_COLUMNS_SQL} FROM r
    QUALIFY count(station_id) OVER (PARTITION BY snapshot_id, station_id) > 1
"""

EXACT_PROBE_VALUES = f"""
    WITH counted AS (
        SELECT snapshot_id, count(DISTINCT station_id) FILTER (copies > 1) AS repeated,
               count(*) - count(latitude) AS no_latitude,
               count(*) - count(longitude) AS no_longitude,
               count(*) FILTER (bikes_available < 0 OR docks_available < 0) AS negative,
               list(last_updated ORDER BY last_updated NULLS LAST)[(count(last_updated) + 1) // 2]
                   AS middle
        FROM (SELECT *, count(*) OVER (PARTITION BY snapshot_id, station_id) AS copies
              FROM ({SNAPSHOT_ROWS}))
        GROUP BY snapshot_id)
    SELECT snapshot_id, network_id, checked_at, coalesce(repeated, 0) AS duplicated_station_ids,
           mistyped_fields, misnamed_fields, coalesce(no_latitude, 0) AS null_latitude,
           coalesce(no_longitude, 0) AS null_longitude, coalesce(negative, 0) AS negative_counts,
           {epoch_seconds('checked_at')} - middle AS station_last_updated_age
    FROM snapshot_files JOIN ({INFERRED_COORDINATE_SCHEMA}) USING (snapshot_id)
    LEFT JOIN counted USING (snapshot_id)
"""

INCIDENTS = f"""
    WITH results AS (
        SELECT *, coalesce(value > if(probe = 'station_last_updated_age', 600, 0), true) AS failed
        FROM ({EXACT_PROBE_VALUES})
        UNPIVOT INCLUDE NULLS (value FOR probe IN (
            duplicated_station_ids, mistyped_fields, misnamed_fields, null_latitude,
            null_longitude, negative_counts, station_last_updated_age))),
    islands AS (
        SELECT *, row_number() OVER checks AS place, lead(checked_at) OVER checks AS later,
               count(*) FILTER (NOT failed) OVER checks AS island
        FROM results
        WINDOW checks AS (PARTITION BY network_id, probe ORDER BY checked_at, snapshot_id))
    SELECT network_id, replace(islands.probe, '_', '-') AS probe,
           first(snapshot_id ORDER BY place) AS first_snapshot_id, min(checked_at) AS opened_at,
           last(later ORDER BY place) AS resolved_at, count(*) AS checks, max(value) AS worst_value
    FROM islands WHERE failed GROUP BY network_id, islands.probe, island
"""

SNAPSHOT_DIFFERENCES = f"""
    WITH pairs AS (
        SELECT snapshot_id AS new_id, lag(snapshot_id) OVER (
                   PARTITION BY network_id ORDER BY checked_at, snapshot_id) AS old_id
        FROM snapshot_files QUALIFY old_id IS NOT NULL),
    stations AS (
        SELECT snapshot_id, station_id, max(last_updated) AS newest,
               list_sort(list(DISTINCT ({STATE_COLUMNS_SQL})::VARCHAR)) AS states
        FROM ({SNAPSHOT_ROWS}) WHERE station_id IS NOT NULL GROUP BY snapshot_id, station_id)
    SELECT new_id AS snapshot_id, old_id AS previous_snapshot_id, station_id,
           CASE WHEN o.states IS NULL THEN 'added' WHEN n.states IS NULL THEN 'removed'
                WHEN n.newest < o.newest THEN 'regressed'
                WHEN n.states != o.states THEN 'changed' END AS change
    FROM (FROM pairs JOIN stations ON snapshot_id = new_id) AS n
    FULL JOIN (FROM pairs JOIN stations ON snapshot_id = old_id) AS o
    USING (new_id, old_id, station_id)
    WHERE change IS NOT NULL
"""

DAILY_VIOLATIONS = f"""
    SELECT network_id, {day(RECEIVED_SECONDS)} AS arrival_day, count(DISTINCT reading_id) AS readings,
           count(*) - readings AS repeated_rows,
           count(DISTINCT reading_id) FILTER (station_id IS NULL OR last_updated IS NULL)
               AS unkeyed,
           count(DISTINCT reading_id) FILTER (latitude IS NULL) AS null_latitude,
           count(DISTINCT reading_id) FILTER (longitude IS NULL) AS null_longitude,
           count(DISTINCT reading_id) FILTER (bikes_available < 0 OR docks_available < 0)
               AS negative_counts,
           count(DISTINCT reading_id) FILTER ({RECEIVED_SECONDS} - last_updated > 600) AS stale_on_arrival
    FROM station_readings GROUP BY network_id, arrival_day
"""

COMPLETENESS_FINDINGS = f"""
    WITH expected AS (
        SELECT snapshot_id, station_id, max(last_updated) AS expected_updated
        FROM snapshot_files JOIN station_readings USING (network_id)
        WHERE station_id IS NOT NULL AND last_updated IS NOT NULL AND received_at < checked_at
        GROUP BY ALL),
    listed AS (
        SELECT snapshot_id, station_id, max(last_updated) AS listed_updated, true AS is_listed
        FROM ({SNAPSHOT_ROWS}) WHERE station_id IS NOT NULL GROUP BY ALL)
    SELECT snapshot_id, network_id, station_id,
           CASE WHEN is_listed IS NULL THEN 'missing'
                WHEN expected_updated IS NULL THEN 'unexpected'
                WHEN listed_updated IS NULL OR listed_updated < expected_updated - 600 THEN 'behind'
           END AS finding, expected_updated, listed_updated
    FROM expected FULL JOIN listed USING (snapshot_id, station_id)
    JOIN snapshot_files USING (snapshot_id)
    WHERE finding IS NOT NULL
"""
