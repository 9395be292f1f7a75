"""Property checks for queries whose results cannot be reproduced by a single SQL statement.

Each check is named after its query. It takes a DuckDB connection with the input tables and the
query output (the `result` table), and validates the output against brute-force expectations.
"""

import json
import math
from collections import Counter

from duckdb import DuckDBPyConnection

from spokewise.plans.ingest_sql import POLLED_DOCUMENTS, REJECTED_MESSAGES, documents
from spokewise.plans.quality_sql import INFERRED_COORDINATE_SCHEMA, SNAPSHOT_ROWS
from spokewise.plans.readings_sql import (
    DISTINCT_READINGS,
    HAS_KEYS,
    LATEST_READINGS,
    STATION_COLUMNS_SQL,
    HAS_VALID_POSITION,
    RECEIVED_SECONDS,
    HAS_VALID_COUNTS,
    day,
    floor_to_multiple,
    qualify_latest,
    epoch_seconds,
)
from spokewise.schemas import PUBLISHED_COLUMNS
from spokewise.sources.tables import FEEDS, POLLED_FEEDS
from tests import brute_force
from tests.compare import to_multiset, fetch_dicts
from tests.samples import T0

_HOURS = f"""
    SELECT station_id, {floor_to_multiple('last_updated', 3600)} AS hour, bikes_available AS bikes,
           min(bikes_available) OVER (PARTITION BY station_id, hour) = 0 AS ran_empty
    FROM station_readings WHERE {HAS_KEYS} AND bikes_available >= 0 {qualify_latest('station_id, hour')}
"""
_HELD_OUT_CASES = f"""(
    WITH hours AS ({_HOURS})
    SELECT now.station_id, now.hour AS hour_start, earlier.bikes AS previous_bikes,
           now.bikes AS actual_bikes, now.ran_empty
    FROM hours AS now JOIN hours AS earlier
      ON now.station_id = earlier.station_id AND now.hour = earlier.hour + 3600
    WHERE now.hour >= {T0}
)"""


def _assert_same(db: DuckDBPyConnection, one: str, other: str) -> None:
    assert to_multiset(db.sql(one).to_arrow_table()) == to_multiset(
        db.sql(other).to_arrow_table()
    )


def _pair_with_expected(
    db: DuckDBPyConnection, expected_sql: str, *keys: str
) -> list[tuple[dict, dict]]:
    """Pair result and expected rows by key, asserting that their keys and shared columns match."""
    actual_rows, expected_rows = (
        sorted(fetch_dicts(db, sql), key=lambda row: [row[key] for key in keys])
        for sql in ("FROM result", expected_sql)
    )
    pairs = list(zip(actual_rows, expected_rows, strict=True))
    for row, expected in pairs:
        assert all(
            row[name] == expected[name] for name in row.keys() & expected.keys()
        ), (row, expected)
    return pairs


def _is_approx_quantile(
    value, values: list, probability: float, relative_error: float
) -> bool:
    min_rank = max(math.floor((probability - relative_error) * len(values)), 1)
    return (
        value
        in sorted(values)[
            min_rank - 1 : math.ceil((probability + relative_error) * len(values))
        ]
    )


def publish_rows_as_json(db):
    for message, reading in _pair_with_expected(
        db, f"FROM {DISTINCT_READINGS}", "reading_id"
    ):
        assert message["message_key"] == reading["station_id"]
        payload = json.loads(message["value"])
        assert list(payload) == [
            name for name in PUBLISHED_COLUMNS if reading[name] is not None
        ]
        for name, value in payload.items():
            assert repr(float(value) if name.endswith("itude") else value) == repr(
                reading[name]
            )


def rejected_field_report(db):
    expected_sql = (
        f"SELECT feed, record_id FROM ({REJECTED_MESSAGES}) WHERE reason = 'bad_field'"
    )
    _assert_same(db, "SELECT DISTINCT feed, record_id FROM result", expected_sql)


def mart_smoke_test(db):
    expected_sql = f"""
        SELECT snapshot_id, mistyped_fields, misnamed_fields, {epoch_seconds('checked_at')} AS now,
               count(DISTINCT station_id) FILTER (copies > 1) AS duplicated_station_ids,
               count(copies) - count(latitude) AS null_latitude,
               count(copies) - count(longitude) AS null_longitude,
               count(*) FILTER (least(bikes_available, docks_available) < 0) AS negative_counts,
               list(last_updated) FILTER (last_updated IS NOT NULL) AS times
        FROM snapshot_files JOIN ({INFERRED_COORDINATE_SCHEMA}) USING (snapshot_id)
        LEFT JOIN (SELECT *, count(*) OVER (PARTITION BY snapshot_id, station_id) AS copies
                   FROM ({SNAPSHOT_ROWS})) USING (snapshot_id)
        GROUP BY ALL
    """
    for row, expected in _pair_with_expected(db, expected_sql, "snapshot_id"):
        age = row["station_last_updated_age"]
        violation_counts = list(row.values())[2:8]
        assert (age is None) == (expected["times"] is None)
        assert age is None or _is_approx_quantile(
            expected["now"] - age, expected["times"], 0.5, 0.25
        )
        assert row["failed"] == (any(violation_counts) or age is None or age > 600)


def station_table_probes(db):
    is_latest = "last_updated = max(last_updated) OVER (PARTITION BY station_id)"
    latest_sql = f"SELECT DISTINCT {STATION_COLUMNS_SQL} FROM station_readings WHERE {HAS_KEYS} QUALIFY {is_latest}"
    stations = fetch_dicts(db, latest_sql)
    rows_per_id = Counter(row["station_id"] for row in stations)
    counts = [
        (row["bikes_available"] or 0, row["docks_available"] or 0) for row in stations
    ]
    values = dict(db.sql("SELECT probe, value FROM result").fetchall())
    age = values.pop("station-last-updated-age")
    timestamps = [row["last_updated"] for row in stations]
    assert values == {
        "duplicated-station-ids": sum(
            row_count > 1 for row_count in rows_per_id.values()
        ),
        "mistyped-fields": 0,
        "misnamed-fields": 0,
        "null-latitude": sum(row["latitude"] is None for row in stations),
        "null-longitude": sum(row["longitude"] is None for row in stations),
        "negative-counts": sum(min(pair) < 0 for pair in counts),
    }
    assert (
        _is_approx_quantile(T0 + 23 * 3600 - age, timestamps, 0.5, 0.02)
        if timestamps
        else age is None
    )


def approx_median_age(db):
    expected_sql = f"""SELECT network_id, count(*) AS stations, list(last_updated) AS times
                FROM {LATEST_READINGS} GROUP BY ALL"""
    for row, expected in _pair_with_expected(db, expected_sql, "network_id"):
        assert _is_approx_quantile(
            row["median_last_updated"], expected["times"], 0.5, 0.25
        )
        assert row["age_seconds"] == T0 + 23 * 3600 - row["median_last_updated"]
        assert row["failed"] == (row["age_seconds"] > 600)


def approx_delay_quantiles(db):
    expected_sql = f"""
        SELECT network_id, {day(RECEIVED_SECONDS)} AS arrival_day, count(*) AS readings,
               list({RECEIVED_SECONDS} - last_updated) AS delays, list_max(delays) AS max_delay
        FROM {DISTINCT_READINGS} WHERE last_updated IS NOT NULL GROUP BY 1, 2
    """
    for row, expected in _pair_with_expected(
        db, expected_sql, "network_id", "arrival_day"
    ):
        assert row["p50_delay"] <= row["p95_delay"] <= row["p99_delay"]
        for percentile in (50, 95, 99):
            assert _is_approx_quantile(
                row[f"p{percentile}_delay"], expected["delays"], percentile / 100, 0.005
            )


def approx_active_stations(db):
    expected_sql = f"""
        SELECT grain, count(DISTINCT station_id) AS stations,
               epoch(date_trunc(grain, to_timestamp(last_updated)))::BIGINT AS period_start
        FROM (SELECT *, unnest(['hour', 'day', 'week']) AS grain FROM station_readings)
        WHERE {HAS_KEYS} GROUP BY ALL
    """
    for row, expected in _pair_with_expected(db, expected_sql, "grain", "period_start"):
        assert row["active_stations"] >= 1
        assert abs(row["active_stations"] - expected["stations"]) <= max(
            2, 0.05 * expected["stations"]
        )


def rebalancing_plan(db):
    is_operational = (
        f"{HAS_VALID_POSITION} AND {HAS_VALID_COUNTS} AND is_renting AND is_returning"
    )
    expected = brute_force.moves(
        fetch_dicts(db, f"FROM {LATEST_READINGS} WHERE {is_operational}")
    )
    assert sorted(db.sql("FROM result").fetchall()) == expected


def live_progress_metrics_stream(db):
    message_counts = dict(
        db.sql(f"SELECT feed, count(*) FROM {POLLED_DOCUMENTS} GROUP BY ALL").fetchall()
    )
    totals = fetch_dicts(db, "FROM result")
    assert sorted(row["feed"] for row in totals) == sorted(POLLED_FEEDS)
    for row in totals:
        assert (row["first_running"], row["last_running"]) == (1, 0)
        assert (
            row["input_rows"]
            == row["records_written"]
            == message_counts.get(row["feed"], 0)
        )
        assert (row["batches"] > 0) == (row["feed"] in message_counts)
        assert (row["peak_rows_per_second"] or 0) >= 0


def broker_topic_transport(db):
    expected_sql = f"SELECT feed, message_key, raw_payload FROM {documents(*FEEDS)}"
    _assert_same(db, "FROM result", expected_sql)


def availability_forecast(db):
    select_prefix = "SELECT station_id, hour_start, previous_bikes, actual_bikes FROM"
    is_valid_prediction = "isfinite(predicted_bikes) AND predicted_bikes >= 0"
    _assert_same(
        db,
        f"{select_prefix} result WHERE {is_valid_prediction}",
        f"{select_prefix} {_HELD_OUT_CASES}",
    )


def stockout_risk(db):
    select_prefix = "SELECT station_id, hour_start, previous_bikes, ran_empty FROM"
    expected_sql = f"{select_prefix} {_HELD_OUT_CASES} WHERE previous_bikes > 0"
    _assert_same(db, f"{select_prefix} result WHERE risk BETWEEN 0 AND 1", expected_sql)


def usage_profiles(db) -> dict[str, list[float]]:
    hourly_fill_sql = f"""
        SELECT station_id, hour(to_timestamp(last_updated)) AS hour,
               avg(bikes_available / (bikes_available::BIGINT + docks_available)) AS fill
        FROM {DISTINCT_READINGS}
        WHERE {HAS_KEYS} AND {HAS_VALID_COUNTS} AND greatest(bikes_available, docks_available) > 0
        GROUP BY ALL
    """
    centred_sql = f"""SELECT station_id, hour, fill - avg(fill) OVER (PARTITION BY station_id)
                  FROM ({hourly_fill_sql}) QUALIFY count(*) OVER (PARTITION BY station_id) >= 12"""
    profiles = {}
    for station_id, hour, centred_fill in db.sql(centred_sql).fetchall():
        profiles.setdefault(station_id, [0.0] * 24)[hour] = centred_fill
    return profiles


def station_usage_clusters(db):
    profiles = usage_profiles(db)
    members = fetch_dicts(db, "FROM result")
    assert sorted(row["station_id"] for row in members) == sorted(profiles)
    centroids = {
        cluster: brute_force.mean(
            [profiles[m["station_id"]] for m in members if m["cluster"] == cluster]
        )
        for cluster in {row["cluster"] for row in members}
    }
    assert set(centroids) <= {0, 1, 2, 3}
    misassigned_count = 0
    for row in members:
        distances = {
            cluster: math.dist(profiles[row["station_id"]], centroid)
            for cluster, centroid in centroids.items()
        }
        assert math.isclose(row["distance"], distances[row["cluster"]], abs_tol=1e-9)
        misassigned_count += min(distances.values()) < distances[row["cluster"]]
    assert misassigned_count <= 0.02 * len(members)


def faulty_station_scores(db):
    expected_sql = f"""
        SELECT station_id, {day('last_updated')}, count(DISTINCT last_updated) FROM station_readings
        WHERE {HAS_KEYS} AND {HAS_VALID_COUNTS} AND is_renting AND is_returning GROUP BY ALL
    """
    valid_scores = "result WHERE isfinite(score) AND score >= 0"
    _assert_same(
        db, f"SELECT station_id, event_day, reports FROM {valid_scores}", expected_sql
    )
