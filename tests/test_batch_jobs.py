"""Tests for batch job output and reruns. Malformed messages are synthetic."""

import json
import os
from datetime import date
from pathlib import Path

import pytest

from spokewise import schemas
from spokewise.feeds.catalog import explain_rejects, union_feeds, parse_feeds
from spokewise.feeds.strict import rejects
from spokewise.plans import archive, ingest, mart, monitoring
from spokewise.plans.history import get_station_readings
from spokewise.plans.readings import RECENCY_ORDER
from spokewise.sinks.metrics import MetricsTable
from spokewise.sinks.versions import VersionStore
from spokewise.sources.topics import FolderTopic
from tests.compare import sorted_rows
from tests.samples import (
    T0,
    at,
    make_df,
    messages,
    network_entry,
    network_message,
    reading,
    readings,
    status_entry,
    status_message,
)

VALID_MESSAGE = network_message(0, network_entry("a1"), network_entry("b2"))


def test_publish_polls_publishes_once_and_emits_heartbeat_per_run(spark, tmp_path):
    responses = [("status", 200), ("status", 503), ("status", None), ("coast", 304)]
    polls = [
        (poll_id, at(T0), "p", topic, f"m{poll_id}", http_status, 2, "{}")
        for poll_id, (topic, http_status) in enumerate(responses)
    ]
    metrics = MetricsTable(spark, f"{tmp_path}/metrics")
    for _ in range(2):
        ingest.publish_polls(
            make_df(schemas.POLL_SCHEMA, polls), f"{tmp_path}/topics", metrics
        )
    for topic, key in (("status", "m0"), ("coast", "m3")):
        published_df = FolderTopic(f"{tmp_path}/topics/topic={topic}").read(spark)
        assert sorted_rows(published_df, "message_key") == [(key,)]
    heartbeat = ("ingester-monitoring", "is_app_running", 1.0)
    assert (
        sorted_rows(metrics.read(), "namespace", "metric", "value") == [heartbeat] * 2
    )


def test_route_messages_partitions_by_route_and_preserves_payload(spark, tmp_path):
    payloads = {
        "network": json.dumps(VALID_MESSAGE, indent=1),
        "unknown": "{}",
        "unreadable": " cut {",
    }
    ingest.route_messages(
        {"status": messages(*payloads.values())}, f"{tmp_path}/routes"
    )
    for route, payload in payloads.items():
        routed_df = spark.read.parquet(f"{tmp_path}/routes/route={route}")
        assert sorted_rows(routed_df, "raw_payload") == [(payload,)]


def test_quarantine_is_idempotent(tmp_path):
    parsed = parse_feeds(
        {"coast": messages("{", VALID_MESSAGE, "{"), "inland": messages(None)}
    )
    ingest.quarantine(parsed, f"{tmp_path}/rejects")
    assert sorted_rows(ingest.quarantine(parsed, f"{tmp_path}/rejects")) == [
        ("coast", 1, "not_json", "{"),
        ("coast", 3, "not_json", "{"),
        ("inland", 1, "empty", None),
    ]


def test_explain_rejects_reports_invalid_fields_and_values():
    status = status_message(0, status_entry(None), status_entry(8, bikes="7"))
    del status["payload"]["last_updated"]
    coast = network_message(0, network_entry(extra=[], timestamp="2024-03-10T00:00:00"))
    parsed = parse_feeds(
        {"status": messages(status, "{"), "coast": messages(VALID_MESSAGE, coast)}
    )
    assert sorted_rows(explain_rejects(rejects(parsed))) == [
        ("coast", 2, 0, "extra", "[]"),
        ("coast", 2, 0, "timestamp", '"2024-03-10T00:00:00"'),
        ("status", 1, None, "payload.last_updated", None),
        ("status", 1, 1, "num_bikes_available", '"7"'),
        ("status", 1, 1, "station_id", "8"),
    ]


def test_strict_load_stops_at_malformed_message_and_resumes_after_fix(spark, tmp_path):
    def load(second_message):
        feeds = {
            "coast": messages(VALID_MESSAGE, second_message, VALID_MESSAGE),
            "inland": messages(),
        }
        progress = sorted_rows(
            ingest.load_until_first_reject(feeds, f"{tmp_path}/rows")
        )
        return progress, [
            n
            for (n,) in sorted_rows(spark.read.parquet(f"{tmp_path}/rows"), "record_id")
        ]

    empty_feed_progress = ("inland", True, None, 0, 0, 0)
    assert load("<html>") == (
        [("coast", False, 2, 1, 2, 2), empty_feed_progress],
        [1, 1],
    )
    assert load(VALID_MESSAGE) == (
        [("coast", True, None, 3, 6, 0), empty_feed_progress],
        [1, 1, 2, 2, 3, 3],
    )


def test_compaction_removes_only_duplicates_and_is_idempotent(spark, tmp_path):
    keyed_payloads = [
        ("k", "a"),
        ("k", "a"),
        ("k", "b"),
        (None, "a"),
        (None, "a"),
        ("n", None),
        ("n", None),
    ]
    input_df = make_df(
        schemas.MESSAGE_SCHEMA,
        [(n, at(T0 + n - 1), *pair) for n, pair in enumerate(keyed_payloads)],
    )
    archive.import_messages({"coast": input_df}, f"{tmp_path}/raw")
    raw_df = union_feeds(archive.read_archive(spark, f"{tmp_path}/raw", ["coast"]))
    table = archive.compacted_table(spark, f"{tmp_path}/compacted")
    compacted_df = archive.compact(raw_df, table)
    assert sorted_rows(compacted_df, "record_id", "date", "copies") == [
        (0, "2024-03-09", 2),
        *((n, "2024-03-10", 1) for n in (2, 3, 4)),
        (5, "2024-03-10", 2),
    ]
    assert len(compacted_df.inputFiles()) == 2 and raw_df.count() == len(keyed_payloads)
    assert sorted_rows(archive.compact(compacted_df, table)) == sorted_rows(
        compacted_df
    )

    duplicate_df = make_df(schemas.MESSAGE_SCHEMA, [(9, at(T0 + 86_400), "k", "b")])
    archive.import_messages({"coast": duplicate_df}, f"{tmp_path}/raw")
    raw_df = union_feeds(archive.read_archive(spark, f"{tmp_path}/raw", ["coast"]))
    recompacted_df = archive.compact(raw_df, table)
    assert sorted_rows(recompacted_df, "record_id", "copies") == [
        (0, 2),
        (2, 2),
        (3, 1),
        (4, 1),
        (5, 2),
    ]
    (unchanged_file,) = set(compacted_df.inputFiles()) & set(
        recompacted_df.inputFiles()
    )
    assert "date=2024-03-09" in unchanged_file


@pytest.fixture
def rebuilt(spark, tmp_path):
    """Build an archive with two date partitions and return a rebuild function and the history table.

    The second partition also contains a reading whose event time falls on the first date.
    """
    polls = [
        network_message(0, network_entry("a1", 5)),
        network_message(0, network_entry("b2", 86_405), network_entry("retired", 9)),
    ]
    rows = [
        (n, at(T0 + n * 86_400), f"k{n}", json.dumps(poll))
        for n, poll in enumerate(polls)
    ]
    archive.import_messages(
        {"coast": make_df(schemas.MESSAGE_SCHEMA, rows)}, f"{tmp_path}/raw"
    )
    history = archive.history_table(spark, f"{tmp_path}/history")

    def rebuild(source="raw", days=None):
        archive.rebuild_history(
            spark, f"{tmp_path}/{source}", history, f"{tmp_path}/rejects", days
        )
        return sorted_rows(history.read())

    assert len(rebuild()) == 3
    return rebuild, history


def test_rebuild_matches_after_compaction_and_raises_on_missing_archive(
    spark, tmp_path, rebuilt
):
    rebuild, history = rebuilt
    expected = sorted_rows(history.read())
    raw_df = union_feeds(archive.read_archive(spark, f"{tmp_path}/raw", ["coast"]))
    archive.compact(raw_df, archive.compacted_table(spark, f"{tmp_path}/compacted"))
    assert rebuild("compacted") == rebuild("compacted", [date(2024, 3, 11)]) == expected
    archive.import_messages(
        {"inland": messages(VALID_MESSAGE)}, f"{tmp_path}/other feed"
    )
    for invalid_source in ("mistyped", "history", "other feed"):
        with pytest.raises(FileNotFoundError):
            rebuild(invalid_source)
    assert sorted_rows(history.read()) == expected


def test_single_day_rebuild_skips_unrelated_files(tmp_path, rebuilt):
    rebuild, history = rebuilt
    expected = sorted_rows(history.read())
    assert rebuild(days=[date(2024, 3, 10)]) == expected
    # Overwrite the unrelated file with zeros so that any attempt to read it fails.
    (unrelated_file,) = (tmp_path / "raw" / "feed=coast" / "date=2024-03-10").glob(
        "part-*"
    )
    original_stat = unrelated_file.stat()
    unrelated_file.write_bytes(bytes(original_stat.st_size))
    os.utime(unrelated_file, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))
    assert rebuild(days=[date(2024, 3, 11)]) == expected


def test_single_day_rebuild_preserves_other_days(spark, tmp_path):
    def make_poll(bikes):
        return network_message(
            0, network_entry("a1", -5, bikes), network_entry("b2", 5, bikes)
        )

    raw_path = f"{tmp_path}/raw"
    rejects_path = f"{tmp_path}/rejects"
    history = archive.history_table(spark, f"{tmp_path}/history")
    archive.import_messages({"coast": messages(make_poll(1), "{")}, raw_path)
    archive.rebuild_history(spark, raw_path, history, rejects_path)
    archive.import_messages(
        {"coast": messages(make_poll(1), "{", make_poll(2))}, raw_path
    )
    archive.rebuild_history(spark, raw_path, history, rejects_path, [date(2024, 3, 9)])
    assert sorted_rows(
        history.read(), "event_day", "station_id", "bikes_available"
    ) == [
        (date(2024, 3, 9), "a1", 2),
        (date(2024, 3, 10), "b2", 1),
    ]
    assert sorted_rows(spark.read.parquet(rejects_path), "record_id", "reason") == [
        (2, "not_json")
    ]


def test_merge_ignores_stale_updates_and_is_idempotent(spark, tmp_path):
    table = mart.StationTable(spark, str(tmp_path))
    table.merge(readings(reading(1, key, second=10) for key in "abc"), RECENCY_ORDER)
    changes = [
        reading(2, "a", 9, bikes=1),
        reading(3, "b", 10, bikes=None),
        reading(4, "d", 0, 1),
    ]
    table.merge(readings(changes), RECENCY_ORDER)
    merged_df = table.read()
    assert sorted_rows(merged_df, "station_id", "action", "bikes_available") == [
        ("a", "kept", 5),
        ("b", "updated", None),
        ("c", "kept", 5),
        ("d", "inserted", 1),
    ]
    table.merge(readings(changes), RECENCY_ORDER)
    assert sorted_rows(table.read().drop("action")) == sorted_rows(
        merged_df.drop("action")
    )


def test_exported_messages_are_sorted_by_station(spark, tmp_path):
    rows = [reading(n, key) for n, key in enumerate(["b", "10", "9", "b", "a"])]
    output = VersionStore(spark, str(tmp_path))
    mart.export_messages(readings(rows * 2), output)
    text = "".join(
        file.read_text() for file in sorted(Path(output.current()).glob("part-*"))
    )
    assert [json.loads(line)["station_id"] for line in text.splitlines()] == [
        "10",
        *"9abb",
    ]


def test_station_lookup_accepts_integer_id():
    station_ids = ["41", "041", "41.0", "41 ", "x", None]
    readings_df = readings(
        reading(reading_id, station_id)
        for reading_id, station_id in enumerate(station_ids)
    )
    assert sorted_rows(get_station_readings(readings_df, 41), "reading_id") == [(0,)]


def test_event_metrics_are_published_once_with_their_dimensions(spark, tmp_path):
    event = {"event_time": at(T0), "cluster_id": 1, "app_name": "mart", "run_id": "r"}
    events = [event | {"event_id": 1, "kind": "started"}] * 2
    clusters_df = make_df(schemas.CLUSTER_FILE_SCHEMA, [(1, '{"jobFlowId": "j-1"}')])
    metrics_df = monitoring.extract_event_metrics(
        make_df(schemas.LISTENER_EVENT_SCHEMA, events), clusters_df
    )
    for _ in range(2):
        monitoring.publish_event_metrics(metrics_df, MetricsTable(spark, str(tmp_path)))
    (metric,) = MetricsTable(spark, str(tmp_path)).read().collect()
    assert metric[:4] == ("AWS/ElasticMapReduce", "is_app_running", 1.0, "Count")
    assert metric.dimensions == {"ApplicationName": "mart", "JobFlowId": "j-1"}
