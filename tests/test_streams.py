"""Tests for streaming jobs across micro-batches, restarts and failures. Malformed messages are synthetic."""

import math
import os
from datetime import UTC, date, datetime

import pytest
from pyspark.errors import StreamingQueryException

from spokewise import schemas
from spokewise.feeds.catalog import parse_feeds
from spokewise.feeds.lenient import parse_flat
from spokewise.feeds.strict import station_rows
from spokewise.plans.archive import import_messages, read_archive
from spokewise.plans.enrichment import join_with_information
from spokewise.sinks import metrics
from spokewise.sinks.snapshots import CsvSnapshot
from spokewise.sources.deliveries import stream_readings
from spokewise.sources.topics import FolderTopic, create_folder_topic
from spokewise.streaming import (
    dashboards,
    progress,
    results_sql,
    station_events,
    windows,
)
from spokewise.streaming.archive import archive_feeds, archive_totals
from spokewise.streaming.chain import StreamingPipeline, PipelineSettings, run_pipeline
from spokewise.streaming.enrichment import (
    enrich_stations,
    pair_all_status,
    worth_joining,
)
from spokewise.streaming.intake import FEED_ROW_SCHEMA
from spokewise.streaming.mart import maintain_mart, warm_start_mart
from spokewise.streaming.runner import StreamRunner
from tests.compare import assert_same_rows, fetch_dicts, connect_duckdb, sorted_rows
from tests.odd_tables import write_edge_case_tables
from tests.runs import JobHarness
from tests.samples import (
    CSV_HEADER,
    T0,
    Producer,
    add_parquet_file,
    make_df,
    information_entry,
    information_message,
    messages,
    network_entry,
    network_message,
    reading,
    station,
    status_entry,
    status_message,
)


class BrokenSnapshot(CsvSnapshot):
    def replace(self, stations):
        raise OSError("disk full")


@pytest.fixture
def run(spark, tmp_path):
    return JobHarness(spark, tmp_path)


@pytest.fixture
def live(spark, tmp_path):
    return JobHarness(spark, tmp_path, live=True)


@pytest.fixture
def table(tmp_path):
    return f"{tmp_path}/table"


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a function that appends readings to the input directory and reads it as a stream."""
    return lambda *rows: stream_readings(
        spark, add_parquet_file(tmp_path / "inbox", schemas.READING_SCHEMA, rows)
    )


@pytest.fixture(scope="module")
def odd(tmp_path_factory):
    return connect_duckdb(
        write_edge_case_tables(tmp_path_factory.mktemp("odd"), seed=2)
    )


def fetch_in_chunks(db, sql: str, num_chunks: int = 3) -> list[list[dict]]:
    rows = fetch_dicts(db, sql)
    chunk_size = math.ceil(len(rows) / num_chunks)
    return [
        rows[start : start + chunk_size] for start in range(0, len(rows), chunk_size)
    ]


def assert_matches_sql(actual_df, db, sql: str) -> None:
    assert_same_rows(actual_df.toArrow(), db.sql(sql).to_arrow_table())


def test_archive_writes_each_message_once_and_records_metrics(
    spark, tmp_path, run, table
):
    producer = Producer(tmp_path / "feed", files_per_batch=1).send("{", None).send("")
    run(archive_feeds, {"coast": producer.topic}, table, replay=True)
    run(archive_feeds, {"coast": producer.send("{").topic}, table)

    archive_df = read_archive(spark, table, ["coast"])["coast"]
    archived_rows = sorted_rows(archive_df, "record_id", "raw_payload", "date")
    assert archived_rows[:3] == [
        (1, "{", "2024-03-10"),
        (2, None, "2024-03-10"),
        (3, "", "2024-03-10"),
    ]
    assert (
        datetime.now(UTC).date() - date.fromisoformat(archived_rows[3][2])
    ).days in (0, 1)
    (totals,) = sorted_rows(archive_totals(run.metrics.read()))
    assert totals[:6] == ("coast", 1, 0, 4, 4, 3)
    assert run.recorded(metrics.RUNNING) == [1, 1, 1, 0, 1, 1, 0]
    for metric in run.metrics.read().collect():
        assert metric.dimensions == {
            "ApplicationName": "archive-coast",
            "JobFlowId": "j-1",
        }
        assert math.isfinite(metric.value)


def test_archive_recovers_when_checkpointed_input_file_is_missing(
    spark, tmp_path, run, table
):
    producer = Producer(tmp_path / "feed").send("kept")
    corrupt_file = tmp_path / "feed" / "expiring.parquet"
    corrupt_file.write_text("not Parquet")
    with pytest.raises(StreamingQueryException):
        run(archive_feeds, {"coast": producer.topic}, table)
    assert run.recorded(metrics.RUNNING) == [1, 0]

    corrupt_file.unlink()
    run(archive_feeds, {"coast": producer.topic}, table)
    assert sorted_rows(
        read_archive(spark, table, ["coast"])["coast"], "raw_payload"
    ) == [("kept",)]


def test_idle_live_stream_emits_running_metric(spark, tmp_path, table):
    session = spark.newSession()
    session.conf.set("spark.sql.streaming.noDataProgressEventInterval", "100ms")
    with StreamRunner(
        session, f"{tmp_path}/restart", interval="100 milliseconds"
    ) as runner:
        archive_feeds(runner, {"coast": Producer(tmp_path / "feed").topic}, table)
        for _ in range(10):
            runner.catch_up()
        runner.stop()
    *running_values, final_value = JobHarness(spark, tmp_path).recorded(metrics.RUNNING)
    assert len(running_values) > 3 and set(running_values) == {1} and final_value == 0


def test_stream_rejects_missing_arguments_and_output_from_another_checkpoint(
    spark, tmp_path, run, table
):
    sources = {"coast": Producer(tmp_path / "feed").send("a").topic}
    with pytest.raises(ValueError, match="required"):
        run(archive_feeds, sources, "")
    with pytest.raises(ValueError, match="required"):
        StreamRunner(spark, "")
    run(archive_feeds, sources, table)
    with pytest.raises(ValueError, match="was not written from"):
        JobHarness(spark, tmp_path / "other")(archive_feeds, sources, table)


def test_enrichment_joins_across_restarts_and_evicts_expired_state(
    spark, tmp_path, live, table
):
    status = Producer(tmp_path / "status")
    information = Producer(tmp_path / "information")
    output_topic = create_folder_topic(spark, f"{tmp_path}/enriched")

    def run_enrichment():
        live(enrich_stations, status.topic, information.topic, output_topic, table)
        published_df = parse_flat(output_topic.last_published(spark))
        return [
            row[1:]
            for row in sorted_rows(
                published_df, "record_id", "station_id", "bikes_available", "name"
            )
        ]

    information.send(information_message(0, *map(information_entry, "cba")), "{")
    status.send(status_message(10, status_entry("b", 1), status_entry("d", 1)))
    assert run_enrichment() == [("b", 1, "Mill Quay")]

    status.send(
        status_message(90, status_entry("a", 2)),
        status_message(91, status_entry("b", 2)),
    )
    information.send(
        information_message(-80, information_entry("d", "Late but allowed"))
    )
    expected = [
        ("a", 2, "Mill Quay"),
        ("b", 1, "Mill Quay"),
        ("d", 1, "Late but allowed"),
    ]
    assert run_enrichment() == expected

    status.send(status_message(1_000, status_entry("z")))
    information.send(information_message(1_000, information_entry("y")))
    assert run_enrichment() == expected
    for _ in range(2):
        status.send(status_message(1_000, status_entry("z")))
        assert run_enrichment() == expected
    status.send(status_message(20, status_entry("c")))
    assert run_enrichment() == expected
    state_row_counts = live.recorded(progress.STATE_ROWS)
    assert state_row_counts[-1] < state_row_counts[0]
    assert sorted_rows(spark.read.parquet(table), "feed", "reason") == [
        ("info", "not_json")
    ]


@pytest.mark.parametrize(
    ("runs", "files"), [(1, 8), (3, 1)], ids=["eight batches", "three runs"]
)
def test_backlog_rows_are_not_dropped_as_late_regardless_of_batching(
    spark, tmp_path, run, odd, runs, files
):
    join_sources = {
        feed: FolderTopic(f"{tmp_path}/{feed}", 1) for feed in ("status", "info")
    }
    sources = join_sources | {
        feed: FolderTopic(f"{tmp_path}/{feed}") for feed in ("coast", "inland")
    }
    chunks = {
        feed: iter(fetch_in_chunks(odd, f"FROM {feed}_messages", runs * files))
        for feed in sources
    }
    for _ in range(runs):
        for feed in [*sources] * files:
            add_parquet_file(
                sources[feed].path, schemas.MESSAGE_SCHEMA, next(chunks[feed])
            )
        stations_df = run_pipeline(spark, sources, f"{tmp_path}/chain").stations
        join_output = run(pair_all_status, *join_sources.values(), f"{tmp_path}/pairs")

    published_df = parse_flat(
        FolderTopic(f"{tmp_path}/chain/enriched").last_published(spark)
    )
    assert_matches_sql(
        published_df.select(*schemas.PUBLISHED_COLUMNS),
        odd,
        results_sql.ENRICHED_STATIONS,
    )
    assert_matches_sql(stations_df, odd, results_sql.MART_PER_STATION)
    assert_matches_sql(join_output.read(), odd, results_sql.ALL_STATUS_PAIRED)

    join_output.close()
    copy_writer = (
        join_output.log.follow()
        .writeStream.format("parquet")
        .option("path", f"{tmp_path}/copy")
    )
    run(lambda runner: runner.start("copy", copy_writer))
    assert_matches_sql(
        spark.read.parquet(f"{tmp_path}/copy"), odd, results_sql.ALL_STATUS_PAIRED
    )
    with pytest.raises(ValueError, match="closed"):
        run(pair_all_status, *join_sources.values(), f"{tmp_path}/pairs")


def test_join_with_information_supports_stream_stream_join(spark, tmp_path, run, table):
    polls = (status_message(second, status_entry()) for second in (90, 91))
    status = Producer(tmp_path / "status").send(*polls)
    information = Producer(tmp_path / "info").send(
        information_message(0, information_entry())
    )
    join_inputs = (
        station_rows(parse_feeds({feed: producer.topic.subscribe(spark)}), "record_id")
        for feed, producer in (("status", status), ("info", information))
    )
    writer = (
        join_with_information(*join_inputs)
        .writeStream.format("parquet")
        .option("path", table)
    )
    run(lambda runner: runner.start("pairs", writer))
    assert sorted_rows(spark.read.parquet(table), "last_updated") == [(T0 + 90,)]


def test_live_pipeline_checks_each_snapshot_and_continues_after_failed_check(
    tmp_path, live
):
    producers = {
        feed: Producer(tmp_path / feed)
        for feed in ("status", "info", "coast", "inland")
    }

    def process_two_batches(runner):
        sources = {feed: producer.topic for feed, producer in producers.items()}
        pipeline = StreamingPipeline(
            runner, sources, PipelineSettings(f"{tmp_path}/out", now=T0)
        )
        for second, bikes in ((0, -1), (1, 3)):
            poll = network_message(0, network_entry("a", second, bikes))
            producers["coast"].topic.publish(messages(poll))
            runner.catch_up()
        return pipeline

    assert sorted_rows(live(process_two_batches).stations(), "bikes_available") == [
        (3,)
    ]
    assert sorted(live.recorded("negative-counts")) == [0, 1]


def test_warm_start_preserves_starting_offset_when_stopped_before_first_message(
    spark, tmp_path, run, table
):
    coast = Producer(tmp_path / "coast").send(
        network_message(0, network_entry("a", 0, 1)), "{"
    )
    import_messages({"coast": coast.topic.read(spark)}, f"{tmp_path}/archive")
    snapshot = CsvSnapshot(spark, f"{tmp_path}/snapshot")
    job_args = ({"coast": coast.topic}, f"{tmp_path}/archive", snapshot, table)
    run(warm_start_mart, *job_args)
    assert sorted_rows(snapshot.read(), "bikes_available") == [(1,)]
    coast.send(network_message(5, network_entry("a", 5, 2)))
    mart = run(warm_start_mart, *job_args)
    assert sorted_rows(
        mart.read(), "bikes_available", "archive_rows", "topic_rows"
    ) == [(2, 1, 1)]
    assert sorted_rows(spark.read.parquet(table), "record_id", "reason") == [
        (2, "not_json")
    ]


def test_large_backlog_is_pruned_before_join():
    intervals = {"status": 10, "info": 60}
    polls = [
        (feed, second)
        for feed in intervals
        for second in range(0, 9_000, intervals[feed])
    ]
    rows = [
        {"feed": feed, "record_id": second} | station("7", second)
        for feed, second in polls
    ]
    null_name_rows = [row | {"station_id": "8", "name": None} for row in rows]
    pruned_df = worth_joining(make_df(FEED_ROW_SCHEMA, 3 * rows + null_name_rows))
    assert sorted_rows(pruned_df.groupBy("station_id", "feed").count()) == [
        ("7", "info", 1),
        ("7", "status", 10),
        ("8", "status", 900),
    ]


def test_outer_join_finalizes_row_only_when_no_more_matches_can_arrive(
    tmp_path, live, table
):
    status = Producer(tmp_path / "status").send(
        status_message(10, *map(status_entry, "ab"))
    )
    information = Producer(tmp_path / "information")

    def run_outer_join():
        join_output = live(pair_all_status, status.topic, information.topic, table)
        views = (join_output.settled(), join_output.read())
        return [
            sorted_rows(view, "station_id", "info_record_id") for view in views
        ], join_output.late().count()

    assert run_outer_join() == ([[], [("a", None), ("b", None)]], 0)
    information.send(
        *(information_message(s, information_entry("a")) for s in (0, 10, 900))
    )
    status.send(status_message(1_000, status_entry("c")))
    finalized_rows = [("a", 1), ("a", 2), ("b", None)]
    assert run_outer_join() == ([finalized_rows, [*finalized_rows, ("c", None)]], 0)
    status.send(
        status_message(810, status_entry("late")),
        status_message(811, status_entry("d")),
    )
    assert run_outer_join() == (
        [finalized_rows, [*finalized_rows, ("c", None), ("d", None)]],
        1,
    )


def test_batch_rewrites_only_affected_daily_mart_partitions(
    spark, tmp_path, run, table
):
    flat = Producer(tmp_path / "flat")
    snapshot = CsvSnapshot(spark, table)

    def ingest_and_list_files(*seconds):
        flat.send(*(station(second=second) for second in seconds))
        mart = run(maintain_mart, {"flat": flat.topic}, snapshot, f"{tmp_path}/rejects")
        return set(mart.read().inputFiles())

    files_before = ingest_and_list_files(-86_400, 0, 86_400)
    files_after = ingest_and_list_files(1, 600)
    assert (len(files_before & files_after), len(files_after)) == (2, 3)
    assert sorted_rows(snapshot.read(), "last_updated") == [
        (T0 + s,) for s in (-86_400, 1, 600, 86_400)
    ]


def test_mart_recovers_from_failed_write_and_handles_empty_batch(
    spark, tmp_path, run, table
):
    flat = Producer(tmp_path / "flat").send(station("7", 0, bikes=1))
    coast = Producer(tmp_path / "coast")
    sources = {"flat": flat.topic, "coast": coast.topic, "inland": coast.topic}
    snapshot = CsvSnapshot(spark, table)
    rejects_path = f"{tmp_path}/rejects"
    run(maintain_mart, sources, snapshot, rejects_path)

    coast.send(
        network_message(0, network_entry("7", 1, 2), network_entry("7", -90_000, 3)),
        "{",
    )
    with pytest.raises(StreamingQueryException, match="disk full"):
        run(maintain_mart, sources, BrokenSnapshot(spark, table), rejects_path)
    assert sorted_rows(snapshot.read(), "bikes_available") == [(1,)]
    run(maintain_mart, sources, snapshot, rejects_path)
    assert sorted_rows(snapshot.read(), "bikes_available") == [(2,), (3,)]

    coast.send(None)
    run(maintain_mart, sources, snapshot, rejects_path)
    assert snapshot.versions.numbers() == [0, 1]
    rejected_df = spark.read.parquet(rejects_path).filter("feed = 'coast'")
    assert sorted_rows(rejected_df, "record_id", "reason") == [
        (2, "not_json"),
        (3, "empty"),
    ]


def test_feed_jobs_match_reference_sql_across_batches(spark, tmp_path, run, odd):
    sources = {
        feed: FolderTopic(f"{tmp_path}/{feed}") for feed in ("flat", "coast", "inland")
    }
    snapshot = CsvSnapshot(spark, f"{tmp_path}/snapshot")

    def start_jobs(runner):
        return (
            maintain_mart(runner, sources, snapshot, f"{tmp_path}/rejects"),
            dashboards.probe_feeds(runner, sources, f"{tmp_path}/probes"),
            station_events.log_distinct_reports(
                runner, sources["flat"], f"{tmp_path}/reports"
            ),
        )

    for chunk_index in range(3):
        for feed, topic in sources.items():
            add_parquet_file(
                topic.path,
                schemas.MESSAGE_SCHEMA,
                fetch_in_chunks(odd, f"FROM {feed}_messages")[chunk_index],
            )
        mart, probes, reports = run(start_jobs)
    per_window_df = mart.read().select("window_start", *schemas.STATION_COLUMNS)
    assert_matches_sql(per_window_df, odd, results_sql.MART_PER_WINDOW)
    assert sorted_rows(snapshot.read()) == sorted_rows(
        per_window_df.drop("window_start")
    )
    assert_matches_sql(probes.read(), odd, results_sql.FAULTS_PER_MINUTE)
    assert_matches_sql(reports.read(), odd, results_sql.DISTINCT_REPORTS)


def test_reading_jobs_match_reference_sql_across_batches(tmp_path, run, deliver, odd):
    def start_jobs(runner, readings_df):
        return (
            station_events.log_state_changes(
                runner, readings_df, f"{tmp_path}/changes"
            ),
            station_events.watch_for_silence(runner, readings_df, f"{tmp_path}/alerts"),
            dashboards.track_sliding_hourly_totals(
                runner, readings_df, f"{tmp_path}/totals"
            ),
        )

    duplicates = []
    for chunk in fetch_in_chunks(
        odd, "FROM station_readings ORDER BY received_at, reading_id"
    ):
        changes, alerts, totals = run(start_jobs, deliver(*chunk, *duplicates))
        duplicates = chunk[::10]
    assert_matches_sql(changes.read(), odd, results_sql.STATE_CHANGES)
    assert_matches_sql(alerts.read(), odd, results_sql.SILENCE_GAPS)
    assert_matches_sql(
        totals.read().drop("total_bikes"), odd, results_sql.SLIDING_HOURS
    )
    assert not run.recorded(progress.STATE_ROWS)


def test_reports_of_any_age_are_deduplicated_without_streaming_state(
    tmp_path, run, table
):
    flat = Producer(tmp_path / "flat")
    for seconds in ((0, 0, 1), (1, 900_000), (900_000, 2, 0)):
        flat.send(*(station(second=second, name=None) for second in seconds))
        report_log = run(station_events.log_distinct_reports, flat.topic, table)
    assert sorted_rows(report_log.read(), "last_updated") == [
        (T0 + s,) for s in (0, 1, 2, 900_000)
    ]
    assert not run.recorded(progress.STATE_ROWS)


def test_inactivity_alert_opens_as_global_event_time_advances_and_closes_on_next_report(
    run, deliver, table
):
    def ingest_and_read_alerts(*rows):
        return sorted_rows(
            run(station_events.watch_for_silence, deliver(*rows), table).read()
        )

    assert ingest_and_read_alerts(reading(1, "a", 0), reading(2, "b", 10_800)) == []
    assert ingest_and_read_alerts(reading(3, "b", 10_801)) == [("a", T0, None, 10_801)]
    assert ingest_and_read_alerts(reading(4, "a", 12_000)) == [
        ("a", T0, T0 + 12_000, 12_000)
    ]


def test_change_snapshot_contains_latest_reading_per_affected_window(
    spark, tmp_path, run, deliver
):
    snapshot = CsvSnapshot(spark, f"{tmp_path}/snapshot")

    def ingest_and_read_snapshot(*rows):
        run(
            windows.publish_changed_windows,
            deliver(*rows),
            snapshot,
            f"{tmp_path}/changes",
        )
        return sorted_rows(snapshot.read(), "station_id", "bikes_available")

    assert ingest_and_read_snapshot(reading(1, "a", 9, bikes=1), reading(2, "b")) == [
        ("a", 1),
        ("b", 5),
    ]
    assert ingest_and_read_snapshot(reading(3, "a", 8, bikes=2)) == [("a", 1)]
    assert ingest_and_read_snapshot(reading(4, None)) == [("a", 1)]


def test_closed_window_is_appended_once_and_evicted_from_state(
    spark, run, deliver, table
):
    def ingest_and_read_history(*rows):
        run(windows.append_closed_windows, deliver(*rows), table)
        closed_windows_df = windows.read_closed_windows(spark, table)
        return sorted_rows(
            closed_windows_df, "window_start", "bikes_available", "accepted_rows"
        )

    assert (
        ingest_and_read_history(reading(1, second=5, bikes=1), reading(2, second=1_199))
        == []
    )
    assert ingest_and_read_history(
        reading(3, second=6, bikes=2), reading(4, second=1_200)
    ) == [(T0, 2, 2)]
    assert ingest_and_read_history(reading(5, second=7), reading(6, second=8)) == [
        (T0, 2, 2)
    ]
    assert run.recorded(progress.STATE_ROWS)[-1] == 2
    assert sum(run.recorded(progress.LATE_ROWS)) == 2


def test_late_rows_are_counted_after_millisecond_timestamp_advances_watermark(
    run, deliver, table
):
    for batch in (
        [reading(1, last_updated=1000 * T0)],
        [reading(2), reading(2), reading(3, "b")],
    ):
        run(windows.append_closed_windows, deliver(*batch), table)
    assert run.recorded(progress.LATE_ROWS) == [0, 3]
    assert run.recorded(metrics.INPUT_ROWS) == [1, 3]


def test_csv_view_includes_new_files_and_is_recreated_after_restart(
    spark, tmp_path, run, table
):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    for file_index, rows in enumerate([[(1, 0), (2, 1)], [(3, 0), (4, 600)], []]):
        csv_lines = [
            f"{bikes},9,true,true,{T0 + second},7,Pier,1.5,2.5"
            for bikes, second in rows
        ]
        (input_dir / f"{file_index}.csv").write_text(
            "\n".join([CSV_HEADER, *csv_lines])
        )
        os.utime(input_dir / f"{file_index}.csv", (T0 - file_index * 30 * 86_400,) * 2)
        spark.catalog.dropTempView("current_windows")
        run(windows.serve_latest_from_csv, str(input_dir), table, "current_windows")
    assert sorted_rows(spark.sql("SELECT bikes_available FROM current_windows")) == [
        (2,),
        (4,),
    ]
