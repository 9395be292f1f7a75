"""Tests for CLI command output and exit codes. Malformed messages are synthetic."""

import json
import re
from pathlib import Path

import pytest

from spokewise import queries, schemas
from spokewise.cli import main
from spokewise.feeds.lenient import parse_flat
from spokewise.plans import ingest_sql
from spokewise.plans.archive import history_table
from spokewise.plans.readings_sql import (
    DISTINCT_READINGS,
    HAS_KEYS,
    LATEST_READINGS,
    STATION_COLUMNS_SQL,
    qualify_latest,
)
from spokewise.sinks.metrics import MetricsTable
from spokewise.sinks.snapshots import CsvSnapshot
from spokewise.sources.topics import FolderTopic
from spokewise.streaming import results_sql
from tests.compare import assert_same_rows, connect_duckdb, sorted_rows
from tests.samples import (
    CSV_HEADER,
    T0,
    Producer,
    add_parquet_file,
    at,
    information_entry,
    information_message,
    network_entry,
    network_message,
    status_entry,
    status_message,
)
from tests.statements import STATEMENTS


@pytest.fixture
def command(tmp_path):
    """Return a function that runs a command line, replacing `~` with `tmp_path`."""
    return lambda line: main([arg.replace("~", str(tmp_path)) for arg in line.split()])


@pytest.mark.parametrize(
    "line",
    [
        "archive --source coast=~/in --archive ~/out",
        "archive --source coast --archive ~/out --restart ~/restart",
        "archive --source coast=~/in --archive= --restart ~/restart",
        "strict-load --source moon=~/in --output ~/out",
        "query no_such_query --data ~",
    ],
)
def test_invalid_arguments_exit_without_writing_files(tmp_path, command, line):
    with pytest.raises(SystemExit, match="2"):
        command(line)
    assert not list(tmp_path.iterdir())


def test_help_and_docs_describe_every_query(command, capsys):
    with pytest.raises(SystemExit, match="0"):
        command("query --help")
    assert (
        re.findall(r"^(\w+)\n    \S", capsys.readouterr().out, re.MULTILINE)
        == queries.__all__
    )
    query_docs = (Path(__file__).parents[1] / "docs" / "queries.md").read_text()
    assert set(queries.__all__) <= set(
        re.findall(r"^\| `(\w+)` \|", query_docs, re.MULTILINE)
    )


def test_check_reports_age_and_fails_only_on_probe_failure(
    spark, tmp_path, command, capsys
):
    (tmp_path / "mart.csv").write_text(
        f"{CSV_HEADER}\n1,2,true,true,{T0},7,Pier,1.5,2.5\n"
    )
    (tmp_path / "job.json").write_text('{"jobFlowId": "j-1"}')
    check_cmd = "check ~/mart.csv --metrics ~/metrics --job-info ~/job.json --now"
    assert [command(f"{check_cmd} {T0 + age}") for age in (10, 601)] == [0, 1]
    assert capsys.readouterr().out.splitlines() == [
        "station-last-updated-age: 10 Seconds ok",
        "station-last-updated-age: 601 Seconds FAILED",
    ]
    metrics_df = MetricsTable(spark, f"{tmp_path}/metrics").read()
    assert sorted_rows(metrics_df, "dimensions.JobFlowId") == [("j-1",)] * 14


def test_strict_load_reports_first_rejected_record(tmp_path, command, capsys):
    coast = Producer(tmp_path / "coast").send(network_message(0, network_entry()))
    assert command("strict-load --source coast=~/coast --output ~/rows") == 0
    coast.send("<html>")
    assert command("strict-load --source coast=~/coast --output ~/rows") == 1
    assert "coast: stopped at record 2" in capsys.readouterr().out


def test_chain_resumes_and_its_archive_supports_compaction_and_backfill(
    spark, tmp_path, command
):
    status, info, coast, _ = (
        Producer(tmp_path / f) for f in ("status", "info", "coast", "inland")
    )
    chain_cmd = "chain --status ~/status --info ~/info --coast ~/coast --inland ~/inland --root ~/out"
    snapshot = CsvSnapshot(spark, f"{tmp_path}/out/snapshot")
    info.send(information_message(0, information_entry("7")))
    for second, bikes in ((10, 1), (20, 2)):
        status.send(status_message(second, status_entry("7", bikes)))
        coast.send(network_message(second, network_entry("a1", second, bikes)), "{")
        assert command(f"{chain_cmd} --now {T0 + 30}") == 0
        bikes_by_station = dict(
            sorted_rows(snapshot.read(), "station_id", "bikes_available")
        )
        assert bikes_by_station == {"7": bikes, "a1": bikes}
    assert spark.read.parquet(f"{tmp_path}/out/rejects").count() == 2

    assert command("compact --archive ~/out/archive --output ~/compacted") == 0
    assert spark.read.parquet(f"{tmp_path}/compacted").count() == 7
    backfill_cmd = (
        "backfill --archive ~/out/archive --history ~/history --rejects ~/rejects"
    )
    assert command(f"{backfill_cmd} --day 2024-03-10") == 0
    history_df = history_table(spark, f"{tmp_path}/history").read()
    coast_df = snapshot.read().filter("station_id = 'a1'")
    assert sorted_rows(history_df, *schemas.STATION_COLUMNS) == sorted_rows(coast_df)


@pytest.mark.parametrize("kind", ["forecast", "stockout", "usage", "faults"])
def test_trained_model_scores_unseen_stations(spark, tmp_path, command, folders, kind):
    train_path, test_path = (
        f"{folders[dataset]}/station_readings.parquet" for dataset in ("odd", "sample")
    )
    assert command(f"learn {kind} --readings {train_path} --model ~/model") == 0
    assert (
        command(f"apply {kind} --readings {test_path} --model ~/model --output ~/out")
        == 0
    )
    results_df = spark.read.parquet(f"{tmp_path}/out/version=0")
    assert (
        results_df.dropna(subset=results_df.columns[-1:])
        .select("station_id")
        .distinct()
        .count()
        > 100
    )


# In these command lines, `@` is a placeholder for the input data folder.
STATUS_AND_INFO = "--status @/status_messages.parquet --info @/info_messages.parquet"
FLAT = "@/flat_messages.parquet"
COAST = "@/coast_messages.parquet"
READINGS = "--readings @/station_readings.parquet"


def in_table(spark, out: str):
    return spark.read.parquet(out)


def in_snapshot(spark, out: str):
    return CsvSnapshot(spark, out).read()


def in_flat_topic(spark, out: str):
    return parse_flat(FolderTopic(out).last_published(spark))


FLAT_MESSAGES = "SELECT message_key, raw_payload FROM flat_messages"
FLAT_STATIONS = f"""SELECT {STATION_COLUMNS_SQL} FROM ({ingest_sql.FLAT_ROWS}) WHERE {HAS_KEYS}
                    {qualify_latest("station_id", "last_updated, record_id")}"""

# Maps each command line to its output reader and the SQL for the expected rows.
OUTPUTS = {
    f"archive --source any={FLAT} --archive ~/out --restart ~/r": (
        in_table,
        FLAT_MESSAGES,
    ),
    f"enrich {STATUS_AND_INFO} --output ~/out --rejects ~/x --restart ~/r": (
        in_flat_topic,
        results_sql.ENRICHED_STATIONS,
    ),
    f"pair-status {STATUS_AND_INFO} --table ~/out --restart ~/r --final": (
        in_table,
        results_sql.ALL_STATUS_PAIRED,
    ),
    f"mart --flat {FLAT} --coast {COAST} --inland @/inland_messages.parquet --snapshot ~/out"
    " --rejects ~/x --restart ~/r --per-station --single-file": (
        in_snapshot,
        f"""SELECT {STATION_COLUMNS_SQL} FROM ({ingest_sql.CITY_ROWS}) WHERE {HAS_KEYS}
            {qualify_latest("station_id", "last_updated, feed, record_id, list_pos")}""",
    ),
    f"relay --source {FLAT} --target ~/out --restart ~/r": (in_table, FLAT_MESSAGES),
    f"probe-feeds --source flat={FLAT} --table ~/out --restart ~/r": (
        in_table,
        f"FROM ({results_sql.FAULTS_PER_MINUTE}) WHERE feed = 'flat'",
    ),
    f"distinct-reports --flat {FLAT} --table ~/out --restart ~/r": (
        in_table,
        results_sql.DISTINCT_REPORTS,
    ),
    f"changed-windows {READINGS} --snapshot ~/out --table ~/log --restart ~/r": (
        in_snapshot,
        f"SELECT {STATION_COLUMNS_SQL} FROM ({STATEMENTS['latest_per_window']})",
    ),
    f"closed-windows {READINGS} --table ~/out --restart ~/r": (
        in_table,
        f"""SELECT window_start, {STATION_COLUMNS_SQL} FROM ({STATEMENTS["latest_per_window"]})
            QUALIFY window_start + 1200 <= max(last_updated) OVER ()""",
    ),
    f"state-changes {READINGS} --table ~/out --restart ~/r": (
        in_table,
        results_sql.STATE_CHANGES,
    ),
    f"silence-alerts {READINGS} --table ~/out --restart ~/r": (
        in_table,
        results_sql.SILENCE_GAPS,
    ),
    f"last-hour {READINGS} --table ~/out --restart ~/r": (
        in_table,
        results_sql.SLIDING_HOURS,
    ),
    "publish-polls --polls @/poll_responses.parquet --topics ~/out --metrics ~/metrics": (
        in_table,
        f"SELECT message_key, raw_payload FROM ({ingest_sql.ENVELOPED_POLLS})",
    ),
    f"route --source coast={COAST} --output ~/out": (
        in_table,
        f"FROM ({ingest_sql.MESSAGE_ROUTES}) WHERE feed = 'coast'",
    ),
    f"quarantine --source coast={COAST} --rejects ~/out": (
        in_table,
        f"FROM ({ingest_sql.REJECTED_MESSAGES}) WHERE feed = 'coast'",
    ),
    f"publish-snapshot {READINGS} --snapshot ~/out": (
        in_snapshot,
        f"SELECT {STATION_COLUMNS_SQL} FROM {LATEST_READINGS}",
    ),
    f"export-messages {READINGS} --output ~/text --topic ~/out": (
        in_flat_topic,
        f"SELECT station_id, last_updated, name, bikes_available FROM {DISTINCT_READINGS}",
    ),
    f"upsert --source flat={FLAT} --table ~/out": (in_table, FLAT_STATIONS),
    "query chatty_stations --data @ --output ~/out": (
        in_table,
        STATEMENTS["chatty_stations"],
    ),
}


@pytest.mark.parametrize("line", OUTPUTS, ids=lambda line: line.split()[0])
def test_command_writes_expected_rows(spark, tmp_path, command, folders, line):
    assert command(line.replace("@", folders["odd"])) == 0
    read_output, expected_sql = OUTPUTS[line]
    with connect_duckdb(folders["odd"]) as db:
        expected = db.sql(expected_sql).to_arrow_table()
    assert expected.num_rows
    actual_df = read_output(spark, f"{tmp_path}/out").select(expected.column_names)
    assert_same_rows(actual_df.toArrow(), expected)


def test_system_processes_polls_and_warm_start_bootstraps_from_archive(
    spark, tmp_path, command
):
    body = json.dumps(network_message(0, network_entry("a1"))["payload"])
    poll = (
        1,
        at(T0),
        "producer_station-coast",
        "station_data_coast",
        "m",
        200,
        None,
        body,
    )
    add_parquet_file(tmp_path / "polls", schemas.POLL_SCHEMA, [poll])
    assert (
        command(f"system --polls ~/polls --broker ~/topics --root ~/out --now {T0}")
        == 0
    )
    Producer(tmp_path / "coast")
    warm_start_cmd = (
        "warm-start --source coast=~/coast --archive ~/out/archive --snapshot ~/warm"
    )
    assert command(f"{warm_start_cmd} --rejects ~/x --restart ~/r") == 0
    for snapshot_dir in ("out/snapshot", "warm"):
        assert sorted_rows(
            in_snapshot(spark, f"{tmp_path}/{snapshot_dir}"), "station_id"
        ) == [("a1",)]
