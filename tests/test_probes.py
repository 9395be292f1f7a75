"""Tests for the seven data quality probes and the CSV readers. All malformed lines are synthetic."""

import pytest
from pyspark.sql.functions import col

from spokewise import schemas
from spokewise.plans.probes import PROBES, probe_table
from spokewise.plans.quality import check_snapshot, station_table_probes
from spokewise.sinks.metrics import MetricsTable
from spokewise.sinks.snapshots import CsvSnapshot
from spokewise.sources.snapshots import parse_snapshot_files, read_csv, to_station_rows
from spokewise.streaming.windows import serve_latest_from_csv
from tests.compare import sorted_rows
from tests.runs import JobHarness
from tests.samples import CSV_HEADER, T0, make_df, reading, readings, station

VALID_CSV = f"""{CSV_HEADER}
3,4,true,true,{T0},7,"Pier, West",48.25,11.5
0,9,false,true,{T0},07,Mill Quay,48.75,11.125
"""
AGE_PROBE = "station-last-updated-age"

CASES = {
    "sound": (VALID_CSV, 600, {}),
    "stale": (VALID_CSV, 601, {AGE_PROBE: 601}),
    "no latitude": (VALID_CSV.replace("48.75", ""), 10, {"null-latitude": 1}),
    "no longitude": (VALID_CSV.replace("11.125", ""), 10, {"null-longitude": 1}),
    "repeated id": (
        VALID_CSV.replace(",07,", ",7,"),
        10,
        {"duplicated-station-ids": 1},
    ),
    "negative": (VALID_CSV.replace("3,4", "-3,-4"), 10, {"negative-counts": 1}),
    "renamed": (VALID_CSV.replace("longitude", "lon"), 10, {"misnamed-fields": 1}),
    "whole degrees": (
        VALID_CSV.replace(".25", "").replace(".75", ""),
        10,
        {"mistyped-fields": 1},
    ),
    "header alone": (CSV_HEADER, 10, {"mistyped-fields": 2, AGE_PROBE: None}),
}


@pytest.fixture
def file(tmp_path):
    return tmp_path / "snapshot.csv"


def collect_failures(results_df) -> dict:
    return dict(sorted_rows(results_df.filter("failed"), "probe", "value"))


@pytest.mark.parametrize(("content", "age", "expected"), CASES.values(), ids=CASES)
def test_file_defect_fails_only_expected_probes(
    spark, tmp_path, file, content, age, expected
):
    file.write_text(content)
    metrics = MetricsTable(spark, f"{tmp_path}/metrics")
    assert (
        collect_failures(check_snapshot(spark, str(file), T0 + age, metrics))
        == expected
    )


@pytest.mark.parametrize(("content", "age", "expected"), CASES.values(), ids=CASES)
def test_table_defect_fails_only_expected_probes(spark, file, content, age, expected):
    file.write_text(content.replace(",07,", ",8,"))
    assert (
        collect_failures(probe_table(read_csv(spark, str(file), infer=True), T0 + age))
        == expected
    )


def test_empty_file_emits_all_seven_metrics(spark, tmp_path, file):
    file.write_text("")
    metrics = MetricsTable(spark, f"{tmp_path}/metrics")
    results_df = check_snapshot(spark, str(file), T0, metrics, "j-1")
    assert collect_failures(results_df) == {
        "mistyped-fields": 2,
        "misnamed-fields": 2,
        AGE_PROBE: None,
    }
    assert sorted_rows(
        metrics.read(), "metric", "unit", "namespace", "dimensions.JobFlowId"
    ) == sorted(
        (
            probe.name,
            "Seconds" if probe.name == AGE_PROBE else "Count",
            "stationMart-monitoring",
            "j-1",
        )
        for probe in PROBES
    )


def test_malformed_lines_parse_identically_from_column_and_file(spark, file):
    null_row = (None,) * 9
    cases = {
        '+1,-2,TRUE,fAlse,3, 7 ,"a \\"b\\", c",1.,.5e1,x': (
            *(1, -2, True, False, 3),
            *(" 7 ", 'a "b", c', 1.0, 5.0),
        ),
        '1.0, 2,1,yes,9223372036854775808,"",,"48,25",NaN': null_row,
        "2147483648,0x1,t,,1e3,,,1d,Infinity": null_row,
        ",": null_row,
        '"5"': (5, *null_row[1:]),
        ',,,,,a"b,"open, 1.5,2.5': (*null_row[:5], 'a"b', "open, 1.5,2.5", None, None),
    }
    content = "\r\n".join(["  ", "any,header", "", *cases, " "])
    file.write_bytes(content.encode())
    files_df = make_df("snapshot_id bigint, content string", [(1, content)])
    expected = sorted_rows(make_df(schemas.STATION_SCHEMA, cases.values()))
    assert (
        sorted_rows(to_station_rows(parse_snapshot_files(files_df)).drop("snapshot_id"))
        == expected
    )
    assert sorted_rows(read_csv(spark, str(file))) == expected


def test_all_three_readers_agree_on_unescaped_quotes_and_carriage_returns(
    spark, tmp_path
):
    names = {"Mill\rQuay": "Mill\rQuay", '"Old" Mill': "Old Mill", '"a""b"': 'a"b"'}
    lines = [f"1,2,true,true,{T0},{n},{name},1.5,2.5" for n, name in enumerate(names)]
    content = "\n".join(["", CSV_HEADER, *lines])
    (tmp_path / "inbox").mkdir()
    (tmp_path / "inbox" / "0.csv").write_bytes(content.encode())
    JobHarness(spark, tmp_path)(
        serve_latest_from_csv, f"{tmp_path}/inbox", f"{tmp_path}/log", "followed"
    )
    files_df = make_df("snapshot_id bigint, content string", [(1, content)])
    parsed_df = to_station_rows(parse_snapshot_files(files_df))
    for actual_df in (
        parsed_df,
        read_csv(spark, f"{tmp_path}/inbox"),
        spark.table("followed"),
    ):
        assert sorted_rows(actual_df, "name", "longitude") == sorted(
            (name, 2.5) for name in names.values()
        )


def test_multi_split_file_skips_header_only_once(spark, file):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    file.write_text(
        "\n".join([CSV_HEADER, *(f"{n},2,true,true,{T0},7" for n in range(200))])
    )
    assert sorted_rows(read_csv(session, str(file)), "bikes_available") == list(
        zip(range(200))
    )


@pytest.mark.parametrize("bad_part", [0, 1])
def test_swapped_columns_in_one_part_file_fail_check(spark, tmp_path, bad_part):
    parts = [VALID_CSV, VALID_CSV.replace("7,", "8,")]
    parts[bad_part] = parts[bad_part].replace(
        "latitude,longitude", "longitude,latitude"
    )
    (tmp_path / "parts").mkdir()
    for part_idx, content in enumerate(parts):
        (tmp_path / "parts" / f"{part_idx}.csv").write_text(content)
    results_df = check_snapshot(
        spark, f"{tmp_path}/parts", T0, MetricsTable(spark, f"{tmp_path}/m")
    )
    assert collect_failures(results_df) == {"misnamed-fields": 2}


def test_valid_snapshot_passes_with_special_characters_in_names(spark, tmp_path):
    names = ("a\nb", "a\r\n,b", 'Pier "9", West', "c:\\", 'x\\",y', '"', "\\,")
    stations_df = make_df(
        schemas.STATION_SCHEMA, [station(name, name=name) for name in names]
    )
    CsvSnapshot(spark, f"{tmp_path}/csv").replace(stations_df)
    results_df = check_snapshot(
        spark, f"{tmp_path}/csv", T0, MetricsTable(spark, f"{tmp_path}/m")
    )
    assert collect_failures(results_df) == {}


def test_all_seven_probes_can_fail_on_stored_table(spark, tmp_path):
    invalid_rows = [reading(1, bikes=-1, latitude=None), reading(2, longitude=None)]
    mistyped_df = readings(invalid_rows).withColumn(
        "latitude", col("latitude").cast("string")
    )
    renamed_df = mistyped_df.withColumnRenamed("longitude", "lon")
    renamed_df.write.parquet(f"{tmp_path}/station_readings.parquet")
    failures = collect_failures(
        station_table_probes(spark, str(tmp_path), now=T0 + 601)
    )
    assert failures == {probe.name: 1 for probe in PROBES} | {AGE_PROBE: 601}
