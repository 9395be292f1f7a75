"""Tests for sources, sinks and the shared directory: round trips, idempotency and failed writes."""

from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from spokewise import schemas
from spokewise.session import materialize, overridden, get_shared_dir
from spokewise.sinks.appends import append_missing
from spokewise.sinks.batches import BatchLog, StateTable
from spokewise.sinks.snapshots import CsvSnapshot
from spokewise.sinks.versions import PartitionedTable, VersionStore
from spokewise.sources.topics import (
    FolderTopic,
    KafkaTopic,
    create_folder_topic,
    open_topic,
)
from tests.compare import sorted_rows
from tests.samples import CSV_HEADER, at, make_df, messages, station


def numbers(*values: int):
    return make_df("id bigint", zip(values))


def test_materialize_writes_to_shared_dir(spark):
    materialized_df = materialize(numbers(1, 2))
    assert sorted_rows(materialized_df) == [(1,), (2,)]
    assert all(
        spark.conf.get("spark.checkpoint.dir") in file
        for file in materialized_df.inputFiles()
    )


def test_cluster_without_shared_dir_raises():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_overridden_config_is_restored(spark):
    with overridden(spark, {"spark.sql.shuffle.partitions": "9", "some.other": "on"}):
        assert spark.conf.get("spark.sql.shuffle.partitions") == "9"
    assert spark.conf.get("spark.sql.shuffle.partitions") == "2"
    assert spark.conf.get("some.other", None) is None


def test_snapshot_round_trips(spark, tmp_path):
    names = (
        'Pier "9", West',
        " outer ",
        "Åland 🚲",
        "",
        None,
        "a\nb",
        "c:\\",
        'x\\",y',
        "#1",
        " ",
    )
    names += ("a\r\nb\r", "␊ ␍ ␛1 ␛")
    stations_df = make_df(
        schemas.STATION_SCHEMA,
        [station(f"0{n}", name=name) for n, name in enumerate(names)],
    )
    snapshot = CsvSnapshot(spark, str(tmp_path))
    snapshot.replace(stations_df)
    assert sorted_rows(snapshot.read()) == sorted_rows(stations_df)


def test_single_file_snapshot_has_one_header_and_preserves_order(spark, tmp_path):
    stations_df = (
        make_df(schemas.STATION_SCHEMA, map(station, "cab"))
        .repartition(3)
        .orderBy("station_id")
    )
    (file,) = Path(CsvSnapshot(spark, str(tmp_path), True).replace(stations_df)).glob(
        "*.csv"
    )
    header, *lines = file.read_text().splitlines()
    assert header == CSV_HEADER
    assert [line.split(",")[5] for line in lines] == ["a", "b", "c"]


def test_failed_write_or_empty_batch_does_not_replace_snapshot(spark, tmp_path):
    stations_df = make_df(schemas.STATION_SCHEMA, map(station, "ab"))
    snapshot = CsvSnapshot(spark, str(tmp_path))
    snapshot.write_batch(stations_df, 0)
    snapshot.write_batch(stations_df.limit(0), 1)
    failing_expr = expr("if(station_id = 'b', raise_error('disk full'), 'new name')")
    with pytest.raises(Exception, match="disk full"):
        snapshot.replace(stations_df.repartition(2).withColumn("name", failing_expr))
    assert snapshot.versions.numbers() == [0]
    assert sorted_rows(snapshot.read()) == sorted_rows(stations_df)


def test_writer_expires_only_its_own_versions(spark, tmp_path):
    VersionStore(spark, str(tmp_path)).store(numbers(0))
    version_store = VersionStore(spark, str(tmp_path), retire_after=0)
    for value in (1, 2, 3):
        version_store.store(numbers(value))
    assert version_store.numbers() == [0, 2, 3]


@pytest.mark.parametrize("retire_after", [None, 3_600])
def test_unexpired_versions_are_retained_regardless_of_count(
    spark, tmp_path, retire_after
):
    version_store = VersionStore(spark, str(tmp_path), retire_after)
    for version in range(15):
        version_store.publish_file("text", b"", version)
    assert version_store.numbers() == list(range(15))


def test_partially_committed_version_is_ignored(spark, tmp_path):
    table = StateTable(spark, str(tmp_path), "id bigint")
    table.save(numbers(1), 0)
    numbers(2).write.parquet(f"{tmp_path}/version=1")
    assert sorted_rows(table.read()) == [(1,)]
    assert sorted_rows(table.save(numbers(2, 3), 1)) == [(2,), (3,)]


def test_partition_overwrite_preserves_other_partitions_and_can_clear_one(
    spark, tmp_path
):
    schema, (monday, tuesday, friday) = "day date, id bigint", (
        date(2024, 3, d) for d in (4, 5, 8)
    )
    table = PartitionedTable(spark, str(tmp_path), schema, "day")
    table.replace(make_df(schema, [(monday, 1), (tuesday, 2), (friday, 3)]))
    table.replace(make_df(schema, [(monday, 4)]), [f"day={monday}", f"day={friday}"])
    assert sorted_rows(table.read()) == [(monday, 4), (tuesday, 2)]


def test_append_missing_inserts_only_new_keys(tmp_path):
    append_missing(numbers(1, 2), f"{tmp_path}/table", ["id"])
    assert sorted_rows(append_missing(numbers(2, 3), f"{tmp_path}/table", ["id"])) == [
        (1,),
        (2,),
        (3,),
    ]


def test_batch_replay_is_idempotent(spark, tmp_path):
    batch_log = BatchLog(spark, f"{tmp_path}/log", "id bigint")
    state_table = StateTable(spark, f"{tmp_path}/total", "id bigint")
    for batch_id, value in ((0, 1), (1, 10), (1, 10)):
        batch_log.append(numbers(value), batch_id)
        total_df = (
            state_table.before(batch_id)
            .union(numbers(value))
            .agg(F.sum("id").alias("id"))
        )
        state_table.save(total_df, batch_id)
    assert sorted_rows(batch_log.read()) == [(1,), (10,)]
    assert sorted_rows(state_table.read()) == [(11,)]


def test_folder_topic_assigns_increasing_record_ids(spark, tmp_path):
    topic = create_folder_topic(spark, str(tmp_path))
    for payloads in (("a", "a"), (), ("b", None)):
        topic.publish(messages(*payloads))
    rows = sorted_rows(topic.read(spark), "record_id", "raw_payload")
    assert [payload for _, payload in rows][:2] == ["a", "a"] and len(dict(rows)) == 4
    assert sorted_rows(topic.last_published(spark), "raw_payload") == [(None,), ("b",)]


def test_kafka_topic_reads_from_latest_offsets_with_configured_protocol():
    topic = open_topic("kafka://one:9094,two:9094/status", "SSL")
    connection_options = {
        "kafka.bootstrap.servers": "one:9094,two:9094",
        "kafka.security.protocol": "SSL",
    }
    assert topic.read_options(skip_expired=True) == connection_options | {
        "subscribe": "status",
        "startingOffsets": "latest",
        "failOnDataLoss": "false",
    }
    assert topic.read_options()["failOnDataLoss"] == "true"
    assert topic.write_options() == connection_options | {"topic": "status"}
    assert open_topic("hdfs://store/topics/status") == FolderTopic(
        "hdfs://store/topics/status"
    )
    with pytest.raises(ValueError):
        open_topic("kafka://one:9094")


def test_kafka_uri_accepts_connector_options():
    uri = "kafka://one:9094/status?startingOffsets=earliest&kafka.sasl.mechanism=PLAIN"
    options = open_topic(uri, batch_size=500).read_options()
    assert (options["subscribe"], options["startingOffsets"]) == ("status", "earliest")
    assert (options["kafka.sasl.mechanism"], options["maxOffsetsPerTrigger"]) == (
        "PLAIN",
        "500",
    )


def test_kafka_records_round_trip():
    schema = (
        "key binary, value binary, partition int, offset bigint, timestamp timestamp"
    )
    records_df = make_df(
        schema, [(b"k", "Å".encode(), 1, 7, at(1)), (None, None, 0, 8, at(2))]
    )
    decoded_df = KafkaTopic.decode(records_df)
    assert decoded_df.dtypes == messages().dtypes
    assert [row[2:] for row in sorted_rows(decoded_df)] == [("k", "Å"), (None, None)]
    assert sorted_rows(KafkaTopic.encode(decoded_df), "key", "value") == [
        (None, None),
        ("k", "Å"),
    ]
