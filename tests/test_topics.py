"""Tests for topic starting offsets, batch size limits and Kafka connector options."""

import os
import time

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.streaming import DataStreamReader

from spokewise import schemas
from spokewise.plans.archive import read_archive
from spokewise.plans.ingest import publish_polls
from spokewise.plans.mart import export_messages
from spokewise.sinks import metrics
from spokewise.sinks.snapshots import CsvSnapshot
from spokewise.sinks.versions import VersionStore
from spokewise.sources import files
from spokewise.sources.brokers import open_broker
from spokewise.sources.topics import create_folder_topic, open_topic
from spokewise.streaming.archive import archive_feeds
from spokewise.streaming.mart import maintain_mart
from spokewise.streaming.relay import relay_topic
from tests.compare import sorted_rows
from tests.runs import JobHarness
from tests.samples import T0, Producer, add_parquet_file, at, make_df, reading, readings

KAFKA_RECORD_SCHEMA = (
    "key binary, value binary, partition int, offset bigint, timestamp timestamp"
)


@pytest.fixture
def run(spark, tmp_path):
    return JobHarness(spark, tmp_path)


@pytest.fixture
def kafka_calls(monkeypatch, tmp_path):
    """Patch in a fake Kafka connector that reads `inbound`, writes `outbound` and records its options."""
    calls = []

    class FakeKafkaConnector:
        def __init__(self, parquet):
            self._parquet = parquet

        def options(self, **options):
            calls.append(options)
            return self

        def load(self):
            return self._parquet.schema(KAFKA_RECORD_SCHEMA).load(f"{tmp_path}/inbound")

        def save(self):
            self._parquet.save(f"{tmp_path}/outbound", mode="append")

    def wrap_format(original):
        def patched_format(self, name):
            return (
                FakeKafkaConnector(original(self, "parquet"))
                if name == "kafka"
                else original(self, name)
            )

        return patched_format

    for io_class in (DataStreamReader, DataFrameWriter):
        monkeypatch.setattr(io_class, "format", wrap_format(io_class.format))
    return calls


def test_kafka_relay_subscribes_to_source_and_publishes_to_target(
    spark, tmp_path, run, kafka_calls
):
    add_parquet_file(
        tmp_path / "inbound", KAFKA_RECORD_SCHEMA, [(b"k", "Å".encode(), 0, 7, at(1))]
    )
    source, target = (
        open_topic(f"kafka://one:9094/{name}", "SSL") for name in ("in", "out")
    )
    run(relay_topic, "status", source, target)
    read_options, write_options = kafka_calls
    assert (read_options["subscribe"], read_options["startingOffsets"]) == (
        "in",
        "latest",
    )
    assert read_options["maxOffsetsPerTrigger"] > 0 and write_options["topic"] == "out"
    assert {call["kafka.security.protocol"] for call in kafka_calls} == {"SSL"}
    assert sorted_rows(spark.read.parquet(f"{tmp_path}/outbound")) == [("k", "Å")]


def test_polls_are_published_to_kafka_once_with_message_keys(
    spark, tmp_path, kafka_calls
):
    polls = [
        (n, at(T0), "p", topic, f"m{n}", 200, 2, "{}") for n, topic in enumerate("aab")
    ]
    broker = open_broker(spark, "kafka://one:9094")
    metrics_table = metrics.MetricsTable(spark, f"{tmp_path}/metrics")
    for batch in (polls[:2], polls):
        publish_polls(
            make_df(schemas.POLL_SCHEMA, batch),
            f"{tmp_path}/topics",
            metrics_table,
            broker=broker,
        )
    published_df = spark.read.parquet(f"{tmp_path}/outbound")
    assert sorted_rows(published_df, "topic", "key") == [
        ("a", "m0"),
        ("a", "m1"),
        ("b", "m2"),
    ]
    assert kafka_calls[0]["kafka.bootstrap.servers"] == "one:9094"


def test_folder_topic_starts_from_latest_and_resumes_after_restart(
    spark, tmp_path, run
):
    producer = Producer(tmp_path / "a feed").send("old")
    target = create_folder_topic(spark, f"{tmp_path}/out")

    def start_relay(runner):
        relay_topic(
            runner,
            "coast",
            runner.from_latest({"coast": producer.topic})["coast"],
            target,
        )

    run(start_relay)
    for payload in ("during the stop", "later"):
        producer.send(payload)
        run(start_relay)
    assert sorted_rows(target.read(spark), "raw_payload") == [
        ("during the stop",),
        ("later",),
    ]
    assert sum(run.recorded(metrics.INPUT_ROWS)) == 2


def test_restored_file_is_read_regardless_of_modification_time(spark, tmp_path, run):
    producer = Producer(tmp_path / "feed").send("new")
    run(archive_feeds, {"coast": producer.topic}, f"{tmp_path}/archive")
    producer.send("restored")
    os.utime(tmp_path / "feed" / "1.parquet", (time.time() - 30 * 86_400,) * 2)
    run(archive_feeds, {"coast": producer.topic}, f"{tmp_path}/archive")
    archive_df = read_archive(spark, f"{tmp_path}/archive", ["coast"])["coast"]
    assert sorted_rows(archive_df, "raw_payload") == [("new",), ("restored",)]


def test_backlog_is_split_into_batches_by_byte_limit(spark, tmp_path, run, monkeypatch):
    producer = Producer(tmp_path / "feed").send("a").send("b").send("c")
    with monkeypatch.context() as patch:
        patch.setattr(files, "BATCH_BYTES_PER_CORE", 1)
        messages_df = producer.topic.subscribe(spark)
    run(lambda runner: runner.start("count", messages_df.writeStream.format("noop")))
    assert run.recorded(metrics.INPUT_ROWS) == [1, 1, 1]


def test_mart_reads_topic_backfilled_from_readings(spark, tmp_path, run):
    readings_df = readings(
        [reading(1, "a", name='Pier "9"'), reading(2, "b", bikes=None)] * 2
    )
    topic = create_folder_topic(spark, f"{tmp_path}/flat")
    snapshot = CsvSnapshot(spark, f"{tmp_path}/csv")
    export_messages(readings_df, VersionStore(spark, f"{tmp_path}/text"), topic)
    run(maintain_mart, {"flat": topic}, snapshot, f"{tmp_path}/rejects")
    assert sorted_rows(snapshot.read()) == sorted_rows(
        readings_df.distinct(), *schemas.STATION_COLUMNS
    )
