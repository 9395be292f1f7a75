"""Commands for batch jobs over stored data."""

import time
from argparse import ArgumentParser, Namespace, RawDescriptionHelpFormatter
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from spokewise import queries, schemas
from spokewise.cli.commands import (
    JOB_INFO_OPTION,
    NOW_OPTION,
    READINGS_OPTION,
    REJECTS_OPTION,
    SECURITY_PROTOCOL_OPTION,
    SINGLE_FILE_OPTION,
    SNAPSHOT_OPTION,
    CommandRegistry,
    folder,
    job_flow_id,
    option,
    report_probes,
    sources_option,
    load_readings,
)
from spokewise.feeds.catalog import union_feeds, parse_feeds
from spokewise.feeds.strict import station_rows
from spokewise.plans import archive, ingest, mart
from spokewise.plans.quality import check_snapshot
from spokewise.sinks.metrics import MetricsTable
from spokewise.sinks.snapshots import CsvSnapshot
from spokewise.sinks.versions import VersionStore
from spokewise.sources.brokers import open_broker
from spokewise.sources.tables import CITY_FEEDS, POLLED_FEEDS
from spokewise.sources.topics import FolderTopic, open_topic

commands = CommandRegistry()

ARCHIVE_OPTION = folder("--archive", "the raw archive")
METRICS_OPTION = folder("--metrics", "the metrics table")
OUTPUT_OPTION = folder("--output", "the table to write")
POLLED_SOURCES_OPTION = sources_option(
    "a polled feed's name and the folder of its messages", POLLED_FEEDS
)


def _read_feeds(spark: SparkSession, options: Namespace) -> dict[str, DataFrame]:
    return {feed: FolderTopic(path).read(spark) for feed, path in options.source}


@commands.add(
    option("snapshot", "a CSV file, a folder of them, or a folder of versions"),
    METRICS_OPTION,
    NOW_OPTION,
    JOB_INFO_OPTION,
)
def check(spark: SparkSession, options: Namespace) -> int:
    """Run the seven data quality probes on a snapshot and store the results as metrics.

    Prints the snapshot age and every failed probe. The exit code is 1 if any probe fails.
    """
    now = int(time.time()) if options.now is None else options.now
    metrics = MetricsTable(spark, options.metrics)
    flow_id = job_flow_id(spark, options)
    return report_probes(check_snapshot(spark, options.snapshot, now, metrics, flow_id))


@commands.add(
    folder("--polls", "Parquet files of poll responses"),
    folder("--topics", "the folder that has one topic=NAME folder for each topic"),
    option("--broker", "kafka://servers to send the messages to as well"),
    SECURITY_PROTOCOL_OPTION,
    METRICS_OPTION,
)
def publish_polls(spark: SparkSession, options: Namespace) -> None:
    """Wrap poll responses in message envelopes and publish the new ones to their topics."""
    polls = spark.read.schema(schemas.POLL_SCHEMA).parquet(options.polls)
    broker = options.broker and open_broker(
        spark, options.broker, options.security_protocol
    )
    ingest.publish_polls(
        polls, options.topics, MetricsTable(spark, options.metrics), broker=broker
    )


@commands.add(POLLED_SOURCES_OPTION, OUTPUT_OPTION)
def route(spark: SparkSession, options: Namespace) -> None:
    """Route messages by their producer's dialect."""
    ingest.route_messages(_read_feeds(spark, options), options.output)


@commands.add(POLLED_SOURCES_OPTION, REJECTS_OPTION)
def quarantine(spark: SparkSession, options: Namespace) -> None:
    """Quarantine messages rejected by their feed's parser."""
    ingest.quarantine(parse_feeds(_read_feeds(spark, options)), options.rejects)


@commands.add(POLLED_SOURCES_OPTION, OUTPUT_OPTION)
def strict_load(spark: SparkSession, options: Namespace) -> int:
    """Load each feed up to its first rejected message.

    If a feed stops early, prints the rejected record's ID and exits with code 1.
    """
    results = ingest.load_until_first_reject(
        _read_feeds(spark, options), options.output
    ).collect()
    for row in results:
        outcome = "passed" if row.passed else f"stopped at record {row.stopped_at}"
        print(f"{row.feed}: {outcome}; {row.messages_loaded} messages loaded")
    return int(not all(row.passed for row in results))


@commands.add(ARCHIVE_OPTION, OUTPUT_OPTION)
def compact(spark: SparkSession, options: Namespace) -> None:
    """Publish a compacted, deduplicated copy of the raw archive."""
    feeds = archive.list_archived_feeds(spark, options.archive)
    messages = union_feeds(archive.read_archive(spark, options.archive, feeds))
    archive.compact(messages, archive.compacted_table(spark, options.output))


@commands.add(
    ARCHIVE_OPTION,
    folder("--history", "the mart's history"),
    REJECTS_OPTION,
    option(
        "--day",
        "an event day to rebuild; may be repeated; all by default",
        action="append",
        type=date.fromisoformat,
        metavar="YYYY-MM-DD",
    ),
)
def backfill(spark: SparkSession, options: Namespace) -> None:
    """Backfill the mart's history from the raw archive, by event date."""
    history = archive.history_table(spark, options.history)
    archive.rebuild_history(
        spark, options.archive, history, options.rejects, options.day
    )


@commands.add(READINGS_OPTION, SNAPSHOT_OPTION, SINGLE_FILE_OPTION)
def publish_snapshot(spark: SparkSession, options: Namespace) -> None:
    """Publish every station's latest reading as a new version of a CSV snapshot."""
    snapshot = CsvSnapshot(spark, options.snapshot, options.single_file)
    mart.publish_latest(load_readings(spark, options), snapshot)


@commands.add(
    READINGS_OPTION,
    OUTPUT_OPTION,
    option("--topic", "a topic to refill with them as well"),
    SECURITY_PROTOCOL_OPTION,
)
def export_messages(spark: SparkSession, options: Namespace) -> None:
    """Write readings as flat JSON messages, one per line and sorted by station."""
    topic = options.topic and open_topic(options.topic, options.security_protocol)
    mart.export_messages(
        load_readings(spark, options), VersionStore(spark, options.output), topic
    )


@commands.add(
    sources_option("a city feed's name and the folder of its messages", CITY_FEEDS),
    folder("--table", "the table of current stations"),
)
def upsert(spark: SparkSession, options: Namespace) -> None:
    """Upsert feed rows into the current stations table."""
    updates = station_rows(
        parse_feeds(_read_feeds(spark, options)), "feed", "record_id"
    )
    mart.StationTable(spark, options.table).merge(updates, mart.FEED_RECENCY_ORDER)


def _add_query_argument(parser: ArgumentParser) -> None:
    """Add the query name argument and list each query in the help with its docstring summary."""
    parser.add_argument(
        "name", choices=queries.__all__, metavar="NAME", help="one of those below"
    )
    summaries = (
        getattr(queries, name).__doc__.splitlines()[0] for name in queries.__all__
    )
    parser.epilog = "\n".join(map("{}\n    {}".format, queries.__all__, summaries))
    parser.formatter_class = RawDescriptionHelpFormatter


@commands.add(
    _add_query_argument,
    folder("--data", "the folder of the stored tables"),
    option("--output", "a new folder for the result; without it, some rows are shown"),
)
def query(spark: SparkSession, options: Namespace) -> None:
    """Run a predefined query on a directory of stored tables."""
    result = getattr(queries, options.name)(spark, options.data)
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show()
