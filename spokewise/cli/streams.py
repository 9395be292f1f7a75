"""Streaming commands. Each processes available data and exits, or keeps running with `--every`."""

from argparse import Namespace

from pyspark.sql import DataFrame, SparkSession

from spokewise import schemas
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
    topic,
)
from spokewise.plans.enrichment import LATENESS
from spokewise.sinks.snapshots import CsvSnapshot
from spokewise.sources.brokers import open_broker
from spokewise.sources.deliveries import (
    stream_parquet_files,
    stream_readings,
    stream_bounded_readings,
)
from spokewise.sources.tables import CITY_FEEDS, POLLED_FEEDS
from spokewise.sources.topics import Topic, open_topic
from spokewise.streaming import dashboards, station_events, windows
from spokewise.streaming.archive import archive_feeds
from spokewise.streaming.chain import (
    StreamingPipeline,
    PipelineSettings,
    create_pipeline_runner,
    start_from_polls,
)
from spokewise.streaming.enrichment import enrich_stations, pair_all_status
from spokewise.streaming.mart import (
    PER_STATION,
    PER_WINDOW,
    maintain_mart,
    warm_start_mart,
)
from spokewise.streaming.relay import relay_topic
from spokewise.streaming.runner import StreamRunner

commands = CommandRegistry()

TRIGGER_OPTIONS = (
    option("--every", "stay live, with a batch at this interval, such as '10 seconds'"),
    option(
        "--batch-size",
        "the most files, or Kafka messages, per source and batch",
        type=int,
    ),
)
STREAM_OPTIONS = (
    folder("--restart", "where the job keeps what it needs to resume"),
    *TRIGGER_OPTIONS,
    option(
        "--metrics", "the metrics table; by default below --restart", metavar="FOLDER"
    ),
    JOB_INFO_OPTION,
)
SUBSCRIPTION_OPTIONS = (
    SECURITY_PROTOCOL_OPTION,
    option(
        "--from-latest",
        "skip what the topics hold at the first start",
        action="store_true",
    ),
)
CITY_SOURCES_OPTION = sources_option("a city feed's name and its topic", CITY_FEEDS)
TABLE_OPTION = folder("--table", "the table to write")
ROOT_OPTION = folder("--root", "the folder below which all stages keep their output")
REPLAY_OPTION = option(
    "--replay", "file messages under the day they were received", action="store_true"
)
RETIRE_AFTER_OPTION = option(
    "--retire-after",
    "the seconds after which a replaced snapshot is removed",
    type=float,
)
LATENESS_OPTION = option(
    "--lateness",
    "the seconds by which rows of each feed may be late; by default %(default)s",
    nargs=2,
    type=int,
    default=LATENESS,
    metavar=("STATUS", "INFO"),
)


def _feed_topic_options(*feeds: str):
    return (
        *(topic(f"--{feed}", f"the {feed} feed") for feed in feeds),
        *SUBSCRIPTION_OPTIONS,
    )


def _runner(spark: SparkSession, options: Namespace) -> StreamRunner:
    flow_id = job_flow_id(spark, options)
    return StreamRunner(spark, options.restart, options.metrics, flow_id, options.every)


def _resolve_topics(
    runner: StreamRunner, options: Namespace, *option_names: str
) -> dict[str, Topic]:
    """Open the source topics from the named options, or from `--source` if none are named."""
    addresses = [
        (name, getattr(options, name)) for name in option_names
    ] or options.source
    topic_args = (options.security_protocol, options.batch_size)
    topics = {name: open_topic(address, *topic_args) for name, address in addresses}
    return (
        runner.from_latest(topics) if getattr(options, "from_latest", False) else topics
    )


def _snapshot(spark: SparkSession, options: Namespace) -> CsvSnapshot:
    return CsvSnapshot(
        spark, options.snapshot, options.single_file, options.retire_after
    )


def _build_pipeline_settings(options: Namespace) -> PipelineSettings:
    lateness = tuple(options.lateness)
    return PipelineSettings(
        options.root, options.now, options.replay, lateness, options.retire_after
    )


def _stream_readings(spark: SparkSession, options: Namespace) -> DataFrame:
    return stream_readings(spark, options.readings, options.batch_size)


@commands.add(
    sources_option("a feed's name and its topic"),
    folder("--archive", "the raw archive"),
    REPLAY_OPTION,
    *SUBSCRIPTION_OPTIONS,
    *STREAM_OPTIONS,
)
def archive(spark: SparkSession, options: Namespace) -> None:
    """Archive all raw messages from the given feeds, partitioned by processing date."""
    with _runner(spark, options) as runner:
        archive_feeds(
            runner, _resolve_topics(runner, options), options.archive, options.replay
        )


@commands.add(
    *_feed_topic_options("status", "info"),
    topic("--output", "where to publish"),
    REJECTS_OPTION,
    LATENESS_OPTION,
    *STREAM_OPTIONS,
)
def enrich(spark: SparkSession, options: Namespace) -> None:
    """Join the status and information feeds and publish each station's latest row as JSON."""
    output_topic = open_topic(options.output, options.security_protocol)
    with _runner(spark, options) as runner:
        status_topic, info_topic = _resolve_topics(
            runner, options, "status", "info"
        ).values()
        enrich_stations(
            runner,
            status_topic,
            info_topic,
            output_topic,
            options.rejects,
            options.lateness,
        )


@commands.add(
    *_feed_topic_options("status", "info"),
    TABLE_OPTION,
    LATENESS_OPTION,
    option(
        "--final",
        "the feeds have ended: also append the rows that wait",
        action="store_true",
    ),
    *STREAM_OPTIONS,
)
def pair_status(spark: SparkSession, options: Namespace) -> None:
    """Left join status rows with station information and append the results to a table."""
    with _runner(spark, options) as runner:
        status_topic, info_topic = _resolve_topics(
            runner, options, "status", "info"
        ).values()
        pairs = pair_all_status(
            runner, status_topic, info_topic, options.table, options.lateness
        )
    if options.final:
        pairs.close()


@commands.add(
    *_feed_topic_options(*CITY_FEEDS),
    SNAPSHOT_OPTION,
    SINGLE_FILE_OPTION,
    RETIRE_AFTER_OPTION,
    option(
        "--per-station",
        "keep one row per station, not one per window",
        action="store_true",
    ),
    REJECTS_OPTION,
    *STREAM_OPTIONS,
)
def mart(spark: SparkSession, options: Namespace) -> None:
    """Merge the three city feeds into the mart and publish it as a CSV snapshot."""
    grain = PER_STATION if options.per_station else PER_WINDOW
    with _runner(spark, options) as runner:
        topics = _resolve_topics(runner, options, *CITY_FEEDS)
        maintain_mart(runner, topics, _snapshot(spark, options), options.rejects, grain)


@commands.add(
    CITY_SOURCES_OPTION,
    SECURITY_PROTOCOL_OPTION,
    folder("--archive", "the archive that holds the topics' past"),
    SNAPSHOT_OPTION,
    SINGLE_FILE_OPTION,
    RETIRE_AFTER_OPTION,
    REJECTS_OPTION,
    *STREAM_OPTIONS,
)
def warm_start(spark: SparkSession, options: Namespace) -> None:
    """Bootstrap the current stations mart from the archive, then stream from the latest offsets."""
    with _runner(spark, options) as runner:
        topics = _resolve_topics(runner, options)
        snapshot = _snapshot(spark, options)
        warm_start_mart(runner, topics, options.archive, snapshot, options.rejects)


PIPELINE_OPTIONS = (
    ROOT_OPTION,
    REPLAY_OPTION,
    NOW_OPTION,
    LATENESS_OPTION,
    RETIRE_AFTER_OPTION,
    *TRIGGER_OPTIONS,
    JOB_INFO_OPTION,
)


@commands.add(*_feed_topic_options(*POLLED_FEEDS), *PIPELINE_OPTIONS)
def chain(spark: SparkSession, options: Namespace) -> int:
    """Run the archive, enrichment and mart stages as one pipeline and validate the snapshot.

    The exit code is 1 if any quality probe fails after the streams terminate.
    """
    with create_pipeline_runner(
        spark, options.root, job_flow_id(spark, options), options.every
    ) as runner:
        pipeline = StreamingPipeline(
            runner,
            _resolve_topics(runner, options, *POLLED_FEEDS),
            _build_pipeline_settings(options),
        )
    return report_probes(pipeline.finish().probes)


@commands.add(
    folder("--polls", "where Parquet files of poll responses appear"),
    option(
        "--broker", "kafka://servers, or a folder to stand in for it", required=True
    ),
    SECURITY_PROTOCOL_OPTION,
    *PIPELINE_OPTIONS,
)
def system(spark: SparkSession, options: Namespace) -> int:
    """Publish each poll response to its topic and run the streaming pipeline on those topics.

    The exit code is 1 if any quality probe fails after the streams terminate.
    """
    polls = stream_parquet_files(
        spark, options.polls, schemas.POLL_SCHEMA, options.batch_size
    )
    broker = open_broker(spark, options.broker, options.security_protocol)
    with create_pipeline_runner(
        spark, options.root, job_flow_id(spark, options), options.every
    ) as runner:
        pipeline = start_from_polls(
            runner, polls, broker, _build_pipeline_settings(options)
        )
    return report_probes(pipeline.finish().probes)


@commands.add(
    topic("--source", "where to read"),
    topic("--target", "where to publish"),
    option("--name", "the feed's name in the metrics", default="topic"),
    *SUBSCRIPTION_OPTIONS,
    *STREAM_OPTIONS,
)
def relay(spark: SparkSession, options: Namespace) -> None:
    """Copy messages from one topic to another."""
    target_topic = open_topic(options.target, options.security_protocol)
    with _runner(spark, options) as runner:
        relay_topic(
            runner,
            options.name,
            _resolve_topics(runner, options, "source")["source"],
            target_topic,
        )


@commands.add(CITY_SOURCES_OPTION, TABLE_OPTION, *SUBSCRIPTION_OPTIONS, *STREAM_OPTIONS)
def probe_feeds(spark: SparkSession, options: Namespace) -> None:
    """Count rejected messages and invalid rows per minute in the city feeds."""
    with _runner(spark, options) as runner:
        dashboards.probe_feeds(runner, _resolve_topics(runner, options), options.table)


@commands.add(*_feed_topic_options("flat"), TABLE_OPTION, *STREAM_OPTIONS)
def distinct_reports(spark: SparkSession, options: Namespace) -> None:
    """Deduplicate reports from a flat feed and log them to a table."""
    with _runner(spark, options) as runner:
        source_topic = _resolve_topics(runner, options, "flat")["flat"]
        station_events.log_distinct_reports(runner, source_topic, options.table)


@commands.add(
    READINGS_OPTION,
    SNAPSHOT_OPTION,
    SINGLE_FILE_OPTION,
    RETIRE_AFTER_OPTION,
    TABLE_OPTION,
    *STREAM_OPTIONS,
)
def changed_windows(spark: SparkSession, options: Namespace) -> None:
    """Replace a snapshot with the station windows updated in each micro-batch, and log them."""
    readings = _stream_readings(spark, options)
    snapshot = _snapshot(spark, options)
    with _runner(spark, options) as runner:
        windows.publish_changed_windows(runner, readings, snapshot, options.table)


@commands.add(READINGS_OPTION, TABLE_OPTION, *STREAM_OPTIONS)
def closed_windows(spark: SparkSession, options: Namespace) -> None:
    """Append each station's final row per window, once the window has closed."""
    readings = _stream_readings(spark, options)
    with _runner(spark, options) as runner:
        windows.append_closed_windows(runner, readings, options.table)


@commands.add(READINGS_OPTION, TABLE_OPTION, *STREAM_OPTIONS)
def state_changes(spark: SparkSession, options: Namespace) -> None:
    """Log an event whenever a station becomes empty, full, closed or normal."""
    readings = _stream_readings(spark, options)
    with _runner(spark, options) as runner:
        station_events.log_state_changes(runner, readings, options.table)


@commands.add(READINGS_OPTION, TABLE_OPTION, *STREAM_OPTIONS)
def silence_alerts(spark: SparkSession, options: Namespace) -> None:
    """Maintain alerts for stations that have not reported for three hours."""
    readings = stream_bounded_readings(spark, options.readings, options.batch_size)
    with _runner(spark, options) as runner:
        station_events.watch_for_silence(runner, readings, options.table)


@commands.add(READINGS_OPTION, TABLE_OPTION, *STREAM_OPTIONS)
def last_hour(spark: SparkSession, options: Namespace) -> None:
    """Maintain per-network totals over a one-hour sliding window."""
    readings = stream_bounded_readings(spark, options.readings, options.batch_size)
    with _runner(spark, options) as runner:
        dashboards.track_sliding_hourly_totals(runner, readings, options.table)
