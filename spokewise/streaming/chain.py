"""End-to-end pipeline (archive, enrichment, mart, quality checks) over raw feeds or polls."""

import time
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from spokewise import schemas
from spokewise.functions.clock import WINDOW
from spokewise.plans.enrichment import LATENESS
from spokewise.plans.ingest import wrap_polls_in_envelopes
from spokewise.plans.quality import check_snapshot
from spokewise.session import create_work_dir
from spokewise.sinks.batches import BatchLog
from spokewise.sinks.metrics import UNKNOWN_JOB_FLOW
from spokewise.sinks.snapshots import CsvSnapshot
from spokewise.sources.brokers import Broker, FolderBroker
from spokewise.sources.deliveries import DeliveryReplay, stream_parquet_files
from spokewise.sources.tables import NETWORK_FEEDS, POLLED_FEEDS, read_table
from spokewise.sources.topics import Source, create_folder_topic, open_stored_topics
from spokewise.streaming.archive import archive_feeds
from spokewise.streaming.enrichment import enrich_stations
from spokewise.streaming.mart import PER_STATION, maintain_mart
from spokewise.streaming.runner import StreamRunner

# The topic to which the pollers publish each feed.
FEED_TOPICS = {
    "status": "station_status",
    "info": "station_information",
    "coast": "station_data_coast",
    "inland": "station_data_inland",
}


@dataclass(frozen=True)
class PipelineSettings:
    """Output location and time settings for the pipeline stages.

    `root` contains `archive`, the `enriched` topic, `snapshot` and `rejects`. Data age is measured
    against `now` (epoch seconds), which defaults to the current time. With `replay`, the archive is
    partitioned by the date each message was received.
    """

    root: str
    now: int | None = None
    replay: bool = False
    lateness: tuple[int, int] = LATENESS
    retire_after: float | None = None


@dataclass(frozen=True)
class PipelineResult:
    stations: DataFrame
    probes: DataFrame


class StreamingPipeline:
    """Starts all stages on the status, info, coast and inland feeds.

    Each stage resumes from its own checkpoint. In live mode, quality checks run on every snapshot
    written; a failed check is recorded as a metric and does not stop the pipeline.
    """

    def __init__(
        self,
        runner: StreamRunner,
        sources: Mapping[str, Source],
        settings: PipelineSettings,
    ):
        spark, root = runner.spark, settings.root
        self._runner, self._settings = runner, settings
        self._snapshot = CsvSnapshot(
            spark, f"{root}/snapshot", retire_after=settings.retire_after
        )
        enriched_topic = create_folder_topic(spark, f"{root}/enriched")
        rejects_path = f"{root}/rejects"
        city_sources = {
            "enriched": enriched_topic,
            **{feed: sources[feed] for feed in NETWORK_FEEDS},
        }

        archive_feeds(runner, sources, f"{root}/archive", settings.replay)
        status = sources["status"]
        information = sources["info"]
        enrich_stations(
            runner, status, information, enriched_topic, rejects_path, settings.lateness
        )
        runner.finish_backlog("enrichment")
        quality_check = self._check if runner.is_live else None
        self._mart = maintain_mart(
            runner,
            city_sources,
            self._snapshot,
            rejects_path,
            PER_STATION,
            quality_check,
        )

    def _check(self, snapshot_path: str) -> DataFrame:
        runner, now = self._runner, self._settings.now
        now = int(time.time()) if now is None else now
        return check_snapshot(
            runner.spark, snapshot_path, now, runner.metrics, runner.job_flow_id
        )

    def stations(self) -> DataFrame:
        return self._mart.read().select("feed", *schemas.STATION_COLUMNS)

    def finish(self) -> PipelineResult:
        """Run quality checks on the final snapshot after the queries have terminated."""
        stations_df = self.stations()
        snapshot_path = self._snapshot.versions.current() or self._snapshot.replace(
            stations_df
        )
        return PipelineResult(stations_df, self._check(snapshot_path))


def create_pipeline_runner(
    spark: SparkSession,
    root: str,
    job_flow_id: str = UNKNOWN_JOB_FLOW,
    interval: str | None = None,
) -> StreamRunner:
    """Create a runner that stores its checkpoints (`restart`) and `metrics` under `root`."""
    return StreamRunner(
        spark, f"{root}/restart", f"{root}/metrics", job_flow_id, interval
    )


def start_from_polls(
    runner: StreamRunner,
    polls_df: DataFrame,
    broker: Broker,
    settings: PipelineSettings,
) -> StreamingPipeline:
    """Publish each poll response to its feed's topic and start the pipeline on those topics."""
    sources = {feed: broker.topic(name) for feed, name in FEED_TOPICS.items()}
    writer = wrap_polls_in_envelopes(polls_df).writeStream.foreachBatch(broker.send)
    runner.start("polls", writer)
    runner.finish_backlog("polls")
    return StreamingPipeline(runner, sources, settings)


def run_pipeline(
    spark: SparkSession,
    sources: Mapping[str, Source],
    root: str,
    job_flow_id: str = UNKNOWN_JOB_FLOW,
    now: int | None = None,
    replay: bool = False,
) -> PipelineResult:
    """Process the four feeds' backlog, resuming from any checkpoints, and check the new snapshot."""
    with create_pipeline_runner(spark, root, job_flow_id) as runner:
        pipeline = StreamingPipeline(
            runner, sources, PipelineSettings(root, now, replay)
        )
    return pipeline.finish()


def feeds_to_mart_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the polled feeds through all stages and return each station's row with its feed."""
    sources = open_stored_topics(data_dir, *POLLED_FEEDS)
    return run_pipeline(
        spark, sources, create_work_dir(spark, "chain"), replay=True
    ).stations


def polls_to_mart_live(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay polls in live mode in ten-minute batches and return the stations after each batch."""
    root = create_work_dir(spark, "system")
    deliveries = DeliveryReplay(
        read_table(spark, data_dir, "poll_responses"), WINDOW, "polled_at"
    )
    polls_df = stream_parquet_files(spark, deliveries.inbox, schemas.POLL_SCHEMA)
    broker = FolderBroker(spark, f"{root}/topics")
    schema = f"delivery_start bigint, feed string, {schemas.STATION_SCHEMA}"
    snapshot_log = BatchLog(spark, f"{root}/shown", schema)
    with create_pipeline_runner(spark, root, interval="200 milliseconds") as runner:
        pipeline = start_from_polls(
            runner, polls_df, broker, PipelineSettings(root, replay=True)
        )
        for batch_id, start in enumerate(deliveries):
            runner.catch_up()
            snapshot_log.append(
                pipeline.stations().selectExpr(f"{start}L AS delivery_start", "*"),
                batch_id,
            )
        runner.stop()
    return snapshot_log.read()
