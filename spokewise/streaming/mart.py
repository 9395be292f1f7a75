"""Streaming upserts into the station data mart."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from spokewise import storage
from spokewise.feeds.catalog import parse_feeds
from spokewise.feeds.strict import station_rows, clear_accepted_payloads
from spokewise.functions.clock import DAY, MINUTE, WINDOW, epoch_seconds, floor_to
from spokewise.operators.latest import merge_latest
from spokewise.plans.archive import import_messages, read_archive
from spokewise.plans.mart import FEED_RECENCY_ORDER
from spokewise.plans.readings import drop_null_keys
from spokewise.schemas import STATION_COLUMNS
from spokewise.session import materialize, create_work_dir
from spokewise.sinks.batches import BucketedStateTable, collect_buckets, time_bucket
from spokewise.sinks.snapshots import CsvSnapshot
from spokewise.sources.tables import CITY_FEEDS, NETWORK_FEEDS, read_table
from spokewise.sources.topics import (
    Source,
    Topic,
    create_folder_topic,
    open_stored_topics,
)
from spokewise.streaming.intake import FEED_ROW_SCHEMA, Quarantine, take_in
from spokewise.streaming.runner import StreamRunner

ORIGIN_COUNT_COLUMNS = ("archive_rows", "topic_rows")
MART_ROW_SCHEMA = (
    f"window_start bigint, {FEED_ROW_SCHEMA}, archive_rows bigint, topic_rows bigint"
)

# Batch ID of the backfill from the archive, which precedes the first streaming batch.
BOOTSTRAP_BATCH_ID = -1

# 2024-03-11 00:00 UTC, midway through the stored messages.
REPLAY_START_TIME = 1_710_115_200


@dataclass(frozen=True)
class Grain:
    """The mart's unique key, and the ordering columns that select the latest row per key."""

    keys: tuple[str, ...]
    recency: tuple[str, ...]

    def part(self) -> Column:
        return (
            time_bucket("window_start", DAY) if "window_start" in self.keys else lit(0)
        )


PER_WINDOW = Grain(("window_start", "station_id"), FEED_RECENCY_ORDER)
PER_STATION = Grain(("station_id",), ("last_updated", "feed", "record_id", "list_pos"))
PER_STATION_BY_RECORD = Grain(("station_id",), FEED_RECENCY_ORDER)


class Mart:
    """Maintains the latest row per key, with input row counts by origin, and a CSV snapshot.

    Late rows are accepted regardless of age, so windows never close. The state is unbounded, so it
    is stored in a table rather than in the executors' state stores, and each batch rewrites only the
    affected daily buckets. `after_snapshot` is called with the path of each new snapshot.
    """

    def __init__(
        self,
        runner: StreamRunner,
        snapshot: CsvSnapshot,
        grain: Grain,
        after_snapshot: Callable[[str], object] | None = None,
    ):
        self._table = BucketedStateTable(
            runner.spark, runner.folder("mart", "rows"), MART_ROW_SCHEMA
        )
        self._snapshot = snapshot
        self._grain = grain
        self._after_snapshot = after_snapshot

    def read(self) -> DataFrame:
        return self._table.read()

    def merge(
        self, batch_df: DataFrame, batch_id: int, origin_col: str = "topic_rows"
    ) -> None:
        grain = self._grain
        updates_df = drop_null_keys(batch_df).select(
            floor_to("last_updated", WINDOW).alias("window_start"),
            "*",
            *(
                lit(name == origin_col).cast("bigint").alias(name)
                for name in ORIGIN_COUNT_COLUMNS
            ),
        )
        affected_buckets = collect_buckets(updates_df.withColumn("part", grain.part()))
        if not affected_buckets:
            return
        existing_df = self._table.before(batch_id, affected_buckets)
        counter_aggs = {c: F.sum(c) for c in ORIGIN_COUNT_COLUMNS}
        merged_df = merge_latest(
            existing_df, updates_df, grain.keys, grain.recency, **counter_aggs
        )
        mart_df = self._table.save(merged_df.withColumn("part", grain.part()), batch_id)
        snapshot_path = self._snapshot.replace(mart_df)
        if self._after_snapshot:
            self._after_snapshot(snapshot_path)


def maintain_mart(
    runner: StreamRunner,
    sources: Mapping[str, Source],
    snapshot: CsvSnapshot,
    rejects: str,
    grain: Grain = PER_WINDOW,
    after_snapshot: Callable[[str], object] | None = None,
) -> Mart:
    """Upsert city feeds into the mart and replace its snapshot after each non-empty batch."""
    mart = Mart(runner, snapshot, grain, after_snapshot)
    take_in(runner, "mart", sources, rejects, mart.merge)
    return mart


def warm_start_mart(
    runner: StreamRunner,
    sources: Mapping[str, Topic],
    archive: str,
    snapshot: CsvSnapshot,
    rejects: str,
    grain: Grain = PER_STATION_BY_RECORD,
) -> Mart:
    """Backfill a new mart from the raw archive, then consume each topic from its latest offset.

    On the first run, the archive must contain exactly the same messages as the topics. Later runs
    skip the backfill and resume from the checkpoint.
    """
    spark = runner.spark
    marker_path = runner.folder("mart", "loaded")
    sources_from_latest = runner.from_latest(sources)
    if not storage.exists(spark, marker_path):
        parsed_df = parse_feeds(read_archive(spark, archive, list(sources)))
        parsed_df = materialize(clear_accepted_payloads(parsed_df))
        Quarantine(spark, rejects, "mart-archive").add(parsed_df, BOOTSTRAP_BATCH_ID)
        stations_df = station_rows(parsed_df, "feed", "record_id")
        Mart(runner, snapshot, grain).merge(
            stations_df, BOOTSTRAP_BATCH_ID, "archive_rows"
        )
        storage.write_file(spark, marker_path)
    return maintain_mart(runner, sources_from_latest, snapshot, rejects, grain)


def station_mart_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the three city feeds into the mart and return one row per station and window."""
    work_dir = create_work_dir(spark, "mart")
    sources = open_stored_topics(data_dir, *CITY_FEEDS)
    snapshot = CsvSnapshot(spark, f"{work_dir}/snapshot")
    with StreamRunner(spark, f"{work_dir}/restart") as runner:
        mart = maintain_mart(runner, sources, snapshot, f"{work_dir}/rejects")
    return mart.read().select("window_start", *STATION_COLUMNS)


def mart_warm_start_stream(
    spark: SparkSession, data_dir: str, start: int = REPLAY_START_TIME
) -> DataFrame:
    """Warm-start a mart from the archive mid-replay and return stations with row counts by origin.

    The query begins at `start` (epoch seconds), stops two minutes later and resumes after three more.
    """
    work_dir = create_work_dir(spark, "warm-start")
    snapshot = CsvSnapshot(spark, f"{work_dir}/snapshot")
    archive = f"{work_dir}/archive"
    topics = {
        feed: create_folder_topic(spark, f"{work_dir}/{feed}") for feed in NETWORK_FEEDS
    }
    intervals = pairwise(
        [-(2**63), start, start + 2 * MINUTE, start + 5 * MINUTE, 2**63]
    )

    def publish_next_interval() -> dict[str, DataFrame]:
        interval_start, interval_end = next(intervals)
        in_interval = epoch_seconds("received_at").between(
            interval_start, interval_end - 1
        )
        return {
            feed: topic.add_records(
                read_table(spark, data_dir, f"{feed}_messages").filter(in_interval)
            )
            for feed, topic in topics.items()
        }

    def process_next_interval() -> Mart:
        with StreamRunner(spark, f"{work_dir}/restart", interval="0 seconds") as runner:
            mart = warm_start_mart(
                runner, topics, archive, snapshot, f"{work_dir}/rejects"
            )
            runner.take_all([publish_next_interval()])
        return mart

    import_messages(publish_next_interval(), archive)
    process_next_interval()
    publish_next_interval()
    return (
        process_next_interval()
        .read()
        .select("feed", *STATION_COLUMNS, *ORIGIN_COUNT_COLUMNS)
    )
