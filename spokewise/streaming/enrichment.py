"""Streaming enrichment of the status feed with the station information feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lit, try_subtract

from spokewise.feeds.catalog import union_feeds, parse_feeds
from spokewise.feeds.lenient import parse_flat
from spokewise.feeds.messages import build_flat_message
from spokewise.feeds.strict import station_rows
from spokewise.functions.clock import MINUTE, floor_to
from spokewise.operators.latest import prune_older_rows, latest
from spokewise.operators.shaping import union_all
from spokewise.plans.enrichment import (
    INFORMATION_LOOKBACK_SECONDS,
    LATENESS,
    PAIR_COLUMNS,
)
from spokewise.plans.readings import drop_null_keys
from spokewise.schemas import PUBLISHED_COLUMNS
from spokewise.session import create_work_dir
from spokewise.sinks.batches import BatchLog, StateTable, cached
from spokewise.sources.brokers import FolderBroker
from spokewise.sources.deliveries import DeliveryReplay
from spokewise.sources.tables import read_table
from spokewise.sources.topics import (
    Source,
    Topic,
    create_folder_topic,
    open_stored_topics,
)
from spokewise.streaming.intake import FEED_ROW_SCHEMA, take_in
from spokewise.streaming.pairing import (
    FEEDS,
    StreamJoinState,
    is_after_watermark,
    join_status_with_info,
)
from spokewise.streaming.runner import StreamRunner

PAIR_RECENCY = (
    "last_updated",
    "status_record_id",
    "status_pos",
    "info_last_updated",
    "info_record_id",
    "info_pos",
)
COUNTER_COLUMNS = ("pairs", "late_status_rows", "late_info_rows")

PAIR_SCHEMA = (
    "status_record_id bigint, status_pos int, info_record_id bigint, info_pos int, "
    "station_id string, bikes_available int, docks_available int, is_renting boolean, "
    "is_returning boolean, last_updated bigint, name string, latitude double, longitude double, "
    "info_last_updated bigint"
)
ENRICHED_STATION_SCHEMA = ", ".join(
    [PAIR_SCHEMA, *(f"{name} bigint" for name in COUNTER_COLUMNS)]
)

# Batch ID used to flush the remaining rows when a pair table is closed.
FINAL_BATCH_ID = 2**31 - 1


def _with_unit_copy_count(rows: DataFrame) -> DataFrame:
    return rows.withColumn("copies", lit(1).cast("bigint"))


def one_per_second(rows: DataFrame) -> DataFrame:
    """Deduplicate joinable rows to the latest per feed, station and second, counting `copies`."""
    joinable_df = drop_null_keys(rows).filter("feed = 'status' OR name IS NOT NULL")
    dedup_keys = ["last_updated", "station_id", "feed"]
    return latest(joinable_df, dedup_keys, ["record_id", "list_pos"], copies=count("*"))


def worth_joining(rows: DataFrame) -> DataFrame:
    """Prune a batch to the status and information rows that could form a station's latest pair.

    An information row at or before a status row in the same 90-second bucket guarantees a match
    without running the join, so rows more than 90 seconds older than that status can be dropped.
    Few rows remain for a matched station, regardless of backlog size.
    """
    buckets_df = rows.groupBy(
        "station_id", floor_to("last_updated", INFORMATION_LOOKBACK_SECONDS)
    ).agg(
        expr("max(if(feed = 'status', last_updated, NULL)) AS status_at"),
        expr(
            "min(if(feed = 'info' AND name IS NOT NULL, last_updated, NULL)) AS information_at"
        ),
    )
    latest_match_time = expr("max(if(information_at <= status_at, status_at, NULL))")
    cutoff = try_subtract(latest_match_time, lit(INFORMATION_LOOKBACK_SECONDS)).alias(
        "floor"
    )
    cutoffs_df = buckets_df.groupBy("station_id").agg(cutoff)
    return one_per_second(
        prune_older_rows(rows, ["station_id"], "last_updated", cutoffs_df)
    )


def filter_matched_stations(stations_df: DataFrame) -> DataFrame:
    """Return stations with a matched pair, excluding those that have only late row counts."""
    return stations_df.filter("status_record_id IS NOT NULL")


def enrich_stations(
    runner: StreamRunner,
    status: Source,
    information: Source,
    output: Topic,
    rejects: str,
    lateness: tuple[int, int] = LATENESS,
) -> StateTable:
    """After each batch, publish every station's latest status that has a name and location.

    In backlog mode no row is late, regardless of batch and run boundaries, and pairs that cannot be
    the latest are neither joined nor counted. In live mode, the default allowed lateness is 30
    seconds for status and 90 for information. Returns the state table holding each station's latest
    pair and `COUNTER_COLUMNS`.
    """
    join_state = StreamJoinState(runner, "enrichment", lateness)
    state_table = StateTable(
        runner.spark, runner.folder("enrichment", "stations"), ENRICHED_STATION_SCHEMA
    )
    counter_aggs = {name: coalesce(F.sum(name), lit(0)) for name in COUNTER_COLUMNS}

    def enrich_and_publish(rows: DataFrame, batch_id: int) -> None:
        result = join_state.advance(
            rows, batch_id, one_per_second if runner.is_live else worth_joining
        )
        late_counts_df = drop_null_keys(result.late).selectExpr(
            "station_id",
            *(f"bigint(feed = '{feed}') AS late_{feed}_rows" for feed in FEEDS),
        )
        candidates_df = union_all(
            [state_table.before(batch_id), result.pairs, late_counts_df]
        )
        latest_df = latest(candidates_df, ["station_id"], PAIR_RECENCY, **counter_aggs)
        stations_df = state_table.save(latest_df, batch_id)
        message_cols = col("station_id").alias(
            "message_key"
        ), build_flat_message().alias("raw_payload")
        output.publish(
            filter_matched_stations(stations_df)
            .orderBy("station_id")
            .select(*message_cols)
        )

    take_in(
        runner,
        "enrichment",
        dict(zip(FEEDS, (status, information))),
        rejects,
        enrich_and_publish,
    )
    return state_table


class PairTable:
    """The output of `pair_all_status`: an append-only log that downstream queries can consume."""

    def __init__(self, runner: StreamRunner, table: str, lateness: tuple[int, int]):
        self._pairing = StreamJoinState(runner, "status-pairs", lateness)
        self._late = BatchLog(
            runner.spark, runner.folder("status-pairs", "late"), FEED_ROW_SCHEMA
        )
        self.log = BatchLog(runner.spark, table, PAIR_SCHEMA)

    @staticmethod
    def _unmatched(status: DataFrame, staged_df: DataFrame) -> DataFrame:
        return (
            join_status_with_info(status, staged_df, "left")
            .filter("info_record_id IS NULL")
            .select(*PAIR_COLUMNS)
        )

    def add_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df) as cached_df:
            result = self._pairing.advance(cached_df, batch_id, _with_unit_copy_count)
            if result.horizon_before is not None:
                self._late.append(result.late, batch_id)
        output_df = result.pairs.select(*PAIR_COLUMNS)
        if result.horizon != result.horizon_before:
            staged_df = self._pairing.remembered(batch_id)
            expired_df = staged_df.filter(
                is_after_watermark(result.horizon_before)
                & ~is_after_watermark(result.horizon)
            )
            output_df = output_df.unionByName(self._unmatched(expired_df, staged_df))
        self.log.append(output_df, batch_id)

    def is_closed(self) -> bool:
        return self.log.has(FINAL_BATCH_ID)

    def waiting(self) -> DataFrame:
        """Return the pending status rows: unmatched so far, but still able to match."""
        staged_df = self._pairing.remembered()
        pending_df = self._unmatched(
            staged_df.filter(is_after_watermark(self._pairing.horizon())), staged_df
        )
        return pending_df.limit(0) if self.is_closed() else pending_df

    def late(self) -> DataFrame:
        """Return the rows from either feed that were dropped by a live run's watermark."""
        return self._late.read()

    def close(self) -> None:
        """Flush the pending rows. Call this once the query has terminated and its input is final."""
        if not self.is_closed():
            self.log.append(self.waiting(), FINAL_BATCH_ID)

    def settled(self) -> DataFrame:
        """Return the finalized rows: all matched pairs, plus status rows that can no longer match."""
        return self.log.read()

    def read(self) -> DataFrame:
        """Return the finalized and pending rows, as if the table were closed now."""
        return self.settled().unionByName(self.waiting())


def pair_all_status(
    runner: StreamRunner,
    status: Source,
    information: Source,
    table: str,
    lateness: tuple[int, int] = LATENESS,
) -> PairTable:
    """Left join the status stream with the information stream and append the result to `table`.

    An unmatched row is appended when a live run's watermark passes it, or when the table is closed.
    Backlog mode sets no watermark, since the next run may contain rows of any age.
    """
    pair_table = PairTable(runner, table, lateness)
    if pair_table.is_closed():
        raise ValueError(f"{table} was closed and takes no more rows")
    feeds = {
        "status": status.subscribe(runner.spark),
        "info": information.subscribe(runner.spark),
    }
    stations_df = station_rows(parse_feeds(feeds), "feed", "record_id")
    runner.start(
        "status-pairs",
        stations_df.writeStream.foreachBatch(pair_table.add_batch),
        appends_to=[table],
    )
    return pair_table


def station_enrichment_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay both feeds through the enrichment stage and return the last messages it published."""
    work_dir = create_work_dir(spark, "enrichment")
    status, information = open_stored_topics(data_dir, *FEEDS).values()
    output = create_folder_topic(spark, f"{work_dir}/enriched")
    with StreamRunner(spark, f"{work_dir}/restart") as runner:
        enrich_stations(runner, status, information, output, f"{work_dir}/rejects")
    return parse_flat(output.last_published(spark)).select(*PUBLISHED_COLUMNS)


def live_enrichment_with_late_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay both feeds in one-minute batches and return stations with pair and late row counts."""
    work_dir = create_work_dir(spark, "live-enrichment")
    messages_df = union_feeds(
        {feed: read_table(spark, data_dir, f"{feed}_messages") for feed in FEEDS}
    )
    deliveries = DeliveryReplay(messages_df.withColumnRenamed("feed", "topic"), MINUTE)
    status, information = map(FolderBroker(spark, deliveries.inbox).topic, FEEDS)
    output = create_folder_topic(spark, f"{work_dir}/enriched")
    with StreamRunner(spark, f"{work_dir}/restart", interval="0 seconds") as runner:
        state_table = enrich_stations(
            runner, status, information, output, f"{work_dir}/rejects"
        )
        runner.take_all(deliveries)
    return filter_matched_stations(state_table.read()).select(
        *PUBLISHED_COLUMNS, *COUNTER_COLUMNS
    )


def interval_join_outer_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay both feeds through the left outer join and return all status rows with any matches."""
    work_dir = create_work_dir(spark, "status-pairs")
    status, information = open_stored_topics(data_dir, *FEEDS).values()
    with StreamRunner(spark, f"{work_dir}/restart") as runner:
        pair_table = pair_all_status(runner, status, information, f"{work_dir}/pairs")
    pair_table.close()
    return pair_table.settled()
