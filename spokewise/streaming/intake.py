"""Shared feed ingestion: parse once, quarantine rejects and pass station rows to a handler."""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession

from spokewise import schemas
from spokewise.feeds.catalog import parse_feeds
from spokewise.feeds.strict import rejects, station_rows, clear_accepted_payloads
from spokewise.sinks.batches import BatchLog, cached
from spokewise.sources.topics import Source
from spokewise.streaming.runner import StreamRunner

FEED_ROW_SCHEMA = (
    f"feed string, record_id bigint, list_pos int, {schemas.STATION_SCHEMA}"
)


class Quarantine(BatchLog):
    """One job's `stream=<name>` partition of a rejects table that several jobs can share."""

    def __init__(self, spark: SparkSession, table: str, name: str):
        super().__init__(spark, f"{table}/stream={name}", schemas.REJECT_SCHEMA)

    def add(self, parsed_df: DataFrame, batch_id: int) -> None:
        self.append(rejects(parsed_df), batch_id)


def take_in(
    runner: StreamRunner,
    name: str,
    sources: Mapping[str, Source],
    rejects_table: str,
    handle: Callable[[DataFrame, int], object],
) -> None:
    """Start a streaming query that calls `handle` with each batch's station rows and batch ID.

    Each batch is cached on the executors during processing; the sources limit its size.
    """
    quarantine = Quarantine(runner.spark, rejects_table, name)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df) as messages_df:
            quarantine.add(messages_df, batch_id)
            handle(station_rows(messages_df, "feed", "record_id"), batch_id)

    parsed_df = parse_feeds(
        {feed: topic.subscribe(runner.spark) for feed, topic in sources.items()}
    )
    pruned_df = clear_accepted_payloads(parsed_df).drop("received_at", "message_key")
    runner.start(
        name,
        pruned_df.writeStream.foreachBatch(process_batch),
        appends_to=[quarantine.root],
    )
