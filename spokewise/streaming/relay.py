"""Message relay between broker-backed and folder-backed topics, in any direction."""

from pyspark.sql import DataFrame, SparkSession

from spokewise.feeds.catalog import union_feeds
from spokewise.session import create_work_dir
from spokewise.sources.tables import FEEDS
from spokewise.sources.topics import (
    Source,
    Topic,
    create_folder_topic,
    open_stored_topics,
)
from spokewise.streaming.runner import StreamRunner


def relay_topic(runner: StreamRunner, feed: str, source: Source, target: Topic) -> None:
    """Publish every message from `source` to `target` with its key and payload unchanged.

    Use this to load stored messages into a broker or export a broker's topic to a folder. Delivery
    is at-least-once: a batch interrupted by a failure is sent again.
    """
    messages_df = source.subscribe(runner.spark, spread=False)
    writer = messages_df.writeStream.foreachBatch(
        lambda batch_df, _: target.publish(batch_df)
    )
    runner.start(f"relay-{feed}", writer)


def broker_topic_transport(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subscribe to five topics from their latest offsets and return the relayed messages.

    Each topic is seeded with its stored feed, which the subscriber skips, and the feed is then
    published again. The topics are folder-backed, so no broker is required. The `relay` command does
    the same between Kafka topics, with any security protocol.
    """
    work_dir = create_work_dir(spark, "relay")
    sources, targets = (
        {
            feed: create_folder_topic(spark, f"{work_dir}/{side}/{feed}")
            for feed in FEEDS
        }
        for side in ("sources", "targets")
    )

    def publish_stored_feeds() -> None:
        for feed, stored_topic in open_stored_topics(data_dir, *FEEDS).items():
            sources[feed].publish(stored_topic.read(spark))

    publish_stored_feeds()
    with StreamRunner(spark, f"{work_dir}/restart") as runner:
        sources_from_latest = runner.from_latest(sources)
        publish_stored_feeds()
        for feed, source in sources_from_latest.items():
            relay_topic(runner, feed, source, targets[feed])
    received_df = union_feeds(
        {feed: topic.read(spark) for feed, topic in targets.items()}
    )
    return received_df.select("feed", "message_key", "raw_payload")
