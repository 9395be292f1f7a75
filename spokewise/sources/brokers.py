"""Multi-topic publishing to a Kafka broker or a folder-backed substitute."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Protocol
from urllib.parse import parse_qsl, urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from spokewise import schemas, storage
from spokewise.sinks.versions import VersionStore
from spokewise.sources.topics import KafkaTopic, Source, kafka_connection_options

ROUTED_MESSAGE_SCHEMA = f"{schemas.MESSAGE_SCHEMA}, topic string"


class Broker(Protocol):
    def send(self, messages_df: DataFrame, batch_id: int | None = None) -> None:
        """Send each message, with its key, to the topic named in its `topic` column."""

    def topic(self, name: str) -> Source:
        """Return a source for subscribing to the named topic."""


@dataclass(frozen=True)
class KafkaBroker:
    """A Kafka broker with at-least-once delivery: a batch that fails partway is resent.

    Topics are read from the earliest offset, since a job consumes the messages it produced itself.
    """

    servers: str
    security_protocol: str = "PLAINTEXT"
    options: Mapping[str, str] = field(default_factory=dict)

    def topic(self, name: str) -> KafkaTopic:
        options = {"startingOffsets": "earliest", **self.options}
        return KafkaTopic(self.servers, name, self.security_protocol, options)

    def send(self, messages_df: DataFrame, batch_id: int | None = None) -> None:
        options = kafka_connection_options(self.servers, self.security_protocol) | dict(
            self.options
        )
        KafkaTopic.encode(messages_df, "topic").write.format("kafka").options(
            **options
        ).save()


@dataclass(frozen=True)
class _SharedTopic:
    messages: DataFrame

    def subscribe(
        self, spark: SparkSession, *, skip_expired: bool = False, spread: bool = True
    ) -> DataFrame:
        # A batch is often one small file, which would otherwise be parsed by a single task.
        cores = spark.sparkContext.defaultParallelism
        return (
            self.messages.repartition(cores, "record_id") if spread else self.messages
        )


class FolderBroker:
    """A broker that stores all topics in one Parquet folder, preserving record IDs and timestamps.

    The topics share one stream, so a job that reads several of them receives messages sent together
    in the same batch. Sends are idempotent when a batch ID is given.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._sendings = VersionStore(spark, storage.make_folder(spark, path))
        self._stream = storage.file_stream_reader(spark, ROUTED_MESSAGE_SCHEMA).parquet(
            path
        )

    def topic(self, name: str) -> Source:
        return _SharedTopic(self._stream.filter(col("topic") == name).drop("topic"))

    def send(self, messages_df: DataFrame, batch_id: int | None = None) -> None:
        if batch_id is None or not self._sendings.has(batch_id):
            # With one topic per file, Parquet statistics let readers skip other topics' files.
            df = messages_df.withColumn("shelf", F.hash("topic"))
            self._sendings.publish(
                df.write.format("parquet").partitionBy("shelf"), batch_id
            )


def open_broker(
    spark: SparkSession, uri: str, security_protocol: str = "PLAINTEXT"
) -> Broker:
    """Open a folder, or `kafka://host:port,host:port` with connector options in the query string."""
    parts = urlsplit(uri)
    if parts.scheme != "kafka":
        return FolderBroker(spark, uri)
    return KafkaBroker(parts.netloc, security_protocol, dict(parse_qsl(parts.query)))
