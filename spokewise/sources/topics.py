"""Kafka and folder-backed message topics with a common read and write interface."""

from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from typing import Protocol
from urllib.parse import parse_qsl, urlsplit

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp, shiftleft, spark_partition_id

from spokewise import schemas, storage
from spokewise.operators.shaping import row_index_in_partition
from spokewise.sinks.appends import is_committed, staged
from spokewise.sinks.versions import VersionStore
from spokewise.sources.files import FILE_ID, bounded_stream_reader, exclude_files
from spokewise.sources.tables import repartition_if_small, table_path

# A record ID packs the partition number into this many low bits, with the offset above them.
PARTITION_BITS = 20

# Default per-core batch size limit. Remaining messages are deferred to the next batch.
BATCH_MESSAGES_PER_CORE = 20_000


def record_id(offset: Column, partition: Column) -> Column:
    """Build an ID that is unique within a topic and increases with the offset."""
    return shiftleft(offset, PARTITION_BITS) + partition


def kafka_connection_options(servers: str, security_protocol: str) -> dict[str, str]:
    return {
        "kafka.bootstrap.servers": servers,
        "kafka.security.protocol": security_protocol,
    }


class Source(Protocol):
    def subscribe(
        self, spark: SparkSession, *, skip_expired: bool = False, spread: bool = True
    ) -> DataFrame:
        """Stream `record_id`, `received_at`, `message_key` and `raw_payload`.

        `skip_expired` continues instead of failing when unread messages are no longer available.
        `spread` requests enough partitions to parse on all cores.
        """


class Topic(Source, Protocol):
    def from_latest(self, spark: SparkSession, bookmark_dir: str) -> "Topic":
        """Skip messages that predate a job's first run, saving that position in `bookmark_dir`."""

    def publish(self, messages_df: DataFrame) -> None:
        """Send the `message_key` and `raw_payload` of each row."""


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires Spark's `spark-sql-kafka-0-10` package on the classpath.

    New subscribers start at the latest offset. Connector `options` override the defaults.
    """

    servers: str
    name: str
    security_protocol: str = "PLAINTEXT"
    options: Mapping[str, str] = field(default_factory=dict)

    def _connection(self) -> dict[str, str]:
        return kafka_connection_options(self.servers, self.security_protocol) | dict(
            self.options
        )

    def read_options(self, skip_expired: bool = False) -> dict[str, str]:
        return {
            "subscribe": self.name,
            "startingOffsets": "latest",
            "failOnDataLoss": str(not skip_expired).lower(),
            **self._connection(),
        }

    def write_options(self) -> dict[str, str]:
        return {"topic": self.name, **self._connection()}

    @staticmethod
    def decode(records_df: DataFrame) -> DataFrame:
        """Decode the connector's binary records into messages."""
        return records_df.select(
            record_id(col("offset"), col("partition")).alias("record_id"),
            col("timestamp").alias("received_at"),
            col("key").cast("string").alias("message_key"),
            col("value").cast("string").alias("raw_payload"),
        )

    @staticmethod
    def encode(messages_df: DataFrame, *extra_cols: str) -> DataFrame:
        return messages_df.selectExpr(
            "message_key AS key", "raw_payload AS value", *extra_cols
        )

    def subscribe(
        self, spark: SparkSession, *, skip_expired: bool = False, spread: bool = True
    ) -> DataFrame:
        cores = spark.sparkContext.defaultParallelism
        options = {"maxOffsetsPerTrigger": cores * BATCH_MESSAGES_PER_CORE}
        if spread:
            options["minPartitions"] = cores
        options |= self.read_options(skip_expired)
        return self.decode(spark.readStream.format("kafka").options(**options).load())

    def from_latest(self, spark: SparkSession, bookmark_dir: str) -> "KafkaTopic":
        """Start at the latest offsets, which the connector saves in the stream's checkpoint."""
        return replace(self, options={**self.options, "startingOffsets": "latest"})

    def publish(self, messages_df: DataFrame) -> None:
        self.encode(messages_df).write.format("kafka").options(
            **self.write_options()
        ).save()


@dataclass(frozen=True)
class FolderTopic:
    """A topic stored as Parquet files. New subscribers start with the existing messages."""

    path: str
    files_per_batch: int | None = None
    skipped_files: tuple[int, ...] = ()

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all messages published so far as a static DataFrame."""
        reader = spark.read.schema(schemas.MESSAGE_SCHEMA).option(
            "recursiveFileLookup", True
        )
        return exclude_files(reader.parquet(self.path), self.skipped_files)

    def subscribe(
        self, spark: SparkSession, *, skip_expired: bool = False, spread: bool = True
    ) -> DataFrame:
        reader = bounded_stream_reader(
            spark, schemas.MESSAGE_SCHEMA, self.files_per_batch
        )
        stream_df = reader.option("ignoreMissingFiles", skip_expired).parquet(self.path)
        messages_df = exclude_files(stream_df, self.skipped_files)
        return (
            repartition_if_small(messages_df, self.path, "record_id")
            if spread
            else messages_df
        )

    def from_latest(self, spark: SparkSession, bookmark_dir: str) -> "FolderTopic":
        """Skip the files present on the first run, saving their IDs in `bookmark_dir`."""
        if not is_committed(spark, bookmark_dir):
            files_df = spark.read.format("binaryFile").load(
                self.path, recursiveFileLookup=True
            )
            with staged(spark, bookmark_dir) as staging_dir:
                files_df.selectExpr(f"{FILE_ID} AS file_id").write.parquet(staging_dir)
        file_ids = (
            spark.read.schema("file_id bigint")
            .parquet(bookmark_dir)
            .toArrow()["file_id"]
        )
        return replace(self, skipped_files=tuple(file_ids.to_pylist()))

    def last_published(self, spark: SparkSession) -> DataFrame:
        """Read the messages written by the most recent `publish`."""
        return VersionStore(spark, self.path).read(schemas.MESSAGE_SCHEMA)

    def add_records(self, records_df: DataFrame) -> DataFrame:
        """Append messages that already have a record ID and timestamp, and read them back."""
        columns = ("record_id", "received_at", "message_key", "raw_payload")
        return VersionStore(records_df.sparkSession, self.path).store(
            records_df.select(*columns)
        )

    def publish(self, messages_df: DataFrame) -> None:
        """Append the messages atomically, with record IDs higher than any published before."""
        spark, next_offset = messages_df.sparkSession, 0
        for folder in VersionStore(spark, self.path).newest_first():
            published_df = spark.read.schema(schemas.MESSAGE_SCHEMA).parquet(folder)
            max_record_id = published_df.agg(F.max("record_id")).first()[0]
            if max_record_id is not None:
                next_offset = (max_record_id >> PARTITION_BITS) + 1
                break
        id_col = record_id(row_index_in_partition() + next_offset, spark_partition_id())
        metadata_cols = {"record_id": id_col, "received_at": current_timestamp()}
        self.add_records(messages_df.withColumns(metadata_cols))


def open_topic(
    uri: str, security_protocol: str = "PLAINTEXT", batch_size: int | None = None
) -> Topic:
    """Open `kafka://host:port,host:port/name` as a Kafka topic and any other URI as a folder.

    A query string such as `?startingOffsets=earliest` sets extra Kafka connector options.
    `batch_size` is the maximum number of messages (Kafka) or files (folder) per batch.
    """
    parts = urlsplit(uri)
    if parts.scheme != "kafka":
        return FolderTopic(uri, batch_size)
    name = parts.path.strip("/")
    if not parts.netloc or not name:
        raise ValueError(f"expected kafka://servers/topic, got {uri}")
    limit = {"maxOffsetsPerTrigger": str(batch_size)} if batch_size else {}
    return KafkaTopic(
        parts.netloc, name, security_protocol, limit | dict(parse_qsl(parts.query))
    )


def create_folder_topic(spark: SparkSession, path: str) -> FolderTopic:
    """Create a folder topic that can be subscribed to before anything is published."""
    return FolderTopic(storage.make_folder(spark, path))


def open_stored_topics(data_dir: str, *feeds: str) -> dict[str, FolderTopic]:
    """Open the stored messages of each given feed as a topic for replay."""
    return {
        feed: FolderTopic(table_path(data_dir, f"{feed}_messages")) for feed in feeds
    }
