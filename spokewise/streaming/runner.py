"""Run a job's streaming queries with checkpoints, a shared trigger, and metrics."""

import time
from collections.abc import Iterable, Mapping, Sequence
from uuid import uuid4

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from spokewise import storage
from spokewise.session import is_local, overridden, get_unset_settings
from spokewise.sinks.metrics import UNKNOWN_JOB_FLOW, MetricsTable
from spokewise.sources.topics import Topic
from spokewise.streaming.progress import ProgressRecorder

SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"

# RocksDB keeps state on executor disks, so it can grow beyond the heap.
CLUSTER_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# On local disk, Spark's default checkpoint file manager spawns several processes per rename.
LOCAL_DISK_DEFAULTS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing"
        ".FileSystemBasedCheckpointFileManager"
    ),
}

METRICS_INTERVAL_SECONDS = 30
LAST_EVENT_TIMEOUT_SECONDS = 30


def _stream_defaults(spark: SparkSession, checkpoint_path: str) -> dict[str, str]:
    """Return streaming defaults without overriding a configured state store or file manager."""
    defaults = {} if is_local(spark) else CLUSTER_DEFAULTS
    if storage.scheme(spark, checkpoint_path) == "file":
        defaults = defaults | LOCAL_DISK_DEFAULTS
    settings = get_unset_settings(spark, defaults)
    if is_local(spark):
        # Each state partition writes a file per batch, and Spark never coalesces small partitions.
        num_partitions = min(
            int(spark.conf.get(SHUFFLE_PARTITIONS_KEY)),
            spark.sparkContext.defaultParallelism,
        )
        settings[SHUFFLE_PARTITIONS_KEY] = str(num_partitions)
    return settings


class StreamRunner:
    """Context manager that starts streaming queries and awaits their termination on exit.

    Without an `interval`, each query processes the available data and terminates. With an interval
    such as "10 seconds", the queries keep running. If one fails, the others are stopped and the
    error is raised. Queries started with the same `restart` directory resume from their checkpoints.
    """

    def __init__(
        self,
        spark: SparkSession,
        restart: str,
        metrics: str | None = None,
        job_flow_id: str = UNKNOWN_JOB_FLOW,
        interval: str | None = None,
    ):
        if not restart:
            raise ValueError("a restart location is required")
        self.spark = spark
        self.metrics = MetricsTable(spark, metrics or f"{restart}/metrics")
        self.job_flow_id = job_flow_id
        self.is_live = bool(interval)
        self._restart = restart
        self._interval = interval
        self._recorder = ProgressRecorder(job_flow_id)
        self._flushed_at = time.monotonic()
        self.queries: dict[str, StreamingQuery] = {}

    def folder(self, name: str, subdir: str) -> str:
        """Return the path of a checkpoint or state subdirectory for the stream `name`."""
        return f"{self._restart}/{name}/{subdir}"

    def from_latest(self, topics: Mapping[str, Topic]) -> dict[str, Topic]:
        """Return the topics, skipping messages that predate this restart location's first use."""
        return {
            name: topic.from_latest(self.spark, self.folder("bookmarks", name))
            for name, topic in topics.items()
        }

    def report(self, name: str, values: Mapping[str, float]) -> None:
        """Record custom metrics for the stream `name`."""
        self._recorder.add(name, values)

    def start(
        self,
        name: str,
        writer: DataStreamWriter,
        appends_to: Sequence[str] = (),
        settings: Mapping[str, str] | None = None,
    ) -> None:
        """Start a stream that reports its metrics under the application name `name`.

        The outputs in `appends_to` detect replayed batches by batch ID. A new checkpoint restarts
        the IDs at zero, so its writes to an existing output would be skipped. Raise `ValueError`
        if the checkpoint is new and any of these outputs already has data.
        """
        checkpoint_path = self.folder(name, "checkpoint")
        if not storage.exists(self.spark, checkpoint_path):
            for output_path in appends_to:
                if storage.has_data(self.spark, output_path):
                    raise ValueError(
                        f"{output_path} was not written from {checkpoint_path}"
                    )
        trigger = (
            {"processingTime": self._interval}
            if self._interval
            else {"availableNow": True}
        )
        query_name = f"{name}-{uuid4().hex[:8]}"
        self._recorder.expect(query_name, name)
        settings = {**_stream_defaults(self.spark, checkpoint_path), **(settings or {})}
        with overridden(self.spark, settings):
            self.queries[name] = writer.trigger(**trigger).start(
                queryName=query_name, checkpointLocation=checkpoint_path
            )

    def finish_backlog(self, name: str) -> None:
        """Wait for a stream to finish before starting a downstream one. No-op in live mode."""
        if not self.is_live:
            self._await(self.queries[name])

    def catch_up(self) -> None:
        """Block until live streams have processed all currently available data."""
        for query in self.queries.values():
            # The first call may return after a trigger that polled before the new data arrived.
            query.processAllAvailable()
            query.processAllAvailable()

    def take_all(self, deliveries: Iterable) -> None:
        """Process each delivery fully before requesting the next, then stop the live streams."""
        for _ in deliveries:
            self.catch_up()
        self.stop()

    def stop(self) -> None:
        for query in self.queries.values():
            query.stop()

    def _await(self, target_query: StreamingQuery) -> None:
        while not target_query.awaitTermination(1):
            for query in self.queries.values():
                if error := query.exception():
                    raise error
            if time.monotonic() - self._flushed_at > METRICS_INTERVAL_SECONDS:
                self._flush()

    def _flush(self) -> None:
        self.metrics.record(self._recorder.take())
        self._flushed_at = time.monotonic()

    def __enter__(self) -> "StreamRunner":
        self.spark.streams.addListener(self._recorder)
        return self

    def __exit__(self, exc_type, exc_value, traceback) -> None:
        try:
            if exc_value is None:
                for query in self.queries.values():
                    self._await(query)
        finally:
            self.stop()
            for query in self.queries.values():
                self._recorder.await_end(query.name, LAST_EVENT_TIMEOUT_SECONDS)
            self.spark.streams.removeListener(self._recorder)
            self._flush()
