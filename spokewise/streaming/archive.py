"""Streaming ingestion of raw messages into the archive."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    current_timestamp,
    lit,
    max_by,
    min_by,
    struct,
    substr,
    when,
)

from spokewise.feeds.catalog import union_feeds
from spokewise.plans.archive import archive_date, feed_folder, read_archive
from spokewise.session import create_work_dir
from spokewise.sinks import metrics
from spokewise.sources.tables import POLLED_FEEDS
from spokewise.sources.topics import Source, open_stored_topics
from spokewise.streaming.progress import observe_metric
from spokewise.streaming.runner import StreamRunner

APP_PREFIX = "archive-"


def archive_feeds(
    runner: StreamRunner,
    sources: Mapping[str, Source],
    archive: str,
    replay: bool = False,
) -> None:
    """Append each feed's raw messages to the archive, partitioned by processing date.

    Each feed runs as a separate query with no shuffle. Messages that expired before being read are
    skipped, since failing would only lose more data. With `replay`, `received_at` is used as the
    processing time.
    """
    if not archive or not sources or not all((*sources, *sources.values())):
        raise ValueError("a feed name, a source and an archive location are required")
    processed_at = col("received_at") if replay else current_timestamp()
    for feed, source in sources.items():
        messages_df = source.subscribe(runner.spark, skip_expired=True, spread=False)
        dated_df = messages_df.withColumn("date", archive_date(processed_at))
        output_dir = feed_folder(archive, feed)
        writer = observe_metric(
            dated_df, metrics.RECORDS_WRITTEN, count("*")
        ).writeStream
        writer = writer.format("parquet").partitionBy("date").option("path", output_dir)
        runner.start(APP_PREFIX + feed, writer, appends_to=[output_dir])


def archive_totals(metrics_df: DataFrame) -> DataFrame:
    """Aggregate the metrics recorded by the archive queries, per feed."""
    app_name = col("dimensions.ApplicationName")
    running, input_rows, records_written, processed_rate = (
        when(col("metric") == metric, col("value"))
        for metric in (
            metrics.RUNNING,
            metrics.INPUT_ROWS,
            metrics.RECORDS_WRITTEN,
            metrics.PROCESSED_RATE,
        )
    )
    event_order = when(running.isNotNull(), struct("event_time", "event_id"))
    return (
        metrics_df.filter(app_name.startswith(APP_PREFIX))
        .groupBy(substr(app_name, lit(len(APP_PREFIX) + 1)).alias("feed"))
        .agg(
            min_by(running, event_order).cast("int").alias("first_running"),
            max_by(running, event_order).cast("int").alias("last_running"),
            F.sum(input_rows.cast("bigint")).alias("input_rows"),
            F.sum(records_written.cast("bigint")).alias("records_written"),
            count_if(input_rows > 0).alias("batches"),
            F.max(processed_rate).alias("peak_rows_per_second"),
        )
        .fillna(0, ["input_rows", "records_written"])
    )


def raw_archive_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the polled feeds into an archive and return all archived messages."""
    work_dir = create_work_dir(spark, "archive")
    with StreamRunner(spark, f"{work_dir}/restart") as runner:
        archive_feeds(
            runner,
            open_stored_topics(data_dir, *POLLED_FEEDS),
            f"{work_dir}/raw",
            replay=True,
        )
    archived_df = union_feeds(read_archive(spark, f"{work_dir}/raw", POLLED_FEEDS))
    return archived_df.select("feed", "record_id", "date", "raw_payload")


def live_progress_metrics_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the polled feeds into an archive and return the progress metrics per feed."""
    work_dir = create_work_dir(spark, "archive")
    with StreamRunner(spark, f"{work_dir}/restart", f"{work_dir}/metrics") as runner:
        archive_feeds(
            runner,
            open_stored_topics(data_dir, *POLLED_FEEDS),
            f"{work_dir}/raw",
            replay=True,
        )
    return archive_totals(runner.metrics.read())
