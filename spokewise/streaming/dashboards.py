"""Small, continuously updated aggregate tables for live dashboards."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    explode,
    expr,
    lit,
    posexplode_outer,
    sequence,
    try_subtract,
)

from spokewise.feeds.catalog import parse_feeds
from spokewise.functions.clock import DAY, HOUR, MINUTE, WINDOW, epoch_seconds, floor_to
from spokewise.plans.probes import ROW_VIOLATION_CONDITIONS, STALE_ON_ARRIVAL
from spokewise.plans.readings import drop_null_keys
from spokewise.session import create_work_dir
from spokewise.sinks.batches import StateTable, BucketedLog, time_bucket
from spokewise.sources.deliveries import stream_bounded_readings
from spokewise.sources.tables import CITY_FEEDS, table_path
from spokewise.sources.topics import Source, open_stored_topics
from spokewise.streaming.runner import StreamRunner

HOURLY_TOTALS_SCHEMA = (
    "network_id string, window_start bigint, readings bigint, empty_readings bigint, "
    "mean_bikes double, max_bikes int, total_bikes bigint"
)


def _update_hourly_totals(totals_df: DataFrame, readings_df: DataFrame) -> DataFrame:
    """Add each new reading to the totals of the six one-hour sliding windows that contain it.

    Readings are pre-aggregated into ten-minute buckets, so only the partial aggregates are exploded.
    """
    partial_totals_df = readings_df.groupBy("network_id", "step").agg(
        count("*").alias("readings"),
        expr("count_if(bikes_available = 0) AS empty_readings"),
        F.max("bikes_available").alias("max_bikes"),
        F.sum("bikes_available").alias("total_bikes"),
    )
    window_starts = sequence(
        try_subtract("step", lit(HOUR - WINDOW)), "step", lit(WINDOW)
    )
    increments_df = partial_totals_df.withColumn(
        "window_start", explode(window_starts)
    ).drop("step")
    return (
        totals_df.drop("mean_bikes")
        .unionByName(increments_df)
        .groupBy("network_id", "window_start")
        .agg(
            F.sum("readings").alias("readings"),
            F.sum("empty_readings").alias("empty_readings"),
            expr("sum(total_bikes) / sum(readings) AS mean_bikes"),
            F.max("max_bikes").alias("max_bikes"),
            F.sum("total_bikes").alias("total_bikes"),
        )
    )


def track_sliding_hourly_totals(
    runner: StreamRunner, readings_df: DataFrame, table: str
) -> StateTable:
    """Maintain per-network reading totals over one-hour windows that slide every ten minutes.

    Readings are deduplicated across batches. Duplicates share an arrival time, so each batch is
    compared only with the stored readings for the arrival dates it contains.
    """
    valid_df = drop_null_keys(readings_df).filter("bikes_available >= 0")
    slide_start = floor_to("last_updated", WINDOW).alias("step")
    day_bucket = time_bucket(epoch_seconds("received_at"), DAY).alias("part")
    valid_df = valid_df.select(
        "reading_id", "network_id", slide_start, "bikes_available", day_bucket
    )
    dedup_log = BucketedLog(
        runner.spark, runner.folder("last-hour", "seen"), valid_df.drop("part").schema
    )
    totals_table = StateTable(runner.spark, table, HOURLY_TOTALS_SCHEMA)

    def update_totals(batch_df: DataFrame, batch_id: int) -> None:
        new_df = dedup_log.append_unseen(batch_df, batch_id)
        totals_table.save(
            _update_hourly_totals(totals_table.before(batch_id), new_df), batch_id
        )

    runner.start(
        "last-hour",
        valid_df.writeStream.foreachBatch(update_totals),
        appends_to=[table],
    )
    return totals_table


def count_faults_per_minute(parsed_df: DataFrame) -> DataFrame:
    """Count messages, rejects and station row violations per feed and arrival minute."""
    exploded_df = parsed_df.select(
        "feed",
        "received_at",
        "reason",
        posexplode_outer("stations").alias("place", "station"),
    ).select("*", "station.*")
    violation_conditions = {**ROW_VIOLATION_CONDITIONS, "stale_rows": STALE_ON_ARRIVAL}
    minute_start = floor_to(epoch_seconds("received_at"), MINUTE).alias("minute_start")
    return exploded_df.groupBy("feed", minute_start).agg(
        expr("count_if(coalesce(place, 0) = 0) AS messages"),
        count("reason").alias("rejected_messages"),
        count("place").alias("station_rows"),
        *(
            expr(f"count_if(place IS NOT NULL AND ({condition}))").alias(name)
            for name, condition in violation_conditions.items()
        ),
    )


def probe_feeds(
    runner: StreamRunner, sources: Mapping[str, Source], table: str
) -> StateTable:
    """Maintain a table of row-level quality check counts, with one row per feed and minute."""
    parsed_df = parse_feeds(
        {feed: topic.subscribe(runner.spark) for feed, topic in sources.items()}
    )
    counts_df = count_faults_per_minute(parsed_df)
    quality_table = StateTable(runner.spark, table, counts_df.schema)
    writer = counts_df.writeStream.outputMode("complete").foreachBatch(
        quality_table.save
    )
    runner.start("feed-probes", writer, appends_to=[table])
    return quality_table


def sliding_availability_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the reading history and return the totals for every one-hour sliding window."""
    work_dir = create_work_dir(spark, "last-hour")
    readings_df = stream_bounded_readings(
        spark, table_path(data_dir, "station_readings")
    )
    with StreamRunner(spark, f"{work_dir}/restart") as runner:
        totals_table = track_sliding_hourly_totals(
            runner, readings_df, f"{work_dir}/totals"
        )
    return totals_table.read().drop("total_bikes")


def feed_probes_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the three city feeds and return their quality check counts."""
    work_dir = create_work_dir(spark, "feed-probes")
    with StreamRunner(spark, f"{work_dir}/restart") as runner:
        quality_table = probe_feeds(
            runner, open_stored_topics(data_dir, *CITY_FEEDS), f"{work_dir}/probes"
        )
    return quality_table.read()
