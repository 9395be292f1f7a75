"""Enrich stored status rows with the station name and position from the information feed."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, explode, expr, lit, try_subtract

from spokewise.feeds.catalog import parse_feeds
from spokewise.feeds.strict import station_rows
from spokewise.functions.clock import DAY, epoch_seconds, floor_to
from spokewise.operators.shaping import union_all
from spokewise.operators.time_joins import as_of_join, interval_join
from spokewise.operators.timeline import (
    TimelineSpec,
    explode_to_overlapping_chunks,
    with_preceding,
)
from spokewise.plans.ingest import parse_information_feed, parse_status_feed
from spokewise.schemas import LOCATION_COLUMNS, PUBLISHED_COLUMNS, STATUS_COLUMNS
from spokewise.session import materialize
from spokewise.sources.tables import read_feeds

# Information is polled once a minute and applies to status rows from the following 90 seconds.
INFORMATION_LOOKBACK_SECONDS = 90

# Watermark delays in seconds for the status and information streams, respectively.
LATENESS = (30, 90)
CANDIDATE_WATERMARK_DELAYS = (10, *LATENESS, 300, 600, 1_800)

PAIR_COLUMNS = (
    "status_record_id",
    "status_pos",
    "info_record_id",
    "info_pos",
    *PUBLISHED_COLUMNS,
    "info_last_updated",
)
STATUS_RENAMES = {"record_id": "status_record_id", "list_pos": "status_pos"}
INFORMATION_RENAMES = {
    "record_id": "info_record_id",
    "list_pos": "info_pos",
    "last_updated": "info_last_updated",
}


def filter_named_stations(information: DataFrame) -> DataFrame:
    """Keep information rows with a non-null name, as only these can be used for enrichment."""
    return information.filter("name IS NOT NULL")


def join_with_information(
    status: DataFrame,
    information: DataFrame,
    how: str = "inner",
    watermark_delays: tuple[int, int] = LATENESS,
    lanes: int = 1,
    carried: Sequence[Column] = (),
) -> DataFrame:
    """Join status rows to their station's information from the preceding 90 seconds.

    Supports batch and streaming DataFrames. `watermark_delays` and `lanes` apply to streams only.
    `carried` lists extra columns to select from the joined rows.
    """
    joined = interval_join(
        status.withColumnsRenamed(STATUS_RENAMES),
        information.withColumnsRenamed(INFORMATION_RENAMES),
        key="station_id",
        left_time="last_updated",
        right_time="info_last_updated",
        reach=INFORMATION_LOOKBACK_SECONDS,
        how=how,
        lateness=watermark_delays,
        lanes=lanes,
    )
    return joined.select(*PAIR_COLUMNS, *carried)


def compute_join_coverage(status: DataFrame, information: DataFrame) -> DataFrame:
    """Count each station's matched status rows and measure how far its latest match lags.

    A status row matches if and only if the latest information at or before it is within the
    lookback. This avoids the join: both feeds are unioned into a per-second timeline per station.
    """
    events = union_all(
        [
            status.selectExpr("station_id", "last_updated", "true AS is_status"),
            filter_named_stations(information).selectExpr(
                "station_id", "last_updated", "false AS is_status"
            ),
        ]
    )
    per_second = (
        events.filter("station_id IS NOT NULL")
        .groupBy("station_id", "last_updated")
        .agg(
            count_if("is_status").alias("status_rows"),
            expr("max(if(is_status, NULL, last_updated)) AS described_at"),
        )
    )
    chunk_window = Window.partitionBy("station_id", "chunk_start").orderBy(
        "last_updated"
    )
    info_age = try_subtract("last_updated", F.max("described_at").over(chunk_window))
    return (
        explode_to_overlapping_chunks(
            per_second, "last_updated", INFORMATION_LOOKBACK_SECONDS
        )
        .withColumn("matched", info_age <= INFORMATION_LOOKBACK_SECONDS)
        .filter("last_updated >= chunk_start")
        .groupBy("station_id")
        .agg(
            F.sum("status_rows").alias("status_rows"),
            expr("sum(if(matched, status_rows, 0)) AS matched_rows"),
            expr("count(described_at) > 0 AS described"),
            try_subtract(
                expr("max(last_updated) FILTER (WHERE status_rows > 0)"),
                expr("max(last_updated) FILTER (WHERE status_rows > 0 AND matched)"),
            ).alias("behind_seconds"),
        )
        .filter("status_rows > 0")
    )


def with_last_known_location(status: DataFrame, information: DataFrame) -> DataFrame:
    """Add the last known name and position as of each status row, with no age limit."""
    joined = as_of_join(
        status,
        filter_named_stations(information),
        "station_id",
        "last_updated",
        ["record_id", "list_pos"],
    )
    return joined.select(
        "record_id",
        "list_pos",
        "station_id",
        *STATUS_COLUMNS,
        "last_updated",
        *(f"partner.{name}" for name in LOCATION_COLUMNS),
        try_subtract("last_updated", "partner.last_updated").alias("info_age_seconds"),
    )


def count_late_rows(
    df: DataFrame,
    watermark_delays: Sequence[int] = CANDIDATE_WATERMARK_DELAYS,
    batch_seconds: int = 10,
) -> DataFrame:
    """Count the station rows a stream would treat as late, per feed and watermark delay.

    A row is late if it trails its feed's maximum event time from earlier batches by more than the
    delay. Rows are pre-aggregated by batch and second before any sorting.
    """
    batch = floor_to(epoch_seconds("received_at"), batch_seconds).alias("batch")
    counts_per_second = materialize(df.groupBy("feed", batch, "last_updated").count())
    batches = counts_per_second.groupBy("feed", "batch").agg(
        F.max("last_updated").alias("newest")
    )
    timeline = TimelineSpec(["feed"], ["batch"], floor_to("batch", DAY))
    prior_max_times = with_preceding(batches, timeline, "seen", F.max, col("newest"))
    return (
        counts_per_second.join(prior_max_times, ["feed", "batch"])
        .withColumn("allowance_seconds", explode(lit(list(watermark_delays))))
        .withColumn(
            "late", expr("try_subtract(seen, last_updated) > allowance_seconds")
        )
        .groupBy("feed", "allowance_seconds")
        .agg(
            F.sum("count").alias("station_rows"),
            expr("sum(if(late, count, 0)) AS late_rows"),
        )
        .withColumn("late_share", expr("late_rows / station_rows"))
    )


def interval_join_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each stored status row to all named information from the preceding 90 seconds."""
    information = filter_named_stations(parse_information_feed(spark, data_dir))
    return join_with_information(parse_status_feed(spark, data_dir), information)


def enrichment_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which stations lose status updates in the 90-second interval join."""
    return compute_join_coverage(
        parse_status_feed(spark, data_dir), parse_information_feed(spark, data_dir)
    )


def enrich_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the last known location to stored status rows, so information gaps drop no rows."""
    return with_last_known_location(
        parse_status_feed(spark, data_dir), parse_information_feed(spark, data_dir)
    )


def enrichment_lateness_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the status and information rows that each candidate watermark delay would drop."""
    parsed = parse_feeds(read_feeds(spark, data_dir, "status", "info"))
    return count_late_rows(station_rows(parsed, "feed", "received_at"))
