"""Feed health metrics: outages, frozen sources, volume, lag and schema drift."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    explode_outer,
    expr,
    min_by,
    try_subtract,
)

from spokewise.feeds.catalog import union_feeds
from spokewise.feeds.dialects import GBFS_STATIONS_PATH, NETWORK, NETWORK_STATIONS_PATH
from spokewise.feeds.documents import (
    is_valid_json,
    get_variant_field,
    with_variant_payload,
)
from spokewise.feeds.strict import parse_messages
from spokewise.functions.clock import (
    HOUR,
    MINUTE,
    WINDOW,
    epoch_millis,
    epoch_seconds,
    floor_to,
)
from spokewise.functions.json_values import as_integer, as_string, json_type, type_tag
from spokewise.operators.ranks import lower_median
from spokewise.operators.timeline import TimelineSpec, aggregate_runs, with_neighbours
from spokewise.plans.ingest import IS_SUCCESSFUL_POLL, union_city_feeds
from spokewise.session import materialize
from spokewise.sources.tables import (
    NETWORK_FEEDS,
    POLLED_FEEDS,
    read_feeds,
    read_for_parsing,
)

POLL_INTERVAL_MS = 10_000


def get_accepted_polls(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Return the network ID, poll time and latest station timestamp of valid network messages."""
    parsed = parse_messages(
        union_feeds(feeds),
        NETWORK,
        network_id="payload.network.id",
        polled_ms="metadata.ingestion_time",
    ).withColumns(
        {
            "network_id": as_string(col("network_id")),
            "polled_ms": as_integer(col("polled_ms")),
        }
    )
    accepted = parsed.filter(
        "reason IS NULL AND network_id IS NOT NULL AND polled_ms IS NOT NULL"
    )
    data_time = array_max("stations.last_updated").alias("data_time")
    return accepted.select("feed", "network_id", "polled_ms", "record_id", data_time)


def _poll_timeline() -> TimelineSpec:
    return TimelineSpec(
        ["feed", "network_id"], ["polled_ms"], floor_to("polled_ms", 1000 * HOUR)
    )


def find_outages(polls: DataFrame, threshold_ms: int = 35_000) -> DataFrame:
    """Find gaps between a network's accepted polls and count the polls missed in each."""
    poll_times = polls.select("feed", "network_id", "polled_ms").distinct()
    gap = try_subtract("next.polled_ms", "polled_ms")
    intervals = (
        floor_to(gap + POLL_INTERVAL_MS // 2, POLL_INTERVAL_MS) / POLL_INTERVAL_MS
    )
    return with_neighbours(
        poll_times, _poll_timeline(), ["polled_ms"], gap > threshold_ms
    ).select(
        "feed",
        "network_id",
        col("polled_ms").alias("last_before_ms"),
        col("next.polled_ms").alias("first_after_ms"),
        (intervals.cast("bigint") - 1).alias("missed_polls"),
    )


def find_frozen_runs(polls: DataFrame, threshold_ms: int = 60_000) -> DataFrame:
    """Find runs of consecutive polls in which a network's latest station timestamp is unchanged."""
    deduplicated = (
        polls.filter("data_time IS NOT NULL")
        .groupBy("feed", "network_id", "polled_ms")
        .agg(min_by("data_time", "record_id").alias("data_time"))
    )
    return (
        aggregate_runs(deduplicated, _poll_timeline(), ["data_time"])
        .selectExpr(
            "feed",
            "network_id",
            "first.polled_ms AS first_ms",
            "last.polled_ms AS last_ms",
            "data_time",
            "length AS polls",
        )
        .filter(try_subtract("last_ms", "first_ms") > threshold_ms)
    )


def compute_volume_and_lag(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Compute message count, bytes and poller-to-broker lag per feed and arrival minute."""
    polled_ms = as_integer(get_variant_field("metadata.ingestion_time"))
    metrics = with_variant_payload(union_feeds(feeds)).select(
        "feed",
        floor_to(epoch_seconds("received_at"), MINUTE).alias("minute_start"),
        expr("bigint(coalesce(octet_length(raw_payload), 0)) AS bytes"),
        try_subtract(epoch_millis("received_at"), polled_ms).alias("lag_ms"),
    )
    metrics = materialize(metrics)
    keys = ["feed", "minute_start"]
    totals = metrics.groupBy(*keys).agg(
        count("*").alias("messages"),
        F.sum("bytes").alias("payload_bytes"),
        F.max("bytes").alias("largest_bytes"),
        count("lag_ms").alias("timed_messages"),
        F.max("lag_ms").alias("max_lag_ms"),
    )
    medians = lower_median(metrics, keys, "lag_ms", "median_lag_ms")
    return totals.join(medians, keys, "left").select(
        *totals.columns[:-1], "median_lag_ms", "max_lag_ms"
    )


def profile_schema(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Profile station entry keys by JSON type, with counts and first and last seen times.

    Includes all valid JSON, accepted or not, so that schema drift is visible before it causes
    rejections. Keys nested in `extra` are reported as `extra.<key>`.
    """
    map_type = "map<string, variant>"
    station_arrays = [
        get_variant_field(path, f"array<{map_type}>")
        for path in (GBFS_STATIONS_PATH, NETWORK_STATIONS_PATH)
    ]
    entries = concat(*(coalesce(entries, array()) for entries in station_arrays))
    stack_expr = f"stack(2, '', entry, 'extra.', try_variant_get(entry['extra'], '$', '{map_type}'))"
    stats_by_tag = (
        with_variant_payload(union_feeds(feeds))
        .select("feed", "received_at", explode(entries).alias("entry"))
        .selectExpr("feed", "received_at", f"{stack_expr} AS (prefix, members)")
        .select("feed", "received_at", "prefix", explode_outer("members"))
        .groupBy("feed", "prefix", "key", type_tag(col("value")).alias("tag"))
        .agg(
            count("*").alias("entries"),
            F.min("received_at").alias("first_seen"),
            F.max("received_at").alias("last_seen"),
        )
    )
    return (
        stats_by_tag.filter("key IS NOT NULL")
        .withColumns(
            {"field": concat("prefix", "key"), "json_type": json_type(col("tag"))}
        )
        .groupBy("feed", "field", "json_type")
        .agg(
            F.sum("entries").alias("entries"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
    )


def find_lagging_stations(df: DataFrame, max_lag_seconds: int = 600) -> DataFrame:
    """Find stations whose last update trails the feed median by more than `max_lag_seconds`."""
    stations = materialize(
        df.dropna(subset=["station_id", "last_updated"])
        .groupBy("feed", "station_id")
        .agg(
            F.max("last_updated").alias("last_updated"),
            F.max("received_at").alias("last_listed"),
        )
    )
    return (
        stations.join(
            lower_median(stations, ["feed"], "last_updated", "median"), "feed"
        )
        .withColumn("behind_seconds", try_subtract("median", "last_updated"))
        .filter(col("behind_seconds") > max_lag_seconds)
        .select("feed", "station_id", "last_updated", "behind_seconds", "last_listed")
    )


def count_poll_outcomes(polls: DataFrame) -> DataFrame:
    """Count poll outcomes per producer and ten-minute window.

    Timeouts and error statuses never reach a topic, so they are only visible here. For published
    responses, counts bodies that are invalid JSON and bodies whose size does not match
    `content_length`.
    """
    is_malformed = expr(IS_SUCCESSFUL_POLL) & ~is_valid_json()
    length_mismatch = (
        f"{IS_SUCCESSFUL_POLL} AND content_length != coalesce(octet_length(body), 0)"
    )
    return (
        with_variant_payload(polls, "body")
        .groupBy(
            "producer_id",
            floor_to(epoch_seconds("polled_at"), WINDOW).alias("window_start"),
        )
        .agg(
            count("*").alias("polls"),
            expr("count_if(http_status IS NULL) AS timeouts"),
            expr(f"count_if(NOT {IS_SUCCESSFUL_POLL}) AS error_statuses"),
            count_if(is_malformed).alias("broken_bodies"),
            expr(f"count_if({length_mismatch}) AS wrong_lengths"),
        )
    )


def poller_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether feed gaps come from timeouts, HTTP errors or malformed responses."""
    return count_poll_outcomes(read_for_parsing(spark, data_dir, "poll_responses"))


def feed_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods of over 35 seconds in which a network had no accepted polls."""
    return find_outages(get_accepted_polls(read_feeds(spark, data_dir, *NETWORK_FEEDS)))


def frozen_feed_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods of over a minute in which a source kept returning the same data timestamp."""
    return find_frozen_runs(
        get_accepted_polls(read_feeds(spark, data_dir, *NETWORK_FEEDS))
    )


def feed_volume_and_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-minute volume and lag for the polled feeds."""
    return compute_volume_and_lag(read_feeds(spark, data_dir, *POLLED_FEEDS))


def feed_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the keys and JSON types observed in the polled feeds."""
    return profile_schema(read_feeds(spark, data_dir, *POLLED_FEEDS))


def stale_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find city feed stations that stopped updating while the rest of their feed continued."""
    return find_lagging_stations(union_city_feeds(spark, data_dir))
