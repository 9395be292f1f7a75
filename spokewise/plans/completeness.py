"""Reconcile published snapshots against the readings received by the time they were checked.

The probes validate only a snapshot's own rows, so they miss stations that are absent from it or
lag behind the source readings.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    coalesce,
    col,
    collect_set,
    expr,
    unix_micros,
)

from spokewise.functions.clock import DAY, WINDOW, floor_to
from spokewise.operators.shaping import union_all
from spokewise.operators.timeline import TimelineSpec, with_preceding
from spokewise.plans.probes import MAX_AGE_SECONDS
from spokewise.plans.readings import drop_null_keys
from spokewise.session import materialize
from spokewise.sources.snapshots import parse_snapshot_files, to_station_rows
from spokewise.sources.tables import read_for_parsing, read_readings

MICROS_PER_SECOND = 1_000_000
STATION_KEYS = ["network_id", "station_id"]


def _compute_high_watermarks(readings_df: DataFrame, checks_df: DataFrame) -> DataFrame:
    """Return each station's latest event time among the readings that become visible at `moment`.

    A reading's `moment` is the next check in its ten-minute bucket, or the bucket's end if there is
    none. This pre-aggregates readings to one row per station and `moment` before the shuffle.
    """
    bucket_micros = WINDOW * MICROS_PER_SECOND
    received_micros = unix_micros("received_at")
    check_times_df = checks_df.groupBy(
        "network_id", floor_to("moment", bucket_micros).alias("stretch")
    ).agg(collect_set("moment").alias("moments"))
    next_check = array_min(
        F.filter("moments", lambda check_time: check_time > received_micros)
    )
    return (
        drop_null_keys(readings_df)
        .withColumn("stretch", floor_to(received_micros, bucket_micros))
        .join(materialize(check_times_df), ["network_id", "stretch"], "left")
        .groupBy(
            *STATION_KEYS,
            coalesce(next_check, col("stretch") + bucket_micros).alias("moment"),
        )
        .agg(F.max("last_updated").alias("newest"))
    )


def get_expected_stations(files_df: DataFrame, readings_df: DataFrame) -> DataFrame:
    """Return the stations seen before each file was checked, with their `expected_updated`."""
    checks_df = files_df.select(
        "snapshot_id", "network_id", unix_micros("checked_at").alias("moment")
    )
    watermarks_df = materialize(_compute_high_watermarks(readings_df, checks_df))
    first_seen_df = watermarks_df.groupBy(*STATION_KEYS).agg(
        F.min("moment").alias("since")
    )
    expected_df = (
        checks_df.join(first_seen_df, "network_id")
        .filter("since <= moment")
        .drop("since")
    )
    # Watermark rows have a null snapshot id, so they sort before a check with the same `moment`.
    timeline = TimelineSpec(
        STATION_KEYS,
        ["moment", "snapshot_id"],
        floor_to("moment", DAY * MICROS_PER_SECOND),
    )
    events_df = union_all([watermarks_df, expected_df])
    running_max_df = with_preceding(
        events_df, timeline, "expected_updated", F.max, col("newest")
    )
    return running_max_df.filter("snapshot_id IS NOT NULL").drop("moment", "newest")


def audit_completeness(
    files_df: DataFrame, readings_df: DataFrame, tolerance: int = MAX_AGE_SECONDS
) -> DataFrame:
    """Find each file's stations that are `missing`, `unexpected`, or over `tolerance` seconds `behind`."""
    actual_df = (
        to_station_rows(parse_snapshot_files(files_df))
        .filter("station_id IS NOT NULL")
        .select(
            "snapshot_id", "station_id", col("last_updated").alias("listed_updated")
        )
        .join(files_df.select("snapshot_id", "network_id"), "snapshot_id")
    )
    # After the union, `expected_updated` is null only for rows from the snapshot itself.
    finding = expr(
        "CASE WHEN count(expected_updated) = count(*) THEN 'missing'"
        " WHEN count(expected_updated) = 0 THEN 'unexpected'"
        " WHEN max(listed_updated) IS NULL"
        f" OR max(listed_updated) < try_subtract(max(expected_updated), {tolerance})"
        " THEN 'behind' END"
    )
    max_timestamps = (
        F.max(name).alias(name) for name in ("expected_updated", "listed_updated")
    )
    return (
        union_all([get_expected_stations(files_df, readings_df), actual_df])
        .groupBy("snapshot_id", *STATION_KEYS)
        .agg(finding.alias("finding"), *max_timestamps)
        .filter("finding IS NOT NULL")
    )


def snapshot_completeness_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the missing, unexpected and stale stations for each stored snapshot."""
    files_df = read_for_parsing(spark, data_dir, "snapshot_files")
    return audit_completeness(files_df, read_readings(spark, data_dir))
