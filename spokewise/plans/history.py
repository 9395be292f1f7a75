"""Reading history queries: attribute changes, conflicting readings and late arrivals."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, try_subtract

from spokewise.functions.clock import DAY, MINUTE, WINDOW, epoch_seconds, floor_to
from spokewise.functions.geo import has_valid_position
from spokewise.operators.timeline import TimelineSpec, aggregate_runs, with_preceding
from spokewise.plans.readings import (
    deduplicate_readings,
    drop_null_keys,
    latest_per_second,
)
from spokewise.schemas import LOCATION_COLUMNS, STATUS_COLUMNS, STATION_COLUMNS
from spokewise.session import materialize, create_work_dir
from spokewise.sinks.versions import VersionStore
from spokewise.sources.tables import read_readings

MART_LATENESS = 600


def get_station_readings(readings: DataFrame, station_id: int | str) -> DataFrame:
    """Return the deduplicated readings of one station.

    An integer ID is converted to a string. String comparison distinguishes 041 from 41, cannot
    fail on non-numeric IDs, and allows predicate pushdown to the Parquet scan.
    """
    station_readings = readings.filter(col("station_id") == str(station_id))
    return deduplicate_readings(station_readings, "received_at", *STATION_COLUMNS)


def build_location_versions(readings: DataFrame) -> DataFrame:
    """Build numbered versions of station names and positions with validity ranges (SCD Type 2)."""
    valid_readings = readings.filter(col("name").isNotNull() & has_valid_position())
    reading_timeline = TimelineSpec(
        ["station_id"], ["last_updated"], floor_to("last_updated", DAY)
    )
    versions = aggregate_runs(
        latest_per_second(valid_readings, *LOCATION_COLUMNS),
        reading_timeline,
        LOCATION_COLUMNS,
    ).selectExpr(
        "station_id",
        *LOCATION_COLUMNS,
        "first.last_updated AS valid_from",
        "next.last_updated AS valid_to",
    )
    version_timeline = TimelineSpec(
        ["station_id"], ["valid_from"], floor_to("valid_from", DAY)
    )
    return with_preceding(
        materialize(versions), version_timeline, "earlier", F.sum, lit(1)
    ).selectExpr(
        "station_id",
        "int(coalesce(earlier, 0) + 1) AS version",
        *LOCATION_COLUMNS,
        "valid_from",
        "valid_to",
    )


def find_conflicts(readings: DataFrame) -> DataFrame:
    """Find conflicting states per station and second, and the reading that wins the tie-break."""
    keys = ("station_id", "last_updated")
    states = (
        deduplicate_readings(drop_null_keys(readings), *keys, *STATUS_COLUMNS)
        .groupBy(*keys, *STATUS_COLUMNS)
        .agg(count("*").alias("readings"), F.max("reading_id").alias("reading_id"))
    )
    return (
        states.groupBy(*keys)
        .agg(
            F.sum("readings").alias("readings"),
            count("*").alias("states"),
            F.max("reading_id").alias("winner_reading_id"),
            F.min("bikes_available").alias("min_bikes"),
            F.max("bikes_available").alias("max_bikes"),
        )
        .filter("states > 1")
    )


def find_late_arrivals(
    readings: DataFrame, watermark_delay: int = MART_LATENESS
) -> DataFrame:
    """Find readings that would arrive behind the watermark with one micro-batch per minute.

    Each minute's watermark is the maximum event time of earlier minutes minus `watermark_delay`.
    `window_closed` flags the readings that a ten-minute window would actually have dropped.
    """
    arrivals = readings.filter("last_updated IS NOT NULL").withColumn(
        "minute", floor_to(epoch_seconds("received_at"), MINUTE)
    )
    batches = materialize(
        arrivals.groupBy("minute").agg(F.max("last_updated").alias("newest"))
    )
    timeline = TimelineSpec([], ["minute"], floor_to("minute", DAY))
    watermarks = with_preceding(batches, timeline, "seen", F.max, col("newest")).select(
        "minute", try_subtract("seen", lit(watermark_delay)).alias("horizon")
    )
    return (
        arrivals.join(watermarks, "minute")
        .filter("last_updated < horizon")
        .select(
            "reading_id",
            "network_id",
            "station_id",
            "last_updated",
            try_subtract("horizon", "last_updated").alias("seconds_late"),
            (floor_to("last_updated", WINDOW) + WINDOW <= col("horizon")).alias(
                "window_closed"
            ),
        )
        .distinct()
    )


def station_history_lookup(
    spark: SparkSession, data_dir: str, station_id: int | str = 41
) -> DataFrame:
    """Return the full history of one station."""
    return get_station_readings(read_readings(spark, data_dir), station_id)


def station_attribute_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the versioned table of station names and positions."""
    table = VersionStore(spark, create_work_dir(spark, "station-places"))
    return table.store(build_location_versions(read_readings(spark, data_dir)))


def conflicting_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the seconds in which the mart's row depends on the tie-breaking rule."""
    return find_conflicts(read_readings(spark, data_dir))


def late_rows_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the readings that would be late if the mart enforced its ten-minute watermark."""
    return find_late_arrivals(read_readings(spark, data_dir))
