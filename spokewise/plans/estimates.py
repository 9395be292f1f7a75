"""Single-pass aggregations over the reading history with bounded state per group."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    map_from_arrays,
    percentile_approx,
    try_subtract,
    xxhash64,
)

from spokewise.functions.clock import (
    DAY,
    HOUR,
    epoch_seconds,
    floor_to,
    utc_day,
    week_start,
)
from spokewise.plans.probes import MAX_AGE_SECONDS, approximate_median
from spokewise.plans.readings import (
    HISTORY_END,
    deduplicate_readings,
    drop_null_keys,
    latest_per_station,
)
from spokewise.sources.tables import read_readings

# 2^14 registers give a standard error of 0.8 percent in at most 8 KB.
HLL_BITS = 14

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000


def estimate_network_freshness(readings: DataFrame, now: int) -> DataFrame:
    """Estimate the median age of each network's latest station readings at epoch second `now`."""
    return (
        latest_per_station(readings, "network_id")
        .groupBy("network_id")
        .agg(
            count("*").alias("stations"),
            approximate_median("last_updated").alias("median_last_updated"),
        )
        .withColumn("age_seconds", try_subtract(lit(now), "median_last_updated"))
        .withColumn("failed", col("age_seconds") > MAX_AGE_SECONDS)
    )


def estimate_delay_quantiles(readings: DataFrame) -> DataFrame:
    """Estimate quantiles of the event-to-arrival delay in seconds, per network and arrival day."""
    arrival_time = epoch_seconds("received_at")
    delays = readings.filter("last_updated IS NOT NULL").withColumns(
        {
            "arrival_day": utc_day(arrival_time),
            "delay": try_subtract(arrival_time, "last_updated"),
        }
    )
    return (
        deduplicate_readings(delays, "network_id", "arrival_day", "delay")
        .groupBy("network_id", "arrival_day")
        .agg(
            count("*").alias("readings"),
            percentile_approx("delay", [0.5, 0.95, 0.99], QUANTILE_ACCURACY).alias(
                "quantiles"
            ),
            F.max("delay").alias("max_delay"),
        )
        .selectExpr(
            "network_id",
            "arrival_day",
            "readings",
            "quantiles[0] AS p50_delay",
            "quantiles[1] AS p95_delay",
            "quantiles[2] AS p99_delay",
            "max_delay",
        )
    )


def active_stations(readings: DataFrame) -> DataFrame:
    """Estimate the number of distinct stations that reported in each hour, day and week.

    Only hourly HLL sketches are built from the readings; daily and weekly sketches are their
    unions. IDs are hashed first because the sketch ignores empty strings.
    """
    hourly_sketches = (
        drop_null_keys(readings)
        .groupBy(floor_to("last_updated", HOUR).alias("hour"))
        .agg(hll_sketch_agg(xxhash64("station_id"), HLL_BITS).alias("sketch"))
    )
    period_starts = {
        "hour": col("hour"),
        "day": floor_to("hour", DAY),
        "week": week_start("hour"),
    }
    periods = map_from_arrays(lit(list(period_starts)), array(*period_starts.values()))
    return (
        hourly_sketches.select(
            explode(periods).alias("grain", "period_start"), "sketch"
        )
        .groupBy("grain", "period_start")
        .agg(hll_sketch_estimate(hll_union_agg("sketch")).alias("active_stations"))
    )


def find_heavy_hitters(readings: DataFrame, share_denominator: int = 100) -> DataFrame:
    """Find stations that send at least 1 / `share_denominator` of all rows, including duplicates.

    Partial aggregation makes the exact count as cheap as a sketch, so the estimate has no error.
    """
    keyed_readings = readings.filter("station_id IS NOT NULL")
    return (
        keyed_readings.groupBy("station_id")
        .agg(count("*").alias("estimated_rows"))
        .withColumn("total_rows", keyed_readings.select(count("*")).scalar())
        .filter(col("estimated_rows") * share_denominator >= col("total_rows"))
    )


def approx_median_age(
    spark: SparkSession, data_dir: str, now: int = HISTORY_END
) -> DataFrame:
    """Estimate each network's data freshness at epoch second `now`."""
    return estimate_network_freshness(read_readings(spark, data_dir), now)


def approx_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate arrival delays per network and day, to help choose watermark delays."""
    return estimate_delay_quantiles(read_readings(spark, data_dir))


def approx_active_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate active stations per hour, day and week, to detect when some stop reporting."""
    return active_stations(read_readings(spark, data_dir))


def chatty_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stations that each account for at least 1% of the mart's load."""
    return find_heavy_hitters(read_readings(spark, data_dir))
