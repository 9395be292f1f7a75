"""Station availability reports: supply over time, shortages, service levels and traffic."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    desc,
    explode,
    expr,
    floor,
    lag,
    lit,
    row_number,
    sequence,
)

from spokewise.functions.clock import (
    DAY,
    HOUR,
    WINDOW,
    floor_to,
    hour_of_day,
    is_weekend,
    utc_day,
)
from spokewise.functions.geo import has_valid_position
from spokewise.operators.timeline import (
    TimelineSpec,
    build_validity_intervals,
    explode_to_overlapping_chunks,
    aggregate_runs,
)
from spokewise.plans.readings import (
    HAS_VALID_COUNTS,
    latest_per_period,
    latest_per_station,
    latest_per_second,
)
from spokewise.schemas import STATUS_COLUMNS
from spokewise.sources.tables import read_readings

CAN_RENT = "is_renting AND bikes_available > 0"
CAN_RETURN = "is_returning AND docks_available > 0"

# A change of at least this many bikes between readings is attributed to a van, not to riders.
VAN_LOAD = 8

CELLS_PER_DEGREE = 100


def stock_state() -> Column:
    """Classify a station as empty, full or normal."""
    return expr(
        "CASE WHEN bikes_available = 0 THEN 'empty'"
        " WHEN docks_available = 0 THEN 'full' ELSE 'normal' END"
    )


def forward_fill_series(readings_df: DataFrame, max_fill_windows: int = 6) -> DataFrame:
    """Resample each station to ten-minute windows, forward-filling up to `max_fill_windows`."""
    columns = ("network_id", *STATUS_COLUMNS, "last_updated")
    latest_df = latest_per_period(readings_df, "reported_in", WINDOW, *columns)
    intervals_df = build_validity_intervals(
        latest_df, ["station_id"], "reported_in", (max_fill_windows + 1) * WINDOW
    )
    window_starts = sequence("held_from", col("held_until") - 1, lit(WINDOW))
    return intervals_df.withColumn("window_start", explode(window_starts)).selectExpr(
        "station_id", "window_start", *columns, "window_start > reported_in AS carried"
    )


def compute_network_totals(series_df: DataFrame) -> DataFrame:
    """Count usable bikes and docks, and empty and full stations, per network and window."""
    return series_df.groupBy("network_id", "window_start").agg(
        count("*").alias("stations"),
        expr(f"sum(if({CAN_RENT}, bikes_available, 0)) AS rentable_bikes"),
        expr(f"sum(if({CAN_RETURN}, docks_available, 0)) AS open_docks"),
        expr("count_if(bikes_available = 0) AS empty_stations"),
        expr("count_if(docks_available = 0) AS full_stations"),
    )


def compute_hourly_profile(readings_df: DataFrame) -> DataFrame:
    """Compute each station's bike availability by hour of day, for weekdays and weekends.

    Each ten-minute window counts once, so bursts of readings do not bias the statistics.
    """
    valid_df = readings_df.filter("bikes_available >= 0")
    median_sql = "percentile_disc(0.5) WITHIN GROUP (ORDER BY bikes_available)"
    return (
        latest_per_period(valid_df, "window_start", WINDOW, "bikes_available")
        .groupBy(
            "station_id",
            is_weekend("window_start").alias("weekend"),
            hour_of_day("window_start").alias("hour_of_day"),
        )
        .agg(
            count("*").alias("windows"),
            avg("bikes_available").alias("mean_bikes"),
            expr(f"int({median_sql}) AS median_bikes"),
            expr("avg(int(bikes_available = 0)) AS empty_share"),
        )
    )


def find_shortages(readings_df: DataFrame) -> DataFrame:
    """Return each run of consecutive readings in which a station stayed empty or stayed full."""
    states_df = latest_per_second(
        readings_df.filter(HAS_VALID_COUNTS), "bikes_available", "docks_available"
    ).select("station_id", "last_updated", stock_state().alias("state"))
    timeline = TimelineSpec(
        ["station_id"], ["last_updated"], floor_to("last_updated", DAY)
    )
    return (
        aggregate_runs(states_df, timeline, ["state"])
        .filter("state != 'normal'")
        .selectExpr(
            "station_id",
            "state",
            "first.last_updated AS began",
            "next.last_updated AS ended",
            "try_subtract(next.last_updated, first.last_updated) AS duration_seconds",
            "length AS readings",
        )
    )


def compute_service_levels(
    readings_df: DataFrame, ttl_seconds: int = HOUR
) -> DataFrame:
    """Sum the seconds per day that each station had data, could rent, and could accept returns."""
    states_df = latest_per_second(readings_df, *STATUS_COLUMNS)
    return (
        build_validity_intervals(states_df, ["station_id"], "last_updated", ttl_seconds)
        .withColumn("seconds", expr("held_until - held_from"))
        .groupBy("station_id", "chunk_start")
        .agg(
            utc_day("chunk_start").alias("event_day"),
            F.sum("seconds").alias("covered_seconds"),
            expr(f"sum(if({CAN_RENT}, seconds, 0)) AS rentable_seconds"),
            expr(f"sum(if({CAN_RETURN}, seconds, 0)) AS returnable_seconds"),
        )
        .drop("chunk_start")
    )


def compute_daily_flows(
    readings_df: DataFrame, max_gap_seconds: int = HOUR
) -> DataFrame:
    """Estimate pickups, drop-offs and van moves per station and day from bike count deltas.

    Deltas between readings more than `max_gap_seconds` apart are unreliable and are excluded.
    """
    counts_df = latest_per_second(
        readings_df.filter("bikes_available >= 0"), "bikes_available"
    )
    day_window = Window.partitionBy("station_id", "chunk_start").orderBy("last_updated")
    deltas_df = explode_to_overlapping_chunks(
        counts_df, "last_updated", max_gap_seconds
    ).withColumns(
        {
            "pause": col("last_updated") - lag("last_updated").over(day_window),
            "change": col("bikes_available") - lag("bikes_available").over(day_window),
        }
    )
    return (
        deltas_df.filter(
            expr("last_updated >= chunk_start") & (col("pause") <= max_gap_seconds)
        )
        .groupBy("station_id", "chunk_start")
        .agg(
            utc_day("chunk_start").alias("event_day"),
            expr(
                f"sum(if(change < 0 AND change > -{VAN_LOAD}, -change, 0)) AS pickups"
            ),
            expr(f"sum(if(change > 0 AND change < {VAN_LOAD}, change, 0)) AS dropoffs"),
            expr(f"sum(if(change <= -{VAN_LOAD}, -change, 0)) AS van_removed"),
            expr(f"sum(if(change >= {VAN_LOAD}, change, 0)) AS van_added"),
        )
        .drop("chunk_start")
    )


def rank_busiest_stations(readings_df: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the `top_n` stations in each network by total pickups and drop-offs.

    Spark applies the limit within each task before the shuffle, avoiding a full sort per network.
    """
    traffic_df = (
        compute_daily_flows(readings_df)
        .groupBy("station_id")
        .agg(expr("sum(pickups + dropoffs) AS movements"))
        .filter("movements > 0")
    )
    rank_window = Window.partitionBy("network_id").orderBy(
        desc("movements"), "station_id"
    )
    return (
        traffic_df.join(latest_per_station(readings_df, "network_id"), "station_id")
        .withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= top_n)
        .select("network_id", "place", "station_id", "movements")
    )


def aggregate_map_cells(readings_df: DataFrame) -> DataFrame:
    """Aggregate bikes and docks per hour on a 0.01-degree grid, across all networks."""
    valid_df = readings_df.filter(
        expr(HAS_VALID_COUNTS) & has_valid_position()
    ).withColumns(
        {
            "cell_y": floor(col("latitude") * CELLS_PER_DEGREE).cast("int"),
            "cell_x": floor(col("longitude") * CELLS_PER_DEGREE).cast("int"),
        }
    )
    columns = ("cell_y", "cell_x", "bikes_available", "docks_available")
    return (
        latest_per_period(valid_df, "hour_start", HOUR, *columns)
        .groupBy("hour_start", "cell_y", "cell_x")
        .agg(
            count("*").alias("stations"),
            F.sum("bikes_available").alias("bikes"),
            F.sum("docks_available").alias("docks"),
        )
        .withColumn("fill_ratio", expr("try_divide(bikes, bikes + docks)"))
    )


def mart_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a regular ten-minute series per station, forward-filling gaps of up to an hour."""
    return forward_fill_series(read_readings(spark, data_dir))


def network_availability_by_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return availability totals per network and ten-minute window."""
    return compute_network_totals(forward_fill_series(read_readings(spark, data_dir)))


def station_hourly_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean and median bikes, and the share of empty windows, per station and hour of day."""
    return compute_hourly_profile(read_readings(spark, data_dir))


def empty_full_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every period in which a station had no bikes or no free docks."""
    return find_shortages(read_readings(spark, data_dir))


def service_level_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return seconds of service per station and day."""
    return compute_service_levels(read_readings(spark, data_dir))


def station_flows_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return estimated rider and van traffic per station and day."""
    return compute_daily_flows(read_readings(spark, data_dir))


def busiest_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten stations in each network by rider traffic."""
    return rank_busiest_stations(read_readings(spark, data_dir))


def availability_map_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the grid cells for an hourly availability heat map."""
    return aggregate_map_cells(read_readings(spark, data_dir))
