"""Anomaly scoring of station-days, to detect sensor faults where each reading looks valid.

The rule-based checks catch nulls and negative counts. They miss stuck or oscillating counters,
capacity drift and clock errors. Each of those is a signal here, computed per station and day and
compared with a baseline from days with a similar number of reports.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    explode,
    expr,
    greatest,
    lag,
    lead,
    least,
    lit,
    min_by,
    percentile_approx,
    sequence,
    struct,
)

from spokewise.functions.clock import DAY, HOUR, MINUTE, floor_to, utc_day
from spokewise.plans.readings import HAS_VALID_COUNTS, drop_null_keys
from spokewise.session import materialize, create_work_dir
from spokewise.sinks.versions import VersionStore
from spokewise.sources.tables import read_readings

# Minimum spread per signal, used when nearly all normal days have the same value.
SIGNALS = {
    "stuck_hours": 2.0,
    "flicker": 0.5,
    "capacity_drift": 0.25,
    "conflict_share": 0.05,
    "clock_error_share": 0.03,
}

# Pseudocount of fault-free reports added to averages, so that small samples carry little weight.
PRIOR_REPORTS = 10

# Scores are scaled by the distance between the median and this quantile.
UPPER_QUANTILE = 0.9
SUSPECT_SCORE = 3.0
BANDS = 7


def compute_daily_signals(readings: DataFrame) -> DataFrame:
    """Compute fault signals per station and day from valid, in-service readings.

    - `stuck_hours`: the longest time without a change, while neither empty nor full. Gaps between
      reports are capped at one hour, since changes during a gap may have gone unobserved.
    - `flicker`: the average number of bikes by which the next change reverses one within an hour.
    - `capacity_drift`: the sum of relative changes in capacity (bikes plus docks).
    - `conflict_share`: the share of timestamps reported with conflicting bike counts.
    - `clock_error_share`: the share of timestamps over a minute after arrival, or a day before it.
    """
    arrival = "unix_seconds(received_at)"
    has_valid_timestamp = (
        f"last_updated BETWEEN {arrival} - {DAY} AND {arrival} + {MINUTE}"
    )
    deduplicated = (
        drop_null_keys(
            readings.filter(f"{HAS_VALID_COUNTS} AND is_renting AND is_returning")
        )
        .groupBy("last_updated", "station_id")
        .agg(
            expr("double(max_by(bikes_available, reading_id)) AS bikes"),
            expr(
                "max_by(double(bikes_available) + docks_available, reading_id) AS capacity"
            ),
            expr("min(bikes_available) < max(bikes_available) AS disputed"),
            expr(f"NOT any({has_valid_timestamp}) AS misdated"),
        )
        .withColumn("day", floor_to("last_updated", DAY))
    )
    day_window = Window.partitionBy("station_id", "day").orderBy("last_updated")
    deltas = deduplicated.withColumns(
        {
            "pause": col("last_updated") - lag("last_updated").over(day_window),
            "next_pause": lead("last_updated").over(day_window) - col("last_updated"),
            "change": col("bikes") - lag("bikes").over(day_window),
            "next_change": lead("bikes").over(day_window) - col("bikes"),
            "capacity_before": lag("capacity").over(day_window),
        }
    )
    is_stuck = (
        "change = 0 AND capacity = capacity_before AND bikes NOT IN (0, capacity)"
    )
    stuck_since = F.max(expr(f"if({is_stuck}, NULL, watched)")).over(day_window)
    is_reversal = f"change * next_change < 0 AND pause + next_pause <= {HOUR}"
    drift = "try_divide(abs(capacity - capacity_before), greatest(capacity, capacity_before))"

    def smoothed_mean(value: str) -> Column:
        return expr(f"sum({value}) / (count(*) + {PRIOR_REPORTS})")

    return (
        deltas.withColumn("watched", F.sum(least("pause", lit(HOUR))).over(day_window))
        .withColumn("still_for", col("watched") - stuck_since)
        .groupBy("station_id", "day")
        .agg(
            utc_day("day").alias("event_day"),
            count("*").alias("reports"),
            (F.max("still_for") / HOUR).alias("stuck_hours"),
            smoothed_mean(
                f"if({is_reversal}, least(abs(change), abs(next_change)), 0)"
            ).alias("flicker"),
            expr(f"sum(coalesce({drift}, 0)) AS capacity_drift"),
            smoothed_mean("int(disputed)").alias("conflict_share"),
            smoothed_mean("int(misdated)").alias("clock_error_share"),
        )
        .drop("day")
    )


def _with_band(signals: DataFrame) -> DataFrame:
    """Band days by log2 of their report count, so noisier sparse days get their own baselines."""
    return signals.withColumn("band", expr(f"int(least(log2(reports), {BANDS - 1}))"))


def fit_baselines(signals: DataFrame) -> DataFrame:
    """Compute each signal's median and upper quantile per band, both robust to a few outliers."""
    quantiles = (
        percentile_approx(name, [0.5, UPPER_QUANTILE]).alias(f"normal_{name}")
        for name in SIGNALS
    )
    return _with_band(signals).groupBy("band").agg(*quantiles)


def _fill_missing_bands(baselines: DataFrame) -> DataFrame:
    """Fill each missing band from the nearest available one, preferring the higher on a tie."""
    candidates = baselines.withColumn(
        "wanted", explode(sequence(lit(0), lit(BANDS - 1)))
    )
    quantiles = struct(*(f"normal_{name}" for name in SIGNALS))
    nearest = min_by(quantiles, expr("struct(abs(band - wanted), -band)")).alias(
        "norms"
    )
    return (
        candidates.groupBy("wanted")
        .agg(nearest)
        .selectExpr("wanted AS band", "norms.*")
    )


def compute_fault_scores(signals: DataFrame, baselines: DataFrame) -> DataFrame:
    """Add each day's `score`, its highest-scoring signal as `main_signal`, and a `suspect` flag.

    Baselines are broadcast, as there are at most seven bands. If there are none, zero is used.
    """
    signal_scores = []
    for name, min_spread in SIGNALS.items():
        median = f"coalesce(normal_{name}[0], 0)"
        upper = f"normal_{name}[1]"
        score = f"({name} - {median}) / greatest({upper} - {median}, {min_spread})"
        signal_scores.append(
            expr(f"struct(greatest({score}, 0d) AS score, '{name}' AS signal)")
        )
    return (
        _with_band(signals)
        .join(broadcast(_fill_missing_bands(baselines)), "band", "left")
        .withColumn("worst", greatest(*signal_scores))
        .selectExpr(
            *signals.columns,
            "worst.score",
            "if(worst.score > 0, worst.signal, NULL) AS main_signal",
            f"worst.score > {SUSPECT_SCORE} AS suspect",
        )
    )


def learn(readings: DataFrame, folder: str) -> None:
    VersionStore(readings.sparkSession, folder).store(
        fit_baselines(compute_daily_signals(readings))
    )


def apply(readings: DataFrame, folder: str) -> DataFrame:
    spark = readings.sparkSession
    baselines = spark.read.parquet(VersionStore(spark, folder).current() or folder)
    return compute_fault_scores(compute_daily_signals(readings), baselines)


def faulty_station_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save baselines on the full history, then score every station-day."""
    signals = materialize(compute_daily_signals(read_readings(spark, data_dir)))
    baselines = VersionStore(spark, create_work_dir(spark, "sensor-norms")).store(
        fit_baselines(signals)
    )
    return compute_fault_scores(signals, baselines)
