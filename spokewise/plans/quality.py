"""Data quality jobs that validate snapshots and report on the failures."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count, count_if, explode, expr, lit, when

from spokewise.functions.clock import WINDOW, epoch_seconds, floor_to, utc_day
from spokewise.operators.latest import filter_latest_candidates
from spokewise.operators.timeline import TimelineSpec, aggregate_runs, with_neighbours
from spokewise.plans import probes
from spokewise.plans.monitoring import with_job_flow_id
from spokewise.plans.readings import HISTORY_END, drop_null_keys
from spokewise.schemas import STATUS_COLUMNS, STATION_COLUMNS
from spokewise.session import materialize, create_work_dir
from spokewise.sinks.metrics import UNKNOWN_JOB_FLOW, MetricsTable
from spokewise.sinks.versions import VersionStore
from spokewise.sources.snapshots import (
    parse_snapshot_files,
    read_snapshot_lines,
    to_station_rows,
)
from spokewise.sources.tables import (
    read_for_parsing,
    read_readings,
    read_table,
    table_path,
)


def _check_timeline(*keys: str) -> TimelineSpec:
    period = floor_to(epoch_seconds("checked_at"), WINDOW)
    return TimelineSpec(["network_id", *keys], ["checked_at", "snapshot_id"], period)


def check_snapshot(
    spark: SparkSession,
    location: str,
    now: int,
    metrics: MetricsTable,
    job_flow_id: str = UNKNOWN_JOB_FLOW,
) -> DataFrame:
    """Probe one CSV snapshot as of epoch second `now`; publish and return the seven results.

    `location` is a file, a folder of part files, or a versioned folder (read at its current version).
    """
    path = VersionStore(spark, location).current() or location
    snapshot = spark.sql(
        "SELECT bigint(:now) AS snapshot_id, timestamp_seconds(:now) AS checked_at,"
        " :job_flow_id AS job_flow_id",
        {"now": now, "job_flow_id": job_flow_id},
    )
    probe_values = probes.compute_probe_values(
        snapshot, read_snapshot_lines(spark, path, snapshot_id=now)
    )
    results = probes.unpivot_probe_values(materialize(probe_values))
    probes.publish_probe_metrics(results, metrics)
    return results


def check_stored_files(
    files: DataFrame,
    cluster_files: DataFrame,
    metrics: MetricsTable,
    report: VersionStore,
) -> DataFrame:
    """Probe every stored snapshot file, write metrics and a report, and return one row per file."""
    snapshots = with_job_flow_id(files.drop("content"), cluster_files)
    probe_values = materialize(
        probes.compute_probe_values(snapshots, parse_snapshot_files(files))
    )
    results = probes.unpivot_probe_values(probe_values)
    probes.publish_probe_metrics(results, metrics)
    report.store(probes.filter_reportable_results(results))
    return probe_values


def find_violations(df: DataFrame) -> DataFrame:
    """Return each snapshot row once for every row-level probe that it fails."""
    conditions = {
        **probes.ROW_VIOLATION_CONDITIONS,
        probes.DUPLICATES_PROBE.column: "repeated",
    }
    failed_probes = (
        when(expr(condition), probes.Probe(name).name)
        for name, condition in conditions.items()
    )
    duplicates = probes.find_duplicate_ids(df).withColumn("repeated", lit(True))
    return (
        df.join(duplicates, ["snapshot_id", "station_id"], "left")
        .select(
            "snapshot_id",
            explode(array(*failed_probes)).alias("probe"),
            *STATION_COLUMNS,
        )
        .filter("probe IS NOT NULL")
    )


def find_incidents(files: DataFrame) -> DataFrame:
    """Return each run of consecutive failures per network and probe, with its resolution time.

    The age probe uses the exact median so that approximation error cannot split an incident.
    """
    probe_values = probes.compute_probe_values(
        files.drop("content"), parse_snapshot_files(files), probes.median_within_file
    )
    return (
        aggregate_runs(
            probes.unpivot_probe_values(probe_values),
            _check_timeline("probe"),
            ["failed"],
            {"value": F.max},
        )
        .filter("failed")
        .selectExpr(
            "network_id",
            "probe",
            "first.snapshot_id AS first_snapshot_id",
            "first.checked_at AS opened_at",
            "next.checked_at AS resolved_at",
            "length AS checks",
            "value AS worst_value",
        )
    )


def diff_snapshots(files: DataFrame) -> DataFrame:
    """Return stations added, removed, changed or regressed in time between consecutive snapshots.

    Each file is parsed once. Its rows feed two comparisons: as the new side against the previous
    file and as the old side against the next. An aggregation then finds rows present on one side only.
    """
    timeline = with_neighbours(
        files.drop("content"), _check_timeline(), ["snapshot_id"]
    )
    comparison_sides = timeline.selectExpr(
        "snapshot_id",
        "stack(2, snapshot_id, previous.snapshot_id, true, next.snapshot_id, snapshot_id, false)"
        " AS (new_id, old_id, is_new)",
    ).dropna()
    diff_keys = ("new_id", "old_id", "station_id")
    states = (
        to_station_rows(parse_snapshot_files(files))
        .filter("station_id IS NOT NULL")
        .join(comparison_sides, "snapshot_id")
        .groupBy(*diff_keys, *STATUS_COLUMNS)
        .agg(
            expr("any(is_new) AS in_new"),
            expr("any(NOT is_new) AS in_old"),
            expr("max(if(is_new, last_updated, NULL)) AS new_time"),
            expr("max(if(is_new, NULL, last_updated)) AS old_time"),
        )
    )
    change_type = expr(
        "CASE WHEN NOT any(in_old) THEN 'added' WHEN NOT any(in_new) THEN 'removed'"
        " WHEN max(new_time) < max(old_time) THEN 'regressed'"
        " WHEN any(in_new != in_old) THEN 'changed' END"
    )
    return (
        states.groupBy(*diff_keys)
        .agg(change_type.alias("change"))
        .filter("change IS NOT NULL")
        .withColumnsRenamed({"new_id": "snapshot_id", "old_id": "previous_snapshot_id"})
    )


def count_daily_violations(readings: DataFrame) -> DataFrame:
    """Count the readings with each type of violation, per network and arrival day."""
    conditions = {
        "unkeyed": "station_id IS NULL OR last_updated IS NULL",
        **probes.ROW_VIOLATION_CONDITIONS,
        "stale_on_arrival": probes.STALE_ON_ARRIVAL,
    }
    reading_counts = readings.groupBy(
        "reading_id",
        "network_id",
        utc_day(epoch_seconds("received_at")).alias("arrival_day"),
        *(expr(condition).alias(name) for name, condition in conditions.items()),
    ).count()
    return reading_counts.groupBy("network_id", "arrival_day").agg(
        count("*").alias("readings"),
        expr("sum(count - 1) AS repeated_rows"),
        *(count_if(name).alias(name) for name in conditions),
    )


def _read_snapshot_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_for_parsing(spark, data_dir, "snapshot_files")


def read_snapshot_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all stored snapshot files as typed rows, including malformed lines."""
    return to_station_rows(parse_snapshot_files(_read_snapshot_files(spark, data_dir)))


def snapshot_schema_probes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the names and types of the coordinate columns in each stored file."""
    files = _read_snapshot_files(spark, data_dir)
    return probes.infer_coordinate_schema(files, parse_snapshot_files(files))


def mart_smoke_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the seven probes on every stored file, publish the results, and return a row per file."""
    work_dir = create_work_dir(spark, "smoke-test")
    probe_values = check_stored_files(
        _read_snapshot_files(spark, data_dir),
        read_table(spark, data_dir, "cluster_files"),
        MetricsTable(spark, f"{work_dir}/metrics"),
        VersionStore(spark, f"{work_dir}/report"),
    )
    return probe_values.drop("checked_at", "network_id")


def station_table_probes(
    spark: SparkSession, data_dir: str, now: int = HISTORY_END
) -> DataFrame:
    """Run the seven probes on each station's latest readings, before any snapshot is written.

    Names and types come from the stored table, whose last nine columns are the station columns. An
    id counts as a duplicate if it has conflicting readings at its latest timestamp.
    """
    readings = spark.read.parquet(table_path(data_dir, "station_readings"))
    source_columns = readings.columns[-len(STATION_COLUMNS) :]
    keyed_df = drop_null_keys(readings.select(*source_columns).toDF(*STATION_COLUMNS))
    candidates = materialize(
        filter_latest_candidates(keyed_df, ["station_id"], "last_updated").distinct()
    )
    latest_keys = candidates.groupBy("station_id").agg(
        F.max("last_updated").alias("last_updated")
    )
    latest_df = candidates.join(latest_keys, latest_keys.columns, "left_semi").select(
        *STATION_COLUMNS
    )
    return probes.probe_table(latest_df.toDF(*source_columns), now)


def probe_violation_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the snapshot rows that fail a probe, for an operator to fix."""
    table = VersionStore(spark, create_work_dir(spark, "violations"))
    return table.store(find_violations(read_snapshot_csv(spark, data_dir)))


def failed_probe_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report when each probe started failing for a network, and when it recovered."""
    return find_incidents(_read_snapshot_files(spark, data_dir))


def snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff each stored snapshot against the one that it overwrote."""
    return diff_snapshots(_read_snapshot_files(spark, data_dir))


def history_probes_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the violations in the reading history by network and arrival day."""
    return count_daily_violations(read_readings(spark, data_dir))
