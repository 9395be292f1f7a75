"""Metrics, run histories and alarms derived from the listener events of streaming jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    explode,
    lit,
    map_from_arrays,
    unix_micros,
)

from spokewise.feeds.documents import get_variant_field, with_variant_payload
from spokewise.functions.clock import WINDOW, epoch_seconds, floor_to
from spokewise.functions.json_values import as_string
from spokewise.operators.timeline import (
    TimelineSpec,
    aggregate_runs,
    with_neighbours,
    with_preceding,
)
from spokewise.session import create_work_dir
from spokewise.sinks import metrics
from spokewise.sinks.metrics import MetricsTable
from spokewise.sources.tables import read_table

# SQL expression for each metric's value. Null means the event does not emit that metric.
EVENT_METRICS = {
    metrics.RUNNING: (
        "CASE WHEN kind IN ('started', 'progress') THEN 1 WHEN kind = 'terminated' THEN 0 END"
    ),
    metrics.INPUT_ROWS: "if(kind = 'progress', num_input_rows, NULL)",
    metrics.INPUT_RATE: "if(kind = 'progress', input_rows_per_second, NULL)",
    metrics.PROCESSED_RATE: "if(kind = 'progress', processed_rows_per_second, NULL)",
    metrics.RECORDS_WRITTEN: "if(kind = 'task_end', records_written, NULL)",
}

RUN_KEYS = ("app_name", "run_id")


def _is_finite(column: str) -> str:
    return f"abs({column}) < double('Infinity')"


def _deduplicate_events(events: DataFrame, *columns: str) -> DataFrame:
    """Select `event_id` and `columns` and deduplicate. Assumes rows sharing an id are identical."""
    return events.selectExpr("event_id", *columns).distinct()


def _event_timeline(*keys: str) -> TimelineSpec:
    return TimelineSpec(
        keys, ["event_time", "event_id"], floor_to(epoch_seconds("event_time"), WINDOW)
    )


def with_job_flow_id(df: DataFrame, cluster_files: DataFrame) -> DataFrame:
    """Replace `cluster_id` with the job flow id from the cluster's info file, or a placeholder.

    There is one file per cluster; Spark broadcasts the lookup if its runtime size is small enough.
    """
    job_flow_ids = with_variant_payload(cluster_files, "content").select(
        "cluster_id", as_string(get_variant_field("jobFlowId")).alias("job_flow_id")
    )
    joined = df.join(job_flow_ids, "cluster_id", "left").drop("cluster_id")
    return joined.fillna({"job_flow_id": metrics.UNKNOWN_JOB_FLOW})


def read_job_flow_id(spark: SparkSession, info_file: str) -> str:
    """Read the job flow id from a cluster info file, falling back to a placeholder."""
    cluster_info = with_variant_payload(
        spark.read.text(info_file, wholetext=True), "value"
    )
    row = (
        cluster_info.select(as_string(get_variant_field("jobFlowId")).alias("id"))
        .dropna()
        .first()
    )
    return row[0] if row else metrics.UNKNOWN_JOB_FLOW


def extract_event_metrics(events: DataFrame, cluster_files: DataFrame) -> DataFrame:
    """Unpivot events into one row per event and metric, dropping null and NaN values."""
    values = array(*(F.expr(f"double({expr})") for expr in EVENT_METRICS.values()))
    values_by_metric = map_from_arrays(lit(list(EVENT_METRICS)), values)
    return (
        with_job_flow_id(
            events.drop("run_id", "batch_no", "error_text").distinct(), cluster_files
        )
        .select(
            "event_id",
            explode(values_by_metric).alias("metric", "value"),
            "event_time",
            "app_name",
            "job_flow_id",
        )
        .filter("value IS NOT NULL AND NOT isnan(value)")
    )


def publish_event_metrics(event_metrics: DataFrame, table: MetricsTable) -> None:
    """Append the output of `extract_event_metrics` to the metrics table, skipping existing rows."""
    rows = event_metrics.withColumns(
        {
            "namespace": lit(metrics.STREAM_NAMESPACE),
            "unit": lit("Count"),
            "dimensions": F.expr(
                "map('ApplicationName', app_name, 'JobFlowId', job_flow_id)"
            ),
        }
    )
    table.append_missing(rows, writer="listener-events")


def compute_metric_statistics(
    event_metrics: DataFrame, period_seconds: int = 300
) -> DataFrame:
    """Compute the count, sum, min, max and mean of each app's finite metric values per period."""
    period_start = floor_to(epoch_seconds("event_time"), period_seconds).alias(
        "period_start"
    )
    return (
        event_metrics.filter(_is_finite("value"))
        .groupBy("job_flow_id", "app_name", "metric", period_start)
        .agg(
            count("*").alias("samples"),
            F.sum("value").alias("total"),
            F.min("value").alias("minimum"),
            F.max("value").alias("maximum"),
            avg("value").alias("average"),
        )
    )


def summarize_runs(events: DataFrame) -> DataFrame:
    """Summarize each app run with its time range, batch and input row counts, and outcome."""
    first_error_line = r"substring_index(error_text, '\n', 1) AS error_line"
    last_termination = "max(struct(event_time, event_id, error_line)) FILTER (WHERE kind = 'terminated')"
    summaries = (
        _deduplicate_events(
            events, *RUN_KEYS, "event_time", "kind", "num_input_rows", first_error_line
        )
        .groupBy(*RUN_KEYS)
        .agg(
            F.min("event_time").alias("first_event"),
            F.max("event_time").alias("last_event"),
            F.expr("count_if(kind = 'progress') AS batches"),
            F.expr(
                "sum(if(kind = 'progress', coalesce(num_input_rows, 0), 0)) AS input_rows"
            ),
            F.expr(last_termination).alias("ending"),
        )
    )
    period_start = floor_to(epoch_seconds("first_event"), WINDOW)
    run_timeline = TimelineSpec(["app_name"], ["first_event", "run_id"], period_start)
    return with_preceding(
        summaries, run_timeline, "earlier_runs", F.sum, lit(1)
    ).selectExpr(
        *RUN_KEYS,
        "int(coalesce(earlier_runs, 0) + 1) AS run_no",
        "first_event",
        "last_event",
        "batches",
        "input_rows",
        "CASE WHEN ending IS NULL THEN 'unknown' WHEN ending.error_line IS NULL THEN 'stopped'"
        " ELSE 'failed' END AS outcome",
        "ending.error_line",
    )


def find_downtimes(events: DataFrame, max_gap_seconds: int = 300) -> DataFrame:
    """Find downtime after an app terminated or during a heartbeat gap over `max_gap_seconds`."""
    lifecycle_events = _deduplicate_events(
        events.filter("kind IN ('started', 'progress', 'terminated')"),
        "app_name",
        "event_time",
        "CASE WHEN kind != 'terminated' THEN 'silent' WHEN error_text IS NULL THEN 'stopped'"
        " ELSE 'failed' END AS cause",
    )
    gap_micros = unix_micros("next.event_time") - unix_micros("event_time")
    is_downtime_start = (col("cause") != "silent") | (
        gap_micros > max_gap_seconds * 1_000_000
    )
    downtime_starts = with_neighbours(
        lifecycle_events, _event_timeline("app_name"), ["event_time"], is_downtime_start
    )
    return downtime_starts.selectExpr(
        "app_name",
        "event_id",
        "cause",
        "event_time AS down_from",
        "next.event_time AS down_until",
    )


def find_backlogs(events: DataFrame, min_batches: int = 3) -> DataFrame:
    """Find `min_batches` or more consecutive batches where input rate exceeded processing rate."""
    valid_progress = events.filter(
        f"kind = 'progress' AND {_is_finite('input_rows_per_second')}"
        f" AND {_is_finite('processed_rows_per_second')}"
    )
    batches = _deduplicate_events(
        valid_progress,
        *RUN_KEYS,
        "event_time",
        "input_rows_per_second - processed_rows_per_second AS shortfall",
    ).withColumn("behind", col("shortfall") > 0)
    return (
        aggregate_runs(
            batches, _event_timeline(*RUN_KEYS), ["behind"], {"shortfall": F.max}
        )
        .filter(col("behind") & (col("length") >= min_batches))
        .selectExpr(
            *RUN_KEYS,
            "first.event_id AS first_event_id",
            "first.event_time AS began_at",
            "last.event_time AS ended_at",
            "length AS batches",
            "shortfall AS worst_shortfall",
        )
    )


def find_mismatched_batches(
    events: DataFrame, app_prefix: str = "archive-"
) -> DataFrame:
    """Find archive batches whose read and write counts differ. Every row read must be written."""
    batch_events = events.filter(col("app_name").startswith(app_prefix)).filter(
        "batch_no IS NOT NULL AND kind IN ('progress', 'task_end')"
    )
    return (
        _deduplicate_events(
            batch_events,
            *RUN_KEYS,
            "batch_no",
            "kind",
            "num_input_rows",
            "records_written",
        )
        .groupBy(*RUN_KEYS, "batch_no")
        .agg(
            F.expr("sum(if(kind = 'progress', num_input_rows, NULL)) AS rows_read"),
            F.expr(
                "sum(if(kind = 'task_end', coalesce(records_written, 0), 0)) AS rows_written"
            ),
        )
        .filter("rows_read IS DISTINCT FROM rows_written")
        .selectExpr(
            "*",
            "CASE WHEN rows_read IS NULL THEN 'no_progress'"
            " WHEN rows_written < rows_read THEN 'short' ELSE 'surplus' END AS finding",
        )
    )


def _read_listener_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "listener_events")


def _load_event_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    cluster_files = read_table(spark, data_dir, "cluster_files")
    return extract_event_metrics(_read_listener_events(spark, data_dir), cluster_files)


def progress_metrics_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the stored lifecycle events as metrics and return the metrics table's contents."""
    table = MetricsTable(spark, create_work_dir(spark, "metrics"))
    publish_event_metrics(_load_event_metrics(spark, data_dir), table)
    return table.read().selectExpr(
        "event_id",
        "metric",
        "value",
        "event_time",
        "dimensions.ApplicationName AS app_name",
        "dimensions.JobFlowId AS job_flow_id",
    )


def app_metric_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate job metrics into five-minute statistics for dashboards."""
    return compute_metric_statistics(_load_event_metrics(spark, data_dir))


def app_run_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one summary row per streaming app run."""
    return summarize_runs(_read_listener_events(spark, data_dir))


def app_downtime_alarms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the periods in which an app was down or sent no heartbeat for over five minutes."""
    return find_downtimes(_read_listener_events(spark, data_dir))


def app_backlog_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the periods in which a run's input rate exceeded its processing rate."""
    return find_backlogs(_read_listener_events(spark, data_dir))


def archive_write_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the archive batches that wrote fewer or more records than they read."""
    return find_mismatched_batches(_read_listener_events(spark, data_dir))
