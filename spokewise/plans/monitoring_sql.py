"""DuckDB SQL equivalents of the `monitoring` plans."""

from spokewise.plans.ingest_sql import string
from spokewise.plans.readings_sql import (
    floor_to_multiple,
    qualify_latest,
    epoch_seconds,
)

_DISTINCT_EVENTS = "(SELECT DISTINCT * FROM listener_events)"

JOB_FLOWS = f"""(
    SELECT cluster_id, {string('doc', 'jobFlowId')} AS flow
    FROM (SELECT *, CASE WHEN json_valid(content) THEN content END::JSON AS doc FROM cluster_files)
)"""
JOB_FLOW_ID = "coalesce(flow, 'couldn''t parse jobFlowId') AS job_flow_id"

EVENT_METRICS = f"""
    WITH e AS {_DISTINCT_EVENTS},
    measured AS (
        SELECT *, 'is_app_running' AS metric, (kind != 'terminated')::DOUBLE AS value
        FROM e WHERE kind IN ('started', 'progress', 'terminated')
        UNION ALL SELECT *, 'numberOfInputRows', num_input_rows FROM e WHERE kind = 'progress'
        UNION ALL SELECT *, 'inputRowsPerSecond', input_rows_per_second
        FROM e WHERE kind = 'progress'
        UNION ALL SELECT *, 'processedRowsPerSecond', processed_rows_per_second
        FROM e WHERE kind = 'progress'
        UNION ALL SELECT *, 'task.recordsWritten', records_written FROM e WHERE kind = 'task_end')
    SELECT event_id, metric, value, event_time, app_name, {JOB_FLOW_ID}
    FROM measured LEFT JOIN {JOB_FLOWS} USING (cluster_id) WHERE NOT isnan(value)
"""

METRIC_STATISTICS = f"""
    SELECT job_flow_id, app_name, metric, {floor_to_multiple(epoch_seconds('event_time'), 300)} AS period_start,
           count(*) AS samples, sum(value) AS total, min(value) AS minimum, max(value) AS maximum,
           avg(value) AS average
    FROM ({EVENT_METRICS}) WHERE isfinite(value) GROUP BY ALL
"""

RUN_SUMMARIES = f"""
    WITH runs AS (
        SELECT app_name, run_id, min(event_time) AS first_event, max(event_time) AS last_event,
               count(*) FILTER (kind = 'progress') AS batches,
               coalesce(sum(num_input_rows) FILTER (kind = 'progress'), 0)::BIGINT AS input_rows
        FROM {_DISTINCT_EVENTS} GROUP BY ALL),
    endings AS (
        SELECT * FROM listener_events WHERE kind = 'terminated'
        {qualify_latest('app_name, run_id', 'event_time, event_id')})
    SELECT app_name, run_id,
           (row_number() OVER (PARTITION BY app_name ORDER BY first_event, run_id))::INTEGER
               AS run_no,
           first_event, last_event, batches, input_rows,
           CASE WHEN kind IS NULL THEN 'unknown' WHEN error_text IS NULL THEN 'stopped'
                ELSE 'failed' END AS outcome,
           string_split(error_text, chr(10))[1] AS error_line
    FROM runs LEFT JOIN endings USING (app_name, run_id)
"""

DOWNTIMES = f"""
    SELECT app_name, event_id,
           CASE WHEN kind != 'terminated' THEN 'silent' WHEN error_text IS NULL THEN 'stopped'
                ELSE 'failed' END AS cause,
           event_time AS down_from,
           lead(event_time) OVER (PARTITION BY app_name ORDER BY event_time, event_id) AS down_until
    FROM {_DISTINCT_EVENTS} WHERE kind IN ('started', 'progress', 'terminated')
    QUALIFY kind = 'terminated' OR epoch_us(down_until) - epoch_us(event_time) > 300000000
"""

BACKLOGS = f"""
    WITH rated AS (
        SELECT *, input_rows_per_second > processed_rows_per_second AS behind FROM {_DISTINCT_EVENTS}
        WHERE kind = 'progress' AND isfinite(input_rows_per_second)
          AND isfinite(processed_rows_per_second)),
    islands AS (
        SELECT *, count(*) FILTER (NOT behind) OVER (
                   PARTITION BY app_name, run_id ORDER BY event_time, event_id) AS island
        FROM rated)
    SELECT app_name, run_id, first(event_id ORDER BY event_time, event_id) AS first_event_id,
           min(event_time) AS began_at, max(event_time) AS ended_at, count(*) AS batches,
           max(input_rows_per_second - processed_rows_per_second) AS worst_shortfall
    FROM islands WHERE behind GROUP BY app_name, run_id, island HAVING batches >= 3
"""

MISMATCHED_BATCHES = f"""
    SELECT app_name, run_id, batch_no,
           (sum(num_input_rows) FILTER (kind = 'progress'))::BIGINT AS rows_read,
           coalesce(sum(records_written) FILTER (kind = 'task_end'), 0)::BIGINT AS rows_written,
           CASE WHEN rows_read IS NULL THEN 'no_progress'
                WHEN rows_written < rows_read THEN 'short' ELSE 'surplus' END AS finding
    FROM {_DISTINCT_EVENTS}
    WHERE starts_with(app_name, 'archive-') AND batch_no IS NOT NULL
      AND kind IN ('progress', 'task_end')
    GROUP BY app_name, run_id, batch_no HAVING rows_read IS DISTINCT FROM rows_written
"""
