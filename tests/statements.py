"""Reference DuckDB SQL for each query that has an exact expected result."""

from spokewise.plans import (
    archive_sql,
    availability_sql,
    enrichment_sql,
    equipment_sql,
    estimates_sql,
    feed_health_sql,
    geography_sql,
    history_sql,
    ingest_sql,
    mart_sql,
    monitoring_sql,
    quality_sql,
)
from spokewise.streaming import results_sql

STATEMENTS = {
    "envelope_publish": ingest_sql.ENVELOPED_POLLS,
    "route_by_producer": ingest_sql.MESSAGE_ROUTES,
    "parse_status_feed": ingest_sql.STATUS_ROWS,
    "parse_information_feed": ingest_sql.INFORMATION_ROWS,
    "parse_network_feed": ingest_sql.NETWORK_ROWS,
    "parse_flat_feed": ingest_sql.FLAT_ROWS,
    "parse_status_with_ebikes": ingest_sql.STATUS_ROWS_WITH_EBIKES,
    "union_city_feeds": ingest_sql.CITY_ROWS,
    "quarantine_bad_messages": ingest_sql.REJECTED_MESSAGES,
    "strict_parse_gate": ingest_sql.STRICT_LOAD_PROGRESS,
    "feed_outages": feed_health_sql.OUTAGES,
    "frozen_feed_runs": feed_health_sql.FROZEN_RUNS,
    "feed_volume_and_lag": feed_health_sql.VOLUME_AND_LAG,
    "feed_schema_drift": feed_health_sql.SCHEMA_PROFILE,
    "stale_stations": feed_health_sql.LAGGING_STATIONS,
    "poller_health": feed_health_sql.POLL_OUTCOMES,
    "interval_join_batch": enrichment_sql.NAMED_PAIRS,
    "enrichment_coverage": enrichment_sql.JOIN_COVERAGE,
    "enrich_as_of": enrichment_sql.STATUS_WITH_LAST_KNOWN_LOCATION,
    "enrichment_lateness_cost": enrichment_sql.LATE_ROW_COUNTS,
    "latest_per_window": mart_sql.LATEST_PER_WINDOW,
    "latest_snapshot_publish": mart_sql.LATEST_PER_STATION,
    "snapshot_as_known_each_day": mart_sql.DAILY_AS_OF_SNAPSHOTS,
    "mart_upsert": mart_sql.MERGED_STATIONS,
    "archive_compaction": archive_sql.COMPACTED_ARCHIVE,
    "archive_replay_backfill": archive_sql.REBUILT_HISTORY,
    "station_history_lookup": history_sql.SINGLE_STATION_READINGS,
    "station_attribute_history": history_sql.LOCATION_VERSIONS,
    "conflicting_readings": history_sql.CONFLICTS,
    "late_rows_report": history_sql.LATE_ARRIVALS,
    "read_snapshot_csv": quality_sql.SNAPSHOT_ROWS,
    "snapshot_schema_probes": quality_sql.INFERRED_COORDINATE_SCHEMA,
    "probe_violation_rows": quality_sql.VIOLATIONS,
    "failed_probe_incidents": quality_sql.INCIDENTS,
    "snapshot_diff": quality_sql.SNAPSHOT_DIFFERENCES,
    "history_probes_daily": quality_sql.DAILY_VIOLATIONS,
    "progress_metrics_publish": monitoring_sql.EVENT_METRICS,
    "app_metric_rollup": monitoring_sql.METRIC_STATISTICS,
    "app_run_history": monitoring_sql.RUN_SUMMARIES,
    "app_downtime_alarms": monitoring_sql.DOWNTIMES,
    "app_backlog_episodes": monitoring_sql.BACKLOGS,
    "archive_write_reconciliation": monitoring_sql.MISMATCHED_BATCHES,
    "mart_gap_fill": availability_sql.FORWARD_FILLED_SERIES,
    "network_availability_by_window": availability_sql.NETWORK_TOTALS,
    "station_hourly_profile": availability_sql.HOURLY_PROFILE,
    "empty_full_episodes": availability_sql.SHORTAGES,
    "service_level_daily": availability_sql.SERVICE_LEVELS,
    "station_flows_daily": availability_sql.DAILY_FLOWS,
    "busiest_stations": availability_sql.BUSIEST_STATIONS,
    "availability_map_cells": availability_sql.MAP_CELLS,
    "station_equipment": equipment_sql.EQUIPMENT,
    "chatty_stations": estimates_sql.HEAVY_HITTERS,
    "nearest_station_with_bikes": geography_sql.NEAREST_BIKES,
    "station_walk_clusters": geography_sql.WALKABLE_AREAS,
    "station_identity_groups": geography_sql.STATION_IDENTITIES,
    "raw_archive_stream": results_sql.RAW_ARCHIVE,
    "station_enrichment_stream": results_sql.ENRICHED_STATIONS,
    "interval_join_outer_stream": results_sql.ALL_STATUS_PAIRED,
    "station_mart_stream": results_sql.MART_PER_WINDOW,
    "feeds_to_mart_end_to_end": results_sql.MART_PER_STATION,
    "mart_changed_rows_stream": results_sql.CHANGED_WINDOWS,
    "closed_windows_stream": results_sql.CLOSED_WINDOWS,
    "csv_folder_latest_stream": results_sql.LATEST_FROM_CSV,
    "dedupe_republished_rows_stream": results_sql.DISTINCT_REPORTS,
    "station_state_changes_stream": results_sql.STATE_CHANGES,
    "silent_station_alerts_stream": results_sql.SILENCE_GAPS,
    "sliding_availability_stream": results_sql.SLIDING_HOURS,
    "feed_probes_stream": results_sql.FAULTS_PER_MINUTE,
    "snapshot_completeness_audit": quality_sql.COMPLETENESS_FINDINGS,
    "live_enrichment_with_late_rows": results_sql.ENRICHED_BY_MINUTE,
    "mart_warm_start_stream": results_sql.MART_WITH_ORIGINS,
    "polls_to_mart_live": results_sql.STATIONS_AFTER_EACH_DELIVERY,
}
