"""All built-in queries. Each takes `(spark, data_dir)` and returns a DataFrame."""

from spokewise.models.faults import faulty_station_scores
from spokewise.models.forecast import availability_forecast
from spokewise.models.stockout import stockout_risk
from spokewise.models.usage import station_usage_clusters
from spokewise.plans.archive import archive_compaction, archive_replay_backfill
from spokewise.plans.availability import (
    availability_map_cells,
    busiest_stations,
    empty_full_episodes,
    mart_gap_fill,
    network_availability_by_window,
    service_level_daily,
    station_flows_daily,
    station_hourly_profile,
)
from spokewise.plans.completeness import snapshot_completeness_audit
from spokewise.plans.enrichment import (
    enrich_as_of,
    enrichment_coverage,
    enrichment_lateness_cost,
    interval_join_batch,
)
from spokewise.plans.equipment import station_equipment
from spokewise.plans.estimates import (
    approx_active_stations,
    approx_delay_quantiles,
    approx_median_age,
    chatty_stations,
)
from spokewise.plans.feed_health import (
    feed_outages,
    feed_schema_drift,
    feed_volume_and_lag,
    frozen_feed_runs,
    poller_health,
    stale_stations,
)
from spokewise.plans.geography import (
    nearest_station_with_bikes,
    station_identity_groups,
    station_walk_clusters,
)
from spokewise.plans.history import (
    conflicting_readings,
    late_rows_report,
    station_attribute_history,
    station_history_lookup,
)
from spokewise.plans.ingest import (
    envelope_publish,
    parse_flat_feed,
    parse_information_feed,
    parse_network_feed,
    parse_status_feed,
    parse_status_with_ebikes,
    quarantine_bad_messages,
    rejected_field_report,
    route_by_producer,
    strict_parse_gate,
    union_city_feeds,
)
from spokewise.plans.mart import (
    latest_per_window,
    latest_snapshot_publish,
    mart_upsert,
    publish_rows_as_json,
    snapshot_as_known_each_day,
)
from spokewise.plans.monitoring import (
    app_backlog_episodes,
    app_downtime_alarms,
    app_metric_rollup,
    app_run_history,
    archive_write_reconciliation,
    progress_metrics_publish,
)
from spokewise.plans.quality import (
    failed_probe_incidents,
    history_probes_daily,
    mart_smoke_test,
    probe_violation_rows,
    read_snapshot_csv,
    snapshot_diff,
    snapshot_schema_probes,
    station_table_probes,
)
from spokewise.plans.rebalancing import rebalancing_plan
from spokewise.streaming.archive import live_progress_metrics_stream, raw_archive_stream
from spokewise.streaming.chain import feeds_to_mart_end_to_end, polls_to_mart_live
from spokewise.streaming.dashboards import (
    feed_probes_stream,
    sliding_availability_stream,
)
from spokewise.streaming.enrichment import (
    interval_join_outer_stream,
    live_enrichment_with_late_rows,
    station_enrichment_stream,
)
from spokewise.streaming.mart import mart_warm_start_stream, station_mart_stream
from spokewise.streaming.relay import broker_topic_transport
from spokewise.streaming.station_events import (
    dedupe_republished_rows_stream,
    silent_station_alerts_stream,
    station_state_changes_stream,
)
from spokewise.streaming.windows import (
    closed_windows_stream,
    csv_folder_latest_stream,
    mart_changed_rows_stream,
)

__all__ = sorted(name for name in dir() if not name.startswith("_"))
