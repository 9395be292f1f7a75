"""Declared schemas of the stored tables, as Spark DDL."""

STATION_TYPES = {
    "bikes_available": "int",
    "docks_available": "int",
    "is_renting": "boolean",
    "is_returning": "boolean",
    "last_updated": "bigint",
    "station_id": "string",
    "name": "string",
    "latitude": "double",
    "longitude": "double",
}
STATION_COLUMNS = tuple(STATION_TYPES)
STATUS_COLUMNS = ("bikes_available", "docks_available", "is_renting", "is_returning")
LOCATION_COLUMNS = ("name", "latitude", "longitude")

# The nine station columns, in the field order of published JSON messages.
PUBLISHED_COLUMNS = ("station_id", *STATUS_COLUMNS, "last_updated", *LOCATION_COLUMNS)

STATION_SCHEMA = ", ".join(
    f"{name} {sql_type}" for name, sql_type in STATION_TYPES.items()
)

READING_SCHEMA = (
    f"reading_id bigint, received_at timestamp, network_id string, {STATION_SCHEMA}"
)

MESSAGE_SCHEMA = (
    "record_id bigint, received_at timestamp, message_key string, raw_payload string"
)

REJECT_SCHEMA = "feed string, record_id bigint, reason string, raw_payload string"

POLL_SCHEMA = (
    "poll_id bigint, polled_at timestamp, producer_id string, topic string, message_id string, "
    "http_status int, content_length bigint, body string"
)

SNAPSHOT_FILE_SCHEMA = "snapshot_id bigint, checked_at timestamp, network_id string, cluster_id bigint, content string"

LISTENER_EVENT_SCHEMA = (
    "event_id bigint, event_time timestamp, cluster_id bigint, app_name string, run_id string, "
    "kind string, batch_no bigint, num_input_rows bigint, input_rows_per_second double, "
    "processed_rows_per_second double, records_written bigint, error_text string"
)

CLUSTER_FILE_SCHEMA = "cluster_id bigint, content string"

METRIC_SCHEMA = (
    "namespace string, metric string, value double, unit string, event_time timestamp, "
    "event_id bigint, dimensions map<string, string>"
)
