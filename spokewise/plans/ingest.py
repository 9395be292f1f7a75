"""Message ingestion: envelope wrapping, routing, parsing and quarantining of invalid messages."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    count_if,
    explode,
    lit,
    map_from_arrays,
    when,
)

from spokewise.feeds import dialects
from spokewise.feeds.catalog import explain_rejects, union_feeds, parse_feeds
from spokewise.feeds.documents import (
    is_valid_json,
    get_variant_field,
    with_variant_payload,
)
from spokewise.feeds.lenient import parse_flat, parse_status_counting_ebikes
from spokewise.feeds.messages import build_envelope
from spokewise.feeds.strict import rejects, station_rows
from spokewise.functions.json_values import as_integer, as_string
from spokewise.schemas import STATION_COLUMNS
from spokewise.session import materialize, create_work_dir
from spokewise.sinks.appends import append_missing, filter_new_rows
from spokewise.sinks.metrics import POLLER_NAMESPACE, RUNNING, Measurement, MetricsTable
from spokewise.sources.brokers import Broker
from spokewise.sources.tables import (
    CITY_FEEDS,
    NETWORK_FEEDS,
    POLLED_FEEDS,
    read_feeds,
    read_table,
)

IS_SUCCESSFUL_POLL = "http_status BETWEEN 200 AND 399"

ROUTES = {
    dialects.STATUS_PRODUCER: "status",
    dialects.INFORMATION_PRODUCER: "information",
    dialects.COAST_PRODUCER: "network",
    dialects.INLAND_PRODUCER: "network",
}


def wrap_polls_in_envelopes(polls: DataFrame) -> DataFrame:
    """Build a keyed message for each successful poll's `topic`, using the poll id as record id."""
    envelope_columns = map(
        col, ("body", "producer_id", "content_length", "message_id", "polled_at")
    )
    return polls.filter(IS_SUCCESSFUL_POLL).select(
        col("poll_id").alias("record_id"),
        col("polled_at").alias("received_at"),
        col("message_id").alias("message_key"),
        build_envelope(*envelope_columns).alias("raw_payload"),
        "topic",
    )


def publish_polls(
    polls: DataFrame,
    topics_dir: str,
    metrics: MetricsTable,
    app_name: str = "ingester",
    broker: Broker | None = None,
) -> DataFrame:
    """Wrap each successful poll in an envelope and append it to `topics_dir/topic=<topic>`.

    If a `broker` is given, messages are sent to it first and the directory logs what was sent.
    Timeouts and error statuses are skipped, as are polls already in the directory on a rerun.
    Records a heartbeat metric for monitoring and returns the messages.
    """
    messages = wrap_polls_in_envelopes(polls)
    new_messages = filter_new_rows(topics_dir, messages, ["record_id"])
    if broker:
        broker.send(new_messages)
    new_messages.write.parquet(topics_dir, "append", "topic")

    instance_id = polls.sparkSession.sparkContext.applicationId
    dimensions = {"ApplicationName": app_name, "InstanceId": instance_id}
    metrics.record(
        [Measurement(RUNNING, 1, dimensions, namespace=POLLER_NAMESPACE, unit="None")]
    )
    return messages


def route_messages(feeds: Mapping[str, DataFrame], output_path: str) -> DataFrame:
    """Append each message, payload unchanged, to `output_path/route=<producer's dialect>`.

    Messages from unrecognized producers go to `unknown`, and invalid JSON goes to `unreadable`.
    Returns the routed table, which also includes the four envelope metadata fields.
    """
    route = when(~is_valid_json(), "unreadable")
    for producer, route_name in ROUTES.items():
        route = route.when(col("producer_id") == producer, route_name)
    metadata = {
        "producer_id": as_string(get_variant_field("metadata.producer_id")),
        "size": as_integer(get_variant_field("metadata.size")),
        "message_id": as_string(get_variant_field("metadata.message_id")),
        "ingestion_time": as_integer(get_variant_field("metadata.ingestion_time")),
    }
    messages = union_feeds(feeds)
    routed = (
        with_variant_payload(messages)
        .withColumns(metadata)
        .select(*messages.columns, *metadata, route.otherwise("unknown").alias("route"))
    )
    return append_missing(
        routed, output_path, ["record_id", "feed"], partition_by=["route"]
    )


def quarantine(parsed: DataFrame, rejects_path: str) -> DataFrame:
    """Idempotently append rejected messages to the rejects table and return the table."""
    return append_missing(
        rejects(parsed), rejects_path, ["record_id", "feed"], partition_by=["feed"]
    )


def load_until_first_reject(
    feeds: Mapping[str, DataFrame], output_path: str
) -> DataFrame:
    """Load each feed's station rows up to its first rejected message and return per-feed progress.

    All messages are parsed in parallel, then each feed is cut off at its minimum rejected record
    id. Once that message is fixed or removed, a rerun appends the rows it was blocking.
    """
    parsed = materialize(
        parse_feeds(feeds).select("feed", "record_id", "reason", "stations")
    )
    rejected = parsed.filter("reason IS NOT NULL")
    first_reject_ids = dict(rejected.groupBy("feed").agg(F.min("record_id")).collect())

    stop_id_by_feed = map_from_arrays(
        lit(list(feeds)),
        lit([first_reject_ids.get(feed) for feed in feeds]).cast("array<bigint>"),
    )
    should_load = coalesce(col("record_id") < stop_id_by_feed[col("feed")], lit(True))
    rows = station_rows(parsed.filter(should_load), "feed", "record_id")
    append_missing(
        rows, output_path, ["record_id", "feed", "list_pos"], partition_by=["feed"]
    )

    counts = parsed.groupBy("feed").agg(
        count_if(should_load).alias("messages_loaded"),
        F.sum(when(should_load, array_size("stations"))).alias("rows_loaded"),
        count_if(~should_load).alias("messages_waiting"),
    )
    return (
        parsed.sparkSession.range(1, numPartitions=1)
        .select(explode(stop_id_by_feed).alias("feed", "stopped_at"))
        .selectExpr("feed", "stopped_at IS NULL AS passed", "stopped_at")
        .join(counts, "feed", "left")
        .fillna(0, counts.columns[1:])
    )


def envelope_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the stored polls to their topics, and return the messages sent."""
    work_dir = create_work_dir(spark, "envelopes")
    polls = read_table(spark, data_dir, "poll_responses")
    published = publish_polls(
        polls, f"{work_dir}/topics", MetricsTable(spark, f"{work_dir}/metrics")
    )
    return published.selectExpr(
        "record_id AS poll_id", "topic", "message_key", "raw_payload"
    )


def route_by_producer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route the polled feeds, and return each message's metadata and route."""
    feeds = read_feeds(spark, data_dir, *POLLED_FEEDS)
    routed = route_messages(feeds, f"{create_work_dir(spark, 'routing')}/routes")
    return routed.drop("received_at", "message_key", "raw_payload")


def parse_status_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse per-station counts and flags from valid status messages in either dialect."""
    return station_rows(parse_feeds(read_feeds(spark, data_dir, "status")), "record_id")


def parse_information_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse station names and coordinates from valid information messages."""
    return station_rows(parse_feeds(read_feeds(spark, data_dir, "info")), "record_id")


def parse_network_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the nine station columns for each station in valid coast and inland messages."""
    parsed = parse_feeds(read_feeds(spark, data_dir, *NETWORK_FEEDS))
    return station_rows(parsed, "feed", "record_id")


def parse_flat_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the nine station columns from every flat message, with null for unparseable values."""
    messages = read_feeds(spark, data_dir, "flat")["flat"]
    return parse_flat(messages).select("record_id", *STATION_COLUMNS)


def parse_status_with_ebikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the status feed leniently, counting e-bikes as available bikes."""
    return parse_status_counting_ebikes(read_feeds(spark, data_dir, "status")["status"])


def union_city_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the station rows of the flat, coast and inland feeds, with source message metadata."""
    parsed = parse_feeds(read_feeds(spark, data_dir, *CITY_FEEDS))
    rows = station_rows(parsed, "feed", "record_id", "received_at")
    return rows.select("feed", "record_id", "list_pos", "received_at", *STATION_COLUMNS)


def quarantine_bad_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine and return the polled feed messages that fail parsing."""
    parsed = parse_feeds(read_feeds(spark, data_dir, *POLLED_FEEDS))
    return quarantine(parsed, f"{create_work_dir(spark, 'quarantine')}/rejects")


def rejected_field_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each value that caused a message rejection, with its location, to report upstream."""
    return explain_rejects(quarantine_bad_messages(spark, data_dir))


def strict_parse_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each polled feed up to its first rejected message and return a progress row per feed."""
    feeds = read_feeds(spark, data_dir, *POLLED_FEEDS)
    return load_until_first_reject(
        feeds, f"{create_work_dir(spark, 'strict-load')}/rows"
    )
