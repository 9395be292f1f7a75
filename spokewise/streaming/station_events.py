"""Per-station streams: report deduplication, state change detection, and inactivity alerts."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    expr,
    isnull,
    lead,
    lit,
    struct,
    try_add,
    try_subtract,
    when,
)

from spokewise.feeds.lenient import parse_flat
from spokewise.functions.clock import HOUR, WINDOW, epoch_seconds, floor_to
from spokewise.operators.latest import latest
from spokewise.operators.timeline import TimelineSpec, with_preceding
from spokewise.plans.availability import stock_state
from spokewise.plans.readings import HAS_VALID_COUNTS, drop_null_keys
from spokewise.schemas import STATION_SCHEMA, STATION_COLUMNS
from spokewise.session import create_work_dir
from spokewise.sinks.batches import (
    BatchLog,
    StateTable,
    BucketedLog,
    cached,
    time_bucket,
)
from spokewise.sources.deliveries import stream_readings, stream_bounded_readings
from spokewise.sources.tables import table_path
from spokewise.sources.topics import Source, open_stored_topics
from spokewise.streaming.runner import StreamRunner

LAST_STATE_SCHEMA = "station_id string, last_updated bigint, received_at timestamp, reading_id bigint, state string"
STATE_CHANGE_SCHEMA = "reading_id bigint, station_id string, last_updated bigint, previous_state string, state string"
ACTIVE_SPAN_SCHEMA = "station_id string, began bigint, ended bigint"
ALERT_SCHEMA = (
    "station_id string, silent_from bigint, resumed_at bigint, silent_seconds bigint"
)

_ORDER_COLUMNS = ("last_updated", "received_at", "reading_id")
_MIN_LONG = -(2**63)


def log_distinct_reports(runner: StreamRunner, source: Source, table: str) -> BatchLog:
    """Deduplicate the reports of a flat feed and append them to a log.

    Each batch is deduplicated against the logged reports in the same hourly buckets. The stream
    is therefore stateless, and can deduplicate and accept arbitrarily late reports.
    """
    reports = drop_null_keys(parse_flat(source.subscribe(runner.spark))).select(
        *STATION_COLUMNS
    )
    log = BucketedLog(runner.spark, table, STATION_SCHEMA)
    writer = reports.withColumn("part", time_bucket("last_updated", HOUR)).writeStream
    runner.start(
        "distinct-reports", writer.foreachBatch(log.append_unseen), appends_to=[table]
    )
    return log


def _classify_states(readings: DataFrame) -> DataFrame:
    is_complete = (
        f"{HAS_VALID_COUNTS} AND is_renting IS NOT NULL AND is_returning IS NOT NULL"
    )
    state = when(expr("is_renting AND is_returning"), stock_state()).otherwise("closed")
    return (
        drop_null_keys(readings)
        .filter(is_complete)
        .select("station_id", *_ORDER_COLUMNS, state.alias("state"))
    )


def detect_state_changes(
    previous_states: DataFrame, new_states: DataFrame
) -> DataFrame:
    """Return the transitions from applying `new_states` to `previous_states` in arrival order.

    A reading is accepted if and only if it is the latest so far, and it is compared with the last
    accepted reading. A single running maximum handles both, so the readings of a high-volume
    station do not have to be scanned sequentially in one task.
    """
    all_states = previous_states.withColumn("period", lit(_MIN_LONG)).unionByName(
        new_states.withColumn("period", floor_to(epoch_seconds("received_at"), WINDOW))
    )
    arrival_timeline = TimelineSpec(
        ["station_id"], ["received_at", "reading_id"], col("period")
    )
    current = struct(*_ORDER_COLUMNS, "state")
    return (
        with_preceding(all_states, arrival_timeline, "newest", F.max, current)
        .filter(
            isnull("newest") | (current > col("newest")) & expr("newest.state != state")
        )
        .filter(col("period") > _MIN_LONG)
        .withColumn("previous_state", col("newest.state"))
        .select("reading_id", "station_id", "last_updated", "previous_state", "state")
    )


def log_state_changes(
    runner: StreamRunner, readings: DataFrame, change_feed_path: str
) -> BatchLog:
    """Append an event whenever a station becomes empty, full, closed or normal.

    Out-of-order readings older than the station's latest reading are ignored.
    """
    log = BatchLog(runner.spark, change_feed_path, STATE_CHANGE_SCHEMA)
    state_table = StateTable(
        runner.spark, runner.folder("state-changes", "states"), LAST_STATE_SCHEMA
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        previous_states = state_table.before(batch_id)
        with cached(batch_df.distinct()) as new_states:
            log.append(detect_state_changes(previous_states, new_states), batch_id)
            latest_states = latest(
                previous_states.unionByName(new_states), ["station_id"], _ORDER_COLUMNS
            )
            state_table.save(latest_states, batch_id)

    writer = _classify_states(readings).writeStream.foreachBatch(process_batch)
    runner.start("state-changes", writer, appends_to=[change_feed_path])
    return log


def merge_active_spans(
    existing_spans: DataFrame, readings: DataFrame, patience: int
) -> DataFrame:
    """Sessionize `readings` into `existing_spans`, splitting on gaps over `patience` seconds.

    A bucket of `patience` seconds cannot contain such a gap, so readings are pre-aggregated to each
    bucket's min and max event time. This leaves only a few rows per station per day to sort,
    regardless of the station's volume.
    """
    buckets = readings.groupBy("station_id", floor_to("last_updated", patience)).agg(
        F.min("last_updated").alias("began"), F.max("last_updated").alias("ended")
    )
    station_window = Window.partitionBy("station_id").orderBy("began")
    previous_end = F.max("ended").over(
        station_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        existing_spans.unionByName(buckets.select(*existing_spans.columns))
        .withColumn(
            "after_silence", col("began") > try_add(previous_end, lit(patience))
        )
        .withColumn("span", count_if("after_silence").over(station_window))
        .groupBy("station_id", "span")
        .agg(F.min("began").alias("began"), F.max("ended").alias("ended"))
        .drop("span")
    )


def find_silence_gaps(spans: DataFrame, patience: int) -> DataFrame:
    """Return gaps between active spans, plus open gaps up to the global max event time."""
    resumed_at = lead("began").over(Window.partitionBy("station_id").orderBy("began"))
    max_event_time = spans.select(F.max("ended")).scalar()
    return (
        spans.withColumn("resumed_at", resumed_at)
        .withColumn(
            "silent_seconds",
            try_subtract(coalesce("resumed_at", max_event_time), "ended"),
        )
        .filter(col("silent_seconds") > patience)
        .selectExpr(
            "station_id", "ended AS silent_from", "resumed_at", "silent_seconds"
        )
    )


def watch_for_silence(
    runner: StreamRunner, readings: DataFrame, table: str, patience: int = 3 * HOUR
) -> StateTable:
    """Maintain an alert table for stations that have not reported for over `patience` seconds.

    An alert opens once other stations advance event time past the timeout, and `resumed_at` is set
    when the station reports again. A late reading inside a gap shortens or retracts the alert.
    """
    span_table = StateTable(
        runner.spark, runner.folder("silence", "spans"), ACTIVE_SPAN_SCHEMA
    )
    alert_table = StateTable(runner.spark, table, ALERT_SCHEMA)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        spans = span_table.save(
            merge_active_spans(span_table.before(batch_id), batch_df, patience),
            batch_id,
        )
        alert_table.save(find_silence_gaps(spans, patience), batch_id)

    event_times = drop_null_keys(readings).select("station_id", "last_updated")
    runner.start(
        "silence",
        event_times.writeStream.foreachBatch(process_batch),
        appends_to=[table],
    )
    return alert_table


def dedupe_republished_rows_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the flat feed and return its deduplicated reports."""
    work_dir = create_work_dir(spark, "distinct-reports")
    source = open_stored_topics(data_dir, "flat")["flat"]
    with StreamRunner(spark, f"{work_dir}/restart") as runner:
        log = log_distinct_reports(runner, source, f"{work_dir}/reports")
    return log.read()


def station_state_changes_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the reading history and return the change feed."""
    work_dir = create_work_dir(spark, "state-changes")
    readings = stream_readings(spark, table_path(data_dir, "station_readings"))
    with StreamRunner(spark, f"{work_dir}/restart") as runner:
        log = log_state_changes(runner, readings, f"{work_dir}/changes")
    return log.read()


def silent_station_alerts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the reading history and return all alerts, open and closed."""
    work_dir = create_work_dir(spark, "silence")
    readings = stream_bounded_readings(spark, table_path(data_dir, "station_readings"))
    with StreamRunner(spark, f"{work_dir}/restart") as runner:
        alert_table = watch_for_silence(runner, readings, f"{work_dir}/alerts")
    return alert_table.read()
