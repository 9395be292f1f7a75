"""Batch plans for the station mart: latest readings, snapshots and upserts."""

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    lit,
    struct,
    timestamp_seconds,
    try_subtract,
    unix_seconds,
    when,
)

from spokewise.feeds.messages import build_flat_message
from spokewise.functions.clock import WINDOW
from spokewise.operators.latest import filter_latest_candidates, latest
from spokewise.plans.ingest import union_city_feeds
from spokewise.plans.readings import (
    RECENCY_ORDER,
    drop_null_keys,
    latest_per_period,
    latest_per_station,
)
from spokewise.schemas import STATION_SCHEMA, STATION_COLUMNS
from spokewise.session import materialize, create_work_dir
from spokewise.sinks.batches import cached
from spokewise.sinks.snapshots import CsvSnapshot
from spokewise.sinks.versions import VersionStore
from spokewise.sources.tables import read_readings
from spokewise.sources.topics import Topic

# The most recently updated feed row wins. Ties are broken by record id, feed and list position.
FEED_RECENCY_ORDER = ("last_updated", "record_id", "feed", "list_pos")

DEFAULT_CUT_OFFS = tuple(datetime(2024, 3, day, tzinfo=UTC) for day in range(5, 12))


def build_window_history(readings: DataFrame) -> DataFrame:
    """Downsample readings to the latest one per station and ten-minute window."""
    columns = ("network_id", *STATION_COLUMNS)
    downsampled = latest_per_period(readings, "window_start", WINDOW, *columns)
    return downsampled.select("window_start", *columns)


def publish_latest(readings: DataFrame, snapshot: CsvSnapshot) -> DataFrame:
    """Publish every station's latest reading as a new sorted snapshot, and return those rows."""
    columns = ("network_id", *STATION_COLUMNS)
    stations = materialize(latest_per_station(readings, *columns).select(*columns))
    snapshot.replace(stations.orderBy("station_id"))
    return stations


def get_snapshots_as_of(readings: DataFrame, cut_offs: Sequence[datetime]) -> DataFrame:
    """Return a point-in-time mart snapshot for each cut-off, using readings received before it.

    Readings are first reduced to one per station and interval between cut-offs, so only that small
    set is exploded across the later cut-offs.
    """
    cut_off_epochs = sorted({int(cut_off.timestamp()) for cut_off in cut_offs})
    received_epoch = unix_seconds("received_at")
    next_cut_off = coalesce(
        *(when(received_epoch < epoch, epoch) for epoch in cut_off_epochs)
    )
    eligible_readings = (
        drop_null_keys(readings)
        .filter(col("received_at") < timestamp_seconds(lit(cut_off_epochs[-1])))
        .select(next_cut_off.alias("first_known"), "reading_id", *STATION_COLUMNS)
    )
    interval_keys = ["station_id", "first_known"]
    candidates = (
        latest(
            filter_latest_candidates(eligible_readings, interval_keys, "last_updated"),
            interval_keys,
            RECENCY_ORDER,
        )
        .withColumn("as_of", explode(lit(cut_off_epochs).cast("array<bigint>")))
        .filter("as_of >= first_known")
    )
    return latest(candidates, ["as_of", "station_id"], RECENCY_ORDER).select(
        "as_of",
        *STATION_COLUMNS,
        try_subtract("as_of", "last_updated").alias("age_seconds"),
    )


class StationTable:
    """Versioned table of current station state, with one row per station.

    Every write creates a new version, so an interrupted merge leaves the previous version
    readable and can be completed by rerunning it.
    """

    def __init__(self, spark: SparkSession, root: str):
        self._versions = VersionStore(spark, root)

    def read(self) -> DataFrame:
        """Return the stations, each with the `action` applied by the last merge."""
        return self._versions.read(f"action string, {STATION_SCHEMA}")

    def merge(self, changes: DataFrame, recency_order: Sequence[str]) -> None:
        """Upsert `changes` by station id, keeping the stored row if it is newer.

        `changes` is first deduplicated to the latest row per station by `recency_order`.
        """
        station_struct = struct(*STATION_COLUMNS)
        required_columns = dict.fromkeys((*recency_order, *STATION_COLUMNS))
        latest_changes = latest(
            drop_null_keys(changes).select(*required_columns),
            ["station_id"],
            recency_order,
        )
        action = expr(
            "CASE WHEN stored IS NULL THEN 'inserted'"
            " WHEN change.last_updated >= stored.last_updated THEN 'updated' ELSE 'kept' END"
        )
        merged = (
            self.read()
            .select("station_id", station_struct.alias("stored"))
            .join(
                latest_changes.select("station_id", station_struct.alias("change")),
                "station_id",
                "full",
            )
            .withColumn("action", action)
            .selectExpr("action", "if(action = 'kept', stored, change) AS station")
            .select("action", "station.*")
        )
        self._versions.store(merged)


def export_messages(
    readings: DataFrame, output_store: VersionStore, topic: Topic | None = None
) -> DataFrame:
    """Write each reading as a flat JSON message, one per line and sorted by station.

    If `topic` is given, messages are also published there for the mart to consume. A single range
    shuffle serves both sorting and deduplication; its key includes the reading id to spread skewed
    stations across files. Returns the stored messages with their reading ids and keys.
    """
    sort_keys = ("station_id", "reading_id")
    partitioned = readings.select("reading_id", *STATION_COLUMNS).repartitionByRange(
        *sort_keys
    )
    key = col("station_id").alias("message_key")
    value = build_flat_message().alias("value")
    sorted_messages = (
        partitioned.distinct()
        .sortWithinPartitions(*sort_keys)
        .select("reading_id", key, value)
    )
    with cached(sorted_messages) as messages:
        output_store.publish(messages.select("value").write.format("text"))
        if topic:
            topic.publish(messages.withColumnRenamed("value", "raw_payload"))
        return materialize(messages)


def latest_per_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample the reading history to one row per station and ten-minute window."""
    return build_window_history(read_readings(spark, data_dir))


def latest_snapshot_publish(
    spark: SparkSession, data_dir: str, single_file: bool = False
) -> DataFrame:
    """Publish and return the latest row of every station."""
    snapshot = CsvSnapshot(spark, create_work_dir(spark, "snapshot"), single_file)
    return publish_latest(read_readings(spark, data_dir), snapshot)


def snapshot_as_known_each_day(
    spark: SparkSession, data_dir: str, cut_offs: Sequence[datetime] = DEFAULT_CUT_OFFS
) -> DataFrame:
    """Return a point-in-time mart snapshot for each cut-off (daily at midnight UTC by default)."""
    return get_snapshots_as_of(read_readings(spark, data_dir), cut_offs)


def mart_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed a station table from the reading history, upsert the city feeds and return the table."""
    table = StationTable(spark, create_work_dir(spark, "stations"))
    table.merge(
        filter_latest_candidates(
            read_readings(spark, data_dir), ["station_id"], "last_updated"
        ),
        RECENCY_ORDER,
    )
    table.merge(union_city_feeds(spark, data_dir), FEED_RECENCY_ORDER)
    return table.read()


def publish_rows_as_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the reading history as flat JSON messages for backfilling a topic."""
    output_store = VersionStore(spark, create_work_dir(spark, "messages"))
    return export_messages(read_readings(spark, data_dir), output_store)
