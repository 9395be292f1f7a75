"""Three streaming variants that compute the latest row per station and ten-minute window."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, when

from spokewise.functions.clock import DAY, WINDOW, epoch_seconds, floor_to, utc_day
from spokewise.operators.latest import latest, latest_per_window
from spokewise.plans.history import MART_LATENESS
from spokewise.plans.readings import RECENCY_ORDER, drop_null_keys
from spokewise.schemas import (
    LOCATION_COLUMNS,
    STATUS_COLUMNS,
    STATION_SCHEMA,
    STATION_COLUMNS,
)
from spokewise.session import create_work_dir
from spokewise.sinks.batches import BatchLog, BatchMetadata, StateTable, cached
from spokewise.sinks.snapshots import CsvSnapshot
from spokewise.sources.deliveries import DeliveryReplay, stream_readings
from spokewise.sources.snapshots import (
    stream_csv_folder,
    write_csv_files,
    parse_text_lines,
    to_station_rows,
)
from spokewise.sources.tables import read_for_parsing, read_readings
from spokewise.streaming.progress import LATE_ROWS, STATE_ROWS
from spokewise.streaming.runner import StreamRunner

# CSV rows have no ID, so the value columns act as tiebreakers.
CSV_RECENCY = ("last_updated", *STATUS_COLUMNS, *LOCATION_COLUMNS)

CLOSED_WINDOW_SCHEMA = f"window_start bigint, {STATION_SCHEMA}, accepted_rows bigint"
OPEN_WINDOW_SCHEMA = f"{CLOSED_WINDOW_SCHEMA}, reading_id bigint"


def publish_changed_windows(
    runner: StreamRunner, readings: DataFrame, snapshot: CsvSnapshot, changes: str
) -> BatchLog:
    """Overwrite the snapshot after each batch with only the station windows that it updated.

    Intended for consumers that upsert changes into their own copy. Each change set is also
    appended to the `changes` log with its delivery date. Late readings are included.
    """
    rows = drop_null_keys(readings).select(
        "reading_id", "received_at", *STATION_COLUMNS
    )
    updated_windows = latest_per_window(
        rows, RECENCY_ORDER, received_at=F.max("received_at")
    ).select(
        utc_day(epoch_seconds("received_at")).alias("delivery_day"),
        "window_start",
        *STATION_COLUMNS,
    )
    log = BatchLog(runner.spark, changes, updated_windows.schema)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        snapshot.write_batch(log.append(batch_df, batch_id), batch_id)

    writer = updated_windows.writeStream.outputMode("update").foreachBatch(
        process_batch
    )
    runner.start("changed-windows", writer, appends_to=[changes])
    return log


def append_closed_windows(
    runner: StreamRunner,
    readings: DataFrame,
    history: str,
    lateness: int = MART_LATENESS,
) -> None:
    """Append a window's final row once the max event time is `lateness` seconds past its end.

    The window is then evicted from state, and late readings for it are dropped and counted. The
    watermark is tracked manually because Spark's built-in watermark cannot be compared with a row,
    and Spark counts dropped rows only after aggregating them by key.
    """
    spark = runner.spark
    name = "closed-windows"
    keys = ["window_start", "station_id"]
    log = BatchLog(spark, history, CLOSED_WINDOW_SCHEMA)
    state_table = StateTable(
        spark, runner.folder(name, "open"), OPEN_WINDOW_SCHEMA, retire_after=0
    )
    event_time_store = BatchMetadata(spark, runner.folder(name, "clock"))

    def is_closed(max_time: int | None) -> Column:
        if max_time is None:
            return lit(False)
        return expr(f"window_start <= {max_time - lateness - WINDOW}")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        previous_max_time = event_time_store.before(batch_id).get("newest")
        rows = state_table.before(batch_id).unionByName(batch_df)
        row_count = col("accepted_rows")
        with cached(
            latest(rows, keys, RECENCY_ORDER, accepted_rows=F.sum(row_count))
        ) as windows:
            late_count_expr = F.sum(when(is_closed(previous_max_time), row_count))
            max_time, late_count = windows.agg(
                F.max("last_updated"), late_count_expr
            ).first()
            newly_closed = windows.filter(
                is_closed(max_time) & ~is_closed(previous_max_time)
            )
            log.append(newly_closed.drop("reading_id"), batch_id)
            open_count = state_table.save(
                windows.filter(~is_closed(max_time)), batch_id
            ).count()
        event_time_store.save({"newest": max_time}, batch_id)
        runner.report(name, {LATE_ROWS: late_count or 0, STATE_ROWS: open_count})

    windowed = drop_null_keys(readings).withColumn(
        "window_start", floor_to("last_updated", WINDOW)
    )
    initial_count = lit(1).cast("bigint").alias("accepted_rows")
    rows = windowed.select(
        "window_start", *STATION_COLUMNS, initial_count, "reading_id"
    )
    runner.start(
        name, rows.writeStream.foreachBatch(process_batch), appends_to=[history]
    )


def read_closed_windows(spark: SparkSession, history: str) -> DataFrame:
    return BatchLog(spark, history, CLOSED_WINDOW_SCHEMA).read()


def serve_latest_from_csv(
    runner: StreamRunner, folder: str, changes: str, view: str
) -> None:
    """Stream station CSV files from `folder` and expose the latest rows as the temp view `view`.

    Each batch appends its latest row per station and window to `changes`. The view deduplicates
    that log on read, so the stream is stateless and the result is persisted.
    """
    log = BatchLog(runner.spark, changes, f"window_start bigint, {STATION_SCHEMA}")

    def refresh_view() -> None:
        latest_rows = latest(log.read(), ["window_start", "station_id"], CSV_RECENCY)
        latest_rows.select("window_start", *STATION_COLUMNS).createOrReplaceTempView(
            view
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        rows = drop_null_keys(
            to_station_rows(parse_text_lines(batch_df)).drop("snapshot_id")
        )
        log.append(latest_per_window(rows, CSV_RECENCY), batch_id)
        refresh_view()

    refresh_view()
    writer = stream_csv_folder(runner.spark, folder).writeStream.foreachBatch(
        process_batch
    )
    runner.start("csv-windows", writer, appends_to=[changes])


def mart_changed_rows_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the history in daily batches and return the changed windows from every batch."""
    folder = create_work_dir(spark, "changed-windows")
    deliveries = DeliveryReplay(read_readings(spark, data_dir), DAY)
    readings = stream_readings(spark, deliveries.inbox)
    snapshot = CsvSnapshot(spark, f"{folder}/snapshot")
    with StreamRunner(spark, f"{folder}/restart", interval="0 seconds") as runner:
        changes = publish_changed_windows(
            runner, readings, snapshot, f"{folder}/changes"
        )
        runner.take_all(deliveries)
    return changes.read()


def closed_windows_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the history in daily batches and return the closed windows."""
    folder = create_work_dir(spark, "closed-windows")
    deliveries = DeliveryReplay(read_readings(spark, data_dir), DAY)
    with StreamRunner(spark, f"{folder}/restart", interval="0 seconds") as runner:
        append_closed_windows(
            runner, stream_readings(spark, deliveries.inbox), f"{folder}/history"
        )
        runner.take_all(deliveries)
    return read_closed_windows(spark, f"{folder}/history")


def csv_folder_latest_stream(
    spark: SparkSession, data_dir: str, view: str = "latest_station_windows"
) -> DataFrame:
    """Stage the stored snapshots as CSV files, stream them, and return the view's final rows."""
    folder = create_work_dir(spark, "csv-windows")
    write_csv_files(
        read_for_parsing(spark, data_dir, "snapshot_files"), f"{folder}/inbox"
    )
    with StreamRunner(spark, f"{folder}/restart") as runner:
        serve_latest_from_csv(runner, f"{folder}/inbox", f"{folder}/changes", view)
    return spark.table(view)
