"""Batch jobs that read the raw archive, compact it, and rebuild history from it.

The archive stores every message unmodified as Parquet, partitioned as `feed=<name>/date=<yyyy-MM-dd>`.
A compacted archive uses the same layout within numbered versions, and is read the same way.
"""

import hashlib
import inspect
from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    arrays_overlap,
    col,
    collect_set,
    count,
    expr,
    format_string,
    lit,
    min_by,
    sha2,
    to_date,
    unhex,
    xxhash64,
)

from spokewise import schemas, storage
from spokewise.feeds import catalog, dialects, documents, lenient, strict
from spokewise.feeds.catalog import union_feeds, parse_feeds
from spokewise.feeds.strict import station_rows, clear_accepted_payloads
from spokewise.functions import clock, json_values
from spokewise.functions.clock import epoch_seconds, utc_day
from spokewise.operators.latest import latest_per_window
from spokewise.operators.shaping import union_all
from spokewise.plans.ingest import quarantine
from spokewise.plans.mart import FEED_RECENCY_ORDER
from spokewise.plans.readings import drop_null_keys
from spokewise.session import materialize, create_work_dir
from spokewise.sinks.appends import append_missing
from spokewise.sinks.versions import PartitionedTable, VersionStore
from spokewise.sources.files import FILE_ID, exclude_files
from spokewise.sources.tables import (
    NETWORK_FEEDS,
    POLLED_FEEDS,
    read_table,
    repartition_if_small,
)

ARCHIVE_SCHEMA = f"{schemas.MESSAGE_SCHEMA}, date string"
COMPACTED_SCHEMA = f"{ARCHIVE_SCHEMA}, feed string, copies bigint"
HISTORY_SCHEMA = f"event_day date, window_start bigint, feed string, record_id bigint, {schemas.STATION_SCHEMA}"
FILE_INDEX_SCHEMA = "file_id bigint, event_days array<date>"

# The modules that determine a message's event days. Changing any invalidates the file index.
_PARSER_MODULES = (catalog, clock, dialects, documents, json_values, lenient, strict)


def archive_date(processed_at: Column | str) -> Column:
    """Return a message's UTC partition date as a string."""
    return utc_day(epoch_seconds(processed_at)).cast("string")


def feed_folder(archive_path: str, feed: str) -> str:
    return f"{archive_path}/feed={feed}"


def import_messages(feed_dfs: Mapping[str, DataFrame], archive_path: str) -> None:
    """Archive stored messages by received date. No stream may write to the same archive."""
    dated_df = union_feeds(feed_dfs).withColumn("date", archive_date("received_at"))
    append_missing(
        dated_df, archive_path, ["record_id", "feed"], partition_by=["feed", "date"]
    )
    for feed in feed_dfs:
        storage.make_folder(dated_df.sparkSession, feed_folder(archive_path, feed))


def compacted_table(spark: SparkSession, root: str) -> PartitionedTable:
    return PartitionedTable(spark, root, COMPACTED_SCHEMA, "feed", "date")


def list_archived_feeds(spark: SparkSession, archive_path: str) -> list[str]:
    """List the feeds in a raw or compacted archive. Raise FileNotFoundError if there are none."""
    paths = [archive_path, *VersionStore(spark, archive_path).newest_first()]
    feeds = {
        feed
        for path in paths
        for feed in storage.list_partition_values(spark, path, "feed")
    }
    if not feeds:
        raise FileNotFoundError(f"{archive_path} holds no archived feed")
    return sorted(feeds)


def read_archive(
    spark: SparkSession, archive_path: str, feeds: Sequence[str]
) -> dict[str, DataFrame]:
    """Read the messages of each requested feed found in the archive. At least one must exist.

    Filters on `date` use partition pruning.
    """
    archived_feeds = list_archived_feeds(spark, archive_path)
    matched_feeds = [feed for feed in feeds if feed in archived_feeds]
    if not matched_feeds:
        raise FileNotFoundError(
            f"{archive_path} holds none of the feeds {', '.join(feeds)}"
        )
    if VersionStore(spark, archive_path).current():
        messages_df = compacted_table(spark, archive_path).read()
        return {
            feed: messages_df.filter(col("feed") == feed).drop("feed")
            for feed in matched_feeds
        }
    return {
        feed: spark.read.schema(ARCHIVE_SCHEMA).parquet(feed_folder(archive_path, feed))
        for feed in matched_feeds
    }


def _deduplicate_messages(messages_df: DataFrame) -> DataFrame:
    """Return the first record per feed, key and payload, with its occurrence count in `copies`.

    Payloads are compared by SHA-256 to avoid shuffling them. Messages with a null key are all kept,
    because a duplicate is indistinguishable from a new message with the same payload.
    """
    copies = F.sum("copies") if "copies" in messages_df.columns else count("*")
    fallback_key = expr("if(message_key IS NULL, record_id, NULL)")
    return (
        messages_df.groupBy(
            "feed", "message_key", unhex(sha2("raw_payload", 256)), fallback_key
        )
        .agg(
            F.min("record_id").alias("record_id"),
            min_by(to_date("date"), "record_id").cast("string").alias("date"),
            copies.alias("copies"),
        )
        .select("feed", "date", "record_id", "copies")
    )


def _partition_path() -> Column:
    return format_string("feed=%s/date=%s", "feed", "date")


def _find_changed_partitions(
    messages_df: DataFrame, expected_df: DataFrame, existing_df: DataFrame
) -> list[str]:
    """List the partitions of `messages_df` whose existing records differ from the expected ones."""
    record_hash = xxhash64("record_id", "copies").alias("content")
    combined_df = union_all(
        [
            messages_df.select("feed", "date", lit(True).alias("is_archived")),
            *(
                df.select("feed", "date", record_hash)
                for df in (expected_df, existing_df)
            ),
        ]
    )
    has_changed = expr("any(is_archived) AND bit_xor(content) != 0 AS differs")
    changed_df = combined_df.groupBy("feed", "date").agg(has_changed).filter("differs")
    return [path for (path,) in changed_df.select(_partition_path()).collect()]


def compact(messages_df: DataFrame, target_table: PartitionedTable) -> DataFrame:
    """Deduplicate archived messages, publish them in a few files per day, and return the table.

    Only partitions that changed since the last compaction are rewritten, and their payloads are
    shuffled once. The raw archive is not modified and new partitions are published atomically, so an
    interrupted run loses no data. Partitions removed from the raw archive stay in the compacted one.
    """
    deduplicated_df = materialize(_deduplicate_messages(messages_df))
    changed_partitions = _find_changed_partitions(
        messages_df, deduplicated_df, target_table.read()
    )
    if changed_partitions:
        record_keys = ("feed", "date", "record_id")
        payloads_df = messages_df.drop("copies").withColumn("is_text", lit(True))
        combined_df = union_all(
            df.filter(_partition_path().isin(changed_partitions))
            for df in (payloads_df, deduplicated_df)
        )
        # Unlike a join, a window preserves the range partitioning used for the output files.
        copies = F.max("copies").over(Window.partitionBy(*record_keys))
        counted_df = combined_df.repartitionByRange(*record_keys).withColumn(
            "copies", copies
        )
        target_table.replace(
            counted_df.filter("is_text AND copies IS NOT NULL").drop("is_text"),
            changed_partitions,
        )
    return target_table.read()


def history_table(spark: SparkSession, root: str) -> PartitionedTable:
    return PartitionedTable(spark, root, HISTORY_SCHEMA, "event_day")


def _file_index_table(spark: SparkSession, history: PartitionedTable) -> VersionStore:
    """Return the index of event days per archive file. A parser change starts a new index."""
    parser_hash = hashlib.sha256(
        "".join(map(inspect.getsource, _PARSER_MODULES)).encode()
    ).hexdigest()
    return VersionStore(spark, f"{history.root}/_archive_contents/{parser_hash[:16]}")


def rebuild_history(
    spark: SparkSession,
    archive_path: str,
    history: PartitionedTable,
    quarantine_path: str,
    days: Sequence[date] | None = None,
    feeds: Sequence[str] = NETWORK_FEEDS,
) -> None:
    """Backfill the mart from an archive for the given event days, or for all days by default.

    Any archive partition may contain readings for a requested event day. Each rebuild therefore
    indexes the event days of the files it parses, so later rebuilds can skip irrelevant files.
    Other history partitions are unchanged. To prevent data loss, raise FileNotFoundError if the
    archive is missing a requested feed that has rows in the history.
    """
    archived_dfs = read_archive(spark, archive_path, feeds)
    missing_feeds = [feed for feed in feeds if feed not in archived_dfs]
    if (
        missing_feeds
        and not history.read().filter(col("feed").isin(missing_feeds)).isEmpty()
    ):
        raise FileNotFoundError(
            f"{archive_path} lacks {', '.join(missing_feeds)}, which the history has"
        )

    file_index = _file_index_table(spark, history)
    target_days = lit(list(days or ())).cast("array<date>")
    is_skippable = lit(days is not None) & ~arrays_overlap("event_days", target_days)
    skipped_files_df = file_index.read(FILE_INDEX_SCHEMA).filter(is_skippable)
    skipped_file_ids = (
        skipped_files_df.select("file_id").toArrow()["file_id"].to_pylist()
    )
    columns = ("record_id", "raw_payload", f"{FILE_ID} AS file_id")
    pruned_dfs = {
        feed: exclude_files(df, skipped_file_ids) for feed, df in archived_dfs.items()
    }
    message_dfs = {
        feed: repartition_if_small(df.selectExpr(*columns), archive_path, "record_id")
        for feed, df in pruned_dfs.items()
    }
    parsed_df = materialize(clear_accepted_payloads(parse_feeds(message_dfs)))
    quarantine(parsed_df, quarantine_path)

    readings_df = drop_null_keys(
        station_rows(parsed_df, "feed", "record_id", "file_id")
    )
    readings_df = readings_df.withColumn("event_day", utc_day("last_updated"))
    scanned_files_df = readings_df.groupBy("file_id").agg(
        collect_set("event_day").alias("event_days")
    )
    file_index.store(skipped_files_df.unionByName(scanned_files_df))
    if days is not None:
        readings_df = readings_df.filter(array_contains(target_days, col("event_day")))
    latest_df = latest_per_window(readings_df.drop("file_id"), FEED_RECENCY_ORDER).hint(
        "rebalance", "event_day"
    )
    history.replace(
        latest_df, None if days is None else [f"event_day={day}" for day in days]
    )


def _build_archive(
    spark: SparkSession, data_dir: str, work_dir: str, feeds: Sequence[str]
) -> str:
    feed_dfs = {feed: read_table(spark, data_dir, f"{feed}_messages") for feed in feeds}
    import_messages(feed_dfs, f"{work_dir}/archive")
    return f"{work_dir}/archive"


def archive_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the polled feeds, compact that archive, and return the result."""
    work_dir = create_work_dir(spark, "compaction")
    archive_path = _build_archive(spark, data_dir, work_dir, POLLED_FEEDS)
    messages_df = union_feeds(read_archive(spark, archive_path, POLLED_FEEDS))
    compacted_df = compact(messages_df, compacted_table(spark, f"{work_dir}/compacted"))
    return compacted_df.select(
        "feed", "record_id", "date", "message_key", "raw_payload", "copies"
    )


def archive_replay_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the network feeds, then rebuild and return the mart's history from the archive alone."""
    work_dir = create_work_dir(spark, "backfill")
    archive_path = _build_archive(spark, data_dir, work_dir, NETWORK_FEEDS)
    history = history_table(spark, f"{work_dir}/history")
    rebuild_history(spark, archive_path, history, f"{work_dir}/rejects")
    return history.read()
