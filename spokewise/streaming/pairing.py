"""Stateful join of the status and information streams across batches and restarts.

Parsed rows are staged in a time-bucketed log, and each batch is joined with the staged rows in the
buckets it overlaps. These are batch joins, so Spark can split a skewed station or timestamp across
several tasks. The watermark (`horizon`) is managed here, so whether a row is late does not depend
on how a backlog was split into batches.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    concat,
    count_if,
    expr,
    lit,
    try_add,
    when,
)

from spokewise.functions.clock import HOUR
from spokewise.plans.enrichment import (
    INFORMATION_LOOKBACK_SECONDS,
    join_with_information,
)
from spokewise.schemas import LOCATION_COLUMNS, STATUS_COLUMNS
from spokewise.sinks.batches import BatchMetadata, BucketedLog, time_bucket
from spokewise.streaming.intake import FEED_ROW_SCHEMA
from spokewise.streaming.progress import LATE_ROWS, STATE_ROWS
from spokewise.streaming.runner import StreamRunner

FEEDS = ("status", "info")

# A staged row may represent all of a batch's rows for its station and second; `copies` counts them.
STAGED_ROW_SCHEMA = f"{FEED_ROW_SCHEMA}, copies bigint"


def is_after_watermark(watermark: int | None) -> Column:
    return lit(True) if watermark is None else expr(f"last_updated > {watermark}")


def join_status_with_info(
    status_df: DataFrame, info_df: DataFrame, how: str, *extra_exprs: str
) -> DataFrame:
    """Join the staged status rows in `status_df` with the staged information rows in `info_df`."""
    return join_with_information(
        status_df.filter("feed = 'status'").drop("feed", *LOCATION_COLUMNS),
        info_df.filter("feed = 'info'")
        .drop("feed", *STATUS_COLUMNS)
        .withColumnsRenamed({"copies": "info_copies", "is_new": "info_is_new"}),
        how,
        carried=list(map(expr, extra_exprs)),
    )


def _join_new_rows(existing_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return matches with at least one new side; `pairs` is the match count before deduplication."""
    combined_df = existing_df.selectExpr("*", "false AS is_new").union(
        new_df.selectExpr("*", "true")
    )
    extra_exprs = ("copies * info_copies AS pairs", "is_new OR info_is_new AS is_new")
    return (
        join_status_with_info(combined_df, combined_df, "inner", *extra_exprs)
        .filter("is_new")
        .drop("is_new")
    )


@dataclass(frozen=True)
class JoinBatchResult:
    """A batch's new `pairs`, its `late` rows, and the watermark before and after it."""

    pairs: DataFrame
    late: DataFrame
    horizon_before: int | None
    horizon: int | None


class StreamJoinState:
    """Join state for one streaming query. The watermark advances only in live mode.

    After each live batch, the watermark is the minimum across feeds of the max event time minus the
    feed's allowed `lateness`. Rows that then arrive at or below it are late, and staged batches that
    no future row can match are evicted. A watermark set by a live run still applies to later runs.
    """

    def __init__(self, runner: StreamRunner, name: str, lateness: tuple[int, int]):
        self._runner, self._name = runner, name
        self._allowances = dict(zip(FEEDS, lateness))
        self._staged = BucketedLog(
            runner.spark, runner.folder(name, "rows"), STAGED_ROW_SCHEMA
        )
        self._notes = BatchMetadata(runner.spark, runner.folder(name, "clock"))

    def horizon(self) -> int | None:
        return self._notes.before().get("horizon")

    def remembered(self, batch_id: int | None = None) -> DataFrame:
        """Return the staged rows retained before `batch_id` plus its own; by default, current state."""
        batch_ids = [
            entry["batch"] for entry in self._notes.before(batch_id).get("held", [])
        ]
        return self._staged.read_parts(
            batch_ids if batch_id is None else [*batch_ids, batch_id]
        )

    def advance(
        self,
        batch_df: DataFrame,
        batch_id: int,
        prepare_rows: Callable[[DataFrame], DataFrame],
    ) -> JoinBatchResult:
        """Join a batch and update the state. `prepare_rows` maps on-time rows to the rows to stage."""
        metadata = self._notes.before(batch_id)
        retained_batches = metadata.get("held", [])
        watermark = metadata.get("horizon")
        is_on_time = is_after_watermark(watermark)
        event_time = col("last_updated")
        join_bounds = (
            try_add(event_time, lit(sign * INFORMATION_LOOKBACK_SECONDS))
            for sign in (-1, 1)
        )
        buckets = concat(
            *(collect_set(time_bucket(bound, HOUR)) for bound in join_bounds)
        )
        stats = batch_df.agg(
            *(
                F.max(when(col("feed") == feed, event_time)).alias(feed)
                for feed in FEEDS
            ),
            buckets.alias("parts"),
            count_if(is_on_time).alias("timely"),
            count_if(~is_on_time).alias("late"),
        ).first()

        new_df = existing_df = self._staged.read_parts([])
        if stats.timely:
            staging_df = prepare_rows(batch_df.filter(is_on_time)).withColumn(
                "part", time_bucket(event_time, HOUR)
            )
            new_df = self._staged.append(staging_df, batch_id)
            existing_df = self._staged.read_parts(
                (entry["batch"] for entry in retained_batches), set(stats.parts)
            )

        new_metadata = self._moved_on(metadata, stats, batch_id)
        self._notes.save(new_metadata, batch_id)
        self._staged.forget_all_but(
            [entry["batch"] for entry in retained_batches], below=batch_id
        )
        state_rows = sum(entry["rows"] for entry in new_metadata["held"])
        self._runner.report(self._name, {LATE_ROWS: stats.late, STATE_ROWS: state_rows})
        late_df = batch_df.filter(~is_on_time) if stats.late else batch_df.limit(0)
        return JoinBatchResult(
            _join_new_rows(existing_df, new_df),
            late_df,
            watermark,
            new_metadata["horizon"],
        )

    def _moved_on(self, metadata: dict, stats, batch_id: int) -> dict:
        batch_max_times = {
            feed: stats[feed] for feed in FEEDS if stats[feed] is not None
        }
        max_times, retained_batches, watermark = (
            metadata.get("newest", {}),
            metadata.get("held", []),
            metadata.get("horizon"),
        )
        max_times = max_times | {
            feed: max(ts, max_times.get(feed, ts))
            for feed, ts in batch_max_times.items()
        }
        if stats.timely:
            entry = {
                "batch": batch_id,
                "newest": max(batch_max_times.values()),
                "rows": stats.timely,
            }
            retained_batches = [*retained_batches, entry]
        if self._runner.is_live and len(max_times) == len(FEEDS):
            candidate_watermark = min(
                max_times[feed] - self._allowances[feed] for feed in FEEDS
            )
            watermark = (
                candidate_watermark
                if watermark is None
                else max(watermark, candidate_watermark)
            )
            retained_batches = [
                entry
                for entry in retained_batches
                if entry["newest"] + INFORMATION_LOOKBACK_SECONDS > watermark
            ]
        return {"newest": max_times, "horizon": watermark, "held": retained_batches}
