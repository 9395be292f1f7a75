"""Ordered window operations (lag/lead, runs, running totals) that scale to skewed keys.

A window partitioned only by key sorts all of a key's rows in one task. These operators split each
key's history into chunks, process the chunks in parallel, and then combine them using only their
boundary rows. The results match those of a plain window.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, GroupedData, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    explode,
    expr,
    greatest,
    lag,
    lead,
    least,
    lit,
    max_by,
    min_by,
    row_number,
    sequence,
    struct,
    try_add,
    when,
)

from spokewise.functions.clock import DAY, floor_to
from spokewise.operators.shaping import union_all

Aggregate = Callable[[Column | str], Column]


@dataclass(frozen=True, eq=False)
class TimelineSpec:
    """A window partitioned by `keys`, sorted by the unique `order`, and subpartitioned by `chunk`.

    `chunk` must be non-null and non-decreasing in sort order. Use daily chunks for rows that are
    unique per second, and ten-minute chunks when the number of rows per key is unbounded.
    """

    keys: Sequence[str]
    order: Sequence[str]
    chunk: Column

    def within(self, partition_col: str) -> WindowSpec:
        return Window.partitionBy(*self.keys, partition_col).orderBy(*self.order)


def _boundary_partition_key(is_boundary: Column) -> Column:
    """Put a key's chunk boundary rows in one (null) partition; other rows keep their chunk."""
    return when(~is_boundary, col("_chunk"))


def with_neighbours(
    df: DataFrame,
    timeline: TimelineSpec,
    columns: Sequence[str],
    predicate: Column | None = None,
) -> DataFrame:
    """Add `previous` and `next` structs with the adjacent rows' `columns`, or null if none exists.

    `predicate` filters the result. Passing it here filters each chunk's interior rows before the
    second shuffle, which then moves little more than the boundary rows.
    """
    predicate = lit(True) if predicate is None else predicate
    chunk_window = timeline.within("_chunk")
    boundary_window = timeline.within("_lane")
    is_boundary = expr("previous IS NULL OR next IS NULL")
    return (
        df.withColumns({"_chunk": timeline.chunk, "_own": struct(*columns)})
        .withColumns(
            {
                "previous": lag("_own").over(chunk_window),
                "next": lead("_own").over(chunk_window),
            }
        )
        .filter(is_boundary | predicate)
        .withColumn("_lane", _boundary_partition_key(is_boundary))
        .withColumns(
            {
                "previous": coalesce("previous", lag("_own").over(boundary_window)),
                "next": coalesce("next", lead("_own").over(boundary_window)),
            }
        )
        .filter(predicate)
        .drop("_chunk", "_lane", "_own")
    )


def aggregate_runs(
    df: DataFrame,
    timeline: TimelineSpec,
    state_cols: Sequence[str],
    measures: Mapping[str, Aggregate] | None = None,
) -> DataFrame:
    """Collapse each run of consecutive rows with equal `state_cols` to one row (gaps and islands).

    Each run has its keys, state columns, `length`, and three structs of the order columns: `first`
    and `last` for its own rows, and `next` for the following row (null if there is none). `measures`
    maps columns to aggregates that can be reapplied to partial results (sum, min, max).
    """
    chunk_window = timeline.within("_chunk")
    boundary_window = Window.partitionBy(*timeline.keys, "_lane").orderBy("first")
    agg_exprs = [
        agg_func(name).alias(name) for name, agg_func in (measures or {}).items()
    ]

    def has_same_state(
        offset_func: Callable[[str], Column], window: WindowSpec
    ) -> Column:
        return reduce(
            and_,
            (
                col(name).eqNullSafe(offset_func(name).over(window))
                for name in state_cols
            ),
        )

    def group_by_run(
        input_df: DataFrame, partition_col: str, window: WindowSpec
    ) -> GroupedData:
        cumulative_window = window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        numbered_df = input_df.withColumn(
            "_run", count_if("_starts").over(cumulative_window)
        )
        return numbered_df.groupBy(*timeline.keys, partition_col, "_run", *state_cols)

    # Build partial runs per chunk. Without measures, only their first and last rows are needed.
    is_last_in_chunk = lead("_chunk").over(chunk_window).isNull()
    flagged_df = df.withColumn("_chunk", timeline.chunk).withColumns(
        {
            "_place": row_number().over(chunk_window),
            "_starts": (row_number().over(chunk_window) == 1)
            | ~has_same_state(lag, chunk_window),
            "_ends": is_last_in_chunk | ~has_same_state(lead, chunk_window),
        }
    )
    partial_runs_df = group_by_run(
        flagged_df if agg_exprs else flagged_df.filter("_starts OR _ends"),
        "_chunk",
        chunk_window,
    ).agg(
        struct(*(min_by(name, "_place").alias(name) for name in timeline.order)).alias(
            "first"
        ),
        struct(*(max_by(name, "_place").alias(name) for name in timeline.order)).alias(
            "last"
        ),
        expr("max(_place) - min(_place) + 1 AS length"),
        *agg_exprs,
    )

    # Merge across chunks. Only a chunk's first partial run can continue an earlier run.
    is_first_in_chunk = col("_run") == 1
    run_window = Window.partitionBy(*timeline.keys, "_chunk").orderBy("_run")
    linked_df = (
        partial_runs_df.withColumn("next", lead("first").over(run_window))
        .withColumn(
            "_lane", _boundary_partition_key(is_first_in_chunk | col("next").isNull())
        )
        .withColumns(
            {
                "next": coalesce("next", lead("first").over(boundary_window)),
                "_starts": ~(is_first_in_chunk & has_same_state(lag, boundary_window)),
            }
        )
    )
    merged_runs_df = group_by_run(linked_df, "_lane", boundary_window).agg(
        F.min("first").alias("first"),
        F.max("last").alias("last"),
        max_by("next", "last").alias("next"),
        F.sum("length").alias("length"),
        *agg_exprs,
    )
    return merged_runs_df.drop("_lane", "_run")


def with_preceding(
    df: DataFrame,
    timeline: TimelineSpec,
    output_col: str,
    agg_func: Aggregate,
    value: Column,
) -> DataFrame:
    """Add the `F.max` or `F.sum` of `value` over the key's preceding rows, null if none has a value.

    A seed row is prepended to each chunk with the aggregate of all earlier chunks. Computing the
    seeds takes a second pass over `df`, so materialize input that is expensive to compute.
    """
    preceding_frame = (Window.unboundedPreceding, -1)
    key_window = Window.partitionBy(*timeline.keys).orderBy("_chunk")
    chunk_window = Window.partitionBy(*timeline.keys, "_chunk").orderBy(
        "_is_row", *timeline.order
    )

    chunked_df = df.withColumns(
        {"_chunk": timeline.chunk, "_value": value, "_is_row": lit(True)}
    )
    seeds_df = (
        chunked_df.groupBy(*timeline.keys, "_chunk")
        .agg(agg_func("_value").alias("_value"))
        .withColumn(
            "_value", agg_func("_value").over(key_window.rowsBetween(*preceding_frame))
        )
    )
    return (
        union_all([chunked_df, seeds_df])
        .withColumn(
            output_col,
            agg_func("_value").over(chunk_window.rowsBetween(*preceding_frame)),
        )
        .filter("_is_row")
        .select(*df.columns, output_col)
    )


def explode_to_overlapping_chunks(
    df: DataFrame, time_col: str, overlap_seconds: int, chunk_seconds: int = DAY
) -> DataFrame:
    """Assign rows to chunks of `chunk_seconds`, replicating each into later chunks it overlaps.

    If a row affects only the next `overlap_seconds`, a window partitioned by key and `chunk_start`
    gets every row it needs in one shuffle. Replicated rows have a `time_col` before `chunk_start`.
    """
    first_chunk = floor_to(time_col, chunk_seconds)
    last_chunk = floor_to(try_add(time_col, lit(overlap_seconds)), chunk_seconds)
    chunks = sequence(
        first_chunk, coalesce(last_chunk, first_chunk), lit(chunk_seconds)
    )
    return df.withColumn("chunk_start", explode(chunks))


def build_validity_intervals(
    df: DataFrame, keys: Sequence[str], time_col: str, ttl_seconds: int
) -> DataFrame:
    """Mark each row as valid until the key's next row, for at most `ttl_seconds`.

    Intervals are split at UTC midnight: the result has one row per input row and day (`chunk_start`),
    valid from `held_from` (inclusive) to `held_until` (exclusive). Timestamps must be unique per key.
    """
    next_time = lead(time_col).over(
        Window.partitionBy("chunk_start", *keys).orderBy(time_col)
    )
    expiry = try_add(time_col, lit(ttl_seconds))
    midnight = try_add("chunk_start", lit(DAY))
    return (
        explode_to_overlapping_chunks(df, time_col, ttl_seconds - 1)
        .withColumn("held_from", greatest(time_col, "chunk_start"))
        .withColumn("held_until", least(next_time, expiry, midnight))
        .filter("held_from < held_until")
    )
