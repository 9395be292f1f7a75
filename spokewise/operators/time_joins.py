"""Interval and as-of joins on a key and a timestamp in epoch seconds."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from spokewise.functions.clock import DAY, event_time, floor_to
from spokewise.operators.shaping import union_all
from spokewise.operators.timeline import (
    TimelineSpec,
    explode_to_overlapping_chunks,
    with_preceding,
)
from spokewise.session import materialize


def _null_key_salt(df: DataFrame, key: str, time_bucket: Column) -> Column:
    """Salt the time bucket of null-key rows to avoid skew. They never match, so any task will do."""
    return when(col(key).isNull(), xxhash64(*df.columns)).otherwise(time_bucket)


def interval_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    left_time: str,
    right_time: str,
    reach: int,
    how: str = "inner",
    lateness: tuple[int, int] = (0, 0),
    lanes: int = 1,
) -> DataFrame:
    """Join each left row to the right rows with the same key from 0 to `reach` seconds before it.

    The join key includes a time bucket as wide as the interval, and each right row is replicated to
    the two buckets it can match. This spreads a hot key across buckets and only compares rows that
    are close in time. `how` is "inner" or "left". The two sides must share no column except `key`.

    For streams, `lateness` gives the left and right watermark delays in seconds. Spark evicts
    a row from state once no match can arrive within these delays.

    Spark splits skewed buckets automatically in batch, but not in streaming. There, `lanes` salts
    each bucket's left rows across that many tasks and replicates its right rows to all of them.
    """
    bucket_width = reach + 1
    left = left.withColumn(
        "_slot", _null_key_salt(left, key, floor_to(left_time, bucket_width))
    )
    right = explode_to_overlapping_chunks(
        right.dropna(subset=[key]), right_time, reach, bucket_width
    )
    right = right.withColumnsRenamed({key: "_key", "chunk_start": "_served"})
    # IS TRUE keeps Spark from trying to derive a state watermark from these plain integers.
    in_interval = f"({left_time} - {right_time} BETWEEN 0 AND {reach}) IS TRUE"
    condition = f"{key} = _key AND _slot = _served AND {in_interval}"
    if lanes > 1:
        left = left.withColumn("_lane", pmod(F.hash(*left.columns), lit(lanes)))
        right = right.withColumn("_any_lane", explode(lit(list(range(lanes)))))
        condition += " AND _lane = _any_lane"
    if left.isStreaming:
        left = left.withColumn("_left_at", event_time(left_time))
        left = left.withWatermark("_left_at", f"{lateness[0]} seconds 1 millisecond")
        right = right.withColumn("_right_at", event_time(right_time))
        right = right.withWatermark("_right_at", f"{lateness[1]} seconds 1 millisecond")
        condition += f" AND _left_at >= _right_at AND _left_at <= _right_at + INTERVAL {reach} SECONDS"
    else:
        # Use a sort-merge join: Spark badly underestimates the size of rows exploded from compressed text.
        right = right.hint("merge")
    joined = left.join(right, expr(condition), how)
    return joined.drop(
        "_key", "_slot", "_served", "_lane", "_any_lane", "_left_at", "_right_at"
    )


def as_of_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    time_col: str,
    tiebreakers: Sequence[str] = (),
) -> DataFrame:
    """Add a `partner` struct to each left row: the latest same-key right row at or before its time.

    Both sides are reduced to one row per key and second, the latest right row is forward-filled over
    those seconds, and left rows look up their match with an equi-join. No candidate pairs are
    generated, and the match may be arbitrarily old. `partner` is null if there is no match.
    """
    other_cols = [
        name for name in right.columns if name not in (key, time_col, *tiebreakers)
    ]
    packed_right = right.select(
        key, time_col, struct(time_col, *tiebreakers, *other_cols).alias("_offer")
    )
    combined = materialize(union_all([left, packed_right]))

    per_second = combined.dropna(subset=[key, time_col]).groupBy(time_col, key)
    per_second = per_second.agg(F.max("_offer").alias("_offer"))
    timeline = TimelineSpec([key], [time_col], floor_to(time_col, DAY))
    forward_filled = with_preceding(
        per_second, timeline, "_earlier", F.max, col("_offer")
    ).select(
        key,
        col(time_col).alias("_second"),
        coalesce("_offer", "_earlier").alias("partner"),
    )
    return (
        combined.filter("_offer IS NULL")
        .withColumn("_second", _null_key_salt(left, key, col(time_col)))
        .join(forward_filled.hint("merge"), [key, "_second"], "left")
        .select(*left.columns, "partner")
    )
