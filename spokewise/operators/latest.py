"""Deduplicate to the latest row per key, in batch and streaming jobs."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, pmod, struct, xxhash64

from spokewise.functions.clock import WINDOW, floor_to

# Number of hash buckets. Caps every broadcast here at this many rows of at most two numbers each.
KEY_BUCKETS = 1 << 20


def _bucket(keys: Sequence[str]) -> Column:
    return pmod(xxhash64(*keys), lit(KEY_BUCKETS))


def latest(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return the row with the greatest `order_by` values for each key, with all its columns.

    Ties are broken by the remaining columns, so the result never depends on how rows were
    partitioned or batched. Partial aggregation means each task shuffles only one candidate per
    key, however hot the key is. `aggregates` are additional aggregates over all of a key's rows;
    one with the same name as an existing column replaces it.
    """
    other_cols = [
        name for name in rows.columns if name not in (*keys, *order_by, *aggregates)
    ]
    agg_exprs = [expr.alias(name) for name, expr in aggregates.items()]
    latest_rows = rows.groupBy(*keys).agg(
        F.max(struct(*order_by, *other_cols)).alias("_row"), *agg_exprs
    )
    return latest_rows.select(*keys, "_row.*", *aggregates)


def prune_older_rows(
    rows: DataFrame, keys: Sequence[str], time_col: str, cutoffs: DataFrame
) -> DataFrame:
    """Drop most rows older than their key's cutoff, `floor`, without shuffling `rows`.

    `cutoffs` must have a row for every key; a null cutoff keeps all rows. Keys are hashed into a
    fixed number of buckets, each using its minimum cutoff. This bounds the broadcast size and never
    drops a row at or above its cutoff. More keys only make the pruning less selective.
    """
    bucket = _bucket(keys)
    bucket_cutoffs = cutoffs.groupBy(bucket.alias("_bucket")).agg(
        F.expr("if(count(floor) = count(*), min(floor), NULL) AS _floor")
    )
    condition = (bucket == col("_bucket")) & F.expr(
        f"_floor IS NULL OR {time_col} >= _floor"
    )
    return rows.join(broadcast(bucket_cutoffs), condition, "left_semi")


def filter_latest_candidates(
    rows: DataFrame, keys: Sequence[str], time_col: str
) -> DataFrame:
    """Pre-filter to the few rows that may be the latest for their key.

    Selecting whole rows requires a sort, while the maximum time alone is a cheap hash aggregate over
    two columns. This scans `rows` twice, which pays off for stored tables with many rows per key.
    """
    return prune_older_rows(
        rows, keys, time_col, rows.groupBy(*keys).agg(F.max(time_col).alias("floor"))
    )


def merge_latest(
    existing: DataFrame,
    updates: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    **aggregates: Column,
) -> DataFrame:
    """Upsert `updates` into `existing`, which must have one row per key, keeping the `latest`.

    Only existing rows that share a key bucket with an update are shuffled. The rest, nearly
    all of a long history, pass through unchanged.
    """
    updated_buckets = broadcast(
        updates.select(_bucket(keys).alias("_bucket")).distinct()
    )
    same_bucket = _bucket(keys) == col("_bucket")
    candidates = existing.join(updated_buckets, same_bucket, "left_semi").unionByName(
        updates
    )
    unchanged = existing.join(updated_buckets, same_bucket, "left_anti")
    return unchanged.unionByName(latest(candidates, keys, order_by, **aggregates))


def latest_per_window(
    rows: DataFrame, order_by: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return each station's latest row per ten-minute `last_updated` window, with `window_start`."""
    windowed = rows.withColumn("window_start", floor_to("last_updated", WINDOW))
    return latest(windowed, ["window_start", "station_id"], order_by, **aggregates)
