"""Stratified sharding: equal row counts per shard, preserving the corpus's source distribution.

Each source's shuffled rows are spaced evenly over the interval from 0 to 1. Sorting by this
fractional rank interleaves the sources proportionally, so any contiguous range, and hence any
shard, is a stratified sample of the corpus.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, pmod, xxhash64

from spokewise.llm.ordering import with_position
from spokewise.llm.rows import wrap_with_key, int_divide, unwrap_rows
from spokewise.llm.strata import shuffle_within_source

PHASES = 1 << 32


def assign_shards(
    docs: DataFrame,
    shards: int,
    seed: int = 0,
    source_col: str = "source",
    id_col: str = "doc_id",
) -> DataFrame:
    """Assign each row a `shard` and a `slot` within it, both numbered consecutively from 0.

    Shard row counts differ by at most one. With fewer rows than shards, some shards are empty.

    A null source is treated as a separate source. Null, empty and long texts pass through
    unchanged. Duplicate rows and rows with a duplicate or null id each get their own slot, in input
    order. Input columns named `shard` or `slot` are replaced. Empty input gives an empty result.
    """
    if shards < 1:
        raise ValueError("shards must be at least 1")
    keyed_df = wrap_with_key(docs, id_col)
    ranked = shuffle_within_source(keyed_df, source_col, id_col, seed)
    # Use a per-source phase offset, or all single-row sources would land in the same shard.
    phase = pmod(xxhash64(lit(seed), "source"), lit(PHASES)) / PHASES
    fractions = ranked.select(
        "key", ((col("rank") + phase) / col("size")).alias("fraction")
    )
    positions = with_position(fractions, ["fraction", "key"])

    total_rows = max(positions.count(), 1)
    shard = int_divide(col("position") * shards, total_rows)
    slot = col("position") - int_divide(shard * total_rows + (shards - 1), shards)
    assignments = positions.select(
        "key", shard.cast("int").alias("shard"), slot.alias("slot")
    )
    return unwrap_rows(keyed_df.join(assignments, "key"), "shard", "slot")


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write a new `shard=N` partition directory per shard, with file names sorting in slot order.

    A large shard is written by multiple tasks.
    """
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)
