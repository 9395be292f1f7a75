"""Parallel proportionate-fair (Pfair) block scheduling.

Block j of a source with weight w is released at slot floor(j / w) and is due before slot
ceil((j + 1) / w). Each slot is assigned the released block with the earliest deadline. This meets
every deadline, so after t slots each source's block count differs from w * t by less than one
(Baruah et al., 1996).

Each assignment depends on earlier slots only through the backlog of pending blocks, at most one
per source. The slots are therefore split into frames, and each frame is first scheduled assuming
an empty backlog. These outcomes can be merged without rescheduling, so a prefix scan over them
gives each frame's actual initial backlog. A second pass reschedules each frame with that backlog.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_except,
    array_position,
    array_repeat,
    call_function,
    col,
    collect_list,
    concat,
    element_at,
    flatten,
    get,
    greatest,
    lit,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from spokewise.llm.rows import let, int_divide
from spokewise.session import materialize

FRAME_SLOTS = 256
SCAN_WIDTH = 64

# Structs compare in field order, so the smallest block has the highest priority.
_BLOCK_TYPE = "struct<deadline:long,index:int,block:long,release:long>"
_FREE_SLOT = -1


def _multiply_divide(
    value: Column, multiplier: Column | int, divisor: Column | int, up: bool = False
) -> Column:
    """Compute value * multiplier / divisor, rounded down or `up`. The product may exceed a long."""
    value, multiplier, divisor = (
        lit(operand).cast("decimal(18)") for operand in (value, multiplier, divisor)
    )
    return call_function(
        "div", value * multiplier + (divisor - 1 if up else 0), divisor
    )


def _empty_blocks() -> Column:
    return array().cast(f"array<{_BLOCK_TYPE}>")


def _get_released_blocks(shares: Sequence[int], start: Column, end: Column) -> Column:
    """Return the blocks released in the slot range [`start`, `end`)."""
    total_shares = sum(shares)

    def get_source_blocks(share: Column, index: Column) -> Column:
        def build_block(block: Column) -> Column:
            deadline = _multiply_divide(block + 1, total_shares, share, up=True)
            return struct(
                deadline, index, block, _multiply_divide(block, total_shares, share)
            ).cast(_BLOCK_TYPE)

        start_block, end_block = (
            _multiply_divide(slot, share, total_shares, up=True)
            for slot in (start, end)
        )
        blocks = transform(sequence(start_block, end_block - 1), build_block)
        return when(start_block < end_block, blocks).otherwise(_empty_blocks())

    return flatten(transform(lit(list(shares)), get_source_blocks))


def _schedule_blocks(blocks: Column, start: Column, length: int) -> Column:
    """Schedule `length` slots from `start`, returning blocks `served` (null if idle) and `waiting`.

    In deadline order, each block is assigned the first free slot at or after its release. Every
    slot thus gets the highest-priority released block without scanning all pending blocks.
    """

    def schedule(sorted_blocks: Column) -> Column:
        block_indices = transform(sorted_blocks, lambda _, i: i)

        def assign_block(assignments: Column, block_index: Column) -> Column:
            offset = greatest(sorted_blocks[block_index].release - start, lit(0))

            def fill_slot(free_pos: Column) -> Column:
                before = F.slice(assignments, 1, offset + free_pos - 1)
                after = F.slice(assignments, offset + free_pos + 1, length)
                return when(
                    free_pos > 0, concat(before, array(block_index), after)
                ).otherwise(assignments)

            return let(
                array_position(F.slice(assignments, offset + 1, length), _FREE_SLOT),
                fill_slot,
            )

        def get_blocks(indices: Column) -> Column:
            return transform(indices, lambda i: get(sorted_blocks, i))

        def build_result(assignments: Column) -> Column:
            waiting = get_blocks(array_except(block_indices, assignments))
            return struct(
                get_blocks(assignments).alias("served"), waiting.alias("waiting")
            )

        return aggregate(
            block_indices,
            array_repeat(lit(_FREE_SLOT), length),
            assign_block,
            build_result,
        )

    return let(sort_array(blocks), schedule)


def _build_outcome(waiting: Column, early: Column, idle: Column) -> Column:
    """Build the outcome struct for a slot range scheduled with an empty initial backlog.

    It holds the blocks still `waiting`, the number of `idle` slots and the `early` blocks. Early
    blocks are scheduled but not yet due, and are the only ones a backlog could displace.
    """
    return struct(waiting.alias("waiting"), early.alias("early"), idle.alias("idle"))


def _filter_not_due(blocks: Column, end: Column) -> Column:
    return F.filter(blocks, lambda block: block.deadline > end)


def _merge_outcomes(left: Column, right: Column, end: Column) -> Column:
    """Merge the outcomes of two adjacent slot ranges, where `right` ends at `end` (exclusive).

    The backlog from `left` fills the idle slots of `right`. Each excess block defers the
    lowest-priority block among that backlog and the early blocks of `right`.
    """
    excess = size(left.waiting) - right.idle
    n_deferred = greatest(excess, lit(0))

    def split_candidates(candidates: Column) -> Column:
        served = concat(
            left.early, F.slice(candidates, n_deferred + 1, size(candidates))
        )
        waiting = concat(right.waiting, F.slice(candidates, 1, n_deferred))
        return _build_outcome(
            waiting, _filter_not_due(served, end), left.idle + n_deferred - excess
        )

    return let(
        sort_array(concat(left.waiting, right.early), asc=False), split_candidates
    )


def _prefix_scan(
    ranges_df: DataFrame, n_ranges: int, length: int, width: int
) -> DataFrame:
    """For each range (`stretch`) of `length` slots, merge every earlier `outcome` into `before`."""
    group = col("group")

    def append_prefix(acc: Column, outcome: Column) -> Column:
        end = (group * width + size(acc)) * length
        return array_append(acc, _merge_outcomes(element_at(acc, -1), outcome, end))

    outcomes = sort_array(collect_list(struct("stretch", "outcome"))).outcome
    grouped = ranges_df.groupBy(int_divide(col("stretch"), width).alias("group"))
    initial = array(_build_outcome(_empty_blocks(), _empty_blocks(), lit(0)))
    running_df = materialize(
        grouped.agg(aggregate(outcomes, initial, append_prefix).alias("running"))
    )

    exclusive_prefixes = F.slice("running", 1, size("running") - 1)
    local_prefixes_df = running_df.select(
        "group", posexplode(exclusive_prefixes).alias("place", "before")
    )
    range_id = (group * width + col("place")).alias("stretch")
    if n_ranges <= width:
        return local_prefixes_df.select(range_id, "before")
    totals_df = running_df.select(
        group.alias("stretch"), element_at("running", -1).alias("outcome")
    )
    group_prefixes_df = _prefix_scan(
        totals_df, -(-n_ranges // width), length * width, width
    ).toDF("group", "earlier")
    prefix = _merge_outcomes(col("earlier"), col("before"), range_id * length)
    return local_prefixes_df.join(group_prefixes_df, "group").select(
        range_id, prefix.alias("before")
    )


def pfair_schedule(
    spark: SparkSession,
    shares: Sequence[int],
    n_slots: int,
    frame_slots: int = FRAME_SLOTS,
    scan_width: int = SCAN_WIDTH,
) -> DataFrame:
    """Assign `n_slots` slots, earliest deadline first, to sources with positive integer `shares`.

    Returns one row per `slot` with the source's `index` and `block` number (all zero-based), and
    the block's `release` and `deadline`. Deadline ties are broken by lowest index.
    `frame_slots` and `scan_width` limit row size and do not affect the result.
    """
    if frame_slots < 1 or scan_width < 2:
        raise ValueError("frame_slots must be at least 1 and scan_width at least 2")
    frame_length = max(frame_slots, len(shares))
    n_frames = -(-n_slots // frame_length)
    start = col("stretch") * frame_length
    end = start + frame_length
    released = _get_released_blocks(shares, start, end)

    def summarise_frame(frame: Column) -> Column:
        idle = frame_length - size(array_compact(frame.served))
        return _build_outcome(frame.waiting, _filter_not_due(frame.served, end), idle)

    local_outcome = let(
        _schedule_blocks(released, start, frame_length), summarise_frame
    )
    frames_df = (
        spark.range(n_frames).toDF("stretch").withColumn("outcome", local_outcome)
    )
    backlogs_df = _prefix_scan(frames_df, n_frames, frame_length, scan_width)
    # Frame rows are small but compute-heavy, so stop Spark from coalescing partitions by size.
    backlogs_df = backlogs_df.repartition(
        spark.sparkContext.defaultParallelism, "stretch"
    )
    served = _schedule_blocks(
        concat("before.waiting", released), start, frame_length
    ).served
    exploded_df = backlogs_df.select(
        "stretch", posexplode(served).alias("place", "served")
    )
    schedule_df = exploded_df.select((start + col("place")).alias("slot"), "served.*")
    return schedule_df.filter(col("slot") < n_slots)
