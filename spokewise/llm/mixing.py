"""Mix sources to target weights using proportionate-fair (Pfair) scheduling.

The mix is a sequence of slots, each holding one block of rows from one source. The schedule
assigns a block to each slot, and rows are ranked within each source in seeded random order.
Joining on source and rank then assigns rows to their output positions.
"""

import math
from collections.abc import Mapping
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, sequence, struct

from spokewise.llm.pfair import pfair_schedule
from spokewise.llm.rows import column, wrap_with_key, int_divide, unwrap_rows
from spokewise.llm.strata import shuffle_within_source
from spokewise.session import materialize

# Limits the number of weights, since every task holds all of them.
MAX_SOURCES = 10_000
# Weights are accurate to 1 / WEIGHT_RESOLUTION, which is less than one row of any corpus.
WEIGHT_RESOLUTION = 10**15

Source = str | None


def count_rows_by_source(
    docs: DataFrame, source_col: str = "source"
) -> dict[Source, int]:
    """Count rows per source. Raises ValueError if there are more than `MAX_SOURCES` sources."""
    counts_df = docs.groupBy(column(source_col).cast("string").alias("source")).count()
    row_counts = dict(counts_df.take(MAX_SOURCES + 1))
    if len(row_counts) > MAX_SOURCES:
        raise ValueError(
            f"cannot mix more than {MAX_SOURCES} sources; group them first"
        )
    return row_counts


def tempered_weights(
    row_counts: Mapping[Source, int], exponent: float = 0.5
) -> dict[Source, float]:
    """Return weights that upsample small sources: `exponent` 1 is proportional and 0 is uniform."""
    return {source: count**exponent for source, count in row_counts.items()}


def capped_weights(
    row_counts: Mapping[Source, int], factor: float = 2.0
) -> dict[Source, int]:
    """Return weights proportional to source size, capped at `factor` times the average size.

    The average uses an effective source count: one for the largest, plus the other sources' total
    rows divided by their row-weighted mean size. A long tail of tiny sources barely affects it.

    The weights are row counts: a mix whose length is their sum has that many rows per source.
    """
    other_counts = sorted(row_counts.values())[:-1]
    sum_of_squares = sum(count**2 for count in other_counts)
    n_sources = 1 + math.ceil(Fraction(sum(other_counts) ** 2, sum_of_squares or 1))
    cap = math.ceil(factor * sum(row_counts.values()) / n_sources)
    return {source: min(count, cap) for source, count in row_counts.items()}


def to_integer_shares(weights: Mapping[Source, float]) -> dict[Source, int]:
    """Convert the positive weights to proportional integer shares, sorted by source."""
    if not all(0 <= weight < math.inf for weight in weights.values()):
        raise ValueError("weights must be finite and not negative")
    sources = sorted(weights, key=lambda source: (source is not None, source))
    # Parse from a string so that 0.3 is exactly 3/10 rather than the nearest binary fraction.
    exact_weights = {
        source: Fraction(str(weights[source])) for source in sources if weights[source]
    }
    if not exact_weights:
        return {}
    denominator = math.lcm(*(weight.denominator for weight in exact_weights.values()))
    scale = min(denominator, WEIGHT_RESOLUTION / sum(exact_weights.values()))
    shares = {
        source: math.ceil(weight * scale) for source, weight in exact_weights.items()
    }
    divisor = math.gcd(*shares.values())
    return {source: share // divisor for source, share in shares.items()}


def _plan_draws(
    spark: SparkSession,
    shares: Mapping[Source, int],
    row_counts: Mapping[Source, int],
    total_rows: int,
    block_rows: int,
) -> DataFrame:
    """Map each output position to the `source` and `rank` of the row to draw."""
    source_index = col("index")
    total_shares = sum(shares.values())
    schedule_df = pfair_schedule(
        spark, list(shares.values()), -(-total_rows // block_rows)
    )
    exploded_df = schedule_df.withColumn(
        "place", explode(sequence(lit(0), lit(block_rows - 1)))
    )
    source_size = lit([row_counts[source] for source in shares]).cast("array<long>")[
        source_index
    ]
    draw_index = col("block") * block_rows + col("place")
    draws_df = exploded_df.select(
        lit(list(shares)).cast("array<string>")[source_index].alias("source"),
        (draw_index % source_size).alias("rank"),
        (col("slot") * block_rows + col("place")).alias("position"),
        "slot",
        "release",
        "deadline",
        int_divide(draw_index, source_size).alias("epoch"),
        lit([share / total_shares for share in shares.values()])[source_index].alias(
            "weight"
        ),
    )
    return materialize(draws_df.filter(col("position") < total_rows))


def _plan_draws_without_replacement(
    spark: SparkSession,
    shares: Mapping[Source, int],
    row_counts: Mapping[Source, int],
    block_rows: int,
) -> DataFrame:
    """Plan draws, stopping just before any source would repeat a row."""
    total_shares = sum(shares.values())
    max_slot = min(
        (row_counts[name] // block_rows + 1) * total_shares // share
        for name, share in shares.items()
    )
    draws_df = _plan_draws(
        spark, shares, row_counts, (max_slot + 1) * block_rows, block_rows
    )
    first_repeat = draws_df.filter("epoch > 0").agg(F.min("position")).first()[0]
    return draws_df.filter(col("position") < first_repeat)


def mix_sources(
    docs: DataFrame,
    weights: Mapping[Source, float],
    total_rows: int | None = None,
    block_rows: int = 1,
    seed: int = 0,
    source_col: str = "source",
    id_col: str = "doc_id",
) -> DataFrame:
    """Interleave sources so that every prefix of the mix matches `weights` to within one block.

    Rows are drawn from each source in seeded random order. The mix has `total_rows` rows, and an
    exhausted source starts a new epoch. Without `total_rows`, the mix ends before any row repeats.

    Returns the drawn rows with their `position` (consecutive from 0), their block's `slot`,
    `release` and `deadline`, the `epoch` (number of earlier draws of the row) and the source's
    normalised `weight`. These overwrite input columns with the same names.

    Null sources use the weight under the key None. Sources without a weight are excluded, and the
    weights of empty sources are redistributed. Deadline ties are broken by source name. Duplicate
    rows and rows with duplicate or null ids are treated as distinct, and text is passed through
    unchanged. The result is empty if no rows have a positive weight.
    """
    if block_rows < 1 or (total_rows or 0) < 0:
        raise ValueError(
            "block_rows must be positive and total_rows must not be negative"
        )
    source = column(source_col).cast("string")
    source_names = [name for name in weights if name is not None]
    row_counts = count_rows_by_source(
        docs.filter(source.isin(source_names) | source.isNull()), source_col
    )
    shares = to_integer_shares(
        {name: weight for name, weight in weights.items() if name in row_counts}
    )
    if not shares:
        shares, row_counts, total_rows = {None: 1}, {None: 1}, 0
    if total_rows is None:
        draws_df = _plan_draws_without_replacement(
            docs.sparkSession, shares, row_counts, block_rows
        )
    else:
        draws_df = _plan_draws(
            docs.sparkSession, shares, row_counts, total_rows, block_rows
        )

    keyed_df = wrap_with_key(docs, id_col)
    ranked_df = shuffle_within_source(keyed_df, source_col, id_col, seed)
    join_key = struct("source", "rank").alias("place")
    mixed_df = (
        draws_df.select("*", join_key)
        .join(ranked_df.select("key", join_key), "place")
        .join(keyed_df, "key")
    )
    return unwrap_rows(
        mixed_df, "position", "slot", "release", "deadline", "epoch", "weight"
    )
