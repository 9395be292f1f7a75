"""Exact order statistics for groups of any size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, shiftright

BLOCK_BITS = 16


def lower_median(
    df: DataFrame, keys: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Return the lower median per key: the value at ascending rank ceil(n/2) of n non-null integers.

    To avoid a full sort, a histogram over blocks of 65,536 consecutive integers locates the block
    containing the median, and only that block's distinct values are sorted.
    """
    counts = (
        df.dropna(subset=[*keys, value_col])
        .groupBy(*keys, value_col)
        .agg(count("*").alias("_rows"))
        .withColumn("_block", shiftright(value_col, BLOCK_BITS))
    )
    key_window = Window.partitionBy(*keys)
    median_rank = shiftright(F.sum("_rows").over(key_window) + 1, 1)
    preceding_count = F.sum("_rows").over(key_window.orderBy("_block")) - col("_rows")
    median_blocks = (
        counts.groupBy(*keys, "_block")
        .agg(F.sum("_rows").alias("_rows"))
        .withColumn("_rank", median_rank - preceding_count)
        .filter("_rank BETWEEN 1 AND _rows")
        .drop("_rows")
    )
    return (
        counts.join(median_blocks, [*keys, "_block"])
        .withColumn("_reached", F.sum("_rows").over(key_window.orderBy(value_col)))
        .filter("_reached >= _rank AND _reached - _rows < _rank")
        .select(*keys, col(value_col).alias(output_col))
    )
