"""Global row numbers and prefix sums without moving all rows to a single partition.

Rows are range-partitioned, sorted and materialized. Each partition numbers its rows locally, and
partition totals provide the offsets. Sort keys must be unique so task retries are deterministic.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, lit, spark_partition_id

from spokewise.operators.shaping import row_index_in_partition
from spokewise.session import materialize


def _range_partition_and_sort(df: DataFrame, order_cols: Sequence[str]) -> DataFrame:
    sorted_df = df.repartitionByRange(*order_cols).sortWithinPartitions(*order_cols)
    return materialize(
        sorted_df.withColumns(
            {"_range": spark_partition_id(), "_before": row_index_in_partition()}
        )
    )


def _add_partition_offsets(
    sorted_df: DataFrame, value: Column, local_offset: Column, output_col: str
) -> DataFrame:
    totals_df = sorted_df.groupBy("_range").agg(F.sum(value).alias("total"))
    partition_offset = F.sum("total").over(Window.orderBy("_range")) - col("total")
    # Safe to broadcast: one row per shuffle partition, regardless of input size.
    offsets_df = broadcast(totals_df.select("_range", partition_offset.alias("_start")))
    result_df = sorted_df.join(offsets_df, "_range").withColumn(
        output_col, col("_start") + local_offset
    )
    return result_df.drop("_range", "_before", "_start")


def with_position(df: DataFrame, order_cols: Sequence[str]) -> DataFrame:
    """Add `position`, the zero-based global row number."""
    return _add_partition_offsets(
        _range_partition_and_sort(df, order_cols), lit(1), col("_before"), "position"
    )


def with_prefix_sum(
    df: DataFrame, order_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Add `total_before`, the exclusive prefix sum of `value_col`."""
    running_total = F.sum(value_col).over(
        Window.partitionBy("_range").orderBy("_before")
    )
    sorted_df = _range_partition_and_sort(df, order_cols)
    return _add_partition_offsets(
        sorted_df, col(value_col), running_total - col(value_col), "total_before"
    )


def with_rank(df: DataFrame, group_col: str, order_cols: Sequence[str]) -> DataFrame:
    """Add the zero-based `rank` within each group and the group's `size`. Nulls form one group.

    Large groups span multiple partitions, so they are ranked in parallel.
    """
    numbered_df = with_position(df, [group_col, *order_cols])
    group_stats_df = numbered_df.groupBy(col(group_col).alias("_group")).agg(
        F.min("position").alias("_first"), count("*").alias("size")
    )
    return (
        numbered_df.join(
            materialize(group_stats_df), col(group_col).eqNullSafe(col("_group"))
        )
        .withColumn("rank", col("position") - col("_first"))
        .drop("position", "_group", "_first")
    )
