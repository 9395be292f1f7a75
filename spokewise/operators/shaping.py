"""Small DataFrame helpers for building query plans."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, inline, monotonically_increasing_id, struct


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def row_index_in_partition() -> Column:
    """Return a row's 0-based index in its partition: the low 33 bits of Spark's monotonic id."""
    return monotonically_increasing_id() % (1 << 33)


def with_pushdown_barrier(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns, blocking predicate pushdown so later filters do not recompute them.

    Catalyst pushes a filter through a projection by inlining the projected expression, which
    would parse a message once per reference. Filters on a generator's output are not pushed down.
    """
    values = struct(*(column.alias(name) for name, column in columns.items()))
    return rows.select("*", inline(array(values)))
