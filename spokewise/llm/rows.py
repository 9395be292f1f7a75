"""Helpers that isolate input columns from an operator's internal columns."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    lit,
    monotonically_increasing_id,
    struct,
    transform,
)
from pyspark.sql.types import IntegralType

from spokewise.session import materialize


def column(name: str) -> Column:
    """Reference a column by its literal name, even if it contains dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def row_field(name: str) -> Column:
    """Reference an input column in a DataFrame returned by `wrap_with_key`."""
    return col("row")[name]


def wrap_with_key(df: DataFrame, id_col: str) -> DataFrame:
    """Wrap each row in a `row` struct and add a unique long `key`.

    Operators work on narrow tables and join their results back on this key. Unique, non-null
    integer ids are used directly. Otherwise the table is materialized with generated keys, so
    that rows with a duplicate or null id stay distinct and keep their key when a task is retried.
    """
    row = struct(*map(column, df.columns)).alias("row")
    ids = df.select(column(id_col).alias("id"))
    if isinstance(ids.schema["id"].dataType, IntegralType):
        if ids.groupBy("id").count().filter("id IS NULL OR count > 1").isEmpty():
            return df.select(column(id_col).cast("long").alias("key"), row)
    return materialize(df.select(monotonically_increasing_id().alias("key"), row))


def unwrap_rows(df: DataFrame, *result_cols: str) -> DataFrame:
    """Select the input columns, then `result_cols`, which replace columns of the same name."""
    replaced = {name.lower() for name in result_cols}
    input_cols = [
        name for name in df.schema["row"].dataType.names if name.lower() not in replaced
    ]
    return df.select(
        *(row_field(name).alias(name) for name in input_cols), *result_cols
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once for all its uses in `body`, which Spark does not do inside lambdas."""
    return transform(array(value), lambda x: body(x))[0]


def int_divide(dividend: Column, divisor: Column | int) -> Column:
    """Divide as integers, avoiding the precision loss of doubles."""
    return call_function("div", dividend.cast("long"), lit(divisor).cast("long"))
