"""Helpers for comparing DataFrames with each other and with DuckDB results as multisets of rows."""

import math
from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa

from spokewise.sources.tables import TABLES, table_path


def connect_duckdb(data_dir) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = Path(table_path(data_dir, name))
        if path.exists():
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(name)
    return connection


def _normalize_value(value):
    """Round doubles to 40 bits of precision, since the lowest bits depend on summation order."""
    if not isinstance(value, float):
        return value
    if not math.isfinite(value):
        return repr(value)
    mantissa, exponent = math.frexp(value)
    return math.ldexp(round(mantissa * 2**40), exponent - 40)


def to_multiset(table: pa.Table) -> Counter:
    columns = (map(_normalize_value, column.to_pylist()) for column in table.columns)
    return Counter(zip(*columns))


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    actual_rows = to_multiset(actual)
    expected_rows = to_multiset(expected)
    surplus = list(actual_rows - expected_rows)
    missing = list(expected_rows - actual_rows)
    assert (
        not surplus and not missing
    ), f"{len(surplus)} surplus rows {surplus[:3]}, {len(missing)} missing rows {missing[:3]}"


def fetch_dicts(connection: duckdb.DuckDBPyConnection, sql: str) -> list[dict]:
    return connection.sql(sql).to_arrow_table().to_pylist()


def sorted_rows(df, *columns) -> list[tuple]:
    """Collect rows as sorted tuples with nulls first, optionally selecting only `columns`."""
    rows = (df.select(*columns) if columns else df).collect()
    return sorted(map(tuple, rows), key=lambda row: [(v is not None, v) for v in row])
