"""Strict JSON parsing of a string column, with a typed fast path and a variant fallback.

The fast path parses with an explicit schema and returns null on a mismatch. The fallback parses
any JSON into a variant, which distinguishes a missing key from a null and "7" from 7, at several
times the cost. Parsers try the fast path first and fall back only for messages it cannot handle.

Valid JSON is a single RFC 8259 value surrounded only by whitespace. Spark stops parsing after the
first value and would accept trailing text, so both paths wrap the text in an array and append a
sentinel containing its hash. The sentinel is the second element only if the text is one value.
"""

from collections import defaultdict
from collections.abc import Mapping
from functools import reduce
from operator import getitem

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    expr,
    from_json,
    lit,
    try_variant_get,
    xxhash64,
)

from spokewise.operators.shaping import with_pushdown_barrier
from spokewise.session import DUPLICATE_JSON_KEYS

TYPED_PAYLOAD_COL = "_declared"
VARIANT_PAYLOAD_COL = "_document"

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "damage",
}


def build_nested_schema(types_by_path: Mapping[str, str]) -> str:
    """Build a nested struct DDL string from a mapping of dotted paths to SQL types."""
    children = defaultdict(dict)
    for path, sql_type in types_by_path.items():
        key, _, subpath = path.partition(".")
        children[key][subpath] = sql_type
    fields = (
        f"`{key}`: {child.get('') or build_nested_schema(child)}"
        for key, child in children.items()
    )
    return f"struct<{', '.join(fields)}>"


def get_nested_field(struct: Column, path: str) -> Column:
    return reduce(getitem, path.split("."), struct)


def with_typed_payload(rows: DataFrame, types_by_path: Mapping[str, str]) -> DataFrame:
    """Parse `raw_payload` into a struct column with the given types, for `get_typed_field`.

    The struct is null unless the payload is valid JSON and all present values match those types.
    """
    checksum = xxhash64("raw_payload")
    wrapped_json = concat(
        lit('{"parts":['),
        "raw_payload",
        lit(',{"_seal":'),
        checksum.cast("string"),
        lit("}]}"),
    )
    schema = f"parts array<{build_nested_schema({**types_by_path, '_seal': 'bigint'})}>, damage string"
    is_valid = (
        "_read.damage IS NULL AND get(_read.parts, 1)._seal = xxhash64(raw_payload)"
    )
    parsed_df = with_pushdown_barrier(
        rows, _read=from_json(wrapped_json, schema, _STRICT_JSON_OPTIONS)
    )
    return parsed_df.withColumn(
        TYPED_PAYLOAD_COL, expr(f"if({is_valid}, _read.parts[0], NULL)")
    )


def get_typed_field(path: str) -> Column:
    return col(f"{TYPED_PAYLOAD_COL}.{path}")


def with_variant_payload(
    rows: DataFrame, text: str = "raw_payload", unless: str = ""
) -> DataFrame:
    """Parse the `text` column into a variant for `get_variant_field` and `is_valid_json`.

    Parsing is skipped for rows where the `unless` column is not null.

    Duplicate keys resolve to the last value. Spark supports this only through a session setting,
    read at execution time. `build_session` enables it; it is also set here for other sessions.
    """
    rows.sparkSession.conf.set(DUPLICATE_JSON_KEYS, "true")
    parse_expr = (
        f"try_parse_json(concat('[', {text}, ',', string(xxhash64({text})), ']'))"
    )
    if unless:
        parse_expr = f"if({unless} IS NULL, {parse_expr}, NULL)"
    is_valid = f"try_variant_get(_sealed, '$[1]', 'bigint') = xxhash64({text})"
    parsed_df = with_pushdown_barrier(rows, _sealed=expr(parse_expr))
    return parsed_df.withColumn(
        VARIANT_PAYLOAD_COL, expr(f"if({is_valid}, _sealed, NULL)")
    )


def is_valid_json() -> Column:
    return col(VARIANT_PAYLOAD_COL).isNotNull()


def get_variant_field(path: str, shape: str = "variant") -> Column:
    """Extract the value at a dotted path and cast it to the SQL type `shape`.

    Returns null if the path is missing, the cast fails, or the payload is invalid JSON.
    """
    return try_variant_get(VARIANT_PAYLOAD_COL, f"$[0].{path}", shape)
