"""Lenient per-field parsing: invalid values become null without affecting other fields."""

from collections.abc import Mapping
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    from_json,
    posexplode_outer,
    struct,
    when,
    zip_with,
)

from spokewise.feeds.dialects import GBFS_STATIONS_PATH, GBFS_TIME_PATH
from spokewise.feeds.documents import (
    TYPED_PAYLOAD_COL,
    get_typed_field,
    get_nested_field,
    build_nested_schema,
    get_variant_field,
    with_typed_payload,
    with_variant_payload,
)
from spokewise.functions.json_values import as_boolean, as_integer, as_number, as_text
from spokewise.operators.shaping import with_pushdown_barrier
from spokewise.schemas import STATION_TYPES


def _cast_json_value(
    value: Column, key: str, sql_type: str, parent_json: Column
) -> Column:
    """Cast `value`, the `key` field of `parent_json`, to `sql_type`, or null if incompatible."""
    if sql_type == "string":
        return as_text(value, from_json(parent_json, f"{key} string")[key])
    if sql_type == "boolean":
        return as_boolean(value)
    return as_number(value) if sql_type == "double" else as_integer(value, sql_type)


@cache
def _extract_flat_columns() -> dict[str, Column]:
    raw_payload = col("raw_payload")
    return {
        key: coalesce(
            get_typed_field(key),
            _cast_json_value(get_variant_field(key), key, sql_type, raw_payload),
        )
        for key, sql_type in STATION_TYPES.items()
    }


def parse_flat(messages: DataFrame) -> DataFrame:
    """Add the nine station columns, parsed from each message's top-level keys.

    No rows are dropped. If a message is not a JSON object, all nine columns are null.
    """
    parsed_df = with_variant_payload(
        with_typed_payload(messages, STATION_TYPES), unless=TYPED_PAYLOAD_COL
    )
    return with_pushdown_barrier(parsed_df, **_extract_flat_columns()).select(
        *messages.columns, *STATION_TYPES
    )


def _parse_variant_entries(sql_types: Mapping[str, str]) -> Column:
    def cast_entry(entry: Column, entry_json: Column) -> Column:
        fields = (
            _cast_json_value(entry[key], key, sql_types[key], entry_json).alias(key)
            for key in sql_types
        )
        return when(entry.isNotNull(), struct(*fields))

    entries = get_variant_field(
        GBFS_STATIONS_PATH,
        f"array<{build_nested_schema(dict.fromkeys(sql_types, 'variant'))}>",
    )
    payload = from_json(
        "raw_payload", build_nested_schema({GBFS_STATIONS_PATH: "array<string>"})
    )
    return zip_with(entries, get_nested_field(payload, GBFS_STATIONS_PATH), cast_entry)


def explode_gbfs_stations(messages: DataFrame, *counts: str) -> DataFrame:
    """Explode GBFS messages into one row per station object, with the integer fields in `counts`.

    The other columns are `record_id`, `list_pos`, `station_id` and the payload's `last_updated`.
    """
    sql_types = {"station_id": "string", **dict.fromkeys(counts, "int")}
    types_by_path = {
        GBFS_TIME_PATH: "bigint",
        GBFS_STATIONS_PATH: f"array<{build_nested_schema(sql_types)}>",
    }
    parsed_df = with_variant_payload(
        with_typed_payload(messages, types_by_path), unless=TYPED_PAYLOAD_COL
    ).select(
        "record_id",
        coalesce(
            get_typed_field(GBFS_TIME_PATH),
            as_integer(get_variant_field(GBFS_TIME_PATH)),
        ).alias("last_updated"),
        coalesce(
            get_typed_field(GBFS_STATIONS_PATH), _parse_variant_entries(sql_types)
        ).alias("entries"),
    )
    return (
        parsed_df.select("*", posexplode_outer("entries").alias("list_pos", "entry"))
        .filter("entry IS NOT NULL")
        .select("record_id", "list_pos", "entry.*", "last_updated")
    )


def parse_status_counting_ebikes(messages: DataFrame) -> DataFrame:
    """Parse GBFS status messages into station rows, including e-bikes in `bikes_available`."""
    counts = ("num_bikes_available", "num_ebikes_available", "num_docks_available")
    return explode_gbfs_stations(
        messages, *counts, "is_renting", "is_returning"
    ).selectExpr(
        "record_id",
        "list_pos",
        "station_id",
        "try_add(num_bikes_available, num_ebikes_available) AS bikes_available",
        "num_docks_available AS docks_available",
        "is_renting = 1 AS is_renting",
        "is_returning = 1 AS is_returning",
        "last_updated",
    )
