"""Strict parsing: each message yields either all of its stations or a rejection reason.

Most messages have every field in its expected type and are accepted by the fast path. The fast
path never rejects a message: anything it cannot accept is validated by the fallback path.
"""

from collections.abc import Callable, Iterable, Mapping
from functools import cache, reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    forall,
    isnotnull,
    isnull,
    lit,
    posexplode,
    struct,
    transform,
    when,
)

from spokewise.feeds.dialects import Dialect, FieldType, Parser
from spokewise.feeds.documents import (
    get_typed_field,
    get_nested_field,
    is_valid_json,
    build_nested_schema,
    get_variant_field,
    with_typed_payload,
    with_variant_payload,
)
from spokewise.functions.json_values import as_string, has_type
from spokewise.operators.shaping import with_pushdown_barrier

PRODUCER_ID_PATH = "metadata.producer_id"


def _all(conditions: Iterable[Column]) -> Column:
    return reduce(and_, conditions, lit(True))


def _has_inner_objects(entry: Column, dialect: Dialect) -> Column:
    return _all(entry[key].isNotNull() for key in dialect.inner_objects)


def _station_list_schema(
    dialect: Dialect, leaf_type: Callable[[FieldType], str]
) -> str:
    """Return the schema of the station list, pruned to the fields that are read."""
    leaf_types = {
        path: leaf_type(field_type) for path, field_type in dialect.per_station.values()
    }
    return f"array<{build_nested_schema(leaf_types)}>"


def _build_station_struct(parser: Parser, values: Mapping[str, Column]) -> Column:
    return struct(*(values[name].alias(name) for name in parser.columns))


def _fast_path_types(parser: Parser) -> dict[str, str]:
    leaf_types = {} if None in parser.dialects else {PRODUCER_ID_PATH: "string"}
    for dialect in parser.dialects.values():
        leaf_types[dialect.stations] = _station_list_schema(
            dialect, lambda field_type: field_type.usual_type
        )
        leaf_types |= {
            path: field_type.usual_type
            for path, field_type in dialect.per_message.values()
        }
    return leaf_types


def _fast_path_stations(
    parser: Parser, producer: str | None, dialect: Dialect
) -> Column:
    def parse_station(entry: Column) -> Column:
        values = {}
        for name, (path, field_type) in dialect.per_message.items():
            values[name] = field_type.read_usual(get_typed_field(path))
        for name, (path, field_type) in dialect.per_station.items():
            values[name] = field_type.read_usual(get_nested_field(entry, path))
        return when(
            _has_inner_objects(entry, dialect), _build_station_struct(parser, values)
        )

    stations = transform(get_typed_field(dialect.stations), parse_station)
    return (
        stations
        if producer is None
        else when(get_typed_field(PRODUCER_ID_PATH) == producer, stations)
    )


@cache
def _fast_path_projections(parser: Parser) -> tuple[dict[str, Column], ...]:
    """Return two projections that derive `_usual` (the stations, or null) from the typed payload."""
    candidates = coalesce(
        *(_fast_path_stations(parser, *item) for item in parser.dialects.items())
    )
    has_all_fields = " AND ".join(
        f"station.{name} IS NOT NULL" for name in parser.columns
    )
    is_valid = f"array_size(_candidates) > 0 AND forall(_candidates, station -> {has_all_fields})"
    return {"_candidates": candidates}, {
        "_usual": expr(f"if({is_valid}, _candidates, NULL)")
    }


def _fallback_stations(
    parser: Parser, dialect: Dialect, entries: Column, message_values: Column
) -> Column:
    def parse_station(entry: Column) -> Column:
        values = {name: message_values[name] for name in dialect.per_message}
        for name, (path, field_type) in dialect.per_station.items():
            values[name] = field_type.read(get_nested_field(entry, path))
        return _build_station_struct(parser, values)

    return transform(entries, parse_station)


def _is_valid_message(
    dialect: Dialect, entries: Column, message_values: Column, stations: Column
) -> Column:
    def has_required_fields(
        values: Column, fields: Mapping[str, tuple[str, FieldType]]
    ) -> Column:
        required = (
            name for name, (_, field_type) in fields.items() if not field_type.nullable
        )
        return _all(values[name].isNotNull() for name in required)

    def is_well_formed(entry: Column) -> Column:
        """Check what parsed values cannot show: nested objects exist and null strings were JSON nulls."""
        nullable_paths = (
            path
            for path, field_type in dialect.per_station.values()
            if field_type.nullable
        )
        has_valid_types = _all(
            has_type(get_nested_field(entry, path), "string", "null")
            for path in nullable_paths
        )
        return _has_inner_objects(entry, dialect) & has_valid_types

    return (
        has_required_fields(message_values, dialect.per_message)
        & forall(
            stations, lambda station: has_required_fields(station, dialect.per_station)
        )
        & forall(entries, is_well_formed)
    )


@cache
def _fallback_projections(parser: Parser) -> tuple[dict[str, Column], ...]:
    """Return three projections that derive `_reason` and `_stations` from the variant payload.

    Each projection reuses the previous one's columns to avoid recomputation. For messages from
    other producers, a dialect's columns short-circuit to null.
    """
    reason = when(isnotnull("_usual"), None)
    reason = reason.when(expr("raw_payload IS NULL OR raw_payload = ''"), "empty")
    reason = reason.when(~is_valid_json(), "not_json")
    extracted_cols, parsed_cols = {}, {}
    for index, (producer, dialect) in enumerate(parser.dialects.items()):
        entries_col = f"_entries{index}"
        shared_col = f"_shared{index}"
        stations_col = f"_stations{index}"
        matches_producer = (
            lit(True)
            if producer is None
            else as_string(get_variant_field(PRODUCER_ID_PATH)) == producer
        )
        station_list = get_variant_field(
            dialect.stations, _station_list_schema(dialect, lambda _: "variant")
        )
        fields = dialect.per_message.items()
        extracted_cols[entries_col] = when(matches_producer, station_list)
        extracted_cols[shared_col] = struct(
            *(
                field_type.read(get_variant_field(path)).alias(name)
                for name, (path, field_type) in fields
            )
        )
        parsed_cols[stations_col] = _fallback_stations(
            parser, dialect, col(entries_col), col(shared_col)
        )
        is_valid = _is_valid_message(
            dialect, col(entries_col), col(shared_col), col(stations_col)
        )
        dialect_reason = when(isnull(entries_col), "no_station_list").when(
            is_valid, None
        )
        reason = reason.when(matches_producer, dialect_reason.otherwise("bad_field"))
    result_cols = {
        "_reason": reason.otherwise("unknown_producer"),
        "_stations": coalesce("_usual", *parsed_cols),
    }
    return extracted_cols, parsed_cols, result_cols


def _apply_projections(
    rows: DataFrame, projections: Iterable[Mapping[str, Column]]
) -> DataFrame:
    return reduce(lambda df, projection: df.withColumns(projection), projections, rows)


def parse_messages(
    messages: DataFrame, parser: Parser, **extra_paths: str
) -> DataFrame:
    """Parse each message into either a `stations` array of structs or a rejection `reason`.

    The reason is the first that applies of empty, not_json, unknown_producer, no_station_list and
    bad_field. `extra_paths` maps column names to additional paths, extracted as variants from the
    same parse. Requires no shuffle and supports both batch and streaming DataFrames.
    """
    leaf_types = _fast_path_types(parser) | dict.fromkeys(
        extra_paths.values(), "variant"
    )
    rows = _apply_projections(
        with_typed_payload(messages, leaf_types), _fast_path_projections(parser)
    )
    rows = _apply_projections(
        with_variant_payload(rows, unless="_usual"), _fallback_projections(parser)
    )
    rows = with_pushdown_barrier(
        rows,
        reason=col("_reason"),
        stations=expr("if(_reason IS NULL, _stations, NULL)"),
        **{
            name: coalesce(get_typed_field(path), get_variant_field(path))
            for name, path in extra_paths.items()
        },
    )
    return rows.select(*messages.columns, "reason", "stations", *extra_paths)


def station_rows(parsed: DataFrame, *carried: str) -> DataFrame:
    """Explode accepted messages into one row per station, with `list_pos` and the `carried` columns."""
    exploded = parsed.select(
        *carried, posexplode("stations").alias("list_pos", "station")
    )
    return exploded.select(*carried, "list_pos", "station.*")


def rejects(parsed: DataFrame) -> DataFrame:
    """Return the rejected messages with their reason and raw payload."""
    return parsed.filter("reason IS NOT NULL").select(
        "feed", "record_id", "reason", "raw_payload"
    )


def clear_accepted_payloads(parsed: DataFrame) -> DataFrame:
    """Set `raw_payload` to null for accepted messages; only rejected payloads need to be stored."""
    return parsed.withColumn(
        "raw_payload", expr("if(reason IS NULL, NULL, raw_payload)")
    )
