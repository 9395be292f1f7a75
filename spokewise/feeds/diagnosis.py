"""Identify the invalid fields in messages rejected as `bad_field`."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    concat,
    flatten,
    inline_outer,
    is_variant_null,
    lit,
    struct,
    to_json,
    transform,
    try_variant_get,
    when,
)

from spokewise.feeds.dialects import Dialect, FieldType, Parser
from spokewise.feeds.documents import get_variant_field, with_variant_payload
from spokewise.feeds.strict import PRODUCER_ID_PATH
from spokewise.functions.json_values import as_string, has_type


def _field_violation(
    path: str, value: Column, is_valid: Column, list_pos: Column
) -> Column:
    violation = struct(
        list_pos.alias("list_pos"), lit(path).alias("field"), value.alias("found")
    )
    return when(is_valid, None).otherwise(violation)


def _is_valid_value(field_type: FieldType, value: Column) -> Column:
    is_parseable = field_type.read(value).isNotNull()
    return (
        is_parseable | is_variant_null(value) if field_type.nullable else is_parseable
    )


def _message_violations(fields: Mapping[str, tuple[str, FieldType]]) -> Column:
    null_pos = lit(None).cast("int")
    values = (
        (path, field_type, get_variant_field(path))
        for path, field_type in fields.values()
    )
    return array(
        *(
            _field_violation(path, v, _is_valid_value(field_type, v), null_pos)
            for path, field_type, v in values
        )
    )


def _station_violations(dialect: Dialect) -> Column:
    def validate_entry(entry: Column, list_pos: Column) -> Column:
        violations = []
        for key in dialect.inner_objects:
            value = try_variant_get(entry, f"$.{key}", "variant")
            violations.append(
                _field_violation(key, value, has_type(value, "object"), list_pos)
            )
        for path, field_type in dialect.per_station.values():
            value = try_variant_get(entry, f"$.{path}", "variant")
            violations.append(
                _field_violation(
                    path, value, _is_valid_value(field_type, value), list_pos
                )
            )
        return array(*violations)

    return flatten(
        transform(get_variant_field(dialect.stations, "array<variant>"), validate_entry)
    )


def find_invalid_fields(messages: DataFrame, parser: Parser) -> DataFrame:
    """Return one row per value that `parser` rejects, with `list_pos`, `field` and `found`.

    `found` is the value as JSON text, or null if it is missing. `list_pos` is null for
    message-level fields. This always uses the slower variant parsing, so pass only rejects.
    """
    producer_id = as_string(get_variant_field(PRODUCER_ID_PATH))
    violations = []
    for producer, dialect in parser.dialects.items():
        dialect_violations = concat(
            _message_violations(dialect.per_message), _station_violations(dialect)
        )
        violations.append(
            dialect_violations
            if producer is None
            else when(producer_id == producer, dialect_violations)
        )
    passthrough_cols = [name for name in messages.columns if name != "raw_payload"]
    return (
        with_variant_payload(messages)
        .select(*passthrough_cols, inline_outer(array_compact(coalesce(*violations))))
        .filter("field IS NOT NULL")
        .withColumn("found", to_json("found"))
    )
