"""Strictly typed accessors for JSON values stored as variants.

Spark's casts are lenient: "7" becomes 7 and true becomes 1. Feeds need strict typing, so each
accessor checks the JSON type first and returns null on a mismatch. A missing key is an SQL null
and a JSON null is a variant null, so the two can be distinguished.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    lit,
    map_from_arrays,
    schema_of_variant,
    substring,
    try_variant_get,
    when,
)

# Maps variant type name prefixes to JSON types.
_JSON_TYPES = {
    "STR": "string",
    "BIG": "number",
    "DEC": "number",
    "DOU": "number",
    "BOO": "boolean",
    "ARR": "array",
    "OBJ": "object",
    "VOI": "null",
}

# A serialized array, object, boolean or number. Numbers that overflow a double appear as "Infinity".
_NON_STRING_JSON_PATTERN = (
    r'\A(?:[\[{]|(?:true|false|-?[\d.]++(?:[eE][-+]?\d++)?|"?-?Infinity"?)\z)'
)


def type_tag(value: Column) -> Column:
    """Return the three-letter prefix of a variant's type name."""
    return substring(schema_of_variant(value), 1, 3)


def _cast(value: Column, sql_type: str) -> Column:
    return try_variant_get(value, "$", sql_type)


def json_type(tag: Column) -> Column:
    """Map a `type_tag` to "string", "number", "boolean", "array", "object" or "null"."""
    return map_from_arrays(lit(list(_JSON_TYPES)), lit(list(_JSON_TYPES.values())))[tag]


def has_type(value: Column, *json_types: str) -> Column:
    return type_tag(value).isin(
        [tag for tag, name in _JSON_TYPES.items() if name in json_types]
    )


def is_integer(value: Column) -> Column:
    """Check whether the value is a 64-bit integer written without a fraction or exponent."""
    return schema_of_variant(value) == "BIGINT"


def as_string(value: Column) -> Column:
    return when(has_type(value, "string"), _cast(value, "string"))


def unless_other_json(text: Column) -> Column:
    """Return a string read by `from_json`, or null if it may have been coerced from another type."""
    return when(~text.rlike(_NON_STRING_JSON_PATTERN), text)


def as_boolean(value: Column) -> Column:
    return when(has_type(value, "boolean"), _cast(value, "boolean"))


def as_integer(value: Column, sql_type: str = "bigint") -> Column:
    """Cast a JSON number with no fraction or exponent to `sql_type`, or null if it does not fit."""
    return when(is_integer(value), _cast(value, "bigint").try_cast(sql_type))


def as_number(value: Column, sql_type: str = "double") -> Column:
    """Cast any JSON number to `sql_type` if it fits; integer types truncate toward zero."""
    return when(has_type(value, "number"), _cast(value, sql_type))


def as_text(value: Column, source_text: Column) -> Column:
    """Return strings unchanged and any other value as compact JSON text.

    Variants sort keys and drop all-zero fractions, so objects, arrays and non-integer numbers are
    taken from `source_text`, which is evaluated only for those values.
    """
    is_lossless = has_type(value, "string", "boolean", "null") | is_integer(value)
    return when(is_lossless, _cast(value, "string")).when(
        value.isNotNull(), source_text
    )
