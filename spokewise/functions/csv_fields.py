"""Split and cast CSV text stored in a column. Malformed values yield nulls, never errors."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    lit,
    regexp_extract_all,
    regexp_replace,
    split,
    transform,
    trim,
    when,
)

_QUOTED_TEXT_PATTERN = r'(?:[^"\\]++|\\["\\]?+)*+'
_FIELD_AFTER_COMMA_PATTERN = rf',((?:"{_QUOTED_TEXT_PATTERN})?+[^,]*+)'

_INTEGER_PATTERN = r"\A[+-]?[0-9]++\z"
_DECIMAL_PATTERN = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"
_TYPE_PATTERNS = {
    "int": _INTEGER_PATTERN,
    "bigint": _INTEGER_PATTERN,
    "double": _DECIMAL_PATTERN,
    "boolean": r"(?i)\A(?:true|false)\z",
}

# Ordered from narrowest to widest. A column is inferred as the widest type among its values.
INFERRED_TYPES = ("integer", "double", "string")


def split_lines(content: Column | str) -> Column:
    """Split file content on LF or CRLF, dropping lines that are empty or contain only spaces."""
    return F.filter(split(content, r"\r?\n"), lambda line: trim(line) != "")


def _unquote(field: Column) -> Column:
    unquoted = regexp_replace(field, rf'\A"({_QUOTED_TEXT_PATTERN})"?', "$1")
    unescaped = regexp_replace(unquoted, r'\\(["\\])', "$1")
    return when(field.startswith('"'), unescaped).otherwise(field)


def split_fields(line: Column) -> Column:
    """Split a line into unquoted, unescaped fields. An unclosed quote consumes the rest of the line."""
    raw_fields = regexp_extract_all(
        concat(lit(","), line), lit(_FIELD_AFTER_COMMA_PATTERN)
    )
    return when(line.contains('"'), transform(raw_fields, _unquote)).otherwise(
        split(line, ",")
    )


def cast_strict(text: Column, sql_type: str) -> Column:
    """Cast a field to `sql_type`, returning null unless it exactly matches that type's format."""
    if sql_type == "string":
        return text
    return when(text.rlike(_TYPE_PATTERNS[sql_type]), text.try_cast(sql_type))


def infer_type_index(text: Column) -> Column:
    """Return the index in `INFERRED_TYPES` of the narrowest type that can represent a field."""
    return (
        when(text.rlike(_INTEGER_PATTERN), 0)
        .when(text.rlike(_DECIMAL_PATTERN), 1)
        .when(text.isNotNull(), 2)
    )
