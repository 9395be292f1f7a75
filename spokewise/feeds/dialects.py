"""JSON paths and field types of the station columns in each feed dialect."""

import math
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import is_variant_null, when

from spokewise.functions.clock import instant_seconds
from spokewise.functions.json_values import as_number, as_string, unless_other_json

# Producer IDs that pollers set in the message envelope.
STATUS_PRODUCER = "producer_station_status"
INFORMATION_PRODUCER = "producer_station_information"
COAST_PRODUCER = "producer_station-coast"
INLAND_PRODUCER = "producer_station-inland"

# JSON paths to the GBFS timestamp and to the station arrays in GBFS and city-network payloads.
GBFS_TIME_PATH = "payload.last_updated"
GBFS_STATIONS_PATH = "payload.data.stations"
NETWORK_STATIONS_PATH = "payload.network.stations"


@dataclass(frozen=True)
class FieldType:
    """Parsing rules for a JSON value.

    `read` parses any variant value and returns null if it is missing or invalid.
    `read_usual` is the fast path: it takes a value of the SQL type `usual_type` and returns null
    if the value is invalid or ambiguous.
    """

    read: Callable[[Column], Column]
    usual_type: str
    read_usual: Callable[[Column], Column] = lambda value: value
    nullable: bool = False


def _parse_number(value: Column, sql_type: str) -> Column:
    """Parse a number. Feeds send JSON null for unknown numbers, which is treated as zero."""
    return as_number(value, sql_type).when(is_variant_null(value), 0)


def _finite_or_null(number: Column) -> Column:
    return when(F.abs(number) < math.inf, number)


def _parse_flag(value: Column) -> Column:
    return _parse_number(value, "double") == 1


def _parse_flag_default_true(value: Column) -> Column:
    return value.isNull() | _parse_flag(value)


# Both accept any string. NUMERIC_TEXT is for strings that usually look numeric, such as "83".
TEXT = FieldType(as_string, "string", unless_other_json, nullable=True)
NUMERIC_TEXT = FieldType(as_string, "variant", as_string, nullable=True)
COUNT = FieldType(lambda value: _parse_number(value, "int"), "int")
SECONDS = FieldType(lambda value: _parse_number(value, "bigint"), "bigint")
COORDINATE = FieldType(
    lambda value: _finite_or_null(_parse_number(value, "double")),
    "double",
    _finite_or_null,
)
INSTANT = FieldType(
    lambda value: instant_seconds(as_string(value)), "string", instant_seconds
)
FLAG = FieldType(_parse_flag, "int", lambda value: value == 1)
FLAG_DEFAULT_TRUE = FieldType(
    _parse_flag_default_true, "variant", _parse_flag_default_true
)


@dataclass(frozen=True, eq=False)
class Dialect:
    """A payload format: the path to its station array, and a path and field type per column.

    Paths in `per_station` are relative to an array element and support one level of nesting.
    Paths in `per_message` are relative to the message root and apply to all of its stations.
    """

    stations: str
    per_station: Mapping[str, tuple[str, FieldType]]
    per_message: Mapping[str, tuple[str, FieldType]] = field(default_factory=dict)

    @property
    def inner_objects(self) -> list[str]:
        """Keys of the nested objects required in every station entry."""
        return sorted(
            {path.split(".")[0] for path, _ in self.per_station.values() if "." in path}
        )


@dataclass(frozen=True, eq=False)
class Parser:
    """A feed's output columns and dialects by producer ID. A None key matches any ID or no ID."""

    columns: tuple[str, ...]
    dialects: Mapping[str | None, Dialect]


_GBFS_MESSAGE_FIELDS = {"last_updated": (GBFS_TIME_PATH, SECONDS)}

_GBFS_STATUS_FIELDS = {
    "station_id": ("station_id", NUMERIC_TEXT),
    "bikes_available": ("num_bikes_available", COUNT),
    "docks_available": ("num_docks_available", COUNT),
    "is_renting": ("is_renting", FLAG),
    "is_returning": ("is_returning", FLAG),
}

_GBFS_INFORMATION_FIELDS = {
    "station_id": ("station_id", NUMERIC_TEXT),
    "name": ("name", TEXT),
    "latitude": ("lat", COORDINATE),
    "longitude": ("lon", COORDINATE),
}

_NETWORK_STATUS_FIELDS = {
    "bikes_available": ("free_bikes", COUNT),
    "docks_available": ("empty_slots", COUNT),
    "is_renting": ("extra.renting", FLAG),
    "is_returning": ("extra.returning", FLAG),
    "last_updated": ("timestamp", INSTANT),
    "station_id": ("id", TEXT),
}

_NETWORK_INFORMATION_FIELDS = {
    "station_id": ("id", TEXT),
    "name": ("name", TEXT),
    "latitude": ("latitude", COORDINATE),
    "longitude": ("longitude", COORDINATE),
    "last_updated": ("timestamp", INSTANT),
}

_NETWORK_STATION_FIELDS = {
    **_NETWORK_STATUS_FIELDS,
    **_NETWORK_INFORMATION_FIELDS,
    "is_renting": ("extra.renting", FLAG_DEFAULT_TRUE),
    "is_returning": ("extra.returning", FLAG_DEFAULT_TRUE),
}

STATUS = Parser(
    columns=tuple(_NETWORK_STATUS_FIELDS),
    dialects={
        STATUS_PRODUCER: Dialect(
            GBFS_STATIONS_PATH, _GBFS_STATUS_FIELDS, _GBFS_MESSAGE_FIELDS
        ),
        COAST_PRODUCER: Dialect(NETWORK_STATIONS_PATH, _NETWORK_STATUS_FIELDS),
    },
)

INFORMATION = Parser(
    columns=tuple(_NETWORK_INFORMATION_FIELDS),
    dialects={
        INFORMATION_PRODUCER: Dialect(
            GBFS_STATIONS_PATH, _GBFS_INFORMATION_FIELDS, _GBFS_MESSAGE_FIELDS
        ),
        COAST_PRODUCER: Dialect(NETWORK_STATIONS_PATH, _NETWORK_INFORMATION_FIELDS),
    },
)

NETWORK = Parser(
    columns=tuple(_NETWORK_STATION_FIELDS),
    dialects={None: Dialect(NETWORK_STATIONS_PATH, _NETWORK_STATION_FIELDS)},
)
