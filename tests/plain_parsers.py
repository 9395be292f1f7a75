"""Pure-Python reference parsers that handle one message at a time, to verify the Spark parsers."""

import json
import math
import re
from datetime import datetime

from spokewise.feeds import dialects

ABSENT = object()


class Rejected(Exception):
    pass


def _reject_constant(constant):
    raise ValueError(constant)


def _parse_json(text):
    try:
        return json.loads(text, parse_constant=_reject_constant)
    except (TypeError, ValueError):
        return ABSENT


def _get(value, path):
    for key in path.split("."):
        value = value.get(key, ABSENT) if isinstance(value, dict) else ABSENT
    return value


def _require(condition, reason="bad_field"):
    if not condition:
        raise Rejected(reason)


def _parse_string(value):
    _require(value is None or isinstance(value, str))
    return value


def _parse_number(value):
    _require(value is None or type(value) in (int, float))
    return value or 0


def _parse_integer(value, bits=32):
    truncated = math.trunc(_parse_number(value))
    _require(-(2 ** (bits - 1)) <= truncated < 2 ** (bits - 1))
    return truncated


def _parse_timestamp(value):
    _require(
        isinstance(value, str) and re.fullmatch(r"[\d-]{10}T[\d:]{8}(\.\d+)?Z", value)
    )
    try:
        return int(datetime.fromisoformat(value[:19] + "Z").timestamp())
    except ValueError as error:
        raise Rejected("bad_field") from error


def _parse_network_status(entry, default_flag=ABSENT):
    extra = _get(entry, "extra")
    _require(isinstance(extra, dict))
    return (
        _parse_integer(_get(entry, "free_bikes")),
        _parse_integer(_get(entry, "empty_slots")),
        _parse_number(extra.get("renting", default_flag)) == 1,
        _parse_number(extra.get("returning", default_flag)) == 1,
        _parse_timestamp(_get(entry, "timestamp")),
    )


def _parse_location(entry, *keys):
    station_id, name, latitude, longitude = (_get(entry, key) for key in keys)
    return (
        _parse_string(station_id),
        _parse_string(name),
        float(_parse_number(latitude)),
        float(_parse_number(longitude)),
    )


def _parse_entries(text, gbfs_producer=None):
    """Return the station list and the payload's last_updated (None for non-GBFS messages)."""
    _require(text, "empty")
    document = _parse_json(text)
    _require(document is not ABSENT, "not_json")
    producer = _get(document, "metadata.producer_id")
    if gbfs_producer:
        _require(
            producer in (gbfs_producer, dialects.COAST_PRODUCER), "unknown_producer"
        )
    is_gbfs = gbfs_producer is not None and producer == gbfs_producer
    entries = _get(
        document, "payload.data.stations" if is_gbfs else "payload.network.stations"
    )
    _require(isinstance(entries, list), "no_station_list")
    return entries, (
        _parse_integer(_get(document, "payload.last_updated"), 64) if is_gbfs else None
    )


def status(text):
    entries, last_updated = _parse_entries(text, dialects.STATUS_PRODUCER)
    if last_updated is None:
        return [
            (*_parse_network_status(entry), _parse_string(_get(entry, "id")))
            for entry in entries
        ]
    return [
        (
            _parse_integer(_get(entry, "num_bikes_available")),
            _parse_integer(_get(entry, "num_docks_available")),
            _parse_number(_get(entry, "is_renting")) == 1,
            _parse_number(_get(entry, "is_returning")) == 1,
            last_updated,
            _parse_string(_get(entry, "station_id")),
        )
        for entry in entries
    ]


def information(text):
    entries, last_updated = _parse_entries(text, dialects.INFORMATION_PRODUCER)
    if last_updated is not None:
        return [
            (*_parse_location(entry, "station_id", "name", "lat", "lon"), last_updated)
            for entry in entries
        ]
    return [
        (
            *_parse_location(entry, "id", "name", "latitude", "longitude"),
            _parse_timestamp(_get(entry, "timestamp")),
        )
        for entry in entries
    ]


def network(text):
    return [
        (
            *_parse_network_status(entry, 1),
            *_parse_location(entry, "id", "name", "latitude", "longitude"),
        )
        for entry in _parse_entries(text)[0]
    ]


def _integer_or_null(value, bits=32):
    return (
        value
        if type(value) is int and -(2 ** (bits - 1)) <= value < 2 ** (bits - 1)
        else None
    )


def _as_text(value):
    if value is ABSENT or value is None:
        return None
    return value if isinstance(value, str) else json.dumps(value, separators=(",", ":"))


def flat(text):
    document = _parse_json(text)
    flags = (_get(document, key) for key in ("is_renting", "is_returning"))
    coordinates = (_get(document, key) for key in ("latitude", "longitude"))
    return (
        _integer_or_null(_get(document, "bikes_available")),
        _integer_or_null(_get(document, "docks_available")),
        *(flag if isinstance(flag, bool) else None for flag in flags),
        _integer_or_null(_get(document, "last_updated"), 64),
        _as_text(_get(document, "station_id")),
        _as_text(_get(document, "name")),
        *(
            float(degrees) if type(degrees) in (int, float) else None
            for degrees in coordinates
        ),
    )


def parse_status_with_ebikes(text):
    document = _parse_json(text)
    entries = _get(document, "payload.data.stations")
    for index, entry in enumerate(entries if isinstance(entries, list) else []):
        if isinstance(entry, dict):
            get_int = {key: _integer_or_null(value) for key, value in entry.items()}.get
            bike_counts = (
                get_int("num_bikes_available"),
                get_int("num_ebikes_available"),
            )
            flags = (get_int("is_renting"), get_int("is_returning"))
            yield (
                index,
                _as_text(entry.get("station_id")),
                None if None in bike_counts else _integer_or_null(sum(bike_counts)),
                get_int("num_docks_available"),
                *(None if flag is None else flag == 1 for flag in flags),
                _integer_or_null(_get(document, "payload.last_updated"), 64),
            )
