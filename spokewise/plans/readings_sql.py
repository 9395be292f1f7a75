"""DuckDB SQL fragments shared by the reference queries of several jobs."""

from spokewise.schemas import STATION_COLUMNS

STATION_COLUMNS_SQL = ", ".join(STATION_COLUMNS)
STATE_COLUMNS_SQL = "bikes_available, docks_available, is_renting, is_returning"

HAS_KEYS = "station_id IS NOT NULL AND last_updated IS NOT NULL"
HAS_VALID_COUNTS = "bikes_available >= 0 AND docks_available >= 0"
HAS_VALID_POSITION = (
    "latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180"
    " AND NOT (latitude = 0 AND longitude = 0)"
)


def floor_to_multiple(value: str, step: int) -> str:
    return f"({value} - ({value} % {step} + {step}) % {step})"


def epoch_seconds(timestamp: str) -> str:
    return f"({floor_to_multiple(f'epoch_us({timestamp})', 1_000_000)} // 1000000)"


def epoch_millis(timestamp: str) -> str:
    return f"({floor_to_multiple(f'epoch_us({timestamp})', 1_000)} // 1000)"


def day(epoch_second: str) -> str:
    return f"(DATE '1970-01-01' + ({floor_to_multiple(epoch_second, 86_400)} // 86400)::INTEGER)"


def qualify_latest(keys: str, order_by: str = "last_updated, reading_id") -> str:
    descending = ", ".join(f"{name} DESC NULLS LAST" for name in order_by.split(", "))
    return f"QUALIFY row_number() OVER (PARTITION BY {keys} ORDER BY {descending}) = 1"


WINDOW_START = floor_to_multiple("last_updated", 600)
RECEIVED_SECONDS = epoch_seconds("received_at")
DEDUPE_PER_SECOND = qualify_latest("station_id, last_updated")

DISTINCT_READINGS = "(SELECT DISTINCT * FROM station_readings)"
LATEST_READINGS = (
    f"(SELECT * FROM station_readings WHERE {HAS_KEYS} {qualify_latest('station_id')})"
)
