"""UTC calendar arithmetic on epoch seconds, independent of the session's time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    greatest,
    least,
    lit,
    pmod,
    timestamp_seconds,
    try_subtract,
    unix_millis,
    unix_seconds,
    when,
)

MINUTE = 60
WINDOW = 600
HOUR = 3_600
DAY = 86_400
WEEK = 7 * DAY

# 1970-01-01 was a Thursday.
_EPOCH_WEEKDAY_OFFSET = 3 * DAY

_UTC_INSTANT_PATTERN = r"\A\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d++)?Z\z"

# Upper bound that fits in a timestamp with headroom for windows and watermark delays.
_MAX_EVENT_SECONDS = 9_000_000_000_000


def epoch_millis(timestamp: Column | str) -> Column:
    """Convert a timestamp to epoch milliseconds, rounding down."""
    return unix_millis(timestamp)


def epoch_seconds(timestamp: Column | str) -> Column:
    """Convert a timestamp to epoch seconds, rounding down."""
    return unix_seconds(timestamp)


def instant_seconds(text: Column) -> Column:
    """Parse an ISO 8601 timestamp ending in `Z` to epoch seconds; return null for any other text."""
    return when(
        text.rlike(_UTC_INSTANT_PATTERN), unix_seconds(text.try_cast("timestamp"))
    )


def floor_to(value: Column | str, step: int) -> Column:
    """Round an integer down (toward negative infinity) to a multiple of `step`."""
    return try_subtract(value, pmod(value, lit(step)))


def _second_of_week(seconds: Column | str) -> Column:
    return (pmod(seconds, lit(WEEK)) + _EPOCH_WEEKDAY_OFFSET) % WEEK


def week_start(seconds: Column | str) -> Column:
    """Truncate epoch seconds to the start of the week (Monday 00:00 UTC)."""
    return try_subtract(seconds, _second_of_week(seconds))


def utc_day(seconds: Column | str) -> Column:
    """Convert epoch seconds to a UTC date, or null if outside the supported date range."""
    return date_from_unix_date((floor_to(seconds, DAY) / DAY).try_cast("int"))


def hour_of_day(seconds: Column | str) -> Column:
    return (pmod(seconds, lit(DAY)) / HOUR).cast("int")


def is_weekend(seconds: Column | str) -> Column:
    return _second_of_week(seconds) >= 5 * DAY


def event_time(seconds: Column | str) -> Column:
    """Convert epoch seconds to an event-time timestamp that is safe to watermark.

    A stream's watermark starts at the epoch, so even its first batch would drop rows at or before
    it. Those values are clamped to second 1, and far-future values to `_MAX_EVENT_SECONDS`.
    Callers keep the original value for their keys and conditions.
    """
    return timestamp_seconds(least(greatest(seconds, lit(1)), lit(_MAX_EVENT_SECONDS)))
