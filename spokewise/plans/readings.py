"""Filtering and deduplication of the reading history, shared by most reports."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import max_by

from spokewise.functions.clock import floor_to
from spokewise.operators.latest import filter_latest_candidates, latest

# Order readings by event time, breaking ties by arrival order.
RECENCY_ORDER = ("last_updated", "reading_id")

# End of the stored history (2024-03-10 23:00 UTC). Reports use it as the reference time for ages.
HISTORY_END = 1_710_111_600

HAS_VALID_COUNTS = "bikes_available >= 0 AND docks_available >= 0"


def drop_null_keys(df: DataFrame) -> DataFrame:
    """Drop rows with a null `station_id` or `last_updated`."""
    return df.filter("station_id IS NOT NULL AND last_updated IS NOT NULL")


def deduplicate_readings(readings: DataFrame, *columns: str) -> DataFrame:
    """Return distinct readings with the given columns. Rows sharing a reading id are duplicates."""
    return readings.select("reading_id", *columns).distinct()


def latest_per_station(readings: DataFrame, *columns: str) -> DataFrame:
    """Return the latest reading for each station, with the given columns."""
    projection = dict.fromkeys(("station_id", *RECENCY_ORDER, *columns))
    candidates = filter_latest_candidates(
        drop_null_keys(readings).select(*projection), ["station_id"], "last_updated"
    )
    return latest(candidates, ["station_id"], RECENCY_ORDER)


def latest_per_period(
    readings: DataFrame, start_column: str, seconds: int, *columns: str
) -> DataFrame:
    """Return each station's latest reading per window of `seconds`, keyed by `start_column`."""
    projection = dict.fromkeys(("station_id", *RECENCY_ORDER, *columns))
    windowed_df = drop_null_keys(readings).select(
        floor_to("last_updated", seconds).alias(start_column), *projection
    )
    return latest(windowed_df, [start_column, "station_id"], RECENCY_ORDER)


def latest_per_second(readings: DataFrame, *columns: str) -> DataFrame:
    """Return the last reading to arrive for each station and second, with the given columns.

    This caps the output at 86,400 rows per station per day, regardless of input volume.
    """
    return (
        drop_null_keys(readings)
        .groupBy("last_updated", "station_id")
        .agg(*(max_by(name, "reading_id").alias(name) for name in columns))
    )
