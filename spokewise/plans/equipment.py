"""Station equipment status, derived from feed fields that the mart omits."""

from pyspark.sql import DataFrame, SparkSession

from spokewise.feeds.lenient import explode_gbfs_stations
from spokewise.operators.latest import latest
from spokewise.plans.readings import drop_null_keys
from spokewise.sources.tables import read_feeds

# Status feed key to output column for each dock state. GBFS includes e-bikes in the bike count.
DOCK_COUNT_COLUMNS = {
    "num_bikes_available": "bikes",
    "num_bikes_disabled": "disabled_bikes",
    "num_docks_available": "free_docks",
    "num_docks_disabled": "disabled_docks",
}


def _get_latest_entries(messages: DataFrame, *count_fields: str) -> DataFrame:
    entries = drop_null_keys(explode_gbfs_stations(messages, *count_fields))
    latest_entries = latest(
        entries, ["station_id"], ["last_updated", "record_id", "list_pos"]
    )
    return latest_entries.drop("record_id", "list_pos")


def summarize_equipment(status: DataFrame, information: DataFrame) -> DataFrame:
    """Compare each station's latest bike and dock counts with its reported capacity.

    Disabled bikes and docks need repair. `unaccounted_docks` is the capacity minus all four dock
    counts, so a non-zero value means that the two feeds disagree.
    """
    latest_status = _get_latest_entries(
        status, "is_installed", "num_ebikes_available", *DOCK_COUNT_COLUMNS
    )
    capacities = _get_latest_entries(information, "capacity").drop("last_updated")
    return latest_status.join(capacities, "station_id", "left").selectExpr(
        "station_id",
        "last_updated",
        "is_installed = 1 AS is_installed",
        "num_ebikes_available AS ebikes",
        *(f"{key} AS {name}" for key, name in DOCK_COUNT_COLUMNS.items()),
        "capacity",
        f"bigint(capacity) - {' - '.join(DOCK_COUNT_COLUMNS)} AS unaccounted_docks",
    )


def station_equipment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report working and disabled bikes and docks from each station's latest status message."""
    return summarize_equipment(*read_feeds(spark, data_dir, "status", "info").values())
