"""DuckDB reference query for `equipment`."""

from spokewise.plans.ingest_sql import gbfs_entries, extract_integer
from spokewise.plans.readings_sql import HAS_KEYS, qualify_latest


def _latest_entries(feed: str) -> str:
    qualify_clause = qualify_latest("station_id", "last_updated, record_id, list_pos")
    return f"(SELECT * FROM {gbfs_entries(feed)} WHERE {HAS_KEYS} {qualify_clause}) AS {feed}"


EQUIPMENT = f"""
    SELECT station_id, status.last_updated,
           {extract_integer('status.entry', 'is_installed', 'INTEGER')} = 1 AS is_installed,
           {extract_integer('status.entry', 'num_ebikes_available', 'INTEGER')} AS ebikes,
           {extract_integer('status.entry', 'num_bikes_available', 'INTEGER')} AS bikes,
           {extract_integer('status.entry', 'num_bikes_disabled', 'INTEGER')} AS disabled_bikes,
           {extract_integer('status.entry', 'num_docks_available', 'INTEGER')} AS free_docks,
           {extract_integer('status.entry', 'num_docks_disabled', 'INTEGER')} AS disabled_docks,
           {extract_integer('info.entry', 'capacity', 'INTEGER')} AS capacity,
           capacity::BIGINT - bikes - disabled_bikes - free_docks - disabled_docks
               AS unaccounted_docks
    FROM {_latest_entries('status')} LEFT JOIN {_latest_entries('info')} USING (station_id)
"""
