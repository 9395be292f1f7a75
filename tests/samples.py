"""Builders for small test inputs. All stations, networks and messages are synthetic."""

import json
from collections.abc import Iterable
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from spokewise import schemas
from spokewise.feeds import dialects
from spokewise.sources.topics import FolderTopic

# 2024-03-10 00:00 UTC, a Sunday.
T0 = 1_710_028_800

CSV_HEADER = ",".join(schemas.STATION_COLUMNS)


def at(second: float) -> datetime:
    return datetime.fromtimestamp(0, UTC) + timedelta(seconds=second)


def arrow_table(schema: str, rows: Iterable[dict | tuple]) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    row_dicts = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(row_dicts, arrow_schema)


def make_df(schema: str, rows: Iterable[dict | tuple]) -> DataFrame:
    return SparkSession.active().createDataFrame(arrow_table(schema, rows), schema)


def add_parquet_file(
    folder: Path | str, schema: str, rows: Iterable[dict | tuple]
) -> str:
    """Write the rows to a new Parquet file in `folder` and return the folder path."""
    folder = Path(folder)
    folder.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        arrow_table(schema, rows), folder / f"{len(list(folder.iterdir()))}.parquet"
    )
    return str(folder)


def station(
    station_id: str | None = "7", second: int = 0, bikes: int = 5, **changes
) -> dict:
    """Build a row with the nine station columns, last updated `second` seconds after `T0`."""
    return {
        "bikes_available": bikes,
        "docks_available": 10,
        "is_renting": True,
        "is_returning": True,
        "last_updated": T0 + second,
        "station_id": station_id,
        "name": "Mill Quay",
        "latitude": 48.25,
        "longitude": 11.5,
        **changes,
    }


def reading(
    reading_id: int, station_id: str = "7", second: int = 0, bikes: int = 5, **changes
):
    metadata = {
        "reading_id": reading_id,
        "received_at": at(T0 + reading_id),
        "network_id": "north",
    }
    return metadata | station(station_id, second, bikes, **changes)


def readings(rows: Iterable[dict]) -> DataFrame:
    return make_df(schemas.READING_SCHEMA, rows)


def wrap_in_envelope(producer_id: str, payload: dict, second: int = 0) -> dict:
    polled_ms = (T0 + second) * 1000
    metadata = {
        "producer_id": producer_id,
        "size": -1,
        "message_id": "m",
        "ingestion_time": polled_ms,
    }
    return {"metadata": metadata, "payload": payload}


def _gbfs(producer_id: str, second: int, entries: Iterable[dict]) -> dict:
    payload = {
        "last_updated": T0 + second,
        "ttl": 10,
        "data": {"stations": list(entries)},
    }
    return wrap_in_envelope(producer_id, payload, second)


def status_entry(station_id: str | None = "7", bikes: int = 5, **changes) -> dict:
    counts = {
        "num_bikes_available": bikes,
        "num_ebikes_available": 1,
        "num_docks_available": 10,
    }
    equipment = {"num_bikes_disabled": 0, "num_docks_disabled": 0, "is_installed": 1}
    flags = {"is_renting": 1, "is_returning": 0}
    return {"station_id": station_id, **counts, **equipment, **flags, **changes}


def status_message(second: int, *entries: dict) -> dict:
    return _gbfs(dialects.STATUS_PRODUCER, second, entries)


def information_entry(
    station_id: str | None = "7", name: str | None = "Mill Quay", **changes
):
    location = {"name": name, "lat": 48.25, "lon": 11.5}
    return {"station_id": station_id, **location, "capacity": 16, **changes}


def information_message(second: int, *entries: dict) -> dict:
    return _gbfs(dialects.INFORMATION_PRODUCER, second, entries)


def network_entry(
    station_id: str | None = "a1", second: int = 0, bikes: int = 5, **changes
):
    return {
        "id": station_id,
        "name": "Salt Pier",
        "free_bikes": bikes,
        "empty_slots": 10,
        "extra": {"renting": 1, "returning": 0, "uid": "12"},
        "latitude": 43.5,
        "longitude": -5.25,
        "timestamp": at(T0 + second).strftime("%Y-%m-%dT%H:%M:%S.786000Z"),
        **changes,
    }


def network_message(second: int, *entries: dict, network_id: str = "bay") -> dict:
    payload = {"network": {"id": network_id, "stations": list(entries)}}
    return wrap_in_envelope(dialects.COAST_PRODUCER, payload, second)


def records(payloads: Iterable[dict | str | None], first_id: int = 1) -> list[dict]:
    """Build topic records with consecutive IDs. Dict payloads are serialized as JSON."""
    return [
        {
            "record_id": record_id,
            "received_at": at(T0 + record_id),
            "message_key": f"key-{record_id}",
            "raw_payload": (
                json.dumps(payload) if isinstance(payload, dict) else payload
            ),
        }
        for record_id, payload in enumerate(payloads, first_id)
    ]


def messages(*payloads: dict | str | None) -> DataFrame:
    return make_df(schemas.MESSAGE_SCHEMA, records(payloads))


class Producer:
    """Write messages to a `FolderTopic`, one file per `send` call."""

    def __init__(self, folder: Path, files_per_batch: int | None = None):
        folder.mkdir(parents=True)
        self.topic = FolderTopic(str(folder), files_per_batch)
        self._sent = 0

    def send(self, *payloads: dict | str | None) -> "Producer":
        add_parquet_file(
            self.topic.path, schemas.MESSAGE_SCHEMA, records(payloads, self._sent + 1)
        )
        self._sent += len(payloads)
        return self
