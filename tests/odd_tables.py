"""Small test data for every table, covering ties, nulls, duplicates, boundaries and corruption.

All data is synthetic, and the malformed text is intentional.
"""

import math
from pathlib import Path
from random import Random

from spokewise.sources.tables import TABLES, table_path
from tests import samples
from tests.damage import corrupt_message
from tests.samples import T0, at

DAY = 86_400
IDS = ("41", "41", "41", "041", "41 ", "ab", "AB", "", "é", "ａ", "🚲", None)
NAMES = (
    "Mill Quay",
    "Mill Quay",
    " mill  QUAY ",
    'Pier "9", West',
    "ÅS",
    "ås",
    "",
    None,
)
COUNTS = (0, 0, 0, 1, 2, 7, 8, 9, 15, 16, 9_999, 2**31 - 1, -1, None)
FLAGS = (True,) * 8 + (False, None)
SECONDS = (0, 1, -1, 599, 600, 601, -600, 3_599, 3_600, 3_601, -3_600, 10_800, 10_801)
EDGE_CASE_POSITIONS = (
    (48.25, 11.5),
    (-0.001, -0.001),
    (10.0, 179.999),
    (10.0, -180.0),
    (89.998, 40.0),
)
BAD_POSITIONS = (
    (0.0, 0.0),
    (None, 1.0),
    (1.0, None),
    (math.nan, 1.0),
    (91.0, 0.0),
    (1, math.inf),
)
EDGE_CASE_FIELDS = (
    *("", " ", '""', "n/a", "NaN", '"48,25"'),
    *("-2", "+3", " 1", "1.", "7.0", '"5"', "2147483648"),
)


def _with_duplicates(rows: list[dict], draw: Random) -> list[dict]:
    return draw.sample(rows + draw.choices(rows, k=100), len(rows) + 100)


def _readings(draw: Random) -> list[dict]:
    rows = []
    for reading_id in draw.sample(range(-5_000, 5_000), 2_000):
        timestamp = (
            T0 - DAY * draw.randrange(3) + draw.choice((*SECONDS, draw.randrange(DAY)))
        )
        delay = draw.choice((0, 0, 0.5, -30, 600, 601, 1_300, 30_000))
        latitude, longitude = (
            c + draw.randrange(5) * 0.0004 for c in draw.choice(EDGE_CASE_POSITIONS)
        )
        if draw.random() < 0.1:
            latitude, longitude = draw.choice(BAD_POSITIONS)
        rows.append(
            {
                "reading_id": reading_id << 50,
                "received_at": at(timestamp + delay),
                "network_id": draw.choice(("north", "north", "North", "")),
                "bikes_available": draw.choice(COUNTS),
                "docks_available": draw.choice(COUNTS),
                "is_renting": draw.choice(FLAGS),
                "is_returning": draw.choice(FLAGS),
                "last_updated": draw.choice(
                    (timestamp,) * 40 + (None, 0, -1, -601, 86_443)
                ),
                "station_id": draw.choice(
                    (*IDS, *(f"s{draw.randrange(90)}" for _ in range(3)))
                ),
                "name": draw.choice(NAMES),
                "latitude": latitude,
                "longitude": longitude,
            }
        )
    return _with_duplicates(rows, draw)


def _entries(draw: Random, build_entry) -> list[dict]:
    return [
        build_entry(station_id) for station_id in draw.choices(IDS, k=draw.randrange(4))
    ]


def _poll_second(draw: Random) -> int:
    return draw.choice(
        (0, 90, 91, -1, 3_590, 3_600, 3_625, 3_626, 10 * draw.randrange(-70, 70))
    )


def _status(draw: Random) -> dict:
    entries = _entries(
        draw, lambda station: samples.status_entry(station, draw.randrange(-1, 9))
    )
    return samples.status_message(_poll_second(draw), *entries)


def _information(draw: Random) -> dict:
    entries = _entries(
        draw, lambda station: samples.information_entry(station, draw.choice(NAMES))
    )
    return samples.information_message(_poll_second(draw), *entries)


def _network(draw: Random) -> dict:
    poll_offset = _poll_second(draw)
    update_offset = poll_offset // 300 * 300
    entries = _entries(
        draw,
        lambda station: samples.network_entry(
            station, update_offset, draw.randrange(-1, 9)
        ),
    )
    retired = samples.network_entry("retired", -2 * DAY, extra={})
    entries += [retired] if draw.random() < 0.05 else []
    return samples.network_message(
        poll_offset, *entries, network_id=draw.choice(("bay", "Bay"))
    )


def _flat(draw: Random) -> dict:
    return samples.station(
        draw.choice(IDS), _poll_second(draw), draw.choice((0, -1, 3))
    )


def _topic(draw: Random, count: int, *builders) -> list[dict]:
    rows = []
    for record_id in draw.sample(range(2 * count), count):
        new_message = {
            "message_key": draw.choice((f"key-{record_id}", "shared", None)),
            "raw_payload": corrupt_message(
                draw.choice(builders)(draw), draw, rate=0.01
            ),
        }
        message = draw.choice(rows) if rows and draw.random() < 0.1 else new_message
        received_at = at(T0 + _poll_second(draw) + draw.choice((0, 0.9999, 601)))
        rows.append({**message, "record_id": record_id, "received_at": received_at})
    return rows


def _polls(draw: Random) -> list[dict]:
    return [
        {
            "poll_id": poll_id,
            "polled_at": at(draw.choice((T0, T0 + 600, -5)) - 0.0005),
            "producer_id": draw.choice(("producer_station_status", 'quo"te %s')),
            "topic": draw.choice(("station_status", "a/b c=d", "007", "")),
            "message_id": f"m{poll_id % 50}",
            "http_status": draw.choice((200, 200, 199, 304, 399, 400, 503, None)),
            "content_length": draw.choice((None, 0, 2, 2**40)),
            "body": draw.choice(
                (None, "{}", corrupt_message(_status(draw)["payload"], draw, rate=0.1))
            ),
        }
        for poll_id in range(80)
    ]


def _csv_line(draw: Random, timestamp: int, error_rate: float) -> str:
    age = draw.choice((0, 600, 601))
    fields = [str(draw.randrange(2)), "10", "true", "TRUE", str(timestamp - age)]
    fields += [str(draw.randrange(12)), '"Pier \\"9\\", West"', "48.25", "-1.5e1"]
    line = ",".join(
        draw.choice(EDGE_CASE_FIELDS) if draw.random() < error_rate else field
        for field in fields
    )
    malformed_lines = (
        "",
        "  ",
        ",",
        "1,2",
        '1,2,true,true,5,x,"open, 3',
        f"{line},{line}",
    )
    return draw.choice(malformed_lines) if draw.random() < 2 * error_rate else line


def _snapshot_files(draw: Random) -> list[dict]:
    renamed = samples.CSV_HEADER.replace("latitude", "Latitude")
    swapped = samples.CSV_HEADER.replace("latitude,longitude", 'longitude,"latitude"')
    rows = []
    for snapshot_id in draw.sample(range(500), 150):
        timestamp, error_rate = T0 + 600 * draw.randrange(30), draw.choice((0, 0, 0.1))
        header = draw.choice((samples.CSV_HEADER,) * 8 + (renamed, swapped, "a,b", ""))
        lines = [
            header,
            *(_csv_line(draw, timestamp, error_rate) for _ in range(draw.randrange(5))),
        ]
        rows.append(
            {
                "snapshot_id": snapshot_id,
                "checked_at": at(timestamp + draw.choice((0, 0.75))),
                "network_id": draw.choice(("north", "south")),
                "cluster_id": draw.choice((1, 2, 9, None)),
                "content": draw.choice(("\n", "\r\n")).join(
                    lines + [""] * draw.randrange(2)
                ),
            }
        )
    return rows


def _listener_events(draw: Random) -> list[dict]:
    kinds = ("progress",) * 8 + (
        "task_end",
        "task_end",
        "started",
        "terminated",
        "Progress",
    )
    rows = [
        {
            "event_id": event_id,
            "event_time": at(
                T0 + 300 * draw.randrange(-60, 60) + draw.choice((0, 0, 0.000001))
            ),
            "cluster_id": draw.choice((1, 1, 2, 3, 4, 5, 9, None)),
            "app_name": draw.choice(("archive-status", "Archive-status", "mart")),
            "run_id": draw.choice(("r1", "r2", "r3")),
            "kind": draw.choice(kinds),
            "batch_no": draw.choice((None, *range(20))),
            "num_input_rows": draw.choice((0, 0, 5, None)),
            "input_rows_per_second": draw.choice(
                (3.5,) * 6 + (1.0, math.nan, math.inf, None)
            ),
            "processed_rows_per_second": draw.choice(
                (1.0, 2.0, 2.0, 3.5, math.nan, -math.inf)
            ),
            "records_written": draw.choice((0, 5, None)),
            "error_text": draw.choice(
                (None, None, "", " disk full\r\nat line 2", "\nsecond")
            ),
        }
        for event_id in range(700)
    ]
    return _with_duplicates(rows, draw)


def _cluster_files() -> list[tuple]:
    contents = (
        '{"jobFlowId": "j-1"}',
        '{"jobFlowId": "j-2"',
        '{"jobFlowId": 3}',
        None,
        "{}",
    )
    return list(enumerate(contents, 1))


def write_tables(data_dir: Path, **tables: list) -> str:
    """Write every table to the data directory as Parquet. Omitted tables are written empty."""
    for name, schema in TABLES.items():
        samples.add_parquet_file(
            table_path(data_dir, name), schema, tables.get(name, [])
        )
    return str(data_dir)


def write_edge_case_tables(data_dir: Path, seed: int = 1) -> str:
    draw = Random(seed)
    return write_tables(
        data_dir,
        station_readings=_readings(draw),
        status_messages=_topic(draw, 200, _status, _status, _network),
        info_messages=_topic(draw, 60, _information, _information, _network),
        coast_messages=_topic(draw, 250, _network),
        inland_messages=_topic(draw, 100, _network),
        flat_messages=_topic(draw, 300, _flat),
        poll_responses=_polls(draw),
        snapshot_files=_snapshot_files(draw),
        listener_events=_listener_events(draw),
        cluster_files=_cluster_files(),
    )
