"""Tests for the feed parsers. All messages are synthetic, and some are deliberately malformed."""

import json
from random import Random

import pytest
from pyspark.sql.functions import col

from spokewise import schemas
from spokewise.feeds.dialects import INFORMATION, NETWORK, STATUS
from spokewise.feeds.lenient import parse_flat, parse_status_counting_ebikes
from spokewise.feeds.messages import build_envelope, build_flat_message
from spokewise.feeds.strict import parse_messages, station_rows
from tests import plain_parsers
from tests.compare import sorted_rows
from tests.damage import corrupt_message
from tests.samples import (
    T0,
    at,
    make_df,
    information_entry,
    information_message,
    messages,
    network_entry,
    network_message,
    station,
    status_entry,
    status_message,
)

STATUS_MESSAGE = status_message(
    0, status_entry("7", 1), status_entry("8", 2, is_returning=1)
)
INFORMATION_MESSAGE = information_message(
    0, information_entry("7"), information_entry("8", None)
)
NETWORK_MESSAGE = network_message(
    9, network_entry("a1", 3), network_entry("b2", 4, bikes=0)
)


def corrupted_payloads(*originals: dict) -> list[str | None]:
    rng = Random(1)
    return [
        corrupt_message(rng.choice(originals), rng, exotic=True) for _ in range(4_000)
    ]


def test_status_parser_excludes_ebikes_in_both_dialects():
    parsed_df = parse_messages(messages(STATUS_MESSAGE, NETWORK_MESSAGE), STATUS)
    assert sorted_rows(station_rows(parsed_df, "record_id")) == [
        (1, 0, 1, 10, True, False, T0, "7"),
        (1, 1, 2, 10, True, True, T0, "8"),
        (2, 0, 5, 10, True, False, T0 + 3, "a1"),
        (2, 1, 0, 10, True, False, T0 + 4, "b2"),
    ]


def test_information_parser_handles_both_dialects():
    parsed_df = parse_messages(
        messages(INFORMATION_MESSAGE, NETWORK_MESSAGE), INFORMATION
    )
    assert sorted_rows(station_rows(parsed_df).drop("list_pos")) == [
        ("7", "Mill Quay", 48.25, 11.5, T0),
        ("8", None, 48.25, 11.5, T0),
        ("a1", "Salt Pier", 43.5, -5.25, T0 + 3),
        ("b2", "Salt Pier", 43.5, -5.25, T0 + 4),
    ]


def test_missing_flag_defaults_to_true_in_network_parser_but_fails_status_parser():
    extras = ({}, {"renting": None}, {"renting": 2}, {"renting": 1.0})
    messages_df = messages(
        network_message(0, *(network_entry(extra=extra) for extra in extras))
    )
    flags = sorted_rows(
        station_rows(parse_messages(messages_df, NETWORK)), "list_pos", "is_renting"
    )
    assert flags == [(0, True), (1, False), (2, False), (3, True)]
    assert sorted_rows(parse_messages(messages_df, STATUS), "reason") == [
        ("bad_field",)
    ]


def test_reports_first_applicable_rejection_reason():
    payload = json.dumps(INFORMATION_MESSAGE)
    cases = {
        None: "empty",
        "": "empty",
        " ": "not_json",
        payload[:-1]: "not_json",
        payload + "}": "not_json",
        "[]": "unknown_producer",
        payload.replace("producer_station", "Producer_station"): "unknown_producer",
        payload.replace('"stations"', '"Stations"'): "no_station_list",
        payload.replace('"8"', "8"): "bad_field",
        payload.replace("48.25", "1e999"): "bad_field",
        payload.replace('"Mill Quay"', "-1e999"): "bad_field",
        payload.replace("Mill Quay", "1066"): None,
        json.dumps(information_message(0)).replace(
            '"last_updated"', '"time"'
        ): "bad_field",
        json.dumps(information_message(0)): None,
        f"\n {payload} \n": None,
    }
    parsed_df = parse_messages(messages(*cases), INFORMATION)
    assert sorted_rows(parsed_df, "record_id", "reason") == list(
        enumerate(cases.values(), 1)
    )


@pytest.mark.parametrize(
    ("parser", "plain", "originals"),
    [
        (STATUS, plain_parsers.status, (STATUS_MESSAGE, NETWORK_MESSAGE)),
        (
            INFORMATION,
            plain_parsers.information,
            (INFORMATION_MESSAGE, NETWORK_MESSAGE),
        ),
        (NETWORK, plain_parsers.network, (NETWORK_MESSAGE,)),
    ],
    ids=["status", "information", "network"],
)
def test_strict_parsers_match_reference_on_corrupted_messages(parser, plain, originals):
    parsed_rows = parse_messages(
        messages(*corrupted_payloads(*originals)), parser
    ).collect()
    for message in parsed_rows:
        try:
            expected = (None, plain(message.raw_payload))
        except plain_parsers.Rejected as rejection:
            expected = (str(rejection), None)
        assert (message.reason, message.stations) == expected, message.raw_payload
    assert {None, "empty", "not_json", "no_station_list", "bad_field"} <= {
        m.reason for m in parsed_rows
    }


def test_flat_parser_matches_reference_on_corrupted_messages():
    parsed_df = parse_flat(messages(*corrupted_payloads(station())))
    parsed_rows = parsed_df.select("raw_payload", *schemas.STATION_COLUMNS).collect()
    assert len(parsed_rows) == 4_000
    for payload, *values in parsed_rows:
        assert tuple(values) == plain_parsers.flat(payload), payload


def test_ebike_parser_matches_reference_on_corrupted_messages():
    payloads = corrupted_payloads(STATUS_MESSAGE)
    assert sorted_rows(parse_status_counting_ebikes(messages(*payloads))) == [
        (record_id, *row)
        for record_id, payload in enumerate(payloads, 1)
        for row in plain_parsers.parse_status_with_ebikes(payload)
    ]


def test_filtering_on_reason_does_not_reparse_json():
    parsed_df = parse_messages(messages(NETWORK_MESSAGE).repartition(2), NETWORK)
    valid_df = station_rows(parsed_df.filter("reason IS NULL"))
    plan = valid_df._jdf.queryExecution().optimizedPlan().toJSON()
    assert plan.count('expressions.JsonToStructs"') == 1
    assert plan.count('"parseJson"') == 1


def test_envelope_has_exact_format_and_preserves_body():
    polls_df = make_df(
        "body string, producer string, size bigint, id string, polled_at timestamp",
        [('{"a": "%s"', "p", 10, "m1", at(1.0019)), (None, "p", None, "m2", at(2))],
    )
    assert sorted_rows(
        polls_df.select(build_envelope(*map(col, polls_df.columns)))
    ) == [
        (
            '{"metadata": {"producer_id": "p", "size": -1, "message_id": "m2", '
            '"ingestion_time": 2000}, "payload": null}',
        ),
        (
            '{"metadata": {"producer_id": "p", "size": 10, "message_id": "m1", '
            '"ingestion_time": 1001}, "payload": {"a": "%s"}',
        ),
    ]


def test_flat_messages_round_trip():
    names = (' "Pier", 9 ', "Åland\\🚲\n", "", None)
    stations_df = make_df(
        schemas.STATION_SCHEMA, [*(station(name=n, latitude=1e-7) for n in names), {}]
    )
    messages_df = stations_df.select(build_flat_message().alias("raw_payload"))
    assert sorted_rows(
        parse_flat(messages_df), *schemas.STATION_COLUMNS
    ) == sorted_rows(stations_df)
    payloads = [payload for (payload,) in sorted_rows(messages_df)]
    assert "{}" in payloads and not any("\n" in payload for payload in payloads)
    assert tuple(json.loads(max(payloads, key=len))) == schemas.PUBLISHED_COLUMNS
