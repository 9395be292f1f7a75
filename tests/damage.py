"""Corrupt synthetic messages to fuzz-test the parsers."""

import json
from random import Random

EDGE_CASE_VALUES = (
    *("null", "true", "false", "[]", "{}", '[1,"a"]', '{"b":1,"a":[null]}'),
    *("0", "1", "2", "-3", "1.0", "7.9", "-0.5", "1e2", "83"),
    *("2147483647", "2147483648", "-2147483649", "9223372036854775808"),
    *('"7"', '"1"', '""', '"NaN"', '"true"', '" Pier \\"9\\" \\u00e9\\ud83d\\udeb2 "'),
    *(
        '"2024-03-10T00:00:05Z"',
        '"1969-12-31T23:59:59.5Z"',
        '"2024-03-10T00:00:05.123456789Z"',
    ),
    *('"2024-03-10T00:00:05"', '"2024-03-10T01:00:05+01:00"', '"2024-02-30T00:00:05Z"'),
    *('"2024-03-10 00:00:05Z"', '"2024-03-10T00:00:05Z "', '"PRODUCER_STATION_STATUS"'),
)
NONSTANDARD_JSON = (
    "NaN",
    "Infinity",
    "01",
    "+1",
    ".5",
    "'a'",
    "[1,]",
    '"\t"',
    '"\\x41"',
    "1 /**/",
)
EDGE_CASE_PAYLOADS = (
    None,
    "",
    " ",
    "null",
    "7",
    '"text"',
    "[]",
    "{}",
    "<html>Bad Gateway</html>",
)


def _render(value, rng: Random, rate: float, exotic: bool) -> str:
    if rng.random() < rate:
        return rng.choice(
            NONSTANDARD_JSON if exotic and rng.random() < 0.1 else EDGE_CASE_VALUES
        )
    if isinstance(value, list):
        return f"[{','.join(_render(item, rng, rate, exotic) for item in value)}]"
    if not isinstance(value, dict):
        return json.dumps(value)
    members = []
    for key, field_value in value.items():
        if rng.random() < rate / 2:
            continue
        rendered_key = f"\\u{ord(key[0]):04x}{key[1:]}" if rng.random() < rate else key
        rendered_key = key.upper() if rng.random() < rate / 4 else rendered_key
        members.append(f'"{rendered_key}": {_render(field_value, rng, rate, exotic)}')
        if exotic and rng.random() < rate:
            members.append(f'"{key}":{rng.choice(EDGE_CASE_VALUES)}')
    rng.shuffle(members)
    return f"{{{','.join(members)}}}"


def corrupt_message(
    message: dict, rng: Random, rate: float = 0.03, exotic: bool = False
) -> str | None:
    """Serialize a message with roughly a `rate` fraction of fields dropped, misspelt or replaced.

    `exotic` adds duplicate keys and non-standard syntax that some JSON parsers wrongly accept.
    """
    text = _render(message, rng, rate, exotic)
    if rng.random() > 3 * rate:
        return text
    truncated = text[: rng.randrange(len(text))]
    wrapped = (
        f" \n{text}\t\r\n",
        f"[{text}]",
        f"{text}x",
        f"{text},{text}",
        f"{text}]}}",
    )
    return rng.choice((truncated, *wrapped, *EDGE_CASE_PAYLOADS))
