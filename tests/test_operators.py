"""Tests comparing the generic operators with naive single-task reference implementations."""

from collections import defaultdict
from itertools import groupby
from random import Random
from statistics import median_low

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lag, lead, struct

from spokewise.functions import clock
from spokewise.operators import latest as latest_module
from spokewise.operators.latest import (
    filter_latest_candidates,
    latest,
    latest_per_window,
    merge_latest,
)
from spokewise.operators.ranks import lower_median
from spokewise.operators.time_joins import as_of_join, interval_join
from spokewise.operators.timeline import (
    TimelineSpec,
    build_validity_intervals,
    aggregate_runs,
    with_neighbours,
    with_preceding,
)
from tests.compare import sorted_rows
from tests.samples import T0, at, make_df, reading, readings

EVENT_SCHEMA = "key string, time bigint, value int"


def per_key_window():
    return Window.partitionBy("key").orderBy("time")


def random_events(seed: int) -> list[tuple]:
    """Generate events with unique times per key, one hot key, and many repeated or null values."""
    rng = Random(seed)
    return [
        (key, time, rng.choice((1, 1, 1, 2, None)))
        for key, count in (("hot", 300), ("sparse", 12), ("single", 1))
        for time in sorted(rng.sample(range(-300, 300), count))
    ]


@pytest.fixture(params=[1, 7, 1_000], ids="chunks of {}".format)
def timeline(request):
    return TimelineSpec(["key"], ["time"], clock.floor_to("time", request.param))


def test_calendar_functions_use_utc_before_and_after_epoch():
    seconds = [-604_801, -86_400, -1, 0, 345_599, 345_600, T0 - 1, T0, T0 + clock.DAY]
    calendar_fns = (
        clock.utc_day,
        clock.hour_of_day,
        clock.is_weekend,
        clock.week_start,
    )
    actual_df = make_df("s bigint", zip(seconds)).select(
        "s", *(fn("s") for fn in calendar_fns)
    )
    assert sorted_rows(actual_df) == [
        (
            s,
            t.date(),
            t.hour,
            t.weekday() >= 5,
            (s // clock.DAY - t.weekday()) * clock.DAY,
        )
        for s, t in zip(seconds, map(at, seconds))
    ]


def test_timestamp_overflow_returns_null():
    extremes_df = make_df("s bigint", [(-(2**63),), (2**63 - 1,)])
    actual_df = extremes_df.select(
        clock.utc_day("s"), clock.week_start("s") <= col("s")
    )
    assert sorted_rows(actual_df) == [(None, None), (None, True)]


def test_latest_per_window_keeps_whole_row_and_breaks_ties_by_latest_arrival():
    rows = [
        reading(1, second=598, bikes=1),
        reading(3, second=599, bikes=None),
        reading(2, second=599, bikes=2),
        reading(4, second=600, bikes=4),
    ]
    latest_df = latest_per_window(readings(rows * 2), ["last_updated", "reading_id"])
    assert sorted_rows(latest_df, "window_start", "bikes_available") == [
        (T0, None),
        (T0 + 600, 4),
    ]


@pytest.mark.parametrize("buckets", [1, 2, 1 << 20])
def test_candidates_include_latest_rows_despite_bucket_collisions(monkeypatch, buckets):
    monkeypatch.setattr(latest_module, "KEY_BUCKETS", buckets)
    events_df = make_df(EVENT_SCHEMA, random_events(1))
    candidates_df = filter_latest_candidates(events_df, ["key"], "time")
    assert sorted_rows(latest(candidates_df, ["key"], ["time"])) == sorted_rows(
        latest(events_df, ["key"], ["time"])
    )
    assert buckets < 3 or candidates_df.count() == 3


@pytest.mark.parametrize("buckets", [2, 1 << 20])
def test_merge_latest_matches_full_recompute(monkeypatch, buckets):
    monkeypatch.setattr(latest_module, "KEY_BUCKETS", buckets)
    existing_df = make_df(EVENT_SCHEMA, random_events(9))
    updates_df = make_df(EVENT_SCHEMA, random_events(10)[295:304])
    keys = ["key", "value"]
    merged_df = merge_latest(
        latest(existing_df, keys, ["time"]), updates_df, keys, ["time"]
    )
    assert sorted_rows(merged_df) == sorted_rows(
        latest(existing_df.union(updates_df), keys, ["time"])
    )


def test_with_neighbours_matches_per_key_window(timeline):
    events_df = make_df(EVENT_SCHEMA, random_events(2))
    event_struct = struct("time", "value")
    expected_df = events_df.withColumns(
        {
            "previous": lag(event_struct).over(per_key_window()),
            "next": lead(event_struct).over(per_key_window()),
        }
    )
    has_gap = expr("next.time - time > 3")
    assert sorted_rows(
        with_neighbours(events_df, timeline, ["time", "value"])
    ) == sorted_rows(expected_df)
    assert sorted_rows(
        with_neighbours(events_df, timeline, ["time", "value"], has_gap)
    ) == sorted_rows(expected_df[has_gap])


@pytest.mark.parametrize("aggregate", [F.sum, F.max])
def test_with_preceding_matches_per_key_window(timeline, aggregate):
    events_df = make_df(EVENT_SCHEMA, random_events(3))
    preceding_agg = aggregate("value").over(
        per_key_window().rowsBetween(Window.unboundedPreceding, -1)
    )
    actual_df = with_preceding(events_df, timeline, "earlier", aggregate, col("value"))
    assert sorted_rows(actual_df) == sorted_rows(
        events_df.withColumn("earlier", preceding_agg)
    )


def test_runs_continue_across_chunks(timeline):
    events, expected = random_events(4), []
    for (key, value), run_events in groupby(events, lambda event: (event[0], event[2])):
        times = [time for _, time, _ in run_events]
        next_time = min(
            (t for k, t, _ in events if k == key and t > times[-1]), default=None
        )
        expected.append(
            (key, times[0], times[-1], next_time, value, len(times), sum(times))
        )
    weighted_df = make_df(EVENT_SCHEMA, events).withColumn("weight", col("time"))
    actual_df = aggregate_runs(weighted_df, timeline, ["value"], {"weight": F.sum})
    columns = (
        "key",
        "first.time",
        "last.time",
        "next.time",
        "value",
        "length",
        "weight",
    )
    assert sorted_rows(actual_df, *columns) == sorted(expected)


def test_validity_intervals_end_at_next_row_or_max_duration_and_split_at_midnight():
    events_df = make_df(
        EVENT_SCHEMA, [("a", -100, 1), ("a", 50, 2), ("a", clock.DAY - 3_600, 3)]
    )
    intervals_df = build_validity_intervals(events_df, ["key"], "time", 3_600)
    assert sorted_rows(intervals_df, "held_from", "held_until", "value") == [
        (-100, 0, 1),
        (0, 50, 1),
        (50, 3_650, 2),
        (clock.DAY - 3_600, clock.DAY, 3),
    ]


def test_lower_median_is_exact_within_and_across_blocks():
    rng, values_by_key = Random(5), defaultdict(list)
    for size in range(1, 40):
        spread = rng.choice((3, 70_000, 2**62))
        values_by_key[str(size)] = [rng.randrange(-spread, spread) for _ in range(size)]
    events = [
        (key, value) for key in values_by_key for value in (*values_by_key[key], None)
    ]
    actual_df = lower_median(
        make_df("key string, time bigint", events), ["key"], "time", "median"
    )
    assert dict(sorted_rows(actual_df)) == {
        key: median_low(group) for key, group in values_by_key.items()
    }


@pytest.mark.parametrize(("how", "lanes"), [("inner", 1), ("left", 1), ("left", 3)])
def test_interval_join_finds_all_pairs_from_0_to_90_seconds_apart(how, lanes):
    left = [
        *random_events(6),
        (None, 5, 1),
        *(("edge", time, 1) for time in (-1, 0, 90, 91)),
    ]
    right = [(key, time) for key, time, _ in random_events(7)[::9]] + [
        (None, 5),
        ("edge", 0),
    ] * 2
    expected = []
    for key, time, value in left:
        matched_times = [
            t for k, t in right if key is not None and k == key and 0 <= time - t <= 90
        ]
        expected += [
            (key, time, value, t) for t in matched_times or [None] * (how == "left")
        ]
    input_dfs = (
        make_df(EVENT_SCHEMA, left),
        make_df("key string, since bigint", right),
    )
    actual_df = interval_join(*input_dfs, "key", "time", "since", 90, how, lanes=lanes)
    assert sorted_rows(actual_df) == sorted_rows(
        make_df(f"{EVENT_SCHEMA}, since bigint", expected)
    )


def test_as_of_join_matches_latest_row_at_or_before_event_time():
    rng = Random(8)
    left, right = (
        [
            (rng.choice(("a", "b", None)), 40_000 * rng.randrange(-9, 9), n)
            for n in range(count)
        ]
        for count in (80, 20)
    )

    def find_as_of_match(key, time):
        candidates = (
            (t, n) for k, t, n in right if key is not None and k == key and t <= time
        )
        return max(candidates, default=(None, None))

    actual_df = as_of_join(
        make_df(EVENT_SCHEMA, left),
        make_df(EVENT_SCHEMA, right),
        "key",
        "time",
        ["value"],
    )
    expected = [(n, *find_as_of_match(key, time)) for key, time, n in left]
    assert sorted_rows(actual_df, "value", "partner.time", "partner.value") == expected
