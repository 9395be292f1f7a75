from collections import Counter
from fractions import Fraction

import pytest

from spokewise.llm.mixing import capped_weights, mix_sources, to_integer_shares
from spokewise.llm.pfair import pfair_schedule
from spokewise.llm.queries import tempered_source_mix
from tests.llm.corpus import EDGE_CASE_ROWS, documents


def earliest_deadline_first(shares, num_slots):
    period, served = sum(shares), [0] * len(shares)
    for slot in range(num_slots):
        released = [
            i for i, share in enumerate(shares) if served[i] * period // share <= slot
        ]
        chosen = min(released, key=lambda i: -(-(served[i] + 1) * period // shares[i]))
        served[chosen] += 1
        yield chosen


def max_lag(sequence, weights):
    served, worst_lag = Counter(), 0
    for length, source in enumerate(sequence, 1):
        served[source] += 1
        worst_lag = max(
            worst_lag, *(abs(served[name] - w * length) for name, w in weights.items())
        )
    return worst_lag


@pytest.mark.parametrize("shares", [[1], [50, 1, 1, 1, 1, 1, 1, 1], [7, 7, 11, 3, 29]])
def test_full_period_matches_earliest_deadline_first_with_lag_below_one(spark, shares):
    schedule = pfair_schedule(spark, shares, sum(shares))
    source_order = [row["index"] for row in sorted(schedule.collect())]
    assert source_order == list(earliest_deadline_first(shares, sum(shares)))
    assert (
        max_lag(
            source_order, {i: Fraction(s, sum(shares)) for i, s in enumerate(shares)}
        )
        < 1
    )


@pytest.mark.parametrize(
    "shares",
    [
        [4001, 2999, 1501, 700, 13, 7, 5, 3, 2, 1, 1],
        [2**n + n for n in range(12)],
        [10**15 // n**3 + 1 for n in range(1, 10)],
    ],
)
def test_independently_scheduled_frames_match_sequential_schedule(spark, shares):
    schedule = sorted(
        pfair_schedule(spark, shares, 6001, frame_slots=1, scan_width=9).collect()
    )
    assert [row["index"] for row in schedule] == list(
        earliest_deadline_first(shares, 6001)
    )
    assert all(row.release <= row.slot < row.deadline for row in schedule)


def test_meets_all_deadlines_with_1000_sources(spark):
    shares = [10**6 // n for n in range(1, 1001)]
    schedule = pfair_schedule(spark, shares, 16_000).collect()
    assert all(row.release <= row.slot < row.deadline for row in schedule)
    served = Counter(row["index"] for row in schedule)
    assert all(
        abs(served[i] - 16_000 * s / sum(shares)) < 1 for i, s in enumerate(shares)
    )


def test_blocks_follow_weights_and_exhausted_source_starts_new_epoch(spark):
    docs = documents(spark, ["x"] * 310, ["a"] * 200 + ["b"] * 100 + [None] * 10)
    mixed = mix_sources(
        docs, {"a": 0.5, "b": 0.3, None: 0.2}, total_rows=302, block_rows=4
    )
    rows = mixed.orderBy("position").collect()
    assert [row.position for row in rows] == list(range(302))
    expected = [[None, "a", "b"][i] for i in earliest_deadline_first([2, 5, 3], 76)]
    assert [row.source for row in rows] == [expected[p // 4] for p in range(302)]
    assert all(row.release <= row.slot < row.deadline for row in rows)
    seen = Counter()
    for row in rows:
        assert row.epoch == seen[row.doc_id]
        seen[row.doc_id] += 1
    assert {seen[doc_id] for doc_id in range(300, 310)} <= {6, 7}


def test_mix_without_total_rows_stops_before_first_repeat(spark):
    docs = documents(spark, ["x"] * 75, ["a"] * 50 + ["b"] * 20 + ["unweighted"] * 5)
    mixed = mix_sources(docs.repartition(3), {"a": 1, "b": 1, "absent": 5}).collect()
    assert Counter(row.source for row in mixed) == {"a": 21, "b": 20}
    assert len({row.doc_id for row in mixed}) == 41


def test_converts_weights_to_integer_shares():
    assert to_integer_shares({"b": 0.25, "a": 0.75, "c": 0}) == {"a": 3, "b": 1}
    assert to_integer_shares({"a": 1, "b": 1e-9}) == {"a": 10**9, "b": 1}
    shares = to_integer_shares({"a": 2**0.5, "b": 1, None: 1e-300})
    assert (
        shares["a"] / shares["b"] == pytest.approx(2**0.5, 1e-14) and shares[None] == 1
    )
    assert to_integer_shares({}) == to_integer_shares({"a": 0}) == {}
    small_sources = {"b": 5, "c": 4, "d": 1}
    assert capped_weights({"hot": 90, **small_sources}) == {"hot": 50, **small_sources}
    with pytest.raises(ValueError):
        to_integer_shares({"a": float("nan")})


@pytest.mark.parametrize("n_ordinary, n_tiny", [(20, 1000), (20, 9000), (2, 1000)])
def test_long_tail_of_tiny_sources_does_not_downweight_ordinary_sources(
    n_ordinary, n_tiny
):
    sizes = {f"ordinary{i}": 10_000 for i in range(n_ordinary)}
    sizes |= {f"tiny{i}": 1 for i in range(n_tiny)}
    assert capped_weights(sizes) == sizes
    weights = capped_weights({"hot": 200_000, **sizes})
    assert weights.pop("hot") < 200_000 and weights == sizes


def test_handles_edge_case_rows(odd_docs, no_docs):
    mixed = mix_sources(odd_docs, Counter(row[3] for row in EDGE_CASE_ROWS)).collect()
    assert Counter(row[:5] for row in mixed) == Counter(EDGE_CASE_ROWS)
    assert sorted(row.position for row in mixed) == list(range(len(EDGE_CASE_ROWS)))
    assert {(row["rank"], row["odd.name`"]) for row in mixed} == {("mine", "mine")}
    assert mix_sources(no_docs, {"web": 1}, total_rows=5).count() == 0


def test_every_prefix_of_sample_mix_matches_target_weights(spark, sample_dir, sample):
    rows = tempered_source_mix(spark, sample_dir).orderBy("position").collect()
    assert len(rows) == len(sample)
    assert all(row.text == sample[row.doc_id]["text"] for row in rows)
    assert (
        max_lag([row.source for row in rows], {row.source: row.weight for row in rows})
        < 1
    )
