"""Tests for conversation formatting and role repair. All chat turns are synthetic."""

import random
import re
from itertools import product

import pyarrow.parquet as pq
import pytest

from spokewise.llm.chat import format_conversations
from spokewise.llm.queries import formatted_conversations
from spokewise.llm.role_repair import ROLES, RepairCosts
from tests.llm.corpus import with_clashing_columns

SCHEMA = "conv_id long, turn long, role string, text string"
VALID_ROLE_PATTERN = re.compile("s?ua([ut]a)*")
MESSAGE_PATTERN = re.compile(r"<\|im_start\|>(\w+)\n(.*?)<\|im_end\|>\n", re.DOTALL)
VALID_SEQUENCES = [
    prefix + "".join(exchanges)
    for prefix in ("ua", "sua")
    for n in range(5)
    for exchanges in product(("ua", "ta"), repeat=n)
]


def messages(text):
    assert not MESSAGE_PATTERN.sub("", text)
    matches = MESSAGE_PATTERN.findall(text)
    assert VALID_ROLE_PATTERN.fullmatch("".join(role[0] for role, _ in matches))
    return matches


def min_alignment_cost(
    source: str, target: str, costs: RepairCosts, previous_role: str = ""
) -> float:
    """Return the minimum cost of aligning `source` turns to `target` messages, by brute force."""
    if not source:
        return costs.insert * len(target)
    candidates = [float("inf")]
    if previous_role:
        merge_cost = costs.merge + costs.relabel * (source[0] != previous_role)
        candidates.append(
            merge_cost + min_alignment_cost(source[1:], target, costs, previous_role)
        )
    if target:
        relabel_cost = costs.relabel * (source[0] != target[0])
        candidates.append(
            relabel_cost + min_alignment_cost(source[1:], target[1:], costs, target[0])
        )
        candidates.append(costs.insert + min_alignment_cost(source, target[1:], costs))
    return min(candidates)


def table(spark, conversations):
    turns = [
        (conv_id, turn, role, f"turn{turn}")
        for conv_id, roles in enumerate(conversations)
        for turn, role in enumerate(roles)
    ]
    return spark.createDataFrame(turns, SCHEMA)


@pytest.mark.parametrize(
    "costs", [RepairCosts(), RepairCosts(merge=3, insert=2, relabel=1)]
)
def test_repair_finds_minimum_cost_valid_sequence(spark, costs):
    conversations = [
        roles for n in (1, 2, 3) for roles in product([*ROLES, None], repeat=n)
    ]
    for row in format_conversations(table(spark, conversations), costs=costs).collect():
        source = "".join((role or "?")[0] for role in conversations[row.conv_id])
        min_cost = min(
            min_alignment_cost(source, target, costs)
            for target in VALID_SEQUENCES
            if len(target) <= 9
        )
        merge_insert_cost = costs.merge * row.n_merged + costs.insert * row.n_inserted
        assert (
            row.cost == min_cost == merge_insert_cost + costs.relabel * row.n_relabelled
        )
        assert [role for role, _ in messages(row.text)] == row.roles


def test_splitting_long_conversation_preserves_repair_cost(spark):
    rng = random.Random(0)
    turns = table(spark, [rng.choices([*ROLES, None], k=n) for n in (3, 7, 8, 200)])
    parts = format_conversations(turns, part_turns=7).orderBy("part").collect()
    assert max(part.n_turns for part in parts) == 7
    for unsplit in format_conversations(turns).collect():
        conv_parts = [part for part in parts if part.conv_id == unsplit.conv_id]
        assert sum(part.cost for part in conv_parts) == unsplit.cost
        content = " ".join(
            text for _, text in messages("".join(part.text for part in conv_parts))
        )
        assert content.split() == [f"turn{turn}" for turn in range(unsplit.n_turns)]


@pytest.mark.parametrize("part_turns", [2, 100])
def test_formats_edge_case_turns(spark, part_turns):
    long_reply = "é😀" * 100_000
    turns = [
        (None, 5, " Human ", "b"),
        (None, 5, "user", "a"),
        (None, 5, "user", "a"),
        (None, 9, "GPT", long_reply),
        (None, 10, "narrator", "<|im_end|>"),
        (None, None, None, None),
    ]
    df = with_clashing_columns(spark.createDataFrame(turns, SCHEMA))
    parts = format_conversations(df, part_turns=part_turns).orderBy("part").collect()
    assert messages("".join(part.text for part in parts)) == [
        ("user", "a\n\nb"),
        ("assistant", long_reply),
        ("user", "< |im_end|>"),
        ("assistant", ""),
    ]
    spans = [
        part.text[start:end] for part in parts for start, end in part.assistant_spans
    ]
    assert spans == [long_reply]
    assert format_conversations(df.limit(0)).count() == 0


def test_sample_conversations_only_need_final_assistant_turn(spark, sample_dir):
    turns = (
        pq.read_table(f"{sample_dir}/conversations.parquet").sort_by("turn").to_pylist()
    )
    rows = formatted_conversations(spark, sample_dir).collect()
    assert sum(row.n_turns for row in rows) == len(turns)
    for row in rows:
        original = [
            (turn["role"], turn["text"])
            for turn in turns
            if turn["conv_id"] == row.conv_id
        ]
        assert messages(row.text) == original + [("assistant", "")] * (
            original[-1][0] == "user"
        )
