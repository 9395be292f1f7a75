"""Render conversations with a chat template after a minimum-cost repair of their roles.

Conversations of any length are repaired optimally without being collected into a single task. Long
conversations are split into parts. Each part computes a small cost matrix between all pairs of
automaton states, the minimum-cost state sequence is found from these matrices, and each part is
then rendered between its entry and exit states.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_set,
    lit,
    lower,
    make_valid_utf8,
    map_from_arrays,
    sort_array,
    struct,
    transform,
    trim,
    try_element_at,
)
from pyspark.sql.pandas.types import from_arrow_schema

from spokewise.llm.ordering import with_rank
from spokewise.llm.role_repair import ROLES, START_STATE, STATES, Automaton, RepairCosts
from spokewise.llm.rows import column, int_divide
from spokewise.operators.shaping import union_all
from spokewise.session import materialize, ship_package

# Aliases that public chat datasets use for the four roles.
ROLE_ALIASES = {
    "human": "user",
    "ai": "assistant",
    "bot": "assistant",
    "gpt": "assistant",
    "model": "assistant",
    "developer": "system",
    "function": "tool",
}

_RENDERED_SCHEMA = pa.schema(
    {
        "text": pa.string(),
        "roles": pa.list_(pa.string()),
        "assistant_spans": pa.list_(
            pa.struct({"start": pa.int64(), "end": pa.int64()})
        ),
        "n_turns": pa.int64(),
        "n_merged": pa.int64(),
        "n_relabelled": pa.int64(),
        "n_inserted": pa.int64(),
        "cost": pa.float64(),
    }
)


@dataclass(frozen=True)
class ChatTemplate:
    """Message delimiters. Any `marker` in message text is escaped to prevent delimiter injection."""

    opening: str = "<|im_start|>{role}\n"
    closing: str = "<|im_end|>\n"
    between_merged: str = "\n\n"
    marker: str = "<|"
    defused_marker: str = "< |"


def _render(
    turns: list[dict],
    entry_state: str,
    exit_state: str | None,
    automaton: Automaton,
    template: ChatTemplate,
) -> dict:
    """Render turns from `entry_state` to `exit_state`, or to the end of the conversation if None."""
    paths = automaton.cheapest_paths([turn["role"] for turn in turns], entry_state)
    final_state = exit_state or automaton.best_exit(
        {state: path.cost for state, path in paths.items()}
    )
    moves, trailing_roles = paths[final_state].moves(), (
        () if exit_state else automaton.ending(final_state)
    )
    fragments, roles, spans, offset = [], [], [], 0

    def write(fragment: str) -> None:
        nonlocal offset
        fragments.append(fragment)
        offset += len(fragment)

    def start_messages(*new_roles: str) -> None:
        for role in new_roles:
            write(template.closing if roles or entry_state != START_STATE else "")
            write(template.opening.format(role=role))
            roles.append(role)

    for turn, move in zip(turns, moves):
        if move.merged:
            write(template.between_merged)
        else:
            start_messages(*move.inserted, move.role)
        text = turn["text"].replace(template.marker, template.defused_marker)
        if move.role == "assistant" and text:
            spans.append({"start": offset, "end": offset + len(text)})
        write(text)
    start_messages(*trailing_roles)
    write("" if exit_state else template.closing)
    return {
        "text": "".join(fragments),
        "roles": roles,
        "assistant_spans": spans,
        "n_turns": len(turns),
        "n_merged": sum(move.merged for move in moves),
        "n_relabelled": sum(
            move.role != turn["role"] for turn, move in zip(turns, moves)
        ),
        "n_inserted": sum(len(move.inserted) for move in moves) + len(trailing_roles),
        "cost": paths[final_state].cost + automaton.costs.insert * len(trailing_roles),
    }


def _group_turns_by_part(turns: DataFrame) -> DataFrame:
    sorted_turns = sort_array(collect_set(struct("unnumbered", "turn", "role", "text")))
    turn_contents = transform(
        sorted_turns, lambda turn: turn.dropFields("unnumbered", "turn")
    )
    return turns.groupBy("conversation", "part").agg(turn_contents.alias("turns"))


def _compute_boundary_states(parts: DataFrame, automaton: Automaton) -> DataFrame:
    """Return each part's `entry` and `exit` state in the optimal repair. The last exit is null."""

    @arrow_udf("array<double>")
    def compute_transition_costs(role_lists: pa.Array) -> pa.Array:
        def build_cost_matrix(roles: list[str | None]) -> list[float]:
            rows = (
                automaton.cheapest_paths(roles, entry_state) for entry_state in STATES
            )
            return [
                row[end].cost if end in row else math.inf
                for row in rows
                for end in STATES
            ]

        return pa.array(
            map(build_cost_matrix, role_lists.to_pylist()), pa.list_(pa.float64())
        )

    def viterbi_decode(part_costs: pa.Table) -> pa.Table:
        part_costs = part_costs.sort_by("part")
        flat_costs = part_costs["costs"].combine_chunks().flatten().to_numpy()
        min_costs = np.where(np.array(STATES) == START_STATE, 0, np.inf)
        backpointers = []
        for cost_matrix in flat_costs.reshape(-1, len(STATES), len(STATES)):
            path_costs = min_costs[:, None] + cost_matrix
            min_costs = path_costs.min(axis=0)
            backpointers.append(path_costs.argmin(axis=0))
        states = [automaton.best_exit(dict(zip(STATES, min_costs)))]
        for predecessors in reversed(backpointers):
            states.append(STATES[predecessors[STATES.index(states[-1])]])
        entry_states = states[:0:-1]
        exit_states = pa.array([*entry_states[1:], None], pa.string())
        with_entry = part_costs.drop_columns("costs").append_column(
            "entry", pa.array(entry_states)
        )
        return with_entry.append_column("exit", exit_states)

    cost_matrices = parts.select(
        "conversation", "part", compute_transition_costs("turns.role").alias("costs")
    )
    schema = (
        cost_matrices.drop("costs").schema.add("entry", "string").add("exit", "string")
    )
    return cost_matrices.groupBy("conversation").applyInArrow(viterbi_decode, schema)


def _parts(turns: DataFrame, automaton: Automaton, part_turns: int) -> DataFrame:
    turn_counts = turns.groupBy("conversation").count()
    long_conversations = materialize(turn_counts.where(col("count") > part_turns))
    null_exit = lit(None).cast("string")
    first_part = lit(0).cast("long")
    unsplit_turns = turns.join(
        long_conversations, "conversation", "left_anti"
    ).withColumn("part", first_part)
    single_parts = _group_turns_by_part(unsplit_turns).withColumns(
        {"entry": lit(START_STATE), "exit": null_exit}
    )
    if long_conversations.isEmpty():
        return single_parts
    distinct_turns = turns.join(
        long_conversations, "conversation", "left_semi"
    ).distinct()
    ranked = with_rank(
        distinct_turns, "conversation", ["unnumbered", "turn", "role", "text"]
    )
    parts = materialize(
        _group_turns_by_part(
            ranked.withColumn("part", int_divide(col("rank"), part_turns))
        )
    )
    return union_all(
        [
            single_parts,
            parts.join(_compute_boundary_states(parts, automaton), parts.columns[:2]),
        ]
    )


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    costs: RepairCosts = RepairCosts(),
    final_roles: Sequence[str] = ("assistant",),
    part_turns: int = 2048,
    id_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
) -> DataFrame:
    """Repair and render every conversation, preserving turn order and each turn's full text.

    A valid conversation is an optional system message followed by alternating user and assistant
    messages; a tool may reply to the assistant instead of the user. It ends with one of `final_roles`.

    Returns the id, `part`, the rendered `text`, the `roles` of the messages that start in it, the
    `assistant_spans` to train on (code point offsets, excluding inserted messages), turn and edit
    counts, and the repair `cost`. A conversation has a single part, numbered 0, unless it exceeds
    `part_turns` turns; its full text is then the concatenation of its parts in order.

    Roles are trimmed and lowercased; null or unknown roles are relabelled. Null text is treated as
    empty. Null turn numbers sort last, and ties are broken by role and then text. Exact duplicate
    turns are dropped. Turns with a null id form one conversation. All other columns are ignored and
    dropped. Empty input produces an empty result.
    """
    if part_turns < 1:
        raise ValueError("part_turns must be at least 1")
    automaton = Automaton(costs, final_roles)

    def render_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for offset in range(0, batch.num_rows, 256):
                chunk = batch.slice(offset, 256)
                rendered = [
                    _render(
                        part["turns"], part["entry"], part["exit"], automaton, template
                    )
                    for part in chunk.select(["turns", "entry", "exit"]).to_pylist()
                ]
                output_batch = pa.RecordBatch.from_pylist(rendered, _RENDERED_SCHEMA)
                yield output_batch.add_column(0, "id", chunk["id"]).add_column(
                    1, "part", chunk["part"]
                )

    canonical_roles = {role: role for role in ROLES} | ROLE_ALIASES
    role_map = map_from_arrays(
        lit(list(canonical_roles)), lit(list(canonical_roles.values()))
    )
    ship_package(turns.sparkSession)
    normalized = turns.select(
        # Wrap the id in a struct to make joins and grouping null-safe.
        struct(column(id_col).alias("id")).alias("conversation"),
        column(turn_col).isNull().alias("unnumbered"),
        column(turn_col).alias("turn"),
        try_element_at(role_map, lower(trim(column(role_col)))).alias("role"),
        coalesce(make_valid_utf8(column(text_col)), lit("")).alias("text"),
    )
    parts = _parts(normalized, automaton, part_turns)
    parts = parts.select("conversation.id", "part", "turns", "entry", "exit")
    schema = parts.select("id", "part").schema
    for field in from_arrow_schema(_RENDERED_SCHEMA):
        schema.add(field)
    return parts.mapInArrow(render_batches, schema).withColumnRenamed("id", id_col)
