"""Repair conversations into valid role sequences at minimum cost and render them for training.

A valid conversation is an optional system message followed by alternating user and assistant messages, ending with
the assistant. The automaton's state is the role of the last message. Each turn is kept, relabelled, or merged into
the previous message, and empty messages may be inserted; dynamic programming finds the minimum-cost edit sequence.

Conversations are repaired in parts of bounded length. For a long conversation, each part is first reduced to a
small state-to-state cost matrix. Combining the matrices in groups of bounded size determines the states at the part
boundaries, so the repair is globally optimal even though no task ever holds the whole conversation.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from functools import reduce
from itertools import accumulate, pairwise
from operator import add
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_list,
    collect_set,
    create_map,
    expr,
    floor,
    isnull,
    lit,
    lower,
    posexplode,
    sort_array,
    struct,
    trim,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ingot.llm.documents import text_or_empty
from ingot.operators.joins import lookup
from ingot.operators.ranking import running_sums
from ingot.runtime import materialize

START, SYSTEM, USER, ASSISTANT = STATES = ("start", "system", "user", "assistant")
_ALLOWED_TRANSITIONS = {
    START: (SYSTEM, USER),
    SYSTEM: (USER,),
    USER: (ASSISTANT,),
    ASSISTANT: (USER,),
}

# Alternative role names used by chat datasets.
_ROLE_ALIASES = {
    "human": USER,
    "prompter": USER,
    "bot": ASSISTANT,
    "model": ASSISTANT,
    "developer": SYSTEM,
}

Matrix = list[list[float]]
_MATRIX_TYPE = "array<array<double>>"
_RESULT_SCHEMA = (
    "part long, n_turns long, cost long, n_merged long, n_relabelled long, n_inserted long, "
    "roles array<string>, text string, assistant_spans array<struct<start: long, end: long>>"
)


class RepairCosts(NamedTuple):
    """Cost of each repair operation. Merging a turn into a message with a different role also incurs `relabel`."""

    merge: int = 1
    insert: int = 2
    relabel: int = 3


class ChatTemplate(NamedTuple):
    """Message delimiters and the separator for merged turns. In turn text, `marker` is escaped as `defused`."""

    opening: str = "<|im_start|>{role}\n"
    closing: str = "<|im_end|>\n"
    joiner: str = "\n\n"
    marker: str = "<|"
    defused: str = "< |"


class RepairStep(NamedTuple):
    """One edit: 'insert' an empty message, 'open' a message with the next turn, or 'merge' it into the last message."""

    action: str
    role: str


def find_min_cost_repairs(
    roles: Sequence[str | None], entry: str, costs: RepairCosts
) -> dict[str, tuple[int, list[RepairStep]]]:
    """Return the minimum cost and steps to repair `roles` for each exit state reachable from `entry`."""

    def relax(
        paths: dict, step: RepairStep, cost: int, backpointer: tuple | None
    ) -> None:
        if step.role not in paths or cost < paths[step.role][0]:
            paths[step.role] = cost, (step, backpointer)

    def relax_insertions(paths: dict) -> dict:
        # Assistant to user is the only backward transition in STATES order, so one pass covers all reachable states.
        for state in STATES:
            for role in _ALLOWED_TRANSITIONS[state] if state in paths else ():
                relax(
                    paths,
                    RepairStep("insert", role),
                    paths[state][0] + costs.insert,
                    paths[state][1],
                )
        return paths

    def backtrack(backpointer: tuple | None) -> Iterator[RepairStep]:
        while backpointer:
            step, backpointer = backpointer
            yield step

    paths = relax_insertions({entry: (0, None)})
    for input_role in roles:
        next_paths: dict = {}
        for state, (cost, backpointer) in paths.items():
            for role in _ALLOWED_TRANSITIONS[state]:
                relax(
                    next_paths,
                    RepairStep("open", role),
                    cost + costs.relabel * (role != input_role),
                    backpointer,
                )
            if state != START:
                relax(
                    next_paths,
                    RepairStep("merge", state),
                    cost + costs.merge + costs.relabel * (state != input_role),
                    backpointer,
                )
        paths = relax_insertions(next_paths)
    return {
        state: (cost, list(backtrack(backpointer))[::-1])
        for state, (cost, backpointer) in paths.items()
    }


def _render_part(part: dict, costs: RepairCosts, template: ChatTemplate) -> dict:
    """Repair and render one part. A message is closed when the next one opens, so it can span part boundaries."""
    state, turns = part["entry"], iter(part["turns"])
    cost, steps = find_min_cost_repairs(
        [turn["role"] for turn in part["turns"]], state, costs
    )[part["exit"]]
    fragments, spans, offset, n_relabelled = [], [], 0, 0

    def append_text(fragment: str, role: str | None) -> None:
        nonlocal offset
        if role == ASSISTANT and fragment:
            start = (
                spans.pop()["start"] if spans and spans[-1]["end"] == offset else offset
            )
            spans.append({"start": start, "end": offset + len(fragment)})
        fragments.append(fragment)
        offset += len(fragment)

    for action, role in steps:
        if action == "merge":
            append_text(template.joiner, role)
        else:
            append_text("" if state == START else template.closing, state)
            append_text(template.opening.format(role=role), None)
        if action != "insert":
            turn = next(turns)
            n_relabelled += turn["role"] != role
            append_text(turn["text"].replace(template.marker, template.defused), role)
        state = role
    append_text(template.closing if part["is_last"] else "", state)

    action_counts = Counter(action for action, _ in steps)
    return {
        "conv_id": part["conv_id"],
        "part": part["part"],
        "n_turns": len(part["turns"]),
        "cost": cost,
        "n_merged": action_counts["merge"],
        "n_relabelled": n_relabelled,
        "n_inserted": action_counts["insert"],
        "roles": [role for action, role in steps if action != "merge"],
        "text": "".join(fragments),
        "assistant_spans": spans,
    }


def _build_cost_matrix(roles: Sequence[str | None], costs: RepairCosts) -> Matrix:
    """Build the matrix of minimum repair costs for `roles`, indexed by entry state and exit state."""
    repairs_by_entry = (find_min_cost_repairs(roles, entry, costs) for entry in STATES)
    return [
        [repairs[state][0] if state in repairs else math.inf for state in STATES]
        for repairs in repairs_by_entry
    ]


def _min_plus_product(first: Matrix, second: Matrix) -> Matrix:
    """Combine the cost matrices of two consecutive segments using the min-plus product."""
    return [[min(map(add, row, column)) for column in zip(*second)] for row in first]


def _find_min_cost_path(
    matrices: Sequence[Matrix], entry: str, goal: str
) -> list[tuple[str, str]]:
    """Return each segment's entry and exit states along a minimum-cost path from `entry` to `goal`."""
    start = STATES.index(entry)
    path = [STATES.index(goal)]
    for prefix_costs, matrix in reversed(
        list(zip(accumulate(matrices, _min_plus_product), matrices[1:]))
    ):
        total_costs = [
            prefix_cost + row[path[-1]]
            for prefix_cost, row in zip(prefix_costs[start], matrix)
        ]
        path.append(total_costs.index(min(total_costs)))
    return list(pairwise(STATES[index] for index in reversed([*path, start])))


def _solve_boundary_states(segments: DataFrame, group_size: int) -> DataFrame:
    """Return (conv_id, part, entry, exit) for `segments` (conv_id, part, matrix) by recursively solving groups."""
    if segments.where("part > 0").isEmpty():
        return segments.select(
            "conv_id", "part", lit(START).alias("entry"), lit(ASSISTANT).alias("exit")
        )

    @arrow_udf(_MATRIX_TYPE)
    def combine_matrices(groups: pa.Array) -> pa.Array:
        return pa.array(
            [reduce(_min_plus_product, matrices) for matrices in groups.to_pylist()]
        )

    @arrow_udf("array<array<string>>")
    def find_paths(groups: pa.Array, entries: pa.Array, goals: pa.Array) -> pa.Array:
        return pa.array(
            list(
                map(
                    _find_min_cost_path,
                    groups.to_pylist(),
                    entries.to_pylist(),
                    goals.to_pylist(),
                )
            )
        )

    ordered_matrices = sort_array(collect_list(struct("part", "matrix"))).getField(
        "matrix"
    )
    groups = segments.groupBy("conv_id", floor(col("part") / group_size)).agg(
        ordered_matrices
    )
    groups = materialize(
        groups.toDF("conv_id", "part", "matrices").withColumn(
            "matrix", combine_matrices("matrices")
        )
    )
    group_states = _solve_boundary_states(groups.drop("matrices"), group_size)
    solved_groups = lookup(groups, group_states, ["conv_id", "part"], null_matches=True)
    return solved_groups.select(
        "conv_id", "part", posexplode(find_paths("matrices", "entry", "exit"))
    ).selectExpr(
        "conv_id",
        f"part * {group_size} + pos AS part",
        "col[0] AS entry",
        "col[1] AS exit",
    )


def _split_conversations(
    turns: DataFrame, costs: RepairCosts, part_turns: int
) -> DataFrame:
    """Split into parts (conv_id, part, turns, entry, exit, is_last) of at most `part_turns` distinct, sorted turns."""

    def collect_turns(df: DataFrame, part: Column, is_last: Column) -> DataFrame:
        groups = df.groupBy("conv_id", part.cast("long").alias("part"))
        return groups.agg(
            sort_array(collect_set("turn")).alias("turns"),
            F.max(is_last).alias("is_last"),
        )

    @arrow_udf(_MATRIX_TYPE)
    def build_cost_matrices(role_lists: pa.Array) -> pa.Array:
        return pa.array(
            [_build_cost_matrix(roles, costs) for roles in role_lists.to_pylist()]
        )

    long_ids = materialize(
        turns.groupBy("conv_id").count().where(col("count") > part_turns)
    )
    short_convs, long_convs = (
        lookup(turns, long_ids, ["conv_id"], how, null_matches=True)
        for how in ("anti", "semi")
    )
    single_parts = collect_turns(short_convs, lit(0), lit(True)).withColumns(
        {"entry": lit(START), "exit": lit(ASSISTANT)}
    )
    if long_ids.isEmpty():
        return single_parts
    numbered = running_sums(
        long_convs.distinct(), ["conv_id"], [col("turn")], position=lit(1)
    )
    split_parts = collect_turns(
        numbered,
        floor((col("position") - 1) / part_turns),
        expr("position = position_total"),
    )
    segments = materialize(
        split_parts.select(
            "conv_id", "part", build_cost_matrices("turns.role").alias("matrix")
        )
    )
    boundary_states = _solve_boundary_states(segments, max(part_turns, 2))
    return single_parts.unionByName(
        lookup(split_parts, boundary_states, ["conv_id", "part"], null_matches=True)
    )


def format_conversations(
    turns: DataFrame,
    costs: RepairCosts = RepairCosts(),
    template: ChatTemplate = ChatTemplate(),
    part_turns: int = 1024,
) -> DataFrame:
    """Repair and render `turns` (conv_id, turn, role, text), returning one row per conversation and zero-based `part`.

    Each row has the part's `n_turns`, its repair `cost` and counts, the `roles` of the messages that start in it,
    its `text`, and the `assistant_spans` to train on, as code point offsets. Only conversations longer than
    `part_turns` turns are split; concatenate their parts in order to get the full text. No turn's text is lost.

    Turns are sorted by number (nulls last), then by role and text. Duplicate rows count once. Roles are
    case-insensitive; null or unknown roles are always relabelled. Null text is treated as empty, and all rows with a
    null `conv_id` form one conversation. Other columns are ignored, and empty input produces empty output.
    """
    input_role = lower(trim("role"))
    aliases = create_map(
        *(lit(name) for pair in _ROLE_ALIASES.items() for name in pair)
    )
    turn = struct(
        isnull("turn"),
        "turn",
        coalesce(aliases[input_role], input_role).alias("role"),
        text_or_empty().alias("text"),
    )
    parts = _split_conversations(
        turns.select("conv_id", turn.alias("turn")), costs, part_turns
    )
    schema = StructType(
        [
            *parts.select("conv_id").schema.toNullable(),
            *StructType.fromDDL(_RESULT_SCHEMA),
        ]
    )
    arrow_schema = to_arrow_schema(schema)

    def render_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [_render_part(part, costs, template) for part in batch.to_pylist()]
            yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    return parts.mapInArrow(render_batches, schema)
