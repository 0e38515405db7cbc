"""Render conversations for training after a minimum-cost repair of their roles (:mod:`bestiary.llm.role_repair`).

A conversation too long for one row is split into parts. Each part is summarized by a state-to-state cost matrix,
the boundary states are chosen from those matrices alone, and the parts are then repaired in parallel. The total
cost equals that of the optimal repair of the whole conversation.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from bestiary.llm.corpus import text_or_empty
from bestiary.llm.role_repair import (
    START,
    STATES,
    UNKNOWN_ROLE,
    RepairCosts,
    RepairStep,
    TurnAutomaton,
)
from bestiary.operators.joins import skew_join
from bestiary.operators.ordering import with_ordered_columns
from bestiary.sources.scratch import materialize, materialize_and_measure

# Maps alternative role names used by datasets to the canonical ones.
ROLE_ALIASES = {
    "developer": "system",
    "human": "user",
    "prompter": "user",
    "ai": "assistant",
    "bot": "assistant",
    "model": "assistant",
    "function": "tool",
}

_RENDERED_SCHEMA = (
    "conv_id bigint, part bigint, n_turns bigint, n_merged bigint, n_relabelled bigint, n_inserted bigint, "
    "cost bigint, text string, messages array<struct<role: string, start: bigint, end: bigint, turns: bigint>>"
)
_COLLECT_TURNS_SQL = (
    "sort_array(collect_set(struct(unnumbered, turn, role, tiebreak, text))) AS turns"
)


@dataclass(frozen=True)
class ChatTemplate:
    """Message format: ``opening``, the role, a newline, the content, ``closing`` and a newline."""

    opening: str = "<|im_start|>"
    closing: str = "<|im_end|>"
    between_merged: str = "\n\n"

    def defuse(self, content: str) -> str:
        """Escape template markers in ``content`` by inserting a space, to prevent message injection."""
        pattern = "|".join(
            re.escape(marker) for marker in (self.opening, self.closing) if marker
        )
        return (
            re.sub(pattern, lambda match: f"{match[0][0]} {match[0][1:]}", content)
            if pattern
            else content
        )


def format_conversations(
    turns: DataFrame,
    costs: RepairCosts = RepairCosts(),
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = 4096,
) -> DataFrame:
    """Repair and render the conversations in ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    Returns one row per conversation, or one per ``part`` if it exceeds ``turns_per_part`` turns; concatenating the
    parts gives the full text. Each row has ``conv_id``, ``n_turns``, the repair counts (``n_merged``,
    ``n_relabelled``, ``n_inserted``), their ``cost``, the ``text`` and its ``messages``. Each message has a ``role``,
    the ``start`` and ``end`` of its content in code points, and its number of source ``turns`` (0 if inserted).

    Rows are deduplicated. Turns with the same number are ordered by role and then by text hash, and unnumbered turns
    sort last. Null text is treated as empty, null or unknown roles are assigned by the repair, and rows with a null
    ``conv_id`` form one conversation. Texts are never truncated. Empty input produces empty output.
    """
    automaton = TurnAutomaton(costs)
    turns = _normalize_turns(turns)
    long_counts = (
        turns.groupBy("conversation").count().where(F.col("count") > turns_per_part)
    )
    long_keys, metrics = materialize_and_measure(
        long_counts.select("conversation"), conversations="count(*)"
    )
    if metrics["conversations"]:
        short_turns, long_turns = (
            skew_join(turns, long_keys, ["conversation"], how)
            for how in ("left_anti", "left_semi")
        )
        parts = _group_conversations(short_turns).unionByName(
            _split_conversations(long_turns, turns_per_part, automaton)
        )
    else:
        parts = _group_conversations(turns)
    schema = StructType.fromDDL(_RENDERED_SCHEMA)
    parts = parts.selectExpr(
        "conversation.conv_id", "part", "entry", "leave", "turns.role", "turns.text"
    )
    return parts.mapInArrow(
        partial(_render_parts, automaton, costs, template, to_arrow_schema(schema)),
        schema,
    )


def _normalize_turns(turns: DataFrame) -> DataFrame:
    """Map roles to automaton states and wrap ``conv_id`` in a struct to make it a null-safe join key."""
    canonical_roles = {name: name for name in STATES} | ROLE_ALIASES
    state_map = F.create_map(
        *(
            F.lit(x)
            for name, role in canonical_roles.items()
            for x in (name, STATES.index(role))
        )
    )
    return turns.select(
        F.struct(F.col("conv_id").cast("bigint").alias("conv_id")).alias(
            "conversation"
        ),
        F.isnull("turn").alias("unnumbered"),
        "turn",
        F.coalesce(
            F.try_element_at(state_map, F.lower(F.trim("role"))), F.lit(UNKNOWN_ROLE)
        ).alias("role"),
        F.xxhash64(text_or_empty()).alias("tiebreak"),
        text_or_empty().alias("text"),
    )


def _group_conversations(turns: DataFrame) -> DataFrame:
    conversations = turns.groupBy("conversation").agg(F.expr(_COLLECT_TURNS_SQL))
    return conversations.selectExpr(
        "*", "0L AS part", f"{START} AS entry", "CAST(NULL AS int) AS leave"
    )


def _split_conversations(
    turns: DataFrame, turns_per_part: int, automaton: TurnAutomaton
) -> DataFrame:
    """Split conversations into parts with their optimal entry and exit states. The last part's exit state is null."""

    @F.arrow_udf("array<double>")
    def compute_transfer_costs(roles: pa.Array) -> pa.Array:
        return pa.array(
            [automaton.transfer_costs(part).ravel() for part in roles.to_pylist()],
            pa.list_(pa.float64()),
        )

    def choose_boundary_states(parts: pa.Table) -> pa.Table:
        parts = parts.sort_by("part")
        cost_matrices = np.stack(parts["costs"].to_numpy()).reshape(
            -1, len(STATES), len(STATES)
        )
        entry_states = automaton.cheapest_states(cost_matrices)[:-1]
        states = {
            "entry": pa.array(entry_states, pa.int32()),
            "leave": pa.array([*entry_states[1:], None], pa.int32()),
        }
        return pa.table(
            {"conversation": parts["conversation"], "part": parts["part"], **states}
        )

    order_cols = ["unnumbered", "turn", "role", "tiebreak"]
    numbered = with_ordered_columns(
        turns.distinct(), ["conversation"], order_cols, running={"number": "1"}
    )
    part = F.expr(f"(number - 1) DIV {turns_per_part}").alias("part")
    parts = materialize(
        numbered.groupBy("conversation", part).agg(F.expr(_COLLECT_TURNS_SQL))
    )
    part_costs = parts.select(
        "conversation", "part", compute_transfer_costs("turns.role").alias("costs")
    )
    schema = "conversation struct<conv_id: bigint>, part bigint, entry int, leave int"
    return parts.join(
        part_costs.groupBy("conversation").applyInArrow(choose_boundary_states, schema),
        ["conversation", "part"],
    )


def _render_parts(
    automaton: TurnAutomaton,
    costs: RepairCosts,
    template: ChatTemplate,
    schema: pa.Schema,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        # Cache repairs because there are few distinct role sequences.
        repair = cache(automaton.repair)
        for start in range(0, len(batch), 256):
            rows = []
            for part in batch.slice(start, 256).to_pylist():
                steps = repair(tuple(part["role"]), part["entry"], part["leave"])
                closing_states = (
                    automaton.closing(steps[-1].state) if part["leave"] is None else ()
                )
                repair_stats = _count_repairs(part, steps, closing_states, costs)
                rows.append(
                    part
                    | repair_stats
                    | _render_part(part, steps, closing_states, template)
                )
            yield pa.RecordBatch.from_pylist(rows, schema)


def _count_repairs(
    part: dict,
    steps: list[RepairStep],
    closing_states: tuple[int, ...],
    costs: RepairCosts,
) -> dict:
    return {
        "n_turns": len(steps),
        "n_merged": sum(step.merged for step in steps),
        "n_relabelled": sum(
            step.state != role for step, role in zip(steps, part["role"])
        ),
        "n_inserted": sum(len(step.inserted) for step in steps) + len(closing_states),
        "cost": sum(step.cost for step in steps) + costs.insert * len(closing_states),
    }


def _render_part(
    part: dict,
    steps: list[RepairStep],
    closing_states: tuple[int, ...],
    template: ChatTemplate,
) -> dict:
    """Render a part's text and message spans. A non-final part leaves its last message open so it can be continued."""
    contents: list[tuple[int, list[str]]] = []
    for step, text in zip(steps, part["text"]):
        if not (step.merged and contents):
            contents += [(state, []) for state in (*step.inserted, step.state)]
        contents[-1][1].append(template.defuse(text))
    contents += [(state, []) for state in closing_states]

    fragments, messages, offset = [], [], 0
    for state, texts in contents:
        if not messages and steps[0].merged:
            prefix = template.between_merged
        else:
            prev_closing = (
                f"{template.closing}\n" if messages or part["entry"] != START else ""
            )
            prefix = f"{prev_closing}{template.opening}{STATES[state]}\n"
        fragments += [prefix, template.between_merged.join(texts)]
        start = offset + len(prefix)
        offset = start + len(fragments[-1])
        messages.append(
            {"role": STATES[state], "start": start, "end": offset, "turns": len(texts)}
        )
    if part["leave"] is None:
        fragments.append(f"{template.closing}\n")
    return {"text": "".join(fragments), "messages": messages}
