"""Tests for chat role repair. All conversations are synthetic."""

from __future__ import annotations

import random
from functools import cache
from itertools import pairwise, product

from bestiary.llm import queries
from bestiary.llm.role_repair import (
    VALID_TRANSITIONS,
    STATES,
    RepairCosts,
    TurnAutomaton,
)
from tests.llm.support import documents, make_random_text

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
COSTS = RepairCosts()


@cache
def cost_by_brute_force(
    roles: tuple[str, ...], state: str = "start", inserted: int = 0
) -> float:
    """Return the minimum repair cost over all edits at all positions, with up to three consecutive insertions."""
    candidate_costs = [0 if not roles and state == "assistant" else float("inf")]
    if inserted < 3:
        candidate_costs += [
            COSTS.insert + cost_by_brute_force(roles, role, inserted + 1)
            for role in VALID_TRANSITIONS[state]
        ]
    for role in STATES[1:] if roles else ():
        label_cost = (
            0
            if role == roles[0]
            else COSTS.relabel if roles[0] in STATES[1:] else COSTS.label
        )
        if role in VALID_TRANSITIONS[state]:
            candidate_costs.append(label_cost + cost_by_brute_force(roles[1:], role))
        if role == state:
            candidate_costs.append(
                label_cost + COSTS.merge + cost_by_brute_force(roles[1:], role)
            )
    return min(candidate_costs)


def parse_conversation(text: str) -> list[tuple[str, str]]:
    """Parse a ChatML conversation into messages, asserting that its format and role order are valid."""
    *blocks, remainder = text.split("<|im_end|>\n")
    assert remainder == "" and all(block.startswith("<|im_start|>") for block in blocks)
    messages = [
        tuple(block.removeprefix("<|im_start|>").split("\n", 1)) for block in blocks
    ]
    roles = ["start", *(role for role, _ in messages)]
    assert (
        all(
            next_role in VALID_TRANSITIONS[prev_role]
            for prev_role, next_role in pairwise(roles)
        )
        and roles[-1] == "assistant"
    )
    return messages


def test_repair_cost_is_minimal_for_all_short_sequences():
    automaton = TurnAutomaton(COSTS)
    for roles in (
        roles
        for length in range(1, 6)
        for roles in product(range(len(STATES)), repeat=length)
    ):
        steps = automaton.repair(roles)
        cost = sum(step.cost for step in steps) + COSTS.insert * len(
            automaton.closing(steps[-1].state)
        )
        assert cost == cost_by_brute_force(tuple(STATES[role] for role in roles))
