"""Minimum-cost repair of chat role sequences, using dynamic programming over a state machine of valid turns.

A state is the role of the latest message. Each turn either starts a new message, possibly after empty messages
inserted to reach its role, or is merged into the latest one. In both cases it may be relabeled first. Turns are
never dropped.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

STATES = ("start", "system", "user", "assistant", "tool")
START = STATES.index("start")
ASSISTANT = STATES.index("assistant")

# Sentinel for a turn without a recognized role.
UNKNOWN_ROLE = START

# The roles that may follow each state. A conversation must end with an assistant message.
VALID_TRANSITIONS = {
    "start": ("system", "user"),
    "system": ("user",),
    "user": ("assistant",),
    "assistant": ("user", "tool"),
    "tool": ("assistant", "tool"),
}


@dataclass(frozen=True)
class RepairCosts:
    """The cost of each edit. ``label`` assigns a role to a turn without a known one, and ``relabel`` changes a known role."""

    merge: int = 2
    insert: int = 3
    relabel: int = 4
    label: int = 1


class RepairStep(NamedTuple):
    """The repair for one turn: its resulting state, any empty messages inserted before it, and whether it is merged."""

    cost: float
    state: int
    inserted: tuple[int, ...] = ()
    merged: bool = False


class TurnAutomaton:
    def __init__(self, costs: RepairCosts):
        self._costs = costs
        states = range(len(STATES))
        self._routes = [_find_shortest_paths(state) for state in states]
        self._steps = [
            [
                [self._step(role, source, target) for target in states]
                for source in states
            ]
            for role in states
        ]
        self._step_costs = np.array(
            [[[step.cost for step in row] for row in table] for table in self._steps]
        )
        self._closing_costs = np.array(
            [costs.insert * len(self.closing(state)) for state in states], float
        )

    def closing(self, state: int) -> tuple[int, ...]:
        """Return the roles of the empty messages needed to end a conversation from ``state``."""
        return () if state == ASSISTANT else self._routes[state][ASSISTANT]

    def repair(
        self,
        roles: Sequence[int],
        start_state: int = START,
        end_state: int | None = None,
    ) -> list[RepairStep]:
        """Return the minimum-cost steps from ``start_state`` to ``end_state`` (by default, the end of the conversation)."""
        states = self.cheapest_states(
            self._step_costs[list(roles)], start_state, end_state
        )
        return [
            self._steps[role][source][target]
            for role, source, target in zip(roles, states, states[1:])
        ]

    def transfer_costs(self, roles: Sequence[int]) -> np.ndarray:
        """Return the minimum cost of a sequence of turns from each start state (row) to each end state (column)."""
        costs = self._step_costs[roles[0]]
        for role in roles[1:]:
            costs = (costs[:, :, None] + self._step_costs[role]).min(axis=1)
        return costs

    def cheapest_states(
        self,
        cost_matrices: np.ndarray,
        start_state: int = START,
        end_state: int | None = None,
    ) -> list[int]:
        """Return the Viterbi path through the cost matrices, including both endpoints. Ties go to the lower state index."""
        costs = np.where(np.arange(len(STATES)) == start_state, 0, np.inf)
        backpointers = []
        for cost_matrix in cost_matrices:
            candidate_costs = costs[:, None] + cost_matrix
            backpointers.append(candidate_costs.argmin(axis=0))
            costs = candidate_costs.min(axis=0)
        states = [
            (
                int((costs + self._closing_costs).argmin())
                if end_state is None
                else end_state
            )
        ]
        for predecessors in reversed(backpointers):
            states.append(int(predecessors[states[-1]]))
        return states[::-1]

    def _step(self, role: int, source: int, target: int) -> RepairStep:
        label_cost = (
            0
            if role == target
            else self._costs.label if role == UNKNOWN_ROLE else self._costs.relabel
        )
        candidates = [RepairStep(np.inf, target)]
        if path := self._routes[source].get(target):
            candidates.append(
                RepairStep(
                    label_cost + self._costs.insert * (len(path) - 1), target, path[:-1]
                )
            )
        if source == target != START:
            candidates.append(
                RepairStep(label_cost + self._costs.merge, target, merged=True)
            )
        return min(candidates)


def _find_shortest_paths(source: int) -> dict[int, tuple[int, ...]]:
    """Return the shortest valid role sequence from ``source`` to each reachable state, using breadth-first search."""
    paths, queue = {}, [(source, ())]
    for state, path in queue:
        for next_state in map(STATES.index, VALID_TRANSITIONS[STATES[state]]):
            if next_state not in paths:
                paths[next_state] = (*path, next_state)
                queue.append((next_state, paths[next_state]))
    return paths
