"""A backoff n-gram model as a weighted automaton with failure arcs (Allauzen, Mohri and Roark, 2003)."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from bestiary.llm.arrays import find_in_sorted

ROOT = 0

# Number of consecutive symbols per lane. The traversal is vectorized across lanes.
_LANE_LENGTH = 128


@dataclass(frozen=True)
class BackoffAutomaton:
    """An automaton whose states are histories of up to ``memory`` symbols, with :data:`ROOT` as the empty history.

    ``arcs`` holds ``state * alphabet + symbol`` in ascending order, with log-probabilities and targets in parallel
    arrays. A state with no arc for a symbol backs off along its failure arc to the next shorter history. The root has
    an arc for every symbol. The start-of-sequence symbol ``opener`` has zero weight and resets the state to ``start``.
    """

    alphabet: int
    memory: int
    opener: int
    start: int
    arcs: np.ndarray
    arc_weights: np.ndarray
    arc_targets: np.ndarray
    failure_weights: np.ndarray
    failure_targets: np.ndarray

    def traverse(self, symbols: np.ndarray) -> np.ndarray:
        """Consume the symbols from left to right and return the log-probability of each.

        The state depends only on the last ``memory`` symbols, so priming each lane with them gives the same state
        as a sequential traversal of all preceding input.
        """
        n_lanes = -(-len(symbols) // _LANE_LENGTH)
        padded = np.pad(
            symbols,
            (self.memory, n_lanes * _LANE_LENGTH - len(symbols)),
            constant_values=self.opener,
        )
        states = np.full(n_lanes, ROOT)
        weights = [
            self._advance(states, padded[step::_LANE_LENGTH][:n_lanes])
            for step in range(self.memory + _LANE_LENGTH)
        ]
        return np.column_stack(weights[self.memory :]).ravel()[: len(symbols)]

    def _advance(self, states: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        """Advance each state in place on its symbol and return the accumulated arc and backoff weights."""
        weights = np.zeros(len(states))
        states[symbols == self.opener] = self.start
        pending = np.flatnonzero(symbols != self.opener)
        while len(pending):
            has_arc, arc_indices = find_in_sorted(
                self.arcs, states[pending] * self.alphabet + symbols[pending]
            )
            matched = pending[has_arc]
            pending = pending[~has_arc]
            weights[matched] += self.arc_weights[arc_indices]
            states[matched] = self.arc_targets[arc_indices]
            weights[pending] += self.failure_weights[states[pending]]
            states[pending] = self.failure_targets[states[pending]]
        return weights
