"""A prefix tree over sorted token sets for Jaccard similarity search."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from bestiary.llm.arrays import find_in_sorted, lengths_to_segment_ids, sorted_distinct


@dataclass(frozen=True)
class TokenSets:
    """Sorted sets in one flat ``tokens`` array. ``sizes`` also counts tokens omitted for being unique to one set."""

    tokens: np.ndarray
    bounds: np.ndarray
    sizes: np.ndarray


@dataclass(frozen=True)
class _Node:
    """A tree node. ``edge`` holds the tokens on its incoming edge; other fields describe the sets in its subtree."""

    edge: np.ndarray
    ending: list[int]
    children: list[_Node]
    most_tokens_left: int
    least_size: int


class PrefixTree:
    """A compressed trie: sets with a common prefix share a path, and non-branching paths collapse into one edge."""

    def __init__(self, sets: TokenSets):
        self._sizes = sets.sizes
        self._vocabulary = sorted_distinct(sets.tokens)
        paths = np.split(
            np.searchsorted(self._vocabulary, sets.tokens), sets.bounds[1:-1]
        )
        self._members = sorted(
            range(len(paths)), key=lambda set_id: paths[set_id].astype(">i8").tobytes()
        )
        self._paths = [paths[set_id] for set_id in self._members]
        self._common = [_common_prefix_length(*pair) for pair in pairwise(self._paths)]
        self._root = self._grow(0, len(paths), 0)

    def similar(
        self, probes: TokenSets, percent: int
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield (stored set index, probe indices) for matches with a Jaccard similarity of at least ``percent``.

        All probes traverse the tree together, so the overlap with an edge is computed once for its whole subtree. A
        probe is pruned if it, or the longest set in the subtree, has too few tokens left to reach the threshold.
        """
        in_vocabulary, tokens = find_in_sorted(self._vocabulary, probes.tokens)
        probe_ids = lengths_to_segment_ids(np.diff(probes.bounds))[in_vocabulary]
        has_token = np.zeros((len(self._vocabulary), len(probes.sizes)), bool)
        has_token[tokens, probe_ids] = True
        packed_pairs = probe_ids << 32 | tokens
        ends = np.cumsum(np.bincount(probe_ids, minlength=len(probes.sizes)))

        def meets_threshold(
            overlap: np.ndarray, active: np.ndarray, size: int
        ) -> np.ndarray:
            return 100 * overlap >= percent * (probes.sizes[active] + size - overlap)

        stack = [
            (
                self._root,
                np.arange(len(probes.sizes)),
                np.zeros(len(probes.sizes), np.int64),
            )
        ]
        while stack:
            node, active, overlap = stack.pop()
            if len(node.edge):
                overlap = overlap + has_token[node.edge][:, active].sum(axis=0)
                remaining = ends[active] - np.searchsorted(
                    packed_pairs, active << 32 | node.edge[-1], side="right"
                )
                viable = meets_threshold(
                    overlap + np.minimum(remaining, node.most_tokens_left),
                    active,
                    node.least_size,
                )
                active, overlap = active[viable], overlap[viable]
            if len(active):
                for set_id in node.ending:
                    yield set_id, active[
                        meets_threshold(overlap, active, self._sizes[set_id])
                    ]
                stack += [(child, active, overlap) for child in node.children]

    def _grow(self, start: int, stop: int, depth: int) -> _Node:
        """Build the subtree for the sorted paths in ``[start, stop)``, which share at least ``depth`` prefix tokens."""
        paths = self._paths[start:stop]
        set_ids = self._members[start:stop]
        prefix_len = min([len(paths[0]), *self._common[start : stop - 1]])
        terminals = [
            set_id for set_id, path in zip(set_ids, paths) if len(path) == prefix_len
        ]
        child_starts = [
            index + 1
            for index in range(start, stop - 1)
            if self._common[index] == prefix_len
        ]
        child_starts = [
            index for index in (start, *child_starts) if index >= start + len(terminals)
        ]
        children = [
            self._grow(*pair, prefix_len) for pair in pairwise([*child_starts, stop])
        ]
        return _Node(
            paths[0][depth:prefix_len],
            terminals,
            children,
            max(map(len, paths)) - prefix_len,
            self._sizes[set_ids].min(),
        )


def _common_prefix_length(left: np.ndarray, right: np.ndarray) -> int:
    min_len = min(len(left), len(right))
    return int(np.argmax(np.append(left[:min_len] != right[:min_len], True)))
