from __future__ import annotations

import random

import duckdb
import numpy as np
import pytest

from bestiary.llm import queries
from bestiary.llm.arrays import lengths_to_offsets
from bestiary.llm.prefix_tree import PrefixTree, TokenSets
from tests.llm.support import (
    Document,
    documents,
    make_random_text,
    tokenize_on_whitespace,
)


def brute_force_duplicate_groups(
    rows: list[Document], shingle_size: int, threshold_pct: int
) -> list[tuple]:
    def build_shingles(words: list[str]) -> set[tuple]:
        return {
            tuple(words[start : start + shingle_size])
            for start in range(max(len(words) - shingle_size + 1, bool(words)))
        }

    shingle_sets = {row: build_shingles(tokenize_on_whitespace(row[1])) for row in rows}
    neighbors = {
        row: [
            other
            for other, other_shingles in shingle_sets.items()
            if other != row
            and shingles
            and (100 + threshold_pct) * len(shingles & other_shingles)
            >= threshold_pct * (len(shingles) + len(other_shingles))
        ]
        for row, shingles in shingle_sets.items()
    }

    def find_component_min_id(row: Document) -> int | None:
        component = [row]
        for member in component:
            component += set(neighbors[member]) - set(component)
        return min(
            (doc_id for doc_id, _ in component if doc_id is not None), default=None
        )

    return [
        (row[0], len(shingles), find_component_min_id(row), len(neighbors[row]))
        for row, shingles in shingle_sets.items()
    ]


@pytest.mark.parametrize("percent", [30, 80, 100])
def test_prefix_tree_matches_all_pairs_comparison(percent):
    rng = random.Random(percent)
    token_lists = [sorted(rng.sample(range(9), rng.randint(1, 9))) for _ in range(120)]
    sizes = np.array([len(tokens) + rng.randrange(2) for tokens in token_lists])
    token_sets = TokenSets(
        np.concatenate(token_lists),
        lengths_to_offsets([len(tokens) for tokens in token_lists]),
        sizes,
    )
    actual_pairs = {
        (member, probe)
        for member, probes in PrefixTree(token_sets).similar(token_sets, percent)
        for probe in probes
    }
    overlaps = {
        (a, b): len(set(left) & set(right))
        for a, left in enumerate(token_lists)
        for b, right in enumerate(token_lists)
    }
    assert actual_pairs == {
        (a, b)
        for (a, b), n in overlaps.items()
        if 100 * n >= percent * (sizes[a] + sizes[b] - n)
    }
