from __future__ import annotations

import pyarrow as pa

from bestiary.llm.fingerprints import fingerprint, parse_levels
from tests.llm.support import documents, make_random_text


def names_by_level(texts: list[str], index: int) -> list[list[int]]:
    levels = (
        symbols[text_indices == index].tolist()
        for symbols, text_indices in parse_levels(pa.array(texts))
    )
    return [symbols for symbols in levels if symbols]


def test_substring_interior_phrases_are_offset_invariant():
    passage = make_random_text(1, 3000)
    standalone_levels = names_by_level([passage], 0)
    for offset in range(1, 12):
        embedded_levels = names_by_level(
            [make_random_text(2, 9)[:offset] + passage + make_random_text(offset, 5)], 0
        )
        for standalone_symbols, embedded_symbols in zip(
            standalone_levels, embedded_levels
        ):
            assert len(set(standalone_symbols) - set(embedded_symbols)) <= 8


def test_each_level_at_least_halves_symbol_count_down_to_one():
    sizes = [
        len(symbols)
        for symbols in names_by_level(
            [make_random_text(3, 500) + "ab" * 200 + "z" * 99], 0
        )
    ]
    assert all(
        2 * next_size <= prev_size for prev_size, next_size in zip(sizes, sizes[1:])
    )
    assert sizes[-1] == 1


def test_parsing_is_independent_of_other_texts_in_batch():
    texts = [
        "a",
        "",
        "ab",
        "aa",
        "aab",
        make_random_text(4, 3),
        "b",
        make_random_text(5, 200),
        "bbb",
        "ba",
    ]
    for index, text in enumerate(texts):
        assert names_by_level(texts, index) == names_by_level([text], 0)
