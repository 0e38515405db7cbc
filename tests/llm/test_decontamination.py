from __future__ import annotations

import random
import re

import pytest

from bestiary.llm import queries
from bestiary.llm.decontamination import OverlapRule
from tests.llm.support import documents, make_random_text

ITEMS_SCHEMA = "item_id bigint, text string"


def overlaps_by_brute_force(text: str, items: list[tuple[int, str]]) -> list[tuple]:
    words, overlaps = text.split(), []
    for item_id, item_text in items:
        item_words = item_text.split()
        for offset in range(-len(item_words), len(words)):
            matches = [
                pos
                for pos, word in enumerate(item_words, offset)
                if 0 <= pos < len(words) and words[pos] == word
            ]
            windows = (
                [pos for pos in matches if start <= pos < start + 13]
                for start in matches
            )
            covered = [
                pos
                for window in windows
                if len(window) >= min(11, len(item_words))
                for pos in window
            ]
            if covered:
                overlaps.append(
                    (item_id, min(covered), max(covered) + 1, min(covered) - offset)
                )
    return sorted(overlaps)


def test_rejects_masks_that_can_miss_overlaps():
    with pytest.raises(ValueError, match="miss"):
        OverlapRule(masks=("#######",))
