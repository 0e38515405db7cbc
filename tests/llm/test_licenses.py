from __future__ import annotations

import random

from bestiary.llm import queries
from bestiary.llm.licenses import BAND_HASHES, bands_needed
from tests.llm.support import documents, make_random_text

TEMPLATES_SCHEMA = "license string, text string"


def shingles(text: str) -> set[tuple]:
    words = text.split()
    return set(zip(words, words[1:], words[2:]))


def test_band_count_is_minimal_for_target_false_negative_rate():
    num_bands = bands_needed(0.2, 1e-4)
    assert (
        (1 - 0.2**BAND_HASHES) ** num_bands
        <= 1e-4
        < (1 - 0.2**BAND_HASHES) ** (num_bands - 1)
    )
