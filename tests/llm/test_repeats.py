from __future__ import annotations

import hashlib
import random
import re

import pyarrow as pa
import pytest

from bestiary.llm import queries
from bestiary.llm.arrays import byte_view
from bestiary.llm.bwt import sort_windows
from tests.llm.support import Document, documents, make_random_text


def brute_force_remove_repeats(rows: list[Document], window_size: int) -> list[tuple]:
    seen, results = set(), {}
    for doc_id, text in sorted(set(rows), key=lambda row: (row[0] is None, row[0])):
        data = (text or "").encode()
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - window_size + 1):
            if (window := data[start : start + window_size]) in seen:
                duplicate_mask[start : start + window_size] = b"\1" * window_size
            seen.add(window)
        deduplicated = bytes(
            byte for byte, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )
        results[doc_id, text] = (
            doc_id,
            len(data),
            [match.span() for match in re.finditer(b"\1+", duplicate_mask)],
            deduplicated,
        )
    return [results[row] for row in rows]


@pytest.mark.parametrize(
    ("alphabet", "length", "chunk"),
    [("ab", 5, 16), ("a", 3, 7), ("\0bcé", 2, 50), ("ab", 260, 999)],
)
def test_bwt_sorts_windows_and_flags_duplicates(tmp_path, alphabet, length, chunk):
    rng = random.Random(length)
    source = "".join(rng.choices(alphabet, k=length + 40))
    strings = [
        source[rng.randrange(30) :][: length + rng.randrange(9)].encode()
        for _ in range(25)
    ]
    windows = [
        text[start : start + length]
        for text in strings
        for start in range(len(text) - length + 1)
    ]
    order, equals_previous = sort_windows(
        *byte_view(pa.array(strings)), length, tmp_path.as_uri(), chunk
    )
    sorted_windows = [windows[index] for index in order]
    assert sorted(order) == list(range(len(windows))) and sorted_windows == sorted(
        windows
    )
    assert equals_previous.tolist() == [
        prev == curr for prev, curr in zip([None, *sorted_windows], sorted_windows)
    ]
    assert not list(tmp_path.iterdir())
