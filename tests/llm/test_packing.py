from __future__ import annotations

import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from bestiary.llm import packing, queries
from bestiary.llm.packing import OpenWindows, DocumentSegment, fill_windows
from bestiary.llm.tokenizing import Encoder, Vocabulary
from tests.llm.support import documents


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_str(queries.load_training_vocabulary().definition)
    return lambda text: [
        *tokenizer.encode(text or "", add_special_tokens=False).ids,
        queries.END_ID,
    ]


def document(doc_id: int, num_tokens: int) -> DocumentSegment:
    return DocumentSegment(doc_id, 0, num_tokens, bytes(4 * num_tokens), num_tokens)


def sequence_lengths(segments: list) -> list[int]:
    lengths = Counter()
    for segment in sorted(segments, key=lambda segment: segment.offset):
        assert segment.offset == lengths[segment.sequence_id] and segment.length > 0
        lengths[segment.sequence_id] += segment.length
    return list(lengths.values())


def test_each_placement_minimizes_sum_of_squares():
    rng, windows = random.Random(1), OpenWindows(20)

    def score_placement(level: int, size: int) -> int:
        level_counts = windows.levels.copy()
        level_counts[level] -= 1
        level_counts[level + size] += 1
        return (level_counts[1:20] ** 2).sum()

    for doc_id in range(500):
        size = rng.randint(1, 20)
        min_score = min(
            score_placement(level, size)
            for level in range(21 - size)
            if level == 0 or windows.levels[level]
        )
        windows.place(document(doc_id, size))
        assert (windows.levels**2).sum() == min_score


def test_packing_without_top_up_has_high_utilization_and_no_splits():
    rng = random.Random(2)
    segments = [document(doc_id, rng.randint(1, 90)) for doc_id in range(5000)]
    windows = list(fill_windows(segments, 128, top_up=False))
    assert sorted(segment for window in windows for segment in window) == segments
    assert sum(segment.length for segment in segments) > 0.98 * 128 * len(windows)


def test_flushes_window_when_open_window_limit_is_reached(monkeypatch):
    monkeypatch.setattr(packing, "OPEN_WINDOWS", 10)
    segments = iter([document(doc_id, 7) for doc_id in range(100)])
    assert (
        sum(segment.length for segment in next(fill_windows(segments, 10, top_up=True)))
        == 10
    )
    assert len(list(segments)) == 90


@pytest.mark.parametrize(
    ("name", "word_by_word"),
    [(queries.TOKENIZER_FILE, True), ("byte_bpe_50k.json", False)],
)
@pytest.mark.parametrize("extra", ["it's. a, b.. c.d, e'.", "İstanbul a \x07"])
def test_encoder_ids_match_reference_tokenizer(name, word_by_word, extra):
    vocabulary = Vocabulary.from_file(name, word_by_word=word_by_word)
    texts = [
        "",
        " ",
        "It 's  it's\v\f\x1c ΟΔΟΣ e ́ é x",
        "a<|endoftext|>b 12,5 ",
        "\n日本語  a a",
    ]
    texts.append(extra)
    expected = Tokenizer.from_str(vocabulary.definition).encode_batch(
        texts, add_special_tokens=False
    )
    assert [ids.tolist() for ids in Encoder(vocabulary).encode(pa.array(texts))] == [
        encoding.ids for encoding in expected
    ]
