"""Document fingerprints based on locally consistent parsing.

Each text is parsed bottom-up into a tree. At each level, runs of the same symbol are collapsed, and deterministic
coin tossing (Cole and Vishkin, 1986) selects phrase boundaries using at most five symbols to the left and one to
the right. The hash of each phrase becomes a symbol of the next level. Identical substrings are therefore parsed the
same way regardless of position, except for a few symbols per level at their ends.

A fingerprint has the format ``<root>:<hash>-<hash>-...``. The root hash identifies the whole text. The rest are the
smallest phrase hashes (a bottom-k sketch), a uniform sample used to estimate the fraction of shared phrases.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bestiary.llm.arrays import (
    map_text_chunks,
    byte_view,
    changes,
    splitmix64,
    position_weights,
    concat_ranges,
    sorted_distinct,
)
from bestiary.llm.corpus import repartition_small_input

SAMPLE_SIZE = 128

# Skip level 1: its phrases are about three bytes long, so any two texts in the same language share most of them.
_FIRST_SAMPLED_LEVEL = 2
# Successive rounds of coin tossing reduce the alphabet from 2**64 symbols to 128, 14, 8 and 6.
_COIN_TOSS_ROUNDS = 4
_BYTE_HASHES = splitmix64(np.arange(256))
_WEIGHTS = position_weights(16)
_CHUNK_BYTES = 2**17


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``fingerprint`` for each row. Fingerprinting itself requires no shuffle.

    Rows are processed independently: duplicates and null ids are preserved, and empty input produces empty output.
    """
    return repartition_small_input(docs).select(
        "doc_id", fingerprint("text").alias("fingerprint")
    )


def fingerprint(text: Column | str) -> Column:
    """Compute the fingerprint of the full text, regardless of length. Null is treated as an empty string."""

    @F.arrow_udf("string")
    def fingerprint_texts(texts: pa.Array) -> pa.Array:
        return map_text_chunks(_compute_fingerprints, texts, _CHUNK_BYTES)

    return fingerprint_texts(text)


def estimate_similarity(left: Column | str, right: Column | str) -> Column:
    """Estimate the Jaccard similarity of two fingerprints' phrase sets: 1 for identical texts, 0 for unrelated ones."""
    hashes = [F.split(F.substring_index(side, ":", -1), "-") for side in (left, right)]
    sample = F.slice(F.sort_array(F.array_union(*hashes)), 1, SAMPLE_SIZE)
    return F.size(F.array_intersect(sample, F.array_intersect(*hashes))) / F.size(
        sample
    )


def parse_levels(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the phrase hashes and their text indices for each level. A text's last hash is its root."""
    data, bounds = byte_view(texts)
    active_texts = np.flatnonzero(np.diff(bounds))
    hashes = _BYTE_HASHES[data]
    is_text_start = np.zeros(len(data), bool)
    is_text_start[bounds[active_texts]] = True
    while len(hashes):
        hashes, is_text_start = _collapse_runs(hashes, is_text_start)
        hashes, is_text_start = _hash_phrases(hashes, is_text_start)
        text_indices = active_texts[np.cumsum(is_text_start) - 1]
        yield hashes, text_indices
        is_active = ~(is_text_start & np.append(is_text_start[1:], True))
        active_texts = text_indices[is_text_start & is_active]
        hashes = hashes[is_active]
        is_text_start = is_text_start[is_active]


def _collapse_runs(
    hashes: np.ndarray, is_text_start: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Replace each run of a repeated symbol with a single hash, so that adjacent symbols differ."""
    starts = np.flatnonzero(changes(hashes) | is_text_start)
    lengths = np.diff(starts, append=len(hashes))
    hashes = hashes[starts]
    runs = np.flatnonzero(lengths > 1)
    hashes[runs] = splitmix64(hashes[runs] ^ splitmix64(-lengths[runs]))
    return hashes, is_text_start[starts]


def _label_by_coin_tossing(hashes: np.ndarray, is_text_start: np.ndarray) -> np.ndarray:
    """Assign each symbol a label from 0 to 5 such that adjacent labels differ.

    Each new label encodes the index and value of the lowest bit where the old label differs from its left neighbour.
    """
    labels = hashes
    text_starts = np.flatnonzero(is_text_start)
    for _ in range(_COIN_TOSS_ROUNDS):
        diff_bits = labels ^ np.roll(labels, 1)
        diff_bits[text_starts] = 1
        lowest_bit = diff_bits & -diff_bits
        labels = 2 * np.bitwise_count(lowest_bit - 1) + (labels & lowest_bit != 0)
    return labels


def _hash_phrases(
    hashes: np.ndarray, is_text_start: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Split at local maxima of the labels, producing phrases of 2 to 12 symbols, and hash each phrase."""
    labels = _label_by_coin_tossing(hashes, is_text_start)
    is_phrase_start = is_text_start.copy()
    is_phrase_start[1:-1] |= (labels[1:-1] > np.maximum(labels[:-2], labels[2:])) & ~(
        is_text_start[:-2] | is_text_start[2:]
    )
    starts = np.flatnonzero(is_phrase_start)
    lengths = np.diff(starts, append=len(hashes))
    prefix_sums = np.cumsum(
        hashes * _WEIGHTS.take(concat_ranges(0, lengths), mode="clip")
    )
    return (
        splitmix64(np.diff(prefix_sums[starts + lengths - 1], prepend=np.uint64(0))),
        is_text_start[starts],
    )


def _compute_fingerprints(texts: pa.Array) -> pa.Array:
    def pack_sort_keys(hashes: np.ndarray, text_indices: np.ndarray) -> np.ndarray:
        return text_indices << 32 | (hashes >> 32).astype(np.int64)

    roots = np.zeros(len(texts), np.uint64)
    phrase_keys = []
    for level, (hashes, text_indices) in enumerate(parse_levels(texts), 1):
        roots[text_indices] = hashes
        if level >= _FIRST_SAMPLED_LEVEL:
            phrase_keys.append(pack_sort_keys(hashes, text_indices))
    sorted_keys = sorted_distinct(
        np.concatenate([*phrase_keys, pack_sort_keys(roots, np.arange(len(texts)))])
    )
    bounds = np.searchsorted(sorted_keys, np.arange(len(texts) + 1) << 32)
    short_hashes = sorted_keys.astype(">u4")
    samples = (
        short_hashes[start:end][:SAMPLE_SIZE].tobytes().hex("-", 4)
        for start, end in pairwise(bounds)
    )
    return pa.array(
        [f"{root:016x}:{sample}" for root, sample in zip(roots.tolist(), samples)],
        pa.string(),
    )
