"""Vectorized word splitting and hashing for batches of texts, without creating a Python object per word."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from bestiary.llm.arrays import (
    lengths_to_offsets,
    byte_view,
    splitmix64,
    concat_ranges,
    sum_segments,
)

_BYTES = [bytes([value]) for value in range(256)]
_LOWER_CASE = np.frombuffer(b"".join(_BYTES).lower(), np.uint8)
_NOT_SPACE = np.array([not byte.isspace() for byte in _BYTES])
_ALPHANUMERIC = np.array([byte.isalnum() or not byte.isascii() for byte in _BYTES])
_LOW_BYTES = np.array([256**count - 1 for count in range(9)], np.uint64)


def hash_whitespace_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Split on ASCII whitespace, lowercase A-Z, and return the word hashes and each text's offsets into them."""
    data, offsets = byte_view(_append_space(texts))
    return _hash_words(_LOWER_CASE[data], _NOT_SPACE[data], offsets)


def hash_alphanumeric_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Like :func:`hash_whitespace_words`, but words are lowercased runs of letters and digits in any script.

    In scripts that are written without spaces, every character is a word.
    """
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(texts), r"[^\x00-\x7f\pL\pN\pM]", " "
    )
    segmented = pc.replace_substring_regex(
        normalized, r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}]", r" \0 "
    )
    data, offsets = byte_view(_append_space(segmented))
    return _hash_words(data, _ALPHANUMERIC[data], offsets)


def _append_space(texts: pa.Array) -> pa.Array:
    """Append a space to each text so that words never cross text boundaries."""
    return pc.binary_join_element_wise(texts.cast(pa.string()), " ", "")


def _hash_words(
    data: np.ndarray, in_word: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Hash words in 8-byte chunks, so most words need only one step."""
    edges = np.flatnonzero(np.diff(in_word, prepend=False))
    starts = edges[::2]
    sizes = edges[1::2] - edges[::2]
    uint64_view = np.ndarray(len(data), "<u8", np.pad(data, (0, 8)), strides=(1,))

    def hash_chunks(positions: np.ndarray, bytes_left: np.ndarray) -> np.ndarray:
        return splitmix64(
            (uint64_view[positions] & _LOW_BYTES.take(bytes_left, mode="clip"))
            + splitmix64(bytes_left)
        )

    hashes = hash_chunks(starts, sizes)
    long_words = np.flatnonzero(sizes > 8)
    extra_chunks = (sizes[long_words] - 1) // 8
    word_idx = np.repeat(long_words, extra_chunks)
    chunk_offsets = 8 * concat_ranges(1, extra_chunks)
    hashes[long_words] += sum_segments(
        hash_chunks(starts[word_idx] + chunk_offsets, sizes[word_idx] - chunk_offsets),
        lengths_to_offsets(extra_chunks),
    )
    return hashes, np.searchsorted(starts, offsets)
