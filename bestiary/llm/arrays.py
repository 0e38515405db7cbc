"""Vectorized NumPy helpers for batches of texts stored as contiguous segments of a flat array.

For n segments, ``offsets`` always holds n + 1 positions: the start of each segment and the end of the last one.
"""

from __future__ import annotations

import ctypes
import sys
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The increment and the multipliers of the SplitMix64 generator.
_SPLITMIX_INCREMENT = np.uint64(0x9E3779B97F4A7C15)
_FIRST_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)
_SECOND_MULTIPLIER = np.uint64(0x94D049BB133111EB)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash integers to unsigned 64-bit values with the bijective SplitMix64 mixer."""
    mixed = values.astype(np.uint64, copy=False) + _SPLITMIX_INCREMENT
    mixed ^= mixed >> 30
    mixed *= _FIRST_MULTIPLIER
    mixed ^= mixed >> 27
    mixed *= _SECOND_MULTIPLIER
    mixed ^= mixed >> 31
    return mixed


def position_weights(count: int) -> np.ndarray:
    """Return a fixed odd multiplier per position. The weighted sum of element hashes is a hash of the sequence."""
    return splitmix64(np.arange(count) + 2**32) | 1


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def lengths_to_segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def sum_segments(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment. Empty segments sum to 0."""
    non_empty = offsets[1:] > offsets[:-1]
    sums = np.zeros(len(non_empty), values.dtype)
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty])
    return sums


def changes(values: np.ndarray) -> np.ndarray:
    """Return a mask of values that differ from the previous value. The first entry is always True."""
    is_changed = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_changed[1:])
    return is_changed


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    sorted_values = np.sort(values)
    return sorted_values[changes(sorted_values)]


def find_in_sorted(
    sorted_values: np.ndarray, queries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Look up ``queries`` in a sorted array and return a membership mask and the indices of the matches."""
    indices = np.searchsorted(sorted_values, queries)
    found = (
        sorted_values.take(indices, mode="clip") == queries
        if len(sorted_values)
        else np.zeros(len(queries), bool)
    )
    return found, indices[found]


def byte_view(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the texts' bytes, and their offsets. Nulls are treated as empty strings."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, texts.offset * 8)
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array with one value per segment, holding its raw bytes."""
    buffers = [
        None,
        pa.py_buffer(offsets * values.itemsize),
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def slice_by_bytes(texts: pa.Array, chunk_bytes: int) -> Iterator[slice]:
    """Return slices of whole texts with similar byte sizes. None exceeds ``chunk_bytes`` by more than its last text."""
    offsets = lengths_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy() + 1)
    split_points = np.linspace(0, offsets[-1], -(-offsets[-1] // chunk_bytes) + 1)
    return (
        slice(*pair)
        for pair in pairwise(
            sorted_distinct(np.searchsorted(offsets, split_points)).tolist()
        )
    )


def split_text_batches(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split each batch into chunks by applying :func:`slice_by_bytes` to its ``text`` column."""
    for batch in batches:
        for chunk in slice_by_bytes(batch["text"], chunk_bytes):
            yield batch[chunk]


def release_memory() -> None:
    """Return freed memory to the OS. Spark reuses its workers, and Arrow and NumPy can't use each other's pools."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(ctypes.c_size_t(0))


def map_text_chunks(
    func: Callable[[pa.Array], pa.Array], texts: pa.Array, chunk_bytes: int
) -> pa.Array:
    """Apply ``func`` to the texts in chunks and concatenate the results, one value per text."""
    return pa.concat_arrays(
        [func(texts[chunk]) for chunk in slice_by_bytes(texts, chunk_bytes)]
        or [func(texts)]
    )
