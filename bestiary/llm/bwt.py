"""Column-wise construction of the Burrows-Wheeler transform (BWT) and longest common prefix (LCP) array of strings.

The strings are right-aligned (Bauer, Cox and Rosone, 2013; Cox, Garofalo, Rosone and Sciortino, 2016). Step j
inserts every string's suffix of length j among the shorter suffixes, which adds one symbol per string to the BWT.
The BWT is stored in a spill file that is only read and written sequentially. Each *entry* represents one suffix:
its low byte is the symbol preceding the suffix, and the remaining bits hold the length of its LCP with the previous
suffix in sorted order.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterable, Iterator
from contextlib import closing

import numpy as np
import pyarrow.fs

from bestiary.llm.arrays import lengths_to_offsets

# Number of entries held in memory at a time.
CHUNK_ENTRIES = 2**16

# Sentinel that precedes the start of a string. This byte never occurs in UTF-8.
_START_SYMBOL = 0xFF
_SYMBOLS = np.arange(256, dtype=np.uint8)


class SpillFile:
    """A sequence of entries backed by a temporary file under ``folder_uri``. Each rewrite creates a new file."""

    def __init__(self, folder_uri: str, entry_type: type, chunk_entries: int):
        self._files, self._folder = pyarrow.fs.FileSystem.from_uri(
            re.sub("^s3[an]:", "s3:", folder_uri)
        )
        self._type = np.dtype(entry_type)
        self._chunk_entries = chunk_entries
        self._path: str | None = None

    def chunks(self) -> Iterator[tuple[int, np.ndarray]]:
        """Yield ``(chunk_start, chunk)`` pairs, where ``chunk_start`` is the position of the chunk's first entry."""
        chunk_start = 0
        with self._files.open_input_stream(self._path) as stream:
            while data := stream.read(self._chunk_entries * self._type.itemsize):
                chunk = np.frombuffer(data, self._type)
                yield chunk_start, chunk
                chunk_start += len(chunk)

    def rewrite(self, chunks: Iterable[np.ndarray]) -> None:
        path = f"{self._folder}/tape-{uuid.uuid4().hex}"
        with self._files.open_output_stream(path) as stream:
            for chunk in chunks:
                stream.write(chunk.astype(self._type, copy=False))
        self.close()
        self._path = path

    def close(self) -> None:
        if self._path:
            self._files.delete_file(self._path)
            self._path = None


def sort_windows(
    data: np.ndarray,
    bounds: np.ndarray,
    length: int,
    folder_uri: str,
    chunk_entries: int = CHUNK_ENTRIES,
) -> tuple[np.ndarray, np.ndarray]:
    """Sort all *windows* (substrings of ``length`` bytes). Every string must be at least ``length`` bytes long.

    Windows are numbered string by string, from left to right. Returns the window ids in suffix array order and a
    mask marking each window that equals its predecessor. LCP values are capped at ``length``.
    """
    sizes = np.diff(bounds)
    first_window_ids = lengths_to_offsets(sizes - length + 1)
    string_ids = positions = np.arange(len(sizes))
    symbols = data[bounds[1:] - 1]
    window_positions = window_ids = np.empty(0, np.int32)

    with closing(
        SpillFile(folder_uri, np.uint16 if length < 256 else np.uint32, chunk_entries)
    ) as spill_file:
        # The empty suffixes sort first. A trailing sentinel entry ensures that every real entry has a successor.
        spill_file.rewrite([np.append(symbols, _START_SYMBOL)])
        for suffix_length in range(1, sizes.max() + 1):
            positions, prev_lcp, next_lcp = _locate_extensions(
                spill_file, positions, symbols, len(sizes)
            )
            order = np.argsort(symbols, kind="stable")
            string_ids, positions = string_ids[order], positions[order]
            prev_lcp, next_lcp = np.minimum(prev_lcp[order], length), np.minimum(
                next_lcp[order], length
            )

            offsets = sizes[string_ids] - suffix_length
            symbols = np.where(
                offsets > 0, data[bounds[string_ids] + offsets - 1], _START_SYMBOL
            ).astype(np.uint8)
            insertion_points = positions - np.arange(len(positions))
            spill_file.rewrite(
                _insert_entries(
                    spill_file, insertion_points, prev_lcp << 8 | symbols, next_lcp
                )
            )

            if suffix_length >= length:
                insert_idx = np.searchsorted(
                    window_positions, insertion_points.astype(np.int32)
                )
                shifts = np.arange(len(insertion_points) + 1, dtype=np.int32)
                window_positions += np.repeat(
                    shifts, np.diff(insert_idx, prepend=0, append=len(window_ids))
                )
                window_positions = np.insert(window_positions, insert_idx, positions)
                window_ids = np.insert(
                    window_ids, insert_idx, first_window_ids[string_ids] + offsets
                )
                string_ids, positions, symbols = (
                    string_ids[offsets > 0],
                    positions[offsets > 0],
                    symbols[offsets > 0],
                )

        lcps = [
            chunk[
                window_positions[_slice_for_chunk(window_positions, start, chunk)]
                - start
            ]
            >> 8
            for start, chunk in spill_file.chunks()
        ]
    return window_ids, np.concatenate(lcps) >= length


def _slice_for_chunk(
    positions: np.ndarray, chunk_start: int, chunk: np.ndarray
) -> slice:
    return slice(
        *np.searchsorted(
            positions,
            np.array([chunk_start, chunk_start + len(chunk)], positions.dtype),
        )
    )


def _locate_extensions(
    spill_file: SpillFile, positions: np.ndarray, symbols: np.ndarray, n_strings: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted position of each suffix at ``positions`` after prepending its symbol (the LF mapping).

    Also returns each extended suffix's LCP with its predecessor and successor. Those neighbours come from the
    nearest entries with the same symbol, and the LCP is one more than the minimum over the range up to that entry.
    Only each symbol's last entry is needed from earlier chunks, so those entries are carried over to the next chunk.
    """
    rank, prev_lcp, next_lcp = np.zeros((3, len(positions)), np.int64)
    symbol_counts = np.zeros(256, np.int64)
    carryover = np.empty(0, np.uint16)
    pending_ids = pending_pos = np.empty(0, np.int64)

    for chunk_start, chunk in spill_file.chunks():
        entries = np.concatenate([carryover, chunk])
        entry_symbols = entries.astype(np.uint8)
        order = np.argsort(entry_symbols, kind="stable")
        inverse_order = np.empty(len(entries), np.int32)
        inverse_order[order] = np.arange(len(entries), dtype=np.int32)
        bucket_starts = np.searchsorted(entry_symbols, _SYMBOLS, sorter=order)
        bucket_ends = np.append(bucket_starts[1:], len(entries))

        in_chunk = _slice_for_chunk(positions, chunk_start, chunk)
        query_ids = np.arange(in_chunk.start, in_chunk.stop)
        query_pos = positions[in_chunk] - chunk_start + len(carryover)
        sorted_pos = inverse_order[query_pos]
        query_symbols = symbols[in_chunk]
        rank[in_chunk] = (np.maximum(symbol_counts - 1, 0) - bucket_starts)[
            query_symbols
        ] + sorted_pos
        has_prev = sorted_pos > bucket_starts[query_symbols]
        prev_lcp[query_ids[has_prev]] = 1 + _range_min_lcp(
            entries, order[sorted_pos[has_prev] - 1], query_pos[has_prev]
        )

        query_ids = np.concatenate([pending_ids, query_ids])
        query_pos = np.concatenate([pending_pos, query_pos])
        sorted_pos = inverse_order[query_pos]
        has_next = sorted_pos + 1 < bucket_ends[entry_symbols[query_pos]]
        next_lcp[query_ids[has_next]] = 1 + _range_min_lcp(
            entries, query_pos[has_next], order[sorted_pos[has_next] + 1]
        )

        last_pos = np.sort(order[bucket_ends[bucket_ends > bucket_starts] - 1])
        carryover = (
            _range_min_lcp(entries, np.append(-1, last_pos[:-1]), last_pos) << 8
            | entry_symbols[last_pos]
        )
        pending_ids = query_ids[~has_next]
        pending_pos = np.searchsorted(last_pos, query_pos[~has_next])
        symbol_counts += bucket_ends - bucket_starts - (symbol_counts > 0)

    return (
        n_strings + lengths_to_offsets(symbol_counts)[symbols] + rank,
        prev_lcp,
        next_lcp,
    )


def _range_min_lcp(
    entries: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the LCP of each pair of suffixes, computed as the minimum over the entries in ``(left, right]``."""
    bounds = np.column_stack([left, right]).ravel() + 1
    return np.minimum.reduceat(np.concatenate([entries, entries[:1]]), bounds)[::2] >> 8


def _insert_entries(
    spill_file: SpillFile,
    insertion_points: np.ndarray,
    entries: np.ndarray,
    next_lcp: np.ndarray,
) -> Iterator[np.ndarray]:
    """Yield chunks with ``entries`` inserted before ``insertion_points`` and their successors' LCPs updated."""
    for chunk_start, chunk in spill_file.chunks():
        in_chunk = _slice_for_chunk(insertion_points, chunk_start, chunk)
        positions = (
            insertion_points[in_chunk]
            - chunk_start
            + np.arange(in_chunk.stop - in_chunk.start)
        )
        is_existing = np.ones(len(chunk) + len(positions), bool)
        is_existing[positions] = False
        merged = np.empty(len(is_existing), chunk.dtype)
        merged[is_existing], merged[positions] = chunk, entries[in_chunk]
        merged[positions + 1] = next_lcp[in_chunk] << 8 | merged[positions + 1] & 0xFF
        yield merged
