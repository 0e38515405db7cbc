"""Pack documents into training sequences with sum-of-squares bin packing (Csirik et al., 2006).

A histogram tracks the number of open windows (bins) at each fill level. Each document is assigned to the level, or
to a new window, that minimizes the sum of squared counts. This keeps many different fill levels available, so most
documents quickly find an exact fit and don't need to be split.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from bestiary.llm.arrays import release_memory
from bestiary.llm.corpus import KEY, repartition_small_input, keyed_texts
from bestiary.llm.tokenizing import Encoder, Vocabulary

# To bound memory usage, a task flushes all its windows once this many are open.
OPEN_WINDOWS = 8192

_ID_BYTES = 4
_SEGMENT_SCHEMA = "doc_id bigint, start bigint, length bigint, ids binary, doc_tokens bigint, sequence_id bigint, offset bigint"
_SEGMENT_ARROW_TYPE = pa.struct(
    (name, pa.binary() if dtype == "binary" else pa.int64())
    for name, dtype in map(str.split, _SEGMENT_SCHEMA.split(","))
)


class DocumentSegment(NamedTuple):
    doc_id: int | None
    start: int
    length: int
    ids: bytes
    doc_tokens: int

    def part(self, offset: int, most: int) -> DocumentSegment:
        ids = self.ids[offset * _ID_BYTES : (offset + most) * _ID_BYTES]
        return self._replace(
            start=self.start + offset, length=len(ids) // _ID_BYTES, ids=ids
        )


class OpenWindows:
    """Partially filled windows for a stream of documents, indexed by fill level."""

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.count = 0
        self.levels = np.zeros(capacity + 1, np.int64)
        self._windows: list[list[list[DocumentSegment]]] = [[] for _ in range(capacity)]

    def best_level(self, size: int) -> int:
        """Return the highest fill level where adding ``size`` tokens minimizes the sum of squares (0 = new window)."""
        source_counts = self.levels[: self.capacity - size + 1]
        target_counts = self.levels[size:]
        source_delta = 1 - 2 * source_counts
        target_delta = 2 * target_counts + 1
        source_delta[source_counts == 0] = 2**40
        # Empty and full windows don't contribute to the sum.
        source_delta[0] = target_delta[-1] = 0
        return self.capacity - size - int((source_delta + target_delta)[::-1].argmin())

    def place(self, segment: DocumentSegment) -> list[DocumentSegment] | None:
        """Add a segment to the best window, and return that window if it is now full."""
        level = self.best_level(segment.length)
        window = self._take(level) if level else []
        window.append(segment)
        level += segment.length
        if level == self.capacity:
            return window
        self._windows[level].append(window)
        self.levels[level] += 1
        self.count += 1
        return None

    def close(self, top_up: bool) -> Iterator[list[DocumentSegment]]:
        """Flush all open windows. If ``top_up`` is set, split the least full windows to fill the others."""
        fill_levels = np.repeat(np.arange(self.capacity + 1), self.levels)
        windows = deque(self._take(level) for level in fill_levels)
        while windows:
            window = windows.pop()
            free_space = self.capacity - sum(segment.length for segment in window)
            while top_up and free_space and windows:
                segment = windows[0].pop()
                window.append(segment.part(0, free_space))
                if segment.length > free_space:
                    windows[0].append(segment.part(free_space, segment.length))
                elif not windows[0]:
                    windows.popleft()
                free_space -= window[-1].length
            yield window

    def _take(self, level: int) -> list[DocumentSegment]:
        self.levels[level] -= 1
        self.count -= 1
        return self._windows[level].pop()


def pack_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    end_id: int,
    capacity: int = 2048,
    top_up: bool = True,
) -> DataFrame:
    """Tokenize each text, append ``end_id``, and pack the results into sequences of at most ``capacity`` tokens.

    Returns one row per segment: ``doc_id``, ``start`` within the document, ``length``, ``ids`` (32-bit little-endian),
    ``doc_tokens``, ``sequence_id`` and ``offset`` within the sequence. Each token belongs to exactly one segment.

    Each partition is packed in document id order without a shuffle, so task retries produce the same sequences.
    A long document fills whole sequences, and its remainder is packed like a short document. With ``top_up``, windows
    still open at the end are filled by splitting the least full ones, leaving one padded sequence. Otherwise, all of
    them are padded.

    A null or empty text is encoded as just ``end_id``. Every row is packed, including duplicates and rows with null
    ids. Empty input produces empty output.
    """
    if capacity < 1:
        raise ValueError("capacity must be positive")
    sorted_docs = (
        keyed_texts(repartition_small_input(docs))
        .sortWithinPartitions(*KEY)
        .select("doc_id", "text")
    )
    return sorted_docs.mapInArrow(
        partial(_pack_partition, vocabulary, end_id, capacity, top_up), _SEGMENT_SCHEMA
    )


def fill_windows(
    documents: Iterable[DocumentSegment], capacity: int, top_up: bool
) -> Iterator[list[DocumentSegment]]:
    """Pack a stream of whole documents, and yield each window as soon as it is finished."""
    windows = OpenWindows(capacity)
    for document in documents:
        for start in range(0, document.length, capacity):
            if full_window := windows.place(document.part(start, capacity)):
                yield full_window
        if windows.count >= OPEN_WINDOWS:
            yield from windows.close(top_up)
    yield from windows.close(top_up)


def _pack_partition(
    vocabulary: Vocabulary,
    end_id: int,
    capacity: int,
    top_up: bool,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    release_memory()
    rows = _assign_sequence_ids(
        fill_windows(_encode_documents(batches, vocabulary, end_id), capacity, top_up)
    )
    while batch_rows := list(islice(rows, 1024)):
        yield pa.RecordBatch.from_struct_array(
            pa.array(batch_rows, _SEGMENT_ARROW_TYPE)
        )
    release_memory()


def _encode_documents(
    batches: Iterable[pa.RecordBatch], vocabulary: Vocabulary, end_id: int
) -> Iterator[DocumentSegment]:
    encoder = None
    end_bytes = end_id.to_bytes(_ID_BYTES, "little")
    for batch in batches:
        encoder = encoder or Encoder(vocabulary)
        for doc_id, ids in zip(
            batch["doc_id"].to_pylist(), encoder.encode(batch["text"]), strict=True
        ):
            yield DocumentSegment(
                doc_id,
                0,
                len(ids) + 1,
                ids.astype("<u4").tobytes() + end_bytes,
                len(ids) + 1,
            )


def _assign_sequence_ids(windows: Iterable[list[DocumentSegment]]) -> Iterator[tuple]:
    for sequence_id, window in enumerate(
        windows, TaskContext.get().partitionId() << 32
    ):
        offset = 0
        for segment in window:
            yield *segment, sequence_id, offset
            offset += segment.length
