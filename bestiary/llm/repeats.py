"""Exact substring deduplication using suffix arrays (Lee et al., 2022).

A corpus-wide suffix array can't be built in parallel column by column, so the work is partitioned losslessly:

1. Every *window* of the requested length has an *anchor* (minimizer): its shorter substring with the smallest hash.
   Equal windows have equal anchors. Adjacent windows with the same anchor form a *fragment*.
2. A fragment with a unique anchor contains no duplicates. The others are extracted and grouped by anchor. Fragments
   are deduplicated before the shuffle, and oversized groups are split using longer anchors.
3. Tasks compute the Burrows-Wheeler transform and longest common prefixes of their groups (:mod:`bestiary.llm.bwt`),
   which makes equal windows adjacent, and emit the first occurrence of each. Every other window in the fragments is
   a duplicate. Groups with a single fragment need no sorting and skip the transform.

Hashes are only used for partitioning. Windows are compared by their bytes.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bestiary.llm.arrays import (
    lengths_to_offsets,
    byte_view,
    changes,
    splitmix64,
    position_weights,
    slice_by_bytes,
    sorted_distinct,
)
from bestiary.llm.bwt import sort_windows
from bestiary.llm.corpus import KEY, repartition_small_input, keyed_texts
from bestiary.llm.workspace import Workspace, workspace
from bestiary.operators.frames import union_all
from bestiary.operators.joins import skew_join
from bestiary.sources.scratch import materialize

# Maximum distinct fragments per group before it is split, and roughly how many fragments a task processes at a time.
GROUP_FRAGMENTS = 2**10
COLLECTION_FRAGMENTS = 2**16

_POSITION_COLUMNS = [*KEY, "start"]
_RUN_SCHEMA = "ordinal bigint, variant int, start int, windows int"
_RUN_ARROW_SCHEMA = pa.schema(
    {
        "ordinal": pa.int64(),
        "variant": pa.int32(),
        "start": pa.int32(),
        "windows": pa.int32(),
    }
)
_BYTE_HASHES = splitmix64(np.arange(256))
_WEIGHTS = position_weights(32)
_CHUNK_BYTES = 2**16


def remove_repeats(docs: DataFrame, length: int = 100) -> DataFrame:
    """Remove every byte covered by a substring of ``length`` bytes that also occurs earlier in the corpus.

    Earlier means in a document with a smaller id, or at a smaller offset in the same one. Substrings may overlap,
    never cross documents, and are matched against the original input. For each row, returns ``doc_id``, ``n_bytes``,
    the maximal ``removed`` ranges of UTF-8 bytes (``start`` and exclusive ``end``) and the ``kept`` bytes, which may
    end mid-character.

    Null text is treated as empty, and texts are never truncated. Duplicate rows count as one document and each gets
    its result. Null ids sort last, and different texts with the same id are ordered by hash. Empty input returns
    no rows.
    """
    if length < 1:
        raise ValueError("length must be positive")
    texts = keyed_texts(repartition_small_input(docs)).withColumn(
        "text", F.col("text").cast("binary")
    )
    span = max(
        4**power for power in range(16) if power == 0 or 3 * 4**power <= 2 * length
    )
    with workspace(docs.sparkSession) as work:
        candidates = work.store(_find_recurring_fragments(texts, length, span))
        groups = _split_large_groups(
            _extract_fragments(candidates, texts, length), length, span, work
        )
        sorted_groups = groups.repartition("anchor").sortWithinPartitions("anchor")
        first_occurrences = sorted_groups.mapInArrow(
            partial(_find_first_windows, length, COLLECTION_FRAGMENTS, work.folder.uri),
            _RUN_SCHEMA,
        )
        removals = materialize(
            _find_duplicate_runs(candidates, first_occurrences, length)
        )

    joined = skew_join(texts, removals, KEY, "left").withColumn(
        "removed", F.expr("coalesce(removed, array())")
    )
    gap_start = "coalesce(get(removed, gap - 1).end, 0)"
    gap_end = "coalesce(get(removed, gap).start, length(text))"
    gap_bytes = (
        f"CAST(substring(text, {gap_start} + 1, {gap_end} - {gap_start}) AS string)"
    )
    kept_expr = f"CAST(array_join(transform(sequence(0, size(removed)), gap -> {gap_bytes}), '') AS binary)"
    return joined.selectExpr(
        "doc_id",
        "CAST(length(text) AS bigint) AS n_bytes",
        "removed",
        f"{kept_expr} AS kept",
    )


def _find_recurring_fragments(texts: DataFrame, length: int, span: int) -> DataFrame:
    """Return, per document, the positions (``places``) of fragments whose anchor occurs more than once.

    ``lead`` is the anchor's byte offset in the fragment. It is negative for ranges that only continue a periodic pattern.
    """
    schema = f"{_RUN_SCHEMA}, lead int, anchor bigint, recurs boolean"
    # Sort so that a retried task sends every row to the same partition.
    sorted_texts = texts.drop("doc_id").sortWithinPartitions(*KEY)
    fragments = sorted_texts.mapInArrow(partial(_anchor_batches, length, span), schema)
    with_counts = fragments.withColumn(
        "sightings", F.count("*").over(Window.partitionBy("anchor"))
    )
    positions = F.expr("collect_set(struct(start, windows, lead)) AS places")
    return with_counts.filter("recurs OR sightings > 1").groupBy(*KEY).agg(positions)


def _extract_fragments(
    candidates: DataFrame, texts: DataFrame, length: int
) -> DataFrame:
    content_expr = f"substring(text, place.start + 1, place.windows + {length - 1})"
    fragment_expr = (
        f"struct(place.start AS start, place.lead AS lead, {content_expr} AS content)"
    )
    inline_expr = f"inline(transform(filter(places, place -> place.lead >= 0), place -> {fragment_expr}))"
    return skew_join(texts, candidates, KEY).selectExpr(*KEY, inline_expr)


def _split_large_groups(
    fragments: DataFrame, length: int, span: int, work: Workspace
) -> DataFrame:
    """Keep the earliest copy of each fragment and assign it an ``anchor``, splitting oversized anchor groups.

    A window's anchor is at one of ``span`` offsets. With a span of 1 it is the whole window, so no group is oversized.
    """
    groups = []
    while True:
        earliest = fragments.groupBy("content", "lead").agg(
            F.min(F.struct(*_POSITION_COLUMNS)).alias("place")
        )
        anchor_expr = (
            f"xxhash64(substring(content, lead + 1, {length - span + 1})) AS anchor"
        )
        fragments = work.store(
            earliest.selectExpr("content", "lead", "place.*", anchor_expr)
        )
        large_groups = (
            fragments.groupBy("anchor").count().filter(F.col("count") > GROUP_FRAGMENTS)
        )
        skewed_anchors, metrics = work.store_and_measure(
            large_groups.select("anchor"), groups="count(*)"
        )
        if span == 1 or not metrics["groups"]:
            return union_all([*groups, fragments]).drop("lead")
        groups.append(skew_join(fragments, skewed_anchors, ["anchor"], "left_anti"))
        span //= 4
        fragments = _split_by_anchor_offset(
            skew_join(fragments, skewed_anchors, ["anchor"], "left_semi"), length, span
        )


def _split_by_anchor_offset(fragments: DataFrame, length: int, span: int) -> DataFrame:
    """Split fragments by the anchor's offset in their windows. The bytes shared by a part's windows become its anchor."""
    last_offset = f"lead - (length(content) - {length})"
    parts = fragments.selectExpr(
        "*", f"explode(sequence(({last_offset}) DIV {span}, lead DIV {span})) AS part"
    )
    with_offsets = parts.selectExpr(
        "*",
        f"int(lead - part * {span}) AS core",
        f"greatest(core - {span - 1}, 0) AS skipped",
    )
    return with_offsets.selectExpr(
        *KEY,
        "start + skipped AS start",
        "core - skipped AS lead",
        f"substring(content, skipped + 1, core - skipped + {length}) AS content",
    )


def _find_duplicate_runs(
    candidates: DataFrame, first_occurrences: DataFrame, length: int
) -> DataFrame:
    """Return, per document, the byte ranges covered by candidate windows that are not first occurrences."""
    # Runs within each input are disjoint and first occurrences lie within candidates, so all other edges cancel in pairs.
    runs = (
        candidates.selectExpr(*KEY, "inline(places)")
        .drop("lead")
        .unionByName(first_occurrences)
    )
    edges = runs.selectExpr(*KEY, "explode(array(start, start + windows)) AS edge")
    unpaired_edges = edges.groupBy(*KEY, "edge").count().filter("count % 2 = 1")
    edges_by_doc = unpaired_edges.groupBy(*KEY).agg(
        F.expr("sort_array(collect_list(edge)) AS edges")
    )
    starts_expr = f"filter(edges, (edge, i) -> i % 2 = 0 AND coalesce(edge - get(edges, i - 1) >= {length}, true))"
    ends_expr = f"filter(edges, (edge, i) -> i % 2 = 1 AND coalesce(get(edges, i + 1) - edge >= {length}, true))"
    ranges_expr = f"zip_with({starts_expr}, {ends_expr}, (first, past) -> struct(first AS start, past + {length - 1} AS end))"
    return edges_by_doc.selectExpr(*KEY, f"{ranges_expr} AS removed")


def _anchor_batches(
    length: int, span: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        chunks = [
            _compute_fragments(batch[chunk], length, span)
            for chunk in slice_by_bytes(batch["text"], _CHUNK_BYTES)
        ]
        columns = {
            name: np.concatenate([chunk[name] for chunk in chunks])
            for name in chunks[0]
        }
        # One occurrence per batch keeps its anchor. The rest are known to recur, so they are salted to avoid skew.
        anchors = columns["anchor"]
        order = np.argsort(anchors, kind="stable")
        duplicates = np.flatnonzero(~changes(anchors[order]))
        columns["recurs"] = np.zeros(len(anchors), bool)
        columns["recurs"][order[duplicates]] = columns["recurs"][
            order[duplicates - 1]
        ] = True
        salted_rows = order[duplicates]
        anchors[salted_rows] ^= splitmix64(
            splitmix64(columns["ordinal"][salted_rows]) + salted_rows.astype(np.uint64)
        ).view(np.int64)
        yield from pa.table(columns).to_batches(2**16)


def _compute_fragments(
    batch: pa.RecordBatch, length: int, span: int
) -> dict[str, np.ndarray]:
    data, offsets = byte_view(batch["text"])
    hashes = _BYTE_HASHES[np.concatenate([data, np.zeros(length, np.uint8)])]
    for weight, step in zip(_WEIGHTS, _doubling_steps(length - span + 1)):
        hashes = hashes[:-step] * weight + hashes[step:]
    # Pack the position into the low 32 bits, so a window's minimum hash also locates its leftmost minimal anchor.
    minimizers = hashes >> 32 << 32 | np.arange(len(hashes), dtype=np.uint64)
    for step in _doubling_steps(span):
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])

    past_last_window = np.maximum(offsets[1:] - length + 1, offsets[:-1])
    is_boundary = changes(minimizers)
    is_boundary[offsets] = is_boundary[past_last_window] = True
    edges = np.flatnonzero(is_boundary)
    row = np.searchsorted(offsets, edges[:-1], side="right") - 1
    in_bounds = edges[:-1] < past_last_window[row]
    row, starts = row[in_bounds], edges[:-1][in_bounds]
    anchor_positions = (minimizers[starts] & 0xFFFFFFFF).astype(np.int64)
    sizes = np.diff(edges)[in_bounds]
    anchors = hashes[anchor_positions].view(np.int64)

    periods = np.diff(anchor_positions, prepend=0)
    periods[changes(anchors) | (periods > starts - offsets[row])] = 0
    is_periodic = _is_periodic_continuation(data, starts, sizes + length - 1, periods)
    run_indices = np.flatnonzero(~is_periodic | changes(is_periodic))
    return {
        **{name: batch[name].to_numpy()[row[run_indices]] for name in KEY},
        "start": (starts - offsets[row])[run_indices].astype(np.int32),
        "windows": np.add.reduceat(sizes, run_indices).astype(np.int32),
        "lead": np.where(is_periodic, -1, anchor_positions - starts)[
            run_indices
        ].astype(np.int32),
        "anchor": anchors[run_indices],
    }


def _is_periodic_continuation(
    data: np.ndarray, starts: np.ndarray, sizes: np.ndarray, periods: np.ndarray
) -> np.ndarray:
    """Return a mask of the ranges that have a positive period and equal the bytes one period earlier.

    Text like ``ababab`` has one fragment per period, so extracting them all would take many times the text's size.
    """
    is_periodic = np.zeros(len(starts), bool)
    for period in sorted_distinct(periods[periods > 0]):
        mask = periods == period
        mismatches = np.flatnonzero(data[period:] != data[:-period]) + period
        is_periodic[mask] = np.searchsorted(
            mismatches, starts[mask]
        ) == np.searchsorted(mismatches, starts[mask] + sizes[mask])
    return is_periodic


def _doubling_steps(width: int) -> Iterator[int]:
    """Yield the shifts for combining an array with itself until each value covers ``width`` positions."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        yield step
        covered += step


def _find_first_windows(
    length: int,
    collection_size: int,
    folder_uri: str,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield the runs of windows that are first occurrences, given fragments sorted by anchor."""
    for fragments in _rebatch_by_anchor(batches, collection_size):
        is_group_start = changes(fragments["anchor"].to_numpy())
        is_singleton = is_group_start & np.append(is_group_start[1:], True)
        singletons = fragments.filter(is_singleton)
        window_counts = pc.subtract(
            pc.binary_length(singletons["content"]), length - 1
        ).cast(pa.int32())
        yield from singletons.select(_POSITION_COLUMNS).append_column(
            "windows", window_counts
        ).cast(_RUN_ARROW_SCHEMA).to_batches()
        if not is_singleton.all():
            yield _find_first_by_suffix_sort(
                fragments.filter(~is_singleton), length, folder_uri
            )


def _find_first_by_suffix_sort(
    fragments: pa.Table, length: int, folder_uri: str
) -> pa.RecordBatch:
    # Sort in corpus order so that the first occurrence of a window has the smallest index.
    fragments = fragments.sort_by([(name, "ascending") for name in _POSITION_COLUMNS])
    data, offsets = byte_view(fragments["content"].combine_chunks())
    windows, equals_previous = sort_windows(data, offsets, length, folder_uri)
    is_first = np.zeros(len(windows), bool)
    is_first[np.minimum.reduceat(windows, np.flatnonzero(~equals_previous))] = True

    window_offsets = lengths_to_offsets(np.diff(offsets) - length + 1)[:-1]
    is_boundary = changes(is_first)
    is_boundary[window_offsets] = True
    starts = np.flatnonzero(is_boundary)
    sizes = np.diff(starts, append=len(windows))[is_first[starts]]
    starts = starts[is_first[starts]]
    row = np.searchsorted(window_offsets, starts, side="right") - 1
    positions = {name: fragments[name].to_numpy()[row] for name in _POSITION_COLUMNS}
    positions["start"] += starts - window_offsets[row]
    return pa.record_batch(positions | {"windows": sizes}, _RUN_ARROW_SCHEMA)


def _rebatch_by_anchor(
    batches: Iterable[pa.RecordBatch], target_rows: int
) -> Iterator[pa.Table]:
    """Combine batches sorted by anchor into tables, without splitting an anchor group."""
    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        anchors = batch["anchor"].to_numpy()
        last_group_start = int(np.searchsorted(anchors, anchors[-1]))
        if last_group_start and sum(map(len, buffer)) + last_group_start >= target_rows:
            yield pa.Table.from_batches([*buffer, batch[:last_group_start]])
            buffer, batch = [], batch[last_group_start:]
        buffer.append(batch)
    if buffer:
        yield pa.Table.from_batches(buffer)
