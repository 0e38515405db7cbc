"""Detect benchmark passages in training documents using spaced seeds (Ma, Tromp and Li, 2002).

A *seed* is the hash of the words selected by a fixed mask that skips some positions. Benchmark and document seeds
are joined, and each hit is verified by comparing the surrounding words. A size-bounded Bloom filter of the benchmark
seeds drops nearly all non-matching document seeds before the shuffle. Document text is not shuffled for the join.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from bestiary.llm.arrays import list_array, position_weights, split_text_batches
from bestiary.llm.corpus import (
    KEY,
    repartition_small_input,
    key_columns,
    keyed_rows,
    keyed_texts,
    text_or_empty,
)
from bestiary.llm.words import hash_alphanumeric_words
from bestiary.llm.workspace import limit_buffer_sizes, workspace
from bestiary.operators.frames import with_opaque_column
from bestiary.operators.joins import skew_join
from bestiary.sources.scratch import materialize

# Maximum Bloom filter size in 64-bit cells (32 MiB). Saturation adds false positives but never false negatives.
FILTER_CELLS = 2**22

# Each seed sets three bits in one cell. These bit offsets into the seed select the three bits and the cell.
_BIT_SHIFTS = (0, 6, 12)
_CELL_INDEX_SHIFT = 18
_SEED_SCHEMA = "seed bigint, position bigint, n_words bigint, context array<int>"
_CHUNK_BYTES = 2**19


def _mask_offsets(mask: str) -> list[int]:
    return [offset for offset, char in enumerate(mask) if char == "#"]


@dataclass(frozen=True)
class OverlapRule:
    """Defines an overlap as ``window`` aligned words with at most ``substitutions`` mismatches.

    In a mask, ``#`` selects a word and ``-`` skips one. For every combination of substituted positions, at least one
    mask placement must avoid them all, so that no overlap is missed.
    """

    window: int = 13
    substitutions: int = 2
    masks: tuple[str, ...] = ("#######", "###-#-###", "###-#----###")

    def __post_init__(self) -> None:
        if not all(mask.startswith("#") and mask.endswith("#") for mask in self.masks):
            raise ValueError("a mask must begin and end with #")
        placements = [
            {shift + offset for offset in _mask_offsets(mask)}
            for mask in self.masks
            for shift in range(self.window - len(mask) + 1)
        ]
        for mismatches in combinations(range(self.window), self.substitutions):
            if not any(placement.isdisjoint(mismatches) for placement in placements):
                raise ValueError(
                    f"the masks miss an overlap with substitutions at {mismatches}"
                )

    @property
    def reach(self) -> int:
        """The maximum number of words that can precede a seed within a window."""
        return self.window - min(map(len, self.masks))


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Flag the documents that overlap ``benchmark`` (``item_id``, ``text``).

    Returns ``doc_id``, ``contaminated`` and ``overlaps`` for each row. ``overlaps`` has one entry per item and
    alignment: ``item_id``, the document's word span from ``start`` to ``end`` (exclusive), and ``item_start``. Words
    are alphanumeric runs; case and punctuation are ignored. Items too short for the rule must match in full, and
    items shorter than every mask are ignored because such phrases are too common to indicate contamination.

    Texts are never truncated, and null or empty texts never match. Duplicate rows produce duplicate results,
    benchmark items are deduplicated, and null ids are preserved. If the benchmark is empty, no row is flagged.
    """
    overlap_sql = "struct(item_id, start, end, item_start)"
    overlaps = (
        _find_overlaps(docs, benchmark, rule)
        .groupBy(*KEY)
        .agg(F.expr(f"sort_array(collect_list({overlap_sql})) AS found"))
    )
    return skew_join(
        docs.select("doc_id", *key_columns()), overlaps, KEY, "left"
    ).selectExpr(
        "doc_id",
        "found IS NOT NULL AS contaminated",
        "coalesce(found, array()) AS overlaps",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Drop the rows that :func:`find_contamination` would flag, preserving all columns."""
    contaminated_keys = materialize(
        _find_overlaps(docs, benchmark, rule).select(*KEY).distinct()
    )
    return skew_join(keyed_rows(docs), contaminated_keys, KEY, "left_anti").select(
        "row.*"
    )


def _find_overlaps(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule
) -> DataFrame:
    with workspace(docs.sparkSession) as work, limit_buffer_sizes(docs.sparkSession):
        items = benchmark.select("item_id", text_or_empty().alias("text")).distinct()
        benchmark_seeds, metrics = work.store_and_measure(
            _extract_seeds(items, rule, None), seeds="count(*)"
        )
        texts = keyed_texts(repartition_small_input(docs)).drop("doc_id")
        doc_seeds = _extract_seeds(
            texts, rule, _build_bloom_filter(benchmark_seeds, metrics["seeds"])
        ).drop("n_words")
        benchmark_seeds = benchmark_seeds.selectExpr(
            "seed",
            "item_id",
            "position AS item_position",
            "context AS item_context",
            f"int(least(n_words, {rule.window - rule.substitutions})) AS needed",
        )
        return materialize(
            _verify_hits(skew_join(doc_seeds, benchmark_seeds, ["seed"]), rule)
        )


def _verify_hits(hits: DataFrame, rule: OverlapRule) -> DataFrame:
    """Keep the hits with at least ``needed`` matching words in one window, and merge them by alignment."""
    indices_sql = f"sequence(0, {rule.reach + rule.window - 1})"
    hits = with_opaque_column(
        hits,
        "equal",
        f"filter({indices_sql}, i -> context[i] = item_context[i] AND context[i] <> 0)",
    )
    starts_sql = f"filter(equal, (place, i) -> get(equal, i + needed - 1) - place < {rule.window})"
    ends_sql = f"filter(equal, (place, i) -> place - get(equal, i - needed + 1) < {rule.window})"
    alignments = hits.groupBy(
        *KEY, "item_id", F.expr("position - item_position").alias("shift")
    ).agg(
        F.expr(f"min(position - {rule.reach} + array_min({starts_sql})) AS start"),
        F.expr(f"max(position - {rule.reach} + array_max({ends_sql})) + 1 AS end"),
    )
    verified = alignments.filter("start IS NOT NULL")
    return verified.selectExpr(
        *KEY, "item_id", "start", "end", "start - shift AS item_start"
    )


def _build_bloom_filter(seeds: DataFrame, n_seeds: int) -> np.ndarray:
    cells = np.zeros(min(1 << (2 * n_seeds).bit_length(), FILTER_CELLS), np.uint64)
    bitmask_sql = " | ".join(
        f"shiftleft(1L, int(shiftright(seed, {shift}) & 63))" for shift in _BIT_SHIFTS
    )
    cell_index = F.expr(
        f"shiftright(seed, {_CELL_INDEX_SHIFT}) & {len(cells) - 1}"
    ).alias("cell")
    cell_bits = (
        seeds.groupBy(cell_index)
        .agg(F.expr(f"bit_or({bitmask_sql}) AS bits"))
        .toArrow()
    )
    cells[cell_bits["cell"].to_numpy()] = cell_bits["bits"].to_numpy().view(np.uint64)
    return cells


def _probe_bloom_filter(seeds: np.ndarray, cells: np.ndarray) -> np.ndarray:
    """Return the indices of the seeds whose bits are all set in the Bloom filter."""
    cell_bits = cells[seeds.view(np.int64) >> _CELL_INDEX_SHIFT & len(cells) - 1]
    candidates = np.flatnonzero(cell_bits)
    for shift in _BIT_SHIFTS:
        candidates = candidates[
            cell_bits[candidates] >> (seeds[candidates] >> shift & 63) & 1 == 1
        ]
    return candidates


def _extract_seeds(
    texts: DataFrame, rule: OverlapRule, cells: np.ndarray | None
) -> DataFrame:
    """Return one row per seed that passes the optional Bloom filter, with its zero-padded context of word hashes."""
    schema = StructType([*texts.drop("text").schema, *StructType.fromDDL(_SEED_SCHEMA)])
    return texts.mapInArrow(partial(_extract_seed_batches, rule, cells), schema)


def _extract_seed_batches(
    rule: OverlapRule, cells: np.ndarray | None, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    weights = position_weights(len(rule.masks) * rule.window).reshape(
        len(rule.masks), -1
    )
    context_offsets = np.arange(-rule.reach, rule.window)
    for batch in split_text_batches(batches, _CHUNK_BYTES):
        word_hashes, bounds = hash_alphanumeric_words(batch["text"])
        for mask, mask_weights in zip(rule.masks, weights):
            n_seeds = max(len(word_hashes) - len(mask) + 1, 0)
            seeds = sum(
                word_hashes[offset : offset + n_seeds] * mask_weights[offset]
                for offset in _mask_offsets(mask)
            )
            positions = (
                np.arange(n_seeds)
                if cells is None
                else _probe_bloom_filter(seeds, cells)
            )
            row_idx = np.searchsorted(bounds, positions, side="right") - 1
            mask_fits = positions + len(mask) <= bounds[row_idx + 1]
            positions = positions[mask_fits]
            row_idx = row_idx[mask_fits]

            context_idx = positions[:, None] + context_offsets
            in_bounds = (context_idx >= bounds[row_idx, None]) & (
                context_idx < bounds[row_idx + 1, None]
            )
            context = np.where(
                in_bounds,
                word_hashes.take(context_idx, mode="clip").astype(np.int32) | 1,
                0,
            )
            passthrough = batch.drop_columns("text").take(row_idx)
            yield pa.record_batch(
                {
                    **dict(zip(passthrough.column_names, passthrough.columns)),
                    "seed": seeds[positions].view(np.int64),
                    "position": positions - bounds[row_idx],
                    "n_words": np.diff(bounds)[row_idx],
                    "context": list_array(
                        context.ravel(),
                        np.arange(len(positions) + 1) * len(context_offsets),
                    ),
                }
            )
