"""Language identification using prediction by partial matching, or PPM (Cleary and Witten, 1984; Teahan, 2000).

Each language has a tree of byte contexts with next-byte counts. A byte is encoded in the longest known context. If
it was never observed there, an escape is encoded and the model backs off to the next shorter context, excluding the
bytes ruled out by the escape. Escape counts follow method C (Moffat, 1990): one per distinct successor byte. Counts
are fixed after training, and each text is assigned the language that encodes it in the fewest bits.

A *gram* is a byte n-gram of up to ``order + 1`` bytes, packed into an integer with its last byte least significant.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bestiary.llm.arrays import (
    lengths_to_offsets,
    map_text_chunks,
    byte_view,
    find_in_sorted,
    concat_ranges,
    release_memory,
    sum_segments,
    split_text_batches,
)
from bestiary.llm.corpus import repartition_small_input, text_or_empty
from bestiary.operators.frames import create_local_df

UNDETERMINED = "und"
MAX_LANGUAGES = 10_000

_CHUNK_BYTES = 2**21


@dataclass(frozen=True)
class _ContextLevel:
    """Code lengths for all contexts of one length: bits per gram and escape bits per context."""

    grams: np.ndarray
    bits: np.ndarray
    contexts: np.ndarray
    escape_bits: np.ndarray


class ContextTree:
    """Static PPM model for one language, built from the sorted grams of each length and their counts."""

    def __init__(self, gram_counts: list[tuple[np.ndarray, np.ndarray]]):
        self._levels: list[_ContextLevel] = []
        # The empty context backs off to a uniform distribution over all 256 bytes.
        backoff_grams = np.arange(256)
        backoff_probs = np.full(256, 1 / 256)
        for context_length, (grams, counts) in enumerate(gram_counts):
            contexts, context_idx = np.unique(grams >> 8, return_inverse=True)
            n_successors = np.bincount(context_idx)
            context_totals = np.bincount(context_idx, counts) + n_successors
            # An escape excludes this context's successors, so renormalize the remaining backoff probabilities.
            backoff_idx = np.searchsorted(
                backoff_grams, grams % 256 ** max(context_length, 1)
            )
            remaining_mass = 1 - np.bincount(context_idx, backoff_probs[backoff_idx])
            backoff_grams = grams
            backoff_probs = counts / context_totals[context_idx]
            escape_bits = -np.log2(n_successors / context_totals / remaining_mass)
            self._levels.append(
                _ContextLevel(grams, -np.log2(backoff_probs), contexts, escape_bits)
            )

    def code_lengths(self, grams: np.ndarray) -> np.ndarray:
        """Return the code length in bits of each full-length gram's last byte, given the preceding bytes."""
        bits = np.zeros(len(grams))
        pending = np.arange(len(grams))
        for context_length, level in reversed(list(enumerate(self._levels))):
            suffixes = grams[pending] % 256 ** (context_length + 1)
            gram_found, indices = find_in_sorted(level.grams, suffixes)
            bits[pending[gram_found]] += level.bits[indices]
            pending = pending[~gram_found]
            context_found, indices = find_in_sorted(
                level.contexts, suffixes[~gram_found] >> 8
            )
            bits[pending[context_found]] += level.escape_bits[indices]
        bits[pending] += 8
        return bits


@dataclass(frozen=True)
class LanguageModel:
    order: int
    trees: dict[str, ContextTree]

    def code_lengths(self, texts: pa.Array) -> np.ndarray:
        """Return the code length in bits of each lowercased text (row) under each language (column)."""
        grams, bounds = _extract_byte_ngrams(texts, self.order)
        encoded = pa.array(grams).dictionary_encode()
        unique_grams, inverse = np.unique(
            encoded.dictionary.to_numpy(), return_inverse=True
        )
        gram_idx = encoded.indices.to_numpy().astype(np.intp)
        bits_per_gram = (
            tree.code_lengths(unique_grams)[inverse] for tree in self.trees.values()
        )
        return np.column_stack(
            [sum_segments(bits[gram_idx], bounds) for bits in bits_per_gram]
        )

    def predict(self, text: Column | str) -> Column:
        """Classify the full text, returning a struct of ``lang_pred`` and ``score``, its posterior under equal priors.

        The posterior includes a uniform-byte baseline, so a text that no language compresses scores near 0. Ties go
        to the language that sorts first. Texts that are null or contain no letters are :data:`UNDETERMINED` with
        score 0, as are all texts if the model has no languages.
        """

        @F.arrow_udf("struct<lang_pred: string, score: double>")
        def predict_language(texts: pa.Array) -> pa.Array:
            predictions = map_text_chunks(self._predictions, texts, _CHUNK_BYTES)
            release_memory()
            return predictions

        return predict_language(text_or_empty(text))

    def _predictions(self, texts: pa.Array) -> pa.Array:
        language_idx = np.full(len(texts), len(self.trees))
        score = np.zeros(len(texts))
        has_letters = pc.match_substring_regex(texts, r"\pL").to_numpy(
            zero_copy_only=False
        )
        if self.trees and has_letters.any():
            bits = self.code_lengths(texts.filter(has_letters))
            language_idx[has_letters] = bits.argmin(axis=1)
            candidate_bits = np.column_stack(
                [bits, 8.0 * pc.binary_length(texts).to_numpy()[has_letters]]
            )
            score[has_letters] = np.exp2(
                -np.logaddexp2.reduce(
                    bits.min(axis=1, keepdims=True) - candidate_bits, axis=1
                )
            )
        languages = pa.array([*self.trees, UNDETERMINED]).take(language_idx)
        return pa.StructArray.from_arrays(
            [languages, pa.array(score)], ["lang_pred", "score"]
        )


def train_language_model(
    labelled_docs: DataFrame,
    order: int = 4,
    sample_bytes: int = 4 * 2**20,
    max_grams: int = 2_000_000,
) -> LanguageModel:
    """Train a PPM model with contexts of up to ``order`` bytes on the ``text`` and ``lang`` columns.

    Rows where either is null are ignored, and texts are deduplicated per language. Each language is trained on a
    hash-based sample of whole texts totalling about ``sample_bytes``. The model is sent to every task, so it is capped
    at ``max_grams`` grams (at most 32 bytes each). The rarest of the longest grams are pruned and handled by escapes.
    """
    if not 0 <= order <= 6:
        raise ValueError("order must be from 0 to 6")
    sample = _sample_per_language(labelled_docs, sample_bytes)
    full_gram_counts = sample.mapInArrow(
        partial(_count_ngrams, order), "lang string, gram bigint, count bigint"
    )
    suffixes = full_gram_counts.selectExpr(
        "*", f"explode(sequence(1, {order + 1})) AS length"
    )
    grouped = suffixes.groupBy(
        "lang", "length", F.expr("gram % shiftleft(1L, 8 * length)").alias("gram")
    )
    ranked = grouped.agg(F.sum("count").alias("count")).orderBy(
        "length", F.desc("count"), "lang", "gram"
    )
    table = ranked.limit(max_grams).toArrow().sort_by("gram")

    def build_tree(language: str) -> ContextTree:
        language_grams = table.filter(pc.field("lang") == language)
        levels = (
            language_grams.filter(pc.field("length") == length)
            for length in range(1, order + 2)
        )
        return ContextTree(
            [(level["gram"].to_numpy(), level["count"].to_numpy()) for level in levels]
        )

    return LanguageModel(
        order,
        {
            language: build_tree(language)
            for language in sorted(table["lang"].unique().to_pylist())
        },
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id`` and the :meth:`LanguageModel.predict` fields per row. Prediction itself requires no shuffle.

    Rows are processed independently: duplicates and null ids are preserved, and empty input produces empty output.
    """
    return (
        repartition_small_input(docs)
        .select("doc_id", model.predict("text").alias("guess"))
        .select("doc_id", "guess.*")
    )


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.6
) -> DataFrame:
    """Keep the rows that score at least ``min_score`` for one of the model's languages, preserving all columns.

    If the model has no languages, only rows whose text is null or contains no letters are dropped.
    """
    if not model.trees:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    prediction = model.predict("text")
    return repartition_small_input(docs).filter(
        (prediction["lang_pred"] != UNDETERMINED) & (prediction["score"] >= min_score)
    )


def _sample_per_language(labelled_docs: DataFrame, sample_bytes: int) -> DataFrame:
    texts = labelled_docs.select(
        F.col("lang").cast("string"), text_or_empty().alias("text")
    )
    texts = texts.filter("lang IS NOT NULL AND text <> ''").withColumn(
        "draw", F.xxhash64("text") / 2.0**64 + 0.5
    )
    fraction = F.greatest(sample_bytes / F.sum(F.octet_length("text")), F.min("draw"))
    fractions = texts.groupBy("lang").agg(fraction).take(MAX_LANGUAGES + 1)
    if len(fractions) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    fractions = create_local_df(
        labelled_docs.sparkSession, fractions, "lang string, share double"
    )
    return (
        texts.join(F.broadcast(fractions), "lang")
        .filter("draw <= share")
        .select("lang", "text")
        .distinct()
    )


def _count_ngrams(
    order: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_text_batches(batches, _CHUNK_BYTES):
        for language in batch["lang"].unique():
            texts = batch["text"].filter(pc.equal(batch["lang"], language))
            grams, counts = np.unique(
                _extract_byte_ngrams(texts, order)[0], return_counts=True
            )
            yield pa.record_batch(
                {
                    "lang": pa.repeat(language, len(grams)),
                    "gram": grams,
                    "count": counts,
                }
            )


def _extract_byte_ngrams(texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return grams of ``order + 1`` bytes and per-text offsets. Texts are lowercased and left-padded with newlines."""
    data, bounds = byte_view(
        pc.binary_join_element_wise(
            "\n" * order, pc.utf8_lower(texts.cast(pa.string())), ""
        )
    )
    sizes = np.diff(bounds) - order
    uint64_windows = np.ndarray(len(data), ">u8", np.pad(data, (0, 8)), strides=(1,))
    grams = uint64_windows[concat_ranges(bounds[:-1], sizes)] >> 8 * (7 - order)
    return grams.view(np.int64), lengths_to_offsets(sizes)
