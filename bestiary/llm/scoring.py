"""Document scoring with an interpolated Kneser-Ney word model (Chen and Goodman, 1998) trained on the corpus itself.

The model keeps every n-gram of every training document, so it grows with the corpus and stays distributed. Its
counts are aggregated one order at a time, highest first (:mod:`bestiary.llm.blocks`). Each block of documents then
builds and traverses the part of the backoff automaton that covers its n-grams (:mod:`bestiary.llm.automaton`).
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bestiary.llm.arrays import (
    lengths_to_offsets,
    splitmix64,
    concat_ranges,
    sum_segments,
)
from bestiary.llm.automaton import ROOT, BackoffAutomaton
from bestiary.llm.blocks import Block, BlockedCorpus, read_response
from bestiary.llm.corpus import repartition_small_input, text_or_empty
from bestiary.llm.workspace import workspace
from bestiary.operators.frames import union_all
from bestiary.sources.scratch import materialize

_SCORE_SCHEMA = "n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double"


@dataclass(frozen=True)
class _CountStats:
    """Statistics for one order: the number of n-grams seen at least once, exactly once and twice, and the count totals."""

    seen: int
    once: int
    twice: int
    totals: Sequence[int]

    @property
    def discount(self) -> float:
        """The discount estimate of Ney, Essen and Kneser (1994), smoothed to stay between 0 and 1 on tiny corpora."""
        return (self.once + 1) / (self.once + 2 * self.twice + 2)


@dataclass(frozen=True)
class _NGrams:
    """A block's distinct n-grams of one order, sorted by history and last symbol.

    ``history`` and ``suffix`` index the (n-1)-grams obtained by dropping the last and the first symbol, respectively.
    """

    keys: np.ndarray
    history: np.ndarray
    symbol: np.ndarray
    suffix: np.ndarray


class _TokenStream:
    """A block's documents as one symbol sequence. Each has ``order - 1`` start tokens, its words, and an end token."""

    def __init__(self, block: Block, order: int):
        end_token = len(block.vocabulary)
        self.opener = len(block.vocabulary) + 1
        self.hashes = np.concatenate([block.vocabulary, splitmix64(np.arange(2))])
        self.bounds = lengths_to_offsets(block.lengths + order)
        self.symbols = np.full(self.bounds[-1], self.opener, np.int32)
        self.symbols[concat_ranges(self.bounds[:-1] + order - 1, block.lengths)] = (
            block.words
        )
        self.symbols[self.bounds[1:] - 1] = end_token
        held_out = np.repeat(
            block.documents["held_out"].to_numpy(), block.lengths + order
        )
        self.trains = ~held_out & (self.symbols != self.opener)

    def grams(self, max_order: int) -> tuple[list[_NGrams], np.ndarray]:
        """Return the n-grams of each order up to ``max_order``, and the id of the longest one ending at each symbol."""
        vocab_size = len(self.hashes)
        zeros = np.zeros(vocab_size, np.int32)
        orders = [_NGrams(self.hashes, zeros, np.arange(vocab_size), zeros)]
        ngram_ids = self.symbols
        while len(orders) < max_order:
            codes, next_ids = np.unique(
                np.roll(ngram_ids, 1).astype(np.int64) << 32 | self.symbols,
                return_inverse=True,
            )
            history = (codes >> 32).astype(np.int32)
            symbol = codes.astype(np.int32)
            suffix = np.empty(len(codes), np.int32)
            suffix[next_ids] = ngram_ids
            orders.append(
                _NGrams(
                    splitmix64(orders[-1].keys[history]) ^ self.hashes[symbol],
                    history,
                    symbol,
                    suffix,
                )
            )
            ngram_ids = next_ids.astype(np.int32)
        return orders, ngram_ids

    def training_counts(self, ngram_ids: np.ndarray, size: int) -> np.ndarray:
        return np.bincount(ngram_ids[self.trains], minlength=size)


def score_documents(docs: DataFrame, held_out: Column, order: int = 3) -> DataFrame:
    """Train an n-gram model of the given ``order`` on the rows that aren't ``held_out``, and score every row.

    Tokens are whitespace-separated words, with A-Z lowercased, plus one end token. Words and n-grams are identified
    by 64-bit hashes. Returns ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in training),
    ``train_tokens``, and two log10 probabilities of the whole text: ``score`` from the model, which maps all
    out-of-vocabulary words to one extra token, and ``base_score`` from a unigram model with add-0.5 smoothing.

    A null or empty text has only the end token. Duplicate rows and rows with null ids are trained on and scored like
    any other, and a null ``held_out`` counts as false. Without training rows both scores are 0. Empty input returns
    no rows.
    """
    if order < 2:
        raise ValueError("order must be at least 2")
    texts = repartition_small_input(docs).select(
        "doc_id",
        held_out.eqNullSafe(True).alias("held_out"),
        text_or_empty().alias("text"),
    )
    with workspace(docs.sparkSession) as work:
        corpus = BlockedCorpus(texts, work)
        counts_by_order = {}
        for length in range(order, 0, -1):
            counts_by_order[length] = corpus.tally(
                partial(_count_block_ngrams, order, length),
                counts_by_order.get(length + 1),
            )
        answers = union_all(
            counts.withColumn("length", F.lit(length))
            for length, counts in counts_by_order.items()
        )
        return materialize(
            corpus.per_document(
                answers,
                partial(_score_block, _collect_count_stats(answers)),
                _SCORE_SCHEMA,
            )
        )


def _collect_count_stats(answers: DataFrame) -> list[_CountStats]:
    count_exprs = [f"sum(census.{name})" for name in ("seen", "once", "twice")]
    totals_expr = "array(sum(census.totals[0]), sum(element_at(census.totals, -1)))"
    rows = (
        answers.groupBy("length")
        .agg(*map(F.expr, [*count_exprs, totals_expr]))
        .collect()
    )
    return [_CountStats(*row[1:]) for row in sorted(rows)]


def _count_block_ngrams(
    order: int, length: int, block: Block, longer: pa.Table | None
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return the keys and partial counts of a block's n-grams of the given ``length``.

    Highest-order n-grams get their occurrence count. Lower-order ones get their continuation count (the number of
    distinct preceding symbols) and, as a history, the total count and the number of their successors. Each longer
    n-gram's contribution to these three comes from the block that owns it. Unigrams also get their occurrence count.
    """
    stream = _TokenStream(block, order)
    orders, ngram_ids = stream.grams(min(length + 1, order))
    keys = orders[length - 1].keys
    if length == order:
        return keys, [stream.training_counts(ngram_ids, len(keys))]
    response = read_response(longer, orders[length].keys)
    suffixes = orders[length].suffix[response.owns]
    histories = orders[length].history[response.owns]
    partial_counts = [
        np.bincount(suffixes, minlength=len(keys)),
        np.bincount(histories, response.sums[0][response.owns], len(keys)).astype(
            np.int64
        ),
        np.bincount(histories, minlength=len(keys)),
    ]
    if length == 1:
        partial_counts.append(stream.training_counts(stream.symbols, len(keys)))
    return keys, partial_counts


def _score_block(
    censuses: list[_CountStats], block: Block, answers: pa.Table
) -> dict[str, np.ndarray]:
    stream = _TokenStream(block, len(censuses))
    log_probs = _build_automaton(stream, answers, censuses).traverse(stream.symbols)

    unigram_counts = _read_ngram_sums(answers, 1, stream.hashes)[-1]
    train_tokens = censuses[0].totals[-1]
    unigram_log_probs = np.log10(
        (unigram_counts + 0.5) / (train_tokens + 0.5 * (censuses[0].seen + 1))
    )
    unigram_log_probs[stream.opener] = 0
    return {
        "n_tokens": block.lengths + 1,
        "n_known": sum_segments(
            np.minimum(unigram_counts, 1)[stream.symbols], stream.bounds
        ),
        "train_tokens": np.full(len(block.lengths), train_tokens),
        "base_score": sum_segments(unigram_log_probs[stream.symbols], stream.bounds),
        "score": sum_segments(log_probs, stream.bounds),
    }


def _read_ngram_sums(
    answers: pa.Table, length: int, keys: np.ndarray
) -> list[np.ndarray]:
    return read_response(answers.filter(pc.equal(answers["length"], length)), keys).sums


def _build_automaton(
    stream: _TokenStream, answers: pa.Table, censuses: list[_CountStats]
) -> BackoffAutomaton:
    """Build the states and arcs reachable by a block's documents. States are numbered by order, after the root."""
    order = len(censuses)
    vocab_size = len(stream.hashes)
    orders, ngram_ids = stream.grams(order)
    state_offsets = lengths_to_offsets([1, *(len(ngrams.keys) for ngrams in orders)])
    arcs = []
    arc_weights = []
    arc_targets = []
    failure_weights = []
    failure_targets = [[ROOT]]

    # Every token is a successor of the root, which backs off to a uniform distribution over them and the unknown word.
    history_sums = [np.array([censuses[0].totals[0]]), np.array([censuses[0].seen])]
    probs = np.array([1 / (censuses[0].seen + 1)])
    for length, (ngrams, stats) in enumerate(zip(orders, censuses), 1):
        total = np.maximum(history_sums[0], 1)
        n_successors = history_sums[1]
        backoff_weights = np.where(
            n_successors > 0, stats.discount * n_successors / total, 1
        )
        counts, *history_sums = _read_ngram_sums(answers, length, ngrams.keys)
        discounted_probs = (
            np.maximum(counts - stats.discount, 0) / total[ngrams.history]
        )
        probs = (
            discounted_probs + backoff_weights[ngrams.history] * probs[ngrams.suffix]
        )

        arc_ngrams = np.flatnonzero((counts > 0) | (length == 1))
        suffix_states = state_offsets[length - 1] + ngrams.suffix
        arcs.append(
            (state_offsets[length - 1] + ngrams.history[arc_ngrams]) * vocab_size
            + ngrams.symbol[arc_ngrams]
        )
        arc_weights.append(np.log10(probs[arc_ngrams]))
        arc_targets.append(
            suffix_states[arc_ngrams]
            if length == order
            else state_offsets[length] + arc_ngrams
        )
        failure_weights.append(np.log10(backoff_weights))
        if length < order:
            failure_targets.append(suffix_states)

    start_state = state_offsets[order - 1] + orders[-1].history[ngram_ids[order - 1]]
    tables = map(
        np.concatenate,
        (arcs, arc_weights, arc_targets, failure_weights, failure_targets),
    )
    return BackoffAutomaton(vocab_size, order - 1, stream.opener, start_state, *tables)
