"""Naive Bayes classifier over a creature's moves and bucketed stats, implemented with joins and aggregations.

The model has a weight for each co-occurring feature and type. The number of moves grows with the catalogue, so
the model is kept as a table and joined, whereas a library classifier would hold it in one machine's memory.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bestiary.operators.frames import create_empty_df, union_all
from bestiary.operators.joins import skew_join
from bestiary.operators.ordering import with_ordered_columns
from bestiary.plans.storage.current import (
    get_current_stat_arrays,
    deduplicate_links,
    explode_stat_arrays,
)
from bestiary.sources.inputs import StoredTables
from bestiary.sources.scratch import materialize, materialize_and_measure

# Creatures whose type labels are held out from training.
HOLDOUT_CONDITION = "creature_id % 5 = 0"

# Stat values are discretized into buckets of this width.
STAT_BUCKET_WIDTH = 20

# Pseudo-count added to each feature, distributed across types in proportion to their priors.
SMOOTHING = 16

# Weights are quantized to binary fractions, so their sums are exact and independent of row order.
WEIGHT_QUANTIZATION_STEPS = 2**16

# Types per panel, a block of types scored together in one row so that a feature isn't joined once per type.
PANEL_TYPES = 24


def build_creature_features(
    creature_move: DataFrame, creature_stat: DataFrame
) -> DataFrame:
    """Build a hashed ``feature`` for each of a creature's distinct moves and bucketed stat values."""
    move_features = deduplicate_links(creature_move).selectExpr(
        "creature_id", "xxhash64(move_id) AS feature"
    )
    stat_feature_sql = (
        f"xxhash64(stat_id, base_stat DIV {STAT_BUCKET_WIDTH}) AS feature"
    )
    return move_features.unionByName(
        explode_stat_arrays(get_current_stat_arrays(creature_stat)).selectExpr(
            "creature_id", stat_feature_sql
        )
    )


def classify(features: DataFrame, labels: DataFrame, creatures: DataFrame) -> DataFrame:
    """Train on distinct ``(creature_id, type_id)`` labels and predict the most likely type for each of ``creatures``.

    ``confidence`` is that type's posterior probability. The result is empty if there are no labels.
    """
    type_counts, metrics = materialize_and_measure(
        labels.groupBy("type_id").count(), types="count(*)", labels="sum(count)"
    )
    if not metrics["types"]:
        return create_empty_df(
            labels.sparkSession,
            "creature_id bigint, predicted_type_id bigint, confidence double",
        )
    slots = range(min(metrics["types"], PANEL_TYPES))
    types = _assign_type_panels(type_counts, **metrics)
    panels = types.groupBy("panel").agg(
        _pivot_by_slot("type_id", slots, "type_ids"),
        _pivot_by_slot("ln(prior)", slots, "priors"),
    )

    scoring_features = skew_join(features, creatures, ["creature_id"], "left_semi")
    matched_weights = skew_join(
        scoring_features, _fit_weights(features, labels, types, slots), ["feature"]
    )
    # Score each creature on every panel, even where none of its features was seen in training.
    creature_panels = creatures.selectExpr(
        "*", f"explode(sequence(0L, {(metrics['types'] - 1) // PANEL_TYPES})) AS panel"
    )
    weight_sums = (
        union_all([matched_weights, creature_panels])
        .groupBy("creature_id", "panel")
        .agg(
            _array_column(
                [f"coalesce(sum(evidence[{slot}]), 0)" for slot in slots], "evidence"
            )
        )
    )
    scores = _array_column(
        [f"priors[{slot}] + evidence[{slot}]" for slot in slots], "scores"
    )
    return _select_most_likely_type(
        skew_join(weight_sums, panels, ["panel"]).select(
            "creature_id", "type_ids", scores
        )
    )


def _assign_type_panels(type_counts: DataFrame, types: int, labels: int) -> DataFrame:
    """Compute each type's ``prior`` and assign the ``panel`` and ``slot`` (array index) in which it is scored."""
    numbered_types = with_ordered_columns(
        type_counts, [], ["type_id"], running={"number": "1"}, group_rows=types
    )
    return numbered_types.selectExpr(
        "type_id",
        f"count / {labels} AS prior",
        f"(number - 1) DIV {PANEL_TYPES} AS panel",
        f"(number - 1) % {PANEL_TYPES} AS slot",
    )


def _fit_weights(
    features: DataFrame, labels: DataFrame, types: DataFrame, slots: range
) -> DataFrame:
    """Fit the model, returning an ``evidence`` array of per-type weights for each feature and panel."""
    cooccurrences = (
        skew_join(features, labels, ["creature_id"])
        .groupBy("feature", "type_id")
        .count()
    )
    weight_sql = f"rint(log1p(count / ({SMOOTHING} * prior)) * {WEIGHT_QUANTIZATION_STEPS}) / {WEIGHT_QUANTIZATION_STEPS} AS evidence"
    weights = skew_join(cooccurrences, types, ["type_id"]).selectExpr("*", weight_sql)
    return weights.groupBy("feature", "panel").agg(
        _pivot_by_slot("evidence", slots, "evidence")
    )


def _pivot_by_slot(value_sql: str, slots: range, alias: str) -> Column:
    return _array_column(
        [f"max(if(slot = {slot}, {value_sql}, NULL))" for slot in slots], alias
    )


def _array_column(elements: Sequence[str], alias: str) -> Column:
    return F.expr(f"array({', '.join(elements)}) AS {alias}")


def _select_most_likely_type(panel_scores: DataFrame) -> DataFrame:
    """Return each creature's highest-scoring type across all panels, with its softmax probability over ``scores``."""
    best_per_panel = panel_scores.withColumn("best", F.array_max("scores")).selectExpr(
        "creature_id",
        "best",
        "type_ids[array_position(scores, best) - 1] AS type_id",
        "aggregate(scores, 0D, (total, score) -> total + coalesce(exp(score - best), 0)) AS odds",
    )
    with_top_score = best_per_panel.withColumn(
        "top", F.max("best").over(Window.partitionBy("creature_id"))
    )
    return with_top_score.groupBy("creature_id").agg(
        F.expr("min(if(best = top, type_id, NULL)) AS predicted_type_id"),
        F.expr("1 / sum(odds * exp(best - top)) AS confidence"),
    )


def predict_creature_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a type from moves and stats for each creature whose type links are missing.

    The labels of every fifth id are held out. Those creatures also get a prediction, so a run can be evaluated
    on them. Only creatures with at least one move get a prediction.
    """
    tables = StoredTables(spark, data_dir)
    features = materialize(
        build_creature_features(tables["creature_move"], tables["creature_stat"])
    )
    labels = deduplicate_links(
        tables["creature_type"].filter(f"NOT ({HOLDOUT_CONDITION})")
    )
    unlabelled = (
        tables["creature_move"]
        .select("creature_id")
        .distinct()
        .join(labels, "creature_id", "left_anti")
    )
    return classify(features, labels, unlabelled)
