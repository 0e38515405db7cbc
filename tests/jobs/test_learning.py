"""Tests for the ML jobs: prediction coverage, performance against baselines, and holdout data leakage."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict
from statistics import fmean

import numpy as np
import pytest

from bestiary.plans.learning.moves import suggest_moves
from bestiary.plans.learning.stats import cluster_stat_profiles, impute_base_stats
from bestiary.plans.learning.types import predict_creature_types
from tests.support.results import assert_same_rows
from tests.support.runs import for_job, on_datasets
from tests.support.stages import recorded_stages
from tests.support.tables import read_rows, write_tables


def linked(data_dir: str, entity: str) -> dict[int, set[int]]:
    links = defaultdict(set)
    for row in read_rows(data_dir, f"creature_{entity}"):
        links[row.creature_id].add(getattr(row, f"{entity}_id"))
    return dict(links)


def read_current_stats(data_dir: str) -> tuple[list[int], dict[int, dict[int, int]]]:
    """Return the six most frequent stat IDs and the latest stat values for each creature."""
    rows = sorted(read_rows(data_dir, "creature_stat"), key=lambda row: row.id)
    stat_counts = Counter(row.stat_id for row in rows)
    profiles = defaultdict(dict)
    for row in rows:
        profiles[row.creature_id][row.stat_id] = row.base_stat
    return (
        sorted(stat_counts, key=lambda stat: (-stat_counts[stat], stat))[:6],
        profiles,
    )


def is_held_out(creature_id: int, item_id: int) -> bool:
    return (creature_id - item_id) % 10 == 0


def read_link_tables(data_dir: str) -> dict[str, list[tuple]]:
    table_names = ("creature_move", "creature_stat", "creature_type")
    return {
        name: [tuple(vars(row).values()) for row in read_rows(data_dir, name)]
        for name in table_names
    }


@for_job(predict_creature_types)
def test_predicts_types_for_unlabeled_and_held_out_creatures(run, dataset):
    types = linked(run.data_dir, "type")
    label_counts = Counter(
        label for creature, labels in types.items() if creature % 5 for label in labels
    )
    expected_ids = [
        creature
        for creature in linked(run.data_dir, "move")
        if creature % 5 == 0 or creature not in types
    ]
    assert sorted(row.creature_id for row in run.rows) == sorted(expected_ids)
    assert all(
        row.predicted_type_id in label_counts and 0 <= row.confidence <= 1
        for row in run.rows
    )

    if dataset == "sample":
        eval_pairs = [
            (row.predicted_type_id, types[row.creature_id])
            for row in run.rows
            if row.creature_id in types
        ]
        majority_class = label_counts.most_common(1)[0][0]
        assert (
            fmean(
                (prediction in labels) - (majority_class in labels)
                for prediction, labels in eval_pairs
            )
            >= 0.4
        )


@on_datasets("odd")
@for_job(predict_creature_types)
def test_held_out_labels_do_not_leak_into_predictions(spark, run, tmp_path):
    tables = read_link_tables(run.data_dir)
    tables["creature_type"] = [
        row if row[1] % 5 else (*row[:2], 77) for row in tables["creature_type"]
    ]
    predictions_df = predict_creature_types(spark, write_tables(tmp_path, **tables))
    assert_same_rows(predictions_df, run.rows)


@on_datasets("odd")
@for_job(predict_creature_types)
def test_predictions_are_independent_of_type_block_size(spark, run, monkeypatch):
    monkeypatch.setattr("bestiary.plans.learning.types.PANEL_TYPES", 3)
    assert_same_rows(predict_creature_types(spark, run.data_dir), run.rows)


def test_returns_no_predictions_without_training_labels(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, creature_move=[(1, 5, 1), (2, 6, 1)], creature_type=[(1, 5, 1)]
    )
    assert predict_creature_types(spark, data_dir).isEmpty()


@for_job(cluster_stat_profiles)
def test_clusters_complete_stat_profiles_with_low_inertia(run, dataset):
    stats, profiles = read_current_stats(run.data_dir)
    features = {
        creature: [profile[stat] for stat in stats]
        for creature, profile in profiles.items()
        if set(stats) <= set(profile)
    }
    assert sorted(row[:2] for row in run.rows) == sorted(
        (creature, sum(point)) for creature, point in features.items()
    )
    assert {row.cluster for row in run.rows} <= set(range(6))

    if dataset == "sample":
        points = np.array([features[row.creature_id] for row in run.rows], dtype=float)
        clusters = np.array([row.cluster for row in run.rows])
        assert set(clusters) == set(range(6))
        centroids = np.array(
            [points[clusters == cluster].mean(axis=0) for cluster in range(6)]
        )
        squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
        assert (squared_distances.argmin(axis=1) == clusters).mean() >= 0.95
        assert ((points - centroids[clusters]) ** 2).sum() <= 0.45 * (
            (points - points.mean(axis=0)) ** 2
        ).sum()


def test_all_identical_points_form_single_cluster(spark, tmp_path):
    stats = [
        (6 * creature + stat, creature, stat, 10)
        for creature in range(8)
        for stat in range(6)
    ]
    rows = cluster_stat_profiles(
        spark, write_tables(tmp_path, creature_stat=stats)
    ).collect()
    assert len(rows) == 8
    assert len({row.cluster for row in rows}) == 1


@for_job(impute_base_stats)
def test_imputes_held_out_and_missing_stats(run, dataset):
    stats, profiles = read_current_stats(run.data_dir)
    assert sorted(row[:3] for row in run.rows) == sorted(
        (creature, stat, stat in profile)
        for creature, profile in profiles.items()
        for stat in stats
        if stat not in profile or is_held_out(creature, stat)
    )
    assert all(math.isfinite(row.estimate) for row in run.rows)

    if dataset == "sample":
        train_means = {
            stat: fmean(
                profile[stat]
                for creature, profile in profiles.items()
                if stat in profile and not is_held_out(creature, stat)
            )
            for stat in stats
        }
        held_out_rows = [row for row in run.rows if row.was_hidden]
        true_values = [profiles[row.creature_id][row.stat_id] for row in held_out_rows]
        error = math.dist(true_values, [row.estimate for row in held_out_rows])
        assert error <= 0.75 * math.dist(
            true_values, [train_means[row.stat_id] for row in held_out_rows]
        )


@on_datasets("odd")
@for_job(impute_base_stats)
def test_held_out_stats_do_not_leak_into_imputation(spark, run, tmp_path):
    stats = [
        (*row[:3], 123) if is_held_out(*row[1:3]) else row
        for row in read_link_tables(run.data_dir)["creature_stat"]
    ]
    imputed_df = impute_base_stats(spark, write_tables(tmp_path, creature_stat=stats))
    assert_same_rows(imputed_df, run.rows)


@for_job(suggest_moves)
def test_suggests_top_ten_unseen_moves_per_creature(run, dataset):
    links = linked(run.data_dir, "move")
    train_links = {
        creature: {move for move in moves if not is_held_out(creature, move)}
        for creature, moves in links.items()
    }
    move_counts = Counter(move for moves in train_links.values() for move in moves)
    suggestions = defaultdict(list)
    for row in sorted(run.rows):
        suggestions[row.creature_id].append(row)

    assert set(suggestions) <= set(train_links)
    for creature, seen in train_links.items():
        rows = suggestions[creature]
        expected_count = min(10, len(move_counts) - len(seen)) if seen else 0
        assert [row.place for row in rows] == list(range(1, expected_count + 1))
        assert (
            len({row.move_id for row in rows if row.move_id in move_counts} - seen)
            == expected_count
        )
        assert [row.score for row in rows] == sorted(
            (row.score for row in rows), reverse=True
        )

    if dataset == "sample":
        popular = sorted(move_counts, key=lambda move: (-move_counts[move], move))
        baseline = {
            creature: [move for move in popular if move not in seen][:10]
            for creature, seen in train_links.items()
            if seen
        }
        hits = sum(
            row.move_id in links[creature]
            for creature, rows in suggestions.items()
            for row in rows
        )
        assert hits > sum(
            move in links[creature]
            for creature, moves in baseline.items()
            for move in moves
        )


@on_datasets("odd")
@for_job(suggest_moves)
def test_suggestions_are_independent_of_held_out_links_and_partitioning(
    spark, run, tmp_path, request
):
    tables = read_link_tables(run.data_dir)
    tables["creature_move"] = [
        row for row in tables["creature_move"] if not is_held_out(*row[1:])
    ]
    request.getfixturevalue("sliced_windows")
    assert_same_rows(suggest_moves(spark, write_tables(tmp_path, **tables)), run.rows)


@pytest.mark.parametrize(
    "task_rows", [100_000, 40], ids=["all small", "large groups and prolific creatures"]
)
def test_suggestions_match_brute_force_scoring(spark, tmp_path, monkeypatch, task_rows):
    rng = random.Random(1)
    move_links = [
        (creature, int(rng.paretovariate(0.4)))
        for creature in range(150)
        for _ in range(creature % 7)
    ]
    move_links += [
        (creature, move) for creature in (150, 151) for move in range(creature - 90)
    ]
    type_links = [
        (creature, rng.randrange(4))
        for creature in range(160)
        for _ in range(creature % 3)
    ]
    train_links = defaultdict(set)
    groups = defaultdict(set)
    for creature, move in move_links:
        if not is_held_out(creature, move):
            train_links[creature].add(move)
    move_counts = Counter(move for moves in train_links.values() for move in moves)
    for creature, moves in train_links.items():
        rarest_shared = sorted(
            (move_counts[move], move) for move in moves if move_counts[move] > 1
        )[:1]
        for group in [
            "all",
            *rarest_shared,
            *(type_id for member, type_id in type_links if member == creature),
        ]:
            groups[group].add(creature)

    expected = []
    for creature, moves in train_links.items():
        peer_groups = [members for members in groups.values() if creature in members]
        scores = {
            move: max(
                sum(move in train_links[peer] for peer in members) / (len(members) + 1)
                for members in peer_groups
            )
            for move in move_counts.keys() - moves
        }
        top_moves = sorted(scores, key=lambda move: (-scores[move], move))[:10]
        expected += [
            (creature, rank, move, scores[move])
            for rank, move in enumerate(top_moves, 1)
        ]

    monkeypatch.setattr("bestiary.operators.ordering.WINDOW_ROWS", task_rows)
    moves, types = (
        [(key, *pair) for key, pair in enumerate(rows)]
        for rows in (move_links, type_links)
    )
    assert_same_rows(
        suggest_moves(
            spark, write_tables(tmp_path, creature_move=moves, creature_type=types)
        ),
        expected,
    )


def test_suggest_moves_shuffles_fewer_rows_than_it_returns(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, creature_move=[(key, key // 2, key % 101) for key in range(4000)]
    )
    with recorded_stages(spark) as stages:
        suggestions = suggest_moves(spark, data_dir, places=30).collect()
    assert sum(stage.shuffleWriteRecords() for stage in stages) < len(suggestions)
