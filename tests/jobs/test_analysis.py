"""Tests for creature stat and move graph analysis: exact results against SQL, approximations against error bounds."""

from __future__ import annotations

import pytest

from bestiary.plans.analysis import sql
from bestiary.plans.analysis.creatures import (
    approx_stat_total_quantiles,
    creature_profiles,
    stat_summary_by_type,
    stat_total_ranks,
    strongest_per_type_generation,
)
from bestiary.plans.analysis.moves import (
    TRACKED_MOVES,
    approx_frequent_moves,
    approx_move_variety,
    move_centrality,
    move_pair_counts,
    rare_move_families,
    similar_move_sets,
    typical_moves_by_type,
)
from tests.support.results import assert_matches_sql, run_duckdb_query
from tests.support.runs import for_job, for_jobs
from tests.support.tables import write_tables


@for_jobs(
    {
        creature_profiles: sql.CREATURE_PROFILES,
        move_centrality: sql.MOVE_CENTRALITY,
        move_pair_counts: sql.MOVE_PAIR_COUNTS,
        rare_move_families: sql.RARE_MOVE_FAMILIES,
        similar_move_sets: sql.SIMILAR_MOVE_SETS,
        stat_summary_by_type: sql.STAT_SUMMARY_BY_TYPE,
        stat_total_ranks: sql.STAT_TOTAL_RANKS,
        strongest_per_type_generation: sql.STRONGEST_PER_TYPE_GENERATION,
        typical_moves_by_type: sql.TYPICAL_MOVES_BY_TYPE,
    }
)
def test_result_matches_sql(run, statement):
    run.assert_matches(statement)


@for_jobs(
    {
        stat_summary_by_type: sql.STAT_SUMMARY_BY_TYPE,
        stat_total_ranks: sql.STAT_TOTAL_RANKS,
    }
)
@pytest.mark.usefixtures("sliced_windows")
def test_result_matches_sql_when_histogram_spans_multiple_partitions(
    spark, odd_dir, job, statement
):
    assert_matches_sql(job(spark, odd_dir), odd_dir, statement)


@for_job(approx_move_variety)
def test_approx_distinct_counts_are_within_five_percent(run):
    exact_counts = {
        row[:2]: row[2:]
        for row in run_duckdb_query(run.data_dir, sql.EXACT_MOVE_VARIETY)[1]
    }
    assert sorted(row[:2] for row in run.rows) == sorted(exact_counts)
    for row in run.rows:
        assert row[2:] == pytest.approx(exact_counts[row[:2]], rel=0.05)


@for_job(approx_stat_total_quantiles)
def test_approx_quantiles_are_within_rank_error_bounds(run):
    totals_by_generation = dict(
        run_duckdb_query(run.data_dir, sql.STAT_TOTALS_BY_GENERATION)[1]
    )
    assert sorted(row.generation_id for row in run.rows) == sorted(totals_by_generation)
    for row in run.rows:
        totals = totals_by_generation[row.generation_id]
        assert row.creatures == len(totals)
        for quantile, estimate in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            assert estimate in totals
            assert (
                sum(total < estimate for total in totals)
                <= (quantile + 0.001) * len(totals) + 1
            )
            assert (
                sum(total <= estimate for total in totals)
                >= (quantile - 0.001) * len(totals) - 1
            )


def assert_frequent_moves_within_bounds(rows: list, data_dir: str) -> None:
    exact_counts = dict(run_duckdb_query(data_dir, sql.LINKS_PER_MOVE)[1])
    total = sum(exact_counts.values())
    assert {move for move, count in exact_counts.items() if count >= 0.01 * total} <= {
        row.move_id for row in rows
    }
    for row in rows:
        assert row.total_links == total
        assert exact_counts[row.move_id] >= 0.005 * total
        assert row.approx_links == pytest.approx(
            exact_counts[row.move_id], abs=0.002 * total
        )


@for_job(approx_frequent_moves)
def test_frequent_moves_are_within_error_bounds(run):
    assert_frequent_moves_within_bounds(run.rows, run.data_dir)


def test_frequent_moves_are_detected_in_long_tailed_data(spark, tmp_path):
    moves = [5_000_000_001] * 1100 + [-2] * 450 + list(range(12 * TRACKED_MOVES))
    data_dir = write_tables(
        tmp_path, creature_move=[(key, key, move) for key, move in enumerate(moves)]
    )
    assert_frequent_moves_within_bounds(
        approx_frequent_moves(spark, data_dir).collect(), data_dir
    )
