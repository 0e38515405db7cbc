"""Tests for the data marts built on the storage tables."""

from __future__ import annotations

from collections import Counter

import pytest

from bestiary.plans.marts import sql
from bestiary.plans.marts.distinct_counts import (
    move_counts_deduplicated,
    move_gaps_by_generation,
    move_generation_counts,
    type_generation_subtotals,
    type_pair_counts,
)
from bestiary.plans.marts.views import (
    mart_move_counts,
    mart_stat_totals,
    mart_top_ten,
    mart_type_counts,
    mart_type_generation_counts,
)
from tests.support.results import assert_same_rows
from tests.support.runs import for_jobs
from tests.support.tables import write_tables


@for_jobs(
    {
        mart_move_counts: sql.MART_MOVE_COUNTS,
        mart_stat_totals: sql.MART_STAT_TOTALS,
        mart_top_ten: sql.MART_TOP_TEN,
        mart_type_counts: sql.MART_TYPE_COUNTS,
        mart_type_generation_counts: sql.MART_TYPE_GENERATION_COUNTS,
        move_counts_deduplicated: sql.MOVE_COUNTS_DEDUPLICATED,
        move_gaps_by_generation: sql.MOVE_GAPS_BY_GENERATION,
        move_generation_counts: sql.MOVE_GENERATION_COUNTS,
        type_generation_subtotals: sql.TYPE_GENERATION_SUBTOTALS,
        type_pair_counts: sql.TYPE_PAIR_COUNTS,
    }
)
def test_result_matches_sql(run, statement):
    run.assert_matches(statement)


def test_type_view_includes_zero_counts_and_adjacent_row_deltas(spark, tmp_path):
    types = [(1, "mist"), (2, "ember"), (3, "void"), (4, "blank")]
    links = [(key, key, 1 if key < 5 else 2) for key in range(12)]
    mart_type_counts(spark, write_tables(tmp_path, dim_type=types, creature_type=links))
    expected = [
        ("blank", 0, None, 0),
        ("void", 0, 0, 5),
        ("mist", 5, 5, 2),
        ("ember", 7, 2, None),
    ]
    assert_same_rows(spark.sql("SELECT * FROM mart_type_counts"), expected)


@pytest.mark.parametrize("job", [mart_stat_totals, mart_type_generation_counts])
def test_view_is_ordered_by_position(spark, odd_dir, job):
    expected_df = job(spark, odd_dir).orderBy("position").drop("position")
    assert spark.table(job.__name__).collect() == expected_df.collect()


def test_cross_join_partition_count_scales_with_output_size(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("bestiary.session.TASK_ROWS", 500, raising=False)
    moves, generations = (
        [(key, f"name {key}") for key in range(size)] for size in (1000, 5)
    )
    links = {
        "creature_move": [(1, 7, 3), (2, 7, 3)],
        "creature_generation": [(1, 7, 4)],
    }
    df = move_generation_counts(
        spark,
        write_tables(tmp_path, dim_move=moves, dim_generation=generations, **links),
    )
    rows = df.selectExpr("*", "spark_partition_id() AS task").collect()
    expected = [
        (move, gen, int((move_id, gen_id) == (3, 4)))
        for move_id, move in moves
        for gen_id, gen in generations
    ]
    assert_same_rows([row[:3] for row in rows], expected)
    assert max(Counter(row.task for row in rows).values()) < 750
