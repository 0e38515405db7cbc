"""Tests for the streaming loads from staging into storage."""

from __future__ import annotations

from functools import partial

import pytest

from bestiary.model import CREATURE_STAT, CREATURE_TYPE, DIM_CREATURE, LINK_TABLES
from bestiary.plans.storage.tables import Storage
from bestiary.streaming import sql
from bestiary.streaming.loads import (
    load_creature_generations,
    load_creature_moves,
    load_creature_stats,
    load_creature_types,
    load_entities,
    refresh_storage,
)
from tests.support.failures import fail_after_commits
from tests.support.odd_catalogue import START_TIME, dumps
from tests.support.results import assert_matches_sql, assert_same_rows, run_duckdb_query
from tests.support.runs import for_job, for_jobs, on_datasets
from tests.support.tables import append_rows, list_visible_files, write_tables


def change(
    change_id: int, entity: str, data: str | None, change_type: str = "INSERT"
) -> tuple:
    return change_id, entity, change_type, data, "a.json", "loader", START_TIME


@for_jobs({load_entities: sql.LOAD_ENTITIES, refresh_storage: sql.REFRESH_STORAGE})
def test_result_matches_sql(run, statement):
    run.assert_matches(statement)


@for_jobs(
    {
        load_creature_generations: sql.LOAD_CREATURE_GENERATIONS,
        load_creature_moves: sql.LOAD_CREATURE_MOVES,
        load_creature_stats: sql.LOAD_CREATURE_STATS,
        load_creature_types: sql.LOAD_CREATURE_TYPES,
    }
)
def test_links_match_sql_and_have_unique_keys(run, statement):
    columns, expected = run_duckdb_query(run.data_dir, statement)
    assert_same_rows(
        [[row[column] for column in columns] for row in run.rows], expected
    )
    assert len({row.id for row in run.rows} - {None}) == len(run.rows)


@on_datasets("staggered")
@for_job(refresh_storage)
def test_restarted_refresh_loads_rows_exactly_once_with_unique_keys(run):
    run.assert_matches(sql.REFRESH_STORAGE)
    for table in LINK_TABLES:
        assert (
            Storage(run.output)
            .table(table)
            .read()
            .selectExpr("count(*) = count(DISTINCT id)")
            .first()[0]
        )


def test_entity_load_recovers_from_failure_between_table_commits(
    spark, odd_dir, output
):
    job = partial(load_entities, spark, odd_dir, output.path)
    fail_after_commits(3, output, job)
    assert_matches_sql(job(), odd_dir, sql.LOAD_ENTITIES)


def test_skips_commit_without_new_rows(spark, tmp_path, output):
    document = '{"id": 1, "learned_by_creature": [{"id": 2}]}'
    data_dir = write_tables(tmp_path, staged_docs=[change(1, "move", document)])
    load_creature_moves(spark, data_dir, output.path)
    files_before = list_visible_files(output.path)
    load_creature_moves(spark, data_dir, output.path)
    append_rows(
        data_dir,
        "staged_docs",
        [change(2, "move", document, "DELETE"), change(3, "type", document)],
    )
    assert load_creature_moves(spark, data_dir, output.path).count() == 1
    assert list_visible_files(output.path) == files_before


def test_loads_of_same_entity_quarantine_invalid_records_separately(
    spark, tmp_path, output
):
    stats = '[{"base_stat": 1, "stat": {"id": 1}}, null, {"base_stat": "x", "stat": {"id": 2}}, {"base_stat": 1}]'
    changes = [
        change(1, "creature", f'{{"id": 5, "stats": {stats}}}'),
        change(2, "creature", None),
    ]
    data_dir = write_tables(tmp_path, staged_docs=changes)
    assert load_entities(spark, data_dir, output.path).count() == 0
    assert load_creature_stats(spark, data_dir, output.path).count() == 1

    entity_errors_df, link_errors_df = (
        Storage(output).table(table).quarantine.read()
        for table in (DIM_CREATURE, CREATURE_STAT)
    )
    assert_same_rows(
        entity_errors_df.select("change_id", "reason"),
        [(1, "invalid_name"), (2, "unreadable")],
    )
    expected_errors = [
        (1, "bad_element"),
        (2, "invalid_base_stat"),
        (3, "invalid_stat_id"),
    ]
    assert_same_rows(link_errors_df.select("position", "reason"), expected_errors)


def test_rejects_second_writer_to_same_table(spark, empty_dir, output):
    load_entities(spark, empty_dir, output.path)
    with pytest.raises(RuntimeError, match="is written by load_entities"):
        refresh_storage(spark, empty_dir, output.path)


def test_large_array_is_written_by_multiple_tasks(spark, tmp_path, output):
    elements = [{"creature": {"id": 7919 * position}} for position in range(150_000)]
    changes = [change(1, "type", dumps({"id": 3, "creature": [*elements, None]}))]
    changes += [change(2, "type", dumps({"id": 4, "creature": elements[:2]}))]
    links_df = load_creature_types(
        spark, write_tables(tmp_path, staged_docs=changes), output.path
    )
    count_exprs = (
        "count(DISTINCT id)",
        "count(DISTINCT type_id, position)",
        "count_if(creature_id = 7919 * position)",
    )
    assert_same_rows(links_df.selectExpr("count(*)", *count_exprs), [(150_002,) * 4])
    assert (
        links_df.filter("type_id = 3")
        .selectExpr("input_file_name()")
        .distinct()
        .count()
        > 1
    )
    assert_same_rows(
        Storage(output).table(CREATURE_TYPE).quarantine.read().select("position"),
        [(150_000,)],
    )
