"""Tests for loading landed files into staging and for the change feed's audit and history jobs."""

from __future__ import annotations

import os
from functools import partial

import pytest

from bestiary.plans.staging import sql
from bestiary.plans.staging.audits import (
    cast_audit,
    catalog_growth,
    entity_count_monitor,
    file_lineage,
    linkless_documents,
)
from bestiary.plans.staging.files import file_load_history, file_load_preview
from bestiary.plans.staging.history import (
    compact_staging,
    entity_name_history,
    retracted_rows,
    stat_change_log,
)
from bestiary.sources.tables import SnapshotTable
from bestiary.streaming.staging import Staging, stage_landed_files
from tests.support import plain
from tests.support.failures import fail_after_commits
from tests.support.odd_catalogue import START_TIME, dumps
from tests.support.results import assert_matches_sql, assert_same_rows
from tests.support.runs import for_job, for_jobs, on_datasets
from tests.support.tables import append_rows, read_rows, write_tables


@for_jobs(
    {
        cast_audit: sql.CAST_AUDIT,
        catalog_growth: sql.CATALOG_GROWTH,
        compact_staging: sql.COMPACT_STAGING,
        entity_count_monitor: sql.ENTITY_COUNT_MONITOR,
        entity_name_history: sql.ENTITY_NAME_HISTORY,
        file_lineage: sql.FILE_LINEAGE,
        file_load_history: sql.FILE_LOAD_HISTORY,
        file_load_preview: sql.FILE_LOAD_PREVIEW,
        linkless_documents: sql.LINKLESS_DOCUMENTS,
        retracted_rows: sql.RETRACTED_ROWS,
        stat_change_log: sql.STAT_CHANGE_LOG,
    }
)
def test_result_matches_sql(run, statement):
    run.assert_matches(statement)


@for_jobs(
    {entity_name_history: sql.ENTITY_NAME_HISTORY, stat_change_log: sql.STAT_CHANGE_LOG}
)
@pytest.mark.usefixtures("sliced_windows")
def test_history_matches_sql_when_resource_spans_multiple_tasks(
    spark, odd_dir, job, statement
):
    assert_matches_sql(job(spark, odd_dir), odd_dir, statement)


@on_datasets("sample", "odd", "empty", "staggered")
@for_job(stage_landed_files)
def test_staging_preserves_all_elements_and_values(run):
    expected = plain.expected_staged_elements(run.data_dir)
    assert len(run.rows) == len(expected)
    assert {row[:4]: plain.loads(row.data, object) for row in run.rows} == expected
    assert all(row.data and row.amnd_user and row.amnd_date for row in run.rows)


@pytest.mark.parametrize("commits", [1, 2, 3])
def test_restart_skips_already_loaded_paths(spark, tmp_path, output, commits):
    # The truncated second file is synthetic test data.
    writes = [
        (1, "move.json", START_TIME, '[{"id": 1}]'),
        (2, "type.json", START_TIME, "[{"),
    ]
    data_dir = write_tables(tmp_path, landed_files=writes)
    job = partial(stage_landed_files, spark, data_dir, output.path)
    fail_after_commits(commits, output, job)
    paths = ["move.json", "type.json", "new/type.json"]
    append_rows(
        data_dir,
        "landed_files",
        [(n, path, START_TIME, '[{"id": 2}]') for n, path in enumerate(paths, 3)],
    )

    assert_same_rows(
        job().select("filename", "doc_id"), [("move.json", 1), ("new/type.json", 2)]
    )
    quarantined_df = Staging(output).tables["type"].quarantine.read()
    assert_same_rows(
        quarantined_df.select("filename", "content", "reason"),
        [("type.json", "[{", "not_one_array")],
    )


def test_landing_folder_is_backfilled_then_loaded_incrementally(
    spark, tmp_path, empty_dir, output
):
    landing_dir = tmp_path / "landing"
    (landing_dir / "deep").mkdir(parents=True)
    (landing_dir / "deep/stat.json").write_text('[{"id": 1}, {"id": 2}]')
    (landing_dir / "notes.json").write_text('[{"id": 3}]')
    job = partial(
        stage_landed_files, spark, empty_dir, output.path, landing=str(landing_dir)
    )
    assert_same_rows(job().select("entity", "doc_id"), [("stat", 1), ("stat", 2)])

    (landing_dir / "deep/stat.json").write_text('[{"id": 4}]')
    (landing_dir / "move.json").write_text('[{"id": 5}]')
    os.utime(landing_dir / "move.json", (1e9, 1e9))
    assert_same_rows(
        job().select("entity", "doc_id"), [("stat", 1), ("stat", 2), ("move", 5)]
    )


@on_datasets("odd")
@for_job(compact_staging)
def test_compaction_quarantines_documents_without_an_id(run):
    quarantined_df = (
        SnapshotTable(run.output / "compacted_staging")
        .read()
        .filter("section = 'quarantine'")
    )
    inserts = (
        row
        for row in read_rows(run.data_dir, "staged_docs")
        if row.change_type == "INSERT"
    )
    rows_without_id = (
        row
        for row in inserts
        if plain.parse_integer(plain.get_nested_value(plain.loads(row.data), "id"))
        is None
    )
    expected = [(row.change_id, row.data, True) for row in rows_without_id]
    assert_same_rows(
        quarantined_df.selectExpr("change_id", "data", "reason IS NOT NULL"), expected
    )


def test_preserves_numeric_precision_and_tolerates_duplicate_json_keys(spark, tmp_path):
    numbers_json = f'{{"id": 1, "n": [1.00000000000000000001, 1e400, -1E-400, {"7" * 45}, 0.12345678901234567891e5, 2e3]}}'
    content = f'[{numbers_json}, {{"id": 2, "name": "1e400 \\" 1e400"}}, {{"id": 3, "x": 1, "x": 2}}]'
    data_dir = write_tables(
        tmp_path, landed_files=[(1, "move.json", START_TIME, content)]
    )
    staged_rows = stage_landed_files(spark, data_dir).orderBy("position").collect()
    assert [plain.loads(row.data) for row in staged_rows] == plain.loads(content, list)
    assert_same_rows(
        file_load_history(spark, data_dir).select("outcome", "documents"),
        [("loaded", 3)],
    )
