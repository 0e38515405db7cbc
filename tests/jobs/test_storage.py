"""Tests for the storage layer: strict appends, merges, data quality checks and export."""

from __future__ import annotations

import pytest
from bestiary.plans.storage import sql
from bestiary.plans.storage.appends import append_link_keys
from bestiary.plans.storage.checks import (
    incomplete_creatures,
    orphan_links,
    storage_repeats,
)
from bestiary.plans.storage.export import export_creature_documents
from bestiary.plans.storage.merges import (
    deduplicate_creature_moves,
    merge_creature_stats,
    sync_creature_moves,
    upsert_entities,
)
from bestiary.plans.storage.strict import strict_load_batches
from tests.support.runs import for_jobs
from tests.support.tables import list_visible_files


@for_jobs(
    {
        append_link_keys: sql.APPEND_LINK_KEYS,
        deduplicate_creature_moves: sql.DEDUPLICATE_CREATURE_MOVES,
        export_creature_documents: sql.EXPORT_CREATURE_DOCUMENTS,
        incomplete_creatures: sql.INCOMPLETE_CREATURES,
        merge_creature_stats: sql.MERGE_CREATURE_STATS,
        orphan_links: sql.ORPHAN_LINKS,
        storage_repeats: sql.STORAGE_REPEATS,
        strict_load_batches: sql.STRICT_LOAD_BATCHES,
        sync_creature_moves: sql.SYNC_CREATURE_MOVES,
        upsert_entities: sql.UPSERT_ENTITIES,
    }
)
def test_result_matches_sql(run, statement):
    run.assert_matches(statement)


def run_merge_and_assert_idempotent(job, spark, data_dir, output) -> list:
    """Run a merge and return its rows, asserting that a rerun reports no changes and writes no files."""
    result = job(spark, data_dir, output.path).collect()
    files = list_visible_files((output / "merged_storage").path)
    assert job(spark, data_dir, output.path).filter("action <> 'unchanged'").isEmpty()
    assert list_visible_files((output / "merged_storage").path) == files
    return result
