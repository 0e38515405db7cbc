"""End-to-end pipeline tests, from landed files or raw documents to the marts."""

from __future__ import annotations

import time
from collections import defaultdict

from bestiary.model import ENTITIES
from bestiary.plans import sql
from bestiary.plans.warehouse import build_warehouse, crawl_to_marts
from tests.support import plain
from tests.support.odd_catalogue import START_TIME, dumps, url
from tests.support.results import assert_same_rows, run_duckdb_query
from tests.support.runs import for_job
from tests.support.tables import write_tables


def make_type_file(file_id: int, name: str, *creature_ids: int) -> tuple:
    document = {
        "id": file_id,
        "name": name,
        "creature": [{"creature": {"id": n}} for n in creature_ids],
    }
    return file_id, f"{file_id}/type.json", START_TIME, dumps([document])


@for_job(build_warehouse)
def test_result_matches_sql(run):
    run.assert_matches(sql.BUILD_WAREHOUSE)


def expected_marts_per_run(data_dir: str, base_dir) -> list[tuple]:
    """Reduce documents with the Python reference, land each run in its own directory and return its mart rows."""
    files_by_run = defaultdict(list)
    for file_id, (row, document, _) in enumerate(plain.reduce_responses(data_dir)):
        if document and row.endpoint in ENTITIES:
            files_by_run[row.run_id].append(
                (
                    file_id,
                    f"{file_id}/{row.endpoint}.json",
                    START_TIME,
                    dumps([document]),
                )
            )
    return [
        (run_id, *mart_row)
        for run_id, files in files_by_run.items()
        for mart_row in run_duckdb_query(
            write_tables(base_dir / str(run_id), landed_files=files),
            sql.BUILD_WAREHOUSE,
        )[1]
    ]


@for_job(crawl_to_marts)
def test_builds_separate_marts_per_crawl_run(run, tmp_path):
    assert_same_rows(run.rows, expected_marts_per_run(run.data_dir, tmp_path))
