"""Tests for typed tables whose schemas evolve with the API."""

from __future__ import annotations

import json
from collections import defaultdict
from bestiary.plans.extraction.typed_tables import evolve_document_schemas
from tests.support import plain
from tests.support.odd_catalogue import START_TIME
from tests.support.runs import for_job
from tests.support.tables import read_rows


def make_responses(
    first_id: int, documents: list[dict], endpoint: str = "move"
) -> list[tuple]:
    return [
        (n, 1, endpoint, f"/{n}/", START_TIME, 200, json.dumps(body))
        for n, body in enumerate(documents, first_id)
    ]


@for_job(evolve_document_schemas)
def test_typed_document_count_matches_json_object_count(run):
    expected_ids = defaultdict(set)
    for row in read_rows(run.data_dir, "api_responses"):
        if row.http_status == 200 and plain.loads(row.body) is not None:
            expected_ids[row.endpoint].add(row.response_id)
    actual_counts = {row.endpoint: row.typed_documents for row in run.rows}
    assert actual_counts == {
        endpoint: len(ids) for endpoint, ids in expected_ids.items()
    }
