"""Tests for reconciling audited crawls across layers."""

from __future__ import annotations

import json
from collections import Counter, defaultdict
from collections.abc import Iterator
from decimal import Decimal

from bestiary.model import DECLARED_PATHS
from bestiary.plans.reconciliation.layers import (
    landing_reconciliation,
    warehouse_reconciliation,
)
from bestiary.sources.tables import SnapshotTable
from tests.support import plain
from tests.support.odd_catalogue import dumps
from tests.support.results import assert_same_rows
from tests.support.runs import for_job
from tests.support.tables import read_rows


def read_routed_writes(data_dir: str) -> list[tuple]:
    writes = {
        row.entry_id: row
        for row in read_rows(data_dir, "audit_crawl")
        if row.kind == "write"
    }
    sorted_writes = (writes[entry_id] for entry_id in sorted(writes))
    return [
        (row, entity)
        for row in sorted_writes
        for entity in DECLARED_PATHS
        if row.location.endswith(f"{entity}.json")
    ]


def expected_landing_reconciliation(data_dir: str) -> Iterator[tuple]:
    audit_log = sorted(
        read_rows(data_dir, "audit_crawl"),
        key=lambda row: (row.logged_at, row.entry_id),
    )
    requests = {
        (row.run_id, row.location): row
        for row in audit_log
        if row.kind == "request" and row.http_status == 200
    }
    documents_by_key = defaultdict(lambda: ([], []))
    for row in requests.values():
        if document := plain.reduce_document(
            row.body, DECLARED_PATHS.get(row.endpoint, ())
        )[0]:
            documents_by_key[
                row.run_id, row.endpoint, plain.parse_integer(document["id"])
            ][0].append(plain.frozen(document))
    for row, entity in {
        (row.run_id, row.location): (row, entity)
        for row, entity in read_routed_writes(data_dir)
    }.values():
        for element in plain.loads(row.body, list) or []:
            documents_by_key[
                row.run_id,
                entity,
                plain.parse_integer(plain.get_nested_value(element, "id")),
            ][1].append(plain.frozen(element))
    for key, (fetched, landed) in documents_by_key.items():
        discrepancies = {
            "lost": not landed,
            "stray": not fetched,
            "altered": set(fetched) != set(landed),
            "miscounted": len(fetched) != len(landed),
        }
        yield *key, len(fetched), len(landed), next(
            (status for status, applies in discrepancies.items() if applies), "ok"
        )


def equal_as_json(text: str | None, value: object) -> bool:
    try:
        return plain.frozen(
            json.loads(text or "", parse_float=Decimal)
        ) == plain.frozen(value)
    except ValueError:
        return False


def expected_document_traces(data_dir: str) -> Iterator[tuple]:
    documents, seen_paths = {}, set()
    for row, entity in read_routed_writes(data_dir):
        for position, element in enumerate(plain.loads(row.body, list) or []):
            if row.location in seen_paths:
                yield row.entry_id, position, None, "skipped", 0, 0, len(
                    plain.offered_rows(entity, dumps(element))
                ), 0
            else:
                documents[row.location, position] = (
                    row.entry_id,
                    position,
                    entity,
                    element,
                )
        seen_paths.add(row.location)

    loaded_by_change = defaultdict(Counter)
    matched_keys = set()
    for row in read_rows(data_dir, "audit_loaded"):
        values = (
            None
            if row.target == "quarantine"
            else (row.ref_id, row.creature_id, row.name, row.base_stat)
        )
        loaded_by_change[row.change_id][(row.table_name, row.position), values] += 1
    for row in sorted(
        read_rows(data_dir, "audit_staged"), key=lambda row: row.change_id
    ):
        source_key = row.filename, row.file_position
        file_id, position, entity, element = documents.get(source_key, [None] * 4)
        status = (
            "staged"
            if entity == row.entity and equal_as_json(row.data, element)
            else "altered"
        )
        status = (
            "stray"
            if file_id is None
            else "repeated" if source_key in matched_keys else status
        )
        matched_keys.add(source_key)
        expected_rows, written = plain.offered_rows(
            row.entity, row.data
        ), loaded_by_change.pop(row.change_id, Counter())
        matched_rows = [
            values
            for row_key, values in expected_rows.items()
            if written[row_key, values]
        ]
        counts = (
            len(matched_rows) - matched_rows.count(None),
            matched_rows.count(None),
            len(expected_rows) - len(matched_rows),
        )
        yield file_id, position, row.change_id, status, *counts, written.total() - len(
            matched_rows
        )

    for file_id, position, entity, element in (
        documents[source_key] for source_key in documents.keys() - matched_keys
    ):
        yield file_id, position, None, "lost", 0, 0, len(
            plain.offered_rows(entity, dumps(element))
        ), 0
    for change_id, written in loaded_by_change.items():
        yield None, None, change_id, "unknown", 0, 0, 0, written.total()


@for_job(landing_reconciliation)
def test_landing_reconciliation_matches_python_reference(run):
    assert_same_rows(run.rows, expected_landing_reconciliation(run.data_dir))


@for_job(warehouse_reconciliation)
def test_traces_match_python_reference_and_discrepancies_are_reported(run):
    assert_same_rows(run.rows, expected_document_traces(run.data_dir))
    discrepancies = [
        row for row in run.rows if row.status != "staged" or row.missing or row.surplus
    ]
    assert_same_rows(SnapshotTable(run.output / "unaccounted").read(), discrepancies)
