"""Tests for stable landing locations, catalog publishing and compaction of loaded tables."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import pytest

from bestiary.model import CREATURE_MOVE, DECLARED_PATHS, STORED_TABLES
from bestiary.plans.extraction import republishing
from bestiary.plans.extraction.republishing import republish_landing
from bestiary.plans.marts import sql
from bestiary.plans.storage.catalog import STAGING_TABLES, publish_catalog
from bestiary.plans.storage.tables import Storage
from bestiary.sources.tables import AppendTable
from bestiary.streaming.compaction import compact_load_files
from bestiary.streaming.consumers import Consumer, run_consumers
from bestiary.streaming.loads import load_creature_moves
from bestiary.streaming.staging import stage_landed_files
from tests.support import plain
from tests.support.odd_catalogue import BASE_URL, START_TIME, dumps, url
from tests.support.results import assert_matches_sql, assert_same_rows, run_duckdb_query
from tests.support.runs import for_job
from tests.support.tables import append_rows, read_rows, write_tables

VIEWS = {
    "question_a": sql.MART_TYPE_COUNTS,
    "question_b": sql.MART_MOVE_COUNTS,
    "question_c": sql.MART_STAT_TOTALS,
    "question_d": sql.MART_TYPE_GENERATION_COUNTS,
}


def expected_published_documents(data_dir: str) -> Iterator[tuple]:
    listings = defaultdict(lambda: defaultdict(dict))
    for row in sorted(
        read_rows(data_dir, "listing_pages"),
        key=lambda row: (row.fetched_at, row.page_id),
    ):
        page = (
            plain.loads(row.body)
            if row.http_status == 200 and row.run_id is not None
            else None
        )
        urls = plain.parse_list(
            plain.get_nested_value(page, "results"),
            lambda element: plain.string(plain.get_nested_value(element, "url")),
        )
        if (
            urls is not None
            and plain.parse_integer(plain.get_nested_value(page, "count")) is not None
        ):
            listings[row.site, row.endpoint][row.run_id][row.page_offset] = urls
    responses = plain.get_latest_successful_responses(
        read_rows(data_dir, "api_responses")
    )
    for (site, endpoint), pages_by_run in listings.items():
        run_id = max(pages_by_run)
        for doc_url in (
            doc_url
            for doc_url in set().union(*pages_by_run[run_id].values())
            if (run_id, doc_url) in responses
        ):
            if document := plain.reduce_document(
                responses[run_id, doc_url].body, DECLARED_PATHS.get(endpoint, ())
            )[0]:
                elements = document.get(
                    plain.ARRAY_FIELDS_BY_ENTITY.get(endpoint, ("", ""))[1]
                )
                size = len(elements) if isinstance(elements, list) else None
                yield site, endpoint, run_id, plain.parse_integer(
                    document["id"]
                ), plain.string(document["name"]), size


def write_crawl_inputs(base_dir, run_id: int, **ids_by_endpoint: list[int]) -> str:
    """Write a data directory with one crawl run that lists and fetches the given IDs for each endpoint."""
    pages, responses = [], []
    for endpoint, ids in ids_by_endpoint.items():
        body = dumps(
            {"count": len(ids), "results": [{"url": url(endpoint, n)} for n in ids]}
        )
        pages.append(
            (len(pages), run_id, BASE_URL, endpoint, 0, 20, START_TIME, 200, body)
        )
        responses += [
            (
                n,
                run_id,
                endpoint,
                url(endpoint, n),
                START_TIME,
                200,
                dumps({"id": n, "name": "a"}),
            )
            for n in ids
        ]
    return write_tables(
        base_dir / f"run-{run_id}", listing_pages=pages, api_responses=responses
    )


@for_job(republish_landing)
def test_published_documents_match_python_reference(run):
    assert_same_rows(run.rows, expected_published_documents(run.data_dir))


def test_only_newer_completed_run_overwrites_landing_location(
    spark, tmp_path, empty_dir, output, monkeypatch
):
    def fail_publish(*_) -> None:
        raise OSError("stopped by the test")

    republish_landing(
        spark,
        write_crawl_inputs(tmp_path, 2, stat=[1, 2], generation=[3], berry=[4]),
        output.path,
    )
    with monkeypatch.context() as patcher, pytest.raises(OSError, match="stopped"):
        patcher.setattr(republishing, "publish_sets", fail_publish)
        republish_landing(
            spark, write_crawl_inputs(tmp_path, 4, generation=[9]), output.path
        )
    republish_landing(
        spark, write_crawl_inputs(tmp_path, 3, stat=[5], berry=[]), output.path
    )
    result_df = republish_landing(
        spark, write_crawl_inputs(tmp_path, 1, stat=[6]), output.path
    )
    assert_same_rows(
        result_df.select("endpoint", "run_id", "id"),
        [("stat", 3, 5), ("generation", 2, 3)],
    )
    staged_df = stage_landed_files(spark, empty_dir, landing=(output / "landing").path)
    assert_same_rows(
        staged_df.select("entity", "doc_id"), [("stat", 5), ("generation", 3)]
    )


def test_catalog_exposes_all_layers_to_new_session(spark, empty_dir, odd_dir, output):
    assert [
        row.row_count
        for row in publish_catalog(spark, empty_dir, output.path).collect()
    ] == [0] * 19
    report_df = publish_catalog(spark, odd_dir, output.path)
    new_session = spark.newSession()

    row_counts = {"dim_stat": 0} | {
        table.name: len(read_rows(odd_dir, table.name)) for table in STORED_TABLES
    }
    expected = [
        ("storage", name, "table", None, row_count, None)
        for name, row_count in row_counts.items()
    ]
    inserted = [
        row for row in read_rows(odd_dir, "staged_docs") if row.change_type == "INSERT"
    ]
    for name, entity in STAGING_TABLES.items():
        ids = [
            plain.parse_integer(plain.get_nested_value(plain.loads(row.data), "id"))
            for row in inserted
            if row.entity == entity
        ]
        expected.append(
            ("staging", name, "table", "variant", len(ids), len(ids) - ids.count(None))
        )
    for name, statement in VIEWS.items():
        assert_matches_sql(new_session.table(f"data_marts.{name}"), odd_dir, statement)
        measures = [
            row[2 if name == "question_d" else 1]
            for row in run_duckdb_query(odd_dir, statement)[1]
        ]
        expected.append(
            ("data_marts", name, "view", None, len(measures), sum(measures))
        )
    assert_same_rows(report_df, expected)

    new_session.sql("INSERT INTO storage.dim_type VALUES (777, 'added later')")
    assert (
        new_session.table("data_marts.question_a")
        .filter("name = 'added later'")
        .count()
        == 1
    )


@for_job(compact_load_files)
def test_compacted_tables_hold_all_rows_in_one_file(run):
    expected = dict.fromkeys((row[:2] for row in run.rows), 0)
    for change in (
        row
        for row in read_rows(run.data_dir, "staged_docs")
        if row.change_type == "INSERT"
    ):
        for (name, _), values in plain.offered_rows(change.entity, change.data).items():
            expected["storage" if values else "quarantine", name] += 1
    assert {row[:2]: row.row_count for row in run.rows} == expected
    assert all(
        row.files_after == min(row.row_count, 1) <= row.files_before for row in run.rows
    )


def test_compaction_preserves_rows_keys_and_stream_offsets(spark, tmp_path, output):
    data_dir = write_tables(tmp_path)
    link_table = Storage(output).table(CREATURE_MOVE)
    replica_table = AppendTable(output / "copy", link_table.schema)

    def load_and_replicate(change_id: int) -> list:
        data = dumps({"id": change_id, "learned_by_creature": [{"id": 5}, None]})
        append_rows(
            data_dir,
            "staged_docs",
            [(change_id, "move", "INSERT", data, None, None, START_TIME)],
        )
        load_creature_moves(spark, data_dir, output.path)
        run_consumers(
            [Consumer(link_table.stream(), replica_table.append, replica_table.folder)]
        )
        return link_table.read().collect()

    load_and_replicate(1)
    before = load_and_replicate(2)
    report_df = compact_load_files(spark, data_dir, output.path).filter("row_count > 0")
    assert_same_rows(
        report_df,
        [(layer, "creature_move", 2, 2, 1) for layer in ("storage", "quarantine")],
    )
    assert_same_rows(link_table.read(), before)
    after = load_and_replicate(3)
    assert (
        set(before) < set(after) and len({row.id for row in after}) == len(after) == 3
    )
    assert_same_rows(replica_table.read(), after)
    assert_same_rows(
        link_table.quarantine.read().select("change_id", "reason"),
        [(n, "bad_element") for n in (1, 2, 3)],
    )
