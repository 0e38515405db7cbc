"""Tests for extracting crawler logs into manifests and landing files, and for crawl data quality checks."""

from __future__ import annotations

import datetime as dt
import logging
import re
from collections import Counter
from functools import partial
from pathlib import Path

import pytest

from bestiary.plans.extraction import sql
from bestiary.plans.extraction.documents import (
    CREATURE_DETAIL_PATHS,
    process_documents,
    project_paths,
    projection_failures,
)
from bestiary.plans.extraction.listing_checks import (
    crawl_diff,
    daily_generation_check,
    follow_next_links,
    generation_counts,
    listing_completeness,
    plan_listing_pages,
    url_ids,
)
from bestiary.plans.extraction.manifests import (
    fetch_manifests,
    missing_documents,
    read_manifests,
)
from bestiary.plans.extraction.response_checks import (
    crawl_rate_audit,
    link_cross_check,
    retry_outcomes,
    species_ancestry,
)
from bestiary.plans.extraction.run import Extraction, extract_run
from bestiary.plans.extraction.shapes import schema_profile
from bestiary.sources.inputs import read_input
from bestiary.sources.tables import SnapshotTable
from tests.support import plain
from tests.support.failures import fail_after_commits
from tests.support.odd_catalogue import BASE_URL, START_TIME, dumps, url
from tests.support.results import assert_same_rows, run_duckdb_query
from tests.support.runs import for_job, for_jobs
from tests.support.tables import append_rows, list_visible_files, write_tables


def page(page_id: int, *ids: int, status: int = 200) -> tuple:
    body = dumps(
        {
            "count": len(ids),
            "results": [{"name": "a", "url": url("stat", n)} for n in ids] + [None],
        }
    )
    return page_id, 1, BASE_URL, "stat", 0, 20, START_TIME, status, body


def make_response(response_id: int, resource_id: int, **fields: object) -> tuple:
    return (
        response_id,
        1,
        "stat",
        url("stat", resource_id),
        START_TIME,
        200,
        dumps({"id": resource_id, **fields}),
    )


def count_landed_documents(directory: str) -> Counter:
    """Count occurrences of each (run ID, endpoint, document) in the JSON array files under a directory."""
    counts = Counter()
    for path in list_visible_files(directory):
        run_id, endpoint = re.search(
            r"run_id=(\d+)/part-\d+-\d+-(.+)\.json$", str(path)
        ).groups()
        for document in plain.loads(
            Path(directory, path).read_text(encoding="utf-8"), list
        ):
            counts[int(run_id), endpoint, plain.frozen(document)] += 1
    return counts


@for_jobs(
    {
        crawl_diff: sql.CRAWL_DIFF,
        crawl_rate_audit: sql.CRAWL_RATE_AUDIT,
        daily_generation_check: sql.DAILY_GENERATION_CHECK,
        fetch_manifests: sql.FETCH_MANIFESTS,
        follow_next_links: sql.FOLLOW_NEXT_LINKS,
        link_cross_check: sql.LINK_CROSS_CHECK,
        listing_completeness: sql.LISTING_COMPLETENESS,
        missing_documents: sql.MISSING_DOCUMENTS,
        plan_listing_pages: sql.PLAN_LISTING_PAGES,
        retry_outcomes: sql.RETRY_OUTCOMES,
        schema_profile: sql.SCHEMA_PROFILE,
        species_ancestry: sql.SPECIES_ANCESTRY,
        url_ids: sql.URL_IDS,
    }
)
def test_result_matches_sql(run, statement):
    run.assert_matches(statement)


@for_job(process_documents)
def test_process_documents_writes_and_returns_valid_documents(run):
    assert_same_rows(run.rows, plain.expected_processed_documents(run.data_dir))

    projections = list(plain.reduce_responses(run.data_dir))
    accepted = Counter(
        (row.run_id, row.endpoint, plain.frozen(doc))
        for row, doc, _ in projections
        if doc
    )
    assert count_landed_documents((run.output / "processed").path) == accepted
    assert (
        SnapshotTable(run.output / "quarantine/documents").read().count()
        == len(projections) - accepted.total()
    )


@for_job(projection_failures)
def test_failures_are_reported_and_quarantined_with_response_body(run):
    failures = [
        (row, reason)
        for row, _, reason in plain.reduce_responses(run.data_dir)
        if reason
    ]
    assert_same_rows(
        run.rows,
        [
            (row.run_id, row.url, row.response_id, row.endpoint, reason)
            for row, reason in failures
        ],
    )

    quarantine_df = (
        SnapshotTable(run.output / "quarantine/documents")
        .read()
        .select("body", "reason")
    )
    assert_same_rows(quarantine_df, [(row.body, reason) for row, reason in failures])


@for_job(project_paths)
def test_creature_details_match_reference_projection(run):
    assert_same_rows(
        run.rows, plain.creature_details(run.data_dir, CREATURE_DETAIL_PATHS)
    )


@for_job(extract_run)
def test_extraction_reconciles_listed_and_landed_counts(run):
    assert_same_rows(run.rows, plain.expected_reconciliation(run.data_dir))
    assert count_landed_documents((run.output / "landing").path).total() == sum(
        row.landed for row in run.rows
    )


@pytest.mark.parametrize("commits", [1, 3, 4, 5])
def test_restarted_extraction_writes_documents_exactly_once(
    spark, tmp_path, output, commits
):
    responses = [make_response(1, 1, name="vigor"), make_response(2, 2)]
    data_dir = write_tables(
        tmp_path, listing_pages=[page(1, 1, 2, 3)], api_responses=responses
    )
    job = partial(extract_run, spark, data_dir, output.path)
    fail_after_commits(commits, output, job)
    assert_same_rows(job(), [(1, "stat", 3, 1, 1, 1)])
    assert list(count_landed_documents((output / "landing").path).values()) == [1]


def test_incremental_extraction_adds_only_corrected_or_new_documents(
    spark, tmp_path, output
):
    responses = [make_response(1, 1, name="vigor"), make_response(2, 2)]
    data_dir = write_tables(
        tmp_path, listing_pages=[page(1, 1, 2, 3)], api_responses=responses
    )
    extract_run(spark, data_dir, output.path)
    append_rows(
        data_dir,
        "api_responses",
        [make_response(3, 2, name="might"), make_response(4, 3, name="guard")],
    )
    assert_same_rows(
        extract_run(spark, data_dir, output.path), [(1, "stat", 3, 3, 0, 0)]
    )
    assert list(count_landed_documents((output / "landing").path).values()) == [1, 1, 1]
    assert not list_visible_files((output / "manifests").path)


def test_cleanup_before_landing_raises_and_preserves_manifests(spark, tmp_path, output):
    extraction = Extraction(output)
    extraction.fetch(
        read_input(
            spark, write_tables(tmp_path, listing_pages=[page(1, 1)]), "listing_pages"
        )
    )
    with pytest.raises(RuntimeError, match="still needed"):
        extraction.cleanup()
    assert read_manifests(extraction.manifests).count() == 1


def test_rerun_overwrites_manifests_and_quarantine(spark, tmp_path, output):
    data_dir = write_tables(tmp_path, listing_pages=[page(1, 1, 2)])
    fetch_manifests(spark, data_dir, output.path)
    append_rows(data_dir, "listing_pages", [page(2, 5), page(3, 6, status=500)])
    fetch_manifests(spark, data_dir, output.path)

    manifests_df = read_manifests(output / "manifests")
    assert_same_rows(manifests_df, [(1, "stat", 0, 0, "a", url("stat", 5))])
    quarantine_df = SnapshotTable(output / "quarantine/listing_pages").read()
    assert_same_rows(
        quarantine_df.select("page_id", "reason"),
        [(2, "no_url"), (3, "failed_request")],
    )


def test_missing_documents_are_written_to_retry_manifests(spark, tmp_path, output):
    data_dir = write_tables(
        tmp_path, listing_pages=[page(1, 1, 2)], api_responses=[make_response(1, 1)]
    )
    missing_documents(spark, data_dir, output.path)
    manifests_df = read_manifests(output / "retry_manifests")
    assert_same_rows(
        manifests_df.select("run_id", "endpoint", "url"), [(1, "stat", url("stat", 2))]
    )


def test_daily_check_logs_each_run_and_writes_idempotently(
    spark, odd_dir, output, caplog
):
    days = [START_TIME.date(), START_TIME.date() + dt.timedelta(days=1)]
    expected = run_duckdb_query(odd_dir, sql.DAILY_GENERATION_CHECK)[1]
    with caplog.at_level(logging.INFO, "bestiary"):
        for day in [*days, days[0]]:
            result_df = daily_generation_check(spark, odd_dir, output.path, day)
            assert_same_rows(result_df, [row for row in expected if row[1] == day])
    assert caplog.text.count("daily checks answered") == 3
    assert_same_rows(
        generation_counts(output).read(), [row for row in expected if row[1] in days]
    )


def test_resumed_extraction_keeps_only_latest_responses(spark, tmp_path, output):
    responses = [make_response(n, n, name="old") for n in (1, 2, 3)]
    data_dir = write_tables(
        tmp_path, listing_pages=[page(1, 1, 2, 3)], api_responses=responses
    )
    extract_run(spark, data_dir, output.path)
    for new_response in (make_response(4, 1, name="new"), make_response(5, 2)):
        append_rows(data_dir, "api_responses", [new_response])
        assert_same_rows(
            extract_run(spark, data_dir, output.path),
            plain.expected_reconciliation(data_dir),
        )
        accepted = Counter(
            (1, "stat", plain.frozen(doc))
            for _, doc, _ in plain.reduce_responses(data_dir)
            if doc
        )
        assert count_landed_documents((output / "landing").path) == accepted


def test_rerun_overwrites_processed_files(spark, tmp_path, output):
    data_dir = write_tables(tmp_path, api_responses=[make_response(1, 1, name="old")])
    process_documents(spark, data_dir, output.path)
    append_rows(data_dir, "api_responses", [make_response(2, 1, name="new")])
    process_documents(spark, data_dir, output.path)
    assert count_landed_documents((output / "processed").path) == {
        (1, "stat", plain.frozen({"id": 1, "name": "new"})): 1
    }


def test_schema_profile_handles_deeply_nested_json(spark, tmp_path):
    body = '{"a":[' * 120 + '"]}"' + "]}" * 120
    data_dir = write_tables(
        tmp_path, api_responses=[(1, 1, "stat", "/1/", START_TIME, 200, body)]
    )
    profile_df = schema_profile(spark, data_dir)
    assert profile_df.count() == 240
    assert_same_rows(
        profile_df.filter("kind = 'string'").select("path"),
        [(".".join(["a[]"] * 120),)],
    )


def test_retries_are_grouped_by_first_failure_status(spark, tmp_path):
    attempts = [
        ("/1/", 0, 429),
        ("/1/", 30, 200),
        ("/2/", 0, 429),
        ("/3/", 0, None),
        ("/3/", 5, 500),
        ("/4/", 0, 200),
    ]
    rows = [
        (
            response_id,
            1,
            "stat",
            request_url,
            START_TIME + dt.timedelta(seconds=delay),
            status,
            None,
        )
        for response_id, (request_url, delay, status) in enumerate(attempts)
    ]
    outcomes_df = retry_outcomes(
        spark, write_tables(tmp_path, api_responses=rows + rows[:1])
    )
    assert_same_rows(
        outcomes_df, [("stat", 429, 2, 1, 1, 30.0), ("stat", None, 1, 1, 0, None)]
    )
