"""Tests that streaming mart and monitor results are independent of batch boundaries, late arrivals and restarts."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

import pyarrow.parquet as pq

from bestiary.streaming import sql
from bestiary.streaming.crawl_monitors import (
    stream_crawl_progress,
    stream_crawl_sessions,
    stream_fetch_errors,
    stream_generation_alerts,
)
from bestiary.streaming.feed_monitors import (
    DistinctDocuments,
    stream_distinct_documents,
    stream_early_links,
    stream_staging_volume,
)
from bestiary.streaming.live_marts import (
    stream_move_counts,
    stream_stat_totals,
    stream_type_generation_counts,
)
from tests.support import plain
from tests.support.odd_catalogue import BASE_URL, START_TIME, dumps
from tests.support.results import assert_same_rows
from tests.support.runs import for_job, for_jobs, on_datasets
from tests.support.tables import append_rows, write_tables


@on_datasets("sample", "odd", "empty", "staggered")
@for_jobs(
    {
        stream_crawl_progress: sql.STREAM_CRAWL_PROGRESS,
        stream_crawl_sessions: sql.STREAM_CRAWL_SESSIONS,
        stream_early_links: sql.STREAM_EARLY_LINKS,
        stream_fetch_errors: sql.STREAM_FETCH_ERRORS,
        stream_generation_alerts: sql.STREAM_GENERATION_ALERTS,
        stream_move_counts: sql.STREAM_MOVE_COUNTS,
        stream_staging_volume: sql.STREAM_STAGING_VOLUME,
        stream_stat_totals: sql.STREAM_STAT_TOTALS,
        stream_type_generation_counts: sql.STREAM_TYPE_GENERATION_COUNTS,
    }
)
def test_result_matches_sql(run, statement):
    run.assert_matches(statement)


@on_datasets("sample", "odd", "empty", "staggered")
@for_job(stream_distinct_documents)
def test_deduplicates_documents_regardless_of_json_formatting(run):
    assert_same_rows(run.rows, plain.distinct_documents(run.data_dir))
    assert DistinctDocuments(run.output).documents.read().count() == len(run.rows)


def change(change_id: int, entity: str, **fields: object) -> tuple:
    return (
        change_id,
        entity,
        "INSERT",
        dumps(fields),
        None,
        None,
        START_TIME + dt.timedelta(hours=change_id),
    )


def test_old_name_is_removed_when_its_last_creature_is_renamed(spark, tmp_path, output):
    stats = [{"base_stat": 5, "stat": {"id": 1}}]
    data_dir = write_tables(
        tmp_path, staged_docs=[change(1, "creature", id=1, name="old", stats=stats)]
    )
    assert_same_rows(stream_stat_totals(spark, data_dir, output.path), [("old", 1, 5)])
    append_rows(
        data_dir,
        "staged_docs",
        [change(2, "creature", id=1, name="new", stats=stats * 2)],
    )
    assert_same_rows(stream_stat_totals(spark, data_dir, output.path), [("new", 1, 10)])


def test_links_are_counted_after_late_generation_arrives(spark, tmp_path, output):
    links = [{"creature": {"id": 1}}]
    documents = [
        change(1, "creature", id=1, name="moth"),
        change(2, "type", id=2, name="mist", creature=links),
        change(3, "creature-species", generation={"id": 3}, varieties=links),
    ]
    data_dir = write_tables(tmp_path, staged_docs=documents)
    assert stream_type_generation_counts(spark, data_dir, output.path).isEmpty()
    append_rows(data_dir, "staged_docs", [change(4, "generation", id=3, name="era-3")])
    assert_same_rows(
        stream_type_generation_counts(spark, data_dir, output.path),
        [("mist", "era-3", 1)],
    )


def test_pending_link_is_resolved_when_creature_arrives(spark, tmp_path, output):
    data_dir = write_tables(
        tmp_path, staged_docs=[change(1, "move", id=2, learned_by_creature=[{"id": 1}])]
    )
    assert_same_rows(
        stream_early_links(spark, data_dir, output.path).select("status"),
        [("pending",)],
    )
    append_rows(data_dir, "staged_docs", [change(2, "creature", id=1, name="moth")])
    assert_same_rows(
        stream_early_links(spark, data_dir, output.path).select("status"), [("waited",)]
    )


def test_alert_is_reassigned_to_late_arriving_probe(spark, tmp_path, output):
    def make_probe(day: int, declared_count: int) -> tuple:
        body = dumps({"count": declared_count, "results": []})
        return (
            day,
            None,
            BASE_URL,
            "generation",
            0,
            20,
            START_TIME + dt.timedelta(days=day),
            200,
            body,
        )

    data_dir = write_tables(
        tmp_path, listing_pages=[make_probe(1, 8), make_probe(3, 9)]
    )
    assert_same_rows(
        stream_generation_alerts(spark, data_dir, output.path).select("page_id"), [(3,)]
    )
    append_rows(data_dir, "listing_pages", [make_probe(2, 9)])
    assert_same_rows(
        stream_generation_alerts(spark, data_dir, output.path).select("page_id"), [(2,)]
    )


def corrupt_other_buckets(state_dir: str, key_col: str, key: int) -> None:
    """Corrupt every bucket file that does not contain ``key``, so reading one fails the test."""
    paths = [
        path
        for path in Path(state_dir).rglob("*.parquet")
        if key not in pq.read_table(path)[key_col].to_pylist()
    ]
    assert len(paths) > 5
    for path in paths:
        path.write_bytes(b"spoiled")


def test_late_link_prunes_state_buckets_by_creature_id(spark, tmp_path, output):
    links = [{"creature": {"id": n}} for n in range(20)]
    documents = [
        *(change(n, "creature", id=n, name="moth") for n in range(20)),
        change(20, "type", id=2, name="mist", creature=links[1:]),
        change(21, "creature-species", generation={"id": 3}, varieties=links),
        change(22, "generation", id=3, name="era-3"),
    ]
    data_dir = write_tables(tmp_path, staged_docs=documents)
    assert_same_rows(
        stream_type_generation_counts(spark, data_dir, output.path),
        [("mist", "era-3", 19)],
    )
    corrupt_other_buckets((output / "state/creature_facts").path, "creature_id", 0)
    append_rows(
        data_dir,
        "staged_docs",
        [change(-1, "type", id=2, name="mist", creature=links[:1])],
    )
    assert_same_rows(
        stream_type_generation_counts(spark, data_dir, output.path),
        [("mist", "era-3", 20)],
    )


def test_late_response_prunes_state_buckets_by_run_id(spark, tmp_path, output):
    body = dumps({"count": 1, "results": [{"url": "/a/1/"}]})
    data_dir = write_tables(
        tmp_path,
        listing_pages=[
            (n, n, BASE_URL, "stat", 0, 20, START_TIME, 200, body) for n in range(20)
        ],
    )
    stream_crawl_progress(spark, data_dir, output.path)
    corrupt_other_buckets((output / "state/url_sightings").path, "run_id", 7)
    append_rows(
        data_dir, "api_responses", [(1, 7, "stat", "/a/1/", START_TIME, 200, None)]
    )
    assert_same_rows(
        stream_crawl_progress(spark, data_dir, output.path)
        .filter("done")
        .select("run_id"),
        [(7,)],
    )
