"""Manifests: the resources that a crawl run has to fetch, stored as JSON files per run and endpoint."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bestiary.concurrency import run_concurrently
from bestiary.operators.ranking import latest_per_key
from bestiary.plans.extraction.documents import RESPONSE_ORDER, write_run_files
from bestiary.plans.extraction.listings import (
    LISTING_KEY,
    PAGE_ORDER,
    filter_crawl_pages,
    get_listed_urls,
    parse_pages,
)
from bestiary.sources.folders import Folder, OwnedFolder
from bestiary.sources.inputs import read_input
from bestiary.sources.json_arrays import PublishedFiles, read_json_arrays
from bestiary.sources.scratch import materialize, resolve_output_folder
from bestiary.sources.tables import SnapshotTable

MANIFEST_SCHEMA = "run_id bigint, endpoint string, page_offset bigint, position int, name string, url string"


def build_manifest_entries(pages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split crawl pages into manifest entries and rejects, parsing each page once.

    Entries are the elements with a URL on the latest usable page of each offset. Rejects are the remaining
    elements of those pages, plus all unusable pages with their bodies.
    """
    page_key = [*LISTING_KEY, "page_offset"]
    attempts = parse_pages(filter_crawl_pages(pages)).selectExpr(
        *page_key,
        *PAGE_ORDER,
        "reason",
        "nvl2(reason, NULL, arrays_zip(names, urls)) AS results",
        "nvl2(reason, body, NULL) AS body",
        # Deduplicate usable pages per offset, but unusable pages per page_id so that every failure is kept.
        "nvl2(reason, page_id, NULL) AS failed_page",
    )
    reason_sql = "coalesce(reason, nvl2(resource.urls, NULL, 'no_url')) AS reason"
    rows = materialize(
        latest_per_key(attempts, [*page_key, "failed_page"], PAGE_ORDER)
        .selectExpr(
            *page_key,
            "page_id",
            "reason",
            "body",
            "posexplode_outer(results) AS (position, resource)",
        )
        .filter("position IS NOT NULL OR reason IS NOT NULL")
        .selectExpr(
            *page_key,
            "position",
            "resource.names AS name",
            "resource.urls AS url",
            "page_id",
            reason_sql,
            "body",
        )
    )
    return rows.filter("reason IS NULL").drop("page_id", "reason", "body"), rows.filter(
        "reason IS NOT NULL"
    )


def write_manifests(entries: DataFrame, folder: OwnedFolder) -> None:
    write_run_files(entries, "to_json(struct(*))", folder)


def read_manifests(folder: Folder) -> DataFrame:
    return read_json_arrays(folder, MANIFEST_SCHEMA)


def publish_manifests(entries: DataFrame, folder: Folder) -> None:
    """Write a new set of manifests, replacing the folder's previous set once the write completes."""
    with PublishedFiles(folder).replacing() as pending:
        write_manifests(entries, pending)


def fetch_manifests(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build a manifest per crawl run and endpoint from the listing pages, and publish it under ``manifests``.

    If a page was fetched more than once, the latest usable response is used. Each of its elements with a URL
    becomes an entry keyed by page offset and ``position``, so resources listed twice are not deduplicated.
    Unusable pages and elements without a URL are written to ``quarantine/listing_pages``.
    """
    root = resolve_output_folder(spark, output)
    entries, rejects = build_manifest_entries(
        read_input(spark, data_dir, "listing_pages")
    )
    quarantine_rejects = partial(
        SnapshotTable(root / "quarantine/listing_pages").publish, rejects
    )
    run_concurrently(
        spark,
        [partial(publish_manifests, entries, root / "manifests"), quarantine_rejects],
    )
    return entries


def summarize_requests_per_url(responses: DataFrame) -> DataFrame:
    """Return the attempt count, last status and whether any attempt succeeded (``answered``) per run and URL."""
    requests = responses.select(
        "run_id", "url", *RESPONSE_ORDER, "http_status"
    ).distinct()
    return requests.groupBy("run_id", "url").agg(
        F.count("*").alias("attempts"),
        F.max_by("http_status", F.struct(*RESPONSE_ORDER)).alias("last_status"),
        F.expr("bool_or(http_status = 200) AS answered"),
    )


def missing_documents(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Find the resources that a run listed but never fetched with status 200, and write them to ``retry_manifests``.

    Each row has the run's number of ``attempts``, which may be 0, and the status of the last attempt.
    Document bodies are not read.
    """
    missing = materialize(
        get_listed_urls(read_input(spark, data_dir, "listing_pages"))
        .join(
            summarize_requests_per_url(read_input(spark, data_dir, "api_responses")),
            ["run_id", "url"],
            "left",
        )
        .filter("answered IS NOT TRUE")
        .selectExpr(
            *LISTING_KEY, "url", "coalesce(attempts, 0) AS attempts", "last_status"
        )
    )
    publish_manifests(missing, resolve_output_folder(spark, output) / "retry_manifests")
    return missing
