"""Parse, filter and deduplicate the listing page log."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from bestiary.functions.json_values import parse_integer, is_missing_or_null, string
from bestiary.operators.frames import repartition_small_scan
from bestiary.operators.parsing import with_parsed_json
from bestiary.operators.ranking import latest_per_key

LISTING_SCHEMA = "struct<count: variant, next: variant, results: array<struct<name: variant, url: variant>>>"

# A listing consists of all pages of one endpoint in one crawl run.
LISTING_KEY = ("run_id", "endpoint")
PAGE_ORDER = ("fetched_at", "page_id")


def filter_crawl_pages(pages: DataFrame) -> DataFrame:
    """Return the pages requested by crawl runs."""
    return pages.filter("run_id IS NOT NULL")


def generation_probes(pages: DataFrame) -> DataFrame:
    """Return the daily requests for the generation listing, which are not part of any run."""
    return pages.filter("run_id IS NULL AND endpoint = 'generation'")


def parse_pages(pages: DataFrame) -> DataFrame:
    """Parse each page body into columns and add a rejection ``reason``, which is null for usable pages.

    A usable page has status 200 and a JSON object with an integer ``count`` and a ``results`` array.
    ``elements`` is the size of that array; ``names`` and ``urls`` hold its fields, with null for non-string values.
    """
    return with_parsed_json(
        repartition_small_scan(pages), "body", LISTING_SCHEMA
    ).selectExpr(
        *pages.columns,
        f"{parse_integer('doc.count')} AS declared",
        f"{is_missing_or_null('doc.next')} AS is_last",
        f"{string('doc.next')} AS next_url",
        "array_size(doc.results) AS elements",
        f"transform(doc.results, element -> {string('element.name')}) AS names",
        f"transform(doc.results, element -> {string('element.url')}) AS urls",
        f"""CASE WHEN http_status IS DISTINCT FROM 200 THEN 'failed_request'
                 WHEN doc IS NULL THEN 'unreadable'
                 WHEN {parse_integer("doc.count")} IS NULL THEN 'bad_count'
                 WHEN doc.results IS NULL THEN 'bad_results' END AS reason""",
    )


def get_usable_pages(pages: DataFrame) -> DataFrame:
    return parse_pages(pages).filter("reason IS NULL")


def get_latest_pages(
    usable_pages: DataFrame,
    columns: Sequence[str],
    listing_key: Sequence[str] = LISTING_KEY,
) -> DataFrame:
    """Return the latest usable page per listing and offset, selecting the SQL expressions in ``columns``."""
    page_key = [*listing_key, "page_offset"]
    return latest_per_key(
        usable_pages.selectExpr(*page_key, *PAGE_ORDER, *columns), page_key, PAGE_ORDER
    )


def get_listed_urls(pages: DataFrame) -> DataFrame:
    """Return the distinct URLs in each listing."""
    latest_pages = get_latest_pages(
        get_usable_pages(filter_crawl_pages(pages)), ["urls"]
    )
    return (
        latest_pages.selectExpr(*LISTING_KEY, "explode(urls) AS url")
        .filter("url IS NOT NULL")
        .distinct()
    )
