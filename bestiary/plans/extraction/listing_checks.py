"""Data quality checks for listings: completeness, changes between crawls, and the counts that sites declare."""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bestiary.functions import urls
from bestiary.operators.chains import walk_from
from bestiary.operators.frames import union_all
from bestiary.operators.joins import skew_join
from bestiary.operators.ordering import with_ordered_columns
from bestiary.operators.ranking import latest_per_key
from bestiary.plans.extraction.listings import (
    LISTING_KEY,
    PAGE_ORDER,
    filter_crawl_pages,
    generation_probes,
    get_latest_pages,
    parse_pages,
    get_usable_pages,
)
from bestiary.sources.folders import Folder
from bestiary.sources.inputs import read_input
from bestiary.sources.scratch import (
    materialize,
    materialize_and_measure,
    resolve_output_folder,
)
from bestiary.sources.tables import UpsertTable

log = logging.getLogger(__name__)

# Maximum number of a listing's pages that one task plans at a time, regardless of the declared count.
PAGES_PER_CHUNK = 100_000


def _read_usable_crawl_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_usable_pages(
        filter_crawl_pages(read_input(spark, data_dir, "listing_pages"))
    )


def generation_counts(root: Folder) -> UpsertTable:
    """Return the table that stores the daily generation counts."""
    schema = "site string, check_date date, generation_count bigint"
    return UpsertTable(root / "generation_counts", schema, ["site", "check_date"])


def daily_generation_check(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    day: dt.date | None = None,
) -> DataFrame:
    """Report the number of generations each site declared per day, optionally for a single ``day``.

    Uses the latest usable probe of each day; the count is null if there is none. The counts are upserted into
    ``generation_counts``, so a day can be reprocessed to pick up late-arriving probes.
    """
    probes = generation_probes(read_input(spark, data_dir, "listing_pages"))
    if day is not None:
        day_start = f"TIMESTAMP_NTZ '{day:%Y-%m-%d}'"
        probes = probes.filter(
            f"fetched_at >= {day_start} AND fetched_at < {day_start} + INTERVAL 1 DAY"
        )
    usable_order = F.when(F.col("reason").isNull(), F.struct(*PAGE_ORDER))
    counts, metrics = materialize_and_measure(
        parse_pages(probes)
        .groupBy("site", F.col("fetched_at").cast("date").alias("check_date"))
        .agg(F.max_by("declared", usable_order).alias("generation_count")),
        checks="count(*)",
        answered="count(generation_count)",
        fewest="min(generation_count)",
        most="max(generation_count)",
    )
    table = generation_counts(resolve_output_folder(spark, output))
    table.upsert(counts, table.next_batch())
    log.info(
        "%(answered)s of %(checks)s daily checks answered, with %(fewest)s to %(most)s generations",
        metrics,
    )
    return counts


def plan_listing_pages(
    spark: SparkSession, data_dir: str, workers: int = 2
) -> DataFrame:
    """Plan each listing's page requests, assign them to ``workers`` round-robin, and flag those already fetched.

    The total count and page size come from the listing's latest usable page. Each planned page has an
    ``expected`` element count, and is marked ``fetched`` if the run has a usable page at its offset.
    """
    columns = [*LISTING_KEY, *PAGE_ORDER, "page_offset", "page_limit", "declared"]
    pages = materialize(_read_usable_crawl_pages(spark, data_dir).select(*columns))
    listings = latest_per_key(
        pages.drop("page_offset"), LISTING_KEY, PAGE_ORDER
    ).filter("declared >= 1 AND page_limit >= 1")
    planned_pages = (
        listings.selectExpr("*", "(declared - 1) DIV page_limit AS last_page")
        .selectExpr(
            "*", f"explode(sequence(0L, last_page, {PAGES_PER_CHUNK}L)) AS stretch"
        )
        .repartition(*LISTING_KEY, "stretch")
        .selectExpr(
            "*",
            f"explode(sequence(stretch, least(last_page, stretch + {PAGES_PER_CHUNK - 1}))) AS page",
        )
        .selectExpr(
            *LISTING_KEY,
            "page * page_limit AS page_offset",
            f"CAST(page % {workers} AS int) AS worker",
            "least(page_limit, declared - page * page_limit) AS expected",
        )
    )
    fetched_pages = pages.selectExpr(
        *LISTING_KEY, "page_offset", "true AS fetched"
    ).distinct()
    return planned_pages.join(
        fetched_pages, [*LISTING_KEY, "page_offset"], "left"
    ).fillna({"fetched": False})


def listing_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the pages of each crawl run and endpoint contain exactly the declared number of resources.

    Uses the latest usable page per offset. A listing is ``complete`` if one of those pages has no ``next`` link,
    they all declare the same count, and that count equals their number of distinct URLs. A listing with no
    usable page is reported with zero counts.
    """
    pages = filter_crawl_pages(read_input(spark, data_dir, "listing_pages"))
    latest_pages = get_latest_pages(
        get_usable_pages(pages), ["declared", "is_last", "urls"]
    )
    # The outer explode keeps one row for an empty page, so each page has exactly one row with position null or 0.
    elements = latest_pages.selectExpr(
        *LISTING_KEY, "declared", "is_last", "posexplode_outer(urls) AS (position, url)"
    )
    return (
        union_all([elements, pages.select(*LISTING_KEY)])
        .groupBy(*LISTING_KEY)
        .agg(
            F.expr(
                "count_if(declared IS NOT NULL AND coalesce(position, 0) = 0) AS pages"
            ),
            F.min("declared").alias("declared_min"),
            F.max("declared").alias("declared_max"),
            F.count("position").alias("elements"),
            F.count_distinct("url").alias("distinct_urls"),
            F.expr("bool_or(is_last IS TRUE) AS reached_end"),
        )
        .selectExpr(
            "*",
            "reached_end AND declared_min = distinct_urls AND declared_max = distinct_urls AS complete",
        )
    )


def url_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each listed URL's ID from its path segment and from its second digit sequence, and compare the two.

    The first rule requires a trailing slash; the second requires the API version to be the only number before the
    ID. They therefore don't ``agree`` for sites with a port or without a version. A rule with no match returns null.
    """
    listed_urls = get_usable_pages(
        read_input(spark, data_dir, "listing_pages")
    ).selectExpr("explode(urls) AS url")
    return (
        listed_urls.filter("url IS NOT NULL")
        .distinct()
        .selectExpr(
            "url",
            f"{urls.segment_id('url')} AS segment_id",
            f"{urls.digit_run_id('url')} AS digit_run_id",
        )
        .selectExpr("*", "(segment_id = digit_run_id) IS TRUE AS agree")
    )


def crawl_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the resources added, removed or renamed between consecutive complete listings of a site.

    Listings whose URL count differs from the declared count are skipped, so a missing page isn't reported as
    removed resources. Resources are matched by URL, and duplicates are resolved by taking the minimum name.
    """
    listing_key = ["site", "endpoint", "run_id"]
    pages = get_latest_pages(
        _read_usable_crawl_pages(spark, data_dir),
        ["declared", "names", "urls"],
        listing_key,
    )
    resources, metrics = materialize_and_measure(
        pages.selectExpr(
            *listing_key,
            "declared",
            "inline_outer(arrays_zip(names, urls)) AS (name, url)",
        )
        .groupBy(*listing_key, "url")
        .agg(F.min("name").alias("name"), F.max("declared").alias("declared")),
        runs="approx_count_distinct(run_id)",
    )
    complete = (
        resources.groupBy(*listing_key)
        .agg(F.expr("count(url) = max(declared) AS complete"))
        .filter("complete")
    )
    adjacent_runs = with_ordered_columns(
        complete,
        ["site", "endpoint"],
        ["run_id"],
        previous={"earlier": "run_id"},
        following={"later": "run_id"},
        group_rows=metrics["runs"],
    )
    # Emit each resource twice: as the new side of its own listing's diff and as the old side of the next listing's.
    diff_sides = skew_join(
        resources.filter("url IS NOT NULL"), adjacent_runs, listing_key
    ).selectExpr(
        "site",
        "endpoint",
        "url",
        "name",
        "stack(2, run_id, earlier, true, later, run_id, false) AS (run_id, previous_run_id, is_new)",
    )
    return (
        diff_sides.filter("run_id IS NOT NULL AND previous_run_id IS NOT NULL")
        .groupBy(*listing_key, "url", "previous_run_id")
        .agg(
            F.expr(
                "CASE WHEN every(is_new) THEN 'added' WHEN any(is_new) THEN 'renamed' ELSE 'removed' END AS change"
            ),
            F.expr("min(name) FILTER (WHERE NOT is_new) AS old_name"),
            F.expr("min(name) FILTER (WHERE is_new) AS new_name"),
        )
        .filter("change <> 'renamed' OR old_name IS DISTINCT FROM new_name")
    )


def follow_next_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Traverse each listing's ``next`` links from offset 0 and report whether pagination ends, breaks or loops.

    A traversal is ``broken`` if a link has no offset or points to a page with no usable response. The result
    also includes the number of pages and elements visited, and the last offset reached.
    """
    all_pages = filter_crawl_pages(read_input(spark, data_dir, "listing_pages"))
    columns = ["is_last", f"{urls.page_offset('next_url')} AS target", "elements"]
    pages = materialize(
        get_latest_pages(get_usable_pages(all_pages), columns).withColumnRenamed(
            "page_offset", "node"
        )
    )
    valid_targets = pages.selectExpr(*LISTING_KEY, "node AS target", "true AS leads_on")
    visited = skew_join(
        walk_from(pages, LISTING_KEY, "node = 0").join(pages, [*LISTING_KEY, "node"]),
        valid_targets,
        [*LISTING_KEY, "target"],
        "left",
    )
    # If the last page of a traversal links to a usable page, that page must already have been visited (a cycle).
    outcome_sql = "CASE WHEN max_by(is_last, step) THEN 'end' WHEN max_by(leads_on, step) THEN 'loop' ELSE 'broken' END"
    return (
        union_all([visited, all_pages.select(*LISTING_KEY)])
        .groupBy(*LISTING_KEY)
        .agg(
            F.expr(outcome_sql).alias("outcome"),
            F.count("step").alias("pages"),
            F.expr("coalesce(sum(elements), 0) AS elements"),
            F.max_by("node", "step").alias("last_offset"),
        )
    )
