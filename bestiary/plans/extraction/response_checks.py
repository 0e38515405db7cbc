"""Data quality checks for API responses: request rate, retry outcomes and consistency across documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bestiary.functions.json_values import string
from bestiary.functions.times import floor_second
from bestiary.operators.chains import find_roots
from bestiary.operators.frames import repartition_small_scan
from bestiary.operators.joins import skew_join
from bestiary.operators.parsing import with_parsed_json
from bestiary.plans.extraction.documents import (
    RESPONSE_ORDER,
    get_latest_per_url,
    filter_successful,
)
from bestiary.sources.inputs import read_input
from bestiary.sources.scratch import materialize

# Link arrays in the full documents: creatures list their types and moves, and types and moves list their creatures.
_LINK_LISTS_SCHEMA = """struct<
    types: array<struct<type: struct<url: variant>>>,
    moves: array<struct<move: struct<url: variant>>>,
    creature: array<struct<creature: struct<url: variant>>>,
    learned_by_creature: array<struct<url: variant>>>"""


def _get_latest_documents(
    responses: DataFrame, schema: str, *columns: str
) -> DataFrame:
    """Select SQL ``columns`` over ``doc`` for the latest successful response per run and URL, if it is a JSON object."""
    parsed = with_parsed_json(
        repartition_small_scan(filter_successful(responses)), "body", schema
    )
    projected = parsed.selectExpr(
        "run_id",
        "url",
        "endpoint",
        *RESPONSE_ORDER,
        "doc IS NOT NULL AS readable",
        *columns,
    )
    return (
        get_latest_per_url(projected)
        .filter("readable")
        .drop("readable", *RESPONSE_ORDER)
    )


def crawl_rate_audit(spark: SparkSession, data_dir: str, limit: int = 10) -> DataFrame:
    """Check each crawl run against a rate ``limit`` of requests per sliding one-second window.

    A request's load is the number of requests from its run in the trailing second. The result has each run's
    ``peak_load``, the number of requests ``over_limit``, and the number ``throttled`` by the site with status 429.

    A request counts toward the load from its timestamp until it expires one second later. The load at any
    instant is therefore the arrivals so far in its calendar second plus the expirations remaining in that
    second. This bounds each window partition to one second of one run.
    """
    requests = read_input(spark, data_dir, "api_responses").select(
        "response_id", "run_id", "fetched_at", "http_status"
    )
    event_counts = (
        requests.distinct()
        .selectExpr(
            "*",
            "stack(2, fetched_at, true, fetched_at + INTERVAL 1 SECOND, false) AS (instant, arrives)",
        )
        .groupBy("run_id", "instant")
        .agg(
            F.expr("count_if(arrives) AS arrived"),
            F.expr("count_if(NOT arrives) AS expired"),
            F.expr("count_if(arrives AND http_status = 429) AS throttled"),
        )
        .selectExpr("*", f"{floor_second('instant')} AS second")
    )
    running_window = Window.partitionBy("run_id", "second").orderBy("instant")
    unbounded_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    load = F.sum("expired").over(unbounded_window) + F.expr(
        "sum(arrived - expired)"
    ).over(running_window)
    return (
        event_counts.withColumn("load", load)
        .filter("arrived > 0")
        .groupBy("run_id")
        .agg(
            F.sum("arrived").alias("requests"),
            F.max("load").alias("peak_load"),
            F.expr(f"sum(if(load > {limit}, arrived, 0)) AS over_limit"),
            F.sum("throttled").alias("throttled"),
        )
    )


def retry_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the outcomes of URLs whose first request in a run failed, to show which failures are worth retrying.

    Per endpoint and ``first_status`` (null for a timeout), the result has the number of such ``urls``, how
    many were ``retried`` and ``recovered``, and the longest wait from first request to first success.
    """
    requests = read_input(spark, data_dir, "api_responses").drop("body").distinct()
    return (
        requests.groupBy("run_id", "endpoint", "url")
        .agg(
            F.count("*").alias("attempts"),
            F.min_by("http_status", F.struct(*RESPONSE_ORDER)).alias("first_status"),
            F.expr(
                "min(fetched_at) FILTER (WHERE http_status = 200) - min(fetched_at) AS wait"
            ),
        )
        .filter("first_status IS DISTINCT FROM 200")
        .groupBy("endpoint", "first_status")
        .agg(
            F.count("*").alias("urls"),
            F.expr("count_if(attempts > 1) AS retried"),
            F.count("wait").alias("recovered"),
            F.max("wait")
            .cast("decimal(19, 6)")
            .cast("double")
            .alias("longest_wait_seconds"),
        )
    )


def link_cross_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find creature-type and creature-move links that appear in only one of the two linked documents.

    A link is checked only if the same run fetched both documents. Storage takes links from the type and
    move documents, so links ``claimed_by`` the creature alone are missing from the marts.
    """

    def build_links_sql(urls_sql: str, endpoint: str) -> str:
        return f"coalesce(transform({urls_sql}, u -> struct({string('u')} AS url, '{endpoint}' AS endpoint)), array())"

    links_sql = f"""CASE endpoint
        WHEN 'creature' THEN {build_links_sql("doc.types.type.url", "type")} || {build_links_sql("doc.moves.move.url", "move")}
        WHEN 'type' THEN {build_links_sql("doc.creature.creature.url", "creature")}
        WHEN 'move' THEN {build_links_sql("doc.learned_by_creature.url", "creature")} END AS claims"""
    documents = materialize(
        _get_latest_documents(
            read_input(spark, data_dir, "api_responses"), _LINK_LISTS_SCHEMA, links_sql
        )
    )
    one_way_links = (
        documents.selectExpr(
            "*", "endpoint = 'creature' AS by_creature", "explode(claims) AS claim"
        )
        .filter("claim.url IS NOT NULL")
        .groupBy(
            "run_id",
            F.expr("if(by_creature, claim.endpoint, endpoint) AS relation"),
            F.expr("if(by_creature, url, claim.url) AS creature_url"),
            F.expr("if(by_creature, claim.url, url) AS other_url"),
        )
        .agg(
            F.expr("any(by_creature) AS by_creature"),
            F.expr("any(NOT by_creature) AS by_other"),
        )
        .filter("by_creature <> by_other")
    )
    # A link's source document is known to exist, so only its target needs an existence check.
    link_targets = one_way_links.selectExpr(
        "*",
        "if(by_creature, relation, 'creature') AS endpoint",
        "if(by_creature, other_url, creature_url) AS url",
    )
    return skew_join(
        link_targets, documents, ["run_id", "endpoint", "url"], "left_semi"
    ).selectExpr(
        "run_id",
        "relation",
        "creature_url",
        "other_url",
        "if(by_creature, 'creature', relation) AS claimed_by",
    )


def species_ancestry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each species to its root ancestor within its run, and flag broken and cyclic chains.

    A ``rooted`` species has a ``root_url`` and its ``depth`` below that root. A chain is ``broken`` if it reaches
    a URL for which the run has no readable species document, and a ``loop`` if it enters a cycle.
    """
    species = _get_latest_documents(
        read_input(spark, data_dir, "api_responses").filter(
            "endpoint = 'creature-species'"
        ),
        "struct<evolves_from_species: struct<url: variant>>",
        f"{string('doc.evolves_from_species.url')} AS target",
    )
    roots = find_roots(species.withColumnRenamed("url", "node"), ["run_id"])
    return roots.selectExpr(
        "run_id",
        "node AS url",
        "status",
        "root AS root_url",
        "CAST(depth AS int) AS depth",
    )
