"""Detect license texts and notices in documents using only Spark SQL functions.

A document matches a template if a span of it contains most of the template's word shingles. MinHash estimates
Jaccard similarity rather than containment, so the containment threshold is converted to a similarity bound. Each
template is compared against windows a few times its length, with 50% overlap, after dropping shingles that appear
in no template. A window that contains the template then has a known minimum Jaccard similarity to it, which
determines the number of LSH bands. Windows that collide with a template in any band are then verified exactly.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bestiary.llm.corpus import (
    KEY,
    repartition_small_input,
    key_columns,
    keyed_texts,
    text_or_empty,
)
from bestiary.llm.license_texts import standard_templates
from bestiary.llm.workspace import workspace
from bestiary.operators.frames import with_opaque_column
from bestiary.operators.joins import skew_join
from bestiary.sources.scratch import materialize

SHINGLE_WORDS = 3
BAND_HASHES = 2

# Maximum number of template shingles to broadcast. Larger template sets use a shuffle join.
BROADCAST_SHINGLES = 1_000_000

# A template still matches when inserted names, years, etc. make its span up to this many times as long.
_MAX_SPAN_RATIO = 1.25


def scan_licenses(
    docs: DataFrame,
    templates: DataFrame | None = None,
    containment: float = 0.8,
    miss_chance: float = 1e-4,
) -> DataFrame:
    """Return each row's ``doc_id`` and its ``matches`` against ``templates`` (``license``, ``text``).

    Uses the built-in templates by default. Each match has a ``license``, the ``containment`` of the template's
    shingles, and word offsets ``start`` and ``end`` (exclusive). ``miss_chance`` is the maximum false negative
    probability of candidate retrieval. Words are lowercased runs of letters and digits, and a template needs at least
    three. Only the best match per license is returned, with ties broken by earliest position. A match is suppressed
    if a better match for another license covers the same words.

    Texts are never truncated, and null or empty texts have no matches. Duplicate rows produce duplicate results,
    null ids are preserved, and empty input produces empty output.
    """
    if not (0 < containment <= 1 and 0 < miss_chance < 1):
        raise ValueError("containment and miss_chance must lie between 0 and 1")
    spark = docs.sparkSession
    with workspace(spark) as work:
        templates, metrics = work.store_and_measure(
            _prepare_templates(
                standard_templates(spark) if templates is None else templates,
                containment,
            ),
            shingles="coalesce(sum(size(shingles)), 0)",
            similarity="coalesce(min(needed / (2 * stride + size(shingles) - needed)), 0.5)",
        )
        join_hint = (
            F.broadcast if metrics["shingles"] <= BROADCAST_SHINGLES else lambda df: df
        )
        windows = work.store(
            _windows(
                keyed_texts(repartition_small_input(docs)),
                join_hint(_vocabulary(templates)),
            )
        )
        candidates = _find_lsh_candidates(
            windows, templates, bands_needed(metrics["similarity"], miss_chance)
        )
        candidates = skew_join(windows, candidates, ["content"]).join(
            join_hint(templates.drop("stride")), "template"
        )
        matches = materialize(_select_best_matches(_verify_candidates(candidates)))
    joined = skew_join(docs.select("doc_id", *key_columns()), matches, KEY, "left")
    return joined.selectExpr("doc_id", "coalesce(matches, array()) AS matches")


def bands_needed(similarity: float, miss_chance: float) -> int:
    """Return the LSH band count that limits the false negative rate to ``miss_chance`` at this Jaccard similarity."""
    return math.ceil(math.log(miss_chance) / math.log(1 - similarity**BAND_HASHES))


def _extract_shingles(texts: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Explode each text into one row per shingle, with its start ``position`` and ``shingle`` hash."""
    words = with_opaque_column(
        texts, "words", r"regexp_extract_all(lower(text), r'[\p{L}\p{N}]+', 0)"
    )
    count_expr = f"greatest(size(words) - {SHINGLE_WORDS - 1}, 0)"
    slices = ", ".join(
        f"slice(words, {offset + 1}, {count_expr})" for offset in range(SHINGLE_WORDS)
    )
    shingles = words.selectExpr(
        *passthrough_cols, f"posexplode(arrays_zip({slices})) AS (position, shingle)"
    )
    return shingles.withColumn("shingle", F.xxhash64("shingle"))


def _prepare_templates(templates: DataFrame, containment: float) -> DataFrame:
    """Compute each template's ``shingles``, minimum overlap (``needed``) and window ``stride``."""
    labeled = templates.filter("license IS NOT NULL").select(
        "license", text_or_empty().alias("text")
    )
    shingles = _extract_shingles(
        labeled.withColumn("template", F.xxhash64("license", "text")),
        "template",
        "license",
    )
    return shingles.groupBy("template", "license").agg(
        F.expr("collect_set(shingle) AS shingles"),
        F.expr(
            f"ceil(round(size(collect_set(shingle)) * {containment}D, 9)) AS needed"
        ),
        F.expr(
            f"shiftleft(1, int(ceil(log2({_MAX_SPAN_RATIO} * (max(position) + 1))))) AS stride"
        ),
    )


def _vocabulary(templates: DataFrame) -> DataFrame:
    """Return each distinct (shingle, stride) pair with the lowest ``needed`` among the templates containing it."""
    shingles = templates.selectExpr("stride", "needed", "explode(shingles) AS shingle")
    return shingles.groupBy("shingle", "stride").agg(F.min("needed").alias("needed"))


def _windows(texts: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Return the ``hits`` and ``content`` hash of each two-stride window that has enough template shingles."""
    hits = skew_join(_extract_shingles(texts, *KEY), vocabulary, ["shingle"])
    windowed_hits = hits.selectExpr(
        "*", "explode(array(position DIV stride, position DIV stride + 1)) AS window"
    )
    windows = windowed_hits.groupBy(*KEY, "stride", "window").agg(
        F.expr("collect_set(struct(position, shingle)) AS hits"),
        F.min("needed").alias("needed"),
    )
    content_hash = (
        "xxhash64(stride, sort_array(array_distinct(hits.shingle))) AS content"
    )
    return windows.filter("size(hits) >= needed").selectExpr(
        *KEY, "stride", "hits", content_hash
    )


def _find_lsh_candidates(
    windows: DataFrame, templates: DataFrame, n_bands: int
) -> DataFrame:
    """Return the (``content``, ``template``) pairs that collide in any band. Duplicate content is hashed only once."""
    minhashes = (
        f"array_min(transform(shingles, each -> xxhash64(band, {row}, each)))"
        for row in range(BAND_HASHES)
    )
    bucket = f"explode(transform(sequence(1, {n_bands}), band -> xxhash64(stride, {', '.join(minhashes)}))) AS bucket"
    contents = windows.selectExpr(
        "content", "stride", "sort_array(array_distinct(hits.shingle)) AS shingles"
    )
    content_buckets = contents.distinct().selectExpr("content", bucket)
    collisions = skew_join(
        content_buckets, templates.selectExpr("template", bucket), ["bucket"]
    )
    return collisions.select("content", "template").distinct()


def _verify_candidates(candidates: DataFrame) -> DataFrame:
    """Return the best verified ``match`` per document and template, scored as shared minus missing shingles."""
    overlaps = with_opaque_column(
        candidates, "hits", "filter(hits, hit -> array_contains(shingles, hit.shingle))"
    )
    verified = overlaps.withColumn(
        "shared", F.expr("size(array_distinct(hits.shingle))")
    ).filter("shared >= needed")
    matches = verified.selectExpr(
        *KEY,
        "template",
        "license",
        "shared / size(shingles) AS containment",
        "array_min(hits.position) AS start",
        f"array_max(hits.position) + {SHINGLE_WORDS} AS end",
        "shared - (size(shingles) - shared) AS merit",
    )
    best_match = "max_by(struct(license, containment, start, end, merit), struct(merit, start - end, -start)) AS match"
    return matches.groupBy(*KEY, "template").agg(F.expr(best_match))


def _select_best_matches(matches: DataFrame) -> DataFrame:
    """Resolve each document's overlapping matches and keep the best per license. Expects at most one per template."""
    covers = "2 * (least(own.end, other.end) - greatest(own.start, other.start)) > own.end - own.start"
    unsuppressed = f"filter(matches, own -> NOT exists(matches, other -> other.merit > own.merit AND {covers}))"
    rank_key = "array({0}.merit, {0}.containment, -{0}.start, -{0}.end)"
    ranks_higher = f"other.license = own.license AND {rank_key.format('other')} > {rank_key.format('own')}"
    best = f"filter(matches, own -> NOT exists(matches, other -> {ranks_higher}))"
    fields = ", ".join(
        f"own.{name} AS {name}" for name in ("license", "containment", "start", "end")
    )
    return (
        matches.groupBy(*KEY)
        .agg(F.collect_list("match").alias("matches"))
        .withColumn("matches", F.expr(unsuppressed))
        .withColumn(
            "matches",
            F.expr(
                f"sort_array(array_distinct(transform({best}, own -> struct({fields}))))"
            ),
        )
    )
