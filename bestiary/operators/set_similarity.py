"""An exact Jaccard self-join by prefix filtering (Xiao et al., WWW 2008; Wang, Li and Feng, SIGMOD 2012).

With items sorted by ascending frequency, two similar sets must overlap in their prefixes. Only prefix
items are used as join keys, so very frequent items generate no candidate pairs. Identical sets are
deduplicated before the search. Every candidate is verified, and the filter has no false negatives.
"""

from __future__ import annotations

from fractions import Fraction
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bestiary.operators.joins import skew_join
from bestiary.operators.ordering import with_ordered_columns
from bestiary.sources.scratch import materialize, materialize_and_measure

# Sets up to this size are collected into arrays. Larger ones stay one row per item throughout.
MAX_ARRAY_ITEMS = 256


def similar_sets(
    links: DataFrame,
    threshold: Fraction,
    min_size: int,
    max_array_items: int = MAX_ARRAY_ITEMS,
) -> DataFrame:
    """Return all pairs ``owner_a < owner_b`` whose Jaccard ``similarity`` is at least ``threshold``.

    ``links`` holds ``(owner, item)`` rows. Owners with fewer than ``min_size`` distinct items are excluded.
    """
    if not 0 < threshold <= 1 or ceil(threshold * min_size) < 2:
        raise ValueError(
            "the threshold must be at most 1 and, with min_size, ask for two shared items or more"
        )
    links = materialize(links.distinct())
    links_with_freq = skew_join(
        links, links.groupBy("item").agg(F.count("*").alias("owners")), ["item"]
    )
    set_sizes = links.groupBy("owner").agg(F.count("*").alias("size"))
    # Select the sets that exceed the array limit, plus those large enough to be similar to one.
    large_set_candidates, metrics = materialize_and_measure(
        set_sizes.filter(f"size >= {max(min_size, ceil(threshold * max_array_items))}"),
        large=f"count_if(size > {max_array_items})",
    )
    if metrics["large"]:
        small_set_links = skew_join(
            links_with_freq,
            large_set_candidates.filter(f"size > {max_array_items}"),
            ["owner"],
            "left_anti",
        )
        large_set_pairs = _pairs_by_rows(
            skew_join(links_with_freq, large_set_candidates, ["owner"]),
            threshold,
            max_array_items,
        )
        pairs = _pairs_by_arrays(small_set_links, threshold, min_size).unionByName(
            large_set_pairs
        )
    else:
        pairs = _pairs_by_arrays(links_with_freq, threshold, min_size)
    return pairs.selectExpr(
        "least(a, b) AS owner_a", "greatest(a, b) AS owner_b", "similarity"
    )


def _pairs_by_arrays(
    links_with_freq: DataFrame, threshold: Fraction, min_size: int
) -> DataFrame:
    """Find similar sets by joining on pairs of prefix items: both prefixes contain the two rarest shared items."""
    sorted_items_sql = "sort_array(collect_list(struct(owners, item))).item AS items"
    owner_sets = materialize(
        links_with_freq.groupBy("owner")
        .agg(F.expr(sorted_items_sql))
        .filter(f"size(items) >= {min_size}")
    )
    distinct_sets = materialize(
        owner_sets.groupBy("items").agg(
            F.min("owner").alias("owner"), F.count("*").alias("copies")
        )
    )

    def build_signatures(overlap_ratio: Fraction) -> DataFrame:
        prefix_sql = f"slice(items, 1, {_max_unmatched_sql('size(items)', overlap_ratio)} + 2) AS prefix"
        return (
            distinct_sets.selectExpr("owner", "size(items) AS size", prefix_sql)
            .selectExpr("*", "posexplode(prefix) AS (index, rarest)")
            .selectExpr("*", "explode(slice(prefix, index + 2, size)) AS second")
            .selectExpr("owner", "size", "xxhash64(rarest, second) AS signature")
        )

    candidates = _find_candidates(
        build_signatures(_min_overlap_ratio(threshold)),
        build_signatures(threshold),
        threshold,
    )
    for side in "ab":
        candidates = skew_join(
            candidates,
            distinct_sets.selectExpr(f"owner AS {side}", f"items AS items_{side}"),
            [side],
        )
    verified_pairs = _verify_candidates(
        candidates.selectExpr("*", "size(array_intersect(items_a, items_b)) AS shared"),
        threshold,
    )

    duplicate_sets = distinct_sets.filter("copies > 1")
    identical_pairs = duplicate_sets.selectExpr(
        "owner AS a", "owner AS b", "1D AS similarity"
    )
    members = skew_join(
        owner_sets.withColumnRenamed("owner", "member"), duplicate_sets, ["items"]
    ).select("owner", "member")
    pairs = verified_pairs.unionByName(identical_pairs)
    for side in "ab":
        pairs = skew_join(pairs, members.toDF(side, f"member_{side}"), [side], "left")
        pairs = pairs.repartition("a", "b", "member_a") if side == "a" else pairs
    return pairs.filter("a <> b OR member_a < member_b").selectExpr(
        "coalesce(member_a, a) AS a", "coalesce(member_b, b) AS b", "similarity"
    )


def _pairs_by_rows(
    links_with_freq: DataFrame, threshold: Fraction, max_array_items: int
) -> DataFrame:
    """Find the similar pairs whose larger set exceeds the array size limit."""
    ranked_items = with_ordered_columns(
        links_with_freq, ["owner"], ["owners", "item"], running={"place": "1"}
    )

    def build_signatures(overlap_ratio: Fraction) -> DataFrame:
        return ranked_items.filter(
            f"place <= {_max_unmatched_sql('size', overlap_ratio)} + 1"
        ).selectExpr("owner", "size", "item AS signature")

    large_set_signatures = build_signatures(threshold).filter(
        f"size > {max_array_items}"
    )
    candidates = _find_candidates(
        build_signatures(_min_overlap_ratio(threshold)), large_set_signatures, threshold
    )
    items_of_a = skew_join(
        ranked_items.selectExpr("owner AS a", "item"), candidates, ["a"]
    )
    shared_items = skew_join(
        items_of_a,
        ranked_items.selectExpr("owner AS b", "item"),
        ["b", "item"],
        "left_semi",
    )
    return _verify_candidates(
        shared_items.groupBy(*candidates.columns).agg(F.count("*").alias("shared")),
        threshold,
    )


def _find_candidates(
    signatures_a: DataFrame, signatures_b: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return owner pairs ``(a, b)`` that share a signature and pass the length filter, with ``size_a <= size_b``."""
    signatures_a = signatures_a.toDF("a", "size_a", "signature")
    signatures_b = signatures_b.toDF("b", "size_b", "signature")
    matches = skew_join(signatures_a, signatures_b, ["signature"])
    pair_order_sql = "size_a < size_b OR (size_a = size_b AND a < b)"
    return (
        matches.filter(pair_order_sql)
        .filter(_meets_threshold_sql("size_a", "size_b", threshold))
        .drop("signature")
        .distinct()
    )


def _verify_candidates(candidates: DataFrame, threshold: Fraction) -> DataFrame:
    union_size_sql = "(size_a + size_b - shared)"
    similar_pairs = candidates.filter(
        _meets_threshold_sql("shared", union_size_sql, threshold)
    )
    return similar_pairs.selectExpr(
        "a", "b", f"shared / {union_size_sql} AS similarity"
    )


def _min_overlap_ratio(threshold: Fraction) -> Fraction:
    """Return the minimum fraction of the smaller set's items that two similar sets must share."""
    return 2 * threshold / (1 + threshold)


def _max_unmatched_sql(size_sql: str, overlap_ratio: Fraction) -> str:
    """Build SQL for the maximum number of unmatched items a set can have while still meeting ``overlap_ratio``."""
    return f"({size_sql} * {overlap_ratio.denominator - overlap_ratio.numerator}L DIV {overlap_ratio.denominator})"


def _meets_threshold_sql(
    numerator_sql: str, denominator_sql: str, threshold: Fraction
) -> str:
    return f"{numerator_sql} * {threshold.denominator}L >= {denominator_sql} * {threshold.numerator}L"
