"""Exact co-occurrence counts for item pairs that share many owners.

Generating an owner's item pairs is quadratic, so it is done directly only for owners of up to a few hundred
items. For larger owners a prefix filter avoids most of the work: a pair with n owners in common has one that
is not among the n - 1 largest owners of either item. Each item's links to those largest owners are
therefore excluded from candidate generation, and only looked up to verify candidates from the other links.
A large owner's remaining items are split into blocks, which are distributed across tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bestiary.operators.joins import skew_join
from bestiary.operators.ranking import top_per_group
from bestiary.sources.scratch import materialize, materialize_and_measure

# Owners with more items than this are split into blocks rather than collected into a single array.
BLOCK_ITEMS = 256

_PAIR = ["item_a", "item_b"]


def frequent_pairs(
    links: DataFrame, min_support: int, block_size: int = BLOCK_ITEMS
) -> DataFrame:
    """Return the pairs ``item_a < item_b`` that share at least ``min_support`` owners in ``(owner, item)`` links.

    ``shared`` counts the distinct owners of both items, and ``either`` the owners of at least one.
    """
    links = materialize(links.distinct())
    items = materialize(
        links.groupBy("item")
        .agg(F.count("*").alias("owners"))
        .filter(f"owners >= {min_support}")
    )
    owner_sizes = links.groupBy("owner").agg(F.count("*").alias("size"))
    large_owners, metrics = materialize_and_measure(
        owner_sizes.filter(f"size > {block_size}"), owners="count(*)"
    )

    links = skew_join(links, items, ["item"], "left_semi")
    if metrics["owners"]:
        counts = _count_with_large_owners(
            materialize(links), large_owners, min_support, block_size
        )
    else:
        counts = _count_pairs(_pairs_within_blocks(_blocks(links, "owner")))

    pairs = counts.filter(f"shared >= {min_support}")
    for side in "ab":
        pairs = skew_join(
            pairs, items.toDF(f"item_{side}", f"owners_{side}"), [f"item_{side}"]
        )
    return pairs.selectExpr(*_PAIR, "shared", "owners_a + owners_b - shared AS either")


def _count_with_large_owners(
    links: DataFrame, large_owners: DataFrame, min_support: int, block_size: int
) -> DataFrame:
    large_owner_links = materialize(skew_join(links, large_owners, ["owner"]))
    suffix_links = materialize(
        top_per_group(
            large_owner_links, ["item"], [F.desc("size"), "owner"], min_support - 1
        )
    )

    prefix_links = materialize(
        large_owner_links.join(suffix_links, ["owner", "item"], "left_anti").drop(
            "size"
        )
    )
    block_counts = prefix_links.groupBy("owner").agg(
        F.expr(f"ceil(count(*) / {block_size}) AS blocks")
    )
    bucketed = skew_join(prefix_links, block_counts, ["owner"]).selectExpr(
        "*", "pmod(xxhash64(item), blocks) AS block"
    )
    blocks = materialize(_blocks(bucketed, "owner", "block"))
    small_owner_blocks = _blocks(
        skew_join(links, large_owners, ["owner"], "left_anti"), "owner"
    )
    counts = _count_pairs(
        _pairs_within_blocks(small_owner_blocks)
        .unionByName(_pairs_within_blocks(blocks))
        .unionByName(_pairs_between_blocks(blocks))
    )

    suffix_owners = suffix_links.groupBy("item").agg(F.collect_list("owner"))
    for side in "ab":
        counts = skew_join(
            counts,
            suffix_owners.toDF(f"item_{side}", f"aside_{side}"),
            [f"item_{side}"],
            "left",
        )
    owners_to_check = "array_union(coalesce(aside_a, array()), coalesce(aside_b, array())) AS to_check"
    can_reach_support = f"shared + size(to_check) >= {min_support}"
    candidates = materialize(
        counts.selectExpr(*_PAIR, "shared", owners_to_check).filter(can_reach_support)
    )

    verified = candidates.selectExpr(*_PAIR, "explode(to_check) AS owner")
    for item in _PAIR:
        verified = skew_join(
            verified,
            large_owner_links.withColumnRenamed("item", item),
            ["owner", item],
            "left_semi",
        )
    partial_counts = candidates.drop("to_check").unionByName(
        verified.selectExpr(*_PAIR, "1L AS shared")
    )
    return partial_counts.groupBy(*_PAIR).agg(F.sum("shared").alias("shared"))


def _blocks(links: DataFrame, *key_cols: str) -> DataFrame:
    return links.groupBy(*key_cols).agg(
        F.expr("sort_array(collect_list(item)) AS items")
    )


def _pairs_within_blocks(blocks: DataFrame) -> DataFrame:
    exploded = blocks.selectExpr("items", "posexplode(items) AS (index, item_a)")
    return exploded.selectExpr(
        "item_a", "explode(slice(items, index + 2, size(items))) AS item_b"
    )


def _pairs_between_blocks(blocks: DataFrame) -> DataFrame:
    earlier_blocks_sql = "explode(sequence(0L, block - 1)) AS block"
    later_blocks = blocks.filter("block > 0").selectExpr(
        "owner", earlier_blocks_sql, "items AS others"
    )
    block_pairs = later_blocks.join(blocks, ["owner", "block"]).repartition(
        F.xxhash64("items", "others")
    )
    pairs = block_pairs.selectExpr("others", "explode(items) AS one").selectExpr(
        "one", "explode(others) AS other"
    )
    return pairs.selectExpr(
        "least(one, other) AS item_a", "greatest(one, other) AS item_b"
    )


def _count_pairs(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy(*_PAIR).agg(F.count("*").alias("shared"))
