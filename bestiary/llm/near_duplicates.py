"""Group near duplicates with an exact Jaccard similarity join on word shingles, using prefix trees.

1. Count shingles across the corpus (:mod:`bestiary.llm.blocks`) and sort each set rarest first. Shingles unique to
   one document only contribute to the set size. Identical sets are deduplicated.
2. Assign sets that are likely to be similar to the same home *cell*. Each set *probes* every cell with which it
   shares a prefix token. This prefix filter never misses a similar pair (Xiao, Wang, Lin and Yu, 2008).
3. Index each cell's sets in a prefix tree and search it with the probes (:mod:`bestiary.llm.prefix_tree`). Large
   groups on either side are split into tiles, which spreads skewed work across tasks. Each task emits link counts
   and one edge per set instead of all matching pairs.
4. Merge the edges into connected components.

Counting links requires evaluating all of them, but finding components takes far fewer. When counts aren't requested,
each set in a large group first probes just two cells. This pass finds large clusters (the ``clan`` column), and steps
2 and 3 then skip pairs within the same cluster. All other pairs are still considered, so the components are the same.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bestiary.llm.arrays import (
    binary_array,
    lengths_to_offsets,
    list_array,
    splitmix64,
    lengths_to_segment_ids,
    position_weights,
    concat_ranges,
    release_memory,
    sum_segments,
    sorted_distinct,
)
from bestiary.llm.blocks import Block, BlockedCorpus, read_response
from bestiary.llm.corpus import KEY, repartition_small_input, keyed_rows, keyed_texts
from bestiary.llm.prefix_tree import PrefixTree, TokenSets
from bestiary.llm.workspace import Workspace, limit_buffer_sizes, workspace
from bestiary.operators.components import connected_components
from bestiary.operators.joins import skew_join
from bestiary.sources.scratch import materialize

# Approximate maximum number of sets and tokens in a prefix tree, and in each batch of probes.
TILE_SETS = 128
TILE_TOKENS = 2**18

# A group of likely similar sets (a ``family``) is pre-clustered if it spans more than this many tiles.
LARGE_GROUP_TILES = 8
_NO_CLUSTER = -1

# A token holds log2 of a shingle's count in the high bits and its hash in the low bits, so tokens sort rarest first.
_HASH_BITS = 57


def group_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, percent: int = 80, count_links: bool = True
) -> DataFrame:
    """Group documents by linking those whose shingle sets have a Jaccard similarity of at least ``percent``.

    Text is split on whitespace and A-Z is lowercased. A text shorter than ``shingle_words`` words becomes a single
    shingle. Shingles are compared by hash. Returns one row per document with ``doc_id``, ``n_shingles``,
    ``component_id`` (the minimum id in its connected component) and, if ``count_links`` is set, ``n_links``.
    Counting links is quadratic in the number of distinct near duplicates in a group; finding only components is not.

    Texts are never truncated. Null or blank texts have no shingles and no links. Duplicate rows count once, and
    different texts with the same id are separate documents. ``component_id`` is null only if every id in the
    component is null. Empty input produces empty output.
    """
    groups = _find_duplicate_groups(docs, shingle_words, percent, count_links)
    count_cols = ["n_links"] if count_links else []
    return groups.selectExpr(
        "doc_id", "size AS n_shingles", "first.doc_id AS component_id", *count_cols
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, percent: int = 80
) -> DataFrame:
    """Keep the row with the minimum id in each :func:`group_near_duplicates` component, preserving all columns."""
    groups = _find_duplicate_groups(docs, shingle_words, percent, count_links=False)
    canonical_keys = groups.filter(
        " AND ".join(f"{name} = first.{name}" for name in KEY)
    ).select(*KEY)
    return (
        keyed_rows(docs).dropDuplicates(KEY).join(canonical_keys, KEY).select("row.*")
    )


def _find_duplicate_groups(
    docs: DataFrame, shingle_words: int, percent: int, count_links: bool
) -> DataFrame:
    """Return each document's set ``size``, its component's canonical document (``first``) and observed ``n_links``."""
    if shingle_words < 1 or not 0 < percent <= 100:
        raise ValueError("shingle_words must be positive, and percent from 1 to 100")
    doc_struct = f"struct({', '.join(KEY)}, doc_id)"
    with workspace(docs.sparkSession) as work:
        sets = _build_ordered_sets(docs, shingle_words, percent, work)
        members = sets.drop("tokens").distinct()
        aggregates = F.expr(f"min({doc_struct}) AS first"), F.count("*").alias("copies")
        distinct_sets = members.filter("size > 0").groupBy("digest").agg(*aggregates)
        distinct_sets = work.store(
            distinct_sets.withColumn("node", F.monotonically_increasing_id())
        )

        candidates = (
            sets.filter("size(tokens) > 0")
            .select("digest", "size", "tokens")
            .dropDuplicates(["digest"])
        )
        candidates = candidates.join(distinct_sets, "digest").select(
            "node", "copies", "size", "tokens"
        )
        links = work.store(
            _join_sets(work.store(candidates), percent, count_links, work)
        )
        grouped = skew_join(
            members, _merge_classes(distinct_sets, links), ["digest"], "left"
        )
        columns = (
            f"coalesce(first, {doc_struct}) AS first",
            "coalesce(n_links, 0) AS n_links",
        )
        return materialize(grouped.selectExpr("doc_id", *KEY, "size", *columns))


def _build_ordered_sets(
    docs: DataFrame, shingle_words: int, percent: int, work: Workspace
) -> DataFrame:
    """Return each row's set ``size``, ``digest`` and shared ``tokens`` (empty if too few to reach the threshold)."""
    # Shingles rarely repeat within a block, so large blocks would use more memory for little benefit.
    with workspace(docs.sparkSession) as count_workspace, limit_buffer_sizes(
        docs.sparkSession
    ):
        corpus = BlockedCorpus(
            keyed_texts(repartition_small_input(docs)), count_workspace
        )
        counts = corpus.tally(partial(_count_shingles, shingle_words))
        schema = "size bigint, digest binary, tokens array<bigint>"
        return work.store(
            corpus.per_document(
                counts, partial(_order_sets, shingle_words, percent), schema
            )
        )


def _join_sets(
    sets: DataFrame, percent: int, count_links: bool, work: Workspace
) -> DataFrame:
    """Run the similarity self-join. Each row has a ``node``, a partial ``links`` count and a connected ``root``."""
    # Near duplicates usually share the minimum hash among their median-frequency tokens, so use it as a blocking key.
    median_bucket = f"shiftright(tokens[int(size(tokens) / 2)], {_HASH_BITS})"
    blocking_key = (
        f"filter(tokens, token -> shiftright(token, {_HASH_BITS}) = {median_bucket})[0]"
    )
    groups = work.store(
        sets.selectExpr("node", "size(tokens) AS n_tokens", f"{blocking_key} AS family")
    )
    cells, metrics = work.store_and_measure(
        _assign_home_cells(groups), crowded="count_if(crowded)"
    )
    if count_links or not metrics["crowded"]:
        return _probe_cells(
            sets,
            cells,
            _find_candidate_cells(sets.join(cells, "node"), percent),
            percent,
            work,
        )

    clusters = work.store(
        _find_large_clusters(sets, cells.filter("crowded"), percent, work)
    )
    # Give each cluster dedicated cells. One non-member in each cell would make the whole cluster probe all of them.
    groups = groups.join(clusters, "node", "left").fillna({"clan": _NO_CLUSTER})
    cells = work.store(
        _assign_home_cells(
            work.store(groups.withColumn("family", F.xxhash64("family", "clan")))
        )
    )
    links = _probe_cells(
        sets,
        cells,
        _find_candidate_cells(sets.join(cells, "node"), percent, between_clans=True),
        percent,
        work,
    )
    return links.unionByName(clusters.selectExpr("node", "clan AS root", "0L AS links"))


def _assign_home_cells(groups: DataFrame) -> DataFrame:
    columns = (
        "xxhash64(family, part) AS cell",
        f"nvl(parts, 1) > {LARGE_GROUP_TILES} AS crowded",
    )
    return _split_into_tiles(groups, "family").selectExpr("*", *columns)


def _find_large_clusters(
    sets: DataFrame, cells: DataFrame, percent: int, work: Workspace
) -> DataFrame:
    """Find components larger than a tile with a few probes, and return each ``node`` with its cluster id (``clan``).

    The cells of a ``family`` form a binary tree, and each set probes its own cell and the parent cell. Sets in root
    cells also run the regular candidate search among themselves, which reconnects groups split across blocking keys.
    """
    tree_probes = cells.selectExpr(
        "explode(array(cell, xxhash64(family, part DIV 2))) AS cell", "node"
    )
    root_probes = _find_candidate_cells(
        sets.join(cells.filter("part = 0"), "node"), percent
    )
    probes = (
        tree_probes.join(cells.select("cell"), "cell", "left_semi")
        .unionByName(root_probes)
        .distinct()
    )
    components = _find_components(_probe_cells(sets, cells, probes, percent, work))
    return components.filter(F.col("size") > TILE_SETS).selectExpr(
        "node", "component AS clan"
    )


def _probe_cells(
    sets: DataFrame, cells: DataFrame, probes: DataFrame, percent: int, work: Workspace
) -> DataFrame:
    """Search each cell's prefix tree with its probes, one batch at a time."""
    probes = work.store(probes.join(cells.select("node", "n_tokens"), "node"))
    probes = work.store(
        _split_into_tiles(probes, "cell").select("node", "cell", "part")
    )
    build_rows = skew_join(
        probes.select("cell", "part").distinct(), cells.select("node", "cell"), ["cell"]
    )
    tile_rows = build_rows.withColumn("at_home", F.lit(True)).unionByName(
        probes.withColumn("at_home", F.lit(False))
    )
    tiles = skew_join(tile_rows, sets, ["node"]).groupBy("cell", "part")
    return tiles.applyInArrow(
        lambda tile: _self_join_tile(tile, percent),
        "node bigint, root bigint, links bigint",
    )


def _find_components(links: DataFrame) -> DataFrame:
    return connected_components(links.selectExpr("node AS a", "root AS b").distinct())


def _split_into_tiles(sets: DataFrame, group_col: str) -> DataFrame:
    """Add a salt column ``part`` that splits each ``group_col`` group into tile-sized partitions."""
    n_parts = F.expr(
        f"ceil(greatest(count(*) / {TILE_SETS}, sum(n_tokens) / {TILE_TOKENS})) AS parts"
    )
    skewed = sets.groupBy(group_col).agg(n_parts).filter("parts > 1")
    return skew_join(sets, skewed, [group_col], "left").selectExpr(
        "*", "pmod(xxhash64(node), nvl(parts, 1)) AS part"
    )


def _find_candidate_cells(
    assigned_sets: DataFrame, percent: int, between_clans: bool = False
) -> DataFrame:
    """Pair each ``node`` with every ``cell`` that may contain a similar set of equal or smaller size.

    If ``between_clans`` is set, ignore candidates in the node's own cluster (``clan``).
    """

    def explode_prefixes(numerator: int, denominator: int) -> DataFrame:
        """Explode each set's prefix. Any overlap of at least this fraction of the set includes a prefix token."""
        min_overlap = f"(size * {numerator} + {denominator - 1}) DIV {denominator}"
        prefix = f"slice(tokens, 1, int(greatest(size(tokens) - {min_overlap} + 1, 0)))"
        return assigned_sets.selectExpr("*", f"explode({prefix}) AS token")

    join_keys = ["clan", "token"] if between_clans else ["token"]
    # Avoid self-matches: if a set is the only one indexed under a token in its cell, it needn't probe for that token.
    only_node = F.expr("if(count(*) = 1, min(node), NULL) AS alone")
    index = (
        explode_prefixes(2 * percent, 100 + percent)
        .groupBy(*join_keys, "cell")
        .agg(only_node)
    )
    probes = explode_prefixes(percent, 100).withColumnRenamed("cell", "home")
    probes = probes.groupBy(*join_keys, "home").agg(
        F.collect_list("node").alias("nodes")
    )
    if between_clans:
        # Join at the cluster level first to avoid generating same-cluster cell pairs only to filter them out.
        index = skew_join(
            index.withColumnRenamed("clan", "host"),
            probes.select(*join_keys).distinct(),
            ["token"],
        )
        index = index.filter(f"clan <> host OR clan = {_NO_CLUSTER}")
    hits = skew_join(probes, index, join_keys).withColumn(
        "nodes", F.expr("array_except(nodes, array(alone))")
    )
    nodes = F.expr("array_distinct(flatten(collect_set(sort_array(nodes)))) AS nodes")
    return (
        hits.filter("size(nodes) > 0")
        .groupBy("home", "cell")
        .agg(nodes)
        .selectExpr("cell", "explode(nodes) AS node")
    )


def _merge_classes(distinct_sets: DataFrame, links: DataFrame) -> DataFrame:
    """Return each ``digest`` with its component's canonical document (``first``) and its per-document ``n_links``."""
    linked = distinct_sets.select("node", "first").join(
        _find_components(links).select("node", "component"), "node"
    )
    canonical_docs = linked.groupBy("component").agg(
        F.min("first").alias("linked_first")
    )
    labeled = skew_join(linked.drop("first"), canonical_docs, ["component"])
    link_counts = links.groupBy("node").agg(F.sum("links").alias("links"))
    return distinct_sets.join(
        labeled.join(link_counts, "node"), "node", "left"
    ).selectExpr(
        "digest",
        "coalesce(linked_first, first) AS first",
        "copies - 1 + coalesce(links, 0) AS n_links",
    )


def _shingle_sets(
    block: Block, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a block's distinct shingle hashes and its sorted (document index, hash index) pairs as two arrays."""
    release_memory()
    padding = np.where(block.lengths > 0, np.maximum(width - block.lengths, 0), 0)
    words = np.insert(
        block.vocabulary[block.words], np.repeat(np.cumsum(block.lengths), padding), 0
    )
    n_windows = max(len(words) - width + 1, 0)
    hashes = sum(
        words[offset : offset + n_windows] * weight
        for offset, weight in enumerate(position_weights(width))
    )
    shingle_counts = np.maximum(block.lengths + padding - width + 1, 0)
    starts = concat_ranges(
        lengths_to_offsets(block.lengths + padding)[:-1], shingle_counts
    )
    keys, key_idx = np.unique(splitmix64(hashes[starts]), return_inverse=True)
    pairs = sorted_distinct(lengths_to_segment_ids(shingle_counts) << 32 | key_idx)
    return keys, pairs >> 32, pairs & 0xFFFFFFFF


def _count_shingles(
    width: int, block: Block, _earlier: None
) -> tuple[np.ndarray, list[np.ndarray]]:
    keys, _, key_idx = _shingle_sets(block, width)
    return keys, [np.bincount(key_idx)]


def _order_sets(width: int, percent: int, block: Block, answers: pa.Table) -> dict:
    keys, doc_idx, key_idx = _shingle_sets(block, width)
    counts = read_response(answers, keys).sums[0][key_idx] if len(keys) else key_idx
    hashes = keys[key_idx]
    n_documents = len(block.lengths)
    sizes = np.bincount(doc_idx, minlength=n_documents)
    digests = np.column_stack(
        [
            sum_segments(values, lengths_to_offsets(sizes))
            for values in (hashes, splitmix64(hashes))
        ]
    )

    n_shared = np.bincount(doc_idx[counts > 1], minlength=n_documents)
    is_candidate = 100 * n_shared >= percent * sizes
    mask = (counts > 1) & is_candidate[doc_idx]
    tokens = np.log2(counts[mask]).astype(np.int64) << _HASH_BITS | (
        hashes[mask] >> 64 - _HASH_BITS
    ).view(np.int64)
    distinct_tokens, rank = np.unique(tokens, return_inverse=True)
    sorted_tokens = distinct_tokens[np.sort(doc_idx[mask] << 32 | rank) & 0xFFFFFFFF]
    return {
        "size": sizes,
        "digest": binary_array(digests.ravel(), 2 * np.arange(n_documents + 1)),
        "tokens": list_array(
            sorted_tokens, lengths_to_offsets(n_shared * is_candidate)
        ),
    }


def _self_join_tile(tile: pa.Table, percent: int) -> pa.Table:
    build_rows = tile.filter(tile["at_home"])
    probe_rows = tile.filter(pc.invert(tile["at_home"]))
    build_sets = _to_token_sets(build_rows)
    probe_sets = _to_token_sets(probe_rows)
    adjacency = np.zeros((len(build_rows), len(probe_rows)), bool)
    for build_idx, matches in PrefixTree(build_sets).similar(probe_sets, percent):
        adjacency[build_idx, matches] = True

    # Count each pair only in the smaller set's home cell, which the larger set is guaranteed to probe.
    build_nodes = build_rows["node"].to_numpy()
    probe_nodes = probe_rows["node"].to_numpy()
    size_diff = probe_sets.sizes - build_sets.sizes[:, None]
    adjacency &= (size_diff > 0) | (size_diff == 0) & (
        probe_nodes > build_nodes[:, None]
    )
    nodes, node_idx = np.unique(
        np.concatenate([build_nodes, probe_nodes]), return_inverse=True
    )
    counts = np.concatenate(
        [
            adjacency @ probe_rows["copies"].to_numpy(),
            build_rows["copies"].to_numpy() @ adjacency,
        ]
    )
    link_counts = np.bincount(node_idx, counts).astype(np.int64)

    build_idx, probe_idx = np.nonzero(adjacency)
    left = node_idx[build_idx]
    right = node_idx[len(build_nodes) + probe_idx]
    root = np.arange(len(nodes))
    while (root[left] != root[right]).any():
        np.minimum.at(root, left, root[right])
        np.minimum.at(root, right, root[left])
    return pa.table({"node": nodes, "root": nodes[root], "links": link_counts}).filter(
        link_counts > 0
    )


def _to_token_sets(table: pa.Table) -> TokenSets:
    offsets = lengths_to_offsets(pc.list_value_length(table["tokens"]).to_numpy())
    return TokenSets(
        pc.list_flatten(table["tokens"]).to_numpy(), offsets, table["size"].to_numpy()
    )
