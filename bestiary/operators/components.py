"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020).

Each iteration ranks the nodes randomly and merges every node into the lowest-ranked node known to be
connected to it. That shrinks any graph, long chains included, by a constant factor in expectation. Each
task first finds the components of its own edges, which usually leaves far fewer for the next iteration.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bestiary.operators.joins import skew_join
from bestiary.sources.scratch import materialize, materialize_and_measure

# Pickle this module by value, so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A task processes its edges in chunks of about this size to bound its memory usage.
MAX_IN_MEMORY_EDGES = 4_000_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the undirected bigint edges ``(a, b)`` with its ``component`` and component ``size``.

    A component is identified by its smallest node. A self-loop only adds its node to the graph.
    """
    merge_maps = []
    edges = materialize(edges)
    for seed in count():
        merge_maps.append(materialize(_find_merge_targets(edges, seed)))
        for node_col in ("a", "b"):
            edges = skew_join(
                edges, merge_maps[-1].withColumnRenamed("node", node_col), [node_col]
            )
            edges = edges.drop(node_col).withColumnRenamed("root", node_col)
        contracted_edges = (
            edges.filter("a <> b")
            .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
            .distinct()
        )
        edges, metrics = materialize_and_measure(contracted_edges, edges="count(*)")
        if not metrics["edges"]:
            break

    roots = merge_maps.pop()
    for merge_map in reversed(merge_maps):
        final_roots = roots.selectExpr("node AS root", "root AS final")
        roots = skew_join(merge_map, final_roots, ["root"], "left").selectExpr(
            "node", "coalesce(final, root) AS root"
        )
    if merge_maps:
        roots = materialize(roots)
    components = roots.groupBy("root").agg(
        F.min("node").alias("component"), F.count("*").alias("size")
    )
    return skew_join(roots, components, ["root"]).drop("root")


def _find_merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    ranked = edges.hint("rebalance", "a").selectExpr(
        "a", "b", f"xxhash64({seed}, a)", f"xxhash64({seed}, b)"
    )
    local_roots = ranked.toDF("a", "b", "a_rank", "b_rank").mapInArrow(
        _connect_edge_chunks, "node bigint, root bigint"
    )
    return local_roots.groupBy("node").agg(
        F.expr(f"min_by(root, xxhash64({seed}, root)) AS root")
    )


def _connect_edge_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer, buffered_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_rows += batch.num_rows
        if buffered_rows >= MAX_IN_MEMORY_EDGES:
            yield _find_local_components(pa.Table.from_batches(buffer))
            buffer, buffered_rows = [], 0
    if buffered_rows:
        yield _find_local_components(pa.Table.from_batches(buffer))


def _find_local_components(edges: pa.Table) -> pa.RecordBatch:
    """Map each node in ``edges`` to the lowest-ranked node of its local component, using union-find."""
    a, b, a_rank, b_rank = (column.to_numpy() for column in edges.columns)
    ids, first_indices, inverse_indices = np.unique(
        np.concatenate([a, b]), return_index=True, return_inverse=True
    )
    rank_order = np.argsort(
        np.concatenate([a_rank, b_rank])[first_indices], kind="stable"
    )
    nodes = ids[rank_order]
    left, right = np.argsort(rank_order)[inverse_indices].reshape(2, -1)
    parent = np.arange(len(nodes))
    while (unmerged := left != right).any():
        left, right = left[unmerged], right[unmerged]
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        left, right = parent[left], parent[right]
    return pa.record_batch({"node": nodes, "root": nodes[parent]})
