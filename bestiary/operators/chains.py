"""Traversal of chains in which every node points to at most one other.

Both operators use pointer doubling, so a chain of n nodes takes about log2(n) joins and is never
collected into a single task. The input has one row per ``group_cols`` and ``node``, with the
``target`` that the node points to, or null.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bestiary.operators.joins import skew_join
from bestiary.sources.scratch import IterationState


def find_roots(pointers: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Return each node's ``status`` and, if that is ``rooted``, its ``root`` and ``depth``.

    A chain that points to an unknown node is ``broken``, and one that runs into a cycle is a ``loop``.
    """
    state = pointers.selectExpr(
        *group_cols,
        "node",
        "coalesce(target, node) AS target",
        "if(target IS NULL, 0L, 1L) AS depth",
        "if(target IS NULL, 'rooted', NULL) AS status",
    )
    checkpoint = IterationState()
    previous_unresolved = None
    while True:
        state, metrics = checkpoint.advance(state, open="count_if(status IS NULL)")
        # If an iteration resolves nothing, the remaining nodes only point to each other and will never resolve.
        if metrics["open"] in (0, previous_unresolved):
            break
        previous_unresolved = metrics["open"]
        successors = state.selectExpr(
            *group_cols, "node AS target", "struct(target, depth, status) AS ahead"
        )
        updated = skew_join(
            state.filter("status IS NULL"), successors, [*group_cols, "target"], "left"
        ).selectExpr(
            *group_cols,
            "node",
            "ahead.target AS target",
            "depth + ahead.depth AS depth",
            "if(ahead IS NULL, 'broken', ahead.status) AS status",
        )
        state = state.filter("status IS NOT NULL").unionByName(updated)
    return state.selectExpr(
        *group_cols,
        "node",
        "coalesce(status, 'loop') AS status",
        "if(status = 'rooted', target, NULL) AS root",
        "if(status = 'rooted', depth, NULL) AS depth",
    )


def walk_from(
    pointers: DataFrame, group_cols: Sequence[str], start_condition: str
) -> DataFrame:
    """Return the nodes reachable from the node matching the SQL ``start_condition``, with the ``step`` at
    which each is first visited. Traversal stops at a null, unknown or already visited target.
    """
    state = pointers.selectExpr(
        *group_cols, "node", "target", f"if({start_condition}, 0L, NULL) AS step"
    )
    checkpoint, stride = IterationState(), 1
    while True:
        # All steps below the stride are known. Stop if the path is shorter, or has no node one stride ahead.
        state, metrics = checkpoint.advance(
            state,
            farthest="max(step)",
            going_on="count_if(step = 0 AND target IS NOT NULL)",
        )
        if metrics["farthest"] != stride - 1 or not metrics["going_on"]:
            return state.filter("step IS NOT NULL").select(*group_cols, "node", "step")
        successors = state.selectExpr(*group_cols, "node AS target", "target AS beyond")
        updates = skew_join(state, successors, [*group_cols, "target"]).selectExpr(
            *group_cols,
            f"stack(2, node, beyond, NULL, target, NULL, step + {stride}) AS (node, target, step)",
        )
        state = (
            updates.unionByName(state.drop("target"), allowMissingColumns=True)
            .groupBy(*group_cols, "node")
            .agg(F.max("target").alias("target"), F.min("step").alias("step"))
        )
        stride *= 2
