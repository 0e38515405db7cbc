"""PageRank on an undirected bipartite graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bestiary.concurrency import run_concurrently
from bestiary.operators.joins import skew_join
from bestiary.sources.scratch import materialize, materialize_and_measure

# Adjacency lists are split into chunks of about this size, so a high-degree node is distributed across tasks.
CHUNK_NEIGHBOURS = 4096

# Iterations between score checkpoints, which bounds the recomputation after an executor is lost.
CHECKPOINT_INTERVAL = 5


def bipartite_pagerank(
    edges: DataFrame,
    node_col: str,
    iterations: int,
    damping: float = 0.85,
    chunk_size: int = CHUNK_NEIGHBOURS,
) -> DataFrame:
    """Return the ``degree`` and PageRank ``score`` of each node in ``node_col`` of the two-column ``edges``.

    Scores start uniform and are updated synchronously. A node's score then depends only on the other side's
    scores from the previous iteration, so each iteration needs to compute just one of the sides.
    """
    spark = edges.sparkSession
    edges = materialize(edges.distinct())
    other_col = next(column for column in edges.columns if column != node_col)
    adjacency_by_side = run_concurrently(
        spark,
        [
            lambda: _build_adjacency(
                edges.selectExpr(f"{node_col} AS node", f"{other_col} AS neighbour"),
                chunk_size,
            ),
            lambda: _build_adjacency(
                edges.selectExpr(f"{other_col} AS node", f"{node_col} AS neighbour"),
                chunk_size,
            ),
        ],
    )
    uniform_score = 1 / max(sum(num_nodes for _, num_nodes in adjacency_by_side), 1)

    scores = (
        adjacency_by_side[iterations % 2][0]
        .select("node", "degree")
        .distinct()
        .withColumn("score", F.lit(uniform_score))
    )
    for remaining in range(iterations, 0, -1):
        chunks_sql = f"explode(sequence(0L, (degree - 1) DIV {chunk_size})) AS chunk"
        contributions = scores.selectExpr("node", chunks_sql, "score / degree AS share")
        scores = (
            adjacency_by_side[remaining % 2][0]
            .join(contributions, ["node", "chunk"])
            .selectExpr("explode(neighbours) AS node", "share")
            .groupBy("node")
            .agg(
                F.count("*").alias("degree"),
                (F.sum("share") * damping + (1 - damping) * uniform_score).alias(
                    "score"
                ),
            )
        )
        if remaining > 1 and (remaining - 1) % CHECKPOINT_INTERVAL == 0:
            scores = materialize(scores)
    return scores.withColumnRenamed("node", node_col)


def _build_adjacency(edges: DataFrame, chunk_size: int) -> tuple[DataFrame, int]:
    """Return one side's chunked adjacency lists with each node's degree, and its node count."""
    degrees = edges.groupBy("node").agg(F.count("*").alias("degree"))
    # Count all non-hub nodes under a null key, so the materialized result is small and Spark knows its size.
    hubs, metrics = materialize_and_measure(
        degrees.groupBy(F.expr(f"if(degree > {chunk_size}, node, NULL) AS node")).agg(
            F.max("degree").alias("degree"), F.count("*").alias("nodes")
        ),
        nodes="coalesce(sum(nodes), 0)",
    )
    chunks = (
        skew_join(edges, hubs, ["node"], "left")
        .groupBy(
            "node",
            F.expr(
                f"coalesce(pmod(xxhash64(neighbour), ceil(degree / {chunk_size})), 0) AS chunk"
            ),
        )
        .agg(
            F.collect_list("neighbour").alias("neighbours"),
            F.expr("coalesce(max(degree), count(*)) AS degree"),
        )
    )
    return materialize(chunks), metrics["nodes"]
