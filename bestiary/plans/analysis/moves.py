"""Move lift, frequency, centrality and co-occurrence, and creature similarity based on shared moves.

These jobs use the ids in the link tables without checking that the referenced entities exist.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bestiary.operators.components import connected_components
from bestiary.operators.cooccurrence import frequent_pairs
from bestiary.operators.joins import skew_join
from bestiary.operators.pagerank import bipartite_pagerank
from bestiary.operators.ranking import top_per_group
from bestiary.operators.set_similarity import similar_sets
from bestiary.plans.storage.current import deduplicate_links, collect_sets_per_creature
from bestiary.sources.inputs import StoredTables, read_input

# 2^14 registers give distinct counts a standard error of about 0.8 percent.
HLL_PRECISION = 14

# A frequent-items sketch of this size has an error below 0.05 percent of the row count, in any row order.
TRACKED_MOVES = 8192
SKETCH_MERGE_PARTITIONS = 64

# Minimum estimated frequency to report a move. Its margin from both 1 and 0.5 percent exceeds the sketch's error bound.
FREQUENCY_THRESHOLD = 0.0075


def _read_move_links(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "creature_move").select("creature_id", "move_id")


def typical_moves_by_type(
    spark: SparkSession, data_dir: str, places: int = 10, min_shared: int = 10
) -> DataFrame:
    """Find the moves most characteristic of each type, ranked by lift.

    The population is the creatures that have both a type and a move. ``lift`` is the fraction of a type's creatures
    that learn a move, divided by that of the population. A move needs ``min_shared`` learners within the type.
    """
    type_links = deduplicate_links(read_input(spark, data_dir, "creature_type"))
    # Flag each creature's lowest type id so that it is counted only once in the population.
    memberships = type_links.selectExpr(
        "*", "type_id = min(type_id) OVER (PARTITION BY creature_id) AS is_first"
    )
    move_links = _read_move_links(spark, data_dir)
    type_sizes = (
        memberships.join(
            move_links.select("creature_id").distinct(), "creature_id", "left_semi"
        )
        .groupBy("type_id")
        .agg(
            F.count("*").alias("members"),
            F.expr("sum(count_if(is_first)) OVER () AS population"),
        )
    )
    candidates = (
        skew_join(move_links.distinct(), memberships, ["creature_id"])
        .groupBy("type_id", "move_id")
        .agg(
            F.count("*").alias("shared"),
            F.expr("sum(count_if(is_first)) OVER (PARTITION BY move_id) AS learners"),
        )
        .filter(f"shared >= {min_shared}")
    )
    # 25 decimal places distinguish any two ratios of counts below three trillion; doubles lack the precision.
    learner_ratio = F.expr(
        "CAST(shared AS decimal(24, 11)) / CAST(learners AS decimal(13, 0))"
    )
    top_moves = top_per_group(
        candidates,
        ["type_id"],
        [learner_ratio.desc(), F.desc("shared"), "move_id"],
        places,
    )
    lift_sql = "double(shared) * population / (double(members) * learners) AS lift"
    return top_moves.join(type_sizes, "type_id").selectExpr(
        "type_id", "place", "move_id", "shared", lift_sql
    )


def move_pair_counts(
    spark: SparkSession, data_dir: str, min_shared: int = 10
) -> DataFrame:
    """Find all pairs of moves that at least ``min_shared`` creatures learn together.

    ``shared`` is the exact co-occurrence count, and ``jaccard`` divides it by the number of learners of either move.
    """
    pairs = frequent_pairs(
        _read_move_links(spark, data_dir).toDF("owner", "item"), min_shared
    )
    return pairs.selectExpr(
        "item_a AS move_a", "item_b AS move_b", "shared", "shared / either AS jaccard"
    )


def similar_move_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of creatures with near-duplicate move sets, such as varieties of one species.

    Only creatures with at least five moves are compared. ``similarity`` is the Jaccard similarity of the two
    move sets, and all pairs scoring at least 0.8 are returned.
    """
    pairs = similar_sets(
        _read_move_links(spark, data_dir).toDF("owner", "item"),
        Fraction(4, 5),
        min_size=5,
    )
    return pairs.toDF("creature_a", "creature_b", "similarity")


def rare_move_families(
    spark: SparkSession, data_dir: str, max_learners: int = 10
) -> DataFrame:
    """Group creatures into families: connected components linked by moves with at most ``max_learners`` learners.

    A family is identified by its smallest creature id, and a creature whose rare moves are unshared is a singleton.
    Each learner of a rare move gets an edge to the learner with the lowest id, which is enough to connect them all.
    """
    move_links = _read_move_links(spark, data_dir).distinct()
    rare_moves = (
        move_links.groupBy("move_id")
        .agg(
            F.count("*").alias("learners"), F.min("creature_id").alias("first_learner")
        )
        .filter(f"learners <= {max_learners}")
    )
    edges = skew_join(move_links, rare_moves, ["move_id"]).selectExpr(
        "creature_id AS a", "first_learner AS b"
    )
    families = connected_components(edges)
    return families.selectExpr(
        "node AS creature_id", "component AS family_id", "size AS family_size"
    )


def move_centrality(
    spark: SparkSession, data_dir: str, iterations: int = 10
) -> DataFrame:
    """Compute each move's PageRank in the bipartite graph of creatures and the moves they learn.

    Each distinct link is an undirected edge. The scores of all moves and creatures sum to 1.
    """
    scores = bipartite_pagerank(
        _read_move_links(spark, data_dir), "move_id", iterations
    )
    return scores.withColumnRenamed("degree", "learners")


def approx_move_variety(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct counts of moves, and of creatures with moves, for each type and generation.

    Creatures with the same sets of types and generations, both low-cardinality, share a pair of HyperLogLog
    sketches. Only the sketches are replicated to each combination, so every link is sketched once.
    """
    tables = StoredTables(spark, data_dir)
    creature_attributes = collect_sets_per_creature(
        tables["creature_type"].drop("id"), tables["creature_generation"].drop("id")
    )
    entities = ("creature", "move")
    return (
        skew_join(tables["creature_move"], creature_attributes, ["creature_id"])
        # Spark uses sort-based aggregation for many sketches, and a leading hash sorts far faster than arrays.
        .groupBy(F.xxhash64("type_ids", "generation_ids"), "type_ids", "generation_ids")
        .agg(
            *(
                F.hll_sketch_agg(f"{entity}_id", HLL_PRECISION).alias(entity)
                for entity in entities
            )
        )
        .withColumn("type_id", F.explode("type_ids"))
        .withColumn("generation_id", F.explode("generation_ids"))
        .groupBy("type_id", "generation_id")
        .agg(
            *(
                F.hll_sketch_estimate(F.hll_union_agg(entity)).alias(
                    f"approx_{entity}s"
                )
                for entity in entities
            )
        )
    )


def approx_frequent_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the move mart's hot keys: all moves with at least 1 percent of the links, and none below 0.5 percent.

    Every task sketches its own partition, so no links are shuffled. The sketches are merged in two stages.
    """
    partial_sketches = (
        _read_move_links(spark, data_dir)
        .selectExpr(
            "move_id", f"spark_partition_id() % {SKETCH_MERGE_PARTITIONS} AS merger"
        )
        .groupBy("merger")
        .agg(
            F.expr(f"approx_top_k_accumulate(move_id, {TRACKED_MOVES}) AS sketch"),
            F.count("*").alias("links"),
        )
    )
    # Group by a constant so that an empty table yields no rows; merging zero sketches would fail.
    merged_sketch = partial_sketches.groupBy(F.lit("all")).agg(
        F.expr(f"approx_top_k_combine(sketch, {TRACKED_MOVES}) AS sketch"),
        F.sum("links").alias("total_links"),
    )
    top_k_sql = f"approx_top_k_estimate(sketch, {int(1 / FREQUENCY_THRESHOLD)})"
    top_moves = merged_sketch.selectExpr(
        f"inline({top_k_sql}) AS (move_id, approx_links)", "total_links"
    )
    return top_moves.filter(f"approx_links >= {FREQUENCY_THRESHOLD} * total_links")
