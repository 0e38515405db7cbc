"""Distinct creature counts, which are not inflated by duplicate rows from reloads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bestiary.operators.frames import union_all
from bestiary.operators.gaps import with_adjacent_differences
from bestiary.operators.grid import zero_fill_grid
from bestiary.operators.joins import skew_join
from bestiary.plans.marts.views import Marts
from bestiary.plans.storage.current import (
    Tables,
    deduplicate_links,
    resolve_link_names,
    collect_sets_per_creature,
)
from bestiary.session import limit_task_size, estimate_task_count
from bestiary.sources.inputs import StoredTables
from bestiary.sources.scratch import materialize

_ROSTER_KEY = ["merged", "roster"]


def count_by_type_and_generation_sets(tables: Tables) -> DataFrame:
    """Return the ``creature_count`` of stored creatures, grouped by their ``types`` and ``generations`` name sets.

    Creatures with no type or no generation are excluded.
    """
    creature_ids = tables["dim_creature"].selectExpr("id AS creature_id").distinct()
    return (
        collect_sets_per_creature(
            resolve_link_names(tables, "type"), resolve_link_names(tables, "generation")
        )
        .filter("size(types) > 0 AND size(generations) > 0")
        .join(creature_ids, "creature_id", "left_semi")
        .groupBy("types", "generations")
        .agg(F.count("*").alias("creature_count"))
    )


def build_move_rosters(tables: Tables) -> tuple[DataFrame, DataFrame]:
    """Return the ``(merged, roster)`` join key of each ``move_name``, and the distinct learners for each key.

    A name with one id uses that id as its ``roster``, so links stay narrow and aren't duplicated for the id's other
    names. Only the few names with multiple ids get a surrogate key, flagged as ``merged``.
    """
    moves = tables["dim_move"].selectExpr("id AS move_id", "name AS move_name")
    name_keys = materialize(
        moves.groupBy("move_name")
        .agg(
            F.min("move_id").alias("move_id"),
            F.expr("min(move_id) < max(move_id) AS merged"),
        )
        .selectExpr(
            "move_name",
            "merged",
            "if(merged, monotonically_increasing_id(), move_id) AS roster",
        )
    )
    merged_ids = (
        skew_join(moves, name_keys.filter("merged"), ["move_name"])
        .select("move_id", *_ROSTER_KEY)
        .distinct()
    )
    links = tables["creature_move"]
    learner_dfs = [
        links.selectExpr("creature_id", "false AS merged", "move_id AS roster"),
        skew_join(links, materialize(merged_ids), ["move_id"]).select(
            "creature_id", *_ROSTER_KEY
        ),
    ]
    return name_keys, union_all(learner_dfs).distinct()


def move_counts_deduplicated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct stored creatures that learn each move, and report how much the move mart overcounts.

    ``mart_count`` is the mart's count, which includes duplicates from reloads and links to unknown creatures.
    ``inflation`` is ``mart_count`` minus ``creature_count``.
    """
    tables = StoredTables(spark, data_dir)
    creature_ids = tables["dim_creature"].selectExpr("id AS creature_id").distinct()
    with limit_task_size(spark, tables["creature_move"].count()):
        name_keys, learners = build_move_rosters(tables)
        counts = materialize(
            skew_join(learners, creature_ids, ["creature_id"], "left_semi")
            .groupBy(*_ROSTER_KEY)
            .count()
        )
    return (
        Marts(tables)
        .move_counts.toDF("move_name", "mart_count")
        .join(skew_join(name_keys, counts, _ROSTER_KEY), "move_name", "left")
        .selectExpr("move_name", "mart_count", "coalesce(count, 0) AS creature_count")
        .selectExpr("*", "mart_count - creature_count AS inflation")
    )


def type_generation_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct creatures by type and generation, with distinct subtotals and a grand total.

    ``level`` is ``cell``, ``type`` or ``generation`` (the subtotals), or ``total``. A creature with two types
    appears in two cells, so a subtotal may be less than the sum of its cells. Empty cells are omitted.
    """
    level_sql = "nvl2(type, nvl2(generation, 'cell', 'type'), nvl2(generation, 'generation', 'total'))"
    # Count each group once more under a null type and a null generation to produce the subtotals and total.
    counts = (
        count_by_type_and_generation_sets(StoredTables(spark, data_dir))
        .selectExpr("*", "explode(array_append(types, NULL)) AS type")
        .selectExpr("*", "explode(array_append(generations, NULL)) AS generation")
        .withColumn("level", F.expr(level_sql))
    )
    # Emit the grand total row even if no creature qualifies.
    return (
        union_all([counts, spark.sql("SELECT 'total' AS level, 0L AS creature_count")])
        .groupBy("level", "type", "generation")
        .agg(F.sum("creature_count").alias("creature_count"))
    )


def move_generation_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the learners of every move in every generation, zero-filling empty combinations.

    Moves and generations are grouped by name. A creature need not exist in ``dim_creature``, and one in two
    generations is counted in both.
    """
    tables = StoredTables(spark, data_dir)
    with limit_task_size(spark, tables["creature_move"].count()):
        name_keys, learners = build_move_rosters(tables)
        learner_generations = skew_join(
            learners,
            resolve_link_names(tables, "generation").distinct(),
            ["creature_id"],
        )
        counts = learner_generations.groupBy(*_ROSTER_KEY, "generation").agg(
            F.count("*").alias("creature_count")
        )
        counts_by_name = materialize(
            skew_join(name_keys, counts, _ROSTER_KEY).drop(*_ROSTER_KEY)
        )
    generations = tables["dim_generation"].selectExpr("name AS generation").distinct()
    num_tasks = estimate_task_count(spark, name_keys.count() * generations.count())
    return zero_fill_grid(
        counts_by_name,
        name_keys.select("move_name"),
        generations,
        "creature_count",
        tasks=num_tasks,
    )


def move_gaps_by_generation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each move's learners per generation, with the differences from the previous and next counts.

    Moves and generations are grouped by id, even if missing from their dimension tables. Each generation's moves are
    ordered by count, then id. The first has no previous difference and the last has no next difference.
    """
    tables = StoredTables(spark, data_dir)
    moves = deduplicate_links(tables["creature_move"])
    generations = deduplicate_links(tables["creature_generation"])
    learners = skew_join(moves, generations, ["creature_id"])
    counts = learners.groupBy("generation_id", "move_id").agg(
        F.count("*").alias("creature_count")
    )
    return with_adjacent_differences(
        counts, "creature_count", "move_id", ["generation_id"]
    )


def type_pair_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the creatures that have both types of each type pair, zero-filling pairs that never co-occur.

    Creatures are pre-aggregated by their set of type names, which the fixed vocabulary keeps small. Pairs
    are then exploded from the few distinct sets rather than from every creature.
    """
    tables = StoredTables(spark, data_dir)
    creatures = collect_sets_per_creature(resolve_link_names(tables, "type"))
    type_sets = creatures.groupBy("types").agg(F.count("*").alias("creature_count"))
    pairs = type_sets.selectExpr("*", "explode(types) AS type_a").selectExpr(
        "*", "explode(types) AS type_b"
    )
    axes = (
        tables["dim_type"].selectExpr(f"name AS {alias}")
        for alias in ("type_a", "type_b")
    )
    return zero_fill_grid(pairs, *axes, "creature_count").filter("type_a < type_b")
