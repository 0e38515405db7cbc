"""Data quality checks for storage, where loads are append-only and foreign keys aren't enforced."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bestiary.model import LINK_TABLES, STORED_TABLES, StorageTable
from bestiary.operators.frames import union_all
from bestiary.plans.storage.tables import (
    COMMON_KEY,
    aggregate_per_table,
    with_common_key,
)
from bestiary.session import limit_task_size
from bestiary.sources.inputs import StoredTables, read_input
from bestiary.sources.scratch import materialize

# Maps each checked foreign key column to the entity table it references.
FOREIGN_KEYS = {
    "creature_id": "dim_creature",
    "generation_id": "dim_generation",
    "move_id": "dim_move",
    "type_id": "dim_type",
}

# Maps each link table to the flag column indicating whether a creature has a row in it.
LINK_FLAGS = {
    "creature_move": "has_moves",
    "creature_type": "has_types",
    "creature_stat": "has_stats",
    "creature_generation": "has_generation",
}


def orphan_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find creatures, moves, types and generations that are referenced by links but missing from storage.

    Returns one row per missing id, link table and column, with the number of ``links`` and their lowest surrogate
    key. Links and stored ids are aggregated together, so partial aggregation reduces a hot key to one row per task.
    """
    tables = StoredTables(spark, data_dir)

    def find_orphans(table: str, column: str) -> DataFrame:
        # Avoid an anti join: Spark may push it below the aggregation and sort all links for a hot key in one task.
        stored_ids = (
            tables[FOREIGN_KEYS[column]]
            .filter("id IS NOT NULL")
            .selectExpr("id AS missing_id", "true AS stored")
        )
        return (
            union_all(
                [
                    tables[table].selectExpr(
                        f"{column} AS missing_id", "id", "false AS stored"
                    ),
                    stored_ids,
                ]
            )
            .groupBy("missing_id")
            .agg(
                F.count("*").alias("links"),
                F.min("id").alias("first_link_id"),
                F.max("stored").alias("stored"),
            )
            .filter("NOT stored")
            .selectExpr(
                f"'{table}' AS table_name",
                f"'{column}' AS column_name",
                "* EXCEPT (stored)",
            )
        )

    references = [
        (table.name, column)
        for table in LINK_TABLES
        for column in table.columns
        if column in FOREIGN_KEYS
    ]
    with limit_task_size(
        spark, max(tables[table.name].count() for table in LINK_TABLES)
    ):
        return materialize(
            union_all(find_orphans(table, column) for table, column in references)
        )


def incomplete_creatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """List stored creatures that are excluded from marts because they lack moves, types, stats or a generation.

    One flag per link table indicates whether the creature has rows in it. Ids with multiple names use the minimum.
    """
    flags = list(LINK_FLAGS.values())
    flagged_links = union_all(
        read_input(spark, data_dir, table).selectExpr("creature_id", f"true AS {flag}")
        for table, flag in LINK_FLAGS.items()
    )
    creatures = read_input(spark, data_dir, "dim_creature").groupBy(
        F.col("id").alias("creature_id")
    )
    return (
        creatures.agg(F.min("name").alias("name"))
        .join(
            flagged_links.groupBy("creature_id").agg(
                *(F.max(flag).alias(flag) for flag in flags)
            ),
            "creature_id",
            "left",
        )
        .fillna(False, flags)
        .filter(f"NOT ({' AND '.join(flags)})")
    )


def storage_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the duplicates and conflicts that append-only loads have left in each stored table.

    The natural key is an entity's id or a link's two foreign keys. A key is counted as repeated if it has multiple
    rows, and as conflicting if those rows differ in name or stat value.
    """
    stored_tables = StoredTables(spark, data_dir)

    def aggregate_by_key(tables: Iterable[StorageTable]) -> DataFrame:
        keyed_dfs = (
            with_common_key(
                stored_tables[table.name], table, f"{table.columns[-1]} AS value"
            )
            for table in tables
        )
        grouped = union_all(keyed_dfs).groupBy(*COMMON_KEY)
        return grouped.agg(
            F.count("*").alias("copies"),
            F.expr("min(value) <> max(value) AS conflicting"),
        )

    return aggregate_per_table(
        aggregate_by_key(
            table for table in STORED_TABLES if not table.is_link
        ).unionByName(aggregate_by_key(LINK_TABLES)),
        STORED_TABLES,
        row_count="sum(copies)",
        key_count="count(*)",
        repeated_keys="count_if(copies > 1)",
        max_copies="max(copies)",
        conflicting_keys="count_if(conflicting)",
    )
