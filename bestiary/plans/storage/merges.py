"""Merge staging into storage, as an alternative to append-only loads that accumulate duplicates.

Each job works on its own copy of a table under ``merged_storage``, initialized from the stored table. The result
is published as a new snapshot, so an interrupted run leaves the previous snapshot intact. A merge with no changes
publishes no new snapshot.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bestiary.concurrency import run_concurrently
from bestiary.functions.json_values import parse_integer
from bestiary.model import CREATURE_MOVE, CREATURE_STAT, ENTITY_TABLES, StorageTable
from bestiary.operators.frames import union_all
from bestiary.operators.joins import skew_join
from bestiary.operators.keys import next_free_key, with_unique_keys
from bestiary.operators.parsing import with_parsed_json
from bestiary.operators.ranking import latest_per_key
from bestiary.plans.staging.feed import (
    VERSION_ORDER,
    build_document_schema,
    invalid,
    offered_rows,
    read_inserts,
    filter_valid,
    with_id_and_name,
)
from bestiary.sources.folders import Folder
from bestiary.sources.inputs import StoredTables, read_input
from bestiary.sources.scratch import (
    materialize,
    materialize_and_measure,
    resolve_output_folder,
)
from bestiary.sources.tables import SnapshotTable

_ACTION = "CASE WHEN stored IS NULL THEN 'inserted' WHEN staged <> stored THEN 'updated' ELSE 'unchanged' END AS action"


def get_merge_target(root: Folder, table: StorageTable) -> SnapshotTable:
    """Return the copy of a storage table under ``root`` that merges write to."""
    return SnapshotTable(root / f"merged_storage/{table.name}")


def _publish_changes(table: SnapshotTable, rows: DataFrame, changes: int) -> None:
    if changes or not table.batches():
        table.publish(rows)


def upsert_entities(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert staged documents into the entity tables, leaving exactly one current name per id.

    The name comes from the latest valid document, and invalid documents are quarantined. If an id has multiple
    stored names, the minimum is treated as the existing value. Returns every id with its merge action:
    ``inserted``, ``updated`` or ``unchanged``.
    """
    root = resolve_output_folder(spark, output)
    stored_tables = StoredTables(spark, data_dir)
    targets = {table.entity: get_merge_target(root, table) for table in ENTITY_TABLES}
    stored = union_all(
        targets[table.entity]
        .read_or(stored_tables[table.name])
        .withColumn("entity", F.lit(table.entity))
        for table in ENTITY_TABLES
    )
    documents = materialize(
        with_id_and_name(read_inserts(spark, data_dir, *targets)).withColumn(
            "data", F.expr("nvl2(reason, data, NULL)")
        )
    )
    merge_key = ["entity", "id"]
    staged = (
        filter_valid(documents)
        .groupBy(*merge_key)
        .agg(F.max_by("name", F.struct(*VERSION_ORDER)).alias("staged"))
    )
    merged, change_counts = materialize_and_measure(
        stored.groupBy(*merge_key)
        .agg(F.min("name").alias("stored"))
        .join(staged, merge_key, "full")
        .selectExpr(*merge_key, "coalesce(staged, stored) AS name", _ACTION),
        **{
            entity: f"count_if(entity = '{entity}' AND action <> 'unchanged')"
            for entity in targets
        },
    )
    write_tasks = [
        partial(
            _publish_changes,
            target,
            merged.filter(f"entity = '{entity}'").select("id", "name"),
            change_counts[entity],
        )
        for entity, target in targets.items()
    ]
    quarantine_task = partial(
        SnapshotTable(root / "quarantine/merged_entities").publish, invalid(documents)
    )
    run_concurrently(spark, [*write_tasks, quarantine_task])
    return merged


def merge_creature_stats(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert staged stat values into ``creature_stat``, so that a reloaded creature's stats aren't double-counted.

    Each stat takes its latest valid value, and invalid values are quarantined. Existing rows keep their surrogate
    keys, and stats missing from a newer document are retained. Returns each creature's stats with their old and
    new values and merge action: ``inserted``, ``updated`` or ``unchanged``.
    """
    root = resolve_output_folder(spark, output)
    target = get_merge_target(root, CREATURE_STAT)
    merge_key = CREATURE_STAT.natural_key
    stored = target.read_or(read_input(spark, data_dir, CREATURE_STAT.name))
    documents = read_inserts(spark, data_dir, CREATURE_STAT.entity).select(
        "entity", "data", *VERSION_ORDER
    )
    staged = materialize(
        offered_rows(documents, CREATURE_STAT).drop("entity", "table_name")
    )
    latest_value = F.max_by("base_stat", F.struct(*VERSION_ORDER, "position")).alias(
        "staged"
    )
    merged, metrics = materialize_and_measure(
        stored.groupBy(*merge_key)
        .agg(F.max("id").alias("id"), F.max_by("base_stat", "id").alias("stored"))
        .join(
            filter_valid(staged).groupBy(*merge_key).agg(latest_value),
            merge_key,
            "full",
        )
        .selectExpr(
            "id",
            *merge_key,
            "coalesce(staged, stored) AS base_stat",
            "stored AS old_base_stat",
            _ACTION,
        ),
        changes="count_if(action <> 'unchanged')",
        free_key="coalesce(max(id), 0) + 1",
    )
    inserted = with_unique_keys(
        merged.filter("id IS NULL"), metrics["free_key"], source=merged
    )
    snapshot = (
        merged.filter("id IS NOT NULL")
        .unionByName(inserted)
        .select("id", *CREATURE_STAT.columns)
    )
    quarantine_task = partial(
        SnapshotTable(root / "quarantine/merged_stats").publish, invalid(staged)
    )
    run_concurrently(
        spark,
        [
            partial(_publish_changes, target, snapshot, metrics["changes"]),
            quarantine_task,
        ],
    )
    return merged.drop("id")


def sync_creature_moves(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Replace each restaged move's stored links with those in its latest document, and return the differences.

    Only documents with an integer id and a ``learned_by_creature`` array are used; an empty array removes all of
    a move's links. Retained links keep their surrogate keys, and moves without a document are unchanged. Returns
    each link that was ``added`` or ``removed``.
    """
    target = get_merge_target(resolve_output_folder(spark, output), CREATURE_MOVE)
    stored = target.read_or(read_input(spark, data_dir, CREATURE_MOVE.name))
    documents = (
        with_parsed_json(
            read_inserts(spark, data_dir, CREATURE_MOVE.entity),
            "data",
            build_document_schema(CREATURE_MOVE),
        )
        .filter(
            f"{parse_integer('doc.id')} IS NOT NULL AND doc.learned_by_creature IS NOT NULL"
        )
        .selectExpr(
            f"{parse_integer('doc.id')} AS move_id",
            f"transform(doc.learned_by_creature, learner -> {parse_integer('learner.id')}) AS learners",
            *VERSION_ORDER,
        )
    )
    latest_moves, next_key = run_concurrently(
        spark,
        [
            partial(materialize, latest_per_key(documents, ["move_id"], VERSION_ORDER)),
            partial(next_free_key, stored),
        ],
    )
    merge_key = ["move_id", "creature_id"]
    staged_links = latest_moves.selectExpr(
        "move_id", "explode(learners) AS creature_id", "true AS wanted"
    )
    existing_links = skew_join(
        stored, latest_moves, ["move_id"], "left_semi"
    ).selectExpr(*merge_key, "false AS wanted")
    differences, metrics = materialize_and_measure(
        staged_links.filter("creature_id IS NOT NULL")
        .unionByName(existing_links)
        .groupBy(*merge_key)
        .agg(
            F.expr(
                "CASE WHEN every(wanted) THEN 'added' WHEN NOT any(wanted) THEN 'removed' END AS action"
            )
        )
        .filter("action IS NOT NULL"),
        changes="count(*)",
    )
    retained_links = skew_join(
        stored, differences.filter("action = 'removed'"), merge_key, "left_anti"
    )
    added_links = with_unique_keys(
        differences.filter("action = 'added'").select(*merge_key),
        next_key,
        source=differences,
    )
    _publish_changes(
        target,
        retained_links.unionByName(added_links).select(*stored.columns),
        metrics["changes"],
    )
    return differences


def deduplicate_creature_moves(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish ``creature_move`` as ``deduplicated/creature_move``, removing the duplicates left by reloads.

    Each link keeps its lowest surrogate key, and ``copies`` holds its original row count.
    """
    links = read_input(spark, data_dir, CREATURE_MOVE.name).groupBy(
        *CREATURE_MOVE.natural_key
    )
    target = SnapshotTable(
        resolve_output_folder(spark, output) / f"deduplicated/{CREATURE_MOVE.name}"
    )
    return target.publish(
        links.agg(F.min("id").alias("id"), F.count("*").alias("copies"))
    )
