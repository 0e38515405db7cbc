"""Exactly-once streaming loads from staging into storage.

Each load is an independent streaming query with its own offset in the feed, so a link may be stored
before the entities it references. Loads are append-only: a document that is staged twice is stored twice,
and deletes in staging are not propagated. Invalid rows go to their table's quarantine without blocking
other rows. A trigger that finds no new rows commits nothing.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bestiary.concurrency import run_concurrently
from bestiary.model import (
    CREATURE_GENERATION,
    CREATURE_MOVE,
    CREATURE_STAT,
    CREATURE_TYPE,
    ENTITY_TABLES,
    STORAGE_TABLES,
    STORED_TABLES,
    StorageTable,
)
from bestiary.operators.frames import union_all
from bestiary.plans.staging.feed import inserts
from bestiary.plans.storage.tables import (
    COMMON_KEY,
    Storage,
    aggregate_per_table,
    with_common_key,
)
from bestiary.sources.inputs import read_input, read_input_stream
from bestiary.sources.scratch import resolve_output_folder
from bestiary.streaming.consumers import Consumer, run_consumers


def build_storage_consumer(
    documents: DataFrame,
    storage: Storage,
    tables: Sequence[StorageTable],
    job_name: str,
) -> Consumer:
    """Build a consumer that loads a stream of staged ``documents`` into one link table or a set of entity tables."""
    for table in tables:
        storage.table(table).claim(job_name)
    return Consumer(
        documents, partial(storage.load, tables), storage.table(tables[0]).folder
    )


def build_feed_consumer(
    data_dir: str, storage: Storage, tables: Sequence[StorageTable], job_name: str
) -> Consumer:
    """Build a consumer for the documents in ``staged_docs`` using :func:`build_storage_consumer`."""
    feed = inserts(
        read_input_stream(storage.root.spark, data_dir, "staged_docs"),
        *(table.entity for table in tables),
    )
    return build_storage_consumer(
        feed.select("change_id", "entity", "data"), storage, tables, job_name
    )


def load_entities(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Load new staged documents into the five entity tables as typed id and name rows.

    A document needs an integer id and a string name, which is kept verbatim. One pass over the feed populates
    all five tables. The result has every loaded row with its ``change_id`` and ``entity``.
    """
    storage = Storage(resolve_output_folder(spark, output))
    run_consumers(
        [build_feed_consumer(data_dir, storage, ENTITY_TABLES, "load_entities")], every
    )
    return union_all(
        storage.table(table)
        .read()
        .selectExpr("change_id", f"'{table.entity}' AS entity", "id", "name")
        for table in ENTITY_TABLES
    )


def _load_links(
    table: StorageTable,
    spark: SparkSession,
    data_dir: str,
    output: str | None,
    every: str | None,
) -> DataFrame:
    """Load one link table and return its rows with their generated ``id``, source ``change_id`` and ``position``."""
    storage = Storage(resolve_output_folder(spark, output))
    run_consumers(
        [build_feed_consumer(data_dir, storage, [table], f"load_{table.name}s")], every
    )
    return (
        storage.table(table)
        .read()
        .select("change_id", "position", "id", *table.columns)
    )


def load_creature_moves(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Flatten new staged move documents into a link for each creature that learns the move.

    Each element of ``learned_by_creature`` produces a row if both its id and the document id are integers.
    """
    return _load_links(CREATURE_MOVE, spark, data_dir, output, every)


def load_creature_types(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Flatten new staged type documents into a link for each creature of the type.

    Each element of ``creature`` produces a row if both its creature id and the document id are integers.
    Links are skewed toward a few types, so they are never grouped by type, and very large arrays are split
    across tasks.
    """
    return _load_links(CREATURE_TYPE, spark, data_dir, output, every)


def load_creature_stats(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Flatten new staged creature documents into a row for each stat, with its value.

    Each element of ``stats`` produces a row if both ids are integers and its ``base_stat`` is a 32-bit integer.
    """
    return _load_links(CREATURE_STAT, spark, data_dir, output, every)


def load_creature_generations(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Link every variety in new staged species documents to its species' generation.

    Each element of ``varieties`` produces a row if both its creature id and the generation id are integers.
    The species' own id and name aren't stored.
    """
    return _load_links(CREATURE_GENERATION, spark, data_dir, output, every)


def refresh_storage(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Seed storage with copies of the stored tables, run nine independent loads, and report each table's growth.

    The report has one row per table with its initial, added, rejected and final row counts, and its number
    of distinct entity or link keys. Pass ``every="5 minutes"`` to keep the loads running.
    """
    storage = Storage(resolve_output_folder(spark, output))
    consumers = [
        build_feed_consumer(data_dir, storage, [table], "refresh_storage")
        for table in STORAGE_TABLES
    ]
    seed_tasks = [
        partial(storage.seed, table, read_input(spark, data_dir, table.name))
        for table in STORED_TABLES
    ]
    run_concurrently(spark, seed_tasks)
    run_consumers(consumers, every)
    return _summarize_table_growth(storage)


def _summarize_table_growth(storage: Storage) -> DataFrame:
    """Compute row counts for all tables in one aggregation. Rows with a null ``change_id`` are seed rows."""
    rows = union_all(
        with_common_key(storage.table(table).read(), table, "change_id")
        for table in STORAGE_TABLES
    )
    key_counts = rows.groupBy(*COMMON_KEY).agg(
        F.count("*").alias("held"), F.count("change_id").alias("added")
    )
    rejects = (
        with_common_key(storage.table(table).quarantine.read(), table, "reason")
        for table in STORAGE_TABLES
    )
    return aggregate_per_table(
        key_counts.unionByName(union_all(rejects), allowMissingColumns=True),
        STORAGE_TABLES,
        rows_before="sum(held - added)",
        rows_added="sum(added)",
        rows_rejected="count(reason)",
        rows_after="sum(held)",
        distinct_keys="count(held)",
    )
