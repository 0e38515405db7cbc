"""Streaming monitors for the staging feed: volume, duplicate documents and early-arriving links."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bestiary.concurrency import run_concurrently
from bestiary.functions.fingerprints import json_fingerprint
from bestiary.functions.times import floor_minutes
from bestiary.model import CREATURE_MOVE, DIM_CREATURE, LOAD_INTERVAL_MINUTES
from bestiary.operators.frames import repartition_micro_batch, union_all
from bestiary.operators.joins import filter_to_scope, skew_join
from bestiary.plans.staging.feed import (
    inserts,
    offered_rows,
    filter_valid,
    with_id_and_name,
)
from bestiary.sources.folders import Folder
from bestiary.sources.inputs import read_input, read_input_stream
from bestiary.sources.scratch import materialize, resolve_output_folder
from bestiary.sources.tables import AppendTable, BucketedTable, UpsertTable
from bestiary.streaming.consumers import Consumer, run_consumers
from bestiary.streaming.regrouping import IncrementalAggregateTable

_INTERVAL_KEY = ["interval_start", "entity"]


def _count_changes_per_file(changes: DataFrame) -> DataFrame:
    return changes.groupBy(*_INTERVAL_KEY, "filename").agg(
        F.expr("count_if(change_type = 'INSERT') AS inserts"),
        F.expr("count_if(change_type = 'DELETE') AS deletes"),
    )


def _aggregate_volume(files: DataFrame) -> DataFrame:
    return files.groupBy(*_INTERVAL_KEY).agg(
        F.sum("inserts").alias("inserts"),
        F.sum("deletes").alias("deletes"),
        F.expr("count(DISTINCT if(inserts > 0, filename, NULL)) AS files"),
    )


def stream_staging_volume(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Count inserts, deletes and files per staging table and five-minute load interval.

    Rows are assigned to intervals by load time. A file is counted in every interval in which it has inserts.
    The counts are written to ``metrics/staging_volume``.
    """
    root = resolve_output_folder(spark, output)
    counts_schema = (
        "entity string, interval_start timestamp_ntz, inserts bigint, deletes bigint"
    )
    volume_table = IncrementalAggregateTable(
        facts=BucketedTable(
            root / "state/changes_per_file",
            f"{counts_schema}, filename string",
            "interval_start",
        ),
        summarize=_count_changes_per_file,
        derive=_aggregate_volume,
        result=UpsertTable(
            root / "metrics/staging_volume",
            f"{counts_schema}, files bigint",
            _INTERVAL_KEY,
        ),
    )
    changes_df = read_input_stream(spark, data_dir, "staged_docs").selectExpr(
        "entity",
        f"{floor_minutes('amnd_date', LOAD_INTERVAL_MINUTES)} AS interval_start",
        "change_type",
        "filename",
    )
    return volume_table.follow(changes_df, every)


class DistinctDocuments:
    """Maintain deduplicated documents and an index of each one's first change id and occurrence count.

    Documents are compared by fingerprint, and duplicates within a batch are pre-aggregated before the shuffle.
    """

    KEY = ("doc_id", "entity", "fingerprint")

    def __init__(self, root: Folder):
        key_schema = "doc_id bigint, entity string, fingerprint binary"
        self.documents = AppendTable(
            root / "distinct_documents", f"{key_schema}, data string"
        )
        self.index = UpsertTable(
            root / "document_copies",
            f"{key_schema}, change_id bigint, copies bigint",
            self.KEY,
        )

    def update(self, documents_df: DataFrame, batch_id: int) -> None:
        deduplicated_df = materialize(
            with_id_and_name(repartition_micro_batch(documents_df))
            .filter("id IS NOT NULL")
            .withColumns(
                {"doc_id": F.col("id"), "fingerprint": F.expr(json_fingerprint("data"))}
            )
            .groupBy(*self.KEY)
            .agg(
                F.min("change_id").alias("change_id"),
                F.count("*").alias("copies"),
                F.min_by("data", "change_id").alias("data"),
            )
        )
        existing_df = self.index.read(
            before=batch_id, scope=deduplicated_df.select(*self.KEY)
        )
        writes = [
            partial(
                self.documents.append,
                deduplicated_df.join(existing_df, list(self.KEY), "left_anti"),
                batch_id,
            ),
            partial(
                self.index.accumulate,
                deduplicated_df,
                batch_id,
                merge={"change_id": "min", "copies": "sum"},
            ),
        ]
        run_concurrently(documents_df.sparkSession, writes)


def stream_distinct_documents(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Deduplicate restaged documents, regardless of their JSON formatting or how late they arrive.

    Two documents of an entity are duplicates if they are equal as JSON values, ignoring key order, whitespace,
    escapes and number formatting. Each is written once to ``distinct_documents``. The result has the lowest
    ``change_id`` and the number of ``copies`` of each document. Documents without an integer id are excluded.
    """
    deduplicator = DistinctDocuments(resolve_output_folder(spark, output))
    documents_df = inserts(read_input_stream(spark, data_dir, "staged_docs")).select(
        "change_id", "entity", "data"
    )
    run_consumers(
        [Consumer(documents_df, deduplicator.update, deduplicator.index.folder)], every
    )
    return deduplicator.index.read().select("change_id", "entity", "doc_id", "copies")


class EarlyArrivingLinks:
    """Track move links to creatures not in storage: ``pending`` until the creature is staged, then ``released``.

    Late data can lower ``linked_at`` or ``creature_at``, so link status is recomputed for every creature in a batch.
    """

    LINK = ("creature_id", "move_id")
    STATUS = "CASE WHEN creature_at IS NULL THEN 'pending' WHEN creature_at > linked_at THEN 'waited' ELSE 'ready' END"

    def __init__(self, root: Folder, dim_creature: DataFrame):
        link_schema = "move_id bigint, creature_id bigint, linked_at timestamp_ntz, creature_at timestamp_ntz, status string"
        arrival_schema = "creature_id bigint, creature_at timestamp_ntz"
        self.pending = UpsertTable(root / "pending_links", link_schema, self.LINK)
        self.released = UpsertTable(root / "released_links", link_schema, self.LINK)
        self.arrivals = UpsertTable(
            root / "state/creature_arrivals", arrival_schema, ["creature_id"]
        )
        self._stored = dim_creature.selectExpr("id AS creature_id")

    def update(self, documents_df: DataFrame, batch_id: int) -> None:
        incoming_df = materialize(self._of_unstored_creatures(documents_df, batch_id))
        creature_ids_df = incoming_df.select("creature_id")
        creatures_df = incoming_df.filter("move_id IS NULL").withColumnRenamed(
            "amnd_date", "creature_at"
        )
        self.arrivals.accumulate(creatures_df, batch_id, merge={"creature_at": "min"})

        existing_dfs = [
            table.read(before=batch_id, scope=creature_ids_df)
            for table in (self.pending, self.released)
        ]
        links_df = (
            union_all(
                [
                    incoming_df.filter("move_id IS NOT NULL").withColumnRenamed(
                        "amnd_date", "linked_at"
                    ),
                    *existing_dfs,
                ]
            )
            .groupBy(*self.LINK)
            .agg(F.min("linked_at").alias("linked_at"))
        )
        joined_df = skew_join(
            links_df, self.arrivals.read(scope=creature_ids_df), ["creature_id"], "left"
        )
        updated_df = materialize(joined_df.withColumn("status", F.expr(self.STATUS)))
        upsert_released = partial(
            self.released.upsert, updated_df.filter("status <> 'pending'"), batch_id
        )
        replace_pending = partial(
            self.pending.replace,
            creature_ids_df,
            updated_df.filter("status = 'pending'"),
            batch_id,
        )
        run_concurrently(documents_df.sparkSession, [upsert_released, replace_pending])

    def _of_unstored_creatures(
        self, documents_df: DataFrame, batch_id: int
    ) -> DataFrame:
        """Return the batch's link rows and creature rows (null ``move_id``) for creatures not in storage."""
        valid_df = filter_valid(
            offered_rows(
                repartition_micro_batch(documents_df), CREATURE_MOVE, DIM_CREATURE
            )
        )
        valid_df = valid_df.selectExpr(
            "coalesce(creature_id, id) AS creature_id", "move_id", "amnd_date"
        )
        stored_df = self._stored
        if batch_id > 1:
            # After the initial backlog, batches are small relative to storage, so pre-filter it to avoid a full shuffle.
            valid_df = materialize(valid_df)
            stored_df = filter_to_scope(stored_df, valid_df.select("creature_id"))
        return skew_join(valid_df, stored_df.distinct(), ["creature_id"], "left_anti")


def stream_early_links(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Buffer move links whose creature hasn't been loaded yet, and release them when its document arrives.

    Only creatures missing from storage are tracked. A link stays ``pending``, with no timeout, until its creature
    is staged. It then becomes ``waited`` if the creature was first loaded after the link, and ``ready`` otherwise.
    """
    link_tracker = EarlyArrivingLinks(
        resolve_output_folder(spark, output),
        read_input(spark, data_dir, DIM_CREATURE.name),
    )
    feed_df = inserts(
        read_input_stream(spark, data_dir, "staged_docs"), "creature", "move"
    )
    run_consumers(
        [
            Consumer(
                feed_df.select("entity", "data", "amnd_date"),
                link_tracker.update,
                link_tracker.pending.folder,
            )
        ],
        every,
    )
    return link_tracker.released.read().unionByName(link_tracker.pending.read())
