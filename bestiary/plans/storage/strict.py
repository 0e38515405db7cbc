"""Load staged data in all-or-nothing five-minute batches per table, and retry failed batches after repairs.

Each run first commits the candidate rows from new changes and repairs to a write-ahead journal. All other writes are
derived from that journal batch and the rows of previously failed batches, so a restart writes only what is missing.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bestiary.concurrency import run_concurrently
from bestiary.functions.times import floor_minutes
from bestiary.model import LOAD_INTERVAL_MINUTES, STORAGE_TABLES
from bestiary.operators.frames import create_local_df, repartition_small_scan, union_all
from bestiary.operators.joins import skew_join
from bestiary.operators.ordering import max_group_size, with_ordered_columns
from bestiary.operators.parsing import with_parsed_json
from bestiary.operators.ranking import latest_per_key
from bestiary.plans.staging.feed import to_common_schema, inserts, offered_rows
from bestiary.plans.storage.tables import Storage
from bestiary.sources.folders import Folder
from bestiary.sources.inputs import read_input
from bestiary.sources.scratch import (
    materialize,
    materialize_and_measure,
    resolve_output_folder,
)
from bestiary.sources.tables import AppendTable, Journal, SnapshotTable

BATCH_KEY = ["table_name", "batch_start"]
_DOCUMENT_KEY = [*BATCH_KEY, "change_id"]
_OUTCOME_COLUMNS = ["retries", "repair_id", "offered_rows", "violations"]


class StrictLoads:
    """Manage the ``storage`` tables, ``failed`` batch rows and ``attempts`` log under ``root``.

    A row with a null ``position`` is a marker recording that a document belongs to a batch. Without it, a document
    with an empty array would not be tracked. Loaded batches are immutable, so a late-arriving change starts a new
    batch if its interval has already been loaded.
    """

    def __init__(self, root: Folder):
        batch_key_schema = "table_name string, batch_start timestamp_ntz"
        self.storage = Storage(root)
        self.failed = SnapshotTable(root / "failed_batches")
        self.attempts = AppendTable(
            root / "batch_log",
            f"""{batch_key_schema}, attempt bigint, failed_first boolean, retries bigint, repair_id bigint, offered_rows bigint,
                violations bigint, loaded_rows bigint""",
        )
        self._offers = Journal(
            root / "state/offered_rows",
            f"""{batch_key_schema}, change_id bigint, repair_id bigint, position int, ref_id bigint, creature_id bigint,
                name string, base_stat int, reason string""",
        )

    def run(self, change_feed: DataFrame, repairs: DataFrame | None = None) -> None:
        """Attempt to load batches with new changes, then retry failed batches after each new repair."""
        for table in STORAGE_TABLES:
            self.storage.table(table).claim("strict_loads")
        self._offers.carry_out(self._attempt)
        self._offers.append(
            self._new_offers(change_feed, repairs), self._offers.next_batch()
        )
        self._offers.carry_out(self._attempt)

    def _new_offers(
        self, change_feed: DataFrame, repairs: DataFrame | None
    ) -> DataFrame:
        processed = self._offers.read().filter("position IS NULL")
        batch_start_sql = (
            f"{floor_minutes('amnd_date', LOAD_INTERVAL_MINUTES)} AS batch_start"
        )
        changes = inserts(change_feed).selectExpr(
            "change_id", "entity", "data", batch_start_sql
        )
        documents = repartition_small_scan(changes).join(
            processed, "change_id", "left_anti"
        )
        if repairs is not None:
            new_repairs = (
                repairs.select("repair_id", "change_id", "data")
                .distinct()
                .join(processed, "repair_id", "left_anti")
            )
            parseable = (
                with_parsed_json(new_repairs, "data", "struct<>")
                .filter("doc IS NOT NULL")
                .drop("doc")
            )
            documents = union_all(
                [
                    documents,
                    materialize(
                        skew_join(parseable, changes.drop("data"), ["change_id"])
                    ),
                ]
            )
        entity_table_pairs = [(table.entity, table.name) for table in STORAGE_TABLES]
        table_lookup = F.broadcast(
            create_local_df(
                change_feed.sparkSession,
                entity_table_pairs,
                "entity string, table_name string",
            )
        )
        document_markers = documents.drop("data")
        candidates = to_common_schema(
            offered_rows(documents, *STORAGE_TABLES),
            *document_markers.columns,
            "reason",
        )
        return union_all([candidates, document_markers.join(table_lookup, "entity")])

    def _attempt(self, candidates: DataFrame, attempt_id: int) -> None:
        rows = candidates.unionByName(
            self.failed.read_or(candidates.limit(0), before=attempt_id)
        )
        attempts = materialize(
            rows.filter("repair_id IS NULL")
            .groupBy(*BATCH_KEY, "repair_id")
            .agg(*_sizes())
        )
        attempts = attempts.selectExpr("*", "0L AS retries")
        initially_failed_rows = skew_join(
            rows, attempts.filter("violations > 0"), BATCH_KEY, "left_semi"
        )
        versions, metrics = materialize_and_measure(
            initially_failed_rows.groupBy(*_DOCUMENT_KEY, "repair_id").agg(*_sizes()),
            repairs="count(repair_id)",
        )
        if metrics["repairs"]:
            attempts = attempts.unionByName(_build_retry_attempts(versions, attempts))
        outcomes = materialize(_select_final_attempts(attempts))

        rows, failed_batches = _get_final_attempt_rows(
            rows, versions, outcomes
        ), outcomes.filter("violations > 0")
        passed_rows, failed_rows = (
            skew_join(rows, failed_batches, BATCH_KEY, how)
            for how in ("left_anti", "left_semi")
        )
        attempt_log = outcomes.selectExpr(
            "*",
            f"{attempt_id} AS attempt",
            "if(violations = 0, offered_rows, 0) AS loaded_rows",
        )
        writes = [
            lambda: self.storage.store(
                materialize(passed_rows.filter("position IS NOT NULL")), attempt_id
            ),
            partial(
                self.failed.publish,
                failed_rows.withColumn("repair_id", F.lit(None).cast("bigint")),
                attempt_id,
            ),
            partial(self.attempts.append, attempt_log, attempt_id),
        ]
        run_concurrently(candidates.sparkSession, writes)


def _sizes() -> list[Column]:
    return [
        F.count("position").alias("offered_rows"),
        F.count("reason").alias("violations"),
    ]


def _build_retry_attempts(versions: DataFrame, first_attempts: DataFrame) -> DataFrame:
    """Compute each failed batch's row and violation counts after each repair to one of its documents."""
    counts_sql = "struct(offered_rows, violations)"
    max_group_rows = max_group_size(versions, BATCH_KEY)
    with_previous = with_ordered_columns(
        versions,
        _DOCUMENT_KEY,
        ["repair_id"],
        previous={"replaced": counts_sql},
        group_rows=max_group_rows,
    )
    deltas = {
        f"more_{name}": f"{name} - replaced.{name}"
        for name in ("offered_rows", "violations")
    }
    running_totals = with_ordered_columns(
        with_previous.filter("replaced IS NOT NULL").join(
            versions.filter("repair_id IS NULL"), _DOCUMENT_KEY, "left_semi"
        ),
        BATCH_KEY,
        ["repair_id"],
        running={"retries": "1", **deltas},
        group_rows=max_group_rows,
    )
    retry_deltas = running_totals.select(*BATCH_KEY, "retries", "repair_id", *deltas)
    return skew_join(
        retry_deltas, first_attempts.drop("retries", "repair_id"), BATCH_KEY
    ).selectExpr(
        *BATCH_KEY,
        "retries",
        "repair_id",
        *(f"{name} + more_{name} AS {name}" for name in ("offered_rows", "violations")),
    )


def _select_final_attempts(attempts: DataFrame) -> DataFrame:
    """Return each batch's first attempt with no violations, or its last attempt if all failed."""
    sort_key = "struct(violations > 0, if(violations > 0, -retries, retries))"
    outcome = F.expr(
        f"min_by(struct({', '.join(_OUTCOME_COLUMNS)}), {sort_key}) AS outcome"
    )
    per_batch = attempts.groupBy(*BATCH_KEY).agg(
        outcome, F.expr("max(violations) > 0 AS failed_first")
    )
    return per_batch.select(*BATCH_KEY, "failed_first", "outcome.*")


def _get_final_attempt_rows(
    rows: DataFrame, versions: DataFrame, outcomes: DataFrame
) -> DataFrame:
    """Return each document's rows as of its batch's final attempt."""
    with_cutoff = skew_join(
        versions,
        outcomes.selectExpr(*BATCH_KEY, "repair_id AS last_applied"),
        BATCH_KEY,
    )
    latest_repairs = (
        with_cutoff.filter("repair_id <= last_applied")
        .groupBy(*_DOCUMENT_KEY)
        .agg(F.max("repair_id").alias("current"))
    )
    latest_repairs = materialize(
        latest_repairs.join(
            versions.filter("repair_id IS NULL"), _DOCUMENT_KEY, "left_semi"
        )
    )
    return (
        skew_join(rows, latest_repairs, _DOCUMENT_KEY, "left")
        .filter("repair_id <=> current")
        .drop("current")
    )


def strict_load_batches(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load staged data in five-minute batches per table, rejecting any batch that contains an invalid row.

    Valid batches are appended to the tables under ``storage``. All rows of failed batches are kept in
    ``failed_batches``, with a reason on each invalid row, until :func:`retry_failed_batches` loads them. Reruns
    process only new changes. Returns the candidate, invalid and loaded row counts for each batch.
    """
    loader = StrictLoads(resolve_output_folder(spark, output))
    loader.run(read_input(spark, data_dir, "staged_docs"))
    latest_attempts = latest_per_key(
        loader.attempts.read().filter("offered_rows > 0"),
        BATCH_KEY,
        ["attempt"],
        all_loaded="sum(loaded_rows)",
    )
    return latest_attempts.selectExpr(
        *BATCH_KEY,
        "all_loaded + offered_rows - loaded_rows AS offered_rows",
        "violations",
        "all_loaded AS loaded_rows",
    )


def retry_failed_batches(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the all-or-nothing loads on new changes, and retry each failed batch as its documents are repaired.

    Repairs in ``repaired_docs`` are applied sequentially, skipping unparseable ones. Each replaces its change's
    document and retries the failed batches for that entity and interval. The first retry with no invalid rows appends
    the entire batch; existing rows keep their keys. Returns one row per initially failed batch, with its ``retries``,
    the ``repair_id`` that made it succeed, the ``violations`` of its last attempt and its ``loaded_rows``.
    """
    loader = StrictLoads(resolve_output_folder(spark, output))
    loader.run(
        read_input(spark, data_dir, "staged_docs"),
        read_input(spark, data_dir, "repaired_docs"),
    )
    latest_attempts = latest_per_key(
        loader.attempts.read().filter("failed_first"),
        BATCH_KEY,
        ["attempt"],
        all_retries="sum(retries)",
    )
    repair_id_sql = "if(violations = 0, repair_id, NULL) AS repair_id"
    return latest_attempts.selectExpr(
        *BATCH_KEY, "all_retries AS retries", repair_id_sql, "violations", "loaded_rows"
    )
