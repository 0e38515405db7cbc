"""Replay quarantined rows from repaired documents."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bestiary.concurrency import run_concurrently
from bestiary.model import STORAGE_TABLES, StorageTable
from bestiary.operators.frames import repartition_small_scan, union_all
from bestiary.operators.joins import filter_to_scope, skew_join
from bestiary.operators.parsing import with_parsed_json
from bestiary.operators.ranking import latest_per_key
from bestiary.plans.staging.feed import (
    ROW_KEY,
    VALUE_COLUMNS,
    to_common_schema,
    inserts,
    offered_rows,
    filter_valid,
)
from bestiary.plans.storage.tables import LOAD_GROUPS, Storage
from bestiary.sources.folders import Folder
from bestiary.sources.inputs import read_input
from bestiary.sources.scratch import materialize, resolve_output_folder
from bestiary.sources.tables import Journal


class RepairableStorage:
    """Storage tables populated by incremental loads from a change feed and by quarantine replays.

    A quarantined row is unresolved until it appears in ``replayed``. Loads and replays are committed to a write-ahead
    journal before any table is modified, so a restart completes pending writes without creating duplicates.
    """

    def __init__(self, root: Folder, change_feed: DataFrame):
        self.storage = Storage(root)
        self.replayed = Journal(
            root / "replayed_rows",
            """table_name string, change_id bigint, position int, repair_id bigint, ref_id bigint, creature_id bigint,
               name string, base_stat int""",
        )
        self._changes = Journal(
            root / "state/loaded_changes", "change_id bigint, is_readable boolean"
        )
        self._documents = inserts(change_feed).select("change_id", "entity", "data")

    def load(self) -> None:
        """Load valid rows from unprocessed changes and quarantine invalid rows."""
        for table in STORAGE_TABLES:
            self.storage.table(table).claim("replay_quarantine")
        self._finish()
        new_documents = repartition_small_scan(self._documents).join(
            self._changes.read(), "change_id", "left_anti"
        )
        changes = with_parsed_json(new_documents, "data", "struct<>").selectExpr(
            "change_id", "doc IS NOT NULL AS is_readable"
        )
        self._changes.append(changes, self._next_batch())
        self._finish()

    def replay(self, candidates: DataFrame, tables: Sequence[StorageTable]) -> None:
        """Load the earliest valid repair in ``candidates`` for each unresolved quarantined row in ``tables``."""
        valid_repairs = skew_join(
            filter_valid(candidates),
            self.open_places(candidates, tables),
            ROW_KEY,
            "left_semi",
        )
        self.replayed.append(
            latest_per_key(valid_repairs, ROW_KEY, ["-repair_id"]), self._next_batch()
        )
        self._finish()

    def open_places(
        self, candidates: DataFrame, tables: Sequence[StorageTable]
    ) -> DataFrame:
        """Return the row key and rejection ``reason`` of each unresolved quarantined row in ``tables``.

        An unparseable document has no array to explode, so its link rows are inferred from the repair ``candidates``.
        """
        quarantine_dfs = []
        for table in tables:
            position_sql = "position" if table.is_link else "0 AS position"
            rejected = self.storage.table(table).quarantine.read()
            quarantine_dfs.append(
                rejected.selectExpr(
                    f"'{table.name}' AS table_name", "change_id", position_sql, "reason"
                )
            )
        links = candidates.filter(
            F.col("table_name").isin([table.name for table in tables if table.is_link])
        )
        inferred_links = skew_join(
            links,
            self._changes.read().filter("NOT is_readable"),
            ["change_id"],
            "left_semi",
        )
        quarantine_dfs.append(
            inferred_links.selectExpr(*ROW_KEY, "'unreadable' AS reason").distinct()
        )
        return union_all(quarantine_dfs).join(
            self.replayed.read(), list(ROW_KEY), "left_anti"
        )

    def _next_batch(self) -> int:
        return max(self._changes.next_batch(), self.replayed.next_batch())

    def _finish(self) -> None:
        self._changes.carry_out(self._load_changes)
        self.replayed.carry_out(self.storage.store)

    def _load_changes(self, changes: DataFrame, batch_id: int) -> None:
        documents = materialize(
            filter_to_scope(self._documents, changes.select("change_id"))
        )
        loads = [
            partial(self.storage.load, tables, documents, batch_id)
            for tables in LOAD_GROUPS
        ]
        run_concurrently(changes.sparkSession, loads)


def replay_quarantine(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    table: str | None = None,
) -> DataFrame:
    """Load new changes, then replay quarantined rows from repaired documents, with exactly-once semantics.

    Each quarantined row is loaded from the earliest repair that has a valid row at the same position. Repairs never
    modify rows that were already valid. Returns every row ever quarantined, for one ``table`` or all tables, with its
    status: ``loaded`` (with its repair ID and values), ``still_invalid`` despite a repair, or ``unrepaired``.
    """
    tables = [
        storage_table
        for storage_table in STORAGE_TABLES
        if table in (None, storage_table.name)
    ]
    if not tables:
        raise ValueError(f"{table} is no storage table")
    change_feed, repairs = (
        read_input(spark, data_dir, name) for name in ("staged_docs", "repaired_docs")
    )
    repaired_docs = skew_join(
        repairs.drop("repaired_at"),
        inserts(change_feed).select("change_id", "entity"),
        ["change_id"],
    )
    candidates = to_common_schema(
        offered_rows(repaired_docs, *STORAGE_TABLES), "change_id", "repair_id", "reason"
    )

    storage = RepairableStorage(resolve_output_folder(spark, output), change_feed)
    candidates, _ = run_concurrently(
        spark, [partial(materialize, candidates), storage.load]
    )
    storage.replay(candidates, tables)

    attempted_changes = repairs.selectExpr(
        "change_id", "'still_invalid' AS status"
    ).distinct()
    unresolved = skew_join(
        storage.open_places(candidates, tables),
        attempted_changes,
        ["change_id"],
        "left",
    )
    report = union_all(
        [storage.replayed.read().withColumn("status", F.lit("loaded")), unresolved]
    )
    return report.selectExpr(
        *ROW_KEY,
        "coalesce(status, 'unrepaired') AS status",
        "repair_id",
        *VALUE_COLUMNS,
    )
