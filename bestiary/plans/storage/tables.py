"""Writable storage tables and helpers for cross-table reports."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bestiary.concurrency import run_concurrently
from bestiary.model import ENTITY_TABLES, LINK_TABLES, STORAGE_TABLES, StorageTable
from bestiary.operators.frames import create_local_df, repartition_micro_batch
from bestiary.operators.keys import next_free_key, with_unique_keys
from bestiary.plans.staging.feed import has_long_list_sql, offered_rows
from bestiary.sources.folders import Folder
from bestiary.sources.tables import ValidatedTable, append_or_quarantine

# Batch ID reserved for seeding a table with existing rows. Regular loads start at 1.
SEED_BATCH = 0

# Tables loaded in a single pass: all entity tables, which share a schema, or one link table.
LOAD_GROUPS = (ENTITY_TABLES, *((table,) for table in LINK_TABLES))

# Natural key across all tables: the table number plus an entity's ID (repeated) or a link's two foreign keys.
COMMON_KEY = ("table_number", "head", "tail")


class Storage:
    """The nine append-only tables under ``root``, each with a quarantine table for rejected rows.

    Loaded rows include the lineage columns of their source document. Link rows also include their array position.
    """

    def __init__(self, root: Folder, lineage_schema: str = "change_id bigint"):
        self.root = root
        self.lineage = lineage_schema

    def table(self, table: StorageTable) -> ValidatedTable:
        schema = f"{table.schema}, {self.lineage}" + (
            ", position int" if table.is_link else ""
        )
        return ValidatedTable(
            self.root / f"storage/{table.name}",
            self.root / f"quarantine/{table.name}",
            schema,
        )

    def read_all(self) -> dict[str, DataFrame]:
        return {table.name: self.table(table).read() for table in STORAGE_TABLES}

    def seed(self, table: StorageTable, df: DataFrame) -> None:
        """Seed a table from ``df``, preserving its keys. Do nothing if the table already has a batch."""
        target = self.table(table)
        if not target.batches():
            target.append(df, SEED_BATCH)

    def load(
        self, tables: Sequence[StorageTable], documents: DataFrame, batch_id: int
    ) -> None:
        """Append a batch of staged ``documents`` to one link table, or to any number of entity tables.

        Invalid rows are quarantined in the same pass, so no nulls are loaded. Rerunning a batch is idempotent, even
        after a partial write. Only very long arrays are shuffled, to distribute their elements across tasks.
        """
        if tables[0].is_link:
            has_long_array = has_long_list_sql(documents, tables[0])
            candidates = offered_rows(
                repartition_micro_batch(documents.filter(f"NOT {has_long_array}")),
                *tables,
            )
            candidates = candidates.unionByName(
                offered_rows(documents.filter(has_long_array), *tables, in_chunks=True)
            )
            shuffle_partitions = int(
                documents.sparkSession.conf.get("spark.sql.shuffle.partitions")
            )
            candidates = with_unique_keys(
                candidates,
                self._first_key(tables[0], batch_id),
                documents,
                shuffle_partitions,
            )
        else:
            candidates = offered_rows(repartition_micro_batch(documents), *tables)
        self._append(tables, candidates, batch_id)

    def store(self, df: DataFrame, batch_id: int) -> None:
        """Append valid common-schema rows to their tables as one batch, assigning new surrogate keys to link rows."""

        def append_group(tables: Sequence[StorageTable]) -> None:
            group_df = df.filter(
                F.col("table_name").isin([table.name for table in tables])
            )
            group_df = group_df.withColumnRenamed("ref_id", tables[0].natural_key[-1])
            if tables[0].is_link:
                group_df = with_unique_keys(
                    group_df, self._first_key(tables[0], batch_id), source=df
                )
            self._append(tables, group_df, batch_id)

        run_concurrently(
            df.sparkSession, [partial(append_group, tables) for tables in LOAD_GROUPS]
        )

    def _append(
        self, tables: Sequence[StorageTable], df: DataFrame, batch_id: int
    ) -> None:
        append_or_quarantine(
            df,
            "table_name",
            {table.name: self.table(table) for table in tables},
            batch_id,
        )

    def _first_key(self, table: StorageTable, batch_id: int) -> int:
        """Return the batch's first surrogate key. Keys increase across batches, so only the previous one is scanned."""
        target = self.table(table)
        previous_batches = target.batches(before=batch_id)
        return (
            next_free_key(target.read_batches(previous_batches[-1:]))
            if previous_batches
            else 1
        )


def with_common_key(df: DataFrame, table: StorageTable, *exprs: str) -> DataFrame:
    """Select :data:`COMMON_KEY` and the SQL expressions ``exprs``, so that multiple tables can share a shuffle."""
    key = table.natural_key
    table_number = STORAGE_TABLES.index(table)
    return df.selectExpr(
        f"{table_number} AS table_number",
        f"{key[0]} AS head",
        f"{key[-1]} AS tail",
        *exprs,
    )


def aggregate_per_table(
    df: DataFrame, tables: Sequence[StorageTable], **aggregates: str
) -> DataFrame:
    """Compute SQL ``aggregates`` per ``table_number``, filling in zeros for tables with no rows."""
    numbered_tables = [(STORAGE_TABLES.index(table), table.name) for table in tables]
    table_lookup = create_local_df(
        df.sparkSession, numbered_tables, "table_number int, table_name string"
    )
    metrics = df.groupBy("table_number").agg(
        *(F.expr(f"{sql} AS {name}") for name, sql in aggregates.items())
    )
    return (
        table_lookup.join(metrics, "table_number", "left")
        .drop("table_number")
        .fillna(0)
    )
