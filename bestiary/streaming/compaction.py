"""Compact the small files produced by the five-minute loads."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from bestiary.concurrency import run_concurrently
from bestiary.model import STORAGE_TABLES
from bestiary.operators.frames import create_local_df
from bestiary.plans.storage.tables import LOAD_GROUPS, Storage
from bestiary.sources.folders import Folder
from bestiary.sources.scratch import resolve_output_folder
from bestiary.sources.tables import AppendTable, BatchFolder
from bestiary.streaming.consumers import run_consumers
from bestiary.streaming.loads import build_feed_consumer

_JOB_NAME = "compact_load_files"


def compact_load_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compact the storage tables and their quarantines without changing rows, keys or stream offsets.

    Pass the ``output`` of any storage load job, which may keep running. If no other job writes to the folder,
    the nine loads are run first. Later reads use the compacted files, and the original batches are retained for
    streaming consumers. Returns each table's row count and the number of files scanned before and after compaction.
    """
    storage = Storage(resolve_output_folder(spark, output))
    tables = {table.name: storage.table(table) for table in STORAGE_TABLES}
    if all(table.writers() <= {_JOB_NAME} for table in tables.values()):
        run_consumers(
            [
                build_feed_consumer(data_dir, storage, group, _JOB_NAME)
                for group in LOAD_GROUPS
            ]
        )
    compaction_tasks = [
        partial(_compact_table, layer, name, layer_table.folder)
        for name, table in tables.items()
        for layer, layer_table in (("storage", table), ("quarantine", table.quarantine))
    ]
    schema = "layer string, table_name string, row_count bigint, files_before bigint, files_after bigint"
    return create_local_df(spark, run_concurrently(spark, compaction_tasks), schema)


def _compact_table(layer: str, name: str, folder: Folder) -> tuple:
    batch_folder = BatchFolder(folder)
    if not batch_folder.batches():
        return layer, name, 0, 0, 0
    # Infer the schema, since the lineage columns depend on which job wrote the table.
    table = AppendTable(
        folder, folder.spark.read.parquet(batch_folder.newest().path).schema.toDDL()
    )
    files_before = len(table.files())
    table.compact()
    return layer, name, table.read().count(), files_before, len(table.files())
