"""Streaming ingestion of landed files into the staging tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bestiary.functions.json_numbers import to_unwrapped_json
from bestiary.model import ENTITIES
from bestiary.operators.frames import union_all
from bestiary.plans.staging.files import (
    choose_writes,
    get_chosen_writes,
    route_writes,
    split_files,
)
from bestiary.session import exact_variants
from bestiary.sources.folders import Folder
from bestiary.sources.inputs import read_input_stream
from bestiary.sources.json_arrays import stream_file_writes
from bestiary.sources.scratch import resolve_output_folder
from bestiary.sources.tables import AppendTable, ValidatedTable, append_or_quarantine
from bestiary.streaming.consumers import Consumer, run_consumers

STAGED_SCHEMA = """
    filename string, position int, doc_id bigint, data variant, amnd_user string, amnd_date timestamp_ntz,
    content string"""


class Staging:
    """The six staging tables under ``root``, and the load ``history`` of processed file paths.

    Each table's quarantine has one row per malformed file. ``content`` is populated only for quarantined rows.
    """

    def __init__(self, root: Folder):
        self.tables = {
            entity: ValidatedTable(
                root / f"staging/{entity}",
                root / f"quarantine/files/{entity}",
                STAGED_SCHEMA,
            )
            for entity in ENTITIES
        }
        self.history = AppendTable(
            root / "load_history", "path string, chosen_id bigint, writes bigint"
        )

    def consumer(self, file_writes: DataFrame) -> Consumer:
        return Consumer(
            file_writes.select("file_id", "path", "content"),
            self.stage,
            self.history.folder,
        )

    def stage(self, file_writes: DataFrame, batch_id: int) -> None:
        """Load the first write of each path not seen in an earlier batch, even if its content is malformed."""
        loaded_paths = (
            self.history.read(before=batch_id)
            .filter("chosen_id IS NOT NULL")
            .selectExpr("path", "true AS loaded")
        )
        candidates = choose_writes(route_writes(file_writes), ["path"]).join(
            loaded_paths, "path", "left"
        )
        self.history.append(
            candidates.withColumn("chosen_id", F.expr("nvl2(loaded, NULL, chosen_id)")),
            batch_id,
        )
        if not self.history.has(batch_id):
            return
        new_files = get_chosen_writes(
            route_writes(file_writes),
            self.history.read_batches([batch_id]).drop("batch"),
        )
        documents = split_files(new_files).selectExpr(
            "*",
            "path AS filename",
            "current_user() AS amnd_user",
            "localtimestamp() AS amnd_date",
        )
        with exact_variants(documents.sparkSession):
            append_or_quarantine(documents, "entity", self.tables, batch_id)

    def stream(self, *entities: str) -> DataFrame:
        """Read the staging tables of ``entities`` as a single stream for an independent consumer."""
        return union_all(
            self.tables[entity].stream().withColumn("entity", F.lit(entity))
            for entity in entities
        )

    def read(self) -> DataFrame:
        return union_all(
            table.read().withColumn("entity", F.lit(entity))
            for entity, table in self.tables.items()
        )


def read_landing_stream(
    spark: SparkSession, data_dir: str, landing: str | None
) -> DataFrame:
    """Stream file writes from the ``landing`` folder if given, otherwise from the ``landed_files`` table."""
    return (
        stream_file_writes(Folder(spark, landing))
        if landing
        else read_input_stream(spark, data_dir, "landed_files")
    )


def stage_landed_files(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    every: str | None = None,
    landing: str | None = None,
) -> DataFrame:
    """Load landed JSON array files into staging tables, routing by file name and writing one row per element.

    Existing files are loaded first. Each path is loaded only once, so a refresh needs a new file name. A file
    that isn't a single JSON array is quarantined in full, and paths that don't end in an entity name are
    ignored. Each row records its file name, its position in the file, the loading user and the load time.
    Elements are stored as VARIANT and returned as equivalent JSON text.
    """
    staging = Staging(resolve_output_folder(spark, output))
    run_consumers(
        [staging.consumer(read_landing_stream(spark, data_dir, landing))], every
    )
    data_expr = f"{to_unwrapped_json('data')} AS data"
    return staging.read().selectExpr(
        "filename", "position", "entity", "doc_id", data_expr, "amnd_user", "amnd_date"
    )
