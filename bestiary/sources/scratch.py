"""Working space in the shared folder that ``spark.checkpoint.dir`` names.

Intermediate results are written there as Parquet, so they outlive any executor, and the plans that
read them know their true size.
"""

from __future__ import annotations

import logging
import tempfile
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from bestiary.session import is_local
from bestiary.sources.folders import Folder, OwnedFolder

log = logging.getLogger(__name__)

_application_scratch_folders: dict[tuple[str, str], OwnedFolder] = {}
_scoped_folders: ContextVar[list[OwnedFolder] | None] = ContextVar(
    "short_lived", default=None
)


def get_checkpoint_folder(spark: SparkSession) -> Folder:
    """Return the session's checkpoint folder. Only local sessions fall back to a temporary folder."""
    context = spark.sparkContext
    path = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not path:
        if not is_local(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        context.setCheckpointDir(tempfile.mkdtemp(prefix="bestiary-"))
        path = context.getCheckpointDir()
    return Folder(spark, path)


def resolve_output_folder(spark: SparkSession, output: str | None) -> Folder:
    """Return the folder for a job's tables and checkpoints: ``output``, or a new folder for a one-off run."""
    folder = (
        Folder(spark, output)
        if output
        else OwnedFolder(get_checkpoint_folder(spark), "bestiary-output")
    )
    log.info("the job's tables are in %s", folder.path)
    return folder


def write_parquet(
    rows: DataFrame,
    folder: Folder,
    partition_by: Sequence[str] = (),
    **metric_exprs: str,
) -> dict:
    """Write ``rows`` to a new folder and return the SQL aggregates in ``metric_exprs``, observed during the write."""
    observation = Observation()
    observed_df = rows.observe(
        observation, *(F.expr(sql).alias(name) for name, sql in metric_exprs.items())
    )
    observed_df.write.parquet(folder.path, partitionBy=list(partition_by) or None)
    return observation.get


def materialize(rows: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Write ``rows`` to scratch storage and read them back to truncate their lineage."""
    folder = _create_scratch_folder(rows.sparkSession)
    rows.write.parquet(folder.path, partitionBy=partition_by)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder.path)


def materialize_and_measure(
    rows: DataFrame, **metric_exprs: str
) -> tuple[DataFrame, dict]:
    """Like :func:`materialize`, but also return SQL aggregates computed in the same pass."""
    return IterationState().advance(rows, **metric_exprs)


class IterationState:
    """Persisted state for an iterative computation. Each version replaces the last, keeping disk usage bounded."""

    def __init__(self) -> None:
        self._folder: OwnedFolder | None = None

    def advance(self, rows: DataFrame, **metric_exprs: str) -> tuple[DataFrame, dict]:
        """Materialize ``rows`` and return them with their SQL aggregates. The previous version becomes unreadable."""
        folder = _create_scratch_folder(rows.sparkSession)
        metrics = write_parquet(rows, folder, **metric_exprs)
        if self._folder:
            self._folder.remove()
        self._folder = folder
        return rows.sparkSession.read.schema(rows.schema).parquet(folder.path), metrics


@contextmanager
def short_lived_results() -> Iterator[None]:
    """Delete results materialized in the block when it exits, rather than at application exit."""
    folders: list[OwnedFolder] = []
    token = _scoped_folders.set(folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in folders:
            folder.remove()


def _create_scratch_folder(spark: SparkSession) -> OwnedFolder:
    checkpoint_folder = get_checkpoint_folder(spark)
    key = (spark.sparkContext.applicationId, checkpoint_folder.path)
    if key not in _application_scratch_folders:
        scratch = OwnedFolder(checkpoint_folder, "bestiary-scratch")
        scratch.remove_at_exit()
        _application_scratch_folders[key] = scratch
    folder = OwnedFolder(_application_scratch_folders[key], "rows")
    if (scoped_folders := _scoped_folders.get()) is not None:
        scoped_folders.append(folder)
    return folder
