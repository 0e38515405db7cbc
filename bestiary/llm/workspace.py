"""Temporary storage for an operator's intermediate tables, in the cluster's shared checkpoint folder."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, SparkSession

from bestiary.session import lent_settings
from bestiary.sources.folders import OwnedFolder
from bestiary.sources.scratch import get_checkpoint_folder, write_parquet

_SETTINGS = {
    # A step's shuffle files are no longer needed once its result is stored.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Rows can be several megabytes, so the Parquet writer must check the page size starting from the first row.
    "parquet.page.size.row.check.min": "1",
}

_SMALL_TASKS_PER_CORE = 16


class Workspace:
    """Checkpoints intermediate results, so losing an executor only reruns its tasks from the current step."""

    def __init__(self, folder: OwnedFolder):
        self.folder = folder

    def store(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` and return it with truncated lineage and a known size."""
        return self.store_and_measure(df, rows_written="count(*)")[0]

    def store_and_measure(
        self, df: DataFrame, **metric_exprs: str
    ) -> tuple[DataFrame, dict]:
        """Like :meth:`store`, but also return SQL aggregates over ``df`` without an extra pass."""
        table_folder = OwnedFolder(self.folder, "rows")
        metrics = write_parquet(df, table_folder, **metric_exprs)
        return (
            df.sparkSession.read.schema(df.schema).parquet(table_folder.path),
            metrics,
        )


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Workspace]:
    """Create a workspace that is deleted when the context exits. Use ``materialize`` for results that must outlive it."""
    folder = OwnedFolder(get_checkpoint_folder(spark), "bestiary-work")
    folder.create()
    try:
        with lent_settings(spark, _SETTINGS):
            yield Workspace(folder)
    finally:
        folder.remove()


def limit_buffer_sizes(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily limit the size of Arrow batches and shuffle fetches. Both are off-heap and can't spill."""
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    num_partitions = max(
        num_partitions, _SMALL_TASKS_PER_CORE * spark.sparkContext.defaultParallelism
    )
    settings = {
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8m",
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(
            num_partitions
        ),
        "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
    }
    return lent_settings(spark, settings)
