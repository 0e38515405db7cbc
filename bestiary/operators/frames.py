"""Helpers for building DataFrames and controlling their query plans."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Maximum tasks per split when repartitioning a small input, so a large cluster doesn't write many tiny files.
TASKS_PER_SPLIT = 8


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so joins with it are optimized away."""
    return spark.sql(f"SELECT inline(CAST(array() AS array<struct<{schema}>>)) LIMIT 0")


def create_local_df(
    spark: SparkSession, rows: Sequence[tuple], schema: str
) -> DataFrame:
    """Embed a few ``rows`` in the plan as a local relation, so reading them starts no Python workers."""
    if not rows:
        return create_empty_df(spark, schema)
    struct_type = StructType.fromDDL(schema)
    return spark.createDataFrame(
        pa.table(dict(zip(struct_type.names, zip(*rows)))), struct_type
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def with_opaque_column(df: DataFrame, name: str, sql: str) -> DataFrame:
    """Add or replace a column while preventing the optimizer from inlining its expression.

    Catalyst copies a column's expression into every filter that it pushes down, which would parse a
    document once per reference. The output of a generator is computed once.
    """
    return df.withColumn(name, F.expr(f"explode(array({sql}))"))


def repartition_small_scan(df: DataFrame, scan: DataFrame | None = None) -> DataFrame:
    """Repartition a scan with fewer splits than cores before expensive per-row work. Large inputs are unchanged.

    If ``df`` has been shuffled since it was read, pass the original ``scan``.
    """
    scan = df if scan is None else scan
    if (
        scan.isStreaming
        or (num_partitions := target_partition_count(scan))
        == scan.rdd.getNumPartitions()
    ):
        return df
    return df.repartition(num_partitions)


def repartition_micro_batch(batch: DataFrame) -> DataFrame:
    """Like :func:`repartition_small_scan`, but rebalance a micro-batch by its size, possibly into one partition."""
    return (
        batch
        if target_partition_count(batch) == batch.rdd.getNumPartitions()
        else batch.hint("rebalance")
    )


def target_partition_count(scan: DataFrame) -> int:
    """Return the number of partitions that :func:`repartition_small_scan` produces for ``scan``."""
    num_splits = max(scan.rdd.getNumPartitions(), 1)
    return max(
        num_splits,
        min(
            num_splits * TASKS_PER_SPLIT,
            scan.sparkSession.sparkContext.defaultParallelism,
        ),
    )
