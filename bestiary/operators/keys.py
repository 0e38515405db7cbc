"""Surrogate key generation for link tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bestiary.operators.frames import target_partition_count

# The low 33 bits of a monotonically increasing id are the zero-based row index within its partition.
INDEX_IN_PARTITION = f"(monotonically_increasing_id() & {2**33 - 1})"


def next_free_key(table: DataFrame) -> int:
    """Return the table's maximum ``id`` plus one, or 1 if it is empty."""
    return table.agg(F.expr("coalesce(max(id), 0) + 1")).first()[0]


def with_unique_keys(
    df: DataFrame, start_id: int, source: DataFrame, extra_partitions: int = 0
) -> DataFrame:
    """Add a unique ``id`` of at least ``start_id``, without a shuffle or a counting pass.

    ``df`` is coalesced to at most n partitions: the target partition count of its ``source`` scan, plus
    ``extra_partitions`` for rows from other inputs. Partition p takes every n-th key from ``start_id + p``, so gaps
    stay small when the partitions are balanced. The result must be written before its keys are used. For gapless,
    deterministic keys see :func:`bestiary.operators.ordering.with_row_number`.
    """
    num_partitions = target_partition_count(source) + extra_partitions
    key_sql = (
        f"{INDEX_IN_PARTITION} * {num_partitions} + spark_partition_id() + {start_id}"
    )
    return df.coalesce(num_partitions).withColumn("id", F.expr(key_sql))
