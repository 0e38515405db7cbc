"""Equi-joins that tolerate heavy key skew on the left side."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bestiary.operators.frames import with_opaque_column


def skew_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join so that adaptive query execution can always split a hot key across tasks.

    Spark broadcasts a side that is small at runtime, and otherwise splits skewed partitions.
    However, it silently skips the splitting when a side is already partitioned by the join key, as
    after an aggregation, or when the next step reuses the join's partitioning. Hiding the join key's
    lineage from the optimizer prevents both cases.
    """

    def hide_partitioning(df: DataFrame) -> DataFrame:
        return with_opaque_column(df, on[-1], on[-1])

    return hide_partitioning(
        hide_partitioning(left).join(hide_partitioning(right), list(on), how)
    )


def filter_to_scope(history: DataFrame, scope: DataFrame) -> DataFrame:
    """Return the rows of a stored ``history`` that match a row of ``scope`` on all of its columns.

    A range filter on the first column is pushed down to the scan, which skips old files when ids increase over time.
    """
    leading_col = scope.columns[0]
    low, high = scope.agg(F.min(leading_col), F.max(leading_col)).first()
    return skew_join(
        history.filter(F.col(leading_col).between(low, high)),
        scope.distinct(),
        scope.columns,
        "left_semi",
    )
