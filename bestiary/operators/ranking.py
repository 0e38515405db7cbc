"""Latest-row and top-N selection per group, reduced map-side before the shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(
    df: DataFrame, key_cols: Sequence[str], order_by: Sequence[str], **aggregates: str
) -> DataFrame:
    """Return the latest row per key according to ``order_by``, with SQL ``aggregates`` over all rows of that key."""
    value_cols = ", ".join(column for column in df.columns if column not in key_cols)
    latest_row_sql = (
        f"max_by(struct({value_cols}), struct({', '.join(order_by)})) AS _winner"
    )
    extra_aggs = (F.expr(sql).alias(name) for name, sql in aggregates.items())
    output_cols = (
        column if column in key_cols else f"_winner.{column}" for column in df.columns
    )
    return (
        df.groupBy(*key_cols)
        .agg(F.expr(latest_row_sql), *extra_aggs)
        .select(*output_cols, *aggregates)
    )


def top_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
) -> DataFrame:
    """Return the first ``limit`` rows of each group, ranked from 1 in the ``place`` column.

    Spark plans this as a partial group limit, so a task shuffles at most ``limit`` rows per group.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(f"place <= {limit}")
