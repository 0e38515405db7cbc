"""Zero-filling of two-way counts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bestiary.operators.joins import skew_join

# Number of salt buckets for the grid join. The short axis is hashed into them and the long axis replicated to each.
BANDS = 8


def zero_fill_grid(
    counts: DataFrame,
    long_axis: DataFrame,
    short_axis: DataFrame,
    count_col: str,
    group_cols: Sequence[str] = (),
    tasks: int | None = None,
) -> DataFrame:
    """Zero-fill ``counts`` to one row per combination of labels from the two axes.

    Each axis has ``group_cols`` and a label column, and may contain duplicates. Counts for the same cell are
    summed. Facts are never joined to the grid: it is built from distinct labels alone, by a partitioned equi-join
    that produces exactly the rows of the result, so neither axis has to fit in memory.

    Spark sizes tasks by the bytes of the labels, which poorly predict the number of cells. For a grid that grows
    with the data, pass the number of ``tasks`` to use for building and aggregating it.
    """

    def maybe_repartition(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
        return df.repartition(tasks, *key_cols) if tasks else df

    label_col = next(
        column for column in short_axis.columns if column not in group_cols
    )
    cells = skew_join(
        maybe_repartition(long_axis, long_axis.columns)
        .distinct()
        .selectExpr("*", f"explode(sequence(0, {BANDS - 1})) AS _band"),
        short_axis.distinct().selectExpr(
            "*", f"pmod(hash({label_col}), {BANDS}) AS _band"
        ),
        [*group_cols, "_band"],
    )
    cell_key = [*long_axis.columns, label_col]
    zeros = cells.selectExpr(*cell_key, f"0L AS {count_col}")
    return (
        maybe_repartition(
            counts.select(*cell_key, count_col).unionByName(zeros), cell_key
        )
        .groupBy(*cell_key)
        .agg(F.sum(count_col).alias(count_col))
    )
