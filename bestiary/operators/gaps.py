"""Differences between adjacent counts in sorted order, computed without sorting all rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bestiary.operators.joins import skew_join


def with_adjacent_differences(
    df: DataFrame, count_col: str, label_col: str, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Add ``difference_with_previous`` and ``difference_with_next``, ordering by ``count_col``, then ``label_col``.

    Labels must be unique within a group. Tied rows differ by 0, so only the first and the last label
    of each count have a gap, and the window needs just one row per distinct count. Counts that sum to
    n have at most sqrt(2n) + 1 distinct values: under five million for ten trillion links.
    """
    window = Window.partitionBy(*group_cols).orderBy(count_col)
    distinct_counts = (
        df.groupBy(*group_cols, count_col)
        .agg(F.min(label_col).alias("_first"), F.max(label_col).alias("_last"))
        .withColumns(
            {
                "_below": F.lag(count_col).over(window),
                "_above": F.lead(count_col).over(window),
            }
        )
    )
    return skew_join(df, distinct_counts, [*group_cols, count_col]).selectExpr(
        *df.columns,
        f"if({label_col} = _first, {count_col} - _below, 0) AS difference_with_previous",
        f"if({label_col} = _last, _above - {count_col}, 0) AS difference_with_next",
    )
