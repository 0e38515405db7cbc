"""Row numbers, running totals and lag/lead values over groups that are too large for one task.

A plain window sorts a whole group in one task. Here the rows are range partitioned into slices, so a
large group spans many. Each slice is processed independently and materialized, then corrected using
boundary values from the other slices. The corrections have one row per slice, so their number depends on
``spark.sql.shuffle.partitions`` and not on the data; only they are windowed in one task and broadcast.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from bestiary.operators.keys import INDEX_IN_PARTITION
from bestiary.sources.scratch import materialize

# Groups known to have at most this many rows use a plain window.
WINDOW_ROWS = 100_000


def with_row_number(
    df: DataFrame, order_by: Sequence[Column | str], name: str
) -> DataFrame:
    """Add consecutive row numbers, starting at 1, in the given order."""
    return number_range_partitions(df.repartitionByRange(*order_by), order_by, name)


def number_range_partitions(
    df: DataFrame, order_by: Sequence[Column | str], name: str, first: int = 1
) -> DataFrame:
    """Add consecutive row numbers to a DataFrame already range partitioned by the leading ``order_by`` columns."""
    position_exprs = [
        "spark_partition_id() AS _slice",
        f"{INDEX_IN_PARTITION} AS _index",
    ]
    sliced = materialize(
        df.sortWithinPartitions(*order_by).selectExpr("*", *position_exprs)
    )
    sizes = sliced.groupBy("_slice").count()
    offsets = sizes.selectExpr(
        "_slice", "sum(count) OVER (ORDER BY _slice) - count AS _offset"
    )
    with_offsets = sliced.join(F.broadcast(offsets), "_slice")
    return with_offsets.selectExpr(*df.columns, f"_offset + _index + {first} AS {name}")


def max_group_size(df: DataFrame, group_cols: Sequence[str]) -> int:
    """Return the row count of the largest group."""
    return (
        df.groupBy(*group_cols).count().selectExpr("coalesce(max(count), 0)").first()[0]
    )


def fits_one_task(group_rows: int) -> bool:
    return group_rows <= WINDOW_ROWS


def with_ordered_columns(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    *,
    previous: Mapping[str, str] | None = None,
    following: Mapping[str, str] | None = None,
    running: Mapping[str, str] | None = None,
    group_rows: int | None = None,
) -> DataFrame:
    """Add lag, lead and running total columns within each group; ``order_by`` must leave no ties.

    Each mapping goes from a new column's name to a SQL expression. ``previous`` and ``following`` take
    its value from the adjacent row, like ``lag`` and ``lead``. ``running`` sums a non-nullable value up
    to and including the current row. Pass a known upper bound on the group size as ``group_rows`` to
    skip range partitioning when the groups are small.
    """
    previous, following, running = previous or {}, following or {}, running or {}
    if group_rows is not None and fits_one_task(group_rows):
        window = Window.partitionBy(*group_cols).orderBy(*order_by)
        return df.withColumns(_window_columns(window, previous, following, running))

    value_cols = {
        f"_own_{name}": F.expr(sql)
        for name, sql in {**previous, **following, **running}.items()
    }
    sliced = df.repartitionByRange(*group_cols, *order_by).withColumns(
        {
            "_slice": F.spark_partition_id(),
            "_group": F.struct(*group_cols) if group_cols else F.lit(0),
            **value_cols,
        }
    )

    # Wrap lag/lead values in a struct to distinguish a null value from a missing adjacent row.
    lags, leads = (
        {name: f"struct(_own_{name})" for name in mapping}
        for mapping in (previous, following)
    )
    window_cols = _window_columns(
        Window.partitionBy("_slice", *group_cols).orderBy(*order_by),
        lags,
        leads,
        running,
    )
    slice_window = Window.partitionBy("_slice").orderBy(*group_cols, *order_by)
    boundary_flags = {
        "_opens": F.lag("_slice").over(slice_window).isNull(),
        "_closes": F.lead("_slice").over(slice_window).isNull(),
    }
    windowed = materialize(sliced.withColumns(boundary_flags | window_cols))

    def build_adjacent_sql(name: str, boundary_col: str) -> str:
        boundary_value = (
            f"if(_group = {boundary_col}._group, {boundary_col}._own_{name}, NULL)"
        )
        return f"if({name} IS NULL, {boundary_value}, {name}._own_{name}) AS {name}"

    return windowed.join(
        F.broadcast(_slice_boundary_values(windowed, list(value_cols), list(running))),
        "_slice",
    ).selectExpr(
        *df.columns,
        *(build_adjacent_sql(name, "_before") for name in previous),
        *(build_adjacent_sql(name, "_after") for name in following),
        *(
            f"{name} + if(_group = _before._group, _carried_{name}, 0) AS {name}"
            for name in running
        ),
    )


def _window_columns(
    window: WindowSpec,
    previous: Mapping[str, str],
    following: Mapping[str, str],
    running: Mapping[str, str],
) -> dict[str, Column]:
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return {
        **{name: F.expr(f"lag({sql})").over(window) for name, sql in previous.items()},
        **{
            name: F.expr(f"lead({sql})").over(window) for name, sql in following.items()
        },
        **{
            name: F.expr(f"sum({sql})").over(cumulative_window)
            for name, sql in running.items()
        },
    }


def _slice_boundary_values(
    df: DataFrame, value_cols: Sequence[str], totals: Sequence[str]
) -> DataFrame:
    """Return the rows just ``_before`` and ``_after`` each slice, and the running totals of the former's group."""
    boundary_row = f"struct({', '.join(['_group', *value_cols, *totals])})"
    boundaries = (
        df.filter("_opens OR _closes")
        .groupBy("_slice")
        .agg(
            F.expr(f"max_by({boundary_row}, _opens) AS _first"),
            F.expr(f"max_by({boundary_row}, _closes) AS _last"),
        )
    )
    running_totals = boundaries.selectExpr(
        "*",
        *(
            f"sum(_last.{name}) OVER (PARTITION BY _last._group ORDER BY _slice) AS {name}"
            for name in totals
        ),
    )
    return running_totals.selectExpr(
        "_slice",
        "lag(_last) OVER (ORDER BY _slice) AS _before",
        "lead(_first) OVER (ORDER BY _slice) AS _after",
        *(f"lag({name}) OVER (ORDER BY _slice) AS _carried_{name}" for name in totals),
    )
