"""Helpers for comparing results as multisets of rows."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import DataFrame

from bestiary.sources.inputs import SCHEMAS


def run_duckdb_query(data_dir: str, statement: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB statement against a data directory and return its column names and rows."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            table_path = Path(data_dir) / f"{name}.parquet"
            connection.execute(
                f"CREATE VIEW {name} AS FROM read_parquet('{table_path / '*' if table_path.is_dir() else table_path}')"
            )
        result = connection.sql(statement)
        return result.columns, result.fetchall()


def assert_matches_sql(result_df: DataFrame, data_dir: str, statement: str) -> None:
    columns, rows = run_duckdb_query(data_dir, statement)
    assert result_df.columns == columns
    assert_same_rows(result_df, rows)


def assert_same_rows(
    result: DataFrame | Iterable[tuple], expected: Iterable[tuple]
) -> None:
    """Assert that rows and their duplicate counts match, ignoring order. Doubles are compared with a tolerance."""
    actual = result.collect() if isinstance(result, DataFrame) else result
    actual, expected = (
        [_normalize_value(row) for row in rows] for rows in (actual, expected)
    )
    actual_counts, expected_counts = (
        Counter(map(_mask_floats, rows)) for rows in (actual, expected)
    )
    assert (
        list(actual_counts - expected_counts)[:5],
        list(expected_counts - actual_counts)[:5],
    ) == ([], []), "surplus and missing rows"
    assert _extract_floats(actual) == pytest.approx(_extract_floats(expected), rel=1e-9)


def _normalize_value(value: object) -> object:
    if isinstance(value, dict):
        value = list(value.values())
    return (
        tuple(map(_normalize_value, value))
        if isinstance(value, (list, tuple))
        else value
    )


def _mask_floats(row: tuple) -> tuple:
    return tuple(float if isinstance(value, float) else value for value in row)


def _extract_floats(rows: list[tuple]) -> list[float]:
    ordered = sorted(rows, key=lambda row: repr(_mask_floats(row)))
    return [value for row in ordered for value in row if isinstance(value, float)]
