"""Helpers for reading and writing Parquet test tables without Spark."""

from __future__ import annotations

import random
from collections.abc import Iterator, Sequence
from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq

from bestiary.sources.inputs import SCHEMAS

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}


def write_tables(data_dir: Path, **tables: Sequence[tuple]) -> str:
    """Create a data directory with the given rows, leaving all other tables empty."""
    for name in SCHEMAS:
        append_rows(data_dir, name, tables.get(name, []))
    return str(data_dir)


def append_rows(data_dir: Path | str, table: str, rows: Sequence[tuple]) -> None:
    """Append ``rows`` to a table as a new Parquet file."""
    schema = pa.schema(
        (name, _ARROW_TYPES[data_type])
        for name, data_type in map(str.split, SCHEMAS[table].split(","))
    )
    table_dir = Path(data_dir) / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    pq.write_table(
        pa.Table.from_pylist(records, schema),
        table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet",
    )


def read_rows(data_dir: str, table: str) -> list[SimpleNamespace]:
    return [
        SimpleNamespace(**row)
        for row in pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()
    ]


def arrivals(
    source_dir: str, target_dir: Path, streamed_tables: Sequence[str], parts: int
) -> Iterator[str]:
    """Copy a data directory, appending ``streamed_tables`` in batches and yielding the target path after each batch.

    Rows are shuffled, so most of them arrive late. Only ``landed_files`` stays in order, because the first write to
    a path takes precedence.
    """
    rows_by_table = {
        name: [tuple(vars(row).values()) for row in read_rows(source_dir, name)]
        for name in SCHEMAS
    }
    write_tables(
        target_dir,
        **{
            name: rows_by_table[name] for name in SCHEMAS if name not in streamed_tables
        },
    )
    for name in streamed_tables:
        random.Random(1).shuffle(rows_by_table[name])
    rows_by_table["landed_files"].sort(key=lambda row: row[0])
    for batch_index in range(parts):
        for name in streamed_tables:
            batch_size = -(-len(rows_by_table[name]) // parts)
            append_rows(
                target_dir,
                name,
                rows_by_table[name][
                    batch_index * batch_size : (batch_index + 1) * batch_size
                ],
            )
        yield str(target_dir)


def list_visible_files(root_dir: str) -> set[Path]:
    """Return relative file paths under a directory, excluding the hidden and metadata paths that readers skip."""
    files = (
        path.relative_to(root_dir)
        for path in Path(root_dir).rglob("*")
        if path.is_file()
    )
    return {
        path
        for path in files
        if not any(part.startswith(("_", ".")) for part in path.parts)
    }
