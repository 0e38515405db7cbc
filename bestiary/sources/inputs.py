"""Schemas and readers for the input tables, each a Parquet file or directory named ``<table>.parquet``."""

from __future__ import annotations

from collections.abc import Iterator, Mapping

from pyspark.sql import DataFrame, SparkSession

from bestiary.model import DIM_STAT, STORAGE_TABLES, STORED_TABLES
from bestiary.operators.frames import create_empty_df
from bestiary.sources.folders import Folder

SCHEMAS = {
    "listing_pages": (
        "page_id bigint, run_id bigint, site string, endpoint string, page_offset bigint, page_limit int, "
        "fetched_at timestamp_ntz, http_status int, body string"
    ),
    "api_responses": (
        "response_id bigint, run_id bigint, endpoint string, url string, fetched_at timestamp_ntz, "
        "http_status int, body string"
    ),
    "landed_files": "file_id bigint, path string, landed_at timestamp_ntz, content string",
    "staged_docs": (
        "change_id bigint, entity string, change_type string, data string, filename string, amnd_user string, "
        "amnd_date timestamp_ntz"
    ),
    "repaired_docs": "repair_id bigint, change_id bigint, repaired_at timestamp_ntz, data string",
    "audit_crawl": (
        "entry_id bigint, kind string, run_id bigint, endpoint string, logged_at timestamp_ntz, location string, "
        "http_status int, body string"
    ),
    "audit_staged": (
        "change_id bigint, entity string, data string, filename string, file_position int, amnd_user string, "
        "amnd_date timestamp_ntz"
    ),
    "audit_loaded": (
        "row_id bigint, target string, table_name string, change_id bigint, position int, ref_id bigint, "
        "creature_id bigint, name string, base_stat int, reason string"
    ),
    **{table.name: table.schema for table in STORED_TABLES},
}

FILE_STREAM_OPTIONS = {
    # Process a backlog in micro-batches of about this size to limit reprocessing after a restart.
    "maxBytesPerTrigger": 2**40,
    # Files moved into the directory keep their original modification time and must not be skipped as too old.
    "maxFileAge": "36500d",
}


def read_input(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        f"{data_dir}/{table_name}.parquet"
    )


class StoredTables(Mapping[str, DataFrame]):
    """The nine previously loaded storage tables, keyed by name and read lazily on access."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self._spark, self._data_dir = spark, data_dir

    def __getitem__(self, name: str) -> DataFrame:
        if name == DIM_STAT.name:
            return create_empty_df(self._spark, DIM_STAT.schema)
        return read_input(self._spark, self._data_dir, name)

    def __iter__(self) -> Iterator[str]:
        return (table.name for table in STORAGE_TABLES)

    def __len__(self) -> int:
        return len(STORAGE_TABLES)


def read_input_stream(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table as a stream of its existing files, followed by new files as they arrive."""
    reader = spark.readStream.schema(SCHEMAS[table_name]).options(**FILE_STREAM_OPTIONS)
    location = Folder(spark, f"{data_dir}/{table_name}.parquet")
    # The file stream source accepts a single file only as a glob pattern, hence the braces.
    return reader.parquet(
        f"{data_dir}/{{{table_name}}}.parquet" if location.is_file() else location.path
    )
