"""End-to-end warehouse pipelines."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from bestiary.model import ENTITIES, StorageTable
from bestiary.operators.joins import skew_join
from bestiary.plans.extraction.documents import get_latest_response_ids
from bestiary.plans.extraction.run import DELIVERY_KEY, LandingZone
from bestiary.plans.marts.views import VIEWS, Marts
from bestiary.plans.storage.tables import LOAD_GROUPS, Storage
from bestiary.sources.folders import Folder
from bestiary.sources.inputs import read_input
from bestiary.sources.json_arrays import stream_file_writes
from bestiary.sources.scratch import resolve_output_folder
from bestiary.streaming.consumers import Consumer, run_consumers
from bestiary.streaming.loads import build_storage_consumer
from bestiary.streaming.staging import Staging, read_landing_stream


class LineageColumn(NamedTuple):
    """A lineage column propagated to storage, computed by evaluating ``sql`` on the staged row."""

    column: str
    type: str
    sql: str


FILE_LINEAGE = (
    LineageColumn("filename", "string", "filename"),
    LineageColumn("file_position", "int", "position"),
)

_LANDING_PATH_PATTERN = "/batch=([0-9]+)/run_id=(-?[0-9]+)/[^/]*$"
DELIVERY_LINEAGE = (
    LineageColumn(
        "landing_batch",
        "bigint",
        f"regexp_extract(filename, '{_LANDING_PATH_PATTERN}', 1)",
    ),
    LineageColumn(
        "run_id", "bigint", f"regexp_extract(filename, '{_LANDING_PATH_PATTERN}', 2)"
    ),
    LineageColumn("endpoint", "string", "entity"),
    *FILE_LINEAGE,
)


class Warehouse:
    """The staging and storage layers under ``root``, and the loads between them."""

    def __init__(self, root: Folder, lineage: Sequence[LineageColumn] = FILE_LINEAGE):
        self.staging = Staging(root)
        self.storage = Storage(
            root, ", ".join(f"{field.column} {field.type}" for field in lineage)
        )
        self._lineage = [
            f"CAST({field.sql} AS {field.type}) AS {field.column}" for field in lineage
        ]

    def load(self, file_writes: DataFrame, every: str | None = None) -> None:
        """Stage a stream of landed files and load the nine storage tables from staging.

        Each link table has a dedicated consumer, and the five entity tables share one.
        """
        staging_consumer = self.staging.consumer(file_writes)
        storage_consumers = [self._storage_load(tables) for tables in LOAD_GROUPS]
        if every:
            run_consumers([staging_consumer, *storage_consumers], every)
        else:
            run_consumers([staging_consumer])
            run_consumers(storage_consumers)

    def create_mart_views(self) -> Marts:
        marts = Marts(self.storage.read_all())
        for name in VIEWS:
            marts.create_view(name)
        return marts

    def create_views(self) -> None:
        """Register temp views for the marts and storage tables by name, and for staging as ``staging_<entity>``.

        In the staging views ``data`` is a VARIANT, so it supports path expressions like ``data:generation.id::int``.
        """
        self.create_mart_views()
        for name, df in self.storage.read_all().items():
            df.createOrReplaceTempView(name)
        for entity, table in self.staging.tables.items():
            table.read().drop("content").createOrReplaceTempView(
                f"staging_{entity.replace('-', '_')}"
            )

    def _storage_load(self, tables: Sequence[StorageTable]) -> Consumer:
        documents = self.staging.stream(*(table.entity for table in tables))
        return build_storage_consumer(
            documents.selectExpr("entity", "data", *self._lineage),
            self.storage,
            tables,
            "warehouse",
        )


def build_warehouse(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    every: str | None = None,
    landing: str | None = None,
) -> DataFrame:
    """Build the warehouse from scratch: stage the landed files, load storage and create the four marts.

    Files are read from the ``landing`` folder if given, otherwise from the ``landed_files`` log. Reruns ingest
    only new files. The marts are registered as views and returned as one DataFrame, labeled by letter:
    counts per type (a) and move (b), stat totals (c) and the type-by-generation matrix (d).
    """
    warehouse = Warehouse(resolve_output_folder(spark, output))
    warehouse.load(read_landing_stream(spark, data_dir, landing), every)
    return warehouse.create_mart_views().all_rows()


def query_warehouse(spark: SparkSession, warehouse: str, statement: str) -> DataFrame:
    """Run a SQL query against the staging, storage and mart views of an existing warehouse."""
    root = Folder(spark, warehouse)
    if not (root / "storage").exists():
        raise FileNotFoundError(
            f"{warehouse} holds no warehouse; build_warehouse makes one"
        )
    Warehouse(root).create_views()
    return spark.sql(statement)


def crawl_to_marts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Process raw documents through landing, staging and storage, and build the four marts for each crawl run.

    All runs share the same jobs and tables and are distinguished by ``run_id``. Storage is append-only, so the marts
    exclude rows from files superseded by a newer API response. Returns the same output as :func:`build_warehouse`,
    broken down by run.
    """
    root = resolve_output_folder(spark, output)
    responses = read_input(spark, data_dir, "api_responses")
    latest_response_ids = get_latest_response_ids(responses).selectExpr(
        "*", "requested_as AS endpoint"
    )
    landing = LandingZone(root)
    landing.land(
        responses,
        latest_response_ids.filter(latest_response_ids.endpoint.isin(*ENTITIES)),
    )
    warehouse = Warehouse(root, DELIVERY_LINEAGE)
    warehouse.load(stream_file_writes(landing.files.folder))
    tables = warehouse.storage.read_all()
    if landing.withdrawn.batches():
        superseded = landing.withdrawn.read()
        tables = {
            name: skew_join(df, superseded, DELIVERY_KEY, "left_anti")
            for name, df in tables.items()
        }
    return Marts(tables, within=["run_id"]).all_rows()
