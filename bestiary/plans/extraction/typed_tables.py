"""Typed tables built from the raw documents, with schemas that evolve with the API."""

from __future__ import annotations

import hashlib
from collections.abc import Mapping
from functools import partial
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bestiary.concurrency import run_concurrently
from bestiary.operators.frames import create_empty_df
from bestiary.operators.joins import filter_to_scope
from bestiary.operators.json_profile import profile_json
from bestiary.operators.parsing import with_parsed_json
from bestiary.plans.extraction.document_types import (
    FIELD_PATHS,
    infer_field_types,
    get_type_changes,
    cast_document_sql,
)
from bestiary.plans.extraction.documents import filter_successful
from bestiary.sources.folders import Folder
from bestiary.sources.inputs import read_input_stream
from bestiary.sources.scratch import materialize, resolve_output_folder
from bestiary.sources.tables import AppendTable
from bestiary.streaming.consumers import Consumer, run_consumers


class TypedTables:
    """One typed table per endpoint, the ``raw`` documents, and the ``registry`` of JSON types used to infer schemas.

    Each batch is written with the schema current at ingestion, to one folder per schema version. Widening a schema
    rewrites no data: batches that predate the latest schema are cast from their raw documents on read.
    """

    def __init__(self, root: Folder):
        self.root = root
        registry_schema = (
            "endpoint string, path string, kind string, first_seen timestamp_ntz"
        )
        lineage_schema = (
            "response_id bigint, run_id bigint, url string, fetched_at timestamp_ntz"
        )
        self.registry = AppendTable(root / "schema_registry", registry_schema)
        self.raw = AppendTable(
            root / "raw_documents", f"{lineage_schema}, endpoint string, body string"
        )

    def ingest(self, responses: DataFrame, batch_id: int) -> None:
        """Append the new JSON objects in a batch of responses, widening the schemas as needed."""
        new_responses = responses.distinct()
        if self.raw.batches(before=batch_id):
            ingested = filter_to_scope(
                self.raw.read(before=batch_id),
                materialize(responses.select("response_id")),
            )
            new_responses = new_responses.join(ingested, "response_id", "left_anti")
        json_objects = (
            with_parsed_json(new_responses, "body", "struct<>")
            .filter("doc IS NOT NULL")
            .drop("doc")
        )
        self.raw.append(json_objects.sortWithinPartitions("endpoint"), batch_id)
        if not self.raw.has(batch_id):
            return

        documents = self.raw.read_batches([batch_id]).drop("batch")
        self.registry.append(
            profile_json(documents, "endpoint", "body", "fetched_at", FIELD_PATHS),
            batch_id,
        )
        schemas = (
            documents.select("endpoint")
            .distinct()
            .join(infer_field_types(self.registry.read()), "endpoint", "left")
        )

        def append_typed_documents(
            endpoint: str, field_types: Mapping[str, str] | None
        ) -> None:
            self._table(endpoint, field_types or {}).append(
                _cast_documents(documents, endpoint, field_types or {}), batch_id
            )

        run_concurrently(
            self.root.spark,
            [partial(append_typed_documents, *row) for row in schemas.collect()],
        )

    def read(self, endpoint: str) -> DataFrame:
        """Return all documents of an endpoint, cast to its latest schema in the ``document`` column."""
        schema_row = infer_field_types(
            self.registry.read().filter(F.col("endpoint") == endpoint)
        ).first()
        field_types = schema_row.types if schema_row else {}
        table = self._table(endpoint, field_types)
        older_documents = self.raw.read(before=min(table.batches(), default=None))
        return table.read().unionByName(
            _cast_documents(older_documents, endpoint, field_types)
        )

    def change_log(self) -> DataFrame:
        """Return every field addition and type widening, with the row count of the endpoint's table."""
        document_counts = (
            self.raw.read()
            .groupBy("endpoint")
            .agg(F.count("*").alias("typed_documents"))
        )
        return get_type_changes(self.registry.read()).join(document_counts, "endpoint")

    def _table(self, endpoint: str, field_types: Mapping[str, str]) -> AppendTable:
        schema = (
            _cast_documents(
                create_empty_df(self.root.spark, self.raw.schema), endpoint, field_types
            )
            .schema.toNullable()
            .toDDL()
        )
        version = hashlib.sha256(schema.encode()).hexdigest()[:16]
        return AppendTable(
            self.root / f"typed/endpoint={quote(endpoint, safe='')}/schema={version}",
            schema,
        )


def _cast_documents(
    raw_documents: DataFrame, endpoint: str, field_types: Mapping[str, str]
) -> DataFrame:
    parsed = with_parsed_json(
        raw_documents.filter(F.col("endpoint") == endpoint), "body", "variant"
    )
    return parsed.selectExpr(
        "* EXCEPT (endpoint, body, doc)",
        f"{cast_document_sql('doc', field_types)} AS document",
    )


def evolve_document_schemas(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Write each endpoint's documents to a table under ``typed``, evolving its schema as API fields appear or change.

    Returns one row each time a field was ``added`` or ``widened``, with the timestamp of the first such document
    and the number of documents in the endpoint's table. ``*`` in a field path stands for dynamic map keys.
    """
    tables = TypedTables(resolve_output_folder(spark, output))
    responses = filter_successful(read_input_stream(spark, data_dir, "api_responses"))
    run_consumers([Consumer(responses, tables.ingest, tables.registry.folder)], every)
    return tables.change_log()
