"""Reconcile audited crawls from requests to landed files, and from those files to staging and storage.

Documents are compared by fingerprint to avoid shuffling their contents.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bestiary.concurrency import run_concurrently
from bestiary.functions.fingerprints import json_fingerprint
from bestiary.functions.json_numbers import to_unwrapped_json
from bestiary.functions.json_values import parse_integer
from bestiary.functions.sql_text import is_one_of
from bestiary.model import ENTITY_TABLES, LINK_TABLES, STORAGE_TABLES
from bestiary.operators.frames import (
    repartition_small_scan,
    union_all,
    with_opaque_column,
)
from bestiary.operators.joins import skew_join
from bestiary.operators.parsing import with_parsed_json
from bestiary.plans.extraction.documents import get_latest_per_url, reduce_documents
from bestiary.plans.staging.feed import (
    ROW_KEY,
    VALUE_COLUMNS,
    build_document_schema,
    to_common_schema,
    offered_rows,
    entity_list_sql,
)
from bestiary.plans.staging.files import deduplicate_writes, route_writes, split_files
from bestiary.session import exact_variants
from bestiary.sources.inputs import read_input
from bestiary.sources.scratch import materialize, resolve_output_folder
from bestiary.sources.tables import SnapshotTable

_SOURCE_KEY = ["filename", "file_position"]
_ROW_COUNT_COLUMNS = ["stored", "rejected", "missing", "surplus"]


def landing_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that every audited crawl run landed exactly the documents that it fetched.

    Within a run, the latest successful request per URL counts if its body can be reduced to a document, and the
    latest write per path counts if it is a single JSON array. The result has ``fetched`` and ``landed`` counts per
    run, entity and document id. The status is ``lost`` if nothing landed, ``stray`` if nothing was fetched,
    ``altered`` if a fingerprint appears on only one side, ``miscounted`` if only the counts differ, and otherwise ``ok``.
    """
    log_df = read_input(spark, data_dir, "audit_crawl")
    requests_df = log_df.filter("kind = 'request' AND http_status = 200").selectExpr(
        "run_id",
        "location AS url",
        "logged_at AS fetched_at",
        "entry_id AS response_id",
        "endpoint",
        "body",
    )
    reduced_df = with_parsed_json(
        reduce_documents(repartition_small_scan(requests_df)),
        "document",
        "struct<id: variant>",
    )
    fetched_df = _with_fingerprint(reduced_df, "document").selectExpr(
        "run_id",
        "url",
        "fetched_at",
        "response_id",
        "endpoint AS entity",
        f"{parse_integer('doc.id')} AS doc_id",
        "value",
    )
    fetched_df = (
        get_latest_per_url(fetched_df)
        .filter("value IS NOT NULL")
        .withColumn("is_fetched", F.lit(True))
    )
    landed_df = _fingerprint_elements(
        deduplicate_writes(_get_routed_writes(log_df), ["run_id", "path"], "max")
    ).withColumn("is_fetched", F.lit(False))

    document_keys = ["run_id", "entity", "doc_id"]
    status_expr = """CASE WHEN landed = 0 THEN 'lost' WHEN fetched = 0 THEN 'stray' WHEN one_sided THEN 'altered'
                     WHEN fetched <> landed THEN 'miscounted' ELSE 'ok' END AS status"""
    report_df = (
        union_all(
            df.select(*document_keys, "value", "is_fetched")
            for df in (fetched_df, landed_df)
        )
        .groupBy(*document_keys, "value")
        .agg(
            F.expr("count_if(is_fetched) AS requests"),
            F.expr("count_if(NOT is_fetched) AS elements"),
        )
        .groupBy(*document_keys)
        .agg(
            F.sum("requests").alias("fetched"),
            F.sum("elements").alias("landed"),
            F.expr("bool_or(requests = 0 OR elements = 0) AS one_sided"),
        )
    )
    with exact_variants(spark):
        return materialize(
            report_df.selectExpr(*document_keys, "fetched", "landed", status_expr)
        )


def warehouse_reconciliation(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Trace every audited landed document to its staged row and to its stored or rejected rows.

    The result has one row per staged row, per unstaged document, and per change found only in the load audit. The
    status is ``skipped`` (path already written), ``lost`` (never staged), ``unknown`` (loaded but not staged),
    ``stray`` (no source document), ``repeated`` (already staged), ``altered`` (value or entity differs) or ``staged``.
    ``stored`` and ``rejected`` count the candidate rows found in their expected target, ``missing`` counts those not
    found, and ``surplus`` counts any other rows loaded for the change. Discrepancies go to the ``unaccounted`` table.
    """
    staged_df = repartition_small_scan(read_input(spark, data_dir, "audit_staged"))
    parsed_df = with_parsed_json(staged_df, "data", "variant")
    intermediate_dfs = [
        _get_landed_documents(
            _get_routed_writes(read_input(spark, data_dir, "audit_crawl"))
        ),
        _with_fingerprint(parsed_df, "nvl2(doc, data, NULL)").select(
            "change_id", *_SOURCE_KEY, "entity", "value"
        ),
        _reconcile_row_counts(staged_df, read_input(spark, data_dir, "audit_loaded")),
    ]
    with exact_variants(spark):
        documents_df, changes_df, counts_df = run_concurrently(
            spark, [partial(materialize, df) for df in intermediate_dfs]
        )

    loadable_df = documents_df.filter("is_first").selectExpr(
        *_SOURCE_KEY, "file_id", "struct(entity, value) AS landed"
    )
    first_changes_df = changes_df.groupBy(*_SOURCE_KEY).agg(
        F.min("change_id").alias("first_change")
    )
    lineage_df = skew_join(
        changes_df, loadable_df.join(first_changes_df, _SOURCE_KEY), _SOURCE_KEY, "left"
    ).selectExpr(
        "file_id",
        "nvl2(file_id, file_position, NULL) AS file_position",
        "change_id",
        """CASE WHEN file_id IS NULL THEN 'stray' WHEN change_id > first_change THEN 'repeated'
                WHEN entity = landed.entity AND value = landed.value THEN 'staged' ELSE 'altered' END AS status""",
    )
    unstaged_df = skew_join(
        documents_df,
        first_changes_df.withColumn("is_first", F.lit(True)),
        ["is_first", *_SOURCE_KEY],
        "left_anti",
    )
    status_expr = "if(is_first, 'lost', 'skipped') AS status"
    report_parts = [
        lineage_df.join(counts_df, "change_id", "full"),
        unstaged_df.selectExpr("*", status_expr, "offers AS missing"),
    ]
    report_df = union_all(report_parts).fillna(
        {"status": "unknown", **dict.fromkeys(_ROW_COUNT_COLUMNS, 0)}
    )
    report_df = materialize(
        report_df.select(
            "file_id", "file_position", "change_id", "status", *_ROW_COUNT_COLUMNS
        )
    )
    discrepancies_df = report_df.filter(
        "status <> 'staged' OR missing > 0 OR surplus > 0"
    )
    SnapshotTable(resolve_output_folder(spark, output) / "unaccounted").publish(
        discrepancies_df
    )
    return report_df


def _get_routed_writes(log_df: DataFrame) -> DataFrame:
    columns = "run_id", "entry_id AS file_id", "location AS path", "body AS content"
    return route_writes(log_df.filter("kind = 'write'").selectExpr(*columns))


def _with_fingerprint(df: DataFrame, json_expr: str) -> DataFrame:
    """Add a fingerprint of ``json_expr`` as ``value``. Equivalent JSON values have the same fingerprint."""
    return with_opaque_column(
        with_opaque_column(df, "value", json_expr), "value", json_fingerprint("value")
    )


def _fingerprint_elements(files_df: DataFrame) -> DataFrame:
    return _with_fingerprint(
        split_files(files_df).filter("reason IS NULL"), to_unwrapped_json("data")
    )


def _get_landed_documents(writes_df: DataFrame) -> DataFrame:
    """Return one row per document in each write.

    ``is_first`` flags the first write to a path, and ``offers`` is the document's candidate row count.
    """
    parsed_df = with_parsed_json(
        _fingerprint_elements(deduplicate_writes(writes_df, ["file_id"])),
        "data",
        build_document_schema(*LINK_TABLES),
    )
    entity_count_expr = (
        f"int({is_one_of('entity', (table.entity for table in ENTITY_TABLES))})"
    )
    row_count_expr = f"bigint({entity_count_expr} + coalesce(array_size({entity_list_sql(LINK_TABLES)}), 0)) AS offers"
    documents_df = parsed_df.selectExpr(
        "path",
        "file_id",
        "position AS file_position",
        "entity",
        "value",
        row_count_expr,
    )
    first_writes_df = writes_df.groupBy("path").agg(F.min("file_id").alias("first_id"))
    return skew_join(documents_df, first_writes_df, ["path"]).selectExpr(
        "* EXCEPT (path, first_id)",
        "path AS filename",
        "file_id = first_id AS is_first",
    )


def _reconcile_row_counts(staged_df: DataFrame, loaded_df: DataFrame) -> DataFrame:
    """Count the ``stored``, ``rejected`` and ``missing`` candidate rows and the ``surplus`` loaded rows per change."""

    def to_comparison_rows(
        df: DataFrame, valid_condition: str, is_expected: bool
    ) -> DataFrame:
        values_expr = (
            f"if({valid_condition}, struct({', '.join(VALUE_COLUMNS)}), NULL) AS values"
        )
        return df.selectExpr(*ROW_KEY, values_expr, f"{is_expected} AS is_offer")

    candidates_df = offered_rows(
        staged_df.select("change_id", "entity", "data"), *STORAGE_TABLES
    )
    expected_df = to_comparison_rows(
        to_common_schema(candidates_df, "change_id", "reason"), "reason IS NULL", True
    )
    return (
        expected_df.unionByName(
            to_comparison_rows(loaded_df, "target <> 'quarantine'", False)
        )
        .groupBy(*ROW_KEY, "values")
        .agg(
            F.max("is_offer").alias("is_offered"),
            F.expr("count_if(NOT is_offer) AS copies"),
        )
        .groupBy("change_id")
        .agg(
            F.expr(
                "count_if(is_offered AND copies > 0 AND values IS NOT NULL) AS stored"
            ),
            F.expr(
                "count_if(is_offered AND copies > 0 AND values IS NULL) AS rejected"
            ),
            F.expr("count_if(is_offered AND copies = 0) AS missing"),
            F.expr("sum(copies) - count_if(is_offered AND copies > 0) AS surplus"),
        )
    )
