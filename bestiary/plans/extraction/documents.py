"""Project fetched documents onto their declared paths and write them to landing files."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bestiary.concurrency import run_concurrently
from bestiary.functions.json_values import build_struct_type
from bestiary.functions.projection import Projection, error_reason_sql
from bestiary.functions.sql_text import case_when, literal
from bestiary.model import DECLARED_PATHS
from bestiary.operators.frames import repartition_small_scan, with_opaque_column
from bestiary.operators.joins import skew_join
from bestiary.operators.parsing import with_parsed_json, with_typed_json
from bestiary.operators.ranking import latest_per_key
from bestiary.sources.folders import Folder, OwnedFolder
from bestiary.sources.inputs import read_input
from bestiary.sources.json_arrays import PublishedFiles, write_json_arrays
from bestiary.sources.scratch import (
    materialize,
    materialize_and_measure,
    resolve_output_folder,
)
from bestiary.sources.tables import SnapshotTable

RESPONSE_ORDER = ("fetched_at", "response_id")

# Superset schema covering the reduced documents of all endpoints.
REDUCED_SCHEMA = """
    id bigint, name string, generation struct<id: bigint>,
    stats array<struct<base_stat: int, stat: struct<id: bigint>>>,
    creature array<struct<creature: struct<id: bigint>>>,
    varieties array<struct<creature: struct<id: bigint>>>,
    learned_by_creature array<struct<id: bigint>>"""

# Paths and schema for creature details that the warehouse doesn't store.
CREATURE_DETAIL_PATHS = (
    "types.slot",
    "types.type.url",
    "moves.move.url",
    "moves.details.level",
    "images.front view",
)
CREATURE_DETAIL_SCHEMA = """
    id bigint, name string,
    types array<struct<slot: bigint, type: struct<id: bigint>>>,
    moves array<struct<move: struct<id: bigint>, details: array<struct<level: bigint>>>>,
    images struct<`front view`: string>"""


def filter_successful(responses: DataFrame) -> DataFrame:
    return responses.filter("http_status = 200").drop("http_status")


def get_latest_per_url(responses: DataFrame) -> DataFrame:
    """Return the latest response per run and URL. This shuffles all columns, so reduce bodies first if possible."""
    return latest_per_key(responses, ["run_id", "url"], RESPONSE_ORDER)


def reduce_documents(
    responses: DataFrame,
    paths_by_endpoint: Mapping[str, Sequence[str]] = DECLARED_PATHS,
) -> DataFrame:
    """Project each ``body`` onto its id, its name and the paths declared for its ``endpoint``.

    Accepted rows have the projected JSON in ``document`` and a null body. Rejected rows keep their body
    and have a rejection ``reason``.
    """
    projections = {
        endpoint: Projection(paths)
        for endpoint, paths in paths_by_endpoint.items()
        if paths
    }
    default_projection = Projection([])
    field_types = {
        key: "variant"
        for projection in (default_projection, *projections.values())
        for key in projection.keys
    }
    branches = (
        (f"endpoint = {literal(endpoint)}", projection.text("doc"))
        for endpoint, projection in projections.items()
    )
    projection_sql = case_when(branches, otherwise=default_projection.text("doc"))
    projected = with_opaque_column(
        with_parsed_json(responses, "body", build_struct_type(field_types)),
        "text",
        projection_sql,
    )
    return projected.withColumn("reason", F.expr(error_reason_sql("text"))).selectExpr(
        *(column for column in responses.columns if column != "body"),
        "if(reason IS NULL, text, NULL) AS document",
        "reason",
        "if(reason IS NULL, NULL, body) AS body",
    )


def reduce_latest_responses(
    responses: DataFrame,
    paths_by_endpoint: Mapping[str, Sequence[str]] = DECLARED_PATHS,
) -> DataFrame:
    """Return the latest successful response per run and URL, projected onto its endpoint's paths."""
    return get_latest_per_url(
        reduce_documents(
            repartition_small_scan(filter_successful(responses)), paths_by_endpoint
        )
    )


def get_latest_response_ids(responses: DataFrame) -> DataFrame:
    """Return the id and ``requested_as`` endpoint of the latest successful response per run and URL."""
    response_metadata = filter_successful(responses).selectExpr(
        "run_id", "url", *RESPONSE_ORDER, "endpoint AS requested_as"
    )
    return get_latest_per_url(response_metadata)


def reduce_selected_responses(
    responses: DataFrame, selected_ids: DataFrame
) -> DataFrame:
    """Join rows from :func:`get_latest_response_ids` to their documents, reduced for each row's assigned ``endpoint``.

    Bodies are reduced map-side, and only within the range of the selected ids, which increase over time. An accepted
    body is therefore shuffled only if its assigned endpoint differs from the requested one.
    """
    selected_ids, metrics = materialize_and_measure(
        selected_ids,
        low="min(response_id)",
        high="max(response_id)",
        foreign="count_if(endpoint <> requested_as)",
    )
    join_keys = ["response_id", "endpoint"]
    bodies = filter_successful(responses).filter(
        F.col("response_id").between(metrics["low"], metrics["high"])
    )
    bodies = bodies.select(*join_keys, "body")
    bodies_to_reduce = repartition_small_scan(bodies)
    if metrics["foreign"]:
        reassigned_ids = materialize(
            selected_ids.filter("endpoint <> requested_as")
            .select(*join_keys)
            .distinct()
        )
        bodies_to_reduce = bodies_to_reduce.unionByName(
            skew_join(bodies.drop("endpoint"), reassigned_ids, ["response_id"])
        )
    return selected_ids.drop("requested_as").join(
        reduce_documents(bodies_to_reduce).dropDuplicates(join_keys), join_keys
    )


def get_rejected_documents(reduced_docs: DataFrame) -> DataFrame:
    return reduced_docs.filter("reason IS NOT NULL").select(
        "run_id", "url", "response_id", "endpoint", "reason", "body"
    )


def write_run_files(df: DataFrame, element_sql: str, folder: OwnedFolder) -> None:
    """Write ``element_sql`` values to JSON array files per run and endpoint: ``run_id=<run>/part-<n>-<endpoint>.json``.

    The rows are range partitioned, so a small listing produces one file and a large one is split across many tasks.
    Range partitioning scans the input twice, so ``df`` should be materialized.
    """
    partitioned_df = df.repartitionByRange(
        "run_id", "endpoint", F.xxhash64(*df.columns)
    )
    write_json_arrays(
        partitioned_df,
        folder,
        element=element_sql,
        directory="'run_id=' || run_id",
        ending="endpoint",
    )


def write_documents(accepted_docs: DataFrame, folder: OwnedFolder) -> None:
    """Write reduced documents as files that the staging loader can route."""
    write_run_files(
        accepted_docs.select("run_id", "endpoint", "url", "document"),
        "document",
        folder,
    )


def project_endpoint(
    responses: DataFrame,
    endpoint: str,
    paths: Sequence[str],
    schema: str,
    quarantine_folder: Folder,
) -> DataFrame:
    """Project one endpoint's latest documents onto ``paths`` and return them as the typed columns of ``schema``."""
    reduced_docs = materialize(
        reduce_latest_responses(
            responses.filter(F.col("endpoint") == endpoint), {endpoint: paths}
        )
    )
    SnapshotTable(quarantine_folder).publish(get_rejected_documents(reduced_docs))
    return with_typed_json(
        repartition_small_scan(reduced_docs.filter("reason IS NULL")),
        "document",
        schema,
    ).select("run_id", "url", "doc.*")


def process_documents(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Reduce every fetched document to its id, name and declared paths, and write it to a JSON array file.

    The latest successful response per crawl run and URL is used, and URLs within it are converted to ids. The job
    fully overwrites ``processed`` and writes documents that can't be reduced to ``quarantine/documents``.
    The result has a row per landed document with its generation, the ``linked_ids`` from its array and their
    ``base_stats``, each null where it doesn't apply to the endpoint.
    """
    output_folder = resolve_output_folder(spark, output)
    reduced_docs = materialize(
        reduce_latest_responses(read_input(spark, data_dir, "api_responses"))
    )
    accepted_docs = reduced_docs.filter("reason IS NULL")
    quarantine_rejected = partial(
        SnapshotTable(output_folder / "quarantine/documents").publish,
        get_rejected_documents(reduced_docs),
    )

    def publish_accepted() -> None:
        with PublishedFiles(output_folder / "processed").replacing() as pending_folder:
            write_documents(accepted_docs, pending_folder)

    run_concurrently(spark, [publish_accepted, quarantine_rejected])
    return with_typed_json(
        repartition_small_scan(accepted_docs), "document", REDUCED_SCHEMA
    ).selectExpr(
        "run_id",
        "url",
        "endpoint",
        "doc.id",
        "doc.name",
        "doc.generation.id AS generation_id",
        """coalesce(doc.stats.stat.id, doc.creature.creature.id, doc.varieties.creature.id,
                    doc.learned_by_creature.id) AS linked_ids""",
        "doc.stats.base_stat AS base_stats",
    )


def project_paths(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Project creature documents onto their types, their moves with levels, and their front image.

    These paths traverse nested arrays and share prefixes. For other paths or endpoints, call
    :func:`project_endpoint`. Documents with a missing path are written to ``quarantine/creature_details``.
    """
    responses = read_input(spark, data_dir, "api_responses")
    quarantine_folder = (
        resolve_output_folder(spark, output) / "quarantine/creature_details"
    )
    details = project_endpoint(
        responses,
        "creature",
        CREATURE_DETAIL_PATHS,
        CREATURE_DETAIL_SCHEMA,
        quarantine_folder,
    )
    return details.selectExpr("* EXCEPT (images)", "images.`front view` AS front_view")


def projection_failures(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Report which fetched documents fail projection and why, and quarantine them with their bodies.

    The ``reason`` is the first of these that applies anywhere in a document: ``unreadable`` (not a JSON object),
    ``missing_key``, ``bad_element`` (an array contains a non-object), ``path_too_short`` (a path ends at an object
    or a non-empty array) or ``bad_url`` (no id in the URL's second-to-last segment).
    """
    rejected_docs = get_rejected_documents(
        reduce_latest_responses(read_input(spark, data_dir, "api_responses"))
    )
    return (
        SnapshotTable(resolve_output_folder(spark, output) / "quarantine/documents")
        .publish(rejected_docs)
        .drop("body")
    )
