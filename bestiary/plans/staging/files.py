"""Route landed files to entities and split them into documents."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bestiary.functions.json_values import parse_integer
from bestiary.functions.sql_text import case_when, literal
from bestiary.model import ENTITIES, STORAGE_TABLES
from bestiary.operators.frames import repartition_small_scan
from bestiary.operators.joins import skew_join
from bestiary.operators.parsing import with_json_elements
from bestiary.plans.staging.feed import offered_rows
from bestiary.session import exact_variants
from bestiary.sources.inputs import read_input
from bestiary.sources.scratch import materialize, materialize_and_measure


def with_entity(files: DataFrame) -> DataFrame:
    """Add an ``entity`` column by matching ``path`` against the suffix ``<entity>.json``; null if none matches."""
    entity_expr = case_when(
        (f"endswith(path, '{entity}.json')", literal(entity)) for entity in ENTITIES
    )
    return files.selectExpr("*", f"{entity_expr} AS entity")


def route_writes(writes: DataFrame) -> DataFrame:
    return with_entity(writes).filter("entity IS NOT NULL")


def choose_writes(
    writes: DataFrame, key_columns: Sequence[str], agg_func: str = "min"
) -> DataFrame:
    """Return the number of ``writes`` per key and the file id selected by ``agg_func`` as ``chosen_id``."""
    return writes.groupBy(*key_columns).agg(
        F.expr(f"{agg_func}(file_id) AS chosen_id"), F.count("*").alias("writes")
    )


def get_chosen_writes(writes: DataFrame, chosen_ids: DataFrame) -> DataFrame:
    """Return the single write that ``chosen_ids`` selects for each key, dropping keys with a null ``chosen_id``.

    File contents are shuffled only for keys with multiple writes.
    """
    key_columns = chosen_ids.drop("chosen_id", "writes").columns
    keys_to_resolve = chosen_ids.filter("writes > 1 OR chosen_id IS NULL").drop(
        "writes"
    )
    keys_to_resolve, metrics = materialize_and_measure(keys_to_resolve, keys="count(*)")
    if not metrics["keys"]:
        return writes
    chosen_writes = (
        skew_join(writes, keys_to_resolve, key_columns)
        .filter("file_id = chosen_id")
        .dropDuplicates(key_columns)
    )
    return skew_join(writes, keys_to_resolve, key_columns, "left_anti").unionByName(
        chosen_writes.drop("chosen_id")
    )


def deduplicate_writes(
    writes: DataFrame, key_columns: Sequence[str], agg_func: str = "min"
) -> DataFrame:
    """Keep the first write per key, or the last if ``agg_func`` is ``max``."""
    return get_chosen_writes(writes, choose_writes(writes, key_columns, agg_func))


def split_files(files: DataFrame) -> DataFrame:
    """Explode each file's ``content`` into one row per element, with ``position``, ``doc_id`` and variant ``data``.

    A file that isn't exactly one JSON array yields a single row with a rejection ``reason``. Only these rows retain
    ``content``. Evaluate the result within :func:`bestiary.session.exact_variants`.
    """
    passthrough_columns = [column for column in files.columns if column != "content"]
    parsed = with_json_elements(files, "content", "elements").selectExpr(
        *passthrough_columns,
        "elements",
        "nvl2(elements, NULL, content) AS broken",
        "CASE WHEN content IS NULL THEN 'no_content' WHEN elements IS NULL THEN 'not_one_array' END AS reason",
    )
    return (
        parsed.selectExpr(
            *passthrough_columns,
            "broken AS content",
            "reason",
            "posexplode_outer(elements) AS (position, data)",
        )
        .filter("position IS NOT NULL OR reason IS NOT NULL")
        .withColumn("doc_id", F.expr(parse_integer("try_variant_get(data, '$.id')")))
    )


def file_load_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the load outcome of every write to the landing folder, and flag updates that the loader missed.

    A write is ``unrouted`` if its path matches no entity, ``skipped`` if the path was already written, ``broken``
    if it isn't a single JSON array, and otherwise ``loaded``, with its number of ``documents``. A skipped write
    whose content differs from the first write is a ``lost_update``. Contents are compared by SHA-256 hash to keep
    them out of the join.
    """
    parsed = with_json_elements(
        repartition_small_scan(read_input(spark, data_dir, "landed_files")),
        "content",
        "elements",
    )
    writes = parsed.selectExpr(
        "file_id",
        "path",
        "array_size(elements) AS length",
        "sha2(content, 256) AS digest",
    )
    with exact_variants(spark):
        writes = with_entity(materialize(writes.distinct()))
    first_writes = writes.groupBy("path").agg(
        F.min("file_id").alias("first_id"),
        F.min_by("digest", "file_id").alias("first_digest"),
    )
    outcome_expr = """CASE WHEN entity IS NULL THEN 'unrouted' WHEN file_id > first_id THEN 'skipped'
                      WHEN length IS NULL THEN 'broken' ELSE 'loaded' END"""
    return (
        skew_join(writes, first_writes, ["path"])
        .withColumn("outcome", F.expr(outcome_expr))
        .selectExpr(
            "file_id",
            "path",
            "entity",
            "outcome",
            "if(outcome = 'loaded', length, 0L) AS documents",
            "outcome = 'skipped' AND digest IS DISTINCT FROM first_digest AS lost_update",
        )
    )


def file_load_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the loads on the landed files to find files that need repair.

    Returns one row per file and target storage table, with the valid and rejected row counts and the position
    in the file of the first document with a rejected row.
    """
    files = deduplicate_writes(
        route_writes(read_input(spark, data_dir, "landed_files")), ["path"]
    )
    documents = split_files(files).filter("reason IS NULL")
    report = (
        offered_rows(
            documents.selectExpr("path", "position AS document", "entity", "data"),
            *STORAGE_TABLES,
        )
        .groupBy("path", "table_name")
        .agg(
            F.expr("count_if(reason IS NULL) AS valid_rows"),
            F.count("reason").alias("rejected_rows"),
            F.expr(
                "min(document) FILTER (WHERE reason IS NOT NULL) AS first_faulty_document"
            ),
        )
    )
    with exact_variants(spark):
        return materialize(report)
