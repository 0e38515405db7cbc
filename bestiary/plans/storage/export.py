"""Export storage tables as documents that another warehouse can ingest."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bestiary.operators.joins import skew_join
from bestiary.plans.storage.current import get_current_stat_arrays
from bestiary.sources.inputs import read_input
from bestiary.sources.json_arrays import (
    PublishedFiles,
    read_json_arrays,
    write_json_arrays,
)
from bestiary.sources.scratch import resolve_output_folder

CREATURE_DOCUMENT_SCHEMA = "id bigint, name string, stats array<struct<base_stat: int, stat: struct<id: bigint>>>"


def build_creature_documents(
    dim_creature: DataFrame, creature_stat: DataFrame
) -> DataFrame:
    """Build one reduced document per distinct id and name, with current stat values ordered by stat id."""
    entry_expr = "struct(base_stat, struct(pack.first_stat_id + slot AS id) AS stat)"
    entries_expr = f"flatten(transform(packs, pack -> transform(pack.values, (base_stat, slot) -> {entry_expr})))"
    stats_by_creature = (
        get_current_stat_arrays(creature_stat)
        .groupBy(F.col("creature_id").alias("id"))
        .agg(F.expr("sort_array(collect_list(struct(first_stat_id, values))) AS packs"))
    )
    documents = skew_join(dim_creature.distinct(), stats_by_creature, ["id"], "left")
    stats_expr = f"filter({entries_expr}, entry -> entry.base_stat IS NOT NULL)"
    return documents.selectExpr(
        "id", "name", f"coalesce({stats_expr}, array()) AS stats"
    )


def export_creature_documents(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the stored creatures as JSON array files that route to ``creature``, and read them back.

    Documents use the reduced creature schema, so another warehouse can stage the files. An id with two names
    produces two documents. Each run fully replaces the previous files under ``export`` and returns the documents
    read back from that folder.
    """
    tables = (
        read_input(spark, data_dir, name) for name in ("dim_creature", "creature_stat")
    )
    documents = build_creature_documents(*tables)
    export = PublishedFiles(resolve_output_folder(spark, output) / "export")
    with export.replacing() as pending_dir:
        write_json_arrays(
            documents,
            pending_dir,
            element="to_json(struct(*))",
            directory="'all'",
            ending="'creature'",
        )
    return read_json_arrays(export.folder, CREATURE_DOCUMENT_SCHEMA, ending="creature")
