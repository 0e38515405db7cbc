"""Register the warehouse layers as Spark catalog schemas that any session can query by name."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bestiary.concurrency import run_concurrently
from bestiary.functions.json_values import parse_integer
from bestiary.functions.sql_text import literal
from bestiary.model import ENTITIES, STORAGE_TABLES
from bestiary.operators.frames import create_local_df
from bestiary.operators.parsing import with_parsed_json
from bestiary.plans.marts.catalog_views import CATALOG_VIEWS
from bestiary.plans.staging.feed import read_inserts
from bestiary.session import exact_variants
from bestiary.sources.folders import Folder
from bestiary.sources.inputs import StoredTables
from bestiary.sources.scratch import resolve_output_folder
from bestiary.sources.tables import BatchFolder

STAGING_TABLES = {
    f"stg_{entity.removeprefix('creature-')}": entity for entity in ENTITIES
}
LAYERS = {
    "staging": list(STAGING_TABLES),
    "storage": [table.name for table in STORAGE_TABLES],
    "data_marts": list(CATALOG_VIEWS),
}

# Control total expressions by column. Each table or view uses the first entry whose column it contains.
_TOTALS = {
    "data": f"""count({parse_integer("try_variant_get(data, '$.id')")})""",
    "creature_count": "coalesce(sum(creature_count), 0)",
    "stat_sum": "coalesce(sum(stat_sum), 0)",
}


def publish_catalog(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the schemas ``staging``, ``storage`` and ``data_marts``, which any new session can query by name.

    Staging holds each entity's inserted documents as variants, storage holds writable copies of the stored tables, and
    the views ``question_a`` to ``question_d`` are the four marts built on those copies. Republishing writes new copies
    under ``output`` and updates the table locations. Returns one row per table or view, read from a new session, with
    its row count and a control ``total``: the number of documents with an id, or the sum of a mart's measure.
    """
    root = resolve_output_folder(spark, output)
    published_batches = BatchFolder(root / "published")
    with published_batches.writing() as pending_dir:
        tables = _write_copies(spark, data_dir, pending_dir)

    for layer in LAYERS:
        spark.sql(
            f"CREATE SCHEMA IF NOT EXISTS {layer} LOCATION {literal((root / f'schemas/{layer}').qualified)}"
        )
    for name, (relative_path, schema_ddl) in tables.items():
        location = published_batches.newest() / relative_path
        location.create()
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {name} ({schema_ddl}) USING parquet LOCATION {literal(location.qualified)}"
        )
        spark.sql(f"ALTER TABLE {name} SET LOCATION {literal(location.qualified)}")
        spark.catalog.refreshTable(name)
    for name, query in CATALOG_VIEWS.items():
        spark.sql(f"CREATE OR REPLACE VIEW data_marts.{name} AS {query}")

    reader = spark.newSession()
    describe_tasks = [
        partial(_describe_table, reader, layer, name)
        for layer, names in LAYERS.items()
        for name in names
    ]
    schema = "layer string, object_name string, kind string, data_type string, row_count bigint, total bigint"
    return create_local_df(spark, run_concurrently(reader, describe_tasks), schema)


def _write_copies(
    spark: SparkSession, data_dir: str, root: Folder
) -> dict[str, tuple[str, str]]:
    """Write all tables as Parquet, and return each table's path relative to ``root`` and its DDL schema."""
    parsed = with_parsed_json(
        read_inserts(spark, data_dir, *ENTITIES), "data", "variant"
    )
    staged = parsed.selectExpr(
        "doc AS data", "filename", "amnd_user", "amnd_date", "change_id", "entity"
    )
    stored_tables = dict(StoredTables(spark, data_dir))
    write_tasks = [
        partial(df.write.parquet, (root / f"storage/{name}").path)
        for name, df in stored_tables.items()
    ]
    with exact_variants(spark):
        run_concurrently(
            spark,
            [
                partial(
                    staged.write.parquet, (root / "staging").path, partitionBy="entity"
                ),
                *write_tasks,
            ],
        )

    schema_ddl = staged.drop("entity").schema.toDDL()
    tables = {
        f"staging.{name}": (f"staging/entity={entity}", schema_ddl)
        for name, entity in STAGING_TABLES.items()
    }
    return tables | {
        f"storage.{table.name}": (f"storage/{table.name}", table.schema)
        for table in STORAGE_TABLES
    }


def _describe_table(reader: SparkSession, layer: str, name: str) -> tuple:
    df = reader.table(f"{layer}.{name}")
    object_type = (
        "view"
        if reader.catalog.getTable(f"{layer}.{name}").tableType == "VIEW"
        else "table"
    )
    total_expr = next(
        (sql for column, sql in _TOTALS.items() if column in df.columns), "NULL"
    )
    return (
        layer,
        name,
        object_type,
        dict(df.dtypes).get("data"),
        *df.agg(F.count("*"), F.expr(total_expr)).first(),
    )
