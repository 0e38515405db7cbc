"""Data quality audits and load metrics for staging. Only inserted documents are counted, including duplicates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bestiary.functions.json_values import (
    has_elements,
    parse_integer,
    is_missing_or_null,
    is_array,
    is_scalar_type,
    build_struct_type,
    typed,
)
from bestiary.functions.sql_text import case_when
from bestiary.model import (
    DIM_CREATURE,
    ENTITY_TABLES,
    LINK_TABLES,
    STORAGE_TABLES,
    STORED_TABLES,
    Field,
)
from bestiary.operators.frames import create_local_df, union_all
from bestiary.operators.parsing import with_parsed_json
from bestiary.plans.staging.feed import (
    VERSION_ORDER,
    flatten,
    flattened_field_sql,
    entity_list_sql,
    read_inserts,
    with_id_and_name,
)
from bestiary.sources.inputs import read_input

_VALUE_CLASSES = ("native", "converted", "absent", "invalid")


def _value_class_sql(value: str, sql_type: str) -> str:
    """Return a SQL expression for the index of a value's class in ``_VALUE_CLASSES``."""
    conditions = {
        "absent": is_missing_or_null(value),
        "invalid": f"{typed(value, sql_type)} IS NULL",
        "native": is_scalar_type(value, "STRING" if sql_type == "string" else "BIGINT"),
        "converted": "true",
    }
    return case_when(
        (condition, str(_VALUE_CLASSES.index(name)))
        for name, condition in conditions.items()
    )


def _get_audited_fields() -> dict[str, tuple[str, Field]]:
    """Map each audited field name to a SQL predicate selecting its flattened rows and to its definition."""
    fields = {field.path: ("NOT is_element", field) for field in DIM_CREATURE.fields}
    for table in LINK_TABLES:
        for field in table.fields:
            name = f"{table.list_key}.{field.path}" if field.in_element else field.path
            fields.setdefault(
                name,
                (
                    f"entity = '{table.entity}' AND is_element = {field.in_element}",
                    field,
                ),
            )
    return fields


def cast_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count staged values by cast outcome for each loaded field, showing how many would fail a strict load.

    A value is ``native`` if it matches the column's type and range, ``converted`` if it is a digit string within
    range, ``absent`` if it is null, missing or nested under a non-object, and ``invalid`` otherwise.
    Fields inside an array are checked once per element.
    """
    classified_df = flatten(
        read_inserts(spark, data_dir).select("entity", "data"),
        STORAGE_TABLES,
        _value_class_sql,
    )
    # Pre-aggregate by combination of classes so that only a few rows need to be unpivoted by field.
    grouped = classified_df.groupBy(
        "entity",
        F.isnotnull("position").alias("is_element"),
        "of_document",
        "of_element",
    )
    field_structs = (
        f"struct('{name}' AS field, if({predicate}, {flattened_field_sql(field)}, NULL) AS class)"
        for name, (predicate, field) in _get_audited_fields().items()
    )
    return (
        grouped.count()
        .selectExpr("entity", "count", f"inline(array({', '.join(field_structs)}))")
        .filter("class IS NOT NULL")
        .groupBy("entity", "field")
        .agg(
            *(
                F.expr(f"sum(if(class = {index}, count, 0)) AS {name}")
                for index, name in enumerate(_VALUE_CLASSES)
            )
        )
    )


def linkless_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return staged documents that are silently dropped because they produce no valid or rejected link rows.

    The ``reason`` is ``unreadable`` if the document cannot be parsed. Otherwise it describes the link array:
    ``missing``, ``null``, ``not_array`` or ``empty``.
    """
    documents_df = read_inserts(
        spark, data_dir, *(table.entity for table in LINK_TABLES)
    )
    field_types = dict.fromkeys(
        ["id", *(table.list_key for table in LINK_TABLES)], "variant"
    )
    return (
        with_parsed_json(documents_df, "data", build_struct_type(field_types))
        .selectExpr("*", f"{entity_list_sql(LINK_TABLES)} AS links")
        .filter(f"NOT {has_elements('links')}")
        .selectExpr(
            "change_id",
            "entity",
            f"{parse_integer('doc.id')} AS doc_id",
            f"""CASE WHEN doc IS NULL THEN 'unreadable' WHEN links IS NULL THEN 'missing'
                     WHEN is_variant_null(links) THEN 'null' WHEN {is_array("links")} THEN 'empty'
                     ELSE 'not_array' END AS reason""",
        )
    )


def file_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the documents that are still current in each loaded file. A file with none can be archived.

    A document is ``unidentified`` if it has no integer id, current if it is the latest for its entity and id,
    and ``superseded`` otherwise. Manually inserted rows with no source file can also supersede a document.
    """
    # Grouping sets compute the per-file totals and the file of each resource's latest document in one pass.
    totals_df = (
        with_id_and_name(read_inserts(spark, data_dir))
        .groupingSets([["filename"], ["id", "entity"]], "id", "entity", "filename")
        .agg(
            F.count("*").alias("rows"),
            F.count("id").alias("identified"),
            F.min("amnd_date").alias("loaded_at"),
            F.max_by("filename", F.struct(*VERSION_ORDER)).alias("last_file"),
        )
    )
    file_level_filter = "FILTER (WHERE entity IS NULL)"
    return (
        totals_df.filter("last_file IS NOT NULL")
        .groupBy(F.col("last_file").alias("filename"))
        .agg(
            F.expr(f"sum(rows) {file_level_filter} AS documents"),
            F.expr(f"sum(rows - identified) {file_level_filter} AS unidentified"),
            F.expr("count(id) AS current_documents"),
            F.expr(f"sum(identified) {file_level_filter} - count(id) AS superseded"),
            F.expr(f"min(loaded_at) {file_level_filter} AS loaded_at"),
        )
    )


def entity_count_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare stored and staged record counts for each entity table.

    Returns one row for each of the five entities, with row and distinct id counts for storage and staging.
    ``new_ids`` counts the ids found only in staging.
    """
    entities = [table.entity for table in ENTITY_TABLES]
    staged_df = with_id_and_name(read_inserts(spark, data_dir, *entities)).selectExpr(
        "entity", "id", "true AS is_staged"
    )
    stored_dfs = [
        read_input(spark, data_dir, table.name).selectExpr(
            f"'{table.entity}' AS entity", "id", "false AS is_staged"
        )
        for table in STORED_TABLES
        if not table.is_link
    ]
    entities_df = create_local_df(
        spark, [(entity,) for entity in entities], "entity string"
    )
    return (
        union_all([staged_df, *stored_dfs, entities_df])
        .groupBy("entity", "id")
        .agg(
            F.expr("count_if(NOT is_staged) AS stored"),
            F.expr("count_if(is_staged) AS staged"),
        )
        .groupBy("entity")
        .agg(
            F.sum("stored").alias("stored_rows"),
            F.expr("count_if(stored > 0) AS stored_ids"),
            F.sum("staged").alias("staged_rows"),
            F.expr("count_if(staged > 0 AND id IS NOT NULL) AS staged_ids"),
            F.expr("count_if(stored = 0 AND id IS NOT NULL) AS new_ids"),
        )
    )


def catalog_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily count and running total of newly staged resources for each entity.

    A resource is new on the day of its earliest load. Every entity has a row for each day in the feed's date
    range, including days with no new resources. Window input is limited to one row per entity and calendar day.
    """
    daily_counts_df = (
        with_id_and_name(read_inserts(spark, data_dir))
        .filter("id IS NOT NULL")
        .groupBy("entity", "id")
        .agg(
            F.min("amnd_date").cast("date").alias("busy_day"),
            F.max("amnd_date").cast("date").alias("last_day"),
        )
        .groupBy("entity", "busy_day")
        .agg(F.count("*").alias("new"), F.max("last_day").alias("last_day"))
    )
    # Fill date gaps: each row covers the days until the next, and an entity's first row also covers earlier days.
    entity_window = "OVER (PARTITION BY entity ORDER BY busy_day)"
    date_ranges_df = daily_counts_df.selectExpr(
        "*",
        f"if(row_number() {entity_window} = 1, min(busy_day) OVER (), busy_day) AS first_covered",
        f"coalesce(lead(busy_day) {entity_window} - 1, max(last_day) OVER ()) AS last_covered",
        f"sum(new) {entity_window} AS total",
    )
    return date_ranges_df.selectExpr(
        "*", "explode(sequence(first_covered, last_covered)) AS day"
    ).selectExpr(
        "entity",
        "day",
        "if(day = busy_day, new, 0) AS new_resources",
        "if(day < busy_day, 0, total) AS total_resources",
    )
