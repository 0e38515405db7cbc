"""Parse staged documents into ids and candidate storage rows. All transformations also support streaming."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from bestiary.functions.json_values import (
    parse_integer,
    build_struct_type,
    string,
    typed,
)
from bestiary.functions.sql_text import case_when, quote_identifier, is_one_of, literal
from bestiary.model import LINK_TABLES, Field, StorageTable
from bestiary.operators.frames import repartition_small_scan, with_opaque_column
from bestiary.operators.parsing import is_variant_column, with_parsed_json
from bestiary.sources.inputs import read_input

# Document versions are ordered by load time, with ties broken by position in the feed.
VERSION_ORDER = ("amnd_date", "change_id")

# Loads split longer arrays into chunks of this size and distribute them across tasks.
CHUNK_ELEMENTS = 2**14

# The source key and value columns of a candidate row, shared by all tables. See :func:`to_common_schema`.
ROW_KEY = ("table_name", "change_id", "position")
VALUE_COLUMNS = ("ref_id", "creature_id", "name", "base_stat")


def inserts(feed_df: DataFrame, *entities: str) -> DataFrame:
    """Filter the change feed to inserts, optionally only for the given ``entities``. Loads ignore deletions."""
    inserts_df = feed_df.filter("change_type = 'INSERT'").drop("change_type")
    return inserts_df.filter(is_one_of("entity", entities)) if entities else inserts_df


def read_inserts(spark: SparkSession, data_dir: str, *entities: str) -> DataFrame:
    """Read the inserted documents from ``staged_docs``, repartitioned as needed for parallel parsing."""
    return repartition_small_scan(
        inserts(read_input(spark, data_dir, "staged_docs"), *entities)
    )


def with_id_and_name(documents_df: DataFrame) -> DataFrame:
    """Add each document's integer ``id`` and string ``name``, and a ``reason`` if either is missing or invalid."""
    parsed_df = with_parsed_json(
        documents_df, "data", "struct<id: variant, name: variant>"
    )
    struct_expr = f"struct({parse_integer('doc.id')} AS id, {string('doc.name')} AS name, doc IS NULL AS unreadable)"
    return with_opaque_column(parsed_df, "doc", struct_expr).selectExpr(
        *documents_df.columns,
        "doc.id",
        "doc.name",
        """CASE WHEN doc.unreadable THEN 'unreadable' WHEN doc.id IS NULL THEN 'invalid_id'
                WHEN doc.name IS NULL THEN 'invalid_name' END AS reason""",
    )


def build_document_schema(*tables: StorageTable) -> str:
    """Build a schema for parsing documents that has only the paths needed by ``tables``, with variant leaves."""
    fields = [field for table in tables for field in table.fields]
    element_type = build_struct_type(
        {field.path: "variant" for field in fields if field.in_element}
    )
    array_types = {
        table.list_key: f"array<{element_type}>" for table in tables if table.is_link
    }
    return build_struct_type(
        {field.path: "variant" for field in fields if not field.in_element}
        | array_types
    )


def entity_list_sql(tables: Sequence[StorageTable]) -> str:
    """Return SQL that selects the source array for the entity's link table from a parsed ``doc``."""
    return case_when(
        (_entity_filter_sql(table), f"doc.{table.list_key}")
        for table in tables
        if table.is_link
    )


def flatten(
    documents_df: DataFrame,
    tables: Sequence[StorageTable],
    convert: Callable[[str, str], str],
    in_chunks: bool = False,
) -> DataFrame:
    """Flatten documents into one row per document, with a null ``position``, plus one row per array element.

    Each document is parsed once, however many ``tables`` it feeds. ``convert`` takes a field's variant expression
    and SQL type and returns SQL for the output value, which is accessed with :func:`flattened_field_sql`.
    ``is_object`` flags whether the row's document or element is a JSON object. All columns except ``data`` are passed
    through. With ``in_chunks``, arrays are chunked and rebalanced so that multiple tasks can process a single array.
    """

    def build_struct_sql(parent_col: str, in_element: bool) -> str:
        types = {
            field.path: field.type
            for table in tables
            for field in table.fields
            if field.in_element == in_element
        }
        exprs = (
            f"{convert(f'{parent_col}.{path}', sql_type)} AS {quote_identifier(path)}"
            for path, sql_type in types.items()
        )
        return f"struct({', '.join(exprs)})"

    passthrough_cols = [
        column for column in documents_df.columns if column != "data"
    ] + ["of_document"]
    parsed_df = with_parsed_json(documents_df, "data", build_document_schema(*tables))
    doc_fields_df = with_opaque_column(
        parsed_df, "of_document", build_struct_sql("doc", in_element=False)
    )
    if not any(table.is_link for table in tables):
        return doc_fields_df.selectExpr(
            *passthrough_cols,
            "CAST(NULL AS int) AS position",
            "doc IS NOT NULL AS is_object",
        )
    arrays_df = doc_fields_df.selectExpr(
        *passthrough_cols,
        "doc IS NOT NULL AS readable",
        f"nvl({entity_list_sql(tables)}, array()) AS list",
    )
    offset_expr = "0"
    if in_chunks:
        starts_expr = f"sequence(0, greatest(size(list) - 1, 0), {CHUNK_ELEMENTS})"
        chunks_expr = f"transform({starts_expr}, start -> struct(start, slice(list, start + 1, {CHUNK_ELEMENTS})))"
        arrays_df = arrays_df.selectExpr(
            *passthrough_cols, "readable", f"inline({chunks_expr}) AS (skipped, list)"
        ).hint("rebalance")
        offset_expr = "skipped"
    exploded_df = arrays_df.selectExpr(
        "* EXCEPT (list)", "posexplode(array(NULL) || list) AS (slot, element)"
    )
    elements_df = exploded_df.filter(f"slot > 0 OR {offset_expr} = 0")
    return with_opaque_column(
        elements_df, "of_element", build_struct_sql("element", in_element=True)
    ).selectExpr(
        *passthrough_cols,
        "of_element",
        f"{offset_expr} + nullif(slot, 0) - 1 AS position",
        "if(slot = 0, readable, element IS NOT NULL) AS is_object",
    )


def has_long_list_sql(documents_df: DataFrame, table: StorageTable) -> str:
    """Return a SQL predicate that estimates, without parsing, if the array for ``table`` is long enough to chunk."""
    if is_variant_column(documents_df, "data"):
        size_expr = f"array_size(try_variant_get(data, '$.{table.list_key}', 'array<struct<>>'))"
    else:
        size_expr = f"""octet_length(data) / {len('{"id":1},')}"""
    return f"coalesce({size_expr} > {CHUNK_ELEMENTS}, false)"


def flattened_field_sql(field: Field) -> str:
    """Return the SQL reference to a field in the output of :func:`flatten`."""
    return f"{'of_element' if field.in_element else 'of_document'}.{quote_identifier(field.path)}"


def offered_rows(
    documents_df: DataFrame, *tables: StorageTable, in_chunks: bool = False
) -> DataFrame:
    """Extract valid and invalid candidate rows for ``tables`` from staged documents, tagged with ``table_name``.

    Entity tables get one row per document, and link tables get one per array element, with its ``position``.
    Columns that belong to other tables are null. ``reason`` is null for valid rows and otherwise names the
    first validation error. All columns of ``documents_df`` except ``data`` are passed through.
    """
    filtered_df = documents_df.filter(
        is_one_of("entity", dict.fromkeys(table.entity for table in tables))
    )
    link_table_expr, entity_table_expr = (
        case_when(
            (_entity_filter_sql(table), literal(table.name))
            for table in tables
            if table.is_link == is_link
        )
        for is_link in (True, False)
    )
    flattened_df = with_opaque_column(
        flatten(filtered_df, tables, typed, in_chunks),
        "table_name",
        f"nvl2(position, {link_table_expr}, {entity_table_expr})",
    )

    # Tables that share a field use the same CASE branch, which keeps the generated code small enough to compile.
    field_conditions = {
        field: is_one_of(
            "table_name", (table.name for table in tables if field in table.fields)
        )
        for table in tables
        for field in table.fields
    }

    def build_column_sql(name: str) -> str:
        branches = (
            (condition, flattened_field_sql(field))
            for field, condition in field_conditions.items()
            if field.column == name
        )
        return f"{case_when(branches)} AS {name}"

    rejection_rules = [("NOT is_object", "nvl2(position, 'bad_element', 'unreadable')")]
    for field, condition in field_conditions.items():
        rejection_rules.append(
            (
                f"{flattened_field_sql(field)} IS NULL AND {condition}",
                f"'invalid_{field.column}'",
            )
        )
    return flattened_df.filter("table_name IS NOT NULL").selectExpr(
        *(name for name in documents_df.columns if name != "data"),
        "table_name",
        "position",
        *map(
            build_column_sql, dict.fromkeys(field.column for field in field_conditions)
        ),
        f"{case_when(rejection_rules)} AS reason",
    )


def to_common_schema(candidates_df: DataFrame, *extra_exprs: str) -> DataFrame:
    """Project candidate rows for any of the nine tables to a common schema.

    The columns are ``table_name``, ``position``, :data:`VALUE_COLUMNS` and ``extra_exprs``. ``ref_id`` is an
    entity's id or a link's non-creature foreign key. Entity rows have position 0.
    """
    ref_id_expr = f"coalesce(id, {', '.join(table.natural_key[-1] for table in LINK_TABLES)}) AS ref_id"
    return candidates_df.selectExpr(
        "table_name",
        "coalesce(position, 0) AS position",
        ref_id_expr,
        *VALUE_COLUMNS[1:],
        *extra_exprs,
    )


def filter_valid(df: DataFrame) -> DataFrame:
    return df.filter("reason IS NULL").drop("reason")


def invalid(df: DataFrame) -> DataFrame:
    return df.filter("reason IS NOT NULL")


def _entity_filter_sql(table: StorageTable) -> str:
    return f"entity = {literal(table.entity)}"
