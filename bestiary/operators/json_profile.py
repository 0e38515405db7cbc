"""Profiling of JSON documents with unknown schema and depth.

Each document is flattened within its own row, one nesting level at a time, and reduced to one count per path
and JSON type. Spark then sums those counts; the flattened values themselves are never shuffled.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bestiary.functions.json_numbers import JSON_STRING
from bestiary.functions.json_values import is_array, is_object
from bestiary.functions.sql_text import literal
from bestiary.operators.frames import with_opaque_column
from bestiary.operators.parsing import with_parsed_json


@dataclass(frozen=True)
class Notation:
    """Formatting of paths and type names in a profile. Entries that format identically are counted together.

    ``key`` is a SQL expression over an object's ``key``, and ``whole_number`` is the type name for a number
    without a fraction or exponent.
    """

    separator: str = "."
    element: str = "[]"
    key: str = "key"
    whole_number: str = "number"


def profile_json(
    df: DataFrame,
    group_col: str,
    json_col: str,
    time_col: str,
    notation: Notation = Notation(),
) -> DataFrame:
    """Return value counts, document counts and first and last seen times per ``group_col``, ``path`` and ``kind``.

    Rows whose text is not a strictly valid JSON object are skipped.
    """
    objects = with_parsed_json(
        df.select(group_col, json_col, time_col), json_col, "variant"
    ).filter(is_object("doc"))
    flattened = with_opaque_column(
        objects,
        "values",
        f"sort_array({_flatten_variant('doc', _nesting_depth(json_col), notation)})",
    )
    run_ends = "filter(transform(values, (value, i) -> i), i -> values[i] IS DISTINCT FROM get(values, i + 1))"
    run_count = "struct(values[last].path, values[last].kind, last - coalesce(get(lasts, i - 1), -1) AS count)"
    return (
        with_opaque_column(flattened, "lasts", run_ends)
        .selectExpr(
            group_col,
            time_col,
            f"inline(transform(lasts, (last, i) -> {run_count})) AS (path, kind, count)",
        )
        .groupBy(
            group_col,
            F.expr(f"substring(path, {len(notation.separator) + 1})").alias("path"),
            "kind",
        )
        .agg(
            F.sum("count").alias("occurrences"),
            F.count("*").alias("documents"),
            F.min(time_col).alias("first_seen"),
            F.max(time_col).alias("last_seen"),
        )
    )


def _nesting_depth(json_col: str) -> str:
    """Build SQL for the maximum nesting depth of a valid JSON string."""
    non_bracket_pattern = literal(JSON_STRING + r'|[^"\[\]{}]++')
    brackets = f"replace(translate(regexp_replace({json_col}, {non_bracket_pattern}, ''), '{{}}', '[]'), '][', '')"
    level = "so_far.level + if(bracket = '[', 1, -1)"
    merge_sql = f"(so_far, bracket) -> struct({level} AS level, greatest(so_far.deepest, so_far.level) AS deepest)"
    return f"aggregate(split({brackets}, ''), struct(0 AS level, 1 AS deepest), {merge_sql}).deepest"


def _flatten_variant(root: str, depth: str, notation: Notation) -> str:
    """Build SQL for the ``path`` and ``kind`` of every value nested in a variant. Paths start with the separator."""
    json_type = f"""CASE WHEN {is_object("value")} THEN 'object' WHEN {is_array("value")} THEN 'array'
        ELSE decode(schema_of_variant(value), 'STRING', 'string', 'BIGINT', '{notation.whole_number}',
                    'VOID', 'null', 'BOOLEAN', 'boolean', 'number') END"""

    def build_node(path_segment: str) -> str:
        return f"named_struct('path', parent.path || {path_segment}, 'kind', {json_type}, 'value', value)"

    member = build_node(f"{literal(notation.separator)} || {notation.key}")
    children = f"""CASE parent.kind
        WHEN 'object'
            THEN map_values(transform_values(CAST(parent.value AS map<string, variant>), (key, value) -> {member}))
        WHEN 'array' THEN transform(CAST(parent.value AS array<variant>), value -> {build_node(literal(notation.element))})
        ELSE array() END"""
    level_entries = "transform(level, found -> named_struct('path', found.path, 'kind', found.kind))"
    next_state = f"""transform(array(flatten(transform(walk.level, parent -> {children}))),
                           level -> named_struct('level', level, 'passed', walk.passed || {level_entries}))[0]"""
    state_type = (
        "struct<level: array<struct<path: string, kind: string, value: variant>>, "
    )
    state_type += "passed: array<struct<path: string, kind: string>>>"
    initial_state = (
        f"CAST(struct(array(struct('', 'object', {root})), array()) AS {state_type})"
    )
    return f"aggregate(sequence(1, {depth}), {initial_state}, (walk, number) -> {next_state}).passed"
