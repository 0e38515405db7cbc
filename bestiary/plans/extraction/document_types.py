"""Schema inference with type widening, based on the JSON value types observed at each document path.

A path's type is derived from all value types observed there so far, so it doesn't depend on how the documents were
batched. Integers mixed with floats widen to a double, and any other mix to a VARIANT. Dynamic keys, such as ids and
dates, are treated as data: they get no struct field and are stored in their object's :data:`OTHER_KEYS` map.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bestiary.functions.sql_text import quote_identifier, is_one_of, literal
from bestiary.operators.json_profile import Notation

OTHER_KEYS = "_other_keys"

# Wildcard path segments for any array element and any dynamic key.
_ELEMENT, _ANY_KEY = "[]", "*"
FIELD_PATHS = Notation(
    element=f".{_ELEMENT}",
    key=f"if(key RLIKE r'\\A\\pL[\\pL_ -]*\\z', key, '{_ANY_KEY}')",
    whole_number="bigint",
)


def get_type_changes(observed_types: DataFrame) -> DataFrame:
    """Return when each field was added or widened, given the ``first_seen`` time of each ``kind`` at its ``path``."""
    field_keys = ["endpoint", "path"]
    field_window = Window.partitionBy(*field_keys).orderBy("since", "kind")
    return (
        observed_types.groupBy(*field_keys, "kind")
        .agg(F.min("first_seen").alias("since"))
        .withColumn("kinds", F.collect_set("kind").over(field_window))
        .withColumn("new_type", F.expr(_merged_type_sql("kinds")))
        .withColumn("old_type", F.lag("new_type").over(field_window))
        .filter("new_type IS DISTINCT FROM old_type")
        .selectExpr(
            "endpoint",
            f"replace(path, '.{_ELEMENT}', '{_ELEMENT}') AS field",
            "since",
            "nvl2(old_type, 'widened', 'added') AS change",
            "old_type",
            "new_type",
        )
    )


def infer_field_types(observed_types: DataFrame) -> DataFrame:
    """Return a ``types`` map per ``endpoint``, from each path to the common type of all values observed there."""
    merged_types = observed_types.groupBy("endpoint", "path").agg(
        F.expr(f"{_merged_type_sql('collect_set(kind)')} AS type")
    )
    return merged_types.groupBy("endpoint").agg(
        F.expr("map_from_entries(collect_list(struct(path, type))) AS types")
    )


def cast_document_sql(document_sql: str, field_types: Mapping[str, str]) -> str:
    """Build SQL that casts the variant ``document_sql`` to one endpoint's schema from :func:`infer_field_types`."""
    child_segments = defaultdict(list)
    for path in sorted(field_types):
        parent, separator, segment = path.rpartition(".")
        child_segments[parent + separator].append(segment)

    def cast_value(variant: str, path: str) -> str:
        if field_types.get(path) == "array":
            item_var = f"item{path.count('.')}"
            return f"transform(try_cast({variant} AS array<variant>), {item_var} -> {cast_value(item_var, f'{path}.{_ELEMENT}')})"
        if field_types.get(path) == "object":
            return cast_object(variant, f"{path}.")
        return (
            variant
            if field_types.get(path, "null") in ("null", "variant")
            else f"try_cast({variant} AS {field_types[path]})"
        )

    def cast_object(variant: str, prefix: str) -> str:
        # Spark field names are case-insensitive, so if two keys differ only in case, one goes into OTHER_KEYS.
        field_names = list(
            {
                segment.lower(): segment
                for segment in child_segments[prefix]
                if segment != _ANY_KEY
            }.values()
        )
        map_sql = f"try_cast({variant} AS map<string, variant>)"
        if not field_names:
            return map_sql
        struct_var = f"holder{prefix.count('.')}"
        field_exprs = [
            f"{literal(name)}, {cast_value(f'{struct_var}.{quote_identifier(name)}', prefix + name)}"
            for name in field_names
        ]
        if len(field_names) < len(child_segments[prefix]):
            field_exprs.append(
                f"'{OTHER_KEYS}', map_filter({map_sql}, (key, member) -> NOT {is_one_of('key', field_names)})"
            )
        struct_sql = f"try_cast({variant} AS struct<{', '.join(f'{quote_identifier(name)}: variant' for name in field_names)}>)"
        return f"get(transform(array_compact(array({struct_sql})), {struct_var} -> named_struct({', '.join(field_exprs)})), 0)"

    return cast_object(document_sql, "")


def _merged_type_sql(observed_types_sql: str) -> str:
    """Build SQL for the common type of the observed types, ignoring the contents of objects and arrays."""
    type_list_sql = (
        f"array_join(sort_array(array_remove({observed_types_sql}, 'null')), ' ')"
    )
    return f"""CASE WHEN {type_list_sql} = '' THEN 'null' WHEN {type_list_sql} IN ('number', 'bigint number') THEN 'double'
                    WHEN contains({type_list_sql}, ' ') THEN 'variant' ELSE {type_list_sql} END"""
