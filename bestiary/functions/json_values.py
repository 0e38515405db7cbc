"""Extract typed values from VARIANT without the implicit coercions of a plain cast.

Each function takes a variant SQL expression and returns SQL. A missing value is SQL NULL, whereas a JSON
null is a variant of type ``VOID``, so the two can be distinguished.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping

from bestiary.functions.sql_text import quote_identifier


def is_scalar_type(value: str, type_name: str) -> str:
    """Check that a scalar has the given type: ``BIGINT`` (64-bit, no fraction or exponent), ``STRING`` or ``VOID``."""
    return f"schema_of_variant({value}) = '{type_name}'"


def is_missing_or_null(value: str) -> str:
    """Check whether the value is missing or a JSON null."""
    return f"({value} IS NULL OR is_variant_null({value}))"


def is_object(value: str) -> str:
    return f"(try_cast({value} AS struct<>) IS NOT NULL)"


def is_array(value: str) -> str:
    return f"(try_cast({value} AS array<struct<>>) IS NOT NULL)"


def has_elements(value: str) -> str:
    """Check whether the value is a non-empty array."""
    return f"coalesce(array_size(try_cast({value} AS array<struct<>>)) > 0, false)"


def parse_integer(value: str, sql_type: str = "bigint") -> str:
    """Parse a JSON integer or a string of ASCII digits as ``sql_type``. Other values and overflows yield NULL."""
    json_text = f"to_json({value})"
    quoted_digits = f"""regexp_extract({json_text}, '^"([0-9]+)"$')"""
    return f"try_cast(if({is_scalar_type(value, 'BIGINT')}, {json_text}, {quoted_digits}) AS {sql_type})"


def string(value: str) -> str:
    """Extract a JSON string verbatim. Other types yield NULL."""
    return (
        f"CASE WHEN {is_scalar_type(value, 'STRING')} THEN CAST({value} AS string) END"
    )


def typed(value: str, sql_type: str) -> str:
    """Extract the value with :func:`string` or :func:`parse_integer`, depending on ``sql_type``."""
    return string(value) if sql_type == "string" else parse_integer(value, sql_type)


def to_json_text(value: str) -> str:
    """Serialize the value to JSON. Unlike ``to_json``, this doesn't turn a scalar ``7.0`` into the integer ``7``."""
    is_whole_decimal = f"schema_of_variant({value}) LIKE 'DECIMAL(%,0)' AND try_cast({value} AS bigint) IS NOT NULL"
    return f"concat(to_json({value}), if({is_whole_decimal}, '.0', ''))"


def build_struct_type(path_types: Mapping[str, str]) -> str:
    """Build the DDL for a nested struct from a mapping of dotted paths to SQL types."""
    fields: dict[str, str] = {}
    nested: dict[str, dict[str, str]] = defaultdict(dict)
    for path, sql_type in path_types.items():
        key, dot, subpath = path.partition(".")
        if dot:
            nested[key][subpath] = sql_type
        else:
            fields[key] = sql_type
    fields.update(
        {key: build_struct_type(child_types) for key, child_types in nested.items()}
    )
    return (
        "struct<"
        + ", ".join(
            f"{quote_identifier(key)}: {sql_type}" for key, sql_type in fields.items()
        )
        + ">"
    )
