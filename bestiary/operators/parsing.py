"""Strict parsing of JSON string columns."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, DataType, StructType, VariantType

from bestiary.functions.json_numbers import wrap_inexact_numbers
from bestiary.functions.json_values import typed
from bestiary.functions.sql_text import quote_identifier, literal
from bestiary.operators.frames import with_opaque_column

# Spark stops reading after the first JSON value and so accepts trailing garbage. The input is therefore wrapped in an
# array and followed by this random sentinel: it was exactly one value if the sentinel is the second element.
_END_SENTINEL = uuid.uuid4().hex

# JSON up to this size cannot exceed the 128 MiB variant size limit.
_SAFE_VARIANT_BYTES = 16 * 2**20


def with_parsed_json(
    df: DataFrame, json_col: str, sql_type: str, name: str = "doc"
) -> DataFrame:
    """Add a column with ``json_col`` parsed as ``sql_type``, once per row. The input may be a string or a variant.

    The result is NULL unless the input is exactly one valid JSON value of that type. A nested value that
    is missing or has the wrong type is NULL without affecting its siblings. Leaves are best declared
    ``variant`` and read with :mod:`bestiary.functions.json_values`. Valid JSON that is too large for a
    variant fails the job, because it would otherwise be mistaken for malformed input.
    """
    if is_variant_column(df, json_col):
        return with_opaque_column(
            df, name, f"try_variant_get({json_col}, '$', {literal(sql_type)})"
        )
    framed_json = f"""concat('[', {json_col}, ',"{_END_SENTINEL}"]')"""
    framed_df = df.selectExpr(
        "*",
        f"{_raise_if_too_large(f'try_parse_json({framed_json})', json_col)} AS _framed",
    )
    is_single_value = f"try_variant_get(_framed, '$[1]', 'string') = '{_END_SENTINEL}'"
    value = f"CASE WHEN {is_single_value} THEN try_variant_get(_framed, '$[0]', {literal(sql_type)}) END"
    return with_opaque_column(framed_df, name, value).drop("_framed")


def with_json_elements(df: DataFrame, json_col: str, name: str) -> DataFrame:
    """Add the elements of ``json_col`` as an array of variants, or NULL unless it is exactly one valid JSON array.

    The variant size limit applies per element, and numbers keep their exact values. Evaluate the result within
    :func:`bestiary.session.exact_variants`.
    """
    framed_json = (
        f"""concat('[', {wrap_inexact_numbers(json_col)}, ',["{_END_SENTINEL}"]]')"""
    )
    strict_options = (
        "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"
    )
    parsed = _raise_if_too_large(
        f"from_json({framed_json}, 'array<array<variant>>', {strict_options})", json_col
    )
    is_single_value = f"try_cast(get(get(_framed, 1), 0) AS string) = '{_END_SENTINEL}'"
    return with_opaque_column(df, "_framed", parsed).selectExpr(
        *df.columns, f"CASE WHEN {is_single_value} THEN _framed[0] END AS {name}"
    )


def is_variant_column(df: DataFrame, column: str) -> bool:
    return isinstance(df.schema[column].dataType, VariantType)


def _raise_if_too_large(parsed: str, json_col: str) -> str:
    too_large = f"octet_length({json_col}) > {_SAFE_VARIANT_BYTES} AND json_array_length(concat('[', {json_col}, ',0]')) = 2"
    return f"coalesce({parsed}, CASE WHEN {too_large} THEN raise_error('a JSON value is too large for a variant') END)"


def with_typed_json(
    df: DataFrame, json_col: str, schema: str, name: str = "doc"
) -> DataFrame:
    """Add a column with ``json_col`` parsed using a ``schema`` of structs, arrays, integers and strings.

    Like ``from_json``, except that a value of the wrong type becomes null instead of being coerced,
    and never affects its siblings. Strings of digits are accepted as integers.
    """
    struct_type = StructType.fromDDL(schema)
    parsed_df = with_parsed_json(df, json_col, _with_variant_leaves(struct_type), name)
    return with_opaque_column(parsed_df, name, _convert_to_type(name, struct_type))


def _with_variant_leaves(dtype: DataType) -> str:
    if isinstance(dtype, StructType):
        return f"struct<{', '.join(f'{quote_identifier(f.name)}: {_with_variant_leaves(f.dataType)}' for f in dtype)}>"
    if isinstance(dtype, ArrayType):
        return f"array<{_with_variant_leaves(dtype.elementType)}>"
    return "variant"


def _convert_to_type(value: str, dtype: DataType, depth: int = 0) -> str:
    if isinstance(dtype, StructType):
        fields = (
            f"{literal(f.name)}, {_convert_to_type(f'{value}.{quote_identifier(f.name)}', f.dataType, depth)}"
            for f in dtype
        )
        return f"if({value} IS NULL, NULL, named_struct({', '.join(fields)}))"
    if isinstance(dtype, ArrayType):
        item = f"item{depth}"
        return f"transform({value}, {item} -> {_convert_to_type(item, dtype.elementType, depth + 1)})"
    return typed(value, dtype.simpleString())
