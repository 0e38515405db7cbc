"""Hash JSON in canonical form, so that equivalent documents get the same fingerprint regardless of formatting."""

from __future__ import annotations

from bestiary.functions.json_numbers import EXACT_DIGITS, JSON_STRING, wrap_number
from bestiary.functions.sql_text import literal

_INEXACT_NUMBER_HINT = f"[0-9](?:[eE][-+]?[0-9]|[0-9.]{{{EXACT_DIGITS}}})"
_TOKEN = f'{JSON_STRING}|[-0-9][-+.0-9eE]*+|[^-0-9"]++'


def json_fingerprint(text: str) -> str:
    """Return SQL for the SHA-256 of valid JSON ``text``, ignoring key order, whitespace, escapes and number format.

    A round trip through VARIANT normalizes everything except exponents and very long numbers. Only the rare
    documents that may contain those are tokenized and normalized first.
    """
    normalized = f"if({text} RLIKE {literal(_INEXACT_NUMBER_HINT)}, {normalize_numbers(text)}, {text})"
    return f"unhex(sha2(to_json(try_parse_json({normalized})), 256))"


def normalize_numbers(text: str) -> str:
    """Return SQL that rewrites each number in a JSON string to a canonical form that parses without precision loss."""

    def extract(pattern: str) -> str:
        return f"regexp_extract(token, '{pattern}')"

    # Decompose each number as 0.<digits> * 10^<point>.
    mantissa = f"trim(LEADING '0' FROM replace({extract('^-?([0-9.]+)')}, '.', ''))"
    exponent = (
        f"if(token RLIKE '[eE]', try_cast({extract('[eE](.*)')} AS decimal(37)), 0)"
    )
    number = f"""struct(token, if(startswith(token, '-'), '-', '') AS sign, trim(TRAILING '0' FROM {mantissa}) AS digits,
                        length({mantissa}) - length({extract("[.]([0-9]+)")}) + {exponent} AS point)"""
    canonical_form = f"""CASE
        WHEN n.token NOT RLIKE '^[-0-9]' THEN n.token
        WHEN n.digits = '' THEN '0'
        WHEN n.point IS NULL THEN {wrap_number("n.token")}
        WHEN greatest(n.point, length(n.digits) - least(n.point, 0)) > {EXACT_DIGITS}
            THEN {wrap_number("n.sign || '0.' || n.digits || 'e' || n.point")}
        WHEN n.point <= 0 THEN n.sign || '0.' || repeat('0', int(-n.point)) || n.digits
        WHEN n.point >= length(n.digits) THEN n.sign || rpad(n.digits, int(n.point), '0')
        ELSE n.sign || left(n.digits, int(n.point)) || '.' || substring(n.digits, int(n.point) + 1) END"""
    tokens = f"regexp_extract_all({text}, {literal(_TOKEN)}, 0)"
    return f"array_join(transform(transform({tokens}, token -> {number}), n -> {canonical_form}), '')"
