"""Round-trip JSON numbers through VARIANT without losing precision.

VARIANT stores plain numbers of up to 38 digits exactly and all others as doubles. A number that could lose precision
as a double is wrapped before parsing, in an object that holds its text under a sentinel key no document uses. As with
the original number, loads treat the wrapper as neither an integer nor a string. Each function takes and returns SQL.
"""

from __future__ import annotations

from bestiary.functions.sql_text import literal

EXACT_DIGITS = 38
JSON_STRING = r'"(?:[^"\\]++|\\.)*+"'

_OPENING, _CLOSING = r'{"\u0000number":"', '"}'
_NUMBER = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][-+]?[0-9]++)?"
# Up to 15 significant digits round-trip through a double.
_EXACT_NUMBER = rf"-?(?:[0-9.]{{1,{EXACT_DIGITS}}}+|[0-9.]{{1,15}}+[eE][-+]?[0-9]{{1,2}}+)(?![0-9.eE])"


def wrap_number(number: str) -> str:
    return f"concat({literal(_OPENING)}, {number}, {literal(_CLOSING)})"


def wrap_inexact_numbers(text: str) -> str:
    """Wrap each number in a JSON string that could lose precision. Invalid JSON stays invalid."""
    pattern = rf'\G((?:[^-0-9"]++|{JSON_STRING}|{_EXACT_NUMBER})*+)({_NUMBER})'
    replacement = "$1" + _OPENING.replace("\\", "\\\\") + "$2" + _CLOSING
    return f"regexp_replace({text}, {literal(pattern)}, {literal(replacement)})"


def to_unwrapped_json(value: str) -> str:
    """Serialize a variant to JSON, restoring wrapped numbers to plain numbers."""
    wrapper_pattern = rf"\Q{_OPENING}\E({_NUMBER})\Q{_CLOSING}\E"
    return f"regexp_replace(to_json({value}), {literal(wrapper_pattern)}, '$1')"
