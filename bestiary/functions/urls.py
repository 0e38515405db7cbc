"""Extract numbers from resource URLs. Each function takes and returns SQL, and yields NULL on malformed input."""

from __future__ import annotations


def segment_id(url: str) -> str:
    """Extract the second-to-last slash-separated segment as a bigint: 12 for ``/move/12/``, NULL for ``/move/12``."""
    return _extract_number(f"substring_index({url}, '/', -2)", "^([0-9]+)/")


def digit_run_id(url: str) -> str:
    """Extract the second digit sequence as a bigint. This is the resource ID when the first is the API version."""
    return _extract_number(url, "^[^0-9]*[0-9]+[^0-9]+([0-9]+)")


def page_offset(url: str) -> str:
    """Extract the digits after the first ``offset=`` as a bigint."""
    return _extract_number(url, "offset=([0-9]*)")


def _extract_number(text: str, pattern: str) -> str:
    return f"try_cast(regexp_extract({text}, '{pattern}', 1) AS bigint)"
