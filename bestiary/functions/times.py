"""TIMESTAMP_NTZ arithmetic that is independent of the session time zone.

``date_trunc`` converts through the session time zone, which shifts timestamps that fall in a daylight saving gap.
"""

from __future__ import annotations


def floor_minutes(timestamp: str, minutes: int = 1) -> str:
    """Return SQL that rounds ``timestamp`` down to a ``minutes``-long interval, aligned to the hour."""
    time_of_day = f"make_dt_interval(0, hour({timestamp}), minute({timestamp}) - minute({timestamp}) % {minutes})"
    return f"(CAST(CAST({timestamp} AS date) AS timestamp_ntz) + {time_of_day})"


def floor_second(timestamp: str) -> str:
    """Return SQL that truncates ``timestamp`` to whole seconds."""
    return (
        f"({floor_minutes(timestamp)} + make_dt_interval(0, 0, 0, second({timestamp})))"
    )
