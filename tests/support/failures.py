"""Failure injection for interrupting a job between commits."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import count
from unittest.mock import patch

import pytest

from bestiary.sources.folders import Folder

_FAILURE_MESSAGE = "stopped by the test"
_rename = Folder._rename

# Countdown of commits remaining before the injected failure, keyed by output folder.
_commit_countdowns: dict[str, Iterator[int]] = {}


def commit_failure_injection():
    """Return a context manager that enables :func:`fail_after_commits`, for multiple output folders at a time."""
    return patch.object(Folder, "_rename", _rename_or_fail)


def fail_after_commits(
    num_commits: int, output: Folder, job: Callable[[], object]
) -> None:
    """Run ``job`` and make it fail as soon as it has committed ``num_commits`` batches to tables under ``output``."""
    _commit_countdowns[output.path] = count(num_commits - 1, -1)
    try:
        with pytest.raises(Exception, match=_FAILURE_MESSAGE):
            job()
    finally:
        del _commit_countdowns[output.path]


def _rename_or_fail(folder: Folder, source: Folder, target: Folder) -> None:
    countdowns = (
        countdown
        for root, countdown in list(_commit_countdowns.items())
        if target.path.startswith(f"{root}/")
    )
    remaining_commits = next(map(next, countdowns), 1)
    if remaining_commits >= 0:
        _rename(folder, source, target)
    if remaining_commits <= 0:
        raise OSError(_FAILURE_MESSAGE)
