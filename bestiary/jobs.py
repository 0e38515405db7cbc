"""Discover the jobs exposed by the CLI."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from functools import cache

from pyspark.sql import DataFrame

from bestiary import plans, streaming

Job = Callable[..., DataFrame]


@cache
def all_jobs() -> dict[str, Job]:
    """Return all jobs by name: public functions that require only ``(spark, data_dir)`` and return a DataFrame."""
    jobs = {}
    for package in (plans, streaming):
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        ):
            module = importlib.import_module(module_info.name)
            for name, function in inspect.getmembers(module, inspect.isfunction):
                if (
                    function.__module__ == module_info.name
                    and not name.startswith("_")
                    and _is_job(function)
                ):
                    jobs[name] = function
    return jobs


def options(job: Job) -> list[inspect.Parameter]:
    """Return a job's parameters after ``spark`` and ``data_dir``, with type annotations resolved."""
    return list(inspect.signature(job, eval_str=True).parameters.values())[2:]


def _is_job(function: Callable) -> bool:
    first_params = list(inspect.signature(function).parameters)[:2]
    return first_params == ["spark", "data_dir"] and all(
        param.default is not param.empty for param in options(function)
    )
