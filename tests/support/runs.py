"""Helpers for running a job so that tests can check its result and output tables."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial
from pathlib import Path

import pytest
from pyspark.sql import Row

from bestiary.jobs import Job, options
from bestiary.sources.folders import Folder
from tests.support.failures import fail_after_commits
from tests.support.results import assert_same_rows, run_duckdb_query
from tests.support.tables import arrivals

_STREAMED_TABLES = ["api_responses", "landed_files", "listing_pages", "staged_docs"]


@dataclass(frozen=True, repr=False)
class Run:
    """The collected result of a job run, with its input directory and output location."""

    data_dir: str
    output: Folder
    columns: list[str]
    rows: list[Row]

    def assert_matches(self, statement: str) -> None:
        columns, expected = run_duckdb_query(self.data_dir, statement)
        assert self.columns == columns
        assert_same_rows(self.rows, expected)


def run_once(job: Job, data_dir: str, output: Folder) -> Run:
    writes_output = any(option.name == "output" for option in options(job))
    result_df = job(
        output.spark, data_dir, **({"output": output.path} if writes_output else {})
    )
    return Run(data_dir, output, result_df.columns, result_df.collect())


def run_staggered(job: Job, source_dir: str, output: Folder) -> Run:
    """Run a job after each of three shuffled input batches arrives, injecting a failure during the second run."""
    batches = arrivals(
        source_dir, Path(f"{output.path}-input"), _STREAMED_TABLES, parts=3
    )
    run_once(job, next(batches), output)
    fail_after_commits(1, output, partial(run_once, job, next(batches), output))
    return run_once(job, next(batches), output)


def for_job(job: Job) -> pytest.MarkDecorator:
    """Select the job for a test's ``run`` fixture."""
    return pytest.mark.parametrize("job", [job], ids=[job.__name__])


def for_jobs(statements: Mapping[Job, str]) -> pytest.MarkDecorator:
    """Parametrize a test with each ``job`` and the SQL ``statement`` that computes its expected result."""
    return pytest.mark.parametrize(
        ("job", "statement"),
        statements.items(),
        ids=[job.__name__ for job in statements],
    )


def on_datasets(*names: str) -> pytest.MarkDecorator:
    """Override a test's three default datasets. ``staggered`` is the edge-case dataset delivered in batches."""
    return pytest.mark.parametrize("dataset", names)
