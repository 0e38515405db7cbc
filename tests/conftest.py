"""Shared pytest fixtures for the Spark session and test datasets."""

from __future__ import annotations

import os
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from bestiary.jobs import Job
from bestiary.operators import ordering
from bestiary.session import build_session
from bestiary.sources.folders import Folder
from tests.support.failures import commit_failure_injection
from tests.support.odd_catalogue import generate_edge_case_tables
from tests.support.runs import Run, run_once, run_staggered
from tests.support.tables import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    spark_conf = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        # Tests are too short to benefit from the optimizing JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.default.parallelism": "3",
        "spark.driver.memory": "3g",
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.ui.retainedExecutions": "10",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.ui.showConsoleProgress": "false",
    }
    # Allow two attempts per task to mimic task retries on a cluster.
    session = build_session("local[*,2]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    with commit_failure_injection():
        yield session
    session.stop()


@pytest.fixture
def configure(spark: SparkSession) -> Iterator:
    """Yield a function that overrides a Spark config value for the duration of a test."""
    original_conf: dict[str, str | None] = {}

    def set_conf(name: str, value: str) -> None:
        original_conf.setdefault(name, spark.conf.get(name, None))
        spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the sample dataset path, at a scale factor large enough for every job to produce results."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.01",
            returncode=pytest.ExitCode.USAGE_ERROR,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("odd"), **generate_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample", "odd", "empty"])
def dataset(request: pytest.FixtureRequest) -> str:
    return request.param


@pytest.fixture(scope="session")
def finished_runs(
    request: pytest.FixtureRequest,
    spark: SparkSession,
    tmp_path_factory: pytest.TempPathFactory,
) -> dict[tuple, Future[Run]]:
    """Run the jobs required by the selected tests concurrently, since each uses only one core on small data."""
    test_params = (
        item.callspec.params
        for item in request.session.items
        if "run" in item.fixturenames
    )
    futures = {}
    with ThreadPoolExecutor(os.cpu_count()) as pool:
        for job, name in dict.fromkeys(
            (params["job"], params["dataset"]) for params in test_params
        ):
            output_dir = Folder(spark, str(tmp_path_factory.mktemp(job.__name__)))
            runner, source = (
                (run_staggered, "odd") if name == "staggered" else (run_once, name)
            )
            futures[job, name] = pool.submit(
                runner, job, request.getfixturevalue(f"{source}_dir"), output_dir
            )
    return futures


@pytest.fixture
def run(finished_runs: dict[tuple, Future[Run]], job: Job, dataset: str) -> Run:
    """Return the completed run of ``job``, parametrized over the three datasets by default."""
    return finished_runs[job, dataset].result()


@pytest.fixture
def output(spark: SparkSession, tmp_path: Path) -> Folder:
    return Folder(spark, str(tmp_path / "output"))


@pytest.fixture
def sliced_windows(configure, monkeypatch: pytest.MonkeyPatch) -> None:
    """Treat every window partition as too large for one task and disable AQE partition coalescing."""
    monkeypatch.setattr(ordering, "WINDOW_ROWS", -1)
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    configure("spark.sql.shuffle.partitions", "9")
