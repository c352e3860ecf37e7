from __future__ import annotations

import os
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql import SparkSession

from natledger.session import build_session
from natledger.store import Store
from tests.awkward import write_edge_case_tables

MAX_CONCURRENT_JOBS = 4


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        # Thousands of tiny queries gain nothing from the JVM's optimising compiler.
        "spark.driver.extraJavaOptions": (
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
        ),
        "spark.ui.showConsoleProgress": "false",
        # Tests inspect their jobs' stages. Above this limit, Spark evicts skipped stages first.
        "spark.ui.retainedStages": "20000",
        # Use a zone with daylight saving to verify that no result depends on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


def get_sample_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def sample_tables() -> str:
    return get_sample_dir("sf0.01")


@pytest.fixture(scope="session")
def large_tables() -> str:
    return get_sample_dir("sf0.1")


@pytest.fixture(scope="session")
def awkward_tables(spark, tmp_path_factory) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_tables(spark, tmp_path_factory) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("empty"), empty=True)


@pytest.fixture(params=["sample", "awkward", "empty"])
def tables(request) -> str:
    return request.getfixturevalue(f"{request.param}_tables")


@pytest.fixture(scope="module")
def result_of(spark, request):
    """Yield a function that returns a named job's result for a data directory.

    Small jobs leave most cores idle, so the module's next selected jobs are started concurrently.
    """
    cases = (item for item in request.session.items if item.module is request.module)
    selected = [
        case.callspec.params.get("name") for case in cases if hasattr(case, "callspec")
    ]
    job_names = [name for name in dict.fromkeys(selected) if name]
    pool = ThreadPoolExecutor(MAX_CONCURRENT_JOBS)
    futures = {}

    def get_result(jobs: Mapping[str, Callable], name: str, data_dir: str) -> pa.Table:
        index = job_names.index(name)
        for job_name in job_names[index : index + MAX_CONCURRENT_JOBS]:
            if (job_name, data_dir) not in futures:
                run = partial(jobs[job_name], spark, data_dir)
                futures[job_name, data_dir] = pool.submit(
                    lambda run=run: run().toArrow()
                )
        return futures.pop((name, data_dir)).result()

    yield get_result
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def store(spark, tmp_path) -> Store:
    return Store(spark, tmp_path / "store")
