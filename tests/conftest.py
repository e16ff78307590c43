"""Shared fixtures for the Spark session and test data directories."""

import os
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from motionlake.plans.catalogue import all_queries
from tests.builders import write_tables
from tests.odd_tables import make_edge_case_tables

# The tests run many tiny queries, so startup overhead dominates their runtime.
FAST_STARTUP_CONFIG = {
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "6g")
        .config("spark.sql.shuffle.partitions", "8")
        # Catch time zone dependence: this zone is far from UTC and has a DST change in the test week.
        .config("spark.sql.session.timeZone", "America/St_Johns")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .config(map=FAST_STARTUP_CONFIG)
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the root directory containing the datasets for each scale factor."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def data_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("odd"), **make_edge_case_tables())


@pytest.fixture(scope="session", params=["data_dir", "odd_dir"])
def any_dir(request) -> str:
    """Parametrize a test over the sample and edge-case datasets."""
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def run_side_by_side(request, spark):
    """Return a function that runs the module's queries concurrently.

    Query names come from the ``name`` parameter of the module's selected tests.
    """
    module_tests = [
        item for item in request.session.items if item.module is request.module
    ]
    query_names = dict.fromkeys(item.callspec.params["name"] for item in module_tests)
    queries = all_queries()

    def run_queries(data_dir: str) -> dict[str, Future]:
        def execute_query(name: str):
            return queries[name](spark, data_dir).toArrow()

        with ThreadPoolExecutor(max_workers=4) as pool:
            return {name: pool.submit(execute_query, name) for name in query_names}

    return run_queries
