"""Shared fixtures for the Spark session and test data directories."""

import os
from concurrent.futures import ThreadPoolExecutor

import pytest

from tapemill.session import build_session
from tests.awkward_tables import (
    generate_edge_case_tables,
    generate_extreme_value_tables,
    write_data_folder,
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a Spark session with a large UTC offset to expose results that depend on the time zone."""
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "Australia/Adelaide",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.log.level": "ERROR",
        },
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir():
    return f"{os.environ['TEST_DATA_DIR']}/sf0.001"


@pytest.fixture(scope="session")
def medium_dir():
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def large_dir():
    return f"{os.environ['TEST_DATA_DIR']}/sf0.1"


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_data_folder(
        tmp_path_factory.mktemp("awkward"), generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def extreme_dir(tmp_path_factory):
    return write_data_folder(
        tmp_path_factory.mktemp("extreme"), generate_extreme_value_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_data_folder(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(params=["small", "awkward"])
def data_dir(request):
    """Parametrize a test over the small sample tables and the edge-case tables."""
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture(params=["medium", "awkward"])
def dense_dir(request):
    """Parametrize a test over sample tables dense enough to show approximation error, and the edge-case tables."""
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture(scope="module")
def started_queries(request, spark):
    """Run the queries for the module's selected tests concurrently, since query planning is single-threaded."""

    def run_query(query, data_path):
        return query(spark, data_path).toArrow()

    pool = ThreadPoolExecutor(max_workers=5)
    futures = {}
    for test in request.session.items:
        if test.module is request.module and "result" in test.fixturenames:
            params = test.callspec.params
            futures[test] = pool.submit(
                run_query, params["query"], request.getfixturevalue(params["tables"])
            )
    yield futures
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def result(request, started_queries, query, tables):
    """Return the result of the test's ``query`` on the data directory fixture named by ``tables``."""
    return started_queries[request.node].result()


@pytest.fixture
def settings(spark):
    """Yield a function that overrides Spark config values, restoring the originals after the test."""
    original_conf = {}

    def override_conf(overrides):
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield override_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)
