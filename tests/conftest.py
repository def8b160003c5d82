"""Fixtures for the shared Spark session and the datasets used in end-to-end query tests."""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from pumpcast.sources.landing import Landing
from pumpcast.sources.workspace import Workspace
from tests.awkward_tables import write_edge_case_tables
from tests.support import connect_duckdb, build_local_session, iter_builtin_queries

EDGE_CASE_DATASET = "awkward"


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        default=f"{EDGE_CASE_DATASET},sf0.001",
        help=f"folders under TEST_DATA_DIR to check the queries on; '{EDGE_CASE_DATASET}' is built here",
    )


def pytest_generate_tests(metafunc):
    if "folder" in metafunc.fixturenames:
        datasets = metafunc.config.getoption("tables").split(",")
        metafunc.parametrize("folder", datasets, indirect=True, scope="session")


@pytest.fixture(scope="session")
def spark():
    return build_local_session()


@pytest.fixture(scope="session")
def awkward_folder(tmp_path_factory) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp(EDGE_CASE_DATASET))


@pytest.fixture(scope="session")
def folder(request) -> str:
    if request.param == EDGE_CASE_DATASET:
        return request.getfixturevalue("awkward_folder")
    return str(Path(os.environ["TEST_DATA_DIR"]) / request.param)


@pytest.fixture(scope="session")
def database(folder):
    return connect_duckdb(folder)


@pytest.fixture(scope="session")
def result_of(spark, folder):
    """Provide query results as Arrow tables, prefetched in parallel since small queries leave most cores idle."""
    session = spark.newSession()

    def run_query(query):
        return query(session, folder).toArrow()

    pool = ThreadPoolExecutor(3)
    futures = {query: pool.submit(run_query, query) for query in iter_builtin_queries()}
    yield lambda query: (
        run_query(query) if futures[query].cancel() else futures[query].result()
    )
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def landing(spark, awkward_folder) -> Landing:
    return Landing(spark, awkward_folder)


@pytest.fixture
def workspace(spark, tmp_path) -> Workspace:
    return Workspace(spark, tmp_path / "workspace")
