"""Shared fixtures: one local Spark session, the test-data folders, DuckDB views."""

from __future__ import annotations

import os
import tempfile

import duckdb
import pytest

from voltaic.session import build_session


@pytest.fixture(scope="session")
def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.fail("TEST_DATA_DIR must name the folder holding sf0.001, sf0.01 and sf0.1")
    return root.rstrip("/")


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="session")
def odd_dir(data_root) -> str:
    """Small tables with nulls, repeated rows and repeated keys, next to the sf folders."""
    path = os.path.join(os.path.dirname(data_root), "odd") if not os.path.isdir(f"{data_root}/odd") \
        else f"{data_root}/odd"
    if not os.path.isdir(path):
        pytest.skip("no odd tables next to the test data")
    return path


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", app_name="voltaic-tests", shuffle_partitions=8)
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="voltaic-test-"))
    yield session
    session.stop()


@pytest.fixture
def scratch(tmp_path) -> str:
    return str(tmp_path)


def duck(base_dir: str) -> duckdb.DuckDBPyConnection:
    """DuckDB with one view per Parquet table of ``base_dir``."""
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in os.listdir(base_dir):
        if name.endswith(".parquet"):
            con.execute(f"CREATE VIEW {name[:-8]} AS SELECT * FROM read_parquet('{base_dir}/{name}')")
    return con
