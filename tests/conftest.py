"""Shared fixtures: one local Spark session and DuckDB views over the test tables.

The folder holding sf0.001, sf0.01, sf0.1 and odd comes from TEST_DATA_DIR.
"""

from __future__ import annotations

import glob
import os
import tempfile

import pytest

from basketrank.session import build_session


def data_root(scale: str = "sf0.01") -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck_views(root: str):
    import duckdb
    con = duckdb.connect()
    con.execute("set TimeZone='UTC'")
    for f in glob.glob(os.path.join(root, "*.parquet")):
        name = os.path.basename(f)[: -len(".parquet")]
        con.execute(f"create view {name} as select * from read_parquet('{f}')")
    return con


@pytest.fixture(scope="session")
def spark():
    s = build_session("local[4]", 4, extra={"spark.ui.showConsoleProgress": "false"})
    if not s.conf.get("spark.checkpoint.dir", None) and s.sparkContext.getCheckpointDir() is None:
        s.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="basketrank-test-"))
    yield s
    s.stop()


@pytest.fixture(scope="session")
def root():
    return data_root("sf0.01")


@pytest.fixture(scope="session")
def duck(root):
    return duck_views(root)


@pytest.fixture(scope="session")
def odd_root():
    return data_root("odd")


@pytest.fixture(scope="session")
def odd_duck(odd_root):
    return duck_views(odd_root)
