"""Shared fixtures: one local Spark session, the input-table folders and DuckDB views."""

from __future__ import annotations

import os
import tempfile

import duckdb
import pytest

from tagpulse.session import build_session

TABLES = ["tweets", "feed_lines", "hashtag_snapshots", "team_list", "track_lists"]


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="tagpulse-tests-")
    session = build_session("local[4]", "tagpulse-tests", 4, **{
        "spark.checkpoint.dir": scratch,
        "spark.sql.warehouse.dir": os.path.join(scratch, "warehouse"),
    })
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def medium(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def odd(data_root) -> str:
    return os.path.join(data_root, "odd")


def duck(base: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{base}/{name}.parquet')")
    return con


@pytest.fixture()
def workdir():
    return tempfile.mkdtemp(prefix="tagpulse-run-")
