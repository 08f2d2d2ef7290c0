"""Shared fixtures: one local Spark session, DuckDB views over the test tables."""

from __future__ import annotations

import os
import tempfile

import duckdb
import pytest

from stratocast.session import local_session

TABLES = [
    "readings",
    "station_directory",
    "obs_lines",
    "wanted_stations",
    "prediction_parts",
    "forecast_requests",
    "served_forecasts",
]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    session = local_session("stratocast-tests", partitions=8)
    session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="stratocast-test-ckpt-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def mid_dir() -> str:
    return os.path.join(data_root(), "sf0.01")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


@pytest.fixture(scope="session")
def duck_small(small_dir):
    return duck(small_dir)


@pytest.fixture(scope="session")
def duck_mid(mid_dir):
    return duck(mid_dir)
