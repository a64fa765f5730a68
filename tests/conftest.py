"""Shared fixtures: a local Spark session, the test table folders and DuckDB views.

``TEST_DATA_DIR`` names the folder holding ``sf0.001``, ``sf0.01``, ``sf0.1`` and ``odd``.
"""

from __future__ import annotations

import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession


def _data_dir() -> str:
    value = os.environ.get("TEST_DATA_DIR")
    if not value:
        pytest.exit("TEST_DATA_DIR must name the folder holding sf0.001, sf0.01 and sf0.1", 2)
    return value


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="airmon-tests-")
    session = (SparkSession.builder.master("local[4]")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.session.timeZone", "America/New_York")
               .config("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
               .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir() -> str:
    return os.path.join(_data_dir(), "sf0.001")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    """Small tables with nulls, repeated rows and repeated keys."""
    return os.path.join(_data_dir(), "odd")


def _views(folder: str):
    con = duckdb.connect()
    for name in os.listdir(folder):
        if name.endswith(".parquet"):
            con.execute(f"CREATE VIEW {name[:-8]} AS SELECT * FROM "
                        f"read_parquet('{os.path.join(folder, name)}')")
    return con


@pytest.fixture(scope="session")
def duck(small_dir):
    con = _views(small_dir)
    yield con
    con.close()


@pytest.fixture(scope="session")
def odd_duck(odd_dir):
    con = _views(odd_dir)
    yield con
    con.close()


@pytest.fixture()
def workdir(tmp_path) -> str:
    return str(tmp_path)
