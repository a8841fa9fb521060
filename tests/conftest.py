"""Shared fixtures: one local Spark session and DuckDB views over the sample tables.

The folder holding the samples (sf0.001, sf0.01, sf0.1, odd) comes from the TEST_DATA_DIR variable.
"""

from __future__ import annotations

import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

TABLES = ("readings", "stations", "landings", "report_requests", "partner_readings")


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def sample_dir(name: str) -> str:
    return os.path.join(data_root(), name)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="stationlab-tests-")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("stationlab-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
        .config("spark.stationlab.output.dir", os.path.join(scratch, "output"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def duck_for(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


@pytest.fixture(scope="session")
def sf001() -> str:
    return sample_dir("sf0.01")


@pytest.fixture(scope="session")
def duck001(sf001):
    return duck_for(sf001)


@pytest.fixture(scope="session")
def odd_dir() -> str:
    return sample_dir("odd")


@pytest.fixture(scope="session")
def duck_odd(odd_dir):
    return duck_for(odd_dir)
