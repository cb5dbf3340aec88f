"""Shared fixtures: one local Spark session, and DuckDB over the same Parquet tables."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from cohortkit.session import build_session
from cohortkit.sources.schemas import CLINICAL_TABLES


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.fail("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1")
    return root.rstrip("/")


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = build_session("cohortkit-tests", master="local[4]",
                            conf={"spark.sql.shuffle.partitions": "8",
                                  "spark.driver.memory": "4g"})
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="cohortkit-ckpt-"))
    yield session


@pytest.fixture(scope="session")
def root() -> str:
    return data_root()


def duckdb_over(folder: str):
    import duckdb

    con = duckdb.connect()
    for name in CLINICAL_TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con
