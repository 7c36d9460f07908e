"""Shared fixtures: one local Spark session and the tables folders.

Test data location comes from ``TEST_DATA_DIR`` (the folder holding sf0.001,
sf0.01 and sf0.1); there is no default.
"""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from labormart.sources.tables import read_postings


def _data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.exit("TEST_DATA_DIR must name the folder holding sf0.001, sf0.01 and sf0.1", returncode=2)
    return root


@pytest.fixture(scope="session")
def data_root() -> str:
    return _data_root()


@pytest.fixture(scope="session")
def sf001(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def sf0001(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="labormart-tests-")
    session = (
        SparkSession.builder.master("local[*]")
        .appName("labormart-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        # Only where the environment names no shared folder: a fresh one for this run.
        session.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    yield session
    session.stop()


@pytest.fixture
def make_postings(spark, sf0001):
    """Makes postings that are valid and hold made-up values in the named columns."""
    schema = read_postings(spark, sf0001).schema

    def make(columns: str, rows: list[tuple]):
        valid = {"Salary_Range": "$1K-$2K", "Job_Posting_Date": "2024-01-05", "Country": "Peru", "Work_Type": "Intern", "Job_Title": "Cook"}
        full = [tuple((valid | dict(zip(columns.split(), row, strict=True))).get(c) for c in schema.names) for row in rows]
        return spark.createDataFrame(full, schema)

    return make
