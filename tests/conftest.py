"""Shared Spark session for the tests.

The folder holding the sf0.001, sf0.01 and sf0.1 tables comes from the
TEST_DATA_DIR environment variable.
"""

from __future__ import annotations

import os
import sys
import tempfile

import pytest
from pyspark.sql import SparkSession

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .appName("marketstream-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "America/New_York")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="marketstream-tests-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def tables_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture()
def scratch() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")
