"""Shared fixtures: one local Spark session and the folder of test tables.

``TEST_DATA_DIR`` names the folder holding ``sf0.001``, ``sf0.01``, ``sf0.1`` and
``odd`` (a small copy with NULLs, repeated rows and repeated keys).
"""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from starlayer.config import apply_runtime_settings


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    builder = (
        SparkSession.builder.master("local[8]")
        .appName("starlayer-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "4g")
    )
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        # Tests run on one machine, so a local scratch folder stands in for the
        # cluster's shared folder here.
        session.conf.set("spark.checkpoint.dir", tempfile.mkdtemp(prefix="starlayer-tests-"))
    session.sparkContext.setCheckpointDir(session.conf.get("spark.checkpoint.dir"))
    apply_runtime_settings(session)
    yield session


@pytest.fixture()
def scratch(tmp_path) -> str:
    return str(tmp_path)
