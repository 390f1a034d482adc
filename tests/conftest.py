"""Shared fixture: a local Spark session with a checkpoint folder."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import SparkSession

from pricelake.session import build_session


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = build_session("local[4]", app_name="pricelake-tests", extra={
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.enabled": "false",
        "spark.driver.memory": "4g",
    })
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="pricelake-tests-"))
    yield session
