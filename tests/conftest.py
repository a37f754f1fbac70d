from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from roompulse.operators.skew import SHARD_ROWS_SETTING
from roompulse.session import build_session


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    settings = {
        "spark.sql.shuffle.partitions": "8",
        # The test history spans this zone's DST start on 10 March 2024. Results must be unaffected.
        "spark.sql.session.timeZone": "America/Los_Angeles",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("roompulse-tests", "local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def salting_spark(spark: SparkSession) -> SparkSession:
    """Return a session with a skew threshold low enough to trigger salting on small inputs."""
    session = spark.newSession()
    session.conf.set(SHARD_ROWS_SETTING, "9")
    return session


@pytest.fixture(scope="session")
def data() -> Path:
    """Return the directory containing the sf0.001, sf0.01 and sf0.1 archives."""
    return Path(os.environ["TEST_DATA_DIR"])
