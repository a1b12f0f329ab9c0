"""Shared fixtures. `TEST_DATA_DIR` is the directory containing the sample datasets sf0.001, sf0.01 and sf0.1."""

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from tests.building import TINY_LIMITS, with_settings


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "6g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        # Use a fractional UTC offset (+05:30) to expose code that depends on the session time zone.
        .config("spark.sql.session.timeZone", "Asia/Kolkata")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large_sample_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture
def tiny_limits(spark) -> Iterator[None]:
    """Lower the hot-key thresholds so that small inputs exercise the skew-handling code paths."""
    with with_settings(spark, TINY_LIMITS):
        yield
