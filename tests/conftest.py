"""Shared Spark session and test data fixtures."""

from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from footfall.plans.timeline import SAMPLE_EVERY_SETTING
from footfall.runtime import build_session, temporary_settings
from tests.odd_shop import EdgeCaseDataset


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.python.sql.dataFrameDebugging.enabled": "false",
    }
    # Allow two attempts per task so that tests can inject a failure into the first.
    session = build_session("footfall-tests", "local[*,2]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the sample tables for each scale factor."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd_shop(tmp_path_factory: pytest.TempPathFactory) -> EdgeCaseDataset:
    return EdgeCaseDataset(tmp_path_factory.mktemp("odd-shop"))


@pytest.fixture
def small_blocks(spark: SparkSession) -> Iterator[None]:
    """Sample every row so that timelines split skewed users even in tiny tables."""
    with temporary_settings(spark, {SAMPLE_EVERY_SETTING: "1"}):
        yield
