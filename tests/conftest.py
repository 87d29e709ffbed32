"""Shared Spark session and database fixtures."""

from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from starsift import build_session
from starsift.session import session_settings
from tests import samples
from tests.settings import LARGE_DATA_CONFIG


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.driver.memory": "6g",
        "spark.log.level": "ERROR",
        "spark.ui.showConsoleProgress": "false",
        # Use a large UTC offset to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Honolulu",
    }
    # Allow one retry per task to mimic task retries on a cluster.
    return build_session("local[*,2]", settings)


@pytest.fixture(scope="session")
def test_data() -> Path:
    """Return the directory containing the sample shop dataset at three scale factors."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_shop(test_data: Path) -> str:
    return str(test_data / "sf0.01")


@pytest.fixture(scope="session")
def large_shop(test_data: Path) -> str:
    return str(test_data / "sf0.1")


@pytest.fixture(scope="session")
def unruly_shop(tmp_path_factory: pytest.TempPathFactory) -> str:
    return samples.write_database(
        tmp_path_factory.mktemp("unruly"), **samples.make_dirty_collections()
    )


@pytest.fixture(scope="session")
def bare_shop(tmp_path_factory: pytest.TempPathFactory) -> str:
    return samples.write_database(
        tmp_path_factory.mktemp("bare"), **samples.make_sparse_collections()
    )


@pytest.fixture(scope="session")
def empty_shop(tmp_path_factory: pytest.TempPathFactory) -> str:
    return samples.write_database(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def as_if_large(spark: SparkSession) -> Iterator[None]:
    """Force small inputs through the code paths used for large datasets."""
    with session_settings(spark, LARGE_DATA_CONFIG):
        yield
