"""Fixtures shared by all tests."""

import os
import time
from pathlib import Path

import pytest

from civicmart.session import build_session
from civicmart.sources.lake import open_lake
from tests.messy import write_messy_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    # Collected timestamps are converted to the Python process's time zone.
    os.environ["TZ"] = "UTC"
    time.tzset()
    base_dir = tmp_path_factory.mktemp("spark")
    spark_conf = {
        "spark.master": "local[*]",
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(base_dir / "shared"),
        "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
    }
    session = build_session("civicmart tests", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_data() -> Path:
    """Return the directory containing the sample tables at three scale factors."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def messy_dir(tmp_path_factory) -> str:
    """Return a directory of small input tables with far more data quality issues than the samples."""
    data_dir = tmp_path_factory.mktemp("messy")
    write_messy_tables(data_dir, seed=1)
    return str(data_dir)


@pytest.fixture
def lake(spark):
    """Return an empty, isolated lake for each test."""
    return open_lake(spark)


@pytest.fixture
def root(spark, tmp_path):
    """Yield a root path for a lake with the default schema names, dropping those schemas before and after the test."""

    def drop_schemas():
        for layer in ("raw", "staging", "warehouse"):
            spark.sql(f"DROP SCHEMA IF EXISTS {layer} CASCADE")

    drop_schemas()
    yield str(tmp_path / "city lake")
    drop_schemas()
