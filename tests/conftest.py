"""Shared Spark session and dataset fixtures."""

from __future__ import annotations

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from cardsieve.operators.facts import SLICE_ROWS_CONF
from cardsieve.session import build_session
from cardsieve.sources.warehouse import Warehouse
from tests.support.datasets import MessyBankGenerator, write_dataset


def pytest_addoption(parser: pytest.Parser) -> None:
    parser.addoption(
        "--exhaustive",
        action="store_true",
        help="compare every query on every dataset and session",
    )


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    """Create a session with a non-UTC time zone, to verify that results are time zone independent."""
    settings = {
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.session.timeZone": "America/Sao_Paulo",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
        " -XX:+UseParallelGC -XX:+UseTransparentHugePages",
    }
    session = build_session("tests", "local[8]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def crowded(spark: SparkSession) -> SparkSession:
    """Create a session that forces the large-table code paths (slicing, salting, shuffles) on small tables."""
    session = spark.newSession()
    session.conf.set(SLICE_ROWS_CONF, "48")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.fixture(scope="session")
def shuffling(spark: SparkSession) -> SparkSession:
    """Create a session with automatic broadcast joins disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample datasets",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def bank_dir(data_root: Path) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def messy_dir(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_dataset(
        tmp_path_factory.mktemp("messy"), MessyBankGenerator(seed=1).tables()
    )


@pytest.fixture(scope="session")
def empty_dir(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_dataset(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def warehouse(spark: SparkSession, tmp_path: Path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))
