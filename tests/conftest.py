"""Shared fixtures: the Spark session, sample tables and empty warehouses."""

from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession
from tests.support.spark import NO_BROADCASTS, settings
from tillstar.session import build_session
from tillstar.sources.warehouse import ParquetWarehouse


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    session = build_session(
        "tillstar-tests",
        "local[*]",
        {
            "spark.driver.memory": "3g",
            # Tests run many plans on few rows, so the JIT's slower, optimising tier never pays off.
            "spark.driver.extraJavaOptions": (
                "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC -Xmn300m"
            ),
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.maxMetadataStringLength": "1000",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_folder() -> Path:
    """Return the directory containing the sample tables at several scale factors."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample(data_folder: Path) -> str:
    return str(data_folder / "sf0.01")


@pytest.fixture(params=["sample", "odd"])
def tables(request: pytest.FixtureRequest) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def source(spark: SparkSession, tmp_path: Path) -> ParquetWarehouse:
    return ParquetWarehouse(spark, str(tmp_path / "source"))


@pytest.fixture
def target(spark: SparkSession, tmp_path: Path) -> ParquetWarehouse:
    return ParquetWarehouse(spark, str(tmp_path / "target"))


@pytest.fixture
def no_broadcasts(spark: SparkSession) -> Iterator[None]:
    """Disable broadcast joins so that jobs are planned as they would be for large tables."""
    with settings(spark, NO_BROADCASTS):
        yield
