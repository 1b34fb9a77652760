"""Shared fixtures for the Spark session and test datasets."""

from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.awkward_data import generate_edge_case_tables
from tests.builders import write_tables
from txnwatch.jobs.privacy import SECRET_ENV_VAR
from txnwatch.runtime.session import build_session
from txnwatch.sources.parquet import ParquetStore
from txnwatch.sources.tables import TableFolder


@pytest.fixture(scope="session", autouse=True)
def masking_secret() -> Iterator[None]:
    with pytest.MonkeyPatch.context() as patch:
        patch.setenv(SECRET_ENV_VAR, "a secret made up for the tests")
        yield


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    tmp_dir = tmp_path_factory.mktemp("spark")
    java_options = (
        # Thousands of tiny queries run faster with only the C1 JIT compiler.
        "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        f"-Dderby.stream.error.file={tmp_dir}/derby.log",
    )
    session = build_session(
        os.cpu_count(),
        {
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": " ".join(java_options),
            "spark.checkpoint.dir": f"{tmp_dir}/shared",
            "spark.sql.warehouse.dir": f"{tmp_dir}/warehouse",
            "spark.default.parallelism": "3",
            "spark.sql.shuffle.partitions": "3",
            # Results must not depend on the time zone. This one has a DST gap within the test data.
            "spark.sql.session.timeZone": "America/New_York",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample(spark: SparkSession) -> TableFolder:
    """Realistic tables with about 12,000 transactions."""
    return TableFolder(spark, str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01"))


@pytest.fixture(scope="session")
def large_sample(spark: SparkSession) -> TableFolder:
    """Tables ten times the size of `sample`, large enough for model evaluation."""
    return TableFolder(spark, str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.1"))


@pytest.fixture(scope="session")
def awkward(
    spark: SparkSession, tmp_path_factory: pytest.TempPathFactory
) -> TableFolder:
    """Small edge-case tables with ties, boundary values, nulls and hot keys."""
    return TableFolder(
        spark,
        write_tables(tmp_path_factory.mktemp("awkward"), generate_edge_case_tables()),
    )


@pytest.fixture(scope="session")
def empty(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> TableFolder:
    """Empty input tables."""
    return TableFolder(spark, write_tables(tmp_path_factory.mktemp("empty"), {}))


@pytest.fixture
def store(spark: SparkSession, tmp_path: Path) -> ParquetStore:
    """An empty Parquet store."""
    return ParquetStore(spark, str(tmp_path / "store"))
