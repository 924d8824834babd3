"""Fixtures shared by all tests."""

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from playstrata import Warehouse, build_session
from playstrata.sources import tables
from playstrata.sources.warehouse import create_scratch_warehouse
from tests import awkward
from tests.records import append_input_file


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Yield a local SparkSession that retries a failed task once.

    The session time zone is far from UTC to expose any dependence on it.
    """
    session = build_session(
        overrides={
            "spark.master": "local[*, 2]",
            "spark.driver.memory": "4g",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.ui.showConsoleProgress": "false",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> str:
    """Return a directory of input tables large enough to contain every kind of invalid record."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("Set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Create a directory of small input tables with hot keys, ties, nulls and malformed files."""
    input_dir = tmp_path_factory.mktemp("awkward")
    awkward.write_tables(input_dir)
    return str(input_dir)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Create a directory of empty input tables."""
    input_dir = tmp_path_factory.mktemp("empty")
    for table in tables.INPUT_TABLES:
        append_input_file(input_dir, table, [])
    return str(input_dir)


@pytest.fixture(params=["data_dir", "awkward_dir"])
def any_dir(request: pytest.FixtureRequest) -> str:
    """Parametrize a test over each directory of non-empty input tables."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def warehouse(spark: SparkSession) -> Warehouse:
    """Create an empty scratch warehouse."""
    return create_scratch_warehouse(spark)
