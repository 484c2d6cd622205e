"""Shared SparkSession and archive fixtures."""

import os
from collections.abc import Callable, Iterator
from contextlib import ExitStack

import pytest
from pyspark.sql import SparkSession

from fluxloom.session import build_session, temporarily
from tests import awkward
from tests.builders import write_archive


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    """Create a session in a time zone with daylight saving, to expose time zone dependencies."""
    settings = {
        "spark.master": "local[*]",
        "spark.driver.memory": "4g",
        "spark.log.level": "ERROR",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/New_York",
    }
    return build_session("fluxloom tests", settings)


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[str, object], None]]:
    """Yield a function that overrides a Spark setting for the duration of one test."""
    with ExitStack() as stack:
        yield lambda name, value: stack.enter_context(temporarily(spark, {name: value}))


@pytest.fixture(scope="session")
def small_tables() -> str:
    """Return the path of the smallest shared archive."""
    return _shared_tables_path("sf0.001")


@pytest.fixture(scope="session")
def medium_tables() -> str:
    """Return the path of a shared archive large enough for estimation and model fitting."""
    return _shared_tables_path("sf0.01")


@pytest.fixture(scope="session")
def awkward_tables(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write a small archive of mostly edge cases and return its path."""
    return write_archive(tmp_path_factory.mktemp("awkward"), **awkward.tables())


def _shared_tables_path(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"set TEST_DATA_DIR to the folder that holds {scale_factor}", pytrace=False
        )
    return f"{os.environ['TEST_DATA_DIR']}/{scale_factor}"
