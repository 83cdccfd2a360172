"""Fixtures shared by all tests."""

import os
from collections.abc import Callable
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from snapledger.session import build_session
from snapledger.sources.store import Store
from snapledger.sources.tables import Tables
from tests.awkward import EdgeCaseGenerator
from tests.builders import write_tables


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.sql.crossJoin.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def table_folder(tmp_path_factory) -> Callable[[str], str]:
    """Resolve a dataset to its directory: ``awkward`` (edge cases), ``empty``, or a scale factor like ``sf0.01``."""

    def get_data_dir(name: str) -> str:
        if name.startswith("sf"):
            if "TEST_DATA_DIR" not in os.environ:
                pytest.fail(
                    "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
                    pytrace=False,
                )
            return str(Path(os.environ["TEST_DATA_DIR"]) / name)
        return write_tables(
            tmp_path_factory.mktemp(name),
            **(EdgeCaseGenerator(seed=1).tables() if name == "awkward" else {})
        )

    return get_data_dir


@pytest.fixture(scope="module", params=["sf0.01", "awkward", "empty"])
def data_dir(request, table_folder) -> str:
    return table_folder(request.param)


@pytest.fixture
def store(spark, tmp_path) -> Store:
    return Store(spark, str(tmp_path / "store"))


@pytest.fixture
def make_tables(spark, tmp_path_factory) -> Callable[..., Tables]:
    """Write the given rows as input tables, leaving the other tables empty."""

    def _make_tables(**rows_by_table: list[dict]) -> Tables:
        return Tables(
            spark, write_tables(tmp_path_factory.mktemp("tables"), **rows_by_table)
        )

    return _make_tables


@pytest.fixture
def configure(spark):
    """Override Spark session settings for one test and restore them on teardown."""
    original_settings = {}

    def apply_settings(settings: dict[str, str]) -> None:
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield apply_settings
    for name, value in original_settings.items():
        spark.conf.set(name, value)
