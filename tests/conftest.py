"""Shared fixtures for the Spark session and the test extract directories."""

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from starloom.operators import pairs, skew
from starloom.session import session_builder
from starloom.storage.warehouse import Warehouse
from tests.rough_data import (
    write_empty_extracts,
    write_extreme_extracts,
    write_dirty_extracts,
)

# The tests run many small plans, for which the JVM's optimizing compiler costs more than it saves.
_FAST_STARTUP_JVM_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"


def scale_dir(scale: str) -> str:
    """Return the extract directory for a scale factor."""
    return str(Path(os.environ["TEST_DATA_DIR"], scale))


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Provide a local session with task retries and a non-UTC time zone, which must not affect results."""
    folder = tmp_path_factory.mktemp("spark")
    session = (
        session_builder("starloom-tests")
        .master("local[*,2]")
        .config("spark.driver.memory", "4g")
        .config(
            "spark.driver.extraJavaOptions",
            f"{_FAST_STARTUP_JVM_OPTIONS} -Dderby.stream.error.file={folder / 'derby.log'}",
        )
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/Los_Angeles")
        .config("spark.sql.warehouse.dir", str(folder / "warehouse"))
        .config("spark.sql.ui.retainedExecutions", "10")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def warehouse(spark: SparkSession) -> Warehouse:
    return Warehouse.scratch(spark, "test")


@pytest.fixture
def settings(spark: SparkSession) -> Iterator:
    """Provide a function that overrides session configs until the test ends."""
    original_conf: dict[str, str | None] = {}

    def override_conf(overrides: dict[str, object]) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, str(value))

    yield override_conf
    for key, value in reversed(original_conf.items()):
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


def lower_skew_thresholds(monkeypatch: pytest.MonkeyPatch) -> None:
    """Treat a few dozen rows as a hot key, so that small datasets exercise the skew-handling code paths."""
    monkeypatch.setattr(skew, "HOT_KEY_ROWS", 16)
    monkeypatch.setattr(pairs, "BLOCK_ITEMS", 4)


@pytest.fixture
def tiny_tasks(monkeypatch: pytest.MonkeyPatch) -> None:
    lower_skew_thresholds(monkeypatch)


@pytest.fixture(scope="session")
def rough_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Provide the smallest extracts with hot keys, missing values, duplicates and edge-case files added."""
    folder = tmp_path_factory.mktemp("rough")
    write_dirty_extracts(Path(scale_dir("sf0.001")), folder)
    return str(folder)


@pytest.fixture(scope="session")
def extreme_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Provide the smallest extracts with boundary values for each data type."""
    folder = tmp_path_factory.mktemp("extreme")
    write_extreme_extracts(Path(scale_dir("sf0.001")), folder)
    return str(folder)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Provide extracts with no rows."""
    folder = tmp_path_factory.mktemp("empty")
    write_empty_extracts(Path(scale_dir("sf0.001")), folder)
    return str(folder)
