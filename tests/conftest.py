"""Shared fixtures. TEST_DATA_DIR names the folder that holds the sample data sets."""

import os
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from tests.compare import get_physical_plan
from tests.odd_data import write_edge_case_copy
from tests.test_recovery import simulate_executor_loss
from townscope.session import build_session
from townscope.sources.store import Store


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "4g",
            # Test inputs are too small to benefit from the optimizing JIT compiler or large memory pages.
            "spark.driver.extraJavaOptions": (
                "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g -XX:+UseParallelGC -Xms2g"
            ),
            "spark.buffer.pageSize": "1m",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            # Results must not depend on the time zone, so test in one with a half-hour UTC offset.
            "spark.sql.session.timeZone": "Asia/Kolkata",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def _sample_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample data", pytrace=False
        )
    return str(Path(os.environ["TEST_DATA_DIR"], name))


@pytest.fixture(scope="session")
def tiny_dir() -> str:
    return _sample_dir("sf0.001")


@pytest.fixture(scope="session")
def small_dir() -> str:
    return _sample_dir("sf0.01")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return _sample_dir("sf0.1")


@pytest.fixture(scope="session")
def odd_dir(tiny_dir, tmp_path_factory) -> str:
    """A copy of the smallest sample dataset with edge-case rows added to each table."""
    output_dir = tmp_path_factory.mktemp("odd")
    write_edge_case_copy(Path(tiny_dir), output_dir)
    return str(output_dir)


@pytest.fixture
def store(spark, tmp_path) -> Store:
    """An empty store."""
    return Store(spark, str(tmp_path / "store"))


@pytest.fixture
def configure(spark):
    """Return a function that overrides Spark SQL settings for the duration of a test."""
    original_conf = {}

    def set_conf(settings: dict[str, str]) -> None:
        for name, value in settings.items():
            original_conf.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def many_partitions(configure):
    """Disable AQE coalescing so that small shuffles span multiple partitions, as large ones would."""
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})


@pytest.fixture
def lost_executors(spark, monkeypatch):
    """Simulate the loss of all executor state after each Parquet write."""
    original_parquet = DataFrameWriter.parquet

    def write_and_lose_executors(writer: DataFrameWriter, path: str) -> None:
        original_parquet(writer, path)
        simulate_executor_loss(spark)

    monkeypatch.setattr(DataFrameWriter, "parquet", write_and_lose_executors)


@pytest.fixture
def small_tasks(monkeypatch):
    """Lower the target rows per task to 5, so that 100 estimates need 20 tasks."""
    monkeypatch.setattr("townscope.session.TASK_ROWS", 5, raising=False)


@pytest.fixture
def write_plans(monkeypatch):
    """Record the physical plan of each write and return a function that filters them by path substring."""
    plans = []
    original_parquet = DataFrameWriter.parquet
    original_save_as_table = DataFrameWriter.saveAsTable

    def spy_parquet(writer: DataFrameWriter, path: str) -> None:
        plans.append((path, get_physical_plan(writer._df)))
        original_parquet(writer, path)

    def spy_save_as_table(writer: DataFrameWriter, *args, **kwargs) -> None:
        plans.append((kwargs["path"], get_physical_plan(writer._df)))
        original_save_as_table(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_parquet)
    monkeypatch.setattr(DataFrameWriter, "saveAsTable", spy_save_as_table)
    return lambda substring: [plan for path, plan in plans if substring in path]
