import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark import SparkContext
from pyspark.sql import SparkSession

from hazecast.operators.skew import SAFE_GROUP_SETTING
from hazecast.session import build_session
from tests.awkward import generate_edge_case_tables
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        # On tables this small, the JVM's optimising JIT compiler costs more time than it saves.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=400m",
        "spark.log.level": "ERROR",
    }
    session = build_session("local[*]", settings)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def splitting_spark(spark) -> SparkSession:
    """Return a session that treats even tiny groups as hot keys, to exercise all skew handling."""
    session = spark.newSession()
    session.conf.set(SAFE_GROUP_SETTING, "1")
    return session


@pytest.fixture
def on_cores(monkeypatch) -> Callable:
    """Return a helper that calls a function with ``defaultParallelism`` patched to a core count."""

    def call_with_parallelism(num_cores: int, func: Callable, *args):
        with monkeypatch.context() as patch:
            patch.setattr(SparkContext, "defaultParallelism", num_cores)
            return func(*args)

    return call_with_parallelism


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture(scope="session")
def larger_sample_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("awkward"), generate_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    """Return a data directory in which only the model tables are populated."""
    model_tables = {
        name: rows
        for name, rows in generate_edge_case_tables().items()
        if name.startswith("model_")
    }
    return write_tables(tmp_path_factory.mktemp("empty"), model_tables)
