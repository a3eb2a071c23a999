"""The Spark session, the input tables and the simulated crash that the tests share."""

import os
from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import SparkSession

from tests.awkward_tables import write_edge_case_tables
from wickwork.sources.files import Location

pytest.register_assert_rewrite("tests.comparison")


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    spark_conf = {
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.sql.shuffle.partitions": "2",
        # The tests run thousands of tiny jobs, too short to benefit from the JVM's optimising JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.driver.memory": "3g",
        "spark.sql.ui.retainedExecutions": "10",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        # Use a large, fractional-hour UTC offset so that code depending on the session time zone fails.
        "spark.sql.session.timeZone": "Pacific/Chatham",
    }
    session = (
        SparkSession.builder.master("local[6]").config(map=spark_conf).getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


def _get_sample_data_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"set TEST_DATA_DIR to the folder that holds the sample tables in {name}",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the directory of a dataset with about 25,000 bronze rows."""
    return _get_sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def large_dir() -> str:
    """Return the directory of a dataset with about 250,000 bronze rows, enough to evaluate models and estimates."""
    return _get_sample_data_dir("sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return a directory of small tables with many ties, duplicates, boundary values and invalid records."""
    data_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(data_dir)
    return str(data_dir)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory, awkward_dir: str) -> str:
    """Return a directory with an empty version of every table."""
    data_dir = tmp_path_factory.mktemp("empty")
    for table_path in Path(awkward_dir).iterdir():
        pq.write_table(
            pq.read_table(table_path).slice(0, 0), data_dir / table_path.name
        )
    return str(data_dir)


@pytest.fixture
def crash(monkeypatch: pytest.MonkeyPatch):
    """Return a context manager that injects a crash and asserts that the job fails with it.

    The crash occurs just `before` or `after` publishing a directory whose path contains the given substring.
    The first `skip` matching directories are published normally.
    """
    original_publish = Location.publish_as

    @contextmanager
    def simulate_crash(
        before: str | None = None, after: str | None = None, skip: int = 0
    ) -> Iterator[None]:
        match_counter = count()

        def publish_with_crash(staging: Location, target: Location) -> None:
            should_crash = (before or after) in target.path and next(
                match_counter
            ) == skip
            if after or not should_crash:
                original_publish(staging, target)
            if should_crash:
                raise OSError("simulated crash")

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="simulated crash"
        ):
            patch.setattr(Location, "publish_as", publish_with_crash)
            yield

    return simulate_crash
