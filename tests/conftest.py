"""Shared fixtures for the Spark session and test datasets."""

import os
from contextlib import contextmanager
from pathlib import Path

import pytest

from tests.sessions import as_if_huge
from tests.tables import generate_random_tables, write_tables
from tillsight.session import get_session
from tillsight.sources import folders


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = get_session(
        "tillsight-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            # On small datasets, compiling plans and generating explain output dominate runtime.
            "spark.driver.extraJavaOptions": (
                "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
            ),
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.sql.ui.explainMode": "simple",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def medium_tables():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def large_tables():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.1")


@pytest.fixture(scope="session")
def awkward_rows():
    return generate_random_tables(seed=1)


@pytest.fixture(scope="session")
def awkward_tables(tables, awkward_rows):
    return tables(**awkward_rows)


@pytest.fixture(scope="session")
def empty_tables(tables):
    return tables()


@pytest.fixture(scope="session")
def tables(tmp_path_factory):
    """Return a factory that writes rows as source tables, with default dates, stores and products."""
    return lambda **rows: write_tables(tmp_path_factory.mktemp("tables"), **rows)


@pytest.fixture
def huge(spark):
    with as_if_huge(spark):
        yield


@pytest.fixture
def target(tmp_path):
    return str(tmp_path / "target")


@pytest.fixture
def outage(monkeypatch):
    """Inject a failure just before or after a table's n-th commit, and expect the job to raise."""

    @contextmanager
    def simulate_outage(table, write=1, after_commit=False):
        original_touch, commits = folders.touch, []

        def touch_or_fail(spark, file):
            is_commit = file.startswith(table) and file.endswith("_COMMITTED")
            commits.extend([file] * is_commit)
            should_fail = is_commit and len(commits) == write
            if after_commit or not should_fail:
                original_touch(spark, file)
            if should_fail:
                raise OSError("simulated outage")

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="simulated outage"
        ):
            patch.setattr(folders, "touch", touch_or_fail)
            yield

    return simulate_outage
