"""Spark configuration for the corpus tests."""

import pytest

from tests.sessions import configured


@pytest.fixture(scope="package", autouse=True)
def few_tasks(spark):
    """Reduce parallelism, since task startup overhead would dominate on such small inputs."""
    settings = {
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.leafNodeDefaultParallelism": "2",
    }
    with configured(spark, settings):
        yield
