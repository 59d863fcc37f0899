"""Helpers for simulating a cluster in a local session and running small jobs concurrently."""

from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass, field

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.classic.dataframe import DataFrame

from tillsight.operators import components, joins


@contextmanager
def configured(spark, settings):
    """Temporarily override the Spark session configuration."""
    original_conf = spark.conf.getAll
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in settings:
            spark.conf.unset(key)
            if key in original_conf:
                spark.conf.set(key, original_conf[key])


@contextmanager
def as_if_huge(spark):
    """Simulate a large cluster: hot keys, many tasks, no broadcasts and a different time zone."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "20",
        "spark.sql.session.timeZone": "America/Los_Angeles",
    }
    with pytest.MonkeyPatch.context() as patch, configured(spark, settings):
        patch.setattr(joins, "ALWAYS_BROADCAST_BYTES", -1)
        patch.setattr(joins, "PROBE_FRACTION", 1.0)
        patch.setattr(joins, "HOT_KEY_ROWS", 10)
        patch.setattr(components, "LINKS_PER_MERGE", 40)
        yield


def run_concurrently(func, values):
    """Apply ``func`` to each value concurrently and return the futures, keyed by value.

    Calling ``result()`` on a future returns its result or re-raises its exception.
    """
    with ThreadPoolExecutor(max_workers=6) as pool:
        return {value: pool.submit(func, value) for value in values}


def get_physical_plan(df):
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def inspecting_actions(inspect):
    """Call ``inspect`` on each DataFrame before it is written to Parquet or collected."""
    original_write = DataFrameWriter.parquet
    original_collect = DataFrame.collect

    def patched_write(writer, path):
        inspect(writer._df)
        original_write(writer, path)

    def patched_collect(df):
        inspect(df)
        return original_collect(df)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", patched_write)
        patch.setattr(DataFrame, "collect", patched_collect)
        yield


@dataclass
class ExecutionMetrics:
    """Scan and shuffle metrics collected from executed DataFrame plans.

    Attributes:
        scans: The paths and row count of each scan.
        shuffles: The column names and row count of each shuffle.
    """

    scans: list[tuple[str, int]] = field(default_factory=list)
    shuffles: list[tuple[list[str], int]] = field(default_factory=list)

    def add(self, df):
        execution = df.select("*")._jdf.queryExecution()
        execution.toRdd().count()
        self._visit(execution.executedPlan())

    def rows_scanned(self, path):
        return [count for paths, count in self.scans if path in paths]

    def rows_shuffled(self, column):
        return [count for columns, count in self.shuffles if column in columns]

    def _visit(self, node):
        name = node.nodeName()
        if name.startswith("Scan parquet"):
            paths = node.relation().location().rootPaths().mkString(",")
            self.scans.append((paths, node.metrics().apply("numOutputRows").value()))
        elif name == "Exchange":
            columns = list(node.schema().fieldNames())
            self.shuffles.append(
                (columns, node.metrics().apply("shuffleRecordsWritten").value())
            )
        elif name == "AdaptiveSparkPlan":
            self._visit(node.executedPlan())
        elif name.endswith("QueryStage"):
            self._visit(node.plan())
        children = node.children()
        for i in range(children.size()):
            self._visit(children.apply(i))


def collect_job_metrics(job, *args):
    """Run a job and return execution metrics for the DataFrames it writes or collects."""
    metrics = ExecutionMetrics()
    with inspecting_actions(metrics.add):
        job(*args)
    return metrics
