"""Spark session configuration and tuning. None of these settings affect job results."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Static settings that must be set before the session starts.
STARTUP_SETTINGS = {
    # Unattended jobs do not need the Spark UI. Their history is in the event log.
    "spark.ui.enabled": "false",
    # Capturing the Python call site costs several JVM calls per column expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # One refresh generates more than the default 100 classes, and the next job reuses many.
    "spark.sql.codegen.cache.maxEntries": "2000",
}

RECOMMENDED_SETTINGS = {
    # Optimize skewed joins even if that introduces an extra shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Streaming state has one row per customer, card or sales line and is too large for the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.session.timeZone": "UTC",
}

# Sales lines expand to about 20 times their on-disk size in a sort or hash table.
SMALL_TASK_BYTES = 16 << 20
TASK_SIZE_SETTINGS = (
    "spark.sql.files.maxPartitionBytes",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes",
)


def get_session(
    app_name: str, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create the session, applying the recommended settings that are not already set.

    ``settings`` override this module's defaults.
    """
    startup = {} if SparkSession.getActiveSession() else STARTUP_SETTINGS
    builder = SparkSession.builder.appName(app_name).config(
        map={**startup, **(settings or {})}
    )
    spark = builder.getOrCreate()
    current_settings = spark.conf.getAll
    for key, value in RECOMMENDED_SETTINGS.items():
        if key not in current_settings:
            spark.conf.set(key, value)
    return spark


@contextmanager
def small_tasks(spark: SparkSession) -> Iterator[None]:
    """Temporarily cap scan and shuffle partition sizes for tasks that buffer their entire input.

    Settings already within the limit are left unchanged, so contexts may overlap.
    """
    with sizes_at_most(spark, dict.fromkeys(TASK_SIZE_SETTINGS, SMALL_TASK_BYTES)):
        yield


@contextmanager
def sizes_at_most(spark: SparkSession, limits: Mapping[str, int]) -> Iterator[None]:
    """Cap size settings at the given byte limits and restore the original values on exit."""
    parse_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    original_sizes = {key: spark.conf.get(key) for key in limits}
    over_limit = {
        key: size
        for key, size in original_sizes.items()
        if parse_bytes(size) > limits[key]
    }
    for key in over_limit:
        spark.conf.set(key, limits[key])
    try:
        yield
    finally:
        for key, size in over_limit.items():
            spark.conf.set(key, size)
