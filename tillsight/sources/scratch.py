"""Shared scratch storage that lets intermediate results survive executor loss."""

import tempfile
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tillsight.sources import folders

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. It must be configured except in local mode."""
    context = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or context.getCheckpointDir()
    if folder:
        return folder
    if not context.master.startswith("local"):
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="tillsight-"))
    return context.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create a unique subfolder of the shared folder that is deleted when the application exits."""
    folder = f"{get_shared_folder(spark).rstrip('/')}/tillsight-{label}-{uuid4().hex}"
    folders.create_temp_folder(spark, folder)
    return folder


def materialize(df: DataFrame) -> DataFrame:
    """Write a DataFrame to scratch storage and read it back, so it is computed only once.

    This truncates the lineage and provides actual size statistics for choosing a join strategy.
    """
    spark = df.sparkSession
    folder = create_scratch_folder(spark, "rows")
    df.write.mode("append").parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)
