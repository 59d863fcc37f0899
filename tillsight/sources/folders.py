"""Hadoop FileSystem helpers for operations that Spark's readers and writers do not provide."""

from pyspark.sql import SparkSession


def _resolve_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
    return hadoop_path.getFileSystem(hadoop_conf), hadoop_path


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern."""
    file_system, path = _resolve_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in file_system.globStatus(path) or ()
    )


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether the path is a file."""
    file_system, hadoop_path = _resolve_path(spark, path)
    return file_system.isFile(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, which resolves identically in every session."""
    file_system, hadoop_path = _resolve_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def get_folder_size(spark: SparkSession, folder: str) -> int:
    """Return the total size in bytes of all files in a folder."""
    file_system, path = _resolve_path(spark, folder)
    return file_system.getContentSummary(path).getLength()


def touch(spark: SparkSession, file: str) -> None:
    """Create an empty file and any missing parent folders."""
    file_system, path = _resolve_path(spark, file)
    file_system.create(path, False).close()


def create_temp_folder(spark: SparkSession, folder: str) -> None:
    """Create a new folder that is deleted when the application exits."""
    file_system, path = _resolve_path(spark, folder)
    if file_system.exists(path):
        raise FileExistsError(folder)
    file_system.mkdirs(path)
    file_system.deleteOnExit(path)
