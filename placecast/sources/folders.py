"""File and directory utilities for any Hadoop-compatible file system."""

import uuid

from pyspark.sql import SparkSession


def _get_fs_and_path(spark: SparkSession, path: str):
    # PySpark has no public file system API; direct JVM access is confined to this module.
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including the file system scheme."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def list_dir(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted names of a directory's entries, or an empty list if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    return sorted(entry.getPath().getName() for entry in fs.listStatus(hadoop_path))


def size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size of the files under ``path``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file if it does not already exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.createNewFile(hadoop_path)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or directory within the same file system."""
    fs, hadoop_path = _get_fs_and_path(spark, source)
    if not fs.rename(hadoop_path, _get_fs_and_path(spark, target)[1]):
        raise OSError(f"Could not move {source} to {target}")


def create_temp_dir(spark: SparkSession, parent: str) -> str:
    """Create a randomly named directory under ``parent`` that is deleted when the application exits."""
    temp_dir = f"{parent.rstrip('/')}/placecast-{uuid.uuid4().hex}"
    fs, hadoop_path = _get_fs_and_path(spark, temp_dir)
    if not fs.mkdirs(hadoop_path):
        raise OSError(f"Could not create {temp_dir}")
    fs.deleteOnExit(hadoop_path)
    return temp_dir
