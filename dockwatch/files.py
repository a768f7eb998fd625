"""File and directory operations for any Hadoop-compatible file system."""

from __future__ import annotations

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def resolve_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted names of a directory's direct children, or an empty list if it doesn't exist."""
    fs, hadoop_path = resolve_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def list_data_names(spark: SparkSession, path: str) -> list[str]:
    """Return :func:`list_names` without the hidden and metadata entries that Spark's readers skip."""
    return [name for name in list_names(spark, path) if not name.startswith(("_", "."))]


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    fs, hadoop_path = resolve_path(spark, path)
    return fs.exists(hadoop_path)


def create_directory(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents unless the path exists."""
    fs, hadoop_path = resolve_path(spark, path)
    if not fs.exists(hadoop_path):
        fs.mkdirs(hadoop_path)


def create_marker(spark: SparkSession, path: str) -> None:
    """Create an empty marker file unless it exists."""
    fs, hadoop_path = resolve_path(spark, path)
    fs.createNewFile(hadoop_path)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or directory within one file system."""
    fs, source_path = resolve_path(spark, source)
    if not fs.rename(source_path, resolve_path(spark, target)[1]):
        raise OSError(f"Could not move {source} to {target}")
