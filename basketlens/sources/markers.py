"""Empty marker files that say a folder is complete, on any storage Spark can reach."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _filesystem(spark: SparkSession, path: str):
    where = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return where.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), where


def create_marker(spark: SparkSession, path: str) -> None:
    """Create an empty file in one step; it must not exist yet."""
    fs, where = _filesystem(spark, path)
    fs.create(where, False).close()


def marked_folders(spark: SparkSession, pattern: str) -> list[str]:
    """Folders that hold a marker file which matches the pattern."""
    fs, where = _filesystem(spark, pattern)
    return [s.getPath().getParent().toString() for s in fs.globStatus(where) or []]


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, where = _filesystem(spark, path)
    return fs.exists(where)


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """Names of what lies directly in a folder; none if it does not exist."""
    fs, where = _filesystem(spark, path)
    return [s.getPath().getName() for s in fs.listStatus(where)] if fs.exists(where) else []
