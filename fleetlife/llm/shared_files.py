"""Helpers for tasks that read and write files directly in a directory shared by all executors."""

from __future__ import annotations

from pyarrow import fs
from pyspark.sql import SparkSession


def qualified(spark: SparkSession, directory: str) -> str:
    """Qualify a directory with Spark's default scheme so PyArrow resolves the same location."""
    path = spark._jvm.org.apache.hadoop.fs.Path(directory)
    return (
        path.getFileSystem(spark._jsc.hadoopConfiguration())
        .makeQualified(path)
        .toString()
    )


def resolve_file_system(path: str) -> tuple[fs.FileSystem, str]:
    """Return the PyArrow file system for a directory and the directory's path within it."""
    if path.startswith("file:") or "://" not in path:
        return fs.LocalFileSystem(use_mmap=True), path.removeprefix(
            "file:"
        ).removeprefix("//")
    return fs.FileSystem.from_uri(path)
