"""Folders of a table, on whatever file system Spark reads it from. No data file is opened."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _open(spark: SparkSession, folder: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def exists(spark: SparkSession, folder: str) -> bool:
    files, path = _open(spark, folder)
    return files.exists(path)


def children(spark: SparkSession, folder: str) -> list[str]:
    """Names of what lies in ``folder``, in order, without hidden entries; none if it doesn't exist."""
    files, path = _open(spark, folder)
    if not files.exists(path):
        return []
    names = (status.getPath().getName() for status in files.listStatus(path))
    return sorted(name for name in names if not name.startswith(("_", ".")))
