"""File-system helpers through Hadoop's FileSystem API, so the same code
works on local disks, HDFS and object stores."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def is_file(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isFile())


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty if it does not exist)."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return [status.getPath().getName() for status in fs.listStatus(p)]


def total_bytes(spark: SparkSession, path: str) -> int:
    """Size of all files under ``path``."""
    fs, p = _fs(spark, path)
    return int(fs.getContentSummary(p).getLength())


def mounted_path(path: str) -> str:
    """The plain path of a folder that ``open`` can reach on every machine, such as a network mount."""
    scheme, colon, rest = path.partition(":")
    if colon and scheme != "file":
        raise ValueError(f"{scheme}: folders can't be opened as local files")
    return rest if colon else path


def remove(spark: SparkSession, path: str) -> None:
    """Delete a folder that the caller made itself in this run."""
    fs, p = _fs(spark, path)
    fs.delete(p, True)
