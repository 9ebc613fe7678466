"""Small text files on shared storage (model files, markers), through Hadoop's FileSystem API."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _status(spark: SparkSession, path: str):
    """The path's Hadoop file status, or None if nothing is there; any file system, not the local disk."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.getFileStatus(p) if fs.exists(p) else None


def path_exists(spark: SparkSession, path: str) -> bool:
    return _status(spark, path) is not None


def is_folder(spark: SparkSession, path: str) -> bool:
    status = _status(spark, path)
    return status is not None and status.isDirectory()


def write_text_file(spark: SparkSession, path: str, text: str) -> None:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    out = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(p, True)
    out.write(bytearray(text.encode("utf-8")))
    out.close()


def read_text_file(spark: SparkSession, path: str) -> str:
    """The whole file as one string, read once on the driver (for small files such as models)."""
    return spark.read.text(path, wholetext=True).first()[0]
