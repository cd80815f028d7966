"""Files that executors read and write themselves, on the file system that Spark uses."""

from __future__ import annotations

from pyspark.sql import SparkSession


def qualified(spark: SparkSession, path: str) -> str:
    """``path`` with the scheme Spark gives it, so a bare path means the same store for Spark and for Python."""
    where = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return where.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(where).toString().rstrip("/")


def open_store(uri: str):
    """The Arrow file system of a qualified folder, and the folder's path in it."""
    from urllib.parse import unquote, urlparse

    from pyarrow import fs

    parsed = urlparse(uri)
    if parsed.scheme in ("", "file"):
        return fs.LocalFileSystem(), unquote(parsed.path)
    scheme = "s3" if parsed.scheme in ("s3a", "s3n") else parsed.scheme
    return fs.FileSystem.from_uri(uri.replace(parsed.scheme, scheme, 1))
