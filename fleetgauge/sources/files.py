"""Small-file utilities for any Hadoop-compatible file system, as PySpark has no native file API."""

import uuid

from pyspark.sql import SparkSession


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` with its scheme and authority, so it resolves identically on every node."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def read_text(spark: SparkSession, path: str) -> str:
    """Read the contents of a UTF-8 file."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return stream.readAllBytes().decode()
    finally:
        stream.close()


def create_text_atomically(spark: SparkSession, path: str, text: str) -> None:
    """Create a text file atomically. Raise `FileExistsError` if ``path`` already exists."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    temp_path = hadoop_path.suffix(f".draft-{uuid.uuid4().hex}")
    stream = fs.create(temp_path, False)
    try:
        stream.write(bytearray(text, "utf-8"))
    finally:
        stream.close()
    if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
        raise FileExistsError(path)


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Move a file or directory. Raise `FileExistsError` if ``new_path`` already exists."""
    (fs, source), (_, target) = _get_filesystem_and_path(
        spark, path
    ), _get_filesystem_and_path(spark, new_path)
    if fs.exists(target):
        raise FileExistsError(new_path)
    if not fs.rename(source, target):
        raise OSError(f"Could not move {path} to {new_path}.")


def delete(spark: SparkSession, path: str) -> None:
    """Recursively delete a file or directory created by the caller, if it exists."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.delete(hadoop_path, True)


def _get_filesystem_and_path(spark: SparkSession, path: str) -> tuple:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
