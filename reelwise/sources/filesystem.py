"""Helpers for small metadata files on any Hadoop-compatible file system."""

import uuid

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def _java_class(spark: SparkSession, name: str):
    return getattr(spark.sparkContext._jvm, name)


def hadoop_path(spark: SparkSession, location: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop `FileSystem` and `Path` objects for a location."""
    path = _java_class(spark, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), path


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return a location's fully qualified URI, including its scheme and absolute path."""
    filesystem, path = hadoop_path(spark, location)
    return filesystem.makeQualified(path).toString()


def last_glob_match(spark: SparkSession, pattern: str) -> str | None:
    """Return the lexicographically last path matching a glob, or None if nothing matches."""
    filesystem, path = hadoop_path(spark, pattern)
    matches = filesystem.globStatus(path)
    return matches[len(matches) - 1].getPath().toString() if matches else None


def read_file(spark: SparkSession, location: str) -> str:
    """Read a small file as text."""
    filesystem, path = hadoop_path(spark, location)
    stream = filesystem.open(path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_file(spark: SparkSession, location: str, text: str) -> None:
    """Create a small file atomically. An existing file is never overwritten."""
    filesystem, path = hadoop_path(spark, location)
    _, temp_path = hadoop_path(spark, f"{location}.{uuid.uuid4().hex}.pending")
    stream = filesystem.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if filesystem.exists(path) or not filesystem.rename(temp_path, path):
        raise FileExistsError(f"{location} was written by another job")
