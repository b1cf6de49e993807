"""File system helpers that use the Hadoop API to support any location Spark can read."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def resolve_hadoop_path(spark: SparkSession, location: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for a location."""
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def exists(spark: SparkSession, location: str) -> bool:
    file_system, path = resolve_hadoop_path(spark, location)
    return file_system.exists(path)


def size(spark: SparkSession, location: str) -> int:
    """Return the size in bytes of a file, or of all files under a directory."""
    file_system, path = resolve_hadoop_path(spark, location)
    return file_system.getContentSummary(path).getLength()


def get_qualified_uri(spark: SparkSession, location: str) -> str:
    """Return the fully qualified URI, so the location resolves the same way on every node."""
    file_system, path = resolve_hadoop_path(spark, location)
    return file_system.makeQualified(path).toUri().toASCIIString()


def make_folder(spark: SparkSession, location: str) -> None:
    file_system, path = resolve_hadoop_path(spark, location)
    file_system.mkdirs(path)


@contextmanager
def temporary_folder(
    spark: SparkSession, parent_dir: str, prefix: str
) -> Iterator[str]:
    """Create a unique directory under ``parent_dir``, yield its name and delete it on exit."""
    name = f"{prefix}-{uuid.uuid4().hex}"
    file_system, path = resolve_hadoop_path(spark, f"{parent_dir}/{name}")
    file_system.mkdirs(path)
    try:
        yield name
    finally:
        file_system.delete(path, True)


def children(spark: SparkSession, directory: str, prefix: str = "") -> Iterator[str]:
    """Yield the entry names that start with ``prefix``, or nothing if the directory is missing."""
    file_system, path = resolve_hadoop_path(spark, directory)
    if not file_system.exists(path):
        return
    entries = file_system.listStatusIterator(path)
    while entries.hasNext():
        name = entries.next().getPath().getName()
        if name.startswith(prefix):
            yield name
