"""Helpers for directory listings and small status files on any Hadoop-compatible file system."""

import functools
import json
from collections.abc import Iterator

from py4j.protocol import Py4JJavaError
from pyspark import SparkContext
from pyspark.sql import SparkSession


def resolve(spark: SparkSession, path: str):
    """Return the Hadoop `FileSystem` and `Path` objects for a path."""
    path_class, hadoop_conf = _get_hadoop_handles(spark.sparkContext)
    hadoop_path = path_class(path)
    return hadoop_path.getFileSystem(hadoop_conf), hadoop_path


@functools.lru_cache(maxsize=1)
def _get_hadoop_handles(context: SparkContext):
    """Return the Hadoop `Path` class and live configuration.

    Cached because the JVM class lookup is slower than most path operations.
    """
    return context._jvm.org.apache.hadoop.fs.Path, context._jsc.hadoopConfiguration()


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme."""
    fs, hadoop_path = resolve(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    fs, hadoop_path = resolve(spark, path)
    return fs.exists(hadoop_path)


def make_directory(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, hadoop_path = resolve(spark, path)
    fs.mkdirs(hadoop_path)


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Rename a file, raising `OSError` if the destination exists or the rename fails."""
    fs, hadoop_path = resolve(spark, path)
    if exists(spark, new_path) or not fs.rename(
        hadoop_path, resolve(spark, new_path)[1]
    ):
        raise OSError(f"cannot rename {path} to {new_path}")


def size(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a directory."""
    fs, hadoop_path = resolve(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern."""
    fs, hadoop_path = resolve(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()]


def list_files_recursive(spark: SparkSession, folder: str) -> list[str]:
    """Recursively list the relative paths of all files in a directory, including empty and hidden files."""
    fs, hadoop_path = resolve(spark, folder)
    if not fs.exists(hadoop_path):
        raise ValueError(f"there is no folder {folder}")

    def walk(parent, prefix: str) -> Iterator[str]:
        for status in fs.listStatus(parent):
            path = prefix + status.getPath().getName()
            yield from (
                walk(status.getPath(), f"{path}/") if status.isDirectory() else [path]
            )

    return list(walk(hadoop_path, ""))


def write_status(spark: SparkSession, path: str, status: dict) -> None:
    """Write a small JSON status file and a backup, so one copy stays intact if the write is interrupted."""
    for file_path in (f"{path}.copy", path):
        fs, hadoop_path = resolve(spark, file_path)
        stream = fs.create(hadoop_path, True)
        try:
            stream.write(json.dumps(status).encode())
        finally:
            stream.close()


def read_status(spark: SparkSession, path: str) -> dict | None:
    """Read the status saved by `write_status`, falling back to the backup. Return None if neither is intact."""
    for file_path in (path, f"{path}.copy"):
        fs, hadoop_path = resolve(spark, file_path)
        if not fs.exists(hadoop_path):
            continue
        stream = fs.open(hadoop_path)
        try:
            return json.loads(stream.readAllBytes())
        except json.JSONDecodeError:
            continue
        except Py4JJavaError as error:
            if error.java_exception.getClass().getSimpleName() != "ChecksumException":
                raise
        finally:
            stream.close()
    return None
