"""Read and write binary files from Spark tasks, on storage shared by all executors."""

import posixpath
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession

from tillhouse.sources import filesystem


def resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style path to an Arrow filesystem and a path within it."""
    scheme, _, rest = path.partition(":")
    if path.startswith("/") or scheme == "file":
        return fs.LocalFileSystem(), "/" + (rest if scheme == "file" else path).lstrip(
            "/"
        )
    return fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(rest, safe='/:@')}"
    )


def open_file(path: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    arrow_fs, fs_path = resolve_filesystem(path)
    return arrow_fs.open_input_file(fs_path)


@contextmanager
def new_file(path: str) -> Iterator[pa.NativeFile]:
    """Write to a hidden temporary file and rename it to `path` once the write completes.

    A failed write leaves at most a hidden file, and a task retry overwrites files completed by earlier attempts.
    """
    arrow_fs, fs_path = resolve_filesystem(path)
    temp_path = posixpath.join(
        posixpath.dirname(fs_path), f".{uuid.uuid4().hex}.unfinished"
    )
    with arrow_fs.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as stream:
        yield stream
    arrow_fs.move(temp_path, fs_path)


def make_output_folder(spark: SparkSession, folder: str) -> str:
    """Create a folder for task output and return its fully qualified path. An existing folder must be empty."""
    hadoop_fs, hadoop_path = filesystem.resolve(spark, folder)
    if hadoop_fs.exists(hadoop_path) and len(hadoop_fs.listStatus(hadoop_path)):
        raise FileExistsError(f"{folder} is not empty")
    hadoop_fs.mkdirs(hadoop_path)
    return filesystem.qualify_path(spark, folder)
