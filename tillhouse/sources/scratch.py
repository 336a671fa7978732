"""Intermediate tables, kept in the shared folder that the cluster names in `spark.checkpoint.dir`.

A written table outlives the executors that computed it, cuts the lineage of iterative jobs, can be read
one column at a time, and tells the optimiser its true size.
"""

import functools
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from tillhouse.sources import filesystem

_scope_dirs: ContextVar[list[str] | None] = ContextVar("scope_folders", default=None)


def get_shared_root(spark: SparkSession) -> str:
    """Return the scratch root shared by all executors. The checkpoint directory is optional only in local mode."""
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if root:
        return root.rstrip("/")
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return _get_local_root().name


@functools.cache
def _get_local_root() -> tempfile.TemporaryDirectory:
    """Return a temporary directory that is deleted when the process exits."""
    return tempfile.TemporaryDirectory(prefix="tillhouse-", ignore_cleanup_errors=True)


def create_scratch_dir(spark: SparkSession, label: str) -> str:
    """Create a unique directory that is deleted when the enclosing scope exits, or on application exit if unscoped."""
    scratch_dir = f"{get_shared_root(spark)}/tillhouse-{label}-{uuid.uuid4().hex}"
    fs, hadoop_path = filesystem.resolve(spark, scratch_dir)
    fs.mkdirs(hadoop_path)
    tracked_dirs = _scope_dirs.get()
    if tracked_dirs is None:
        fs.deleteOnExit(hadoop_path)
    else:
        tracked_dirs.append(scratch_dir)
    return scratch_dir


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Track the directories created by `create_scratch_dir` inside the block and delete them on exit."""
    tracked_dirs: list[str] = []
    token = _scope_dirs.set(tracked_dirs)
    try:
        yield
    finally:
        _scope_dirs.reset(token)
        for scratch_dir in tracked_dirs:
            fs, hadoop_path = filesystem.resolve(spark, scratch_dir)
            fs.delete(hadoop_path, True)


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly write a DataFrame to scratch storage and return a scan of the result."""
    spark = df.sparkSession
    scratch_dir = create_scratch_dir(spark, "table")
    df.write.mode("append").parquet(scratch_dir)
    return spark.read.schema(df.schema).parquet(scratch_dir)


def materialize_with_count(df: DataFrame) -> tuple[DataFrame, int]:
    """Materialize a DataFrame and count its rows in the same pass."""
    observation = Observation()
    materialized = materialize(df.observe(observation, count("*").alias("rows")))
    return materialized, observation.get["rows"]
