"""SparkSession setup for the CLI and parallelism helpers. The library also works with any existing session."""

import math
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # One refresh compiles several hundred classes, which would thrash the default 100-entry codegen cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column expression makes plans five times slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


@dataclass(frozen=True)
class ObjectStorage:
    """Connection settings for an S3-compatible store (`s3a://` paths). Requires `hadoop-aws` on the classpath.

    If no keys are set, Hadoop uses its default credential provider chain, which includes the instance role.
    """

    endpoint: str
    access_key: str | None = None
    secret_key: str | None = field(default=None, repr=False)
    use_tls: bool = True
    path_style: bool = True

    def settings(self) -> dict[str, str]:
        """Return the Spark S3A settings for connecting to this store."""
        options = {
            "endpoint": self.endpoint,
            "access.key": self.access_key,
            "secret.key": self.secret_key,
            "connection.ssl.enabled": str(self.use_tls).lower(),
            "path.style.access": str(self.path_style).lower(),
        }
        return {
            f"spark.hadoop.fs.s3a.{name}": value
            for name, value in options.items()
            if value is not None
        }


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session with library defaults. Set the master and resources via `spark-submit` or `settings`."""
    builder = SparkSession.builder.appName("tillhouse")
    return builder.config(map={**DEFAULT_SETTINGS, **(settings or {})}).getOrCreate()


def with_settings(spark: SparkSession, settings: Mapping[str, str]) -> SparkSession:
    """Return a new session with `spark`'s configuration overridden by `settings`, leaving `spark` unchanged."""
    session = spark.newSession()
    for name, value in {**spark.conf.getAll, **settings}.items():
        if session.conf.isModifiable(name) or session.conf.get(name, None) != value:
            session.conf.set(name, value)
    return session


def case_sensitive_session(spark: SparkSession) -> SparkSession:
    """Return a new session with the same settings and case-sensitive column resolution."""
    return with_settings(spark, {"spark.sql.caseSensitive": "true"})


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def compute_task_count(
    spark: SparkSession, row_count: int, min_rows: int, max_rows: int
) -> int:
    """Return the task count: one per shuffle partition, adjusted for the minimum and maximum rows per task."""
    return max(
        1,
        min(get_shuffle_partitions(spark), row_count // min_rows),
        math.ceil(row_count / max_rows),
    )
