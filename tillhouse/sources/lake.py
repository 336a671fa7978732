"""Read and overwrite Parquet tables, and resolve their paths under a storage root."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession

from tillhouse.errors import IncompleteTableError
from tillhouse.sources import filesystem


def is_committed(spark: SparkSession, path: str) -> bool:
    """Return whether the last write to a directory committed. Spark writes `_SUCCESS` only after all the data."""
    return filesystem.exists(spark, f"{path}/_SUCCESS")


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a table, raising `IncompleteTableError` if it is missing or partially written."""
    if not is_committed(spark, path):
        raise IncompleteTableError(f"no finished table at {path}")
    return spark.read.parquet(path)


def write_table(
    df: DataFrame, path: str, sort_by: Sequence[str | Column] = ()
) -> DataFrame:
    """Create or overwrite the table at a path and return a DataFrame that reads it back."""
    output_df = df.orderBy(*sort_by) if sort_by else df
    output_df.write.mode("overwrite").option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
    ).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@dataclass(frozen=True)
class Lake:
    """The data lake layers under one root, either a local directory or a Hadoop URI such as `s3a://shop`.

    Tables are named `layer/table`, as in `silver/clients`.
    """

    spark: SparkSession
    root: str

    def path(self, table: str) -> str:
        """Return the storage path of a table."""
        return f"{self.root.rstrip('/')}/{table}"

    def read(self, table: str) -> DataFrame:
        """Read a committed table."""
        return read_table(self.spark, self.path(table))

    def write(
        self, table: str, df: DataFrame, sort_by: Sequence[str | Column] = ()
    ) -> DataFrame:
        """Overwrite a table and return a DataFrame that reads it back."""
        return write_table(df, self.path(table), sort_by)
