"""An append-only Parquet table written in sequentially numbered batches."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from tillhouse.errors import IncompleteTableError
from tillhouse.functions.columns import unique_column_name
from tillhouse.sources import filesystem


@dataclass(frozen=True)
class BatchLog:
    """A table partitioned by batch number. A batch is visible only after it is committed to the status file."""

    spark: SparkSession
    path: str

    def last_batch(self) -> int:
        """Return the latest committed batch number, or -1 if there is none."""
        status = self._status()
        return status["batch_no"] if status else -1

    def append(self, batch_no: int, df: DataFrame) -> None:
        """Append the next batch idempotently: skip it if already committed, and overwrite any partial write."""
        status = self._status() or {
            "column": unique_column_name(df, "batch"),
            "schema": df.schema.jsonValue(),
        }
        last_batch_no = status.get("batch_no", batch_no - 1)
        if batch_no > last_batch_no + 1:
            raise ValueError(
                f"batch {batch_no} cannot follow batch {last_batch_no} at {self.path}"
            )
        if batch_no > last_batch_no:
            df.write.mode("overwrite").parquet(
                f"{self._rows(status)}/{status['column']}={batch_no}"
            )
            filesystem.write_status(
                self.spark, f"{self.path}/status.json", status | {"batch_no": batch_no}
            )

    def restart(self, df: DataFrame) -> None:
        """Reset the log with `df` as batch 0. Old batches are invalidated, then overwritten by later appends."""
        filesystem.write_status(self.spark, f"{self.path}/status.json", {})
        self.append(0, df)

    def read(self, after: int = -1, until: int | None = None) -> DataFrame:
        """Read the committed batches from `after` (exclusive) to `until` (inclusive)."""
        df = self.numbered(after, until)
        return df.drop(df.columns[-1])

    def numbered(self, after: int = -1, until: int | None = None) -> DataFrame:
        """Return the same rows as `read`, with the batch number appended as the last column."""
        status = self._status()
        if not status:
            raise IncompleteTableError(f"no finished batch at {self.path}")
        last_batch_no = (
            status["batch_no"] if until is None else min(until, status["batch_no"])
        )
        schema = StructType.fromJson(status["schema"]).add(status["column"], "long")
        batches = self.spark.read.schema(schema).parquet(self._rows(status))
        return batches.filter(col(status["column"]).between(after + 1, last_batch_no))

    def _rows(self, status: dict) -> str:
        return f"{self.path}/rows_by{status['column']}"

    def _status(self) -> dict | None:
        return filesystem.read_status(self.spark, f"{self.path}/status.json")
