"""Shared source, trigger and micro-batch handling for the streaming jobs.

No job uses a watermark, because late records must never be dropped. The resulting unbounded state is kept in
Parquet tables instead of the state store, and each batch writes only the rows it changes. Every write is tied
to its batch number, so replaying a batch after a failure is idempotent.

Use a fixed as-of time for backfills. Long-running jobs treat a date as being in the future if it is after the
record's own `landed_at`, which, unlike wall-clock time, is stable across replays.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tillhouse.sources.scratch import scratch_scope

# Maximum input size per micro-batch when processing a backlog.
MAX_BATCH_BYTES = 256 * 1024**3


def read_parquet_stream(
    spark: SparkSession, path: str, schema: str, max_batch_bytes: int = MAX_BATCH_BYTES
) -> DataFrame:
    """Stream existing and newly arriving Parquet files from a path, using an explicit schema."""
    return (
        spark.readStream.schema(schema)
        .option("maxBytesPerTrigger", max_batch_bytes)
        .parquet(path)
    )


class StreamJob:
    """Base class for streaming jobs that store their checkpoint and tables in one directory.

    A job restarted on the same directory resumes from its checkpoint. With a trigger `interval` such as
    `"1 minute"` it keeps running; without one it processes all available data and then stops.
    """

    def __init__(self, spark: SparkSession, folder: str, interval: str | None = None):
        self.spark = spark
        self.folder = folder
        self.interval = interval

    def _start(self, writer: DataStreamWriter) -> StreamingQuery:
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        return (
            writer.option("checkpointLocation", f"{self.folder}/checkpoint")
            .trigger(**trigger)
            .start()
        )

    def _for_each_batch(
        self,
        stream: DataFrame,
        process_batch: Callable[[DataFrame, int], None],
        output_mode: str = "append",
    ) -> StreamingQuery:
        def process_batch_with_cleanup(batch_df: DataFrame, batch_no: int) -> None:
            with scratch_scope(self.spark):
                process_batch(batch_df, batch_no)

        return self._start(
            stream.writeStream.outputMode(output_mode).foreachBatch(
                process_batch_with_cleanup
            )
        )
