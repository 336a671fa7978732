"""Append raw delivery lines to the bronze layer as they arrive."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import min_by
from pyspark.sql.streaming import StreamingQuery

from tillhouse.schemas import TABLE_SCHEMAS
from tillhouse.sources.delivery import FILE_KEY, file_size_aggregates
from tillhouse.streaming.job import StreamJob


class BronzeIngest(StreamJob):
    """Ingest each line unchanged and exactly once, using the file sink's metadata log to track committed files."""

    def start(self, lines: DataFrame) -> StreamingQuery:
        """Append a stream of `line_id`, `file_id`, `dataset` and `line_text`."""
        return self._start(
            lines.writeStream.format("parquet").option("path", f"{self.folder}/lines")
        )

    def read(self) -> DataFrame:
        """Return the lines ingested so far."""
        return self.spark.read.schema(TABLE_SCHEMAS["source_lines"]).parquet(
            f"{self.folder}/lines"
        )

    def manifest(self) -> DataFrame:
        """Return each ingested file's line count, byte count and header, for reconciliation with the source."""
        header = min_by("line_text", "line_id").alias("header_text")
        return self.read().groupBy(*FILE_KEY).agg(*file_size_aggregates(), header)
