"""Run this package's code on the executors, over Arrow batches of bounded size."""

import functools
import io
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit
from pyspark.sql.types import StructType

import tillhouse
from tillhouse.sources import filesystem
from tillhouse.sources.scratch import get_shared_root

Batches = Iterable[pa.RecordBatch]

BATCH_BYTES = 2 << 20
_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def text_or_empty(column: str) -> Column:
    """Replace nulls in a string column with the empty string."""
    return coalesce(column, lit(""))


def to_utf8_bytes(column: str) -> Column:
    """Cast a string column to binary, keeping its name. Null is treated as the empty string."""
    return text_or_empty(column).cast("binary").alias(column)


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str | StructType
) -> DataFrame:
    """Apply `func` with `mapInArrow`, shipping this library to the executors first.

    Each task holds several copies of a batch off-heap, and Spark's default allows batches of up to 64 MB.
    The session's limit is therefore set to `BATCH_BYTES` unless it is already configured.
    """
    spark = df.sparkSession
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, BATCH_BYTES)

    def process_partition(batches: Batches) -> Batches:
        yield from func(batches)
        # Python workers are reused across tasks and should not hold executor memory while idle.
        pa.default_memory_pool().release_unused()

    ship_library(spark)
    return df.mapInArrow(process_partition, schema)


@functools.cache
def ship_library(spark: SparkSession) -> None:
    """Distribute the library's source files to the executors so it does not have to be installed there."""
    package_dir = Path(tillhouse.__file__).parent
    if not package_dir.is_dir():
        # The package was imported from an archive that `spark-submit --py-files` has already distributed.
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for module_path in package_dir.rglob("*.py"):
            archive.writestr(
                module_path.relative_to(package_dir.parent).as_posix(),
                module_path.read_bytes(),
            )
    hadoop_fs, zip_path = filesystem.resolve(
        spark, f"{get_shared_root(spark)}/tillhouse-{uuid.uuid4().hex}.zip"
    )
    stream = hadoop_fs.create(zip_path, False)
    try:
        stream.write(zip_buffer.getvalue())
    finally:
        stream.close()
    hadoop_fs.deleteOnExit(zip_path)
    spark.sparkContext.addPyFile(hadoop_fs.makeQualified(zip_path).toString())


def rebatch_by_bytes(
    batches: Batches, column: str, max_bytes: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows in order, ending each batch with the row at which `column` reaches `max_bytes`.

    Output batches are independent of the input batch boundaries. Each row adds a fixed overhead to the byte
    count, so batches of empty strings are also bounded.
    """
    buffer, buffered_bytes = [], 0
    for batch in batches:
        end_offsets = np.cumsum(
            pc.binary_length(batch[column]).to_numpy() + 16, dtype=np.int64
        )
        first, consumed_bytes = 0, 0
        while first < len(batch):
            last = min(
                int(
                    np.searchsorted(
                        end_offsets, consumed_bytes + max_bytes - buffered_bytes
                    )
                ),
                len(batch) - 1,
            )
            buffer.append(batch[first : last + 1])
            buffered_bytes += end_offsets[last] - consumed_bytes
            first = last + 1
            consumed_bytes = end_offsets[last]
            if buffered_bytes >= max_bytes:
                yield pa.concat_batches(buffer)
                buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.concat_batches(buffer)


def rows_of(batch: pa.RecordBatch) -> Iterator[tuple]:
    """Iterate over a batch's rows as tuples of Python values."""
    return zip(*(column.to_pylist() for column in batch.columns))


def to_batches(
    rows: Iterable[tuple],
    schema: pa.Schema,
    estimate_size: Callable[[tuple], int],
    max_bytes: int = BATCH_BYTES,
) -> Iterator[pa.RecordBatch]:
    """Group a stream of rows into batches of about `max_bytes`, using `estimate_size` to measure each row."""

    def build_batch(batch_rows: list[tuple]) -> pa.RecordBatch:
        return pa.record_batch(
            [
                pa.array(values, field.type)
                for values, field in zip(zip(*batch_rows), schema)
            ],
            schema,
        )

    buffer, buffered_bytes = [], 0
    for row in rows:
        buffer.append(row)
        buffered_bytes += estimate_size(row) + 256
        if buffered_bytes >= max_bytes:
            yield build_batch(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield build_batch(buffer)
