"""Bronze ingestion: land delivered files, number their lines, and parse the lines into string records."""

import logging
from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, struct, when

from tillhouse.errors import DataQualityError, IncompleteTableError
from tillhouse.functions.columns import with_pushdown_barrier
from tillhouse.schemas import DATASET_COLUMNS, SEQ
from tillhouse.session import with_settings
from tillhouse.sources import csv, delivery, filesystem
from tillhouse.sources.lake import Lake

SOURCE_LINES_PATH = "sources/lines"
BRONZE_SPLITS_PATH = "bronze/splits"
BRONZE_LINES_PATH = "bronze/lines"

_LINES_SCHEMA = (
    "file_id long, file_name string, line_no long, line_text string, dataset string"
)
# One task parses a whole row group, so large row groups would leave most cores idle.
_ROW_GROUP_OPTIONS = {"parquet.block.size": 4 * 1024**2}
# A task falls back to sorting by output partition only once it has this many files open.
_CONCURRENT_WRITER_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "16"}

log = logging.getLogger(__name__)


def land_files(lake: Lake, source_dir: str) -> None:
    """Copy delivered files into the sources layer.

    A file with the same name as an earlier one overwrites it, even if the new file is empty; all other files are
    preserved. Nothing is landed if the delivery contains a file that would not be read.
    """
    scanned = delivery.scan_files(
        with_settings(lake.spark, _CONCURRENT_WRITER_SETTINGS), source_dir
    )
    writer = scanned.write.partitionBy(*delivery.ENTRY_KEY).options(
        **_ROW_GROUP_OPTIONS
    )
    _write_table_status(lake, SOURCE_LINES_PATH, finished=False)
    writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(
        lake.path(SOURCE_LINES_PATH)
    )
    _write_table_status(lake, SOURCE_LINES_PATH, finished=True)


def landed(lake: Lake) -> DataFrame:
    """Read the sources layer, as produced by `delivery.scan_files`. An interrupted load must be rerun first."""
    return _read(lake, SOURCE_LINES_PATH, delivery.SCANNED_SCHEMA)


def promote_to_bronze(lake: Lake) -> DataFrame:
    """Overwrite bronze with the unmodified lines of the sources layer, adding per-file line numbers."""
    sources = landed(
        Lake(with_settings(lake.spark, _CONCURRENT_WRITER_SETTINGS), lake.root)
    )
    _write_table_status(lake, BRONZE_LINES_PATH, finished=False)
    numbered = delivery.assign_line_numbers(
        sources, lake.write(BRONZE_SPLITS_PATH, delivery.describe_splits(sources))
    )
    writer = (
        numbered.write.partitionBy("dataset")
        .mode("overwrite")
        .option("partitionOverwriteMode", "static")
    )
    writer.options(**_ROW_GROUP_OPTIONS).parquet(lake.path(BRONZE_LINES_PATH))
    _write_table_status(lake, BRONZE_LINES_PATH, finished=True)
    return lines(lake)


def lines(lake: Lake) -> DataFrame:
    """Read the bronze lines. The table is partitioned by `dataset`, so filtering on it prunes partitions."""
    return _read(lake, BRONZE_LINES_PATH, _LINES_SCHEMA).select(
        *delivery.FILE_KEY, "file_name", "line_no", "line_text"
    )


def files(lake: Lake) -> DataFrame:
    """Return `dataset`, `file_id`, `file_name` and `n_lines` for every file in bronze, including empty files."""
    return (
        lake.read(BRONZE_SPLITS_PATH)
        .groupBy(*delivery.FILE_KEY, "file_name")
        .agg(F.sum("lines").alias("n_lines"))
    )


def require_both_datasets(lake: Lake) -> None:
    """Raise if only one dataset has files, since all purchases would then be rejected or missing."""
    dataset = col("dataset")
    presence_checks = [bool_or(dataset == name) for name in DATASET_COLUMNS]
    *has_files, unknown_dataset = (
        lake.read(BRONZE_SPLITS_PATH)
        .agg(*presence_checks, F.min(when(~dataset.isin(*DATASET_COLUMNS), dataset)))
        .first()
    )
    if unknown_dataset is not None:
        log.warning(
            "files of other datasets, such as %r, stay in bronze and are not cleaned",
            unknown_dataset,
        )
    if any(has_files) and not all(has_files):
        raise DataQualityError(
            f"no {list(DATASET_COLUMNS)[has_files.index(False)]} file has been landed"
        )


def records(lake: Lake, dataset: str) -> DataFrame:
    """Parse a dataset's lines into string records, including corrupt ones; see `csv.parse_records`."""
    return csv.parse_records(
        lines(lake).filter(col("dataset") == dataset), DATASET_COLUMNS[dataset]
    )


def raw_records(lake: Lake, dataset: str) -> DataFrame:
    """Return a dataset's records ready for cleaning, with corrupt lines removed and file order in `seq`."""
    well_formed = with_pushdown_barrier(
        records(lake, dataset), csv.CORRUPT_RECORD_COLUMN
    ).filter(col(csv.CORRUPT_RECORD_COLUMN).isNull())
    return well_formed.withColumn(SEQ, struct("file_id", "line_no")).drop(
        "file_id", "line_no", csv.CORRUPT_RECORD_COLUMN
    )


def extra_columns(
    lake: Lake, dataset: str, reserved: Collection[str] = ()
) -> list[str]:
    """Return the header names that are neither in the dataset's schema nor in `reserved`."""
    return csv.get_extra_column_names(
        lines(lake).filter(col("dataset") == dataset),
        [*DATASET_COLUMNS[dataset], *reserved],
    )


def _write_table_status(lake: Lake, table: str, finished: bool) -> None:
    # Spark's _SUCCESS marker is not enough: dynamic partition overwrite writes none, and bronze spans two tables.
    filesystem.write_status(
        lake.spark, lake.path(f"{table}.status.json"), {"finished": finished}
    )


def _read(lake: Lake, table: str, schema: str) -> DataFrame:
    if filesystem.read_status(lake.spark, lake.path(f"{table}.status.json")) != {
        "finished": True
    }:
        raise IncompleteTableError(f"no finished table at {lake.path(table)}")
    return delivery.restore_empty_dataset(
        lake.spark.read.schema(schema).parquet(lake.path(table))
    )
