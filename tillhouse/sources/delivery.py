"""Read and write delivery files as numbered lines.

A delivery directory contains UTF-8 text files in one of two layouts:

* named CSV files, such as `clients.csv`, `purchases_2024-01-05.csv.gz` or `purchases/north.CSV`. A file is
  identified by its relative path, which starts with the dataset name. A Spark-style output directory such as
  `clients.csv` is treated as one unit: its files replace all of its previous contents;
* `dataset=clients/file_id=12/` partitions, each containing one logical file as part files ordered by name.

Within a dataset, numbered files are ordered by id, followed by named files ordered by name.
Large files are split across tasks like any text input, and their line numbers remain exact.
"""

import json
import re
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    dense_rank,
    from_json,
    get,
    length,
    lit,
    lower,
    monotonically_increasing_id,
    octet_length,
    regexp_extract,
    replace,
    substr,
    substring_index,
    url_decode,
    when,
)

from tillhouse.errors import DataQualityError
from tillhouse.operators.joins import lookup_join, measured
from tillhouse.schemas import DATASET_COLUMNS
from tillhouse.sources import filesystem
from tillhouse.sources.scratch import materialize, create_scratch_dir

FILE_KEY = ["dataset", "file_id"]
# The unit that a later delivery overwrites: a single file, or a directory named like a CSV file.
ENTRY_KEY = ["dataset", "entry"]
SCANNED_SCHEMA = "file_name string, piece string, split_start long, position long, line_text string, dataset string, entry string"

_SPLIT_KEY = ["dataset", "file_name", "piece", "split_start"]

_MARKER_FILE_PATTERN = re.compile(r"(.*/)?(_SUCCESS|\.[^/]*\.crc)")
_NUMBERED_PART_PATTERN = re.compile(r"dataset=([^/]+)/file_id=(-?[0-9]+)/[^/._][^/]*")
# Spark ignores names that start with a dot or an underscore.
_NAMED_FILE_PATTERN = re.compile(
    rf"(?!.*/[._])(?i:({'|'.join(DATASET_COLUMNS)})(?![a-z]).*\.csv)(\.gz|\.bz2)?"
)
_ENTRY_PATTERN = r"(?i)^(.*?\.csv(?=/)|.*)"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def scan_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read every line in a delivery with its file, input split and monotonically increasing `position`.

    Each file also gets a placeholder row with no line, so empty files are tracked. Raises `DataQualityError` if
    any file would be skipped. Positions depend on how this scan splits the files, so materialize the result
    before assigning line numbers.
    """
    paths = [
        path
        for path in filesystem.list_files_recursive(spark, folder)
        if not _MARKER_FILE_PATTERN.fullmatch(path)
    ]
    is_numbered = any(path.startswith("dataset=") for path in paths)
    parsed_paths = {
        path: (_parse_numbered_path if is_numbered else _parse_named_path)(path)
        for path in paths
    }
    if invalid := sorted(
        path for path, parsed in parsed_paths.items() if parsed is None
    ):
        raise DataQualityError(
            f"{len(invalid)} files in {folder} would not be read, such as {', '.join(invalid[:10])}"
        )

    files = sorted(set(parsed_paths.values()))
    file_info = get(
        from_json(lit(json.dumps(files)), "array<array<string>>"), col("id").cast("int")
    )
    listing = (
        spark.range(len(files))
        .select(file_info[0], file_info[1], file_info[2])
        .toDF(*ENTRY_KEY, "file_name")
    )
    lines = (
        _scan_numbered_files(spark, folder)
        if is_numbered
        else _scan_named_files(spark, folder, listing)
    ).select(
        "file_name",
        col("_metadata.file_name").alias("piece"),
        col("_metadata.file_block_start").alias("split_start"),
        monotonically_increasing_id().alias("position"),
        col("value").alias("line_text"),
        *ENTRY_KEY,
    )
    return lines.unionByName(listing, allowMissingColumns=True)


def describe_splits(scanned: DataFrame) -> DataFrame:
    """Return the `file_id`, line count (`lines`) and position offset (`shift`) of each input split.

    Expects materialized `scan_files` output. Only the per-split counts are sorted, never the lines themselves.
    """
    splits = scanned.groupBy(*_SPLIT_KEY).agg(
        count("position").alias("lines"), F.max("position").alias("last")
    )
    explicit_id = col("file_name").try_cast("long")
    dataset_window = Window.partitionBy("dataset")
    name_rank = dense_rank().over(
        dataset_window.orderBy(explicit_id.isNotNull(), "file_name")
    )
    file_id = coalesce(
        explicit_id,
        coalesce(F.max(explicit_id).over(dataset_window), lit(-1)) + name_rank,
    )
    file_window = Window.partitionBy("dataset", "file_name").orderBy(
        length("piece"), "piece", "split_start"
    )
    with_file_id = splits.withColumn("file_id", file_id)
    return with_file_id.withColumn(
        "shift", F.sum("lines").over(file_window) - col("last")
    ).drop("last")


def assign_line_numbers(scanned: DataFrame, splits: DataFrame) -> DataFrame:
    """Number the lines of materialized `scan_files` output.

    Returns `dataset`, `file_id`, `file_name`, `line_no` (1-based) and `line_text`.
    """
    lines = lookup_join(scanned, splits, _SPLIT_KEY, spread_by="position")
    return lines.select(
        *FILE_KEY,
        "file_name",
        (col("position") + col("shift")).alias("line_no"),
        "line_text",
    )


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read every file in a delivery directory as numbered lines."""
    scanned = materialize(scan_files(spark, folder))
    return assign_line_numbers(scanned, measured(describe_splits(scanned)))


def write_numbered_files(lines: DataFrame, order_by: str, folder: str) -> None:
    """Write archived lines as a new delivery of numbered files, for forwarding or reprocessing.

    A large file is written by several tasks as consecutive part files.
    """
    sorted_lines = lines.repartitionByRange(*FILE_KEY, order_by).sortWithinPartitions(
        *FILE_KEY, order_by
    )
    writer = sorted_lines.select(*FILE_KEY, "line_text").write.partitionBy(*FILE_KEY)
    writer.option("maxRecordsPerFile", 0).text(folder, lineSep="\n")


def write_named_files(lines: DataFrame, order_by: str, folder: str) -> None:
    """Write archived lines as a new delivery with one file per `file_name`."""
    spark = lines.sparkSession
    staging_dir = f"{create_scratch_dir(spark, 'files')}/by_name"
    sorted_lines = lines.repartition("file_name").sortWithinPartitions(
        "file_name", order_by
    )
    writer = sorted_lines.select("file_name", "line_text").write.partitionBy(
        "file_name"
    )
    writer.option("maxRecordsPerFile", 0).text(staging_dir, lineSep="\n")
    filesystem.make_directory(spark, folder)
    for part in filesystem.glob(spark, f"{staging_dir}/file_name=*/part-*"):
        filesystem.rename(
            spark,
            part,
            f"{folder}/{unquote(part.split('/')[-2].removeprefix('file_name='))}",
        )


def file_size_aggregates() -> list[Column]:
    """Return aggregates for a file's `n_lines` and `n_bytes` (UTF-8, counting one byte per line ending)."""
    return [
        count("*").alias("n_lines"),
        F.sum(octet_length("line_text") + 1).alias("n_bytes"),
    ]


def restore_empty_dataset(df: DataFrame) -> DataFrame:
    """Restore empty `dataset` partition values, which Spark reads as null."""
    return df.withColumn("dataset", coalesce("dataset", lit("")))


def _parse_numbered_path(path: str) -> tuple[str, str, str] | None:
    match = _NUMBERED_PART_PATTERN.fullmatch(path)
    return match and (
        "" if match[1] == _NULL_PARTITION else unquote(match[1]),
        str(int(match[2])),
        str(int(match[2])),
    )


def _parse_named_path(path: str) -> tuple[str, str, str] | None:
    match = _NAMED_FILE_PATTERN.fullmatch(path)
    return match and (match[1].lower(), re.match(_ENTRY_PATTERN, path)[1], path)


def _scan_numbered_files(spark: SparkSession, folder: str) -> DataFrame:
    lines = restore_empty_dataset(
        spark.read.schema("value string, dataset string, file_id long").text(folder)
    )
    return lines.withColumns(
        dict.fromkeys(["file_name", "entry"], col("file_id").cast("string"))
    )


def _scan_named_files(
    spark: SparkSession, folder: str, listing: DataFrame
) -> DataFrame:
    """Read named files, joining `dataset` and `entry` from the listing to avoid a regex match on every line."""
    uri = col("_metadata.file_path")
    depth = filesystem.qualify_path(spark, folder).rstrip("/").count("/")
    encoded = substr(
        uri.cast("binary"), octet_length(substring_index(uri, "/", depth + 1)) + 2
    ).cast("string")
    path = when(
        encoded.contains("%"), url_decode(replace(encoded, lit("+"), lit("%2B")))
    ).otherwise(encoded)
    lines = spark.read.text(folder, recursiveFileLookup=True).select(
        "value", "_metadata", path.alias("file_name")
    )
    # Fall back to parsing the name, in case a file arrived after the directory was listed.
    dataset = coalesce("dataset", lower(regexp_extract("file_name", "^[A-Za-z]*", 0)))
    entry = coalesce("entry", regexp_extract("file_name", _ENTRY_PATTERN, 1))
    return lines.join(broadcast(listing), "file_name", "left").withColumns(
        {"dataset": dataset, "entry": entry}
    )
