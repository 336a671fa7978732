"""Publish the gold tables as served collections and record metadata for the latest complete publish."""

import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_position,
    coalesce,
    col,
    collect_list,
    desc,
    from_json,
    lit,
    max_by,
    posexplode,
    size,
    sort_array,
    struct,
)

from tillhouse.concurrency import run_concurrently
from tillhouse.errors import IncompleteTableError
from tillhouse.functions.dates import timestamp_ntz_literal
from tillhouse.functions.money import sum_totals, round_to_cents
from tillhouse.functions.values import finite
from tillhouse.operators.profile import require_unique_key
from tillhouse.plans import gold
from tillhouse.sources.lake import Lake
from tillhouse.sources.target import Target

REFRESH_RECORD_TABLE = "refresh_info"
REFRESH_SCHEMA = (
    "run_id bigint, last_refresh timestamp_ntz, total_refresh_time_seconds double, total_records_loaded bigint, "
    "collections_refreshed array<string>, details array<struct<collection: string, count: bigint, "
    "elapsed_time: double>>"
)


@dataclass(frozen=True)
class Collection:
    """A served table. Lookups by the gold table's key use a Bloom filter; other lookups rely on the sort order."""

    name: str
    table: gold.GoldTable
    sort_by: tuple[str, ...]


COLLECTIONS = (
    Collection(
        "clients", gold.CLIENT_SUMMARY, ("country", "total_achats", "client_id")
    ),
    Collection("products", gold.PRODUCT_STATS, ("chiffre_affaires", "product")),
    Collection("monthly_sales", gold.MONTHLY_SALES, ("mois",)),
)
COLLECTION_NAMES = tuple(collection.name for collection in COLLECTIONS)


@dataclass(frozen=True)
class LoadResult:
    """Row count and elapsed time in seconds for one collection load."""

    collection: str
    count: int
    elapsed_time: float


def default_target(lake: Lake) -> Target:
    """Return a target backed by Parquet tables in the lake's `served` layer."""
    return Target(lake.path("served"))


def publish(lake: Lake, target: Target) -> list[LoadResult]:
    """Overwrite every served collection with its stored gold table.

    All keys are validated and all collections staged before any is committed, so a validation or staging failure
    leaves the existing data in place. The refresh record is written last.
    """
    validation_tasks = [
        partial(_read_validated_table, lake, collection) for collection in COLLECTIONS
    ]
    *tables, last_run_id = run_concurrently(
        lake.spark,
        [*validation_tasks, partial(_get_recorded_run_id, lake.spark, target)],
    )
    staged = run_concurrently(
        lake.spark,
        [
            partial(_stage_collection, target, *pair)
            for pair in zip(COLLECTIONS, tables)
        ],
    )
    for _, commit in staged:
        commit()
    loads = [load for load, _ in staged]
    record_loads(lake.spark, target, (last_run_id or 0) + 1, loads)
    return loads


def describe_served(spark: SparkSession, target: Target) -> DataFrame:
    """Return each served collection's row count and revenue, with the total row count from the refresh record."""
    summaries = [
        target.read(spark, collection.name).agg(
            lit(collection.name).alias("collection_name"),
            lit(load_order).alias("load_order"),
            F.count("*").alias("record_count"),
            round_to_cents(sum_totals(collection.table.figures[0])).alias("total_ca"),
        )
        for load_order, collection in enumerate(COLLECTIONS, start=1)
    ]
    recorded_total = (
        read_refresh_record(spark, target).select("total_records_loaded").scalar()
    )
    return reduce(DataFrame.unionByName, summaries).withColumn(
        "total_records_loaded", recorded_total
    )


def get_latest_complete_run(load_results: DataFrame) -> DataFrame:
    """Return the refresh record of the latest run that loaded every collection, or an empty DataFrame.

    If a collection has multiple attempts in a run, the last successful one is used.
    """
    succeeded = (
        col("record_count").isNotNull() & finite(col("elapsed_time")).isNotNull()
    )
    attempt = struct(
        array_position(lit(list(COLLECTION_NAMES)), col("collection_name")).alias(
            "load_order"
        ),
        "finished_at",
        struct(
            col("collection_name").alias("collection"),
            col("record_count").alias("count"),
            "elapsed_time",
        ).alias("detail"),
    )
    loads = (
        load_results.filter(succeeded & col("collection_name").isin(*COLLECTION_NAMES))
        .groupBy("run_id", "collection_name")
        .agg(max_by(attempt, "load_id").alias("load"))
    )
    runs = loads.groupBy("run_id").agg(sort_array(collect_list("load")).alias("loads"))
    latest_run = (
        runs.filter(size("loads") == len(COLLECTIONS)).orderBy(desc("run_id")).limit(1)
    )
    return _build_refresh_record(
        latest_run.select(
            "run_id",
            array_max("loads.finished_at").alias("last_refresh"),
            col("loads.detail").alias("details"),
        )
    )


def record_loads(
    spark: SparkSession, target: Target, run_id: int, loads: Sequence[LoadResult]
) -> None:
    """Overwrite the refresh record with the given load results and the current UTC time."""
    details = [
        struct(
            lit(load.collection).alias("collection"),
            lit(load.count).cast("long").alias("count"),
            lit(float(load.elapsed_time)).alias("elapsed_time"),
        )
        for load in loads
    ]
    run = spark.range(1, numPartitions=1).select(
        lit(run_id).cast("long").alias("run_id"),
        timestamp_ntz_literal(datetime.now(UTC).replace(tzinfo=None)).alias(
            "last_refresh"
        ),
        array(*details).alias("details"),
    )
    target.replace(REFRESH_RECORD_TABLE, _build_refresh_record(run))


def update_refresh_record(target: Target, load_results: DataFrame) -> None:
    """Update the refresh record from a log of load results. An older run never overwrites a newer one."""
    record = get_latest_complete_run(load_results)
    latest_run = record.first()
    recorded_run_id = _get_recorded_run_id(load_results.sparkSession, target)
    if latest_run and (recorded_run_id is None or latest_run.run_id >= recorded_run_id):
        target.replace(REFRESH_RECORD_TABLE, record)


def read_refresh_record(spark: SparkSession, target: Target) -> DataFrame:
    """Return the single refresh record, or an empty DataFrame before the first publish."""
    try:
        return target.read(spark, REFRESH_RECORD_TABLE)
    except IncompleteTableError:
        return (
            spark.range(0)
            .select(from_json(lit("{}"), REFRESH_SCHEMA).alias("record"))
            .select("record.*")
        )


def refresh_details(record: DataFrame) -> DataFrame:
    """Explode a refresh record into one row per collection."""
    return record.select("*", posexplode("details").alias("place", "load")).select(
        col("load.collection").alias("collection_name"),
        (col("place") + 1).alias("load_order"),
        col("load.count").alias("record_count"),
        "load.elapsed_time",
        "run_id",
        "last_refresh",
        "total_records_loaded",
        "total_refresh_time_seconds",
    )


def _get_recorded_run_id(spark: SparkSession, target: Target) -> int | None:
    try:
        record = target.read(spark, REFRESH_RECORD_TABLE).select("run_id").first()
    except IncompleteTableError:
        return None
    return record and record.run_id


def _read_validated_table(lake: Lake, collection: Collection) -> DataFrame:
    table = collection.table.read(lake)
    require_unique_key(table, collection.table.key, collection.table.name)
    return table


def _stage_collection(
    target: Target, collection: Collection, table: DataFrame
) -> tuple[LoadResult, Callable[[], None]]:
    start_time = time.monotonic()
    observation = Observation()
    sorted_df = table.orderBy(*collection.sort_by).observe(
        observation, F.count("*").alias("rows")
    )
    commit = target.stage(collection.name, sorted_df, lookup_key=collection.table.key)
    return (
        LoadResult(
            collection.name, observation.get["rows"], time.monotonic() - start_time
        ),
        commit,
    )


def _build_refresh_record(run: DataFrame) -> DataFrame:
    """Build a refresh record from a run's `run_id`, `last_refresh` and `details`, adding totals across collections."""

    def sum_field(field: str, dtype: str) -> Column:
        zero = lit(0).cast(dtype)
        values = col(f"details.{field}")
        return aggregate(
            values,
            zero,
            lambda acc, value: (acc + value.try_cast(dtype)).try_cast(dtype),
        )

    # Use decimals so exact halves round correctly; fall back to doubles on decimal overflow.
    rounded_seconds = F.round(sum_field("elapsed_time", "decimal(37,20)"), 2).cast(
        "double"
    )
    total_seconds = coalesce(rounded_seconds, sum_field("elapsed_time", "double"))
    return run.select(
        "run_id",
        "last_refresh",
        total_seconds.alias("total_refresh_time_seconds"),
        sum_field("count", "long").alias("total_records_loaded"),
        col("details.collection").alias("collections_refreshed"),
        "details",
    )
