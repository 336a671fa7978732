"""Jobs that build, update, publish and export the gold tables. If `root` is set, output is persisted there."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillhouse.functions.dates import timestamp_ntz_literal
from tillhouse.plans import gold, incremental, publish, silver
from tillhouse.queries.inputs import (
    AS_OF,
    get_job_lake,
    load,
    load_client_summary,
    load_silver,
)
from tillhouse.schemas import LANDED_AT
from tillhouse.sources import documents
from tillhouse.sources.lake import Lake

SECOND_RUN_FROM = datetime(2024, 12, 1)


def client_summary(
    spark: SparkSession, folder: str, root: str | None = None
) -> DataFrame:
    """Write and return the gold client table."""
    return gold.CLIENT_SUMMARY.write(
        get_job_lake(spark, root), *load_silver(spark, folder)
    )


def product_stats(
    spark: SparkSession, folder: str, root: str | None = None
) -> DataFrame:
    """Write and return the gold product table."""
    return gold.PRODUCT_STATS.write(
        get_job_lake(spark, root), None, load(spark, folder, "purchases")
    )


def monthly_sales(
    spark: SparkSession, folder: str, root: str | None = None
) -> DataFrame:
    """Write and return the gold monthly sales table."""
    return gold.MONTHLY_SALES.write(
        get_job_lake(spark, root), None, load(spark, folder, "purchases")
    )


def gold_flow(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Write the three gold tables and return summary statistics for each."""
    lake = get_job_lake(spark, root)
    gold.write_gold(lake, *load_silver(spark, folder))
    return gold.describe_gold(lake)


def publish_flow(
    spark: SparkSession, folder: str, root: str | None = None
) -> DataFrame:
    """Publish the gold tables, republish them to simulate a refresh, and summarize the served collections."""
    lake = get_job_lake(spark, root)
    target = publish.default_target(lake)
    gold.write_gold(lake, *load_silver(spark, folder))
    publish.publish(lake, target)
    publish.publish(lake, target)
    return publish.describe_served(spark, target)


def refresh_info(
    spark: SparkSession, folder: str, root: str | None = None
) -> DataFrame:
    """Write the refresh record for the latest complete publish found in the load log, then read it back."""
    target = publish.default_target(get_job_lake(spark, root))
    publish.update_refresh_record(target, load(spark, folder, "load_results"))
    return publish.refresh_details(publish.read_refresh_record(spark, target))


def json_export(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Export the gold client table as JSON Lines, then read back each document with its parsed values."""
    summary = load_client_summary(spark, folder)
    export_path = get_job_lake(spark, root).path("exports/clients")
    documents.write_documents(summary, export_path)
    return documents.read_documents(spark, export_path, summary.schema)


def merge_deliveries(
    spark: SparkSession, folder: str, root: str | None = None
) -> DataFrame:
    """Merge the deliveries into the silver purchases table and return it with inserted rows flagged."""
    lake = _bootstrap_lake(spark, folder, root)
    batch_no = incremental.merge_deliveries(
        lake, load(spark, folder, "purchase_deliveries"), AS_OF
    )
    merged = silver.purchases(lake).batches().numbered()
    return merged.withColumn("inserted", merged[-1] == batch_no).drop(merged[-1])


def client_summary_upsert(
    spark: SparkSession, folder: str, root: str | None = None
) -> DataFrame:
    """Write the gold client table, upsert the clients affected by the deliveries, and return the table."""
    lake = _bootstrap_lake(spark, folder, root)
    return incremental.get_client_changes(
        lake, _merge_and_update_gold(lake, folder, gold.CLIENT_SUMMARY)
    )


def monthly_sales_backfill(
    spark: SparkSession, folder: str, root: str | None = None
) -> DataFrame:
    """Write the gold monthly sales table, upsert the months affected by the deliveries, and return the table."""
    lake = _bootstrap_lake(spark, folder, root)
    return incremental.get_monthly_changes(
        lake, _merge_and_update_gold(lake, folder, gold.MONTHLY_SALES)
    )


def incremental_refresh(
    spark: SparkSession, folder: str, root: str | None = None
) -> DataFrame:
    """Publish the initial gold tables, apply the deliveries in two incremental runs, and return all served rows."""
    lake = _bootstrap_lake(spark, folder, root)
    target = publish.default_target(lake)
    gold.catch_up(lake)
    publish.publish(lake, target)
    deliveries = load(spark, folder, "purchase_deliveries")
    is_first_batch = col(LANDED_AT) < timestamp_ntz_literal(SECOND_RUN_FROM)
    for batch_df in (
        deliveries.filter(is_first_batch),
        deliveries.filter(~is_first_batch),
    ):
        incremental.apply_deliveries(lake, batch_df, AS_OF, target)
    return incremental.read_served_rows(lake, target)


def _bootstrap_lake(spark: SparkSession, folder: str, root: str | None) -> Lake:
    lake = get_job_lake(spark, root)
    incremental.bootstrap_silver(lake, *load_silver(spark, folder))
    return lake


def _merge_and_update_gold(lake: Lake, folder: str, table: gold.GoldTable) -> int:
    """Refresh a gold table before and after merging the deliveries, and return the merged batch number."""
    table.catch_up(lake)
    batch_no = incremental.merge_deliveries(
        lake, load(lake.spark, folder, "purchase_deliveries"), AS_OF
    )
    table.catch_up(lake)
    return batch_no
