"""Input table loaders and the as-of time shared by the built-in jobs."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators.joins import measured
from tillhouse.plans import cleaning, gold
from tillhouse.schemas import TABLE_SCHEMAS
from tillhouse.sources.delivery import write_numbered_files
from tillhouse.sources.lake import Lake
from tillhouse.sources.scratch import create_scratch_dir
from tillhouse.streaming.job import read_parquet_stream

AS_OF = datetime(2025, 1, 1)


def load(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[table]).parquet(f"{folder}/{table}.parquet")


def load_stream(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read an input table as a file stream."""
    # Use a glob pattern so that the path can be either a single file or a directory.
    return read_parquet_stream(
        spark, f"{folder}/{{{table}.parquet}}", TABLE_SCHEMAS[table]
    )


def load_bronze(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """Read the raw clients and purchases."""
    return load(spark, folder, "bronze_clients"), load(
        spark, folder, "bronze_purchases"
    )


def load_purchase_cleaning(
    spark: SparkSession, folder: str, **options
) -> cleaning.Cleaning:
    """Clean the raw purchases against the cleaned clients, passing `options` to `clean_purchases`."""
    raw_clients, raw_purchases = load_bronze(spark, folder)
    client_ids = measured(
        cleaning.clean_clients(raw_clients, AS_OF).rows().select("client_id")
    )
    return cleaning.clean_purchases(raw_purchases, client_ids, AS_OF, **options)


def load_silver(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """Read the cleaned clients and purchases."""
    return load(spark, folder, "client_accounts"), load(spark, folder, "purchases")


def load_client_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the gold client summary from the cleaned inputs."""
    return gold.client_summary(*load_silver(spark, folder))


def load_product_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the gold product statistics from the cleaned purchases."""
    return gold.product_stats(load(spark, folder, "purchases"))


def load_monthly_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the gold monthly sales from the cleaned purchases."""
    return gold.monthly_sales(load(spark, folder, "purchases"))


def restore_delivery(source_lines: DataFrame) -> str:
    """Rebuild the delivered files from archived lines, and return their directory."""
    delivery_dir = f"{create_scratch_dir(source_lines.sparkSession, 'delivery')}/files"
    write_numbered_files(source_lines, "line_id", delivery_dir)
    return delivery_dir


def get_job_lake(spark: SparkSession, root: str | None = None) -> Lake:
    """Return the lake at `root`, or by default an empty scratch lake that is deleted when the application exits."""
    return Lake(spark, root or create_scratch_dir(spark, "lake"))
