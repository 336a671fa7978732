"""Streaming queries that run until all files in their input table have been processed.

If `root` is set, a job persists its checkpoint and tables there, and subsequent runs process only new files.
"""

from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, lit

from tillhouse.plans import cleaning
from tillhouse.queries.inputs import AS_OF, get_job_lake, load, load_stream
from tillhouse.schemas import TABLE_SCHEMAS
from tillhouse.sources.scratch import materialize, create_scratch_dir
from tillhouse.streaming.conversion import SignupConversion
from tillhouse.streaming.gold import ClientSummary, MonthlySales, ProductWindows
from tillhouse.streaming.ingest import BronzeIngest
from tillhouse.streaming.job import StreamJob, read_parquet_stream
from tillhouse.streaming.monitors import OutlierAlerts, QualityMonitor
from tillhouse.streaming.silver import SilverClients, SilverPurchases

Job = TypeVar("Job", bound=StreamJob)


def stream_bronze_ingest(
    spark: SparkSession, folder: str, root: str | None = None
) -> DataFrame:
    """Ingest the archived lines and return the manifest. Without `root`, simulate a restart halfway through."""
    job = _create_job(BronzeIngest, spark, root)
    if root:
        job.start(load_stream(spark, folder, "source_lines")).awaitTermination()
        return job.manifest()
    lines = load(spark, folder, "source_lines")
    input_dir = create_scratch_dir(spark, "inbox")
    is_first_batch = col("line_id") <= lit(lines.agg(avg("line_id")).first()[0])
    for batch_df in (lines.filter(is_first_batch), lines.filter(~is_first_batch)):
        batch_df.write.mode("append").parquet(input_dir)
        job.start(
            read_parquet_stream(spark, input_dir, TABLE_SCHEMAS["source_lines"])
        ).awaitTermination()
    return job.manifest()


def stream_clean_clients(
    spark: SparkSession, folder: str, root: str | None = None
) -> DataFrame:
    """Stream raw client records into the silver clients table and return it."""
    job = _create_job(SilverClients, spark, root)
    job.start(load_stream(spark, folder, "bronze_clients"), AS_OF).awaitTermination()
    return job.read()


def stream_clean_purchases(
    spark: SparkSession, folder: str, root: str | None = None
) -> DataFrame:
    """Stream raw purchase records into the silver purchases table and return it."""
    client_ids = (
        cleaning.clean_clients(load(spark, folder, "bronze_clients"), AS_OF)
        .rows()
        .select("client_id")
    )
    job = _create_job(SilverPurchases, spark, root)
    job.start(
        load_stream(spark, folder, "bronze_purchases"), materialize(client_ids), AS_OF
    ).awaitTermination()
    return job.read()


def stream_quality_monitor(
    spark: SparkSession, folder: str, root: str | None = None
) -> DataFrame:
    """Count the raw purchases that fail each row-level validation rule or arrive late, per landing day."""
    job = _create_job(QualityMonitor, spark, root)
    job.start(load_stream(spark, folder, "bronze_purchases"), AS_OF).awaitTermination()
    return job.read()


def stream_monthly_sales(
    spark: SparkSession, folder: str, root: str | None = None
) -> DataFrame:
    """Deduplicate the delivered purchases and aggregate sales by month."""
    job = _create_job(MonthlySales, spark, root)
    deliveries = load_stream(spark, folder, "purchase_deliveries")
    job.start(
        deliveries, load(spark, folder, "client_accounts"), AS_OF
    ).awaitTermination()
    return job.read()


def stream_client_summary(
    spark: SparkSession, folder: str, root: str | None = None
) -> DataFrame:
    """Incrementally update the serving-layer client summary from the clean purchases and return it."""
    job = _create_job(ClientSummary, spark, root)
    job.start(
        load_stream(spark, folder, "purchases"), load(spark, folder, "client_accounts")
    ).awaitTermination()
    return job.read()


def stream_product_windows(
    spark: SparkSession, folder: str, root: str | None = None
) -> DataFrame:
    """Aggregate sales per product over seven-day sliding windows."""
    job = _create_job(ProductWindows, spark, root)
    job.start(load_stream(spark, folder, "purchases")).awaitTermination()
    return job.read()


def stream_outlier_alerts(
    spark: SparkSession, folder: str, root: str | None = None
) -> DataFrame:
    """Emit one alert per delivery whose amount is outside the outlier bounds computed from stored purchases."""
    bounds = cleaning.compute_amount_bounds(load(spark, folder, "purchases"))
    job = _create_job(OutlierAlerts, spark, root)
    job.start(
        load_stream(spark, folder, "purchase_deliveries"), bounds
    ).awaitTermination()
    return job.read()


def stream_signup_conversion(
    spark: SparkSession, folder: str, root: str | None = None
) -> DataFrame:
    """Return the purchases made in the first 30 days after each client's signup."""
    job = _create_job(SignupConversion, spark, root)
    signups, purchases = (
        load_stream(spark, folder, table) for table in ("client_accounts", "purchases")
    )
    job.start(signups, purchases).awaitTermination()
    return job.read()


def _create_job(kind: type[Job], spark: SparkSession, root: str | None) -> Job:
    return kind(spark, get_job_lake(spark, root).path(f"streams/{kind.__name__}"))
