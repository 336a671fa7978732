"""Jobs that ingest or generate source files. Output is written under `root`, if given."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array,
    col,
    concat,
    date_add,
    explode,
    lit,
    map_from_arrays,
    row_number,
)

from tillhouse.functions.columns import quoted_column_names
from tillhouse.functions.text import null_if_missing
from tillhouse.operators.joins import lookup_join, measured
from tillhouse.plans import accounting, bronze, gold, publish
from tillhouse.plans.cleaning import PURCHASE_PARSERS
from tillhouse.plans.load_test import run_load_test
from tillhouse.plans.refresh import Refresh
from tillhouse.queries.inputs import AS_OF, get_job_lake, load, restore_delivery
from tillhouse.schemas import CLIENT_COLUMNS, DATASET_COLUMNS, PURCHASE_COLUMNS
from tillhouse.session import case_sensitive_session
from tillhouse.sources import csv, delivery, generators
from tillhouse.sources.lake import Lake
from tillhouse.sources.scratch import create_scratch_dir

# The archive has no file names, so each dataset's files are named with consecutive dates starting from this one.
FIRST_DELIVERY_DAY = date(2024, 1, 1)


def land_raw(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Land the delivered files in the sources layer, and count each landed file's lines and bytes."""
    lake = get_job_lake(spark, root)
    bronze.land_files(lake, _restore_delivery_folder(spark, folder))
    lines = bronze.landed(lake).filter(col("line_text").isNotNull())
    return lines.groupBy(
        "dataset", col("file_name").try_cast("long").alias("file_id")
    ).agg(*delivery.file_size_aggregates())


def bronze_flow(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Land the delivered files, promote them to bronze, and return every line with its line number."""
    lake = get_job_lake(spark, root)
    bronze.land_files(lake, _restore_delivery_folder(spark, folder))
    return bronze.promote_to_bronze(lake).drop("file_name")


def csv_scan_clients(
    spark: SparkSession, folder: str, root: str | None = None
) -> DataFrame:
    """Parse the client files into string columns by header name, flag corrupt records, and write the result."""
    records = csv.parse_records(
        delivery.read_lines(spark, _restore_delivery_folder(spark, folder, "clients")),
        CLIENT_COLUMNS,
    )
    return (
        get_job_lake(spark, root)
        .write("bronze/client_records", records)
        .drop(csv.EXTRA_FIELDS_COLUMN)
    )


def csv_scan_purchases(spark: SparkSession, folder: str) -> DataFrame:
    """Read the purchase files with an explicit schema. Missing and unparseable values become null."""
    records = csv.parse_records(
        delivery.read_lines(
            spark, _restore_delivery_folder(spark, folder, "purchases")
        ),
        PURCHASE_COLUMNS,
    )
    typed_df = csv.parse_fields(
        records, {**PURCHASE_PARSERS, "product": null_if_missing}
    )
    return typed_df.select(
        "file_id",
        "line_no",
        *PURCHASE_COLUMNS,
        "n_unreadable",
        csv.CORRUPT_RECORD_COLUMN
    )


def csv_infer_types(spark: SparkSession, folder: str) -> DataFrame:
    """Infer the column types of each delivered file from all of its values."""
    return csv.infer_types(
        delivery.read_lines(spark, _restore_delivery_folder(spark, folder))
    )


def end_to_end_refresh(
    spark: SparkSession, folder: str, root: str | None = None
) -> DataFrame:
    """Run a full refresh from the delivered files, and return the published clients."""
    lake = get_job_lake(spark, root)
    Refresh(_restore_delivery_folder(spark, folder), lake, AS_OF).run()
    return (
        publish.default_target(lake)
        .read(spark, "clients")
        .select(*gold.SUMMARY_COLUMNS)
    )


def end_to_end_restart(
    spark: SparkSession, folder: str, root: str | None = None
) -> DataFrame:
    """Stop a refresh once the silver clients are written, resume it, and return the published monthly sales."""
    source_dir = _restore_delivery_folder(spark, folder)
    lake = get_job_lake(spark, root)
    Refresh(source_dir, lake, AS_OF).run(stop_after="silver_clients")
    Refresh(source_dir, lake, AS_OF).run(resume=True)
    return publish.default_target(lake).read(spark, "monthly_sales")


def serve_extra_columns(
    spark: SparkSession, folder: str, root: str | None = None
) -> DataFrame:
    """Run a full refresh, and unpivot the published clients' extra columns to one row per client and column."""
    lake = get_job_lake(case_sensitive_session(spark), root)
    Refresh(_restore_delivery_folder(spark, folder), lake, AS_OF).run()
    clients = publish.default_target(lake).read(lake.spark, "clients")
    quoted_names = dict(zip(clients.columns, quoted_column_names(clients)))
    extras = [name for name in quoted_names if name not in gold.SUMMARY_COLUMNS]
    field_map = map_from_arrays(
        lit(extras), array(*map(quoted_names.get, extras))
    ).cast("map<string, string>")
    unpivoted_df = clients.select(
        "client_id",
        explode(field_map).alias("column_name", "column_value"),
        "total_achats",
    )
    unpivoted_df = unpivoted_df.withColumn("n_fields", lit(len(clients.columns)))
    lake.write("reports/extra_columns", unpivoted_df)
    return Lake(spark, lake.root).read("reports/extra_columns")


def file_load_report(
    spark: SparkSession, folder: str, root: str | None = None
) -> DataFrame:
    """Refresh from the first day's files, then from all later ones, and return a per-file reconciliation report."""
    lake = get_job_lake(spark, root)
    lines = load(spark, folder, "source_lines").filter(
        col("dataset").isin(*DATASET_COLUMNS)
    )
    day_no = row_number().over(Window.partitionBy("dataset").orderBy("file_id")) - 1
    file_name = concat(
        "dataset", lit("_"), date_add(lit(FIRST_DELIVERY_DAY), "day_no"), lit(".csv")
    )
    files = (
        lines.select(*delivery.FILE_KEY)
        .distinct()
        .withColumn("day_no", day_no)
        .withColumn("file_name", file_name)
    )
    named_lines = lookup_join(
        lines, measured(files), delivery.FILE_KEY, spread_by="line_id"
    )
    for batch_df in (
        named_lines.filter(col("day_no") == 0),
        named_lines.filter(col("day_no") > 0),
    ):
        source_dir = create_scratch_dir(spark, "delivery")
        delivery.write_named_files(batch_df, "line_id", source_dir)
        Refresh(source_dir, lake, AS_OF).run()
    return accounting.build_file_report(lake)


def load_test_run(
    spark: SparkSession, folder: str, root: str | None = None
) -> DataFrame:
    """Run the load test twice on synthetic data matching the input row counts, and report on the resulting tables."""
    lake = get_job_lake(spark, root)
    n_clients = load(spark, folder, "client_accounts").count()
    n_purchases = load(spark, folder, "purchases").count() if n_clients else 0
    for _ in range(2):
        run_load_test(lake, lake.path("generated"), n_clients, n_purchases)
    row_counts = {"generated_clients": n_clients, "generated_purchases": n_purchases}
    report = accounting.build_table_report(lake, publish.default_target(lake))
    return report.withColumns(
        {name: lit(count).cast("long") for name, count in row_counts.items()}
    )


def generate_clients(
    spark: SparkSession, folder: str, root: str | None = None
) -> DataFrame:
    """Write one synthetic client per input account to CSV, and return the rows read back."""
    clients = generators.generate_clients(
        spark, load(spark, folder, "client_accounts").count()
    )
    return csv.write_csv(
        clients, get_job_lake(spark, root).path("generated/clients.csv")
    )


def generate_purchases(
    spark: SparkSession, folder: str, root: str | None = None
) -> DataFrame:
    """Write one synthetic purchase per input purchase to CSV, and return the rows read back."""
    n_purchases = load(spark, folder, "purchases").count()
    purchases = generators.generate_purchases(
        load(spark, folder, "client_accounts"), n_purchases
    )
    return csv.write_csv(
        purchases, get_job_lake(spark, root).path("generated/purchases.csv")
    )


def _restore_delivery_folder(
    spark: SparkSession, folder: str, dataset: str | None = None
) -> str:
    lines = load(spark, folder, "source_lines")
    return restore_delivery(
        lines if dataset is None else lines.filter(col("dataset") == dataset)
    )
