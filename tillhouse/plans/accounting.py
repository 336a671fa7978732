"""Per-file and per-table reconciliation reports for a refresh."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from tillhouse.errors import IncompleteTableError
from tillhouse.functions.money import (
    TOTAL_TYPE,
    exact_amount,
    to_decimal_total,
    round_to_cents,
)
from tillhouse.functions.values import read_amount
from tillhouse.plans import bronze, publish, quarantine, silver
from tillhouse.plans.refresh import get_unfinished_as_of
from tillhouse.schemas import DATASET_COLUMNS, SEQ
from tillhouse.sources.csv import CORRUPT_RECORD_COLUMN
from tillhouse.sources.lake import Lake
from tillhouse.sources.target import Target


def store_quarantine(lake: Lake) -> None:
    """Write the records rejected by the last refresh. It must have finished, or bronze might be ahead of silver."""
    if get_unfinished_as_of(lake):
        raise IncompleteTableError(f"the last refresh of {lake.root} has not finished")
    quarantine.build_quarantine(
        lake, bronze.raw_records(lake, "clients"), bronze.raw_records(lake, "purchases")
    )


def build_file_report(lake: Lake) -> DataFrame:
    """Report the total, corrupt, rejected and kept line counts and the kept revenue per client and purchase file.

    Kept totals are each file's totals minus its quarantined totals, which avoids a row-level join.
    """
    store_quarantine(lake)

    def build_dataset_report(dataset: str) -> DataFrame:
        amount = F.sum(_raw_amount(dataset)).cast(TOTAL_TYPE)
        ingested = bronze.records(lake, dataset).groupBy("file_id")
        ingested = ingested.agg(
            count("*").alias("n_read"),
            count(CORRUPT_RECORD_COLUMN).alias("n_corrupt"),
            amount.alias("read_ca"),
        )
        rejected = quarantine.read(lake, dataset).groupBy(
            col(SEQ)["file_id"].alias("file_id")
        )
        rejected = rejected.agg(
            count("*").alias("n_rejected"), amount.alias("rejected_ca")
        )
        files = bronze.files(lake).filter(col("dataset") == dataset)
        return (
            files.join(ingested, "file_id", "left")
            .join(rejected, "file_id", "left")
            .fillna(0)
        )

    return reduce(DataFrame.union, map(build_dataset_report, DATASET_COLUMNS)).select(
        "dataset",
        "file_name",
        "n_lines",
        "n_corrupt",
        "n_rejected",
        (col("n_read") - col("n_corrupt") - col("n_rejected")).alias("n_kept"),
        round_to_cents(col("read_ca") - col("rejected_ca")).alias("kept_ca"),
    )


def build_table_report(lake: Lake, target: Target) -> DataFrame:
    """Report the row count (`n_rows`) and revenue (`total_ca`) of each bronze, silver and serving table."""
    tables = {
        f"bronze_{name}": (bronze.records(lake, name), _raw_amount(name))
        for name in DATASET_COLUMNS
    }
    tables["silver_clients"] = silver.clients(lake).read(), lit(0)
    tables["silver_purchases"] = silver.purchases(lake).read(), exact_amount(
        col("amount")
    )
    for collection in publish.COLLECTIONS:
        revenue = to_decimal_total(col(collection.table.figures[0]))
        tables[collection.name] = target.read(lake.spark, collection.name), revenue
    reports = [
        df.agg(lit(name), count("*"), round_to_cents(F.sum(amount)))
        for name, (df, amount) in tables.items()
    ]
    return reduce(DataFrame.union, reports).toDF("table_name", "n_rows", "total_ca")


def _raw_amount(dataset: str) -> Column:
    return (
        exact_amount(read_amount(col("amount")))
        if "amount" in DATASET_COLUMNS[dataset]
        else lit(0)
    )
