"""Ingest new deliveries and corrected records without a full refresh.

New rows are appended to the silver tables in batches. The gold tables checkpoint the last batches they processed
and upsert only the rows affected by later ones, so each step can be safely interrupted and rerun. A full refresh
rebuilds from the source files, so it retains only the data present in those files at that time.
"""

from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, when

from tillhouse.concurrency import run_concurrently
from tillhouse.operators import rules
from tillhouse.operators.dedup import keep_first
from tillhouse.plans import gold, publish, quarantine, silver
from tillhouse.plans.cleaning import screen_deliveries
from tillhouse.schemas import PURCHASE_COLUMNS
from tillhouse.sources.batch_log import BatchLog
from tillhouse.sources.lake import Lake
from tillhouse.sources.scratch import materialize, scratch_scope
from tillhouse.sources.target import Target

REJECTED_DELIVERIES_PATH = "quarantine/deliveries"


def bootstrap_silver(lake: Lake, clients: DataFrame, purchases: DataFrame) -> None:
    """Initialize the silver layer from already cleaned data. Existing silver tables are left unchanged."""
    tables = ((silver.clients(lake), clients), (silver.purchases(lake), purchases))
    run_concurrently(
        lake.spark,
        [partial(table.replace, df) for table, df in tables if not table.exists()],
    )


def rejected_deliveries(lake: Lake) -> BatchLog:
    """Return the log of invalid deliveries and their `reason`, with one batch per merge attempt."""
    return BatchLog(lake.spark, lake.path(REJECTED_DELIVERIES_PATH))


def merge_deliveries(lake: Lake, deliveries: DataFrame, as_of: datetime) -> int:
    """Insert the first valid delivery of each purchase not yet in silver, and return the new batch number.

    Existing rows are never updated. Invalid deliveries are quarantined and do not block a later valid one.
    """
    validate = partial(
        screen_deliveries, clients=silver.clients(lake).read(), as_of=as_of
    )
    with scratch_scope(lake.spark):
        valid, invalid = rules.split_valid_and_rejected(deliveries.distinct(), validate)
        rejection_log = rejected_deliveries(lake)
        rejection_log.append(rejection_log.last_batch() + 1, invalid)
        deduplicated = materialize(
            keep_first(valid, "purchase_id", "delivery_id").select(*PURCHASE_COLUMNS)
        )
        return silver.purchases(lake).add_new(deduplicated)


def apply_deliveries(
    lake: Lake, deliveries: DataFrame, as_of: datetime, target: Target | None = None
) -> int:
    """Merge deliveries into silver, update gold, publish the served collections and return the batch number."""
    batch_no = merge_deliveries(lake, deliveries, as_of)
    gold.catch_up(lake)
    publish.publish(lake, target or publish.default_target(lake))
    return batch_no


def apply_corrections(
    lake: Lake, client_corrections: DataFrame, purchase_corrections: DataFrame
) -> DataFrame:
    """Reprocess corrected records into silver with `quarantine.resubmit`, then update gold.

    Returns each inserted or updated gold row: `table_name`, `row_key`, and its old and new purchase count and
    revenue. The old values are null for inserted rows.
    """
    snapshots = [table.read(lake) for table in gold.TABLES]
    quarantine.resubmit(lake, client_corrections, purchase_corrections)
    gold.catch_up(lake)

    def diff_table(table: gold.GoldTable, old_df: DataFrame) -> DataFrame:
        revenue_column, _, count_column = table.figures
        old_df, new_df = (
            df.select(
                table.key,
                col(count_column).alias(f"{prefix}_nb"),
                col(revenue_column).alias(f"{prefix}_ca"),
            )
            for prefix, df in (("old", old_df), ("new", table.read(lake)))
        )
        changed = new_df.join(old_df, table.key, "left").filter(
            ~col("new_nb").eqNullSafe(col("old_nb"))
        )
        id_columns = lit(table.name).alias("table_name"), col(table.key).cast(
            "string"
        ).alias("row_key")
        return changed.select(*id_columns, "old_nb", "new_nb", "old_ca", "new_ca")

    return materialize(reduce(DataFrame.union, map(diff_table, gold.TABLES, snapshots)))


def get_client_changes(lake: Lake, batch_no: int) -> DataFrame:
    """Return the stored client summary, with `updated` true for clients whose latest purchase batch is `batch_no`."""
    return gold.CLIENT_SUMMARY.read(lake, last_batch="updated").withColumn(
        "updated", col("updated") == batch_no
    )


def get_monthly_changes(lake: Lake, batch_no: int) -> DataFrame:
    """Return the stored monthly sales, with each month's added purchase count and status from `batch_no` onward."""
    added_totals = gold.MONTHLY_SALES.totals_of(
        silver.purchases(lake).batches().read(after=batch_no - 1)
    )
    nb_added = coalesce("n", lit(0))
    monthly_sales = gold.MONTHLY_SALES.read(lake)
    status = (
        when(nb_added == 0, "unchanged")
        .when(nb_added == col("nb_achats"), "inserted")
        .otherwise("updated")
    )
    joined = monthly_sales.join(added_totals, "mois", "left")
    return joined.select(
        *monthly_sales.columns, nb_added.alias("nb_added"), status.alias("status")
    )


def read_served_rows(lake: Lake, target: Target) -> DataFrame:
    """Return the metrics of every served row, with `last_run`: the last batch that added a purchase to it, or 0."""

    def read_collection(collection: publish.Collection) -> DataFrame:
        table = collection.table
        served = target.read(lake.spark, collection.name).select(
            table.key, *table.figures
        )
        last_runs = table.read(lake, last_batch="last_run").select(
            table.key, col("last_run").cast("int")
        )
        df = served.join(last_runs, table.key).toDF(
            "row_key", "total_ca", "mean_amount", "n_purchases", "last_run"
        )
        df = df.withColumn("row_key", col("row_key").cast("string"))
        return df.select(lit(collection.name).alias("collection_name"), "*")

    return reduce(DataFrame.union, map(read_collection, publish.COLLECTIONS))
