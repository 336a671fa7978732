"""Jobs that clean the bronze tables into silver and report on the rejected records.

Jobs that write tables write them under `root`, if given.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, lit

from tillhouse.analytics import dashboard
from tillhouse.concurrency import run_concurrently
from tillhouse.plans import cleaning, gold, incremental, quarantine, silver
from tillhouse.plans.history import ClientHistory
from tillhouse.queries.inputs import (
    AS_OF,
    get_job_lake,
    load,
    load_bronze,
    load_purchase_cleaning,
)
from tillhouse.schemas import SEQ
from tillhouse.sources.scratch import materialize, scratch_scope


def clean_clients(
    spark: SparkSession, folder: str, root: str | None = None
) -> DataFrame:
    """Write and return the silver clients."""
    lake = get_job_lake(spark, root)
    silver.write_clients(lake, _client_cleaning(spark, folder))
    return silver.clients(lake).read()


def clean_purchases(
    spark: SparkSession, folder: str, root: str | None = None
) -> DataFrame:
    """Write and return the silver purchases."""
    lake = get_job_lake(spark, root)
    silver.write_purchases(lake, load_purchase_cleaning(spark, folder))
    return silver.purchases(lake).read()


def clean_purchases_approx(
    spark: SparkSession, folder: str, root: str | None = None
) -> DataFrame:
    """Write the silver purchases and return them with the approximate quartiles used for outlier detection."""
    lake = get_job_lake(spark, root)
    purchase_cleaning = load_purchase_cleaning(spark, folder, approximate=True)
    silver.write_purchases(lake, purchase_cleaning)
    quartiles = {
        name: lit(purchase_cleaning.bounds[name]).cast("double")
        for name in ("q1", "q3")
    }
    return silver.purchases(lake).read().withColumns(quartiles)


def silver_flow(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Profile, clean and write both datasets, including extra columns, and return their quality summary."""
    raw_clients = spark.read.parquet(f"{folder}/bronze_clients.parquet")
    raw_purchases = spark.read.parquet(f"{folder}/bronze_purchases.parquet")
    return silver.build_silver(
        get_job_lake(spark, root), raw_clients, raw_purchases, AS_OF
    )


def clients_cleaning_report(spark: SparkSession, folder: str) -> DataFrame:
    """Count the client records rejected by each cleaning rule."""
    return _client_cleaning(spark, folder).report()


def purchases_cleaning_report(spark: SparkSession, folder: str) -> DataFrame:
    """Count the purchase records rejected by each cleaning rule."""
    return load_purchase_cleaning(
        spark, folder, omit=["client_id", "date_purchase", "product"]
    ).report()


def rejected_rows(
    spark: SparkSession, folder: str, root: str | None = None
) -> DataFrame:
    """Quarantine all rejected records, and return each one's rejection reason and raw id."""
    lake, (raw_clients, raw_purchases) = get_job_lake(spark, root), load_bronze(
        spark, folder
    )
    with scratch_scope(spark):
        clients = cleaning.clean_clients(raw_clients, AS_OF).stored()
        purchases = cleaning.clean_purchases(
            raw_purchases, clients.rows(), AS_OF, omit=quarantine.UNUSED_COLUMNS
        )
        quarantine.write(
            lake,
            {
                "clients": (raw_clients, clients),
                "purchases": (raw_purchases, purchases),
            },
        )

    def read_rejected(dataset: str, id_column: str) -> DataFrame:
        rejected_df = quarantine.read(lake, dataset)
        return rejected_df.select(
            lit(dataset).alias("dataset"), SEQ, "reason", col(id_column).alias("raw_id")
        )

    return read_rejected("clients", "client_id").union(
        read_rejected("purchases", "purchase_id")
    )


def quarantine_resubmit(
    spark: SparkSession, folder: str, root: str | None = None
) -> DataFrame:
    """Build silver, quarantine and gold, reprocess the corrected records, and return the changed gold rows."""
    lake = get_job_lake(spark, root)
    raw_dfs = load_bronze(spark, folder)
    if not silver.purchases(lake).exists():
        silver.build_silver(lake, *raw_dfs, AS_OF)
    run_concurrently(
        spark,
        [
            lambda: quarantine.build_quarantine(lake, *raw_dfs),
            lambda: gold.catch_up(lake),
        ],
    )
    return incremental.apply_corrections(
        lake,
        load(spark, folder, "mended_clients"),
        load(spark, folder, "mended_purchases"),
    )


def client_history(
    spark: SparkSession, folder: str, root: str | None = None
) -> DataFrame:
    """Load the client records into the SCD Type 2 history in two successive batches, and return all versions."""
    history = ClientHistory(get_job_lake(spark, root))
    raw_df = load(spark, folder, "bronze_clients")
    is_first_batch = col(SEQ) <= lit(raw_df.agg(avg(SEQ)).first()[0])
    for batch_df in (raw_df.filter(is_first_batch), raw_df.filter(~is_first_batch)):
        history.load(batch_df, AS_OF)
    return history.read()


def top_clients_from_bronze(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten highest-spending clients, computed directly from the bronze tables."""
    clients = materialize(_client_cleaning(spark, folder).rows())
    purchases = cleaning.clean_purchases(
        load(spark, folder, "bronze_purchases"), clients, AS_OF, omit=["product"]
    )
    return dashboard.top_clients(gold.client_summary(clients, purchases.rows()))


def _client_cleaning(spark: SparkSession, folder: str) -> cleaning.Cleaning:
    return cleaning.clean_clients(load(spark, folder, "bronze_clients"), AS_OF)
