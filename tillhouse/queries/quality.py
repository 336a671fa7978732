"""Data quality profiles and audits for the raw and typed tables."""

from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, inline, lit

from tillhouse.analytics import audits, estimates, identity
from tillhouse.functions.columns import with_pushdown_barrier
from tillhouse.functions.money import mean_to_cents
from tillhouse.functions.values import finite, read_id
from tillhouse.operators import outliers, profile, rules
from tillhouse.operators.dedup import keep_first_with_conflicts
from tillhouse.plans import cleaning
from tillhouse.queries.inputs import (
    AS_OF,
    load,
    load_bronze,
    load_purchase_cleaning,
    load_silver,
)
from tillhouse.schemas import LINEAGE_COLUMNS, PURCHASE_COLUMNS, SEQ

# Timestamp of the earlier refresh, used as the baseline in `monthly_restatement`.
EARLIER_REFRESH = datetime(2024, 7, 1)


def profile_table(spark: SparkSession, folder: str) -> DataFrame:
    """Return row, column, duplicate and missing value counts and the quality gate result per raw and typed table."""
    profilers = {
        "bronze_clients": profile.profile_raw_table,
        "bronze_purchases": profile.profile_raw_table,
        "purchase_deliveries": profile.profile_table,
        "client_accounts": partial(profile.profile_table, key="client_id"),
        "purchases": partial(profile.profile_table, key="purchase_id"),
    }
    profiles = {
        table: profiler(_load_data_columns(spark, folder, table))
        for table, profiler in profilers.items()
    }
    return (
        _union_dataset_reports(profiles)
        .drop("columns")
        .withColumn("passes_gate", col("duplicates") == 0)
    )


def profile_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Count missing and unparseable values in each column of the bronze tables."""
    parsers = {
        "clients": cleaning.CLIENT_PARSERS,
        "purchases": cleaning.PURCHASE_PARSERS,
    }
    return _union_dataset_reports(
        {
            dataset: profile.profile_raw_columns(
                _load_data_columns(spark, folder, f"bronze_{dataset}"), parsers[dataset]
            )
            for dataset in parsers
        }
    )


def profile_final(spark: SparkSession, folder: str) -> DataFrame:
    """Return each silver column's data type and missing value count, with its table's row and duplicate counts."""
    primary_keys = {"client_accounts": "client_id", "purchases": "purchase_id"}
    profiles = {
        table: profile.profile_table(load(spark, folder, table), key)
        for table, key in primary_keys.items()
    }
    return _union_dataset_reports(profiles).select(
        "dataset", inline("columns"), "total_rows", "duplicates"
    )


def key_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Find raw IDs and emails that would violate a uniqueness constraint."""
    return audits.key_violations(*load_bronze(spark, folder))


def dedup_first(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate deliveries by purchase ID, keeping the first and flagging it if a duplicate has different values."""
    deliveries_df = load(spark, folder, "purchase_deliveries").filter(
        col("purchase_id").isNotNull()
    )
    normalized_df = rules.convert(deliveries_df, {"amount": finite})
    deduplicated_df = keep_first_with_conflicts(
        normalized_df, "purchase_id", "delivery_id", PURCHASE_COLUMNS[1:]
    )
    return deduplicated_df.withColumnRenamed("copies", "n_deliveries")


def duplicate_client_trace(spark: SparkSession, folder: str) -> DataFrame:
    """Map each client record dropped by deduplication to the record that took precedence."""
    return audits.duplicate_client_trace(load(spark, folder, "bronze_clients"), AS_OF)


def orphan_purchases(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize purchases rejected for having no matching client, grouped by client ID."""
    return audits.orphan_purchases(*load_bronze(spark, folder), AS_OF)


def revenue_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile raw purchase counts and amounts by month and outcome (kept, or the rejection reason)."""
    return audits.revenue_reconciliation(
        load_purchase_cleaning(spark, folder, omit=["client_id", "product"])
    )


def monthly_restatement(spark: SparkSession, folder: str) -> DataFrame:
    """Compare monthly metrics between the mid-year refresh and the current refresh."""
    return audits.monthly_restatement(
        *load_bronze(spark, folder), EARLIER_REFRESH, AS_OF
    )


def purchases_before_signup(spark: SparkSession, folder: str) -> DataFrame:
    """Find purchases dated before the client signed up."""
    return audits.purchases_before_signup(*load_silver(spark, folder))


def double_charges(spark: SparkSession, folder: str) -> DataFrame:
    """Find duplicate purchases recorded under a new purchase ID."""
    return audits.double_charges(load(spark, folder, "purchases"))


def iqr_bounds(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the exact quartiles, IQR bounds and outlier count of the positive raw amounts."""
    return audits.outlier_report(_load_positive_amounts(spark, folder))


def iqr_bounds_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate quartiles and IQR bounds of the positive raw amounts per landing month and overall to monitor drift."""
    return estimates.bounds_by_landing_month(_load_positive_amounts(spark, folder))


def outliers_by_product(spark: SparkSession, folder: str) -> DataFrame:
    """Find raw purchases whose amount is outside the IQR bounds for their product."""
    outliers_df = outliers.find_outliers_by_group(
        _load_positive_amounts(spark, folder), "amount", ["product"], spread_by=SEQ
    )
    return outliers_df.select(SEQ, "product", "amount", "lower_bound", "upper_bound")


def iqr_filter_until_stable(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize each product's raw amounts after repeating the IQR filter until no outliers remain."""
    return outliers.remove_outliers_iteratively(
        _load_positive_amounts(spark, folder), "amount", ["product"]
    ).select(
        "product",
        "n_initial",
        "n_kept",
        col("passes").alias("n_rounds"),
        "lower_bound",
        "upper_bound",
        mean_to_cents(col("kept_total"), col("n_kept")).alias("prix_moyen"),
    )


def heavy_clients_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Find heavy-hitter client IDs (at least 0.2% of raw purchases), such as resellers or shared POS accounts."""
    parsed_df = rules.convert(
        load(spark, folder, "bronze_purchases"), {"client_id": read_id}
    )
    return estimates.find_heavy_hitters(
        with_pushdown_barrier(parsed_df, "client_id"), "client_id"
    )


def near_duplicate_clients(spark: SparkSession, folder: str) -> DataFrame:
    """Find pairs of clients whose emails are within an edit distance of 1."""
    return identity.find_near_duplicate_clients(load(spark, folder, "client_accounts"))


def client_identity_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group valid raw client IDs into connected components linked by shared emails."""
    validated_df = cleaning.validate_clients(
        load(spark, folder, "bronze_clients"), AS_OF
    )
    return identity.identity_groups(rules.accepted(validated_df))


def merged_client_spend(spark: SparkSession, folder: str) -> DataFrame:
    """Return total spend per client identity group, with the portion that cleaning would drop."""
    return identity.merged_client_spend(*load_bronze(spark, folder), AS_OF)


def _load_positive_amounts(spark: SparkSession, folder: str) -> DataFrame:
    return audits.filter_positive_amounts(load(spark, folder, "bronze_purchases"))


def _load_data_columns(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return load(spark, folder, table).drop(*LINEAGE_COLUMNS)


def _union_dataset_reports(reports: dict[str, DataFrame]) -> DataFrame:
    labeled_dfs = [
        report_df.select(lit(dataset).alias("dataset"), "*")
        for dataset, report_df in reports.items()
    ]
    return reduce(DataFrame.unionByName, labeled_dfs)
