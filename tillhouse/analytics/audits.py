"""Data quality audits of the records that cleaning removes and the anomalies it does not catch."""

from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    inline,
    lit,
    struct,
    when,
)

from tillhouse.concurrency import run_concurrently
from tillhouse.functions.columns import with_pushdown_barrier
from tillhouse.functions.dates import days_between, timestamp_ntz_literal, month_label
from tillhouse.functions.money import sum_amounts, round_to_cents
from tillhouse.functions.text import normalize_email, null_if_missing
from tillhouse.functions.values import read_amount, read_id
from tillhouse.operators import outliers, rules
from tillhouse.operators.dedup import (
    keep_first,
    find_duplicate_rows,
    find_duplicate_keys,
)
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.quantiles import count_values, rank_value_counts
from tillhouse.plans import cleaning, gold
from tillhouse.schemas import LANDED_AT, SEQ
from tillhouse.sources.scratch import materialize

KEPT_OUTCOME = "kept"


def key_violations(raw_clients: DataFrame, raw_purchases: DataFrame) -> DataFrame:
    """Find duplicate ids and emails in the raw records, using the same normalization as cleaning."""

    def find_violations(
        raw_df: DataFrame, dataset: str, key_column: str, key_expr: Column
    ) -> DataFrame:
        keyed = with_pushdown_barrier(
            raw_df.select(SEQ, key_expr.alias("key")), "key"
        ).filter(col("key").isNotNull())
        return find_duplicate_keys(keyed, ["key"], SEQ).select(
            lit(dataset).alias("dataset"),
            lit(key_column).alias("key_column"),
            col("key").cast("string").alias("key_value"),
            "n_rows",
            col("first").alias("first_seq"),
        )

    return (
        find_violations(raw_clients, "clients", "client_id", read_id(col("client_id")))
        .union(
            find_violations(
                raw_clients,
                "clients",
                "email",
                normalize_email(null_if_missing(col("email"))),
            )
        )
        .union(
            find_violations(
                raw_purchases, "purchases", "purchase_id", read_id(col("purchase_id"))
            )
        )
    )


def duplicate_client_trace(raw_clients: DataFrame, as_of: datetime) -> DataFrame:
    """Return each duplicate client record with the deduplication pass that dropped it and the record kept instead."""
    valid = materialize(
        rules.accepted(cleaning.validate_clients(raw_clients, as_of)).select(
            SEQ, "client_id", "email"
        )
    )
    deduped_by_id = materialize(keep_first(valid, "client_id", SEQ))
    deduped_by_email = materialize(keep_first(deduped_by_id, "email", SEQ)).withColumn(
        "in_silver", lit(True)
    )

    def trace_duplicates(
        records: DataFrame, survivors: DataFrame, key: str
    ) -> DataFrame:
        survivors = survivors.select(
            key,
            col(SEQ).alias("winner_seq"),
            col("client_id").alias("winner_client_id"),
            col("in_silver").isNotNull().alias("winner_in_silver"),
        )
        duplicates = lookup_join(records, survivors, [key], spread_by=SEQ).filter(
            col(SEQ) != col("winner_seq")
        )
        return duplicates.select(
            *valid.columns, lit(key).alias("removed_by"), *survivors.columns[1:]
        )

    id_survivors = deduped_by_id.join(
        deduped_by_email.select("client_id", "in_silver"), "client_id", "left"
    )
    return trace_duplicates(valid, id_survivors, "client_id").union(
        trace_duplicates(deduped_by_id, deduped_by_email, "email")
    )


def orphan_purchases(
    raw_clients: DataFrame, raw_purchases: DataFrame, as_of: datetime
) -> DataFrame:
    """Aggregate orphan purchases by missing client, labelling each client as `rejected` or `never_seen`."""
    clients = cleaning.clean_clients(raw_clients, as_of)
    valid = rules.accepted(cleaning.validate_purchases(raw_purchases, as_of))
    orphans = lookup_join(
        valid,
        clients.rows().select("client_id"),
        ["client_id"],
        "left_anti",
        spread_by=SEQ,
    )
    orphan_totals = orphans.groupBy("client_id").agg(
        count("*").alias("n_rows"),
        count_distinct("purchase_id").alias("n_purchases"),
        round_to_cents(sum_amounts()).alias("lost_amount"),
    )
    seen_clients = clients.tagged.groupBy("client_id").agg(
        lit("rejected").alias("cause")
    )
    cause = coalesce("cause", lit("never_seen")).alias("cause")
    return orphan_totals.join(seen_clients, "client_id", "left").select(
        "client_id", cause, *orphan_totals.columns[1:]
    )


def revenue_reconciliation(purchases: cleaning.Cleaning) -> DataFrame:
    """Count raw records and sum their parseable amounts by month and cleaning outcome."""
    kept_totals = gold.aggregate_monthly_sales(purchases.rows())
    # Count all records that passed the other rules as duplicates, then reclassify the kept ones with offsetting rows.
    reason = coalesce(rules.REASON_COLUMN, lit(rules.DUPLICATES))
    raw_totals = gold.aggregate_sales(
        purchases.tagged, gold.purchase_month(), reason.alias("outcome")
    )
    adjustments = [
        struct(
            lit(outcome).alias("outcome"),
            *[(col(name) * sign).alias(name) for name in ("total", "n")],
        )
        for outcome, sign in ((KEPT_OUTCOME, 1), (rules.DUPLICATES, -1))
    ]
    totals = gold.merge_totals(
        raw_totals.unionByName(
            kept_totals.select("month", inline(array(*adjustments)))
        ),
        ["month", "outcome"],
    )
    return totals.filter(col("n") > 0).select(
        coalesce(month_label(col("month")), lit("unknown")).alias("mois"),
        "outcome",
        col("n").alias("n_rows"),
        round_to_cents(col("total")).alias("total_amount"),
    )


def monthly_restatement(
    raw_clients: DataFrame,
    raw_purchases: DataFrame,
    previous_as_of: datetime,
    as_of: datetime,
) -> DataFrame:
    """Compare a refresh's monthly sales with those of an earlier refresh over only the data landed by then.

    Months can change because of late-arriving records, and because each refresh has its own clients and outlier bounds.
    """

    def compute_sales(
        prefix: str, row_filter: Column, refresh_as_of: datetime
    ) -> DataFrame:
        clients = cleaning.clean_clients(
            raw_clients.filter(row_filter), refresh_as_of
        ).rows()
        unused_columns = ["client_id", "product"]
        purchases = cleaning.clean_purchases(
            raw_purchases.filter(row_filter),
            clients,
            refresh_as_of,
            omit=unused_columns,
        ).rows()
        totals = gold.aggregate_monthly_sales(purchases)
        return totals.select(
            "month",
            F.round("total", 2).alias(f"{prefix}_ca"),
            col("n").alias(f"{prefix}_nb"),
        )

    had_landed = col(LANDED_AT) < timestamp_ntz_literal(previous_as_of)
    refreshes = [
        partial(compute_sales, "old", had_landed, previous_as_of),
        partial(compute_sales, "new", lit(True), as_of),
    ]
    old, new = run_concurrently(raw_purchases.sparkSession, refreshes)
    old_ca, new_ca, old_nb, new_nb = (
        coalesce(name, lit(0)) for name in ("old_ca", "new_ca", "old_nb", "new_nb")
    )
    status = (
        when(old_nb == 0, "added")
        .when(new_nb == 0, "removed")
        .when((old_ca == new_ca) & (old_nb == new_nb), "unchanged")
        .otherwise("restated")
    )
    return old.join(new, "month", "full").select(
        month_label(col("month")).alias("mois"),
        round_to_cents(old_ca).alias("old_ca"),
        round_to_cents(new_ca).alias("new_ca"),
        round_to_cents(new_ca - old_ca).alias("delta_ca"),
        old_nb.alias("old_nb"),
        new_nb.alias("new_nb"),
        status.alias("status"),
    )


def filter_positive_amounts(raw_purchases: DataFrame) -> DataFrame:
    """Return raw purchases with a valid positive amount, with the amount parsed and the product cleaned."""
    typed = cleaning.clean_products(
        rules.convert(raw_purchases, {"amount": read_amount})
    )
    return rules.accepted(rules.require_positive(typed, "amount"))


def outlier_report(purchases: DataFrame) -> DataFrame:
    """Return one row with the number of amounts, their exact quartiles and outlier bounds, and the outlier count."""
    counts = count_values(purchases, "amount")
    bounds = outliers.exact_bounds(rank_value_counts(counts)).first()
    is_outlier = ~col("value").between(lit(bounds.lower_bound), lit(bounds.upper_bound))
    return counts.filter(is_outlier).agg(
        lit(bounds.n).cast("long").alias("n_amounts"),
        *[
            lit(bounds[name]).cast("double").alias(name)
            for name in outliers.BOUND_COLUMNS
        ],
        coalesce(F.sum("copies"), lit(0)).alias("n_outliers"),
    )


def purchases_before_signup(clients: DataFrame, purchases: DataFrame) -> DataFrame:
    """Find purchases dated before the client's sign-up, with the difference in calendar days."""
    purchase_date = col("date_purchase")
    signup_date = col("date_inscription")
    joined = lookup_join(
        purchases,
        clients.select("client_id", signup_date),
        ["client_id"],
        spread_by="purchase_id",
    )
    return joined.filter(purchase_date < signup_date).select(
        "purchase_id",
        "client_id",
        purchase_date,
        "amount",
        signup_date,
        days_between(purchase_date, signup_date).alias("days_early"),
    )


def double_charges(purchases: DataFrame) -> DataFrame:
    """Find purchases with the same client, day, amount and product as a purchase with a lower id."""
    key_columns = ["client_id", "purchase_day", "amount", "product"]
    with_day = purchases.withColumn("purchase_day", col("date_purchase").cast("date"))
    return find_duplicate_rows(with_day, key_columns, "purchase_id").select(
        "purchase_id",
        col("first").alias("original_id"),
        *key_columns,
        col("n_rows").alias("group_size"),
    )
