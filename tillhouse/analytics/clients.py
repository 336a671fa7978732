"""Client analytics: purchase history, cohorts, retention, RFM scores and revenue concentration."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    collect_set,
    count,
    count_if,
    explode,
    get,
    lit,
    posexplode,
    sequence,
    sort_array,
)

from tillhouse.analytics.dashboard import spend_sort_order
from tillhouse.functions.dates import (
    days_between,
    timestamp_ntz_literal,
    month_index,
    month_label,
)
from tillhouse.functions.money import (
    exact_amount,
    to_decimal_total,
    safe_divide,
    round_to_cents,
)
from tillhouse.operators.ordered import (
    group_sum,
    ordered_window,
    monotonic_lag,
    row_number,
    running_sum,
)
from tillhouse.operators.quantiles import rank_values, value_at_rank
from tillhouse.plans.gold import purchase_month, aggregate_sales
from tillhouse.sources.scratch import materialize

SCORE_LEVELS = 5


def purchase_history(purchases: DataFrame) -> DataFrame:
    """Add a per-client sequence number, running total and days since the last purchase to materialized purchases."""
    projected = purchases.select("purchase_id", "client_id", "date_purchase", "amount")
    history = ordered_window(
        projected,
        partition_by=["client_id"],
        order_by=["date_purchase", "purchase_id"],
        purchase_no=row_number(),
        spent=running_sum(exact_amount(col("amount"))),
        previous_date=monotonic_lag(col("date_purchase")),
    )
    return history.select(
        *projected.columns,
        "purchase_no",
        round_to_cents(col("spent")).alias("running_total"),
        days_between(col("previous_date"), col("date_purchase")).alias(
            "days_since_previous"
        ),
    )


def revenue_concentration(summary: DataFrame) -> DataFrame:
    """Rank all clients in a materialized summary by spend, with cumulative revenue and revenue share."""
    spend = to_decimal_total(col("total_achats"))
    ranking = ordered_window(
        summary.select("client_id", "total_achats"),
        order_by=spend_sort_order(),
        rank_no=row_number(),
        so_far=running_sum(spend),
        whole=group_sum(spend),
    )
    return ranking.select(
        "client_id",
        "rank_no",
        "total_achats",
        round_to_cents(col("so_far")).alias("cumulative_ca"),
        safe_divide(col("so_far"), col("whole")).alias("cumulative_share"),
    )


def client_activity(summary: DataFrame, as_of: datetime) -> DataFrame:
    """Return recency in days, purchase count and total spend for each client with at least one purchase."""
    recency = days_between(col("dernier_achat"), timestamp_ntz_literal(as_of)).alias(
        "recency_days"
    )
    return summary.filter(col("nb_achats") > 0).select(
        "client_id", recency, "nb_achats", "total_achats"
    )


def rfm_scores(activity: DataFrame) -> DataFrame:
    """Add RFM scores from 1 to 5 to materialized `client_activity` output.

    Each score is 1 + floor(5 * share of clients who are strictly worse), so a client gains a point for each
    quintile threshold exceeded. Twelve exact order statistics determine every score, which avoids sorting the clients.
    """
    metrics = {
        "r_score": -col("recency_days"),
        "f_score": col("nb_achats"),
        "m_score": col("total_achats"),
    }
    metrics = {name: metric.cast("double") for name, metric in metrics.items()}
    values = activity.select(
        posexplode(array(*metrics.values())).alias("measure", "merit")
    )
    quintiles = [
        value_at_rank(ceil(col("n") * level / SCORE_LEVELS))
        for level in range(1, SCORE_LEVELS)
    ]
    thresholds = dict(
        rank_values(values, "merit", ["measure"])
        .groupBy("measure")
        .agg(array(*quintiles))
        .collect()
    )
    scores = {
        name: sum(
            (
                (metric > threshold).cast("int")
                for threshold in thresholds.get(metric_index, ())
            ),
            lit(1),
        )
        for metric_index, (name, metric) in enumerate(metrics.items())
    }
    return activity.withColumns(scores)


def signup_cohorts(clients: DataFrame, purchases: DataFrame) -> DataFrame:
    """Compute active clients, revenue and retention by sign-up month and months since sign-up."""
    client_cohorts = clients.select(
        "client_id", month_index(col("date_inscription")).alias("cohort")
    )
    cohort_sizes = client_cohorts.groupBy("cohort").agg(count("*").alias("cohort_size"))
    cohort_activity = (
        aggregate_sales(purchases, "client_id", purchase_month())
        .join(client_cohorts, "client_id")
        .filter(col("month") >= col("cohort"))
        .groupBy("cohort", (col("month") - col("cohort")).alias("months_since"))
        .agg(
            count("*").alias("clients_actifs"),
            round_to_cents(F.sum("total")).alias("chiffre_affaires"),
        )
    )
    return cohort_activity.join(cohort_sizes, "cohort").select(
        month_label(col("cohort")).alias("cohort"),
        "months_since",
        "cohort_size",
        "clients_actifs",
        "chiffre_affaires",
        safe_divide(col("clients_actifs"), col("cohort_size")).alias("retention"),
    )


def monthly_client_flow(purchases: DataFrame) -> DataFrame:
    """Count each calendar month's new, retained and returning buyers, and the previous month's buyers who lapsed."""
    month, gap = col("month"), col("gap")
    # collect_set is bounded by the number of calendar months, regardless of a client's purchase count.
    client_months = purchases.groupBy("client_id").agg(
        sort_array(collect_set(purchase_month())).alias("months")
    )
    active_months = client_months.select(
        "months", posexplode("months").alias("place", "month")
    )
    counts = materialize(
        active_months.withColumn("gap", month - get("months", col("place") - 1))
        .groupBy("month")
        .agg(
            count("*").alias("clients_actifs"),
            count_if(gap.isNull()).alias("nb_new"),
            count_if(gap == 1).alias("nb_retained"),
            count_if(gap > 1).alias("nb_returning"),
        )
    )
    month_range = counts.agg(sequence(F.min(month), F.max(month)).alias("months"))
    calendar = month_range.select(explode("months").alias("month"))
    previous_counts = counts.select(
        (month + 1).alias("month"), col("clients_actifs").alias("active_before")
    )
    flow = (
        calendar.join(counts, "month", "left")
        .join(previous_counts, "month", "left")
        .fillna(0)
    )
    lapsed = col("active_before") - col("nb_retained")
    return flow.select(
        month_label(month).alias("mois"), *counts.columns[1:], lapsed.alias("nb_lapsed")
    )
