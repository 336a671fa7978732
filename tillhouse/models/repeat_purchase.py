"""Predict each client's repeat-purchase probability with logistic regression on their purchase history.

Training features are computed as of one period before the cutoff, and the label is whether the client bought
during that period. To prevent leakage, features and training labels use only data from before the cutoff.
"""

from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_if,
    exp,
    lit,
    log1p,
    make_ym_interval,
    struct,
    when,
)

from tillhouse.functions.dates import days_between, timestamp_ntz_literal
from tillhouse.sources.scratch import materialize

RECENT_DAYS = (90, 365)

# Floating-point sums vary slightly with partitioning. Round the weights to keep scores reproducible.
_WEIGHT_DIGITS = 5


def repeat_purchase_scores(
    clients: DataFrame, purchases: DataFrame, cutoff: datetime, months: int = 6
) -> DataFrame:
    """Return the repeat-purchase `score` and outcome over the next `months` for clients who bought before `cutoff`."""
    period = make_ym_interval(months=lit(months))
    cutoff_ts = timestamp_ntz_literal(cutoff)
    histories = purchases.groupBy("client_id").agg(
        _aggregate_history(cutoff_ts - period, cutoff_ts).alias("earlier"),
        _aggregate_history(cutoff_ts, cutoff_ts + period).alias("current"),
    )
    eligible_clients = materialize(
        histories.filter(col("current.n") > 0).join(clients, "client_id", "left_semi")
    )
    examples = eligible_clients.select("earlier.*").filter(col("n") > 0)
    score = _fit(examples)
    return eligible_clients.select("client_id", "current.*").select(
        "client_id", col("n").alias("nb_achats"), "bought_again", score.alias("score")
    )


def _aggregate_history(cutoff: Column, end: Column) -> Column:
    """Aggregate a client's purchase history before `cutoff`, and whether they bought in [`cutoff`, `end`)."""
    purchase_date = col("date_purchase")
    age_days = when(purchase_date < cutoff, days_between(purchase_date, cutoff))
    return struct(
        count(age_days).alias("n"),
        F.min(age_days).alias("recency"),
        F.max(age_days).alias("tenure"),
        *[count_if(age_days <= days).alias(f"last_{days}") for days in RECENT_DAYS],
        bool_or((purchase_date >= cutoff) & (purchase_date < end)).alias(
            "bought_again"
        ),
    )


def _features() -> list[Column]:
    n = col("n")
    recency = col("recency")
    tenure = col("tenure")
    # Expected number of purchases since the last one, at the client's historical purchase rate.
    missed_purchases = recency * n / (tenure - recency + 90)
    raw_features = [
        n,
        recency,
        tenure,
        missed_purchases,
        *[col(f"last_{days}") for days in RECENT_DAYS],
    ]
    return [log1p(feature) for feature in raw_features]


def _fit(examples: DataFrame) -> Column:
    """Fit the model and return its probability expression, or the smoothed base rate if either class is missing."""
    n_total, n_positive = examples.agg(count("*"), count_if("bought_again")).first()
    if n_positive in (0, n_total):
        return lit((n_positive + 1) / (n_total + 2))
    features = _features()
    training_df = examples.select(
        array_to_vector(array(*features)).alias("features"),
        col("bought_again").cast("double").alias("label"),
    )
    model = LogisticRegression(regParam=0.002, maxIter=50, tol=1e-5).fit(training_df)
    weights = model.coefficients.toArray().round(_WEIGHT_DIGITS).tolist()
    intercept = round(model.intercept, _WEIGHT_DIGITS)
    log_odds = (
        sum(feature * weight for feature, weight in zip(features, weights)) + intercept
    )
    return 1 / (1 + exp(-log_odds))
