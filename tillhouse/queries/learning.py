"""Machine learning jobs trained on the silver tables. Predictions include actual outcomes after the cutoff."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillhouse.analytics.clients import client_activity
from tillhouse.functions.dates import timestamp_ntz_literal
from tillhouse.models import (
    anomalies,
    forecast,
    recommendations,
    repeat_purchase,
    segments,
)
from tillhouse.operators.joins import lookup_join
from tillhouse.queries.inputs import AS_OF, load, load_client_summary, load_silver
from tillhouse.sources.scratch import materialize

CLIENT_CUTOFF = datetime(2024, 7, 1)
FORECAST_CUTOFF = datetime(2024, 10, 1)


def client_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster active clients into five segments."""
    activity_df = client_activity(load_client_summary(spark, folder), AS_OF)
    features_df = activity_df.select(
        "client_id", "total_achats", "nb_achats", "recency_days"
    )
    return segments.segment_clients(materialize(features_df))


def repeat_purchase_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each client's six-month repeat purchase probability as of mid-year, with the actual outcome."""
    return repeat_purchase.repeat_purchase_scores(
        *load_silver(spark, folder), CLIENT_CUTOFF
    )


def product_revenue_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Return forecast and actual revenue per product for the last three months of the year."""
    return forecast.forecast_revenue(load(spark, folder, "purchases"), FORECAST_CUTOFF)


def product_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    """Recommend five new products to each known client as of mid-year and flag those they later bought."""
    clients_df, purchases_df = load_silver(spark, folder)
    is_before_cutoff = col("date_purchase") < timestamp_ntz_literal(CLIENT_CUTOFF)
    client_ids_df = clients_df.select("client_id")
    train_df = lookup_join(
        purchases_df.filter(is_before_cutoff),
        client_ids_df,
        ["client_id"],
        "left_semi",
        spread_by="purchase_id",
    )
    return recommendations.mark_hits(
        recommendations.recommend_products(train_df),
        purchases_df.filter(~is_before_cutoff),
    )


def purchase_anomaly_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Compute an anomaly score for each delivery's amount using a model fitted on the silver purchases."""
    clients_df, purchases_df = load_silver(spark, folder)
    deliveries_df = load(spark, folder, "purchase_deliveries")
    return anomalies.score_deliveries(
        anomalies.AmountModel.fit(purchases_df), deliveries_df, clients_df, AS_OF
    )
