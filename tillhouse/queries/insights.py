"""Sales trend and client behaviour queries over the silver tables."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.analytics import clients, estimates, sales
from tillhouse.queries.inputs import AS_OF, load, load_client_summary, load_silver
from tillhouse.sources.scratch import materialize


def sales_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate sales by country, product and month, including all subtotals."""
    return sales.sales_cube(*load_silver(spark, folder))


def monthly_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Return gap-filled monthly revenue per product, with growth rates and a running total."""
    return sales.monthly_growth(load(spark, folder, "purchases"))


def product_affinity(spark: SparkSession, folder: str) -> DataFrame:
    """Compute affinity for pairs of products bought by the same clients."""
    return sales.product_affinity(load(spark, folder, "purchases"))


def signup_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    """Compute monthly retention for each sign-up month cohort."""
    return clients.signup_cohorts(*load_silver(spark, folder))


def monthly_client_flow(spark: SparkSession, folder: str) -> DataFrame:
    """Count new, retained, returning and lapsed clients per month."""
    return clients.monthly_client_flow(load(spark, folder, "purchases"))


def purchase_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return each purchase with the client's running total and days since their previous purchase."""
    return clients.purchase_history(load(spark, folder, "purchases"))


def revenue_concentration(spark: SparkSession, folder: str) -> DataFrame:
    """Rank all clients by spend and compute their cumulative share of revenue."""
    spend_df = load_client_summary(spark, folder).select("client_id", "total_achats")
    return clients.revenue_concentration(materialize(spend_df))


def rfm_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each active client from 1 to 5 on recency, frequency and monetary value (RFM)."""
    return clients.rfm_scores(
        materialize(clients.client_activity(load_client_summary(spark, folder), AS_OF))
    )


def active_clients_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the rolling 30-day count of distinct buyers for each day with sales."""
    return estimates.active_clients(load(spark, folder, "purchases"))


def spend_percentiles_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Compute approximate percentiles of client spend per country."""
    return estimates.spend_percentiles(load_client_summary(spark, folder))
