"""Search, lookup and dashboard queries served from the gold tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillhouse.analytics import dashboard, serving
from tillhouse.operators.joins import measured
from tillhouse.queries.inputs import (
    load,
    load_client_summary,
    load_monthly_sales,
    load_product_stats,
)
from tillhouse.sources.scratch import materialize

# Minimum total spend for a client to appear in the detail table.
DETAIL_MIN_SPEND = 1000


def search_clients(spark: SparkSession, folder: str) -> DataFrame:
    """Return one page of matching clients for each logged search."""
    summary_df = materialize(load_client_summary(spark, folder))
    return serving.answer_searches(summary_df, load(spark, folder, "client_searches"))


def paginate_clients(spark: SparkSession, folder: str) -> DataFrame:
    """Paginate the full client list with a page size of 100."""
    clients_df = load_client_summary(spark, folder).select(
        "client_id", "name", "country", "total_achats"
    )
    return serving.paginate(materialize(clients_df), "client_id")


def client_by_id(spark: SparkSession, folder: str) -> DataFrame:
    """Return the result of each logged client lookup."""
    return serving.answer_lookups(
        load_client_summary(spark, folder),
        "client_id",
        _load_lookup_requests(spark, folder, "client"),
    )


def product_by_name(spark: SparkSession, folder: str) -> DataFrame:
    """Return the result of each logged product lookup."""
    product_stats_df = measured(load_product_stats(spark, folder))
    return serving.answer_lookups(
        product_stats_df, "product", _load_lookup_requests(spark, folder, "product")
    )


def sales_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Return the result of each logged monthly sales lookup."""
    monthly_sales_df = measured(load_monthly_sales(spark, folder))
    return serving.answer_lookups(
        monthly_sales_df, "mois", _load_lookup_requests(spark, folder, "month")
    )


def list_products(spark: SparkSession, folder: str) -> DataFrame:
    """List all products with their metrics, sorted by revenue descending."""
    return serving.list_products(load_product_stats(spark, folder))


def list_months(spark: SparkSession, folder: str) -> DataFrame:
    """List all months with their metrics in chronological order."""
    return serving.list_months(load_monthly_sales(spark, folder))


def country_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Return client count, revenue, average revenue per client and average order value by country."""
    return dashboard.country_stats(load_client_summary(spark, folder))


def sales_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return total revenue, purchase count, the mean of monthly average order values and month count."""
    return dashboard.sales_summary(load_monthly_sales(spark, folder))


def top_clients(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 10 clients by total spend."""
    return dashboard.top_clients(load_client_summary(spark, folder))


def top_clients_per_country(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 10 clients by total spend in each country."""
    spend_df = load_client_summary(spark, folder).select(
        "country", "client_id", "name", "total_achats"
    )
    return dashboard.top_clients_per_country(materialize(spend_df))


def top_countries(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 10 countries by revenue."""
    return dashboard.top_countries(load_client_summary(spark, folder))


def client_details(spark: SparkSession, folder: str) -> DataFrame:
    """Return display-formatted details for clients in any country with a total spend of at least 1,000."""
    return dashboard.client_details(
        load_client_summary(spark, folder), min_ca=DETAIL_MIN_SPEND
    )


def report_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Return the country, month and product reports in long format, one row per cell."""
    return dashboard.report_tables(
        load_client_summary(spark, folder),
        load_monthly_sales(spark, folder),
        load_product_stats(spark, folder),
    )


def client_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Return the dashboard's client KPIs."""
    return dashboard.client_kpis(load_client_summary(spark, folder))


def product_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Return the dashboard's product KPIs."""
    return dashboard.product_kpis(load_product_stats(spark, folder))


def spend_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Count clients in 30 equal-width bins of total spend."""
    return dashboard.spend_histogram(
        materialize(load_client_summary(spark, folder).select("total_achats"))
    )


def country_share(spark: SparkSession, folder: str) -> DataFrame:
    """Return each country's client count and share of all clients."""
    return dashboard.country_share(load(spark, folder, "client_accounts"))


def product_share(spark: SparkSession, folder: str) -> DataFrame:
    """Return each product's revenue and share of total revenue."""
    return dashboard.product_share(load_product_stats(spark, folder))


def distinct_countries(spark: SparkSession, folder: str) -> DataFrame:
    """Return the distinct countries available as client filter options."""
    return dashboard.distinct_countries(load(spark, folder, "client_accounts"))


def products_by_price(spark: SparkSession, folder: str) -> DataFrame:
    """Rank all products by average price, highest first."""
    return dashboard.products_by_price(load_product_stats(spark, folder))


def _load_lookup_requests(spark: SparkSession, folder: str, route: str) -> DataFrame:
    return load(spark, folder, "lookup_requests").filter(col("route") == route)
