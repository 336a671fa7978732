"""KPIs and tables for the sales dashboards.

All are derived from the gold tables, where monetary values are already rounded to cents. Means of means are
unweighted, matching the business definition.
"""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    inline,
    least,
    lit,
    row_number,
    struct,
    try_divide,
    try_mod,
)

from tillhouse.analytics.serving import by_revenue, filter_clients
from tillhouse.functions import money
from tillhouse.operators.ordered import group_sum, with_rank, top
from tillhouse.schemas import ALL_LABEL

# The column headings of the three reports, in display order.
COUNTRY_LABELS = {
    "country": "Pays",
    "total_clients": "Clients",
    "total_ca": "CA Total",
    "ca_moyen": "CA Moyen",
    "panier_moyen": "Panier Moyen",
}
MONTH_LABELS = {
    "mois": "Mois",
    "chiffre_affaires": "CA",
    "panier_moyen": "Panier Moyen",
    "nb_achats": "Transactions",
}
PRODUCT_LABELS = {
    "product": "Produit",
    "chiffre_affaires": "CA",
    "prix_moyen": "Prix Moyen",
    "nb_ventes": "Ventes",
}


def spend_sort_order() -> list[Column]:
    """Return the sort keys for ranking clients: total spend descending, then client id ascending."""
    return [-col("total_achats"), col("client_id")]


def top_clients(summary: DataFrame, count: int = 10) -> DataFrame:
    """Return the top clients by total spend."""
    return top(summary, spend_sort_order(), count)


def top_clients_per_country(summary: DataFrame, count: int = 10) -> DataFrame:
    """Return each country's top clients by spend, with their `share` of its revenue.

    Spark also applies the limit before the shuffle, so a large country shuffles only `count` rows per task.
    """
    rank_no = row_number().over(
        Window.partitionBy("country").orderBy(*spend_sort_order())
    )
    top_ranked = summary.withColumn("rank_no", rank_no).filter(col("rank_no") <= count)
    revenues = summary.groupBy("country").agg(
        money.sum_totals("total_achats").alias("revenue")
    )
    share = money.safe_divide(col("total_achats"), col("revenue")).alias("share")
    return top_ranked.join(revenues, "country").select(
        "country", "rank_no", "client_id", "name", "total_achats", share
    )


def country_stats(summary: DataFrame) -> DataFrame:
    """Return each country's client count, revenue, revenue per client and mean of client average order values."""
    return with_rank(_aggregate_by_country(summary), [-col("total_ca"), "country"])


def top_countries(summary: DataFrame, count: int = 10) -> DataFrame:
    """Return the top countries by revenue."""
    totals = _aggregate_by_country(summary).select(
        "country", "total_ca", col("total_clients").alias("nb_clients")
    )
    return top(totals, [-col("total_ca"), "country"], count)


def country_share(clients: DataFrame) -> DataFrame:
    """Return each country's client count and share, ranked by descending count."""
    counts = clients.groupBy("country").agg(F.count("*").alias("nb_clients"))
    nb_clients = col("nb_clients")
    ranked = with_rank(counts, [-nb_clients, "country"], whole=group_sum(nb_clients))
    return ranked.select(
        *counts.columns,
        money.safe_divide(nb_clients, col("whole")).alias("share"),
        "rank_no"
    )


def distinct_countries(clients: DataFrame) -> DataFrame:
    """Return the distinct countries to offer as filter options."""
    return clients.select("country").distinct()


def product_share(product_stats: DataFrame) -> DataFrame:
    """Return each product's revenue and share of the total, ranked by descending revenue."""
    revenues = product_stats.select("product", "chiffre_affaires")
    revenue = col("chiffre_affaires")
    ranked = with_rank(
        revenues, by_revenue(), whole=group_sum(money.to_decimal_total(revenue))
    )
    return ranked.select(
        *revenues.columns,
        money.safe_divide(revenue, col("whole")).alias("share"),
        "rank_no"
    )


def products_by_price(product_stats: DataFrame) -> DataFrame:
    """Rank all products by descending mean price."""
    prices = product_stats.select("product", "prix_moyen")
    return with_rank(prices, [-col("prix_moyen"), "product"]).select(
        "rank_no", *prices.columns
    )


def sales_summary(monthly_sales: DataFrame) -> DataFrame:
    """Return one row with revenue, purchase count (`total_achats`), mean monthly order value and month count."""
    month_count = F.count("*")
    return monthly_sales.agg(
        money.round_to_cents(money.sum_totals("chiffre_affaires")).alias("total_ca"),
        coalesce(F.sum("nb_achats"), lit(0)).alias("total_achats"),
        money.mean_to_cents(money.sum_totals("panier_moyen"), month_count).alias(
            "panier_moyen_global"
        ),
        month_count.alias("nb_mois"),
    )


def client_kpis(summary: DataFrame) -> DataFrame:
    """Return one row with total and active client counts, and the mean spend and order count across all clients."""
    client_count = F.count("*")
    return summary.agg(
        client_count.alias("total_clients"),
        count_if(col("nb_achats") > 0).alias("clients_actifs"),
        money.safe_divide(money.sum_totals("total_achats"), client_count).alias(
            "avg_spent"
        ),
        money.safe_divide(F.sum("nb_achats"), client_count).alias("avg_orders"),
    )


def product_kpis(product_stats: DataFrame) -> DataFrame:
    """Return one row with the product count, total revenue and number of sales."""
    return product_stats.agg(
        F.count("*").alias("nb_produits"),
        money.round_to_cents(money.sum_totals("chiffre_affaires")).alias("total_ca"),
        coalesce(F.sum("nb_ventes"), lit(0)).alias("total_ventes"),
    )


def spend_histogram(summary: DataFrame, bins: int = 30) -> DataFrame:
    """Count clients in equal-width bins from the minimum to the maximum total spend, including empty bins.

    The last bin includes its upper bound. If all clients have the same spend, they fall in the first bin.
    """
    spend = money.to_decimal_total(col("total_achats"))
    bin_no = col("bin_no")
    min_spend, max_spend = summary.agg(
        *[money.to_decimal_total(agg_fn("total_achats")) for agg_fn in (F.min, F.max)]
    ).first()
    low = lit(min_spend or 0)
    span = lit((max_spend or 0) - (min_spend or 0))
    scaled = (spend - low) * bins
    bin_index = try_divide(scaled - try_mod(scaled, span), span).cast("int")
    binned = summary.select(
        least(coalesce(bin_index + 1, lit(1)), lit(bins)).alias("bin_no")
    )
    counts = binned.groupBy("bin_no").agg(F.count("*").alias("nb_clients"))
    all_bins = summary.sparkSession.range(
        0 if min_spend is None else bins, numPartitions=1
    )
    return (
        all_bins.select((col("id") + 1).cast("int").alias("bin_no"))
        .join(counts, "bin_no", "left")
        .select(
            bin_no,
            ((low * bins + (bin_no - 1) * span).cast("double") / bins).alias(
                "lower_bound"
            ),
            ((low * bins + bin_no * span).cast("double") / bins).alias("upper_bound"),
            coalesce("nb_clients", lit(0)).alias("nb_clients"),
        )
    )


def client_details(
    summary: DataFrame, min_ca: float = 0, country: str = ALL_LABEL
) -> DataFrame:
    """Return clients who spent at least `min_ca`, optionally filtered by country, with formatted amounts."""
    matching = filter_clients(
        summary, None if country == ALL_LABEL else country, min_ca
    )
    amounts = [
        money.format_money(col(name)).alias(name)
        for name in ("total_achats", "panier_moyen")
    ]
    return matching.select(
        "client_id", "name", "email", "country", *amounts, "nb_achats"
    )


def report_tables(
    summary: DataFrame, monthly_sales: DataFrame, product_stats: DataFrame
) -> DataFrame:
    """Build the country, month and product reports in display order, with one row per labelled, formatted cell."""
    reports = [
        _unpivot_report("countries", country_stats(summary), COUNTRY_LABELS),
        _unpivot_report("months", with_rank(monthly_sales, ["mois"]), MONTH_LABELS),
        _unpivot_report(
            "products", with_rank(product_stats, by_revenue()), PRODUCT_LABELS
        ),
    ]
    return reduce(DataFrame.unionByName, reports)


def _aggregate_by_country(summary: DataFrame) -> DataFrame:
    client_count = F.count("*")
    revenue = money.sum_totals("total_achats")
    return summary.groupBy("country").agg(
        client_count.alias("total_clients"),
        money.round_to_cents(revenue).alias("total_ca"),
        money.mean_to_cents(revenue, client_count).alias("ca_moyen"),
        money.mean_to_cents(money.sum_totals("panier_moyen"), client_count).alias(
            "panier_moyen"
        ),
    )


def _unpivot_report(
    report_name: str, df: DataFrame, labels: Mapping[str, str]
) -> DataFrame:
    formatters = {
        "double": money.format_money,
        "bigint": money.format_count,
        "string": lambda text: text,
    }
    dtypes = dict(df.dtypes)
    cells = [
        struct(
            lit(label).alias("label"),
            formatters[dtypes[name]](col(name)).alias("cell_text"),
        )
        for name, label in labels.items()
    ]
    return df.select(
        lit(report_name).alias("report"),
        col("rank_no").alias("row_no"),
        inline(array(*cells)),
    )
