"""DuckDB SQL equivalents of the search, lookup and dashboard queries."""

from tillhouse.queries.inputs_sql import double, exact, money_mean, money_sum
from tillhouse.queries.tables_sql import CLIENT_SUMMARY, MONTHLY_SALES, PRODUCT_STATS


def _rank(order_by: str, partition_clause: str = "") -> str:
    return (
        f"CAST(row_number() OVER ({partition_clause} ORDER BY {order_by}) AS INTEGER)"
    )


def _lookup_query(route: str, key: str, source_query: str) -> str:
    return f"""
        SELECT DISTINCT request_id, t.{key} IS NOT NULL AS found, r.{key}, t.* EXCLUDE ({key})
        FROM lookup_requests r LEFT JOIN ({source_query}) t ON r.{key} = t.{key}
        WHERE route = '{route}'"""


def _format_count(count: str) -> str:
    return f"format('{{:,}}', {count})"


def _format_money(amount: str) -> str:
    cents = f"CAST({exact(amount, 2)} * 100 AS HUGEINT)"
    return f"format('{{:,}}.{{:02d}} €', CAST({cents} // 100 AS BIGINT), CAST({cents} % 100 AS INTEGER))"


def _report(
    name: str, source_query: str, order_by: str, column_exprs: dict[str, str]
) -> str:
    return f"""
        SELECT '{name}' AS report, row_no, unnest({list(column_exprs)}) AS label,
               unnest([{", ".join(column_exprs.values())}]) AS cell_text
        FROM (SELECT *, {_rank(order_by)} AS row_no FROM ({source_query}))"""


SEARCH_CLIENTS = f"""
    WITH pages AS (
        SELECT search_id, {_rank("client_id", "PARTITION BY search_id")} - coalesce(page_skip, 0) AS row_no, c.*
        FROM client_searches s JOIN ({CLIENT_SUMMARY}) c
          ON (coalesce(s.country, '') = '' OR s.country = c.country)
         AND (min_total IS NULL OR total_achats >= min_total)
        WHERE coalesce(page_limit, 100) BETWEEN 1 AND 1000 AND coalesce(page_skip, 0) >= 0
        QUALIFY row_no BETWEEN 1 AND coalesce(page_limit, 100))
    SELECT search_id, row_no, CAST(count(*) OVER (PARTITION BY search_id) AS INTEGER) AS page_count,
           * EXCLUDE (search_id, row_no)
    FROM pages"""

PAGINATE_CLIENTS = f"""
    SELECT client_id, page_skip, {_rank("client_id", "PARTITION BY page_skip")} AS row_no,
           CAST(count(*) OVER (PARTITION BY page_skip) AS INTEGER) AS page_count, name, country, total_achats
    FROM (SELECT *, (row_number() OVER (ORDER BY client_id) - 1) // 100 * 100 AS page_skip
          FROM ({CLIENT_SUMMARY}))"""

CLIENT_BY_ID = _lookup_query("client", "client_id", CLIENT_SUMMARY)
PRODUCT_BY_NAME = _lookup_query("product", "product", PRODUCT_STATS)
SALES_BY_MONTH = _lookup_query("month", "mois", MONTHLY_SALES)

LIST_PRODUCTS = f"{PRODUCT_STATS} ORDER BY chiffre_affaires DESC, product"
LIST_MONTHS = f"{MONTHLY_SALES} ORDER BY mois"

COUNTRY_STATS = f"""
    SELECT *, {_rank("total_ca DESC, country")} AS rank_no
    FROM (SELECT country, count(*) AS total_clients, {money_sum("total_achats")} AS total_ca,
                 {money_mean("total_achats")} AS ca_moyen, {money_mean("panier_moyen")} AS panier_moyen
          FROM ({CLIENT_SUMMARY}) GROUP BY country)"""

SALES_SUMMARY = f"""
    SELECT {money_sum("chiffre_affaires")} AS total_ca, CAST(coalesce(sum(nb_achats), 0) AS BIGINT) AS total_achats,
           {money_mean("panier_moyen")} AS panier_moyen_global, count(*) AS nb_mois
    FROM ({MONTHLY_SALES})"""

TOP_CLIENTS = f"""
    SELECT {_rank("total_achats DESC, client_id")} AS rank_no, * FROM ({CLIENT_SUMMARY}) QUALIFY rank_no <= 10"""

TOP_CLIENTS_PER_COUNTRY = f"""
    SELECT country, {_rank("total_achats DESC, client_id", "PARTITION BY country")} AS rank_no, client_id, name,
           total_achats, total_achats / nullif(sum(total_achats) OVER (PARTITION BY country), 0) AS share
    FROM ({CLIENT_SUMMARY}) QUALIFY rank_no <= 10"""

TOP_COUNTRIES = f"""
    SELECT rank_no, country, total_ca, total_clients AS nb_clients FROM ({COUNTRY_STATS}) WHERE rank_no <= 10"""

CLIENT_DETAILS = f"""
    SELECT client_id, name, email, country, {_format_money("c.total_achats")} AS total_achats,
           {_format_money("c.panier_moyen")} AS panier_moyen, nb_achats
    FROM ({CLIENT_SUMMARY}) c WHERE c.total_achats >= 1000"""

_COUNTRY_REPORT_COLUMNS = {
    "Pays": "country",
    "Clients": _format_count("total_clients"),
    "CA Total": _format_money("total_ca"),
    "CA Moyen": _format_money("ca_moyen"),
    "Panier Moyen": _format_money("panier_moyen"),
}
_MONTH_REPORT_COLUMNS = {
    "Mois": "mois",
    "CA": _format_money("chiffre_affaires"),
    "Panier Moyen": _format_money("panier_moyen"),
    "Transactions": _format_count("nb_achats"),
}
_PRODUCT_REPORT_COLUMNS = {
    "Produit": "product",
    "CA": _format_money("chiffre_affaires"),
    "Prix Moyen": _format_money("prix_moyen"),
    "Ventes": _format_count("nb_ventes"),
}

REPORT_TABLES = f"""
    {_report("countries", COUNTRY_STATS, "rank_no", _COUNTRY_REPORT_COLUMNS)}
    UNION ALL {_report("months", MONTHLY_SALES, "mois", _MONTH_REPORT_COLUMNS)}
    UNION ALL {_report("products", PRODUCT_STATS, "chiffre_affaires DESC, product", _PRODUCT_REPORT_COLUMNS)}"""

CLIENT_KPIS = f"""
    SELECT count(*) AS total_clients, count(*) FILTER (nb_achats > 0) AS clients_actifs,
           avg(total_achats) AS avg_spent, avg(nb_achats) AS avg_orders
    FROM ({CLIENT_SUMMARY})"""

PRODUCT_KPIS = f"""
    SELECT count(*) AS nb_produits, {money_sum("chiffre_affaires")} AS total_ca,
           CAST(coalesce(sum(nb_ventes), 0) AS BIGINT) AS total_ventes
    FROM ({PRODUCT_STATS})"""

SPEND_HISTOGRAM = f"""
    WITH spend AS (SELECT CAST({exact("total_achats")} * 100 AS HUGEINT) AS x FROM ({CLIENT_SUMMARY})),
    ends AS (SELECT min(x) AS lo, max(x) AS hi FROM spend HAVING count(*) > 0),
    bins AS (
        SELECT bin_no, lo, hi, 30 * lo + (bin_no - 1) * (hi - lo) AS low, 30 * lo + bin_no * (hi - lo) AS high
        FROM (SELECT CAST(unnest(range(1, 31)) AS INTEGER) AS bin_no, lo, hi FROM ends))
    SELECT bin_no, {double("low")} / 3000 AS lower_bound, {double("high")} / 3000 AS upper_bound,
           count(x) AS nb_clients
    FROM bins LEFT JOIN spend ON (30 * x >= low AND 30 * x < high) OR (x = hi AND bin_no = if(lo = hi, 1, 30))
    GROUP BY ALL"""

COUNTRY_SHARE = f"""
    SELECT *, nb_clients / sum(nb_clients) OVER () AS share, {_rank("nb_clients DESC, country")} AS rank_no
    FROM (SELECT country, count(*) AS nb_clients FROM client_accounts GROUP BY country)"""

PRODUCT_SHARE = f"""
    SELECT product, chiffre_affaires, chiffre_affaires / nullif(sum(chiffre_affaires) OVER (), 0) AS share,
           {_rank("chiffre_affaires DESC, product")} AS rank_no
    FROM ({PRODUCT_STATS})"""

DISTINCT_COUNTRIES = "SELECT DISTINCT country FROM client_accounts"

PRODUCTS_BY_PRICE = f"""
    SELECT {_rank("prix_moyen DESC, product")} AS rank_no, product, prix_moyen FROM ({PRODUCT_STATS})"""
