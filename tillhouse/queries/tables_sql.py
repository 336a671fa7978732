"""DuckDB SQL reference queries for the gold table jobs."""

from tillhouse.queries.inputs_sql import (
    AS_OF,
    round_to_cents,
    exact,
    money_mean,
    money_sum,
    month,
    stripped,
)


def client_summary_query(clients: str, purchases: str) -> str:
    """Build the client summary query over the given client and purchase relations."""
    return f"""
        SELECT c.client_id, name, email, date_inscription, country,
               {money_sum()} AS total_achats, {money_mean()} AS panier_moyen, count(amount) AS nb_achats,
               min(date_purchase) AS premier_achat, max(date_purchase) AS dernier_achat
        FROM {clients} c LEFT JOIN {purchases} p ON c.client_id = p.client_id
        GROUP BY ALL"""


def monthly_sales_query(purchases: str) -> str:
    """Build the monthly sales query over the given purchase relation."""
    return f"""
        SELECT {month()} AS mois, {money_sum()} AS chiffre_affaires, {money_mean()} AS panier_moyen,
               count(*) AS nb_achats
        FROM {purchases} GROUP BY mois"""


def gold_rows_query(
    clients: str, purchases: str, table_names: tuple[str, str, str], measures: str
) -> str:
    """Build a union of purchase `measures` aggregated by client, product and month, labeled with `table_names`."""
    sources = (
        (
            "CAST(client_id AS VARCHAR)",
            f"(SELECT client_id FROM {clients}) LEFT JOIN {purchases} USING (client_id)",
        ),
        ("product", purchases),
        (month(), purchases),
    )
    return " UNION ALL ".join(
        f"SELECT '{name}' AS table_name, {group_key} AS row_key, {measures} FROM {relation} GROUP BY row_key"
        for name, (group_key, relation) in zip(table_names, sources)
    )


CLIENT_SUMMARY = client_summary_query("client_accounts", "purchases")
MONTHLY_SALES = monthly_sales_query("purchases")

PRODUCT_STATS = f"""
    SELECT product, {money_sum()} AS chiffre_affaires, {money_mean()} AS prix_moyen, count(*) AS nb_ventes
    FROM purchases GROUP BY product"""

GOLD_FLOW = " UNION ALL ".join(
    f"""SELECT '{name}' AS table_name, count(*) AS n_rows, {money_sum(revenue_col)} AS total_ca,
               CAST(coalesce(sum({count_col}), 0) AS BIGINT) AS total_purchases
        FROM ({query})"""
    for name, query, revenue_col, count_col in (
        ("client_summary", CLIENT_SUMMARY, "total_achats", "nb_achats"),
        ("product_stats", PRODUCT_STATS, "chiffre_affaires", "nb_ventes"),
        ("monthly_sales", MONTHLY_SALES, "chiffre_affaires", "nb_achats"),
    )
)

PUBLISH_FLOW = f"""
    SELECT collection_name, load_order, n_rows AS record_count, total_ca,
           CAST(sum(n_rows) OVER () AS BIGINT) AS total_records_loaded
    FROM ({GOLD_FLOW})
    JOIN (VALUES ('client_summary', 'clients', 1), ('product_stats', 'products', 2),
                 ('monthly_sales', 'monthly_sales', 3)) v(table_name, collection_name, load_order)
    USING (table_name)"""

REFRESH_INFO = f"""
    WITH loads AS (
        SELECT *, list_position(['clients', 'products', 'monthly_sales'], collection_name) AS load_order
        FROM load_results
        WHERE record_count IS NOT NULL AND isfinite(elapsed_time) AND load_order > 0
        QUALIFY load_id = max(load_id) OVER (PARTITION BY run_id, collection_name))
    SELECT collection_name, load_order, record_count, elapsed_time, run_id,
           max(finished_at) OVER () AS last_refresh,
           CAST(sum(record_count) OVER () AS BIGINT) AS total_records_loaded,
           {round_to_cents(f"sum({exact('elapsed_time', 18)}) OVER ()")} AS total_refresh_time_seconds
    FROM loads
    WHERE run_id = (SELECT max(run_id) FROM (SELECT run_id FROM loads GROUP BY run_id HAVING count(*) = 3))"""


def _first_valid(condition: str) -> str:
    return f"""
        SELECT purchase_id, client_id, date_purchase, amount,
               coalesce({stripped("product")}, 'Unknown Product') AS product
        FROM purchase_deliveries
        WHERE {condition} AND purchase_id IS NOT NULL AND client_id IN (SELECT client_id FROM client_accounts)
          AND date_purchase <= {AS_OF} AND amount > 0 AND amount < 1e14 AND NOT isnan(amount)
        QUALIFY row_number() OVER (PARTITION BY purchase_id ORDER BY delivery_id) = 1"""


FIRST_VALID_DELIVERIES = _first_valid("true")

MERGE_DELIVERIES = f"""
    SELECT purchase_id, client_id, date_purchase, amount, product, false AS inserted FROM purchases
    UNION ALL
    SELECT *, true FROM ({FIRST_VALID_DELIVERIES}) WHERE purchase_id NOT IN (SELECT purchase_id FROM purchases)"""

CLIENT_SUMMARY_UPSERT = f"""
    WITH merged AS MATERIALIZED ({MERGE_DELIVERIES})
    SELECT *, client_id IN (SELECT client_id FROM merged WHERE inserted) AS updated
    FROM ({client_summary_query("client_accounts", "merged")})"""

MONTHLY_SALES_BACKFILL = f"""
    WITH merged AS MATERIALIZED ({MERGE_DELIVERIES})
    SELECT *, CASE WHEN mois NOT IN (SELECT {month()} FROM purchases) THEN 'inserted'
                   WHEN nb_added > 0 THEN 'updated' ELSE 'unchanged' END AS status
    FROM ({monthly_sales_query("merged")})
    JOIN (SELECT {month()} AS mois, count(*) FILTER (inserted) AS nb_added FROM merged GROUP BY mois) USING (mois)"""

_SERVED_MEASURES = f"""
    {money_sum()} AS total_ca, {money_mean()} AS mean_amount, count(amount) AS n_purchases,
    coalesce(max(run_no), 0) AS last_run"""

INCREMENTAL_REFRESH = f"""
    WITH merged AS MATERIALIZED (
        FROM (SELECT purchase_id, client_id, date_purchase, amount, product, 0 AS run_no FROM purchases
              UNION ALL SELECT *, 1 FROM ({_first_valid("landed_at < TIMESTAMP '2024-12-01'")})
              UNION ALL SELECT *, 2 FROM ({_first_valid("landed_at >= TIMESTAMP '2024-12-01'")}))
        QUALIFY run_no = min(run_no) OVER (PARTITION BY purchase_id))
    SELECT table_name AS collection_name, * EXCLUDE (table_name)
    FROM ({gold_rows_query("client_accounts", "merged", ("clients", "products", "monthly_sales"), _SERVED_MEASURES)})"""
