"""DuckDB SQL equivalents of the sales trend and client behaviour queries."""

from tillhouse.queries.inputs_sql import (
    round_to_cents,
    exact,
    money_mean,
    money_sum,
    month,
)
from tillhouse.queries.tables_sql import CLIENT_SUMMARY

SALES_CUBE = f"""
    SELECT CAST(grouping(c, p, m) AS INTEGER) AS level_no, coalesce(c, 'Tous') AS country,
           coalesce(p, 'Tous') AS product, coalesce(m, 'Tous') AS mois, {money_sum()} AS chiffre_affaires,
           {money_mean()} AS panier_moyen, count(*) AS nb_achats, count(DISTINCT client_id) AS nb_clients
    FROM (SELECT client_id, amount, coalesce(country, 'Unknown') AS c, product AS p, {month()} AS m
          FROM purchases LEFT JOIN client_accounts USING (client_id))
    GROUP BY CUBE (c, p, m) HAVING count(*) > 0"""

MONTHLY_GROWTH = f"""
    WITH totals AS (
        SELECT product, date_trunc('month', date_purchase) AS m, sum({exact("amount")}) AS total
        FROM purchases GROUP BY ALL),
    calendar AS (
        SELECT product, unnest(generate_series(min(m), (SELECT max(m) FROM totals), INTERVAL 1 MONTH)) AS m
        FROM totals GROUP BY product),
    series AS (
        SELECT product, m, {round_to_cents("total")} AS ca,
               {round_to_cents("sum(total) OVER (PARTITION BY product ORDER BY m)")} AS cumulative_ca
        FROM calendar LEFT JOIN totals USING (product, m))
    SELECT s.product, {month("s.m")} AS mois, s.ca AS chiffre_affaires, s.cumulative_ca,
           (s.ca - a.ca) / nullif(a.ca, 0) AS growth_month, (s.ca - b.ca) / nullif(b.ca, 0) AS growth_year
    FROM series s
    LEFT JOIN series a ON a.product = s.product AND a.m = s.m - INTERVAL 1 MONTH
    LEFT JOIN series b ON b.product = s.product AND b.m = s.m - INTERVAL 1 YEAR"""

PRODUCT_AFFINITY = """
    WITH bought AS (
        SELECT *, count(*) OVER (PARTITION BY product) AS buyers
        FROM (SELECT DISTINCT client_id, product FROM purchases))
    SELECT *, buyers_both * (SELECT count(DISTINCT client_id) FROM purchases) / (buyers_a * buyers_b) AS lift
    FROM (SELECT a.product AS product_a, b.product AS product_b, a.buyers AS buyers_a, b.buyers AS buyers_b,
                 count(*) AS buyers_both
          FROM bought a JOIN bought b ON a.client_id = b.client_id AND a.product < b.product
          GROUP BY ALL)"""

SIGNUP_COHORTS = f"""
    WITH members AS (
        SELECT *, count(*) OVER (PARTITION BY cohort) AS cohort_size
        FROM (SELECT *, {month("date_inscription")} AS cohort FROM client_accounts))
    SELECT cohort, CAST(date_diff('month', date_inscription, date_purchase) AS INTEGER) AS months_since,
           cohort_size, count(DISTINCT client_id) AS clients_actifs, {money_sum()} AS chiffre_affaires,
           clients_actifs / cohort_size AS retention
    FROM members JOIN purchases USING (client_id)
    WHERE months_since >= 0
    GROUP BY cohort, months_since, cohort_size"""

MONTHLY_CLIENT_FLOW = f"""
    WITH active AS (
        SELECT *, min(m) OVER (PARTITION BY client_id) AS first_m
        FROM (SELECT DISTINCT client_id, date_trunc('month', date_purchase) AS m FROM purchases)),
    moves AS (
        SELECT m, CASE WHEN first_m IS NULL THEN 'lapsed' WHEN was_active THEN 'retained'
                       WHEN m = first_m THEN 'new' ELSE 'returning' END AS move
        FROM active FULL JOIN (SELECT client_id, m + INTERVAL 1 MONTH AS m, true AS was_active FROM active)
        USING (client_id, m))
    SELECT {month("m")} AS mois, count(*) FILTER (move <> 'lapsed') AS clients_actifs,
           count(*) FILTER (move = 'new') AS nb_new, count(*) FILTER (move = 'retained') AS nb_retained,
           count(*) FILTER (move = 'returning') AS nb_returning, count(*) FILTER (move = 'lapsed') AS nb_lapsed
    FROM (SELECT unnest(generate_series(min(m), max(m), INTERVAL 1 MONTH)) AS m FROM active)
    LEFT JOIN moves USING (m)
    GROUP BY m"""

PURCHASE_HISTORY = f"""
    SELECT purchase_id, client_id, date_purchase, amount, row_number() OVER history AS purchase_no,
           {round_to_cents(f"sum({exact('amount')}) OVER history")} AS running_total,
           CAST(CAST(date_purchase AS DATE) - lag(CAST(date_purchase AS DATE)) OVER history AS INTEGER)
               AS days_since_previous
    FROM purchases
    WINDOW history AS (PARTITION BY client_id ORDER BY date_purchase, purchase_id)"""

REVENUE_CONCENTRATION = f"""
    SELECT client_id, row_number() OVER ranking AS rank_no, total_achats,
           {round_to_cents(f"sum({exact('total_achats')}) OVER ranking")} AS cumulative_ca,
           cumulative_ca / nullif(sum(total_achats) OVER (), 0) AS cumulative_share
    FROM ({CLIENT_SUMMARY})
    WINDOW ranking AS (ORDER BY total_achats DESC, client_id)"""


def _score(order_by: str) -> str:
    return f"CAST(1 + 5 * (rank() OVER (ORDER BY {order_by}) - 1) // count(*) OVER () AS INTEGER)"


RFM_SCORES = f"""
    SELECT *, {_score("recency_days DESC")} AS r_score, {_score("nb_achats")} AS f_score,
           {_score("total_achats")} AS m_score
    FROM (SELECT client_id, CAST(DATE '2025-01-01' - CAST(dernier_achat AS DATE) AS INTEGER) AS recency_days,
                 nb_achats, total_achats
          FROM ({CLIENT_SUMMARY}) WHERE nb_achats > 0)"""
