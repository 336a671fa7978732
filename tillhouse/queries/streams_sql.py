"""DuckDB SQL reference queries for the output of each streaming job after all input has been processed."""

from tillhouse.queries.cleaning_sql import CLEAN_CLIENTS, validated_purchases
from tillhouse.queries.inputs_sql import money_mean, money_sum, quartile_bounds
from tillhouse.queries.tables_sql import (
    CLIENT_SUMMARY,
    FIRST_VALID_DELIVERIES,
    monthly_sales_query,
)

STREAM_BRONZE_INGEST = """
    SELECT dataset, file_id, count(*) AS n_lines, CAST(sum(strlen(line_text) + 1) AS BIGINT) AS n_bytes,
           arg_min(line_text, line_id) AS header_text
    FROM source_lines GROUP BY ALL"""

STREAM_CLEAN_CLIENTS = CLEAN_CLIENTS

STREAM_CLEAN_PURCHASES = f"""
    SELECT purchase_id, client_id, date_purchase, amount, product FROM ({validated_purchases()})
    WHERE reason IS NULL AND client_id IN (SELECT client_id FROM ({CLEAN_CLIENTS}))
    QUALIFY seq = min(seq) OVER (PARTITION BY purchase_id)"""

STREAM_QUALITY_MONITOR = f"""
    SELECT CAST(landed_at AS DATE) AS landed_day, count(*) AS n_rows,
           count(*) FILTER (reason = 'null_critical') AS n_null_critical,
           count(*) FILTER (reason = 'invalid_dates') AS n_invalid_dates,
           count(*) FILTER (reason = 'future_dates') AS n_future_dates,
           count(*) FILTER (reason = 'invalid_amounts') AS n_invalid_amounts,
           count(*) FILTER (reason IS NULL) AS n_valid,
           count(*) FILTER (reason IS NULL AND CAST(date_purchase AS DATE) < CAST(landed_at AS DATE)) AS n_late
    FROM ({validated_purchases()}) JOIN (SELECT seq, landed_at FROM bronze_purchases) USING (seq)
    GROUP BY landed_day"""

STREAM_MONTHLY_SALES = monthly_sales_query(f"({FIRST_VALID_DELIVERIES})")

STREAM_CLIENT_SUMMARY = CLIENT_SUMMARY

STREAM_PRODUCT_WINDOWS = f"""
    SELECT CAST(date_purchase AS DATE) - age AS window_start, product, {money_sum()} AS chiffre_affaires,
           {money_mean()} AS prix_moyen, count(*) AS nb_ventes
    FROM (SELECT *, unnest([0, 1, 2, 3, 4, 5, 6]) AS age FROM purchases)
    GROUP BY window_start, product"""

STREAM_OUTLIER_ALERTS = f"""
    SELECT DISTINCT delivery_id, purchase_id, client_id, amount, landed_at, lower_bound, upper_bound
    FROM purchase_deliveries JOIN ({quartile_bounds("purchases")}) ON amount NOT BETWEEN lower_bound AND upper_bound
    WHERE isfinite(amount) AND amount > 0"""

STREAM_SIGNUP_CONVERSION = """
    SELECT purchase_id, client_id, country, date_inscription, date_purchase, amount,
           CAST((epoch_us(date_purchase) - epoch_us(date_inscription)) // 86400000000 AS INTEGER)
               AS days_since_signup
    FROM purchases JOIN client_accounts USING (client_id)
    WHERE date_purchase >= date_inscription AND date_purchase < date_inscription + INTERVAL 30 DAY"""
