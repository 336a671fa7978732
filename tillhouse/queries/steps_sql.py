"""DuckDB SQL reference queries for the individual cleaning steps."""

from tillhouse.queries.cleaning_sql import (
    CLEAN_CLIENTS,
    VALID_EMAIL_PREDICATE,
    validated_clients,
    validated_purchases,
)
from tillhouse.queries.inputs_sql import (
    AS_OF,
    as_date,
    present,
    quartile_bounds,
    stripped,
)

DROP_MISSING = f"""
    SELECT seq, purchase_id, client_id, date_purchase, amount, product FROM bronze_purchases
    WHERE {present("purchase_id")} IS NOT NULL AND {present("client_id")} IS NOT NULL
      AND {present("date_purchase")} IS NOT NULL AND {present("amount")} IS NOT NULL"""

FILL_DEFAULTS = f"""
    SELECT seq, coalesce({present("name")}, 'Unknown') AS name,
           coalesce({present("country")}, 'Unknown') AS country
    FROM bronze_clients"""

STRIP_TEXT = f"SELECT seq, {stripped('name')} AS name, {stripped('country')} AS country FROM bronze_clients"

COERCE_TYPES = f"SELECT seq, purchase_id, client_id, date_purchase, amount FROM ({validated_purchases()})"

DROP_FUTURE = (
    f"SELECT seq, date_purchase FROM ({COERCE_TYPES}) WHERE date_purchase <= {AS_OF}"
)

PARSE_DATES = f"""
    WITH shapes AS (
        SELECT seq, t, CASE regexp_replace(t, '[0-9]', '9', 'g')
                            WHEN '99/99/9999' THEN 'dd/MM/yyyy'
                            WHEN '9999/99/99' THEN 'yyyy/MM/dd'
                            WHEN '99999999' THEN 'yyyyMMdd' ELSE 'iso' END AS matched_format
        FROM (SELECT seq, {stripped("date_purchase")} AS t FROM bronze_purchases)),
    rewritten AS (
        SELECT *, CASE matched_format WHEN 'dd/MM/yyyy' THEN concat_ws('-', t[7:10], t[4:5], t[1:2])
                                      WHEN 'yyyy/MM/dd' THEN replace(t, '/', '-')
                                      WHEN 'yyyyMMdd' THEN concat_ws('-', t[1:4], t[5:6], t[7:8])
                                      ELSE t END AS iso
        FROM shapes)
    SELECT seq, {as_date("iso")} AS date_purchase, matched_format FROM rewritten WHERE date_purchase <= {AS_OF}"""

NORMALIZE_EMAILS = f"SELECT seq, email FROM ({validated_clients()})"

VALIDATE_EMAILS = f"{NORMALIZE_EMAILS} WHERE {VALID_EMAIL_PREDICATE}"

POSITIVE_AMOUNTS = f"SELECT seq, amount FROM ({COERCE_TYPES}) WHERE amount > 0"

IQR_FILTER = f"""
    WITH amounts AS MATERIALIZED ({POSITIVE_AMOUNTS})
    SELECT seq, amount FROM amounts JOIN ({quartile_bounds("amounts")}) ON amount BETWEEN lower_bound AND upper_bound"""

KNOWN_CLIENTS_ONLY = f"""
    SELECT seq, client_id FROM ({COERCE_TYPES}) WHERE client_id IN (SELECT client_id FROM ({CLEAN_CLIENTS}))"""

DEDUP_CASCADE = f"""
    FROM (SELECT seq, client_id, email FROM ({validated_clients()})
          WHERE client_id IS NOT NULL AND email IS NOT NULL
          QUALIFY seq = min(seq) OVER (PARTITION BY client_id))
    QUALIFY seq = min(seq) OVER (PARTITION BY email)"""
