"""DuckDB SQL equivalents of the data quality profiles and audits."""

from tillhouse.queries import cleaning_sql as cleaning
from tillhouse.queries.inputs_sql import (
    as_amount,
    as_date,
    as_id,
    round_to_cents,
    exact,
    money_mean,
    money_sum,
    month,
    present,
    quartile_bounds,
)
from tillhouse.queries.tables_sql import monthly_sales_query
from tillhouse.schemas import CLIENT_COLUMNS, PURCHASE_COLUMNS

_CLIENTS = cleaning.validated_clients()
_PURCHASES = cleaning.validated_purchases()
_VALID_CLIENTS = f"SELECT seq, client_id, email FROM ({_CLIENTS}) WHERE reason IS NULL"
_AMOUNTS = f"SELECT seq, product, amount FROM ({_PURCHASES}) WHERE amount > 0"
_NORMALIZED_DELIVERIES = "SELECT * REPLACE (if(isnan(amount), NULL, amount) AS amount) FROM purchase_deliveries"
_PARSERS = {
    "client_id": as_id,
    "purchase_id": as_id,
    "date_inscription": as_date,
    "date_purchase": as_date,
    "amount": as_amount,
}

PROFILE_TABLE = " UNION ALL ".join(
    f"""SELECT '{table}' AS dataset, total_rows, {len(columns)} AS total_columns, duplicates, missing_values,
               duplicates = 0 AS passes_gate
        FROM ({cleaning.profile_query(source_query, columns)})"""
    for table, source_query, columns in (
        (
            "bronze_clients",
            cleaning.select_raw_columns("bronze_clients", CLIENT_COLUMNS),
            CLIENT_COLUMNS,
        ),
        (
            "bronze_purchases",
            cleaning.select_raw_columns("bronze_purchases", PURCHASE_COLUMNS),
            PURCHASE_COLUMNS,
        ),
        ("purchase_deliveries", _NORMALIZED_DELIVERIES, PURCHASE_COLUMNS),
        ("client_accounts", "FROM client_accounts", CLIENT_COLUMNS),
        ("purchases", "FROM purchases", PURCHASE_COLUMNS),
    )
)

PROFILE_COLUMNS = " UNION ALL ".join(
    f"""SELECT '{dataset}' AS dataset, '{column}' AS column_name, count(*) - count({present(column)}) AS missing,
               coalesce(100 * missing / nullif(count(*), 0), 0) AS missing_percentage,
               count({present(column)}) - count({_PARSERS.get(column, present)(column)}) AS unreadable
        FROM bronze_{dataset}"""
    for dataset, columns in (
        ("clients", CLIENT_COLUMNS),
        ("purchases", PURCHASE_COLUMNS),
    )
    for column in columns
)

PROFILE_FINAL = " UNION ALL ".join(
    f"""SELECT '{table}' AS dataset, '{column}' AS column_name, '{dtype}' AS dtype,
               (SELECT count(*) - count({column}) FROM {table}) AS missing, total_rows, duplicates
        FROM ({cleaning.profile_query(f"FROM {table}", columns)})"""
    for table, columns, dtypes in (
        (
            "client_accounts",
            CLIENT_COLUMNS,
            "bigint string string timestamp_ntz string",
        ),
        ("purchases", PURCHASE_COLUMNS, "bigint bigint timestamp_ntz double string"),
    )
    for column, dtype in zip(columns, dtypes.split())
)

KEY_VIOLATIONS = " UNION ALL ".join(
    f"""SELECT '{dataset}' AS dataset, '{key}' AS key_column, CAST({key} AS VARCHAR) AS key_value,
               count(*) AS n_rows, min(seq) AS first_seq
        FROM ({source_query}) WHERE {key} IS NOT NULL GROUP BY {key} HAVING count(*) > 1"""
    for dataset, key, source_query in (
        ("clients", "client_id", _CLIENTS),
        ("clients", "email", _CLIENTS),
        ("purchases", "purchase_id", _PURCHASES),
    )
)

DEDUP_FIRST = """
    WITH deliveries AS (
        SELECT DISTINCT delivery_id, purchase_id, client_id, date_purchase,
                        CASE WHEN isfinite(amount) THEN amount END AS amount, product
        FROM purchase_deliveries WHERE purchase_id IS NOT NULL)
    SELECT k.*, count(*) AS n_deliveries,
           bool_or(d.client_id IS DISTINCT FROM k.client_id OR d.date_purchase IS DISTINCT FROM k.date_purchase
                   OR d.amount IS DISTINCT FROM k.amount OR d.product IS DISTINCT FROM k.product) AS conflicting
    FROM (FROM deliveries QUALIFY delivery_id = min(delivery_id) OVER (PARTITION BY purchase_id)) k
    JOIN deliveries d ON d.purchase_id = k.purchase_id
    GROUP BY ALL"""

DUPLICATE_CLIENT_TRACE = f"""
    WITH valid AS MATERIALIZED ({_VALID_CLIENTS}),
    by_id AS (FROM valid QUALIFY seq = min(seq) OVER (PARTITION BY client_id)),
    by_email AS (FROM by_id QUALIFY seq = min(seq) OVER (PARTITION BY email))
    SELECT r.*, 'client_id' AS removed_by, w.seq AS winner_seq, w.client_id AS winner_client_id,
           w.seq IN (SELECT seq FROM by_email) AS winner_in_silver
    FROM valid r JOIN by_id w ON r.client_id = w.client_id AND r.seq > w.seq
    UNION ALL
    SELECT r.*, 'email', w.seq, w.client_id, true
    FROM by_id r JOIN by_email w ON r.email = w.email AND r.seq > w.seq"""

ORPHAN_PURCHASES = f"""
    SELECT client_id, if(client_id IN (SELECT client_id FROM ({_CLIENTS})), 'rejected', 'never_seen') AS cause,
           n_rows, n_purchases, lost_amount
    FROM (SELECT client_id, count(*) AS n_rows, count(DISTINCT purchase_id) AS n_purchases,
                 {money_sum()} AS lost_amount
          FROM ({cleaning.PURCHASE_OUTCOMES}) WHERE reason = 'invalid_clients' GROUP BY client_id)"""

REVENUE_RECONCILIATION = f"""
    SELECT coalesce({month()}, 'unknown') AS mois, coalesce(reason, 'kept') AS outcome, count(*) AS n_rows,
           {money_sum()} AS total_amount
    FROM ({cleaning.PURCHASE_OUTCOMES}) GROUP BY mois, outcome"""

_MID_YEAR = "TIMESTAMP '2024-07-01 00:00:00'"
_MID_YEAR_CLIENT_OUTCOMES = cleaning.client_outcomes(
    f"(FROM bronze_clients WHERE landed_at < {_MID_YEAR})", _MID_YEAR
)
_MID_YEAR_PURCHASE_OUTCOMES = cleaning.purchase_outcomes(
    cleaning.kept(_MID_YEAR_CLIENT_OUTCOMES, CLIENT_COLUMNS),
    f"(FROM bronze_purchases WHERE landed_at < {_MID_YEAR})",
    _MID_YEAR,
)

MONTHLY_RESTATEMENT = f"""
    SELECT mois, old_ca, new_ca, {round_to_cents(f"{exact('new_ca')} - {exact('old_ca')}")} AS delta_ca, old_nb, new_nb,
           CASE WHEN old_nb = 0 THEN 'added' WHEN new_nb = 0 THEN 'removed'
                WHEN old_nb = new_nb AND old_ca = new_ca THEN 'unchanged' ELSE 'restated' END AS status
    FROM (SELECT mois, coalesce(a.chiffre_affaires, 0) AS old_ca, coalesce(b.chiffre_affaires, 0) AS new_ca,
                 coalesce(a.nb_achats, 0) AS old_nb, coalesce(b.nb_achats, 0) AS new_nb
          FROM ({monthly_sales_query(f"({cleaning.kept(_MID_YEAR_PURCHASE_OUTCOMES, PURCHASE_COLUMNS)})")}) a
          FULL JOIN ({monthly_sales_query(f"({cleaning.CLEAN_PURCHASES})")}) b USING (mois))"""

PURCHASES_BEFORE_SIGNUP = """
    SELECT purchase_id, client_id, date_purchase, amount, date_inscription,
           CAST(CAST(date_inscription AS DATE) - CAST(date_purchase AS DATE) AS INTEGER) AS days_early
    FROM purchases JOIN client_accounts USING (client_id)
    WHERE date_purchase < date_inscription"""

DOUBLE_CHARGES = """
    SELECT purchase_id, min(purchase_id) OVER charge AS original_id, client_id,
           CAST(date_purchase AS DATE) AS purchase_day, amount, product, count(*) OVER charge AS group_size
    FROM purchases
    WINDOW charge AS (PARTITION BY client_id, CAST(date_purchase AS DATE), amount, product)
    QUALIFY purchase_id > original_id"""

IQR_BOUNDS = f"""
    WITH amounts AS MATERIALIZED ({_AMOUNTS})
    SELECT count(*) AS n_amounts, min(q1) AS q1, min(q3) AS q3, min(lower_bound) AS lower_bound,
           min(upper_bound) AS upper_bound,
           count(*) FILTER (amount NOT BETWEEN b.lower_bound AND b.upper_bound) AS n_outliers
    FROM amounts LEFT JOIN ({quartile_bounds("amounts")}) b ON true"""

OUTLIERS_BY_PRODUCT = f"""
    WITH amounts AS MATERIALIZED ({_AMOUNTS})
    SELECT seq, product, amount, lower_bound, upper_bound
    FROM amounts JOIN ({quartile_bounds("amounts", "product")}) ON product = grp
    WHERE amount NOT BETWEEN lower_bound AND upper_bound"""

IQR_FILTER_UNTIL_STABLE = f"""
    WITH RECURSIVE passes AS (
        SELECT 0 AS pass, product, amount FROM ({_AMOUNTS})
        UNION ALL
        SELECT pass + 1, product, amount
        FROM passes JOIN ({quartile_bounds("passes", "product")}) ON product = grp
        WHERE amount BETWEEN lower_bound AND upper_bound
        QUALIFY count(*) OVER (PARTITION BY product) < n),
    stable AS (FROM passes QUALIFY pass = max(pass) OVER (PARTITION BY product))
    SELECT product, n_initial, n AS n_kept, pass AS n_rounds, lower_bound, upper_bound,
           {money_mean()} AS prix_moyen
    FROM stable
    JOIN (SELECT product, count(*) AS n_initial FROM passes WHERE pass = 0 GROUP BY product) USING (product)
    JOIN ({quartile_bounds("stable", "product")}) ON product = grp
    GROUP BY ALL"""

NEAR_DUPLICATE_CLIENTS = """
    WITH shortened AS (
        SELECT client_id, place, left(email, place - 1) || substr(email, place + 1) AS rest
        FROM (SELECT client_id, email, unnest(range(1, length(email) + 1)) AS place FROM client_accounts)),
    pairs AS (
        SELECT a.client_id AS x, b.client_id AS y FROM shortened a JOIN shortened b USING (place, rest)
        UNION SELECT a.client_id, b.client_id FROM shortened a JOIN client_accounts b ON a.rest = b.email
        UNION SELECT a.client_id, b.client_id FROM client_accounts a JOIN client_accounts b USING (email))
    SELECT DISTINCT a.client_id AS client_id_a, b.client_id AS client_id_b, a.email AS email_a, b.email AS email_b
    FROM pairs JOIN client_accounts a ON a.client_id = least(x, y)
               JOIN client_accounts b ON b.client_id = greatest(x, y)
    WHERE x <> y"""

CLIENT_IDENTITY_GROUPS = f"""
    WITH RECURSIVE holdings AS MATERIALIZED (SELECT DISTINCT client_id, email FROM ({_VALID_CLIENTS})),
    spokes AS (SELECT client_id AS a, min(client_id) OVER (PARTITION BY email) AS b FROM holdings),
    links AS MATERIALIZED (SELECT a, b FROM spokes UNION SELECT b, a FROM spokes),
    reached AS (
        SELECT a AS client_id, a AS origin FROM links GROUP BY a HAVING a = min(b)
        UNION
        SELECT b, origin FROM reached JOIN links ON a = client_id WHERE b > origin),
    members AS (SELECT client_id, min(origin) AS group_id FROM reached GROUP BY client_id)
    SELECT client_id, group_id, group_size, group_emails
    FROM members
    JOIN (SELECT group_id, count(DISTINCT client_id) AS group_size, count(DISTINCT email) AS group_emails
          FROM members JOIN holdings USING (client_id) GROUP BY group_id) USING (group_id)"""

MERGED_CLIENT_SPEND = f"""
    WITH groups AS MATERIALIZED ({CLIENT_IDENTITY_GROUPS}),
    spend AS (
        SELECT client_id, amount,
               CASE WHEN client_id NOT IN (SELECT client_id FROM ({cleaning.CLEAN_CLIENTS})) THEN amount END AS lost
        FROM ({cleaning.kept(cleaning.purchase_outcomes("FROM groups"), PURCHASE_COLUMNS)}))
    SELECT group_id, group_size, {money_sum()} AS total_achats, count(amount) AS nb_achats,
           {money_sum("lost")} AS recovered_amount, count(lost) AS nb_recovered
    FROM groups LEFT JOIN spend USING (client_id)
    GROUP BY group_id, group_size"""
