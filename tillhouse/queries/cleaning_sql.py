"""DuckDB reference queries for the cleaning jobs."""

from tillhouse.queries.inputs_sql import (
    AS_OF,
    as_amount,
    as_date,
    as_id,
    money_sum,
    present,
    quartile_bounds,
    stripped,
)
from tillhouse.queries.tables_sql import gold_rows_query, client_summary_query
from tillhouse.schemas import CLIENT_COLUMNS, PURCHASE_COLUMNS

VALID_EMAIL_PREDICATE = (
    r"regexp_full_match(email, '[a-z0-9._%+-]+@[a-z0-9.-]+\.[a-z]{2,}')"
)


def validated_clients(raw_table: str = "bronze_clients", as_of: str = AS_OF) -> str:
    """Return SQL for typed client records, with the first failed row-level rule as `reason`."""
    return f"""
        SELECT *, CASE WHEN client_id IS NULL OR email IS NULL THEN 'null_critical'
                       WHEN date_inscription IS NULL THEN 'invalid_dates'
                       WHEN date_inscription > {as_of} THEN 'future_dates'
                       WHEN NOT {VALID_EMAIL_PREDICATE} THEN 'invalid_emails' END AS reason
        FROM (SELECT seq, client_id AS raw_id, {as_id("client_id")} AS client_id,
                     coalesce({stripped(present("name"))}, 'Unknown') AS name,
                     lower({stripped(present("email"))}) AS email,
                     {as_date("date_inscription")} AS date_inscription,
                     coalesce({stripped(present("country"))}, 'Unknown') AS country
              FROM {raw_table})"""


def validated_purchases(raw_table: str = "bronze_purchases", as_of: str = AS_OF) -> str:
    """Return SQL for typed purchase records, with the first failed row-level rule as `reason`."""
    return f"""
        SELECT *, CASE WHEN purchase_id IS NULL OR client_id IS NULL OR lacks_value THEN 'null_critical'
                       WHEN date_purchase IS NULL THEN 'invalid_dates'
                       WHEN date_purchase > {as_of} THEN 'future_dates'
                       WHEN coalesce(amount, 0) <= 0 THEN 'invalid_amounts' END AS reason
        FROM (SELECT seq, purchase_id AS raw_id, {as_id("purchase_id")} AS purchase_id,
                     {as_id("client_id")} AS client_id, {as_date("date_purchase")} AS date_purchase,
                     {as_amount("amount")} AS amount,
                     coalesce({stripped(present("product"))}, 'Unknown Product') AS product,
                     {present("amount")} IS NULL OR {present("date_purchase")} IS NULL AS lacks_value
              FROM {raw_table})"""


def _tag_duplicates(query: str, key: str) -> str:
    is_duplicate = f"row_number() OVER (PARTITION BY reason, {key} ORDER BY seq) > 1"
    return f"SELECT * REPLACE (coalesce(reason, CASE WHEN {is_duplicate} THEN 'duplicates' END) AS reason) FROM ({query})"


def client_outcomes(raw_table: str = "bronze_clients", as_of: str = AS_OF) -> str:
    """Return SQL for all client records with their rejection `reason`, if any."""
    return _tag_duplicates(
        _tag_duplicates(validated_clients(raw_table, as_of), "client_id"), "email"
    )


def purchase_outcomes(
    clients: str, raw_table: str = "bronze_purchases", as_of: str = AS_OF
) -> str:
    """Return SQL for all purchase records with their rejection `reason`, if any, given a query of valid clients."""
    validated_query = f"""
        WITH known AS MATERIALIZED (
            SELECT * REPLACE (coalesce(reason, CASE WHEN client_id NOT IN (SELECT client_id FROM ({clients}))
                                                    THEN 'invalid_clients' END) AS reason)
            FROM ({validated_purchases(raw_table, as_of)})),
        bounds AS ({quartile_bounds("(FROM known WHERE reason IS NULL)")})
        SELECT known.* REPLACE (coalesce(reason, CASE WHEN amount NOT BETWEEN lower_bound AND upper_bound
                                                      THEN 'outliers' END) AS reason)
        FROM known LEFT JOIN bounds ON true"""
    return _tag_duplicates(validated_query, "purchase_id")


def kept(outcomes_query: str, columns: tuple[str, ...]) -> str:
    """Return SQL for the records that pass all cleaning rules."""
    return f"SELECT {', '.join(columns)} FROM ({outcomes_query}) WHERE reason IS NULL"


def select_raw_columns(table: str, columns: tuple[str, ...]) -> str:
    """Return SQL selecting a raw table's data columns, with missing values normalized to null."""
    return f"SELECT {', '.join(f'{present(name)} AS {name}' for name in columns)} FROM {table}"


def profile_query(query: str, columns: tuple[str, ...]) -> str:
    """Return SQL computing `total_rows`, `missing_values` and `duplicates` for a query."""
    return f"""
        WITH cells AS MATERIALIZED ({query})
        SELECT count(*) AS total_rows,
               {" + ".join(f"count(*) - count({name})" for name in columns)} AS missing_values,
               count(*) - (SELECT count(*) FROM (SELECT DISTINCT {", ".join(columns)} FROM cells)) AS duplicates
        FROM cells"""


def _report(outcomes_query: str, reasons: str) -> str:
    removed_counts = ", ".join(
        f"count(*) FILTER (reason = '{name}') AS removed_{name}"
        for name in reasons.split()
    )
    return f"""
        SELECT count(*) AS initial_rows, {removed_counts}, count(*) - count(reason) AS final_rows,
               coalesce(100 * count(reason) / nullif(count(*), 0), 0) AS data_loss_percentage
        FROM ({outcomes_query})"""


def _quality_summary_query(
    dataset: str, cleaned_query: str, columns: tuple[str, ...]
) -> str:
    return f"""
        SELECT '{dataset}' AS dataset, a.total_rows AS initial_rows, a.missing_values AS initial_missing,
               a.duplicates AS initial_duplicates, b.total_rows AS final_rows,
               b.missing_values AS final_missing, b.duplicates AS final_duplicates,
               coalesce(100 * (a.total_rows - b.total_rows) / nullif(a.total_rows, 0), 0) AS data_loss_percentage
        FROM ({profile_query(select_raw_columns(f"bronze_{dataset}", columns), columns)}) a
        POSITIONAL JOIN ({profile_query(cleaned_query, columns)}) b"""


CLIENT_OUTCOMES = client_outcomes()
CLEAN_CLIENTS = kept(CLIENT_OUTCOMES, CLIENT_COLUMNS)
PURCHASE_OUTCOMES = purchase_outcomes(CLEAN_CLIENTS)
CLEAN_PURCHASES = kept(PURCHASE_OUTCOMES, PURCHASE_COLUMNS)

CLIENTS_CLEANING_REPORT = _report(
    CLIENT_OUTCOMES,
    "null_critical invalid_dates future_dates invalid_emails duplicates",
)

PURCHASES_CLEANING_REPORT = _report(
    PURCHASE_OUTCOMES,
    "null_critical invalid_dates future_dates invalid_amounts invalid_clients outliers duplicates",
)

SILVER_FLOW = f"""
    {_quality_summary_query("clients", CLEAN_CLIENTS, CLIENT_COLUMNS)}
    UNION ALL {_quality_summary_query("purchases", CLEAN_PURCHASES, PURCHASE_COLUMNS)}"""

REJECTED_ROWS = f"""
    SELECT 'clients' AS dataset, seq, reason, raw_id FROM ({CLIENT_OUTCOMES}) WHERE reason IS NOT NULL
    UNION ALL
    SELECT 'purchases', seq, reason, raw_id FROM ({PURCHASE_OUTCOMES}) WHERE reason IS NOT NULL"""

TOP_CLIENTS_FROM_BRONZE = f"""
    SELECT CAST(row_number() OVER (ORDER BY total_achats DESC, client_id) AS INTEGER) AS rank_no, *
    FROM ({client_summary_query(f"({CLEAN_CLIENTS})", f"({CLEAN_PURCHASES})")})
    QUALIFY rank_no <= 10"""

CLIENT_HISTORY = f"""
    WITH openers AS (
        SELECT *, (name, email, date_inscription, country) AS details
        FROM ({validated_clients()}) JOIN (SELECT seq, landed_at FROM bronze_clients) USING (seq)
        WHERE reason IS NULL
        QUALIFY details IS DISTINCT FROM lag(details) OVER (PARTITION BY client_id ORDER BY landed_at, seq))
    SELECT client_id, CAST(row_number() OVER versions AS INTEGER) AS version_no, seq, name, email, date_inscription,
           country, landed_at AS valid_from, lead(landed_at) OVER versions AS valid_to
    FROM openers WINDOW versions AS (PARTITION BY client_id ORDER BY landed_at, seq)"""


def _latest_corrections(dataset: str, columns: tuple[str, ...]) -> str:
    return f"""
        SELECT seq, {", ".join(columns)} FROM mended_{dataset}
        WHERE seq IN (SELECT seq FROM {dataset}_before WHERE reason IS NOT NULL)
        QUALIFY mend_id = max(mend_id) OVER (PARTITION BY seq)"""


def _deduplicate_new_rows(query: str, key: str, existing_table: str) -> str:
    return f"""
        FROM ({query}) WHERE reason IS NULL AND {key} NOT IN (SELECT {key} FROM {existing_table})
        QUALIFY seq = min(seq) OVER (PARTITION BY {key})"""


def _gold_rows(prefix: str) -> str:
    aggregates = f"count(amount) AS {prefix}_nb, {money_sum()} AS {prefix}_ca"
    table_names = ("client_summary", "product_stats", "monthly_sales")
    return gold_rows_query(
        f"{prefix}_clients", f"{prefix}_purchases", table_names, aggregates
    )


_REACHED_OUTLIER_RULE = "(FROM purchases_before WHERE coalesce(reason, '') IN ('', 'outliers', 'duplicates'))"
_NEW_IDS = _deduplicate_new_rows(
    validated_clients("client_mends"), "client_id", "old_clients"
)

_REPROCESSED_PURCHASES = f"""
    FROM ({validated_purchases("retried")}) LEFT JOIN bounds ON true
    WHERE client_id IN (SELECT client_id FROM new_clients)
      AND coalesce(amount BETWEEN lower_bound AND upper_bound, true)"""

QUARANTINE_RESUBMIT = f"""
    WITH clients_before AS MATERIALIZED ({CLIENT_OUTCOMES}),
    old_clients AS (FROM clients_before WHERE reason IS NULL),
    purchases_before AS MATERIALIZED ({purchase_outcomes("FROM old_clients")}),
    old_purchases AS (FROM purchases_before WHERE reason IS NULL),
    bounds AS ({quartile_bounds(_REACHED_OUTLIER_RULE)}),
    client_mends AS ({_latest_corrections("clients", CLIENT_COLUMNS)}),
    purchase_mends AS MATERIALIZED ({_latest_corrections("purchases", PURCHASE_COLUMNS)}),
    new_clients AS MATERIALIZED (
        FROM old_clients UNION ALL BY NAME ({_deduplicate_new_rows(_NEW_IDS, "email", "old_clients")})),
    retried AS MATERIALIZED (
        FROM purchase_mends UNION ALL BY NAME
        FROM bronze_purchases ANTI JOIN purchase_mends USING (seq) ANTI JOIN old_purchases USING (seq)),
    new_purchases AS MATERIALIZED (
        FROM old_purchases UNION ALL BY NAME ({_deduplicate_new_rows(_REPROCESSED_PURCHASES, "purchase_id", "old_purchases")}))
    SELECT table_name, row_key, old_nb, new_nb, old_ca, new_ca
    FROM ({_gold_rows("new")}) LEFT JOIN ({_gold_rows("old")}) USING (table_name, row_key)
    WHERE old_nb IS DISTINCT FROM new_nb"""
