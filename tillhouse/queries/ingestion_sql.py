"""DuckDB reference queries for the ingestion jobs."""

from tillhouse.plans.gold import SUMMARY_COLUMNS
from tillhouse.queries.cleaning_sql import client_outcomes, kept, purchase_outcomes
from tillhouse.queries.inputs_sql import (
    as_amount,
    as_date,
    as_id,
    matches_pattern,
    money_sum,
    present,
)
from tillhouse.queries.tables_sql import monthly_sales_query, client_summary_query
from tillhouse.schemas import CLIENT_COLUMNS, PURCHASE_COLUMNS

LAND_RAW = """
    SELECT dataset, file_id, count(*) AS n_lines, CAST(sum(strlen(line_text) + 1) AS BIGINT) AS n_bytes
    FROM source_lines GROUP BY ALL"""

BRONZE_FLOW = """
    SELECT dataset, file_id, row_number() OVER (PARTITION BY dataset, file_id ORDER BY line_id) AS line_no,
           line_text
    FROM source_lines"""

_FIELD_PATTERN = '("(?:[^"]|"")*"|[^",]*),'

_SPLIT_LINES = f"""
    SELECT *, CASE WHEN regexp_full_match(line_text || ',', '(?:{_FIELD_PATTERN})+')
                   THEN [CASE WHEN f[1] = '"' THEN replace(f[2:-2], '""', '"') ELSE f END
                         FOR f IN regexp_extract_all(line_text || ',', '{_FIELD_PATTERN}', 1)] END AS fields
    FROM ({BRONZE_FLOW})"""

_DATA_LINES = f"""
    WITH lines AS MATERIALIZED ({_SPLIT_LINES})
    SELECT dataset, file_id, d.line_no, d.line_text, h.fields AS names,
           CASE WHEN len(d.fields) = len(h.fields) THEN d.fields END AS fields
    FROM lines d JOIN lines h USING (dataset, file_id)
    WHERE h.line_no = 1 AND d.line_no > 1 AND d.line_text <> ''"""


def _text_records(dataset: str, columns: tuple[str, ...]) -> str:
    select_list = ", ".join(
        f"nullif(fields[list_position(names, '{name}')], '') AS {name}"
        for name in columns
    )
    return f"""
        SELECT file_id, line_no, {select_list}, CASE WHEN fields IS NULL THEN line_text END AS corrupt_record
        FROM ({_DATA_LINES}) WHERE dataset = '{dataset}'"""


def _valid_records_with_seq(records_query: str) -> str:
    return f"""(SELECT row_number() OVER (ORDER BY file_id, line_no) AS seq, *
                FROM ({records_query}) WHERE corrupt_record IS NULL)"""


_PURCHASE_RECORDS = _text_records("purchases", PURCHASE_COLUMNS)
_PARSERS = {
    "purchase_id": as_id,
    "client_id": as_id,
    "date_purchase": as_date,
    "amount": as_amount,
}

CSV_SCAN_CLIENTS = _text_records("clients", CLIENT_COLUMNS)

_PARSE_FAILURE_FLAGS = [
    f"CAST({present(name)} IS NOT NULL AND {parser(name)} IS NULL AS INTEGER)"
    for name, parser in _PARSERS.items()
]

CSV_SCAN_PURCHASES = f"""
    SELECT file_id, line_no, {", ".join(f"{parser(name)} AS {name}" for name, parser in _PARSERS.items())},
           {present("product")} AS product, {" + ".join(_PARSE_FAILURE_FLAGS)} AS n_unreadable, corrupt_record
    FROM ({_PURCHASE_RECORDS})"""

CSV_INFER_TYPES = f"""
    WITH columns AS (
        SELECT dataset, file_id, generate_subscripts(fields, 1) AS place, unnest(fields) AS column_name
        FROM ({_SPLIT_LINES}) WHERE line_no = 1 AND line_text <> ''),
    cells AS (
        FROM (SELECT dataset, file_id, generate_subscripts(fields, 1) AS place, unnest(fields) AS cell
              FROM ({_DATA_LINES}))
        WHERE {present("cell")} IS NOT NULL)
    SELECT dataset, file_id, CAST(place AS INTEGER) AS column_no, column_name,
           CASE WHEN count(cell) = 0 THEN 'string'
                WHEN bool_and({matches_pattern("cell", "[+-]?[0-9]{1,18}")}) THEN 'bigint'
                WHEN count({as_amount("cell")}) = count(cell) THEN 'double'
                WHEN count({as_date("cell")}) = count(cell) THEN 'timestamp'
                ELSE 'string' END AS dtype,
           count(cell) AS n_values
    FROM columns LEFT JOIN cells USING (dataset, file_id, place)
    GROUP BY dataset, file_id, place, column_name"""

_CLIENT_OUTCOMES = client_outcomes(_valid_records_with_seq(CSV_SCAN_CLIENTS))
_CLIENTS = kept(_CLIENT_OUTCOMES, CLIENT_COLUMNS)
_PURCHASE_OUTCOMES = purchase_outcomes(
    _CLIENTS, _valid_records_with_seq(_PURCHASE_RECORDS)
)
_PURCHASES = kept(_PURCHASE_OUTCOMES, PURCHASE_COLUMNS)

END_TO_END_REFRESH = client_summary_query(f"({_CLIENTS})", f"({_PURCHASES})")
END_TO_END_RESTART = monthly_sales_query(f"({_PURCHASES})")

SERVE_EXTRA_COLUMNS = f"""
    WITH extras AS MATERIALIZED (
        FROM (SELECT DISTINCT unnest(fields) AS column_name
              FROM ({_SPLIT_LINES}) WHERE dataset = 'clients' AND line_no = 1)
        WHERE column_name NOT IN {("", *SUMMARY_COLUMNS)}),
    kept_lines AS (
        SELECT o.client_id, names, fields
        FROM ({_CLIENT_OUTCOMES}) o JOIN {_valid_records_with_seq(CSV_SCAN_CLIENTS)} USING (seq)
        JOIN (FROM ({_DATA_LINES}) WHERE dataset = 'clients') USING (file_id, line_no)
        WHERE reason IS NULL)
    SELECT client_id, column_name, {present("fields[list_position(names, column_name)]")} AS column_value, total_achats,
           CAST({len(SUMMARY_COLUMNS)} + (SELECT count(*) FROM extras) AS INTEGER) AS n_fields
    FROM kept_lines JOIN ({END_TO_END_REFRESH}) USING (client_id), extras"""

FILE_LOAD_REPORT = f"""
    WITH files AS (
        SELECT dataset, file_id, count(*) AS n_lines,
               DATE '2023-12-31' + CAST(row_number() OVER (PARTITION BY dataset ORDER BY file_id) AS INTEGER) AS day
        FROM source_lines WHERE dataset IN ('clients', 'purchases') GROUP BY dataset, file_id),
    outcomes AS (
        SELECT dataset, file_id, 'corrupt' AS reason, NULL AS amount FROM ({_DATA_LINES}) WHERE fields IS NULL
        UNION ALL
        SELECT 'clients', file_id, coalesce(reason, 'kept'), NULL
        FROM ({_CLIENT_OUTCOMES}) JOIN {_valid_records_with_seq(CSV_SCAN_CLIENTS)} USING (seq)
        UNION ALL
        SELECT 'purchases', file_id, coalesce(reason, 'kept'), CASE WHEN reason IS NULL THEN o.amount END
        FROM ({_PURCHASE_OUTCOMES}) o JOIN {_valid_records_with_seq(_PURCHASE_RECORDS)} USING (seq))
    SELECT dataset, dataset || '_' || day || '.csv' AS file_name, n_lines,
           count(*) FILTER (reason = 'corrupt') AS n_corrupt,
           count(*) FILTER (reason NOT IN ('corrupt', 'kept')) AS n_rejected,
           count(*) FILTER (reason = 'kept') AS n_kept, {money_sum()} AS kept_ca
    FROM files LEFT JOIN outcomes USING (dataset, file_id)
    GROUP BY dataset, day, n_lines"""
