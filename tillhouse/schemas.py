"""Input table schemas, and their data and lineage columns.

The French column names come from the shop: *achat* purchase, *chiffre d'affaires* or *ca* revenue, *panier moyen*
average order value, *prix moyen* average price, *ventes* sales, *mois* month, *inscription* signup.
"""

CLIENT_COLUMNS = ("client_id", "name", "email", "date_inscription", "country")
PURCHASE_COLUMNS = ("purchase_id", "client_id", "date_purchase", "amount", "product")
DATASET_COLUMNS = {"clients": CLIENT_COLUMNS, "purchases": PURCHASE_COLUMNS}

# Unique sequence key that sorts raw records in file order. It may be of any sortable type.
SEQ = "seq"
LANDED_AT = "landed_at"

# Ingestion metadata columns that record where and when a record arrived.
LINEAGE_COLUMNS = (SEQ, "delivery_id", LANDED_AT)

UNKNOWN = "Unknown"
UNKNOWN_PRODUCT = "Unknown Product"

# Label for a filter or subtotal that includes all values.
ALL_LABEL = "Tous"

TABLE_SCHEMAS = {
    "source_lines": "line_id bigint, file_id bigint, dataset string, line_text string",
    "bronze_clients": (
        "seq bigint, client_id string, name string, email string, date_inscription string, country string, "
        "landed_at timestamp_ntz"
    ),
    "bronze_purchases": (
        "seq bigint, purchase_id string, client_id string, date_purchase string, amount string, "
        "product string, landed_at timestamp_ntz"
    ),
    "mended_clients": (
        "mend_id bigint, seq bigint, client_id string, name string, email string, date_inscription string, "
        "country string, mended_at timestamp_ntz"
    ),
    "mended_purchases": (
        "mend_id bigint, seq bigint, purchase_id string, client_id string, date_purchase string, amount string, "
        "product string, mended_at timestamp_ntz"
    ),
    "client_accounts": (
        "client_id bigint, name string, email string, date_inscription timestamp_ntz, country string"
    ),
    "purchases": (
        "purchase_id bigint, client_id bigint, date_purchase timestamp_ntz, amount double, product string"
    ),
    "purchase_deliveries": (
        "delivery_id bigint, purchase_id bigint, client_id bigint, date_purchase timestamp_ntz, "
        "amount double, product string, landed_at timestamp_ntz"
    ),
    "lookup_requests": "request_id bigint, route string, client_id bigint, product string, mois string",
    "client_searches": "search_id bigint, country string, min_total double, page_limit int, page_skip int",
    "load_results": (
        "load_id bigint, run_id bigint, collection_name string, finished_at timestamp_ntz, "
        "record_count bigint, elapsed_time double"
    ),
}
