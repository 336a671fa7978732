"""Individual cleaning steps applied to the bronze tables to show the effect of each in isolation."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.analytics import audits
from tillhouse.functions.values import read_date, read_id
from tillhouse.operators import rules
from tillhouse.operators.dedup import keep_first_sequentially
from tillhouse.plans import cleaning
from tillhouse.queries.inputs import AS_OF, load, load_bronze
from tillhouse.schemas import PURCHASE_COLUMNS, SEQ
from tillhouse.sources.scratch import materialize

# Non-ISO date formats observed in point-of-sale data.
DAY_FORMATS = ("dd/MM/yyyy", "yyyy/MM/dd", "yyyyMMdd")


def drop_missing(spark: SparkSession, folder: str) -> DataFrame:
    """Drop raw purchases missing either ID, the date or the amount. Unparseable values do not count as missing."""
    required_columns = list(cleaning.PURCHASE_PARSERS)
    raw_df = rules.nullify_missing(
        _purchases(spark, folder, *PURCHASE_COLUMNS), required_columns
    )
    return rules.accepted(rules.require_values(raw_df, required_columns))


def fill_defaults(spark: SparkSession, folder: str) -> DataFrame:
    """Fill missing raw client names and countries with `Unknown`."""
    return rules.fill_defaults(
        _clients(spark, folder, "name", "country"), cleaning.CLIENT_DEFAULTS
    )


def strip_text(spark: SparkSession, folder: str) -> DataFrame:
    """Trim leading and trailing whitespace from raw client names and countries."""
    return rules.strip_text(
        _clients(spark, folder, "name", "country"), ["name", "country"]
    )


def coerce_types(spark: SparkSession, folder: str) -> DataFrame:
    """Parse each raw purchase's IDs, date and amount, setting missing or unparseable values to null."""
    return rules.convert(
        _purchases(spark, folder, *cleaning.PURCHASE_PARSERS), cleaning.PURCHASE_PARSERS
    )


def drop_future(spark: SparkSession, folder: str) -> DataFrame:
    """Drop raw purchases whose date is missing, unparseable or in the future."""
    return _filter_valid_dates(
        rules.convert(
            _purchases(spark, folder, "date_purchase"), {"date_purchase": read_date}
        )
    )


def parse_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Filter like `drop_future`, but also parse known non-ISO date formats and record which format matched."""
    return _filter_valid_dates(
        rules.read_dates(
            _purchases(spark, folder, "date_purchase"), "date_purchase", DAY_FORMATS
        )
    )


def normalize_emails(spark: SparkSession, folder: str) -> DataFrame:
    """Trim and lowercase raw client emails, setting missing values to null."""
    return rules.normalize_emails(
        rules.nullify_missing(_clients(spark, folder, "email"), ["email"]), "email"
    )


def validate_emails(spark: SparkSession, folder: str) -> DataFrame:
    """Return raw clients whose normalized email is well formed."""
    return rules.accepted(rules.require_email(normalize_emails(spark, folder), "email"))


def positive_amounts(spark: SparkSession, folder: str) -> DataFrame:
    """Return raw purchases whose amount parses to a positive number."""
    return audits.filter_positive_amounts(
        load(spark, folder, "bronze_purchases")
    ).select(SEQ, "amount")


def iqr_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Remove IQR outliers from the positive amounts using exact quartiles."""
    return _remove_outliers(positive_amounts(spark, folder), approximate=False)


def iqr_filter_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Remove IQR outliers from the positive amounts using approximate quartiles."""
    return _remove_outliers(positive_amounts(spark, folder), approximate=True)


def known_clients_only(spark: SparkSession, folder: str) -> DataFrame:
    """Return raw purchases whose client ID exists in the cleaned clients."""
    raw_clients_df, raw_purchases_df = load_bronze(spark, folder)
    purchases_df = rules.convert(
        raw_purchases_df.select(SEQ, "client_id"), {"client_id": read_id}
    )
    return rules.accepted(
        cleaning.require_known_client(
            purchases_df, cleaning.clean_clients(raw_clients_df, AS_OF).rows()
        )
    )


def dedup_cascade(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate raw clients by ID, then by email, keeping the first record. Rows missing either key are dropped."""
    dedup_keys = ["client_id", "email"]
    validated_df = (
        _clients(spark, folder, *dedup_keys)
        .transform(rules.convert, {"client_id": read_id})
        .transform(rules.nullify_missing, ["email"])
        .transform(rules.normalize_emails, "email")
        .transform(rules.require_values, dedup_keys)
    )
    return keep_first_sequentially(rules.accepted(validated_df), dedup_keys, SEQ)


def _clients(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    return load(spark, folder, "bronze_clients").select(SEQ, *columns)


def _purchases(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    return load(spark, folder, "bronze_purchases").select(SEQ, *columns)


def _filter_valid_dates(purchases: DataFrame) -> DataFrame:
    return (
        purchases.transform(
            rules.require_values, ["date_purchase"], rules.INVALID_DATES
        )
        .transform(rules.require_past, "date_purchase", AS_OF)
        .transform(rules.accepted)
    )


def _remove_outliers(amounts_df: DataFrame, approximate: bool) -> DataFrame:
    amounts_df = materialize(amounts_df)
    bounds = cleaning.compute_amount_bounds(amounts_df, approximate)
    return rules.accepted(
        rules.require_within_bounds(
            amounts_df, "amount", bounds.lower_bound, bounds.upper_bound
        )
    )
