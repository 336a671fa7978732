"""Cleaning and validation steps, designed to be chained with `DataFrame.transform`.

Rules tag rows with a rejection reason instead of dropping them; the first failed rule takes precedence. The clean
table, the quarantine and the per-rule counts all derive from the same tagged DataFrame, so they stay consistent.
"""

from collections.abc import Callable, Mapping, Sequence
from datetime import datetime
from functools import partial, reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct, when

from tillhouse.functions.columns import quoted_column_names, with_pushdown_barrier
from tillhouse.functions.dates import timestamp_ntz_literal
from tillhouse.functions.text import (
    MISSING_TOKENS,
    is_email,
    normalize_email,
    null_if_missing,
    strip,
)
from tillhouse.functions.values import AMOUNT_LIMIT, read_date, to_iso_date
from tillhouse.operators.dedup import find_duplicate_keys
from tillhouse.operators.joins import lookup_join, measured
from tillhouse.sources.scratch import materialize

# Cutoff for future dates: a fixed timestamp, or the name of a column holding a per-row timestamp.
AsOf = datetime | str

REASON_COLUMN = "_reason"

NULL_CRITICAL = "null_critical"
INVALID_DATES = "invalid_dates"
FUTURE_DATES = "future_dates"
INVALID_EMAILS = "invalid_emails"
INVALID_AMOUNTS = "invalid_amounts"
INVALID_CLIENTS = "invalid_clients"
OUTLIERS = "outliers"
DUPLICATES = "duplicates"


def convert(
    df: DataFrame, readers: Mapping[str, Callable[[Column], Column]]
) -> DataFrame:
    """Replace each column named in `readers` with the result of its conversion function."""
    return df.withColumns({name: reader(col(name)) for name, reader in readers.items()})


def nullify_missing(
    df: DataFrame, columns: Sequence[str], tokens: Sequence[str] = MISSING_TOKENS
) -> DataFrame:
    """Replace missing-value tokens with null."""
    return convert(df, dict.fromkeys(columns, partial(null_if_missing, tokens=tokens)))


def strip_text(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Trim leading and trailing whitespace, so that blank strings become empty."""
    return convert(df, dict.fromkeys(columns, strip))


def read_dates(df: DataFrame, column: str, day_formats: Sequence[str]) -> DataFrame:
    """Parse a date column in ISO format or any of `day_formats`, and add each row's `matched_format`."""
    normalized = strip_text(df, [column]).withColumn(
        "_date", to_iso_date(col(column), day_formats)
    )
    parsed_columns = {
        column: read_date(col("_date.text")),
        "matched_format": col("_date.format"),
    }
    return (
        with_pushdown_barrier(normalized, "_date")
        .withColumns(parsed_columns)
        .drop("_date")
    )


def normalize_emails(df: DataFrame, column: str) -> DataFrame:
    """Trim and lowercase email addresses."""
    return convert(df, {column: normalize_email})


def fill_defaults(df: DataFrame, defaults: Mapping[str, str]) -> DataFrame:
    """Fill missing values in raw string columns with per-column defaults."""
    return nullify_missing(df, list(defaults)).fillna(dict(defaults))


def tag_rejected(df: DataFrame, reason: str, condition: Column) -> DataFrame:
    """Tag rows matching `condition` with `reason`, unless an earlier rule has tagged them."""
    tag = when(condition, reason)
    return df.withColumn(
        REASON_COLUMN,
        coalesce(REASON_COLUMN, tag) if REASON_COLUMN in df.columns else tag,
    )


def require_values(
    df: DataFrame, columns: Sequence[str], reason: str = NULL_CRITICAL
) -> DataFrame:
    """Reject rows with a null in any of the columns."""
    return tag_rejected(
        df, reason, reduce(or_, [col(name).isNull() for name in columns])
    )


def require_past(df: DataFrame, column: str, as_of: AsOf) -> DataFrame:
    """Reject dates strictly after `as_of`."""
    cutoff = col(as_of) if isinstance(as_of, str) else timestamp_ntz_literal(as_of)
    return tag_rejected(df, FUTURE_DATES, col(column) > cutoff)


def require_email(df: DataFrame, column: str) -> DataFrame:
    """Reject null or malformed email addresses. The column should already be normalized."""
    return tag_rejected(
        df, INVALID_EMAILS, col(column).isNull() | ~is_email(col(column))
    )


def require_positive(df: DataFrame, column: str) -> DataFrame:
    """Reject amounts that are null, NaN, non-positive, or at least `AMOUNT_LIMIT`."""
    amount = col(column)
    return tag_rejected(
        df, INVALID_AMOUNTS, amount.isNull() | (amount <= 0) | (amount >= AMOUNT_LIMIT)
    )


def require_foreign_key(
    df: DataFrame, parents: DataFrame, key: str, reason: str, spread_by: str
) -> DataFrame:
    """Reject rows whose key is absent from `parents`, which must have one row per key."""
    joined = lookup_join(
        df,
        parents.select(key, lit(True).alias("_known")),
        [key],
        "left",
        spread_by=spread_by,
    )
    return tag_rejected(
        joined.select(*quoted_column_names(df), "_known"),
        reason,
        col("_known").isNull(),
    ).drop("_known")


def require_within_bounds(
    df: DataFrame, column: str, lower: float | None, upper: float | None
) -> DataFrame:
    """Reject values outside the inclusive range [`lower`, `upper`]. If both bounds are None, nothing is rejected."""
    return tag_rejected(df, OUTLIERS, ~col(column).between(lit(lower), lit(upper)))


def tag_duplicates(tagged: DataFrame, key: str, order_by: str) -> DataFrame:
    """Reject all but the first untagged row per key. Only duplicate keys are joined back."""
    duplicates = measured(
        find_duplicate_keys(accepted(tagged), [key], order_by).select(
            key, col("first").alias("_first")
        )
    )
    joined = lookup_join(tagged, duplicates, [key], "left", spread_by=order_by)
    return tag_rejected(joined, DUPLICATES, col(order_by) > col("_first")).select(
        *quoted_column_names(tagged)
    )


def accepted(tagged: DataFrame) -> DataFrame:
    """Return the rows that passed every rule."""
    return (
        with_pushdown_barrier(tagged, REASON_COLUMN)
        .filter(col(REASON_COLUMN).isNull())
        .drop(REASON_COLUMN)
    )


def rejected(tagged: DataFrame) -> DataFrame:
    """Return the rows that failed a rule, each with its `reason`."""
    return (
        with_pushdown_barrier(tagged, REASON_COLUMN)
        .filter(col(REASON_COLUMN).isNotNull())
        .withColumnRenamed(REASON_COLUMN, "reason")
    )


def split_valid_and_rejected(
    raw: DataFrame, validate: Callable[[DataFrame], DataFrame]
) -> tuple[DataFrame, DataFrame]:
    """Run `validate` once. Return the cleaned valid rows, and the rejected rows in raw form with a `reason`."""
    tagged = validate(raw.withColumn("_raw", struct("*")))
    materialized = materialize(
        tagged.withColumn("_raw", when(col(REASON_COLUMN).isNotNull(), col("_raw")))
    )
    return accepted(materialized).drop("_raw"), rejected(materialized).select(
        "_raw.*", "reason"
    )
