"""Helpers for handling missing values, whitespace and email addresses in raw text."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import btrim, lit, lower, substring, when

# Null markers in source files: the empty string and the tokens that pandas treats as missing.
MISSING_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# The characters with Unicode's White_Space property.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Matches a well-formed email address after trimming and lowercasing.
EMAIL_PATTERN = r"[a-z0-9._%+-]+@[a-z0-9.-]+\.[a-z]{2,}"


def matches_fully(text: Column, pattern: str) -> Column:
    """Check whether the entire string matches the pattern. Unlike `$`, the anchor rejects a trailing newline."""
    return text.rlike(rf"^(?:{pattern})\z")


def null_if_missing(text: Column, tokens: Sequence[str] = MISSING_TOKENS) -> Column:
    """Replace missing-value tokens with null. Whitespace-only strings and padded tokens are left unchanged."""
    return when(~text.isin(*tokens), text)


def strip(text: Column) -> Column:
    """Trim leading and trailing Unicode whitespace."""
    # Trimming by a character set is slow, so skip it when both ends are printable ASCII.
    is_trimmed = text.between("!", "~") & substring(text, -1, 1).between("!", "~")
    return when(is_trimmed, text).otherwise(btrim(text, lit(WHITE_SPACE)))


def normalize_email(text: Column) -> Column:
    """Trim and lowercase an email address for comparison and storage."""
    return lower(strip(text))


def is_email(text: Column) -> Column:
    """Check whether a normalized email address is well formed."""
    return matches_fully(text, EMAIL_PATTERN)
