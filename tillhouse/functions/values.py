"""Parse IDs, dates and amounts from raw text. Malformed input returns null instead of raising an error.

Each parser validates the format before casting, because Spark's casts are too lenient: they accept `2024`
as a timestamp, and `1.5f` and `Infinity` as numbers. The untrimmed value is tried first, so the common case
costs one regex match and no trimming.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    greatest,
    least,
    lit,
    nullif,
    regexp_replace,
    struct,
    substring_index,
    when,
)

from tillhouse.functions.text import WHITE_SPACE, matches_fully

INTEGER_PATTERN = r"[+-]?[0-9]{1,18}"
ID_PATTERN = INTEGER_PATTERN + r"(?:\.[0-9]*)?"
DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}(?:[ T](?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?"
AMOUNT_PATTERN = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"

AMOUNT_LIMIT = 1e14
ISO_FORMAT = "iso"

_DATE_FIELD_PATTERNS = {
    "yyyy": "(?<year>[0-9]{4})",
    "MM": "(?<month>[0-9]{2})",
    "dd": "(?<day>[0-9]{2})",
}


def _strip_and_validate(text: Column, pattern: str) -> Column:
    """Return the trimmed text if it matches the pattern, otherwise null."""
    trimmed = btrim(text, lit(WHITE_SPACE))
    return when(matches_fully(text, pattern), text).when(
        matches_fully(trimmed, pattern), trimmed
    )


def read_id(text: Column) -> Column:
    """Parse an ID as a long without precision loss. Fractions are truncated, so `007`, `7.0` and `7.5` are all 7."""
    return substring_index(_strip_and_validate(text, ID_PATTERN), ".", 1).try_cast(
        "long"
    )


def read_date(text: Column) -> Column:
    """Parse a valid `yyyy-MM-dd` date, with an optional `HH:mm:ss` time, as `timestamp_ntz`."""
    return _strip_and_validate(text, DATE_PATTERN).try_cast("timestamp_ntz")


def read_amount(text: Column) -> Column:
    """Parse a decimal number with an optional exponent. Returns null unless its magnitude is below 10^14."""
    number = _strip_and_validate(text, AMOUNT_PATTERN).try_cast("double")
    # Clamping and then nulling out the bounds parses the text once, whereas `when` would parse it twice.
    lower_bound = lit(-AMOUNT_LIMIT)
    upper_bound = lit(AMOUNT_LIMIT)
    return nullif(
        nullif(least(greatest(number, lower_bound), upper_bound), lower_bound),
        upper_bound,
    )


def finite(number: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return when(F.abs(number) < float("inf"), number)


def to_iso_date(trimmed: Column, date_formats: Sequence[str]) -> Column:
    """Normalize a date string for `read_date`, returning a struct of the ISO `text` and its source `format`.

    ISO is tried first, then each of `date_formats`, which consist of `yyyy`, `MM`, `dd` and separators.
    The result is independent of the session's time zone and date parser settings.
    """

    def build_result(text: Column, format_name: str) -> Column:
        return struct(text.alias("text"), lit(format_name).alias("format"))

    result = when(
        matches_fully(trimmed, DATE_PATTERN), build_result(trimmed, ISO_FORMAT)
    )
    for date_format in date_formats:
        pattern = _date_format_to_regex(date_format)
        iso_text = regexp_replace(trimmed, pattern, "${year}-${month}-${day}")
        result = result.when(
            matches_fully(trimmed, pattern), build_result(iso_text, date_format)
        )
    return result


def _date_format_to_regex(date_format: str) -> str:
    parts = re.split(f"({'|'.join(_DATE_FIELD_PATTERNS)})", date_format)
    if sorted(parts[1::2]) != sorted(_DATE_FIELD_PATTERNS):
        raise ValueError(
            f"a day format needs yyyy, MM and dd once each, got {date_format!r}"
        )
    return "".join(_DATE_FIELD_PATTERNS.get(part, re.escape(part)) for part in parts)
