"""Parse numbered CSV lines into fields, resolving columns by name from each file's header.

Spark's CSV reader maps columns by position across all files, tolerates malformed quoting and does not expose
source line numbers. Column order varies between deliveries and cleaning depends on file order, so this module
parses lines with built-in string functions. Fields are comma-separated and may be enclosed in double quotes,
inside which a quote is escaped by doubling it. Any other use of a quote is malformed.

Higher-order functions do not support codegen, and Spark copies entire rows around each operator that uses one.
They are therefore applied to data lines only if a file has extra columns.
"""

import logging
from collections.abc import Callable, Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_position,
    array_size,
    bit_and,
    coalesce,
    col,
    concat,
    count,
    explode,
    format_string,
    get,
    lit,
    map_from_arrays,
    posexplode,
    regexp_extract_all,
    replace,
    size,
    split,
    transform,
    when,
)

from tillhouse.errors import DataQualityError
from tillhouse.functions import values
from tillhouse.functions.columns import quoted_column_names
from tillhouse.functions.text import matches_fully, null_if_missing, strip
from tillhouse.operators.joins import lookup_join, measured
from tillhouse.sources.delivery import FILE_KEY

CORRUPT_RECORD_COLUMN = "corrupt_record"
EXTRA_FIELDS_COLUMN = "extra_fields"
MAX_EXTRA_COLUMNS = 1_000

_FIELD_PATTERN = r'"(?:[^"]++|"")*+"|[^",]*+'
# Matches a field and its trailing comma in a well-formed line, capturing the content without enclosing quotes.
_FIELD_CONTENT_PATTERN = r'"?+((?<=")(?:[^"]++|"")*+|[^",]*+)"?+,'

# Bit flag for each inferable column type, ordered narrowest first.
_TYPE_BITS = {"bigint": 1, "double": 2, "timestamp": 4}

log = logging.getLogger(__name__)


def parse_records(lines: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Parse each non-empty data line into a row of string fields with its `file_id` and `line_no`.

    Each name in `columns` resolves to the first matching header field; absent or empty fields are null. Remaining
    fields are stored in the `extra_fields` map. A line is corrupt if it or its header has malformed quoting, or if
    their field counts differ. In that case its fields are null and `corrupt_record` contains the raw line.
    """
    header_names = col("names")
    fields = col("fields")
    column_indices = array(
        *[array_position(header_names, name).cast("int") - 1 for name in columns]
    )
    headers = (
        _parse_headers(lines)
        .withColumn("places", column_indices)
        .withColumn(
            "extra_places",
            array_except(transform(header_names, lambda _, place: place), "places"),
        )
        .withColumn(
            "extra_names",
            transform(
                "extra_places",
                lambda place: _deduplicate_column_name(header_names, place),
            ),
        )
    )
    has_extras = size("extra_places") > 0
    extra_fields = map_from_arrays(
        "extra_names", transform("extra_places", _get_field_value)
    )
    if headers.filter(has_extras).isEmpty():
        has_extras = lit(False)
    return _parse_data_lines(lines, headers).select(
        "file_id",
        "line_no",
        *[
            _get_field_value(col("places")[index]).alias(name)
            for index, name in enumerate(columns)
        ],
        when(fields.isNotNull() & has_extras, extra_fields).alias(EXTRA_FIELDS_COLUMN),
        when(fields.isNull(), col("line_text")).alias(CORRUPT_RECORD_COLUMN),
    )


def parse_fields(
    records: DataFrame, parsers: Mapping[str, Callable[[Column], Column]]
) -> DataFrame:
    """Apply each column's parser, counting non-missing values that fail to parse in `n_unreadable`."""
    presence_flags = {
        f"_has_{name}": null_if_missing(col(name)).isNotNull() for name in parsers
    }
    parsed_df = records.withColumns(
        {
            **presence_flags,
            **{name: parse(col(name)) for name, parse in parsers.items()},
        }
    )
    error_count = sum(
        (col(f"_has_{name}") & col(name).isNull()).cast("int") for name in parsers
    )
    return parsed_df.withColumn("n_unreadable", error_count).drop(*presence_flags)


def get_extra_column_names(
    lines: DataFrame, known_columns: Collection[str]
) -> list[str]:
    """Return the sorted, distinct, non-empty header names that are not in `known_columns`.

    Column names that differ only in case collide unless the session is case-sensitive. A colliding name is
    skipped with a warning.
    """
    names = lines.filter(col("line_no") == 1).select(
        explode(_parse_column_names(col("line_text"))).alias("name")
    )
    candidates = (
        names.filter(~col("name").isin("", *known_columns))
        .distinct()
        .orderBy("name")
        .take(MAX_EXTRA_COLUMNS + 1)
    )
    if len(candidates) > MAX_EXTRA_COLUMNS:
        raise DataQualityError(
            f"the headers name over {MAX_EXTRA_COLUMNS} extra columns; do some files lack a header?"
        )
    normalize_case = (
        str
        if lines.sparkSession.conf.get("spark.sql.caseSensitive").lower() == "true"
        else str.lower
    )
    extra_columns = []
    seen = set(map(normalize_case, known_columns))
    for (name,) in candidates:
        if normalize_case(name) in seen:
            log.warning(
                "column %r is left in bronze; set spark.sql.caseSensitive=true to keep it",
                name,
            )
        else:
            extra_columns.append(name)
            seen.add(normalize_case(name))
    return extra_columns


def expand_extra_fields(records: DataFrame, names: Sequence[str]) -> DataFrame:
    """Flatten the `extra_fields` map, if present, into one column per name. Missing values become null."""
    base_df = records.drop(EXTRA_FIELDS_COLUMN)
    return records.select(
        *quoted_column_names(base_df),
        *[
            null_if_missing(col(EXTRA_FIELDS_COLUMN)[name]).alias(name)
            for name in names
        ],
    )


def infer_types(lines: DataFrame) -> DataFrame:
    """Infer the narrowest type that fits all values of each column in each file, to detect schema drift.

    `dtype` is `bigint`, `double`, `timestamp` or `string`, and `n_values` is the number of non-missing
    values. Corrupt lines are excluded.
    """
    headers = _parse_headers(lines)
    cells = _parse_data_lines(lines, headers).select(
        *FILE_KEY, posexplode("fields").alias("place", "value")
    )
    value = col("value")
    type_stats = (
        cells.withColumn("value", null_if_missing(value))
        .filter(value.isNotNull())
        .withColumn("value", strip(value))
        .groupBy(*FILE_KEY, "place")
        .agg(
            bit_and(_compatible_type_mask(value)).alias("fitting"),
            count("*").alias("n_values"),
        )
    )
    non_empty_headers = headers.filter(~col("is_empty"))
    header_fields = non_empty_headers.select(
        *FILE_KEY, posexplode("names").alias("place", "column_name")
    )
    return header_fields.join(type_stats, [*FILE_KEY, "place"], "left").select(
        *FILE_KEY,
        (col("place") + 1).alias("column_no"),
        "column_name",
        coalesce(_narrowest_type(col("fitting")), lit("string")).alias("dtype"),
        coalesce("n_values", lit(0)).alias("n_values"),
    )


def write_csv(df: DataFrame, path: str) -> DataFrame:
    """Overwrite `path` with UTF-8 CSV files, each with a header, then read the rows back."""
    dialect = {
        "header": True,
        "encoding": "UTF-8",
        "escape": '"',
        "dateFormat": "yyyy-MM-dd",
    }
    df.write.csv(
        path,
        mode="overwrite",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        **dialect,
    )
    return df.sparkSession.read.csv(path, schema=df.schema, **dialect)


def _parse_headers(lines: DataFrame) -> DataFrame:
    """Parse each file's header into column `names` (null if quoting is malformed) and an `is_empty` flag."""
    line = col("line_text")
    header_lines = lines.filter(col("line_no") == 1)
    return measured(
        header_lines.select(
            *FILE_KEY,
            _parse_column_names(line).alias("names"),
            (line == "").alias("is_empty"),
        )
    )


def _parse_data_lines(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Join data lines to their file's header and add `fields` from `_split_fields`, or null for corrupt lines."""
    data_lines = lines.filter((col("line_no") > 1) & (col("line_text") != ""))
    fields = col("fields")
    layouts = headers.withColumn("width", array_size("names")).drop("names")
    return (
        lookup_join(data_lines, layouts, FILE_KEY, spread_by="line_no")
        .withColumn("fields", _split_fields(col("line_text")))
        .withColumn("fields", when(array_size(fields) == col("width"), fields))
    )


def _split_fields(line: Column) -> Column:
    """Split a line into fields and strip their enclosing quotes. Inner quotes remain escaped."""
    terminated_line = concat(line, lit(","))
    has_valid_quoting = matches_fully(terminated_line, f"(?:(?:{_FIELD_PATTERN}),)++")
    unquoted_fields = regexp_extract_all(
        terminated_line, lit(_FIELD_CONTENT_PATTERN), 1
    )
    return when(~line.contains('"'), split(line, ",")).when(
        has_valid_quoting, unquoted_fields
    )


def _parse_column_names(header: Column) -> Column:
    return transform(_split_fields(header), _unescape_quotes)


def _unescape_quotes(field: Column) -> Column:
    return replace(field, lit('""'), lit('"'))


def _get_field_value(place: Column) -> Column:
    field = get("fields", place)
    return when(field != "", _unescape_quotes(field))


def _compatible_type_mask(value: Column) -> Column:
    """Return a bitmask of the types a trimmed value fits. Integers within the amount limit also fit `double`."""
    double_bit = when(
        F.abs(value.try_cast("double")) < values.AMOUNT_LIMIT, _TYPE_BITS["double"]
    ).otherwise(0)
    is_date = (
        matches_fully(value, values.DATE_PATTERN)
        & value.try_cast("timestamp_ntz").isNotNull()
    )
    return (
        when(
            matches_fully(value, values.INTEGER_PATTERN),
            double_bit + _TYPE_BITS["bigint"],
        )
        .when(matches_fully(value, values.AMOUNT_PATTERN), double_bit)
        .when(is_date, _TYPE_BITS["timestamp"])
        .otherwise(0)
    )


def _narrowest_type(type_mask: Column) -> Column:
    """Return the name of the narrowest type in the bitmask, or null if only `string` is compatible."""
    return coalesce(
        *[when(type_mask.bitwiseAND(bit) > 0, name) for name, bit in _TYPE_BITS.items()]
    )


def _deduplicate_column_name(header_names: Column, place: Column) -> Column:
    """Return the header name at index `place`, suffixed with its column number if it duplicates an earlier name."""
    name = get(header_names, place)
    is_first_occurrence = array_position(header_names, name) == place + 1
    return when(is_first_occurrence, name).otherwise(
        format_string("%s (column %d)", name, place + 1)
    )
