"""Data quality profiling: row counts, duplicate rows, and missing and unparseable values."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    inline,
    lit,
    nanvl,
    row_number,
    struct,
    when,
)

from tillhouse.errors import DataQualityError
from tillhouse.functions.columns import unique_column_name
from tillhouse.functions.money import percentage
from tillhouse.operators.dedup import find_duplicate_keys
from tillhouse.operators.rules import nullify_missing


def profile_table(df: DataFrame, key: str | None = None) -> DataFrame:
    """Return one row with `total_rows`, `total_columns`, `duplicates`, `missing_values` and stats in `columns`.

    Null and NaN both count as missing and compare equal. Duplicates are total rows minus distinct rows. If `key`
    is given and is unique, the rows must be distinct, so the full-row shuffle is skipped.
    """
    float_columns = [name for name, dtype in df.dtypes if dtype in ("float", "double")]
    normalized = df.withColumns(
        {name: nanvl(name, lit(None)) for name in float_columns}
    )
    if key and find_duplicate_keys(df, [key]).isEmpty():
        distinct = normalized.withColumn("_copies", lit(1))
    else:
        distinct = normalized.groupBy(*df.columns).agg(count("*").alias("_copies"))

    def count_rows_where(condition: Column) -> Column:
        return coalesce(F.sum(when(condition, col("_copies"))), lit(0))

    total_rows = count_rows_where(lit(True))
    missing = {name: count_rows_where(col(name).isNull()) for name in df.columns}
    column_stats = [
        struct(
            lit(name).alias("column_name"),
            lit(dtype).alias("dtype"),
            missing[name].alias("missing"),
        )
        for name, dtype in df.dtypes
    ]
    return distinct.agg(
        total_rows.alias("total_rows"),
        lit(len(df.columns)).alias("total_columns"),
        (total_rows - count("*")).alias("duplicates"),
        sum(missing.values()).alias("missing_values"),
        array(*column_stats).alias("columns"),
    )


def profile_raw_table(raw: DataFrame) -> DataFrame:
    """Run `profile_table` on raw strings, treating missing-value tokens as null."""
    return profile_table(nullify_missing(raw, raw.columns))


def profile_raw_columns(
    raw: DataFrame, parsers: Mapping[str, Callable[[Column], Column]]
) -> DataFrame:
    """Return one row per string column with its `missing` count and percentage and parse failures (`unreadable`)."""

    def build_column_stats(name: str) -> Column:
        value = col(name)
        missing = count_if(value.isNull())
        unparseable = count(value) - count(
            parsers[name](value) if name in parsers else value
        )
        return struct(
            lit(name).alias("column_name"),
            missing.alias("missing"),
            percentage(missing, count("*")).alias("missing_percentage"),
            unparseable.alias("unreadable"),
        )

    stats = nullify_missing(raw, raw.columns).agg(
        array(*map(build_column_stats, raw.columns)).alias("columns")
    )
    return stats.select(inline("columns"))


def observe_profile(
    df: DataFrame, columns: Sequence[str], observation: Observation
) -> DataFrame:
    """Attach an observation that profiles `columns` during the next write; see `get_observed_profile`.

    If the DataFrame is partitioned and sorted by the first of `columns`, that is preserved and no shuffle occurs.
    """
    row_number_col = unique_column_name(df, "copy_no")
    numbered = df.withColumn(
        row_number_col,
        row_number().over(Window.partitionBy(*columns).orderBy(columns[0])),
    )
    row_metrics = [
        count("*").alias("rows"),
        count_if(col(row_number_col) > 1).alias("duplicates"),
    ]
    non_null_counts = [count(name).alias(f"present_{name}") for name in columns]
    return numbered.observe(observation, *row_metrics, *non_null_counts).drop(
        row_number_col
    )


def get_observed_profile(df: DataFrame, observation: Observation) -> dict:
    """Return the `profile_table` fields from the metrics of `observe_profile`, once the write has completed."""
    metrics = observation.get
    column_stats = [
        {
            "column_name": name,
            "dtype": dtype,
            "missing": metrics["rows"] - metrics[f"present_{name}"],
        }
        for name, dtype in df.dtypes
    ]
    return {
        "total_rows": metrics["rows"],
        "total_columns": len(column_stats),
        "duplicates": metrics["duplicates"],
        "missing_values": sum(column["missing"] for column in column_stats),
        "columns": column_stats,
    }


def require_unique_key(df: DataFrame, key: str, table: str) -> None:
    """Raise `DataQualityError` if `key` is not unique."""
    violation = find_duplicate_keys(df, [key]).first()
    if violation:
        raise DataQualityError(
            f"{table} holds {violation.n_rows} rows with {key} {violation[key]!r}"
        )
