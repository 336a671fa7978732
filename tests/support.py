"""Test helpers for building small DataFrames and tables and comparing results."""

import itertools
import os
from contextlib import contextmanager

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tillhouse.schemas import TABLE_SCHEMAS
from tillhouse.sources import filesystem

ARROW_TYPES = {
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}

# Unrounded ratios may differ by floating-point error. All other columns, including money, must match exactly.
RATIO_COLUMN_MARKERS = (
    "share",
    "percentage",
    "growth",
    "avg_",
    "lift",
    "retention",
    "_bound",
)


def arrow_table(rows, schema):
    fields = [
        (name, ARROW_TYPES[dtype]) for name, dtype in map(str.split, schema.split(", "))
    ]
    names = [name for name, _ in fields]
    return pa.Table.from_pylist(
        [dict(zip(names, row, strict=True)) for row in rows], pa.schema(fields)
    )


def frame(spark, rows, schema):
    """Create a DataFrame from tuples. The schema is a DDL string or the name of an input table."""
    return spark.createDataFrame(arrow_table(rows, TABLE_SCHEMAS.get(schema, schema)))


def write_tables(folder, **tables):
    for name, rows in tables.items():
        pq.write_table(
            arrow_table(rows, TABLE_SCHEMAS[name]),
            os.path.join(folder, f"{name}.parquet"),
        )
    return str(folder)


def collect_rows(df, *columns):
    """Collect rows as tuples, preserving the DataFrame's order."""
    return [tuple(row) for row in (df.select(*columns) if columns else df).collect()]


def sorted_rows(df, *columns):
    return sorted(
        collect_rows(df, *columns),
        key=lambda row: [(value is not None, value) for value in row],
    )


def run_sql(folder, query):
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.read_parquet(
                os.path.join(folder, f"{name}.parquet")
            ).create_view(name)
        return connection.sql(query).to_arrow_table()


def assert_same_table(actual, expected):
    """Assert that two Arrow tables have the same column names, types and rows, ignoring row order."""
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    ratio_cols = [
        name
        for name in actual.column_names
        if any(marker in name for marker in RATIO_COLUMN_MARKERS)
    ]
    exact_cols = [name for name in actual.column_names if name not in ratio_cols]
    actual, expected = (
        table.sort_by([(name, "ascending") for name in exact_cols])
        for table in (actual, expected)
    )
    assert (
        actual.select(exact_cols).to_pylist() == expected.select(exact_cols).to_pylist()
    )
    for name in ratio_cols:
        assert actual[name].is_null().equals(expected[name].is_null())
        np.testing.assert_allclose(
            actual[name].to_numpy(), expected[name].to_numpy(), rtol=1e-12, atol=1e-12
        )


def physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def final_plan(df):
    """Execute the DataFrame and return its final physical plan after adaptive query execution."""
    df.collect()
    return physical_plan(df).split("== Initial Plan ==")[0]


@contextmanager
def settings(spark, values):
    original_conf = {name: spark.conf.get(name, None) for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@contextmanager
def stopped_at_commit(number, under=""):
    """Fail the `number`-th status file write whose path contains `under`, and assert that the block raises."""
    commit_counter = itertools.count(1)
    original_write_status = filesystem.write_status

    def write_status_or_fail(spark, path, status):
        if under in path and next(commit_counter) == number:
            raise OSError("stopped")
        original_write_status(spark, path, status)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(filesystem, "write_status", write_status_or_fail)
        yield


def read_column_in_file_order(df, column):
    """Read a column from the DataFrame's Parquet files, ordered by file path and then row position."""
    paths = sorted(uri.removeprefix("file://") for uri in df.inputFiles())
    return [
        value
        for path in paths
        for value in pq.ParquetFile(path).read([column])[column].to_pylist()
    ]
