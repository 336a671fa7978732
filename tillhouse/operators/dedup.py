"""Deduplicate rows by key, detect conflicting duplicates and check key uniqueness."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, min_by, struct, xxhash64

from tillhouse.operators.joins import HotKeys, lookup_join, measured


def keep_first(df: DataFrame, key: str, order_by: str) -> DataFrame:
    """Return the first row for each key, ordered by `order_by`.

    Spark plans this as a window group limit before and after the shuffle. Each task emits one row per key, so
    heavily duplicated keys do not cause skew.
    """
    row_number = F.row_number().over(Window.partitionBy(key).orderBy(order_by))
    return df.withColumn("_place", row_number).filter(col("_place") == 1).drop("_place")


def keep_first_sorted(df: DataFrame, key: str, order_by: str) -> DataFrame:
    """Apply `keep_first` to a materialized table and sort by key, using one range shuffle for both.

    That shuffle has no map-side group limit, so hot keys are deduplicated beforehand.
    """
    hot_key_hashes = HotKeys(df, [key]).parts_by_hash
    if hot_key_hashes:
        is_hot = xxhash64(key).isin(*hot_key_hashes)
        df = df.filter(~is_hot).unionByName(
            keep_first(df.filter(is_hot), key, order_by)
        )
    return keep_first(df.repartitionByRange(key), key, order_by).sortWithinPartitions(
        key
    )


def keep_first_sequentially(
    df: DataFrame, keys: Sequence[str], order_by: str
) -> DataFrame:
    """Deduplicate on each key in turn, keeping the first row. Rows dropped in one pass do not affect later passes."""
    return reduce(lambda acc, key: keep_first(acc, key, order_by), keys, df)


def keep_first_with_conflicts(
    df: DataFrame, key: str, order_by: str, value_cols: Sequence[str]
) -> DataFrame:
    """Return each key's first row, its distinct row count (`copies`) and whether values differ (`conflicting`)."""
    value_struct = struct(*value_cols)
    grouped = df.select(key, order_by, *value_cols).distinct().groupBy(key)
    summary = grouped.agg(
        F.min(order_by).alias(order_by),
        min_by(value_struct, order_by).alias("first"),
        count("*").alias("copies"),
        (F.min(value_struct) != F.max(value_struct)).alias("conflicting"),
    )
    return summary.select(order_by, key, "first.*", "copies", "conflicting")


def find_duplicate_keys(
    df: DataFrame, keys: Sequence[str], order_by: str | None = None
) -> DataFrame:
    """Return duplicate keys with their `n_rows` and, if `order_by` is given, its minimum value as `first`."""
    first_agg = [F.min(order_by).alias("first")] if order_by else []
    return (
        df.groupBy(*keys)
        .agg(count("*").alias("n_rows"), *first_agg)
        .filter(col("n_rows") > 1)
    )


def find_duplicate_rows(df: DataFrame, keys: Sequence[str], order_by: str) -> DataFrame:
    """Return all rows after the first for each key, with the key's minimum `order_by` (`first`) and `n_rows`."""
    duplicate_keys = measured(find_duplicate_keys(df, keys, order_by))
    return lookup_join(df, duplicate_keys, keys, spread_by=order_by).filter(
        col(order_by) > col("first")
    )
