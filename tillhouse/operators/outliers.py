"""IQR outlier detection: an outlier lies more than three interquartile ranges below Q1 or above Q3."""

import math
from collections.abc import Callable, Sequence
from decimal import Decimal
from fractions import Fraction
from functools import reduce

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import array, ceil, coalesce, col, floor, lit, when

from tillhouse.functions.money import exact_amount
from tillhouse.operators.joins import HotKeys, lookup_join
from tillhouse.operators.quantiles import (
    approximate_percentiles,
    rank_values,
    compute_order_statistics,
    value_at_rank,
)
from tillhouse.sources.scratch import materialize

IQR_FACTOR = 3
BOUND_COLUMNS = ("q1", "q3", "lower_bound", "upper_bound")

_EXACT_TYPE = "decimal(27,12)"
_QUARTILE_NEIGHBOUR_COLUMNS = ("below_q1", "above_q1", "below_q3", "above_q3")


def is_within_bounds(value: Column) -> Column:
    """Check whether a value lies between the `lower_bound` and `upper_bound` columns, inclusive."""
    return value.between(col("lower_bound"), col("upper_bound"))


def exact_bounds(
    ranks: DataFrame, by: Sequence[str] = (), factor: float = IQR_FACTOR
) -> DataFrame:
    """Compute `n`, linearly interpolated quartiles and bounds `factor` IQRs beyond them per group of `rank_values`."""
    last_index = col("n") - 1
    positions = [
        round_fn(last_index * q) + 1 for q in (0.25, 0.75) for round_fn in (floor, ceil)
    ]
    neighbours = ranks.groupBy(*by).agg(
        coalesce(F.max("n"), lit(0)).alias("n"),
        *[
            value_at_rank(position).alias(name)
            for position, name in zip(positions, _QUARTILE_NEIGHBOUR_COLUMNS)
        ],
    )
    weights = [
        ((last_index * quartile % 4) * lit(Decimal("0.25"))).cast("decimal(3,2)")
        for quartile in (1, 3)
    ]

    def interpolate(values: Sequence[Column]) -> list[Column]:
        return [
            low + (high - low) * weight
            for low, high, weight in zip(values[::2], values[1::2], weights)
        ]

    return _with_iqr_bounds(
        neighbours, _QUARTILE_NEIGHBOUR_COLUMNS, interpolate, factor
    )


def overall_bounds(df: DataFrame, column: str, factor: float = IQR_FACTOR) -> Row:
    """Compute `exact_bounds` for a whole materialized column without ranking. With no values, return 0 and nulls."""
    quantiles = (Fraction(1, 4), Fraction(3, 4))

    def get_neighbour_indices(count: int) -> list[int]:
        return [
            round_fn((count - 1) * q)
            for q in quantiles
            for round_fn in (math.floor, math.ceil)
        ]

    n, neighbours = compute_order_statistics(df, column, get_neighbour_indices)
    if not n:
        return Row(n=n, **dict.fromkeys(BOUND_COLUMNS))
    values = [Fraction(str(value)) for value in neighbours]
    q1, q3 = (
        low + (high - low) * ((n - 1) * q % 1)
        for low, high, q in zip(values[::2], values[1::2], quantiles)
    )
    margin = (q3 - q1) * Fraction(str(factor))
    return Row(
        n=n, **dict(zip(BOUND_COLUMNS, map(float, (q1, q3, q1 - margin, q3 + margin))))
    )


def approximate_quartile_aggregates(column: str) -> list[Column]:
    """Return the aggregates for `with_approximate_bounds`: count `n` and approximate, uninterpolated `quartiles`."""
    return [
        F.count(column).alias("n"),
        approximate_percentiles(column, (0.25, 0.75)).alias("quartiles"),
    ]


def with_approximate_bounds(
    aggregated: DataFrame, factor: float = IQR_FACTOR
) -> DataFrame:
    """Replace the `quartiles` array from `approximate_quartile_aggregates` with `q1`, `q3` and the IQR bounds."""
    unpacked = aggregated.withColumns(
        {"near_q1": col("quartiles")[0], "near_q3": col("quartiles")[1]}
    )
    return _with_iqr_bounds(
        unpacked.drop("quartiles"), ("near_q1", "near_q3"), list, factor
    )


def find_outliers_by_group(
    df: DataFrame, column: str, by: Sequence[str], spread_by: str
) -> DataFrame:
    """Return the rows that are outliers within their group, along with the group's bounds."""
    bounds = exact_bounds(rank_values(df, column, by), by).select(
        *by, "lower_bound", "upper_bound"
    )
    return lookup_join(df, materialize(bounds), by, spread_by=spread_by).filter(
        ~is_within_bounds(col(column))
    )


def remove_outliers_iteratively(
    df: DataFrame, column: str, by: Sequence[str]
) -> DataFrame:
    """Repeatedly remove outlier amounts from each group until a pass removes nothing.

    Returns per group `n_initial`, `n_kept`, the number of `passes` that removed rows, the final bounds and
    the exact `kept_total`. The remaining values always form a contiguous rank range, so values are ranked once
    and each pass only narrows the range. Groups that have converged are excluded from later passes.
    """
    ranks = materialize(rank_values(df, column, by).withColumnRenamed("n", "n_initial"))
    value = col("value")
    frequency = col("copies")
    rank = col("last_rank") - col("skipped")
    range_keys = [*by, "n_initial", "skipped"]
    hot_keys = HotKeys(ranks, by)

    def filter_to_rank_ranges(values: DataFrame, ranges: DataFrame) -> DataFrame:
        """Keep the values in each group's range of `n` ranks after the offset `skipped`."""
        joined = lookup_join(
            values.select(*by, value, frequency, "last_rank"),
            ranges,
            by,
            spread_by="value",
            hot=hot_keys,
        )
        return joined.filter(rank.between(1, col("n")))

    converged = []
    active = ranks.withColumns({"skipped": lit(0).cast("long"), "n": col("n_initial")})
    while True:
        bounds = materialize(
            exact_bounds(active.withColumn("last_rank", rank), range_keys)
        )
        inliers = (
            filter_to_rank_ranges(active, bounds)
            .withColumn("last_rank", rank)
            .filter(is_within_bounds(value))
        )
        pass_stats = materialize(
            inliers.groupBy(*range_keys, "n", "lower_bound", "upper_bound").agg(
                F.min(col("last_rank") - frequency).alias("removed_below"),
                F.sum(frequency).alias("n_kept"),
                F.sum(exact_amount(value) * frequency).alias("kept_total"),
            )
        )
        converged.append(
            pass_stats.filter(col("n_kept") == col("n")).withColumn(
                "passes", lit(len(converged))
            )
        )
        trimmed = pass_stats.filter(col("n_kept") < col("n"))
        if trimmed.isEmpty():
            result = reduce(DataFrame.unionByName, converged)
            return result.select(
                *by,
                "n_initial",
                "n_kept",
                "passes",
                "lower_bound",
                "upper_bound",
                "kept_total",
            )
        rank_offset = (col("skipped") + col("removed_below")).alias("skipped")
        ranges = trimmed.select(*by, "n_initial", rank_offset, col("n_kept").alias("n"))
        active = materialize(filter_to_rank_ranges(active, ranges))


def _with_iqr_bounds(
    df: DataFrame,
    input_columns: Sequence[str],
    quartile_fn: Callable[[Sequence[Column]], list[Column]],
    factor: float,
) -> DataFrame:
    """Replace `input_columns` with the two quartiles and the IQR bounds computed from them.

    Floating-point error can exclude an amount that lies exactly on a bound, so decimals are used whenever
    they can represent the input values without loss.
    """
    floats = [col(name) for name in input_columns]
    decimals = [value.try_cast(_EXACT_TYPE) for value in floats]
    quartiles = df.withColumns(
        {
            "_binary": array(*quartile_fn(floats)),
            "_decimal": array(*quartile_fn(decimals)),
            "_is_held": array(*decimals).cast("array<double>") == array(*floats),
        }
    )

    def compute_bounds(quartiles_column: str) -> Column:
        q1 = col(quartiles_column)[0]
        q3 = col(quartiles_column)[1]
        margin = (q3 - q1) * lit(Decimal(str(factor)))
        return array(q1, q3, q1 - margin, q3 + margin).cast("array<double>")

    bounds = when(col("_is_held"), compute_bounds("_decimal")).otherwise(
        compute_bounds("_binary")
    )
    with_bounds = quartiles.withColumn("_figures", bounds)
    bound_columns = [
        col("_figures")[index].alias(name) for index, name in enumerate(BOUND_COLUMNS)
    ]
    return with_bounds.select(*df.drop(*input_columns).columns, *bound_columns)
