"""Exact and approximate order statistics of a column, overall or per group.

Spark's exact `percentile` holds every distinct value of a group in one task's memory. Here values are
pre-aggregated into counts before the shuffle and ranked in slices, so no task has to hold an entire group.
Looking up a few ranks in a whole column skips the ranking and uses iterative histogram refinement instead.
"""

import itertools
from bisect import bisect_right
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    floor,
    lit,
    log2,
    percentile_approx,
    signum,
    when,
)

from tillhouse.functions.values import finite
from tillhouse.operators.ordered import group_sum, ordered_window, running_sum
from tillhouse.sources.scratch import materialize

# The relative rank error of an approximate percentile is at most 1 / SKETCH_ACCURACY.
SKETCH_ACCURACY = 1_000

_BINS_PER_RANGE = 4_096
_BINS_PER_DOUBLING = 64


def count_values(df: DataFrame, column: str, by: Sequence[str] = ()) -> DataFrame:
    """Return a materialized table of each group's distinct non-null `value`s and their frequencies (`copies`)."""
    counts = df.groupBy(*by, col(column).alias("value")).agg(
        F.count("*").alias("copies")
    )
    return materialize(counts).filter(col("value").isNotNull())


def rank_value_counts(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add the ascending cumulative frequency `last_rank` and the group size `n` to the output of `count_values`."""
    frequency = col("copies")
    return ordered_window(
        counts,
        partition_by=by,
        order_by=["value"],
        last_rank=running_sum(frequency),
        n=group_sum(frequency),
    )


def rank_values(df: DataFrame, column: str, by: Sequence[str] = ()) -> DataFrame:
    """Return each group's distinct values with their `copies`, `last_rank` and the group size `n`."""
    return rank_value_counts(count_values(df, column, by), by)


def value_at_rank(rank: Column) -> Column:
    """Return an aggregate that selects the value at a 1-based rank from the output of `rank_values`."""
    return F.min(when(col("last_rank") >= rank, col("value")))


def compute_order_statistics(
    df: DataFrame, column: str, get_indices: Callable[[int], Sequence[int]]
) -> tuple[int, list[float]]:
    """Return the count of finite values in a materialized column and the exact values at 0-based sorted indices.

    A log-scale histogram locates the bin for each index. Those bins are subdivided until each holds one distinct
    value, which takes one more scan for prices in cents. Only per-bin aggregates are collected to the driver.
    """
    value = col(column)

    def compute_histogram(bin_id: Column) -> list[tuple[float, float, int]]:
        bins = (
            df.filter(bin_id.isNotNull())
            .groupBy(bin_id)
            .agg(F.min(value), F.max(value), F.count("*"))
        )
        return sorted(row[1:] for row in bins.collect())

    def find_bin(
        index: int, bins: list[tuple[float, float, int]]
    ) -> tuple[float, float, int]:
        """Return the min and max of the bin containing `index`, and the offset within that bin."""
        starts = list(itertools.accumulate((count for _, _, count in bins), initial=0))
        bin_index = bisect_right(starts, index) - 1
        return *bins[bin_index][:2], index - starts[bin_index]

    # The log2 of any nonzero double's magnitude exceeds -1100, so a bin ID always has the same sign as its values.
    magnitude = floor(
        (coalesce(log2(F.abs(value)), lit(0)) + 1100) * _BINS_PER_DOUBLING
    )
    bins = compute_histogram(signum(finite(value)) * magnitude)
    count = sum(count for _, _, count in bins)
    targets = [find_bin(index, bins) for index in get_indices(count)] if count else []
    while ranges := sorted({(low, high) for low, high, _ in targets if low < high}):
        scaled_values = [
            when(
                value.between(low, high), 2 * range_index + (value - low) / (high - low)
            )
            for range_index, (low, high) in enumerate(ranges)
        ]
        bins = compute_histogram(floor(coalesce(*scaled_values) * _BINS_PER_RANGE))
        targets = [
            (
                find_bin(index, [bin_ for bin_ in bins if low <= bin_[0] <= high])
                if low < high
                else (low, high, index)
            )
            for low, high, index in targets
        ]
    return count, [low for low, _, _ in targets]


def approximate_percentiles(column: str | Column, quantiles: Sequence[float]) -> Column:
    """Return an aggregate for an array of actual values near the given quantiles, using a mergeable sketch."""
    return percentile_approx(column, list(quantiles), SKETCH_ACCURACY)
