"""Scalable window functions (ranks, running totals, lag and lead) for groups of any size, up to the whole table.

A regular window sorts each group in a single task. Here rows are range-partitioned into slices at sampled
sort key boundaries, and the window runs within each slice. Results for groups that span slices are corrected
using per-slice aggregates. The boundaries affect only how balanced the slices are, never the result.
"""

import functools
import operator
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    broadcast,
    coalesce,
    col,
    collect_list,
    from_json,
    get,
    lag,
    lead,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    when,
)
from pyspark.sql.types import ArrayType, DataType

from tillhouse.functions.columns import quoted_column_names, with_pushdown_barrier
from tillhouse.operators.joins import broadcast_limit
from tillhouse.session import compute_task_count
from tillhouse.sources.documents import JSON_OPTIONS
from tillhouse.sources.scratch import materialize_with_count

SLICE = "_slice"

MIN_SLICE_ROWS = 500
MAX_SLICE_ROWS = 2_000_000
_SAMPLES_PER_SLICE = 20
_BYTES_PER_MEASURE = 32


@dataclass(frozen=True)
class Measure:
    """A window function decomposed so that it can be computed per slice.

    `within` evaluates it over the ordered rows of one slice, and `summary` aggregates a slice. `carry` derives
    each slice's carry-over from the summaries of its group, and `combine` merges that with the `within` result.
    """

    within: Callable[[WindowSpec], Column]
    summary: Column
    carry: Callable[[Column, WindowSpec], Column]
    combine: Callable[[Column, Column], Column]


def _sum_preceding_slices(summary: Column, slices: WindowSpec) -> Column:
    return F.sum(summary).over(slices.rowsBetween(Window.unboundedPreceding, -1))


def _sum_over_partition(value: Column, rows: WindowSpec) -> Column:
    return F.sum(value).over(
        rows.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )


def _null_safe_add(own: Column, carried: Column) -> Column:
    return coalesce(own + carried, own, carried)


def row_number() -> Measure:
    """Return a measure for the 1-based row number within a group, as a long."""
    return Measure(
        within=lambda rows: F.row_number().over(rows).cast("long"),
        summary=F.count("*"),
        carry=_sum_preceding_slices,
        combine=_null_safe_add,
    )


def running_sum(value: Column) -> Measure:
    """Return a measure for the cumulative sum within a group, including the current row."""
    return Measure(
        within=lambda rows: F.sum(value).over(
            rows.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        ),
        summary=F.sum(value),
        carry=_sum_preceding_slices,
        combine=_null_safe_add,
    )


def group_sum(value: Column) -> Measure:
    """Return a measure for the sum over all rows in a group."""
    return Measure(
        within=lambda rows: _sum_over_partition(value, rows),
        summary=F.sum(value),
        carry=_sum_over_partition,
        combine=lambda own, carried: coalesce(carried, own),
    )


def monotonic_lag(value: Column) -> Measure:
    """Return a measure for the previous value in a group. The column must be non-decreasing in the sort order."""
    return Measure(
        within=lambda rows: lag(value).over(rows),
        summary=F.max(value),
        carry=lambda summary, slices: lag(summary).over(slices),
        combine=coalesce,
    )


def monotonic_lead(value: Column) -> Measure:
    """Return a measure for the next value in a group. The column must be non-decreasing in the sort order."""
    return Measure(
        within=lambda rows: lead(value).over(rows),
        summary=F.min(value),
        carry=lambda summary, slices: lead(summary).over(slices),
        combine=coalesce,
    )


@dataclass(frozen=True)
class Slicing:
    """Ascending range boundaries for a sort key, stored as JSON so that they fit in a single literal."""

    key: Column
    key_type: DataType
    cuts: Sequence[str] = ()

    @classmethod
    def of(
        cls, df: DataFrame, order_by: Sequence[str | Column], n_rows: int | None = None
    ) -> "Slicing":
        """Sample boundaries that split a DataFrame into roughly equal slices, their number set by the row count."""
        key = struct(
            *[
                _to_column(column).alias(f"k{index}")
                for index, column in enumerate(order_by)
            ]
        )
        keys = df.select(key.alias("key"))
        key_type = keys.schema[0].dataType
        n_rows = keys.count() if n_rows is None else n_rows
        n_slices = compute_task_count(
            df.sparkSession, n_rows, MIN_SLICE_ROWS, MAX_SLICE_ROWS
        )
        if n_slices < 2:
            return cls(key, key_type)

        sample = keys.sample(min(1.0, n_slices * _SAMPLES_PER_SLICE / n_rows), seed=0)
        sorted_sample = sample.agg(sort_array(collect_list("key")).alias("keys"))
        boundaries = transform(
            sequence(lit(1), lit(n_slices - 1)),
            lambda i: to_json(
                get("keys", (i / n_slices * size("keys")).cast("int")), JSON_OPTIONS
            ),
        )
        return cls(
            key, key_type, sorted_sample.select(array_compact(boundaries)).first()[0]
        )

    def literal(self, first: int = 0, step: int = 1) -> Column:
        """Return the boundaries as an array column, taking every `step`th one from index `first`."""
        return from_json(
            lit(f"[{','.join(self.cuts[first::step])}]"),
            ArrayType(self.key_type),
            JSON_OPTIONS,
        )

    def label(self, df: DataFrame) -> DataFrame:
        """Add `_slice`, the number of boundaries at or below the row's key, using a bitwise binary search."""
        df = df.withColumns({"_key": self.key, SLICE: lit(0)})
        for bit in reversed(range(len(self.cuts).bit_length())):
            midpoint = get(
                self.literal(first=2**bit - 1, step=2 ** (bit + 1)), col(SLICE)
            )
            df = df.withColumn(
                SLICE, col(SLICE) * 2 + when(midpoint <= col("_key"), 1).otherwise(0)
            )
        return with_pushdown_barrier(df.drop("_key"), SLICE)


def ordered_window(
    df: DataFrame,
    *,
    order_by: Sequence[str | Column],
    partition_by: Sequence[str] = (),
    n_rows: int | None = None,
    **measures: Measure,
) -> DataFrame:
    """Add a column for each measure, computed per group in ascending order of `order_by`.

    The sort key must be unique within a group; negate a number to sort it descending. The input is scanned
    more than once, so it should be a materialized table or a cheap projection of one. Passing `n_rows` saves a scan.
    """
    slicing = Slicing.of(df, [*partition_by, *order_by], n_rows)
    sliced = slicing.label(df)
    n_slices = len(slicing.cuts) + 1
    row_window = Window.partitionBy(*partition_by, SLICE).orderBy(*order_by)
    repartitioned = sliced.repartitionById(n_slices, SLICE)
    partial = repartitioned.withColumns(
        {name: measure.within(row_window) for name, measure in measures.items()}
    )

    carries = _compute_slice_carries(sliced, slicing, partition_by, measures)
    # A boundary splits one group, so it adds at most two carry rows, with keys no longer than the boundary itself.
    carry_bytes = 2 * sum(
        len(boundary) + _BYTES_PER_MEASURE * len(measures) for boundary in slicing.cuts
    )
    if carry_bytes <= broadcast_limit(df.sparkSession):
        carries = broadcast(carries)
    else:
        carries = carries.repartitionById(n_slices, "_of_slice").hint("shuffle_hash")
    # Use the slice as the only equi-join key, since any other key would trigger another shuffle.
    in_group = array_contains(array("_of_group"), struct(*partition_by, SLICE))
    return partial.join(
        carries, (col(SLICE) == col("_of_slice")) & in_group, "left"
    ).select(
        *quoted_column_names(df),
        *[
            measure.combine(col(name), col(f"_carry_{name}")).alias(name)
            for name, measure in measures.items()
        ],
    )


def with_rank(
    df: DataFrame, order_by: Sequence[str | Column], **measures: Measure
) -> DataFrame:
    """Materialize a DataFrame, then add the 1-based row number `rank_no` and any other measures."""
    materialized, n_rows = materialize_with_count(df)
    ranked = ordered_window(
        materialized, order_by=order_by, n_rows=n_rows, rank_no=row_number(), **measures
    )
    return ranked.withColumn("rank_no", col("rank_no").cast("int"))


def top(df: DataFrame, order_by: Sequence[str | Column], count: int) -> DataFrame:
    """Return the top `count` rows, with `rank_no` as the first column. Each task emits only its local top rows."""
    if count < 1:
        raise ValueError(f"count must be at least 1, got {count}")
    top_rows = df.orderBy(*order_by).limit(count)
    return top_rows.select(
        F.row_number().over(Window.orderBy(*order_by)).alias("rank_no"), "*"
    )


def _compute_slice_carries(
    sliced: DataFrame,
    slicing: Slicing,
    partition_by: Sequence[str],
    measures: dict[str, Measure],
) -> DataFrame:
    """Compute each slice's carry-over from the other slices of a group, for groups that touch a slice boundary."""

    def is_in_group(boundary: Column) -> Column:
        key_matches = [
            boundary[f"k{index}"].eqNullSafe(col(name))
            for index, name in enumerate(partition_by)
        ]
        return functools.reduce(operator.and_, key_matches, boundary.isNotNull())

    lower, upper = (get(slicing.literal(), col(SLICE) + offset) for offset in (-1, 0))
    boundary_rows = sliced.filter(
        lit(bool(slicing.cuts)) & (is_in_group(lower) | is_in_group(upper))
    )
    summaries = boundary_rows.groupBy(*partition_by, SLICE).agg(
        *[measure.summary.alias(name) for name, measure in measures.items()]
    )
    slice_window = Window.partitionBy(*partition_by).orderBy(SLICE)
    return summaries.select(
        col(SLICE).alias("_of_slice"),
        struct(*partition_by, SLICE).alias("_of_group"),
        *[
            measure.carry(col(name), slice_window).alias(f"_carry_{name}")
            for name, measure in measures.items()
        ],
    )


def _to_column(column: str | Column) -> Column:
    return col(column) if isinstance(column, str) else column
