"""Exact monetary arithmetic.

Tables store amounts as doubles, but floating-point sums depend on the order of addition, and therefore on
partitioning. Sums and means are computed in decimals instead, then rounded half up to cents.
"""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    format_number,
    lit,
    rint,
    try_divide,
    try_mod,
    when,
)

TOTAL_TYPE = "decimal(28,4)"


def exact_amount(amount: Column) -> Column:
    """Convert an amount below 10^14 to a decimal with scale 4, rounding half up."""
    # Casting a double to decimal goes through a string, so use arithmetic for exact multiples of 0.0001.
    unscaled = rint(amount * 1e4)
    use_fast_path = (unscaled / 1e4 == amount) & (F.abs(amount) < 1e9)
    decimal_amount = unscaled.cast("long").cast("decimal(13,0)") * lit(
        Decimal("0.0001")
    )
    return when(use_fast_path, decimal_amount).otherwise(amount.cast("decimal(18,4)"))


def to_decimal_total(total: Column) -> Column:
    """Cast a value that is already rounded to cents, such as a client's total spend, to decimal."""
    return total.cast("decimal(26,2)")


def sum_amounts(column: str = "amount") -> Column:
    """Aggregate individual amounts into an exact decimal sum."""
    return F.sum(exact_amount(col(column)))


def sum_totals(column: str) -> Column:
    """Aggregate values that are already rounded to cents into an exact decimal sum."""
    return F.sum(to_decimal_total(col(column)))


def round_to_cents(total: Column) -> Column:
    """Round an exact sum half up to cents and cast it to double. A null (empty) sum becomes 0."""
    return coalesce(F.round(total, 2).cast("double"), lit(0.0))


def mean_to_cents(total: Column, count: Column) -> Column:
    """Divide an exact sum by a count and round half up to cents. Returns 0 for empty input."""
    # Decimal division also rounds. Subtracting the remainder makes it exact, which avoids double rounding.
    truncated_total = total - try_mod(total, count * lit(Decimal("0.001")))
    return round_to_cents(try_divide(truncated_total, count))


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Return `numerator / denominator` as an unrounded double, or null if the denominator is 0."""
    return try_divide(numerator.cast("double"), denominator.cast("double"))


def percentage(numerator: Column, denominator: Column) -> Column:
    """Return `100 * numerator / denominator`, unrounded, or 0 if the denominator is 0."""
    return coalesce(safe_divide(numerator * 100, denominator), lit(0.0))


def format_money(total: Column, unit: str = "€") -> Column:
    """Format an amount for display, such as `1,234.50 €`, regardless of the system locale."""
    return concat(format_number(to_decimal_total(total), 2), lit(f" {unit}"))


def format_count(count: Column) -> Column:
    """Format a count with thousands separators, such as `12,345`."""
    return format_number(count, 0)
