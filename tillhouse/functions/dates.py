"""Calendar arithmetic on `timestamp_ntz` columns, independent of the session time zone."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_format,
    datediff,
    extract,
    floor,
    lit,
    make_date,
    month,
    year,
)


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Convert a wall-clock datetime to a `timestamp_ntz` literal."""
    return lit(timestamp.isoformat()).cast("timestamp_ntz")


def days_between(start: Column, end: Column) -> Column:
    """Return the difference in calendar days, ignoring the time of day."""
    return datediff(end.cast("date"), start.cast("date"))


def whole_days_between(start: Column, end: Column) -> Column:
    """Count full 24-hour periods. Avoids `timestamp_diff`, which is affected by DST in the session time zone."""
    return extract(lit("DAY"), end - start)


def month_index(timestamp: Column) -> Column:
    """Return months since year 0. This is cheaper to group by than a string, and consecutive months differ by 1."""
    return year(timestamp) * 12 + month(timestamp) - 1


def month_label(index: Column) -> Column:
    """Format a month index as `yyyy-MM`."""
    return date_format(make_date(floor(index / 12), index % 12 + 1, lit(1)), "yyyy-MM")
