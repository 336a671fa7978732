"""Column helpers for safe naming and for avoiding repeated evaluation of derived columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode, lit, struct
from pyspark.sql.types import StructType


def quoted_column_names(df: DataFrame) -> list[str]:
    """Return backtick-quoted column names, so a name such as `address.city` is not parsed as a nested field."""
    return ["`" + name.replace("`", "``") + "`" for name in df.columns]


def unique_column_name(df_or_schema: DataFrame | StructType, base_name: str) -> str:
    """Return a temporary column name that does not collide with any existing column, ignoring case."""
    existing_names = {
        name.lower()
        for name in (
            df_or_schema.names
            if isinstance(df_or_schema, StructType)
            else df_or_schema.columns
        )
    }
    name = f"_{base_name}"
    while name.lower() in existing_names:
        name += "_"
    return name


def literal_struct(fields: dict) -> Column:
    """Build a struct of literals. Integers become longs, and a list of dicts becomes an array of structs."""

    def to_literal(value: object) -> Column:
        if isinstance(value, list):
            return array(*map(literal_struct, value))
        return lit(value).cast("long") if isinstance(value, int) else lit(value)

    return struct(*[to_literal(value).alias(name) for name, value in fields.items()])


def with_pushdown_barrier(df: DataFrame, column: str) -> DataFrame:
    """Block predicate pushdown so filters and joins on a derived column do not inline its expression.

    Spark pushes a predicate down by replacing each column reference with the column's full expression. Over a
    chain of projections the predicate grows exponentially and parses the same text many times per row. Producing
    the column from a generator prevents this, because predicates on it cannot be pushed past the generator.
    """
    return df.withColumn(column, explode(array(column)))
