"""Approximate monitoring metrics that scan the data once and shuffle mergeable sketches instead of rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_add,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    sequence,
    spark_partition_id,
)

from tillhouse.functions.dates import month_index, month_label
from tillhouse.operators.outliers import (
    BOUND_COLUMNS,
    approximate_quartile_aggregates,
    with_approximate_bounds,
)
from tillhouse.operators.quantiles import approximate_percentiles
from tillhouse.schemas import ALL_LABEL, LANDED_AT
from tillhouse.session import get_shuffle_partitions

SPEND_PERCENTILES = (25, 50, 75, 95)

# A HyperLogLog sketch with 2^14 registers has a standard error of 0.8%.
_DISTINCT_SKETCH_BITS = 14


def bounds_by_landing_month(purchases: DataFrame) -> DataFrame:
    """Estimate the quartiles and outlier bounds of purchase amounts, per landing month and overall."""
    with_month = purchases.withColumn("month", month_index(col(LANDED_AT)))
    bounds = with_approximate_bounds(
        with_month.rollup("month").agg(*approximate_quartile_aggregates("amount"))
    )
    label = coalesce(month_label(col("month")), lit(ALL_LABEL))
    return bounds.select(
        label.alias("mois"), col("n").alias("n_amounts"), *BOUND_COLUMNS
    )


def active_clients(purchases: DataFrame, window_days: int = 30) -> DataFrame:
    """Count purchases and estimate distinct clients over a rolling window ending on each day with sales.

    One sketch is built per day. The sketches, rather than the purchases, are replicated to each window they fall in.
    """
    daily = purchases.groupBy(col("date_purchase").cast("date").alias("day")).agg(
        count("*").alias("n"),
        hll_sketch_agg("client_id", _DISTINCT_SKETCH_BITS).alias("clients"),
    )
    rolling = (
        daily.withColumn("age", explode(sequence(lit(0), lit(window_days - 1))))
        .groupBy(date_add("day", "age").alias("purchase_day"))
        .agg(
            F.min("age").alias("days_since_sale"),
            F.sum("n").alias("nb_achats"),
            hll_sketch_estimate(hll_union_agg("clients")).alias("clients_actifs"),
        )
    )
    return rolling.filter(col("days_since_sale") == 0).drop("days_since_sale")


def spend_percentiles(summary: DataFrame) -> DataFrame:
    """Estimate percentiles of client spend in each country."""
    fractions = [percent / 100 for percent in SPEND_PERCENTILES]
    per_country = summary.groupBy("country").agg(
        count("*").alias("nb_clients"),
        approximate_percentiles("total_achats", fractions).alias("values"),
    )
    percentiles = [
        col("values")[index].alias(f"p{percent}")
        for index, percent in enumerate(SPEND_PERCENTILES)
    ]
    return per_country.select("country", "nb_clients", *percentiles)


def find_heavy_hitters(
    df: DataFrame, column: str, inverse_support: int = 500
) -> DataFrame:
    """Find a column's most frequent values, with their `estimated_rows` and the exact non-null `total_rows`.

    Every value with a frequency of at least 1 / `inverse_support` is returned, and none below half that threshold.
    A frequent-items sketch tracking 20 * `inverse_support` values has an error under a quarter of the threshold,
    so a cutoff at three quarters of it satisfies both guarantees. Sketches are merged in two stages, so that no
    single task has to merge the sketches of every partition.
    """
    values = df.select(col(column).alias("value")).filter(col("value").isNotNull())
    grouped = values.withColumn(
        "group",
        spark_partition_id() % min(get_shuffle_partitions(df.sparkSession), 256),
    )
    sketches = grouped.groupBy("group").agg(
        count("*").alias("n"),
        expr(f"approx_top_k_accumulate(value, {20 * inverse_support})").alias("sketch"),
    )
    # Group by a constant so that empty input yields no rows. A global aggregate would yield an empty sketch.
    merged = sketches.groupBy(lit(ALL_LABEL)).agg(
        F.sum("n").alias("total_rows"),
        expr(f"approx_top_k_combine(sketch, {20 * inverse_support})").alias("sketch"),
    )
    candidates = merged.select(
        "total_rows",
        inline(expr(f"approx_top_k_estimate(sketch, {2 * inverse_support})")),
    )
    heavy_hitters = candidates.filter(
        col("count") * inverse_support >= col("total_rows") * 0.75
    )
    return heavy_hitters.select(
        col("item").alias(column), col("count").alias("estimated_rows"), "total_rows"
    )
