"""Sales by product, country and month: subtotals, growth and product affinity."""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    greatest,
    lag,
    lead,
    least,
    lit,
    posexplode,
    sequence,
    struct,
    when,
    xxhash64,
)

from tillhouse.functions.dates import month_label
from tillhouse.functions.money import exact_amount, safe_divide, round_to_cents
from tillhouse.operators.baskets import Baskets
from tillhouse.operators.joins import HotKeys, lookup_join
from tillhouse.plans import gold
from tillhouse.schemas import ALL_LABEL, UNKNOWN
from tillhouse.session import compute_task_count
from tillhouse.sources.scratch import materialize

# Each cube task holds up to four subtotals in memory per purchase.
MIN_CUBE_TASK_ROWS = 1_000
MAX_CUBE_TASK_ROWS = 250_000


def sales_cube(clients: DataFrame, purchases: DataFrame) -> DataFrame:
    """Aggregate sales and exact distinct client counts by country, product and month, with all subtotals.

    `level_no` is a bitmask of rolled-up dimensions: 4 for country, 2 for product and 1 for month. A client has one
    country, so distinct counts are additive across countries, and only four of the eight levels need client ids.
    """
    dimensions = ["country", "product", "month"]
    joined_dfs = _join_country_by_skew(
        clients.select("client_id", "country"), purchases
    )
    per_client = reduce(
        DataFrame.unionByName, map(_aggregate_client_subtotals, joined_dfs)
    )
    sums = [F.sum("total").alias("total"), F.sum("n").alias("n")]
    per_country = per_client.groupBy(*dimensions).agg(
        *sums, count("*").alias("nb_clients")
    )
    cube = per_country.groupingSets(
        [dimensions, ["product", "month"]], *dimensions
    ).agg(*sums, F.sum("nb_clients").alias("nb_clients"))
    level_no = sum(
        col(name).isNull().cast("int") * weight
        for name, weight in zip(dimensions, (4, 2, 1))
    )
    return cube.select(
        level_no.alias("level_no"),
        "country",
        "product",
        month_label(col("month")).alias("mois"),
        *gold.figures(gold.MONTH_FIGURES),
        "nb_clients",
    ).fillna(ALL_LABEL)


def monthly_growth(purchases: DataFrame) -> DataFrame:
    """Compute each product's revenue, running total and growth for every month from its first sale onward."""
    totals = materialize(
        gold.aggregate_sales(purchases, "product", gold.purchase_month())
    )
    product_window = Window.partitionBy("product").orderBy("month")
    fill_end_month = coalesce(
        lead("month").over(product_window) - 1, totals.agg(F.max("month")).scalar()
    )
    gap_filled = (
        totals.withColumn("until", fill_end_month)
        .select(
            "product",
            "total",
            posexplode(sequence("month", "until")).alias("months_idle", "month"),
        )
        .withColumn("total", when(col("months_idle") == 0, col("total")).otherwise(0))
    )
    revenue = F.round("total", 2)

    def compute_growth(lag_months: int) -> Column:
        previous_revenue = lag(revenue, lag_months).over(product_window)
        return safe_divide(revenue - previous_revenue, previous_revenue)

    return gap_filled.select(
        "product",
        month_label(col("month")).alias("mois"),
        round_to_cents(col("total")).alias("chiffre_affaires"),
        round_to_cents(F.sum("total").over(product_window)).alias("cumulative_ca"),
        compute_growth(1).alias("growth_month"),
        compute_growth(12).alias("growth_year"),
    )


def product_affinity(purchases: DataFrame) -> DataFrame:
    """Compute individual and shared buyer counts and `lift` for each pair of products with a common buyer."""
    baskets = Baskets.of(purchases, owner="client_id", item="product")
    pairs = baskets.common_owners()
    for side in "ab":
        product = struct("item", "owners").alias(side)
        join_key = f"item_no_{side}"
        pairs = pairs.join(
            baskets.catalogue.select(col("item_no").alias(join_key), product), join_key
        )
    product_a = least("a", "b")
    product_b = greatest("a", "b")
    client_count = baskets.holdings.agg(count_distinct("owner")).scalar()
    return pairs.select(
        product_a["item"].alias("product_a"),
        product_b["item"].alias("product_b"),
        product_a["owners"].alias("buyers_a"),
        product_b["owners"].alias("buyers_b"),
        col("common").alias("buyers_both"),
        (col("common") / col("a.owners") * client_count / col("b.owners")).alias(
            "lift"
        ),
    )


def _join_country_by_skew(
    countries: DataFrame, purchases: DataFrame
) -> list[DataFrame]:
    """Join purchases to their client's country, returning DataFrames with disjoint sets of clients.

    Non-skewed clients are hash-partitioned into bounded partitions, so they can be aggregated without another shuffle.
    Hot keys, at most two per task, use a broadcast join and are partially aggregated in their input partitions.
    """
    join_keys = ["client_id"]
    row_count = max(purchases.count(), countries.count())
    num_partitions = compute_task_count(
        purchases.sparkSession, row_count, MIN_CUBE_TASK_ROWS, MAX_CUBE_TASK_ROWS
    )
    hot_keys = HotKeys(purchases, join_keys, num_partitions)
    joined_dfs = []
    if hot_keys.parts_by_hash:
        is_hot = xxhash64(*join_keys).isin(*hot_keys.parts_by_hash)
        joined_dfs.append(
            purchases.filter(is_hot).join(
                broadcast(countries.filter(is_hot)), join_keys, "left"
            )
        )
        purchases = purchases.filter(~is_hot)
        hot_keys = HotKeys(purchases, join_keys)
    repartitioned = [
        df.repartition(num_partitions, *join_keys) for df in (purchases, countries)
    ]
    return [
        *joined_dfs,
        lookup_join(
            *repartitioned, join_keys, "left", spread_by="purchase_id", hot=hot_keys
        ),
    ]


def _aggregate_client_subtotals(located: DataFrame) -> DataFrame:
    """Cube each client's `total` and `n` over product and month. Rolled-up dimensions are null."""
    sales = located.select(
        "client_id",
        coalesce("country", lit(UNKNOWN)).alias("country"),
        "product",
        gold.purchase_month(),
        exact_amount(col("amount")).alias("amount"),
    )
    # Explode the levels manually: grouping sets would lose the partitioning by client and shuffle every subtotal.
    level = col("level")
    exploded = sales.withColumn("level", explode(lit([0, 1, 2, 3]))).withColumns(
        {
            "product": when(level < 2, col("product")),
            "month": when(level % 2 == 0, col("month")),
        }
    )
    grouped = exploded.groupBy("client_id", "level", "country", "product", "month")
    return grouped.agg(F.sum("amount").alias("total"), count("*").alias("n"))
