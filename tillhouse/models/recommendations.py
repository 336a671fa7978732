"""Recommend products using item-to-item collaborative filtering.

Products are compared by the cosine similarity of their sets of buyers. A product's score for a client is the
sum of its similarities to every product that client has bought.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array,
    col,
    desc,
    inline,
    lit,
    row_number,
    sqrt,
    struct,
)

from tillhouse.operators.baskets import Baskets
from tillhouse.operators.joins import lookup_join


def recommend_products(purchases: DataFrame, top_k: int = 5) -> DataFrame:
    """Return the `top_k` highest-scoring products each client has not bought, with `rank_no` starting at 1.

    Every product is scored. Ties, such as those among unrelated products, go to the product with more buyers.
    """
    baskets = Baskets.of(purchases, owner="client_id", item="product")
    rank_window = Window.partitionBy("owner").orderBy(desc("score"), "item_no")
    top_items = (
        baskets.best_unowned(_compute_cosine_similarities(baskets), top_k)
        .withColumn("rank_no", row_number().over(rank_window))
        .filter(col("rank_no") <= top_k)
    )
    recommendations = lookup_join(
        top_items, baskets.catalogue, ["item_no"], spread_by="owner"
    )
    return recommendations.select(
        col("owner").alias("client_id"), "rank_no", col("item").alias("product")
    )


def mark_hits(recommendations: DataFrame, later_purchases: DataFrame) -> DataFrame:
    """Add a `hit` column indicating whether the client later bought the recommended product."""
    purchased_pairs = later_purchases.groupBy("client_id", "product").agg(
        lit(True).alias("hit")
    )
    joined = recommendations.join(purchased_pairs, ["client_id", "product"], "left")
    return joined.select(*recommendations.columns, col("hit").isNotNull().alias("hit"))


def _compute_cosine_similarities(baskets: Baskets) -> DataFrame:
    pairs = baskets.common_owners()
    for side in "ab":
        owner_counts = baskets.catalogue.select(
            col("item_no").alias(f"item_no_{side}"), col("owners").alias(side)
        )
        pairs = pairs.join(owner_counts, f"item_no_{side}")
    directed_pairs = [
        struct(col(source).alias("source"), col(target).alias("target"))
        for source, target in (("item_no_a", "item_no_b"), ("item_no_b", "item_no_a"))
    ]
    return pairs.select(
        inline(array(*directed_pairs)),
        (col("common") / sqrt("a") / sqrt("b")).alias("weight"),
    )
