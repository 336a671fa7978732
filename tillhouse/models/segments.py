"""Segment clients with k-means on spend, purchase count and recency."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, avg, col, lit, log1p, stddev_pop, struct


def segment_clients(
    activity: DataFrame, n_segments: int = 5, seed: int = 42
) -> DataFrame:
    """Add a zero-based `segment` column to materialized `client_activity`.

    Spend and purchase count are log-transformed so that a few outliers do not form their own clusters, and all
    three features are standardised. Fewer segments are returned if there are fewer than `n_segments` distinct clients.
    """
    features = [
        log1p("total_achats"),
        log1p("nb_achats"),
        col("recency_days").cast("double"),
    ]
    stats = activity.agg(
        *[struct(avg(feature), stddev_pop(feature)) for feature in features]
    ).first()
    scaled = [
        (feature - mean) / stddev
        for feature, (mean, stddev) in zip(features, stats)
        if stddev
    ]
    if not scaled:
        return activity.withColumn("segment", lit(0))
    features_df = activity.withColumn("point", array_to_vector(array(*scaled)))
    k_means = KMeans(
        featuresCol="point",
        predictionCol="segment",
        k=n_segments,
        seed=seed,
        maxIter=100,
        tol=0.01,
    )
    return k_means.fit(features_df).transform(features_df).drop("point")
