"""Serving tests: a single search returns the same page as a batch search and the paginated export."""

import pytest
from pyspark.sql.functions import col, when

from tests.support import frame
from tillhouse.analytics import dashboard
from tillhouse.sources.scratch import materialize

NUM_CLIENTS = 30_000


@pytest.fixture(scope="module")
def summary(spark):
    index = col("id")
    country = when(index % 2 == 0, "UK").otherwise("")
    spend = (index % 10).cast("double")
    columns = [
        (index * 3).alias("client_id"),
        country.alias("country"),
        spend.alias("total_achats"),
    ]
    return materialize(spark.range(NUM_CLIENTS).repartition(3).select(*columns))


@pytest.mark.parametrize(
    ("spends", "counts"),
    [([5.0, 5.0], [2, 0, 0]), ([0.1, 0.19, 0.2, 0.3, 0.4], [2, 1, 2]), ([], [])],
)
def test_histogram_bin_edges_are_exact(spark, spends, counts):
    histogram = dashboard.spend_histogram(
        frame(spark, [(spend,) for spend in spends], "total_achats double"), bins=3
    )
    assert [row.nb_clients for row in histogram.orderBy("bin_no").collect()] == counts
