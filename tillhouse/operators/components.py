"""Compute connected components by contracting the graph until no edges remain.

In each pass, every node merges into a leader: the minimum of itself and its neighbours under that pass's ordering.
Ordering by a fresh hash removes a constant fraction of the nodes for any topology, so even a chain takes O(log n)
passes (Bögeholz, Brand and Todor, "In-database connected component analysis", ICDE 2020). Alternate passes order
by node id instead, which collapses a star centred on its lowest id in a single pass.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from tillhouse.operators.joins import HotKeys, lookup_join
from tillhouse.sources.scratch import materialize, materialize_with_count

EDGES_PER_TASK = 1_000_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each connected `node` with its `component`, identified by the id of one of its nodes.

    `edges` has columns `a` and `b` of type long. Nodes with only self-loops are excluded.
    """
    edges, n_edges = materialize_with_count(_deduplicate_edges(edges))
    contractions = []
    while n_edges:
        # Write fewer files as the graph shrinks with each pass.
        n_partitions = max(
            edges.sparkSession.sparkContext.defaultParallelism,
            math.ceil(n_edges / EDGES_PER_TASK),
        )
        leaders = materialize(
            _elect_leaders(edges, pass_no=len(contractions)).coalesce(n_partitions)
        )
        contractions.append((leaders, n_partitions))
        edges, n_edges = materialize_with_count(
            _deduplicate_edges(_contract_edges(edges, leaders)).coalesce(n_partitions)
        )

    labels = (contractions.pop()[0] if contractions else edges).toDF(
        "node", "component"
    )
    for leaders, n_partitions in reversed(contractions):
        leader_labels = labels.withColumnRenamed("node", "leader")
        labelled = lookup_join(
            leaders, leader_labels, ["leader"], "left", spread_by="node"
        ).coalesce(n_partitions)
        labels = materialize(
            labelled.select("node", coalesce("component", "leader").alias("component"))
        )
    return labels


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    non_loop_edges = edges.filter(col("a") != col("b"))
    return non_loop_edges.select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    ).distinct()


def _elect_leaders(edges: DataFrame, pass_no: int) -> DataFrame:
    def sort_key(node_col: str) -> Column:
        return xxhash64(lit(pass_no), node_col) if pass_no % 2 else col(node_col)

    min_endpoint = when(sort_key("a") < sort_key("b"), col("a")).otherwise(col("b"))
    candidates = edges.select(
        explode(array("a", "b")).alias("node"), min_endpoint.alias("offer")
    )
    return candidates.groupBy("node").agg(
        min_by("offer", sort_key("offer")).alias("leader")
    )


def _contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    joined = edges
    for endpoint, other in (("a", "b"), ("b", "a")):
        endpoint_leaders = leaders.toDF(endpoint, f"leader_of_{endpoint}")
        joined = lookup_join(
            joined,
            endpoint_leaders,
            [endpoint],
            spread_by=other,
            hot=HotKeys(edges, [endpoint]),
        )
    return joined.select(col("leader_of_a").alias("a"), col("leader_of_b").alias("b"))
