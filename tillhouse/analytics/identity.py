"""Client identity resolution: near-duplicate emails, and ids linked through shared emails."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, when

from tillhouse.functions.money import round_to_cents
from tillhouse.operators import rules
from tillhouse.operators.components import connected_components
from tillhouse.operators.joins import lookup_join, measured
from tillhouse.operators.similarity import find_pairs_within_one_edit
from tillhouse.plans import cleaning, gold
from tillhouse.sources.scratch import materialize


def find_near_duplicate_clients(clients: DataFrame) -> DataFrame:
    """Find all pairs of clients whose emails are within an edit distance of one."""
    return find_pairs_within_one_edit(clients, "client_id", "email").toDF(
        "client_id_a", "client_id_b", "email_a", "email_b"
    )


def identity_groups(records: DataFrame) -> DataFrame:
    """Group client ids into connected components linked by shared emails.

    Returns each `client_id` with its group's minimum id as `group_id`, and the group's id and email counts.
    Each id is linked only to the minimum id for its email, so a widely shared email adds at most one edge
    per id.
    """
    client_emails = materialize(records.select("client_id", "email").distinct())
    min_id_by_email = client_emails.groupBy("email").agg(F.min("client_id").alias("b"))
    with_min_id = lookup_join(
        client_emails, min_id_by_email, ["email"], spread_by="client_id"
    )
    edges = materialize(with_min_id.select(col("client_id").alias("a"), "b"))

    # Count each email once, under its minimum client id.
    nodes = edges.groupBy(col("a").alias("node")).agg(
        count_if(col("a") == col("b")).alias("emails")
    )
    members = nodes.join(connected_components(edges), "node", "left").withColumnRenamed(
        "node", "client_id"
    )
    groups = (
        members.filter(col("component").isNotNull())
        .groupBy("component")
        .agg(
            F.min("client_id").alias("group_id"),
            count("*").alias("group_size"),
            F.sum("emails").alias("group_emails"),
        )
    )
    return lookup_join(
        members, measured(groups), ["component"], "left", spread_by="client_id"
    ).select(
        "client_id",
        coalesce("group_id", "client_id").alias("group_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
        coalesce("group_emails", "emails").alias("group_emails"),
    )


def merged_client_spend(
    raw_clients: DataFrame, raw_purchases: DataFrame, as_of: datetime
) -> DataFrame:
    """Compute each identity group's total spend and the portion lost when cleaning drops duplicate accounts."""
    clients = cleaning.clean_clients(raw_clients, as_of).stored()
    members = materialize(identity_groups(rules.accepted(clients.tagged)))
    purchases = cleaning.clean_purchases(
        raw_purchases, members, as_of, omit=["product"]
    ).rows()
    silver_clients = clients.rows().select("client_id", lit(True).alias("in_silver"))
    totals = gold.aggregate_sales(purchases, "client_id")
    spend = members.join(totals, "client_id", "left").join(
        silver_clients, "client_id", "left"
    )
    total = col("total")
    purchase_count = coalesce("n", lit(0))
    is_dropped = col("in_silver").isNull()
    return spend.groupBy("group_id", "group_size").agg(
        round_to_cents(F.sum(total)).alias("total_achats"),
        F.sum(purchase_count).alias("nb_achats"),
        round_to_cents(F.sum(when(is_dropped, total))).alias("recovered_amount"),
        F.sum(when(is_dropped, purchase_count).otherwise(0)).alias("nb_recovered"),
    )
