"""Query plan and skew tests: a key with a third of the rows must not land in one task, and scans stay narrow."""

import time
from datetime import datetime

import pytest
from pyspark.sql.functions import col, lit, spark_partition_id, when

from tests.support import final_plan, physical_plan, settings, sorted_rows
from tillhouse.analytics import clients, dashboard
from tillhouse.operators import dedup, ordered, rules
from tillhouse.operators.joins import lookup_join
from tillhouse.plans import bronze, cleaning, gold
from tillhouse.queries.inputs import AS_OF, load, load_silver
from tillhouse.sources.lake import Lake
from tillhouse.sources.scratch import materialize

NUM_ROWS = 90_000
NUM_PARTITIONS = 24


@pytest.fixture
def fixed_partitions(spark, without_broadcast):
    with settings(
        spark,
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.shuffle.partitions": str(NUM_PARTITIONS),
        },
    ):
        yield


def create_skewed_df(spark, hot_value=7):
    return spark.range(NUM_ROWS).select(
        "id", when(col("id") % 3 == 0, hot_value).otherwise(col("id")).alias("key")
    )


def max_partition_fraction(df):
    sizes = [row["count"] for row in df.groupBy(spark_partition_id()).count().collect()]
    assert sum(sizes) == NUM_ROWS
    return max(sizes) / NUM_ROWS


@pytest.mark.parametrize("hot_value", [7, None])
def test_lookup_join_spreads_skewed_key_across_partitions(
    spark, fixed_partitions, hot_value
):
    facts = create_skewed_df(spark, hot_value)
    lookup = spark.range(NUM_ROWS).select((col("id") + 0).alias("key"))
    assert max_partition_fraction(facts.join(lookup, "key", "left")) > 1 / 3
    assert (
        max_partition_fraction(
            lookup_join(facts, lookup, ["key"], "left", spread_by="id")
        )
        < 2.5 / NUM_PARTITIONS
    )


def test_lookup_join_broadcasts_small_table(spark, sample_tables):
    accounts, purchases = load_silver(spark, sample_tables)
    plan = final_plan(
        lookup_join(purchases, accounts, ["client_id"], "left", spread_by="purchase_id")
    )
    assert "BroadcastHashJoin" in plan
    assert "hashpartitioning" not in plan


def test_purchase_history_balances_skewed_client_with_tied_timestamps(
    spark, fixed_partitions
):
    purchases = create_skewed_df(spark).select(
        col("id").alias("purchase_id"),
        col("key").alias("client_id"),
        lit(datetime(2024, 1, 1)).cast("timestamp_ntz").alias("date_purchase"),
        lit(1.0).alias("amount"),
    )
    history = clients.purchase_history(materialize(purchases))
    assert "Broadcast" not in physical_plan(history)
    assert (
        max_partition_fraction(
            history.filter(col("running_total") == col("purchase_no"))
        )
        < 2 / NUM_PARTITIONS
    )


def test_ranking_with_many_ties_avoids_skew(spark, fixed_partitions):
    summary = create_skewed_df(spark).select(
        col("id").alias("client_id"), col("key").cast("double").alias("total_achats")
    )
    assert (
        max_partition_fraction(
            clients.revenue_concentration(summary).filter("rank_no > 0")
        )
        < 2 / NUM_PARTITIONS
    )


def test_slice_count_scales_with_row_count_and_plans_quickly(spark, monkeypatch):
    monkeypatch.setattr(ordered, "MAX_SLICE_ROWS", 500)
    numbered_df = ordered.ordered_window(
        spark.range(20_000 * 500), order_by=["id"], place=ordered.row_number()
    )
    start_time = time.monotonic()
    assert ", 20000)" in physical_plan(numbered_df)
    # Planning takes minutes if the binary search is inlined into a single expression.
    assert time.monotonic() - start_time < 30


def test_dedup_and_top_n_limit_rows_before_shuffle(spark, sample_tables):
    summary = materialize(gold.client_summary(*load_silver(spark, sample_tables)))
    assert "row_number(), 1, Partial" in final_plan(
        dedup.keep_first(summary, "country", "client_id")
    )
    assert "row_number(), 10, Partial" in final_plan(
        dashboard.top_clients_per_country(summary)
    )
    assert "TakeOrderedAndProject" in final_plan(dashboard.top_clients(summary))


def test_sorted_deduplication_shuffles_once(spark, large_sample_tables):
    purchases = load(spark, large_sample_tables, "purchases").select(
        "purchase_id", "amount"
    )
    assert (
        final_plan(dedup.keep_first_sorted(purchases, "purchase_id", "amount")).count(
            "Exchange"
        )
        == 1
    )


def test_validation_parses_each_field_once_and_stays_in_jvm(spark, sample_tables):
    plan = final_plan(
        rules.accepted(
            cleaning.validate_purchases(
                load(spark, sample_tables, "bronze_purchases"), AS_OF
            )
        )
    )
    # Four fields with two regex matches each: one for the raw value and one for the rare padded value.
    assert plan.count("RLIKE") == 8
    assert "Python" not in plan
    assert "Exchange" not in plan


def test_raw_records_splits_each_line_once_with_codegen(
    spark, without_broadcast, tmp_path
):
    # Synthetic input with two corrupt lines.
    (tmp_path / "delivery").mkdir()
    (tmp_path / "delivery/purchases.csv").write_text(
        'product,purchase_id\nMouse,1\n"27"", flat",2\n3\na"b,4\n'
    )
    lake = Lake(spark, str(tmp_path / "lake"))
    bronze.land_files(lake, str(tmp_path / "delivery"))
    bronze.promote_to_bronze(lake)
    records = bronze.raw_records(lake, "purchases")
    assert sorted_rows(records, "purchase_id", "product") == [
        ("1", "Mouse"),
        ("2", '27", flat'),
    ]
    plan = final_plan(records)
    assert plan.count("split(line_text") == 1
    assert "lambdafunction" not in plan
