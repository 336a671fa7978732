"""Delivery merges, incremental gold refreshes and history loads are idempotent and recover from failed commits."""

from pyspark.sql.functions import col

from tests.support import assert_same_table, run_sql, stopped_at_commit
from tillhouse.plans import gold, incremental, silver
from tillhouse.plans.history import ClientHistory
from tillhouse.queries import cleaning_sql, tables_sql
from tillhouse.queries.inputs import AS_OF, load, load_silver
from tillhouse.sources.lake import Lake


def test_repeated_and_interrupted_merges_match_full_rebuild(
    spark, odd_tables, tmp_path
):
    lake = Lake(spark, str(tmp_path))
    deliveries_df = load(spark, odd_tables, "purchase_deliveries")
    incremental.bootstrap_silver(lake, *load_silver(spark, odd_tables))
    gold.MONTHLY_SALES.catch_up(lake)

    incremental.merge_deliveries(
        lake, deliveries_df.filter(col("delivery_id") < 400), AS_OF
    )
    with stopped_at_commit(1, under=silver.PURCHASES_PATH):
        incremental.merge_deliveries(lake, deliveries_df, AS_OF)
    for _ in range(2):
        gold.CLIENT_SUMMARY.catch_up(lake)
        batch_no = incremental.merge_deliveries(lake, deliveries_df, AS_OF)
    with stopped_at_commit(1, under="gold/monthly_sales"):
        gold.catch_up(lake)
    gold.catch_up(lake)

    assert silver.purchases(lake).batches().read(after=batch_no - 1).isEmpty()
    for result_df, expected_sql, audit_cols in (
        (silver.purchases(lake).read(), tables_sql.MERGE_DELIVERIES, ["inserted"]),
        (gold.CLIENT_SUMMARY.read(lake), tables_sql.CLIENT_SUMMARY_UPSERT, ["updated"]),
        (
            gold.MONTHLY_SALES.read(lake),
            tables_sql.MONTHLY_SALES_BACKFILL,
            ["nb_added", "status"],
        ),
    ):
        assert_same_table(
            result_df.toArrow(),
            run_sql(odd_tables, expected_sql).drop_columns(audit_cols),
        )

    quarantine = incremental.rejected_deliveries(lake)
    quarantine = quarantine.read(after=quarantine.last_batch() - 1)
    assert (
        quarantine.select(*deliveries_df.columns)
        .exceptAll(deliveries_df.distinct())
        .isEmpty()
    )
    reasons = {row.reason for row in quarantine.select("reason").distinct().collect()}
    assert reasons == {
        "null_critical",
        "future_dates",
        "invalid_amounts",
        "invalid_clients",
    }

    silver.purchases(lake).replace(load(spark, odd_tables, "purchases"))
    gold.MONTHLY_SALES.catch_up(lake)
    assert_same_table(
        gold.MONTHLY_SALES.read(lake).toArrow(),
        run_sql(odd_tables, tables_sql.MONTHLY_SALES),
    )


def test_client_history_is_independent_of_batching_and_retries(
    spark, odd_tables, tmp_path
):
    history = ClientHistory(Lake(spark, str(tmp_path)))
    raw_df = load(spark, odd_tables, "bronze_clients")
    history.load(raw_df.filter("seq % 2 = 0"), AS_OF)
    with stopped_at_commit(1, under="client_records"):
        history.load(raw_df.filter("seq % 2 <> 0"), AS_OF)
    history.load(raw_df, AS_OF)
    assert_same_table(
        history.read().toArrow(), run_sql(odd_tables, cleaning_sql.CLIENT_HISTORY)
    )
