"""Tests that each streaming job matches the batch result, regardless of micro-batch boundaries or restarts.

Input arrives in random order over several batches, with a restart after each. One batch also fails after each of
its writes in turn, so that it is replayed on top of every possible partial state.
"""

import itertools
import json
import random
from datetime import datetime

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.support import arrow_table, assert_same_table, run_sql, sorted_rows
from tillhouse import cli
from tillhouse.plans import cleaning
from tillhouse.queries import cleaning_sql, streams_sql
from tillhouse.queries.inputs import AS_OF, load
from tillhouse.schemas import TABLE_SCHEMAS
from tillhouse.sources.batch_log import BatchLog
from tillhouse.sources.keyed_table import KeyedTable
from tillhouse.sources.scratch import materialize
from tillhouse.streaming.conversion import SignupConversion
from tillhouse.streaming.gold import ClientSummary, MonthlySales, ProductWindows
from tillhouse.streaming.ingest import BronzeIngest
from tillhouse.streaming.job import read_parquet_stream
from tillhouse.streaming.monitors import OutlierAlerts, QualityMonitor
from tillhouse.streaming.silver import SilverClients, SilverPurchases

NUM_BATCHES = 3
FAILING_BATCH = 1


@pytest.fixture
def failing_writes(monkeypatch):
    """Inject one failure per table, immediately after it writes `FAILING_BATCH`."""
    failed_paths = set()

    def fail_once_after(table_cls, method_name):
        original_write = getattr(table_cls, method_name)

        def write_then_fail(table, batch_no, *args, **kwargs):
            original_write(table, batch_no, *args, **kwargs)
            if batch_no == FAILING_BATCH and table.path not in failed_paths:
                failed_paths.add(table.path)
                raise OSError("planned failure")

        monkeypatch.setattr(table_cls, method_name, write_then_fail)

    fail_once_after(KeyedTable, "upsert")
    fail_once_after(BatchLog, "append")


@pytest.fixture
def check(spark, odd_tables, tmp_path, failing_writes):
    """Provide a helper that streams tables through a job, checks its output against SQL, and returns the job."""

    def run_and_verify(job_cls, tables, expected_sql, *job_args):
        def run_to_completion():
            streams = [
                read_parquet_stream(spark, str(tmp_path / table), TABLE_SCHEMAS[table])
                for table in tables
            ]
            try:
                job_cls(spark, str(tmp_path / "job")).start(
                    *streams, *job_args
                ).awaitTermination()
            except StreamingQueryException as error:
                if "planned failure" not in str(error):
                    raise
                run_to_completion()

        for batch_no in range(NUM_BATCHES):
            for table in tables:
                rows = pq.read_table(f"{odd_tables}/{table}.parquet")
                indices = random.Random(table).sample(
                    range(rows.num_rows), rows.num_rows
                )
                (tmp_path / table).mkdir(exist_ok=True)
                pq.write_table(
                    rows.take(indices[batch_no::NUM_BATCHES]),
                    tmp_path / table / f"{batch_no}.parquet",
                )
            run_to_completion()
        output_files = set((tmp_path / "job").rglob("*.parquet"))
        run_to_completion()
        assert set((tmp_path / "job").rglob("*.parquet")) == output_files

        job = job_cls(spark, str(tmp_path / "job"))
        assert_same_table(job.read().toArrow(), run_sql(odd_tables, expected_sql))
        return job

    return run_and_verify


@pytest.fixture
def accounts(spark, odd_tables):
    return load(spark, odd_tables, "client_accounts")


def test_bronze_ingest(check):
    check(BronzeIngest, ["source_lines"], "FROM source_lines")


def test_silver_clients(check, odd_tables):
    job = check(
        SilverClients, ["bronze_clients"], streams_sql.STREAM_CLEAN_CLIENTS, AS_OF
    )
    rejects_sql = f"""SELECT raw.*, reason FROM bronze_clients raw JOIN ({cleaning_sql.validated_clients()}) USING (seq)
                  WHERE reason IS NOT NULL"""
    assert_same_table(job.quarantine.read().toArrow(), run_sql(odd_tables, rejects_sql))


def test_silver_purchases(spark, check, odd_tables):
    clients = materialize(
        cleaning.clean_clients(load(spark, odd_tables, "bronze_clients"), AS_OF).rows()
    )
    job = check(
        SilverPurchases,
        ["bronze_purchases"],
        streams_sql.STREAM_CLEAN_PURCHASES,
        clients,
        AS_OF,
    )
    rejects_sql = f"""SELECT seq, reason FROM ({cleaning_sql.PURCHASE_OUTCOMES})
                  WHERE reason NOT IN ('outliers', 'duplicates')"""
    assert_same_table(
        job.quarantine.read().select("seq", "reason").toArrow(),
        run_sql(odd_tables, rejects_sql),
    )


def test_quality_monitor(check):
    check(
        QualityMonitor, ["bronze_purchases"], streams_sql.STREAM_QUALITY_MONITOR, AS_OF
    )


def test_monthly_sales(check, accounts):
    check(
        MonthlySales,
        ["purchase_deliveries"],
        streams_sql.STREAM_MONTHLY_SALES,
        accounts,
        AS_OF,
    )


def test_client_summary(check, accounts):
    record = (
        check(ClientSummary, ["purchases"], streams_sql.STREAM_CLIENT_SUMMARY, accounts)
        .refresh_record()
        .first()
    )
    assert (record.run_id, record.total_records_loaded) == (
        NUM_BATCHES - 1,
        accounts.count(),
    )


def test_product_windows(check):
    check(ProductWindows, ["purchases"], streams_sql.STREAM_PRODUCT_WINDOWS)


def test_outlier_alerts(spark, check, odd_tables):
    bounds = cleaning.compute_amount_bounds(load(spark, odd_tables, "purchases"))
    assert (
        not check(
            OutlierAlerts,
            ["purchase_deliveries"],
            streams_sql.STREAM_OUTLIER_ALERTS,
            bounds,
        )
        .read()
        .isEmpty()
    )


def test_signup_conversion(check):
    job = check(
        SignupConversion,
        ["client_accounts", "purchases"],
        streams_sql.STREAM_SIGNUP_CONVERSION,
    )
    assert not job.read().isEmpty()


def test_late_record_updates_email_deduplication_in_running_stream(spark, tmp_path):
    file_ids = itertools.count()
    ingested_at = datetime(2024, 1, 1)
    (tmp_path / "inbox").mkdir()
    job = SilverClients(spark, str(tmp_path / "job"), interval="100 milliseconds")
    query = job.start(
        read_parquet_stream(
            spark, str(tmp_path / "inbox"), TABLE_SCHEMAS["bronze_clients"]
        )
    )

    def process_records(*records, signup_date="2024-01-01"):
        # The email addresses are synthetic.
        rows = [
            (seq, client_id, "N", f"{user}@c.test", signup_date, "UK", ingested_at)
            for seq, client_id, user in records
        ]
        pq.write_table(
            arrow_table(rows, TABLE_SCHEMAS["bronze_clients"]),
            tmp_path / "next.parquet",
        )
        (tmp_path / "next.parquet").rename(tmp_path / f"inbox/{next(file_ids)}.parquet")
        query.processAllAvailable()
        return sorted_rows(job.read(), "client_id", "email")

    try:
        assert process_records((2, "1", "shared"), (3, "2", "shared")) == [
            (1, "shared@c.test")
        ]
        assert process_records((1, "1", "own")) == [
            (1, "own@c.test"),
            (2, "shared@c.test"),
        ]
        assert process_records((0, "2", "own")) == [(2, "own@c.test")]
        assert process_records((9, "3", "early"), signup_date="2024-01-02") == [
            (2, "own@c.test")
        ]
        assert sorted_rows(job.quarantine.read(), "seq", "reason") == [
            (9, "future_dates")
        ]
    finally:
        query.stop()


def test_cli_resumes_stream_from_checkpoint_under_root(spark, tmp_path, capsys):
    (tmp_path / "purchases.parquet").mkdir()
    for run_no in (1, 2):
        purchase = arrow_table(
            [(run_no, 1, datetime(2024, 1, 7), 10.0, "Lamp")],
            TABLE_SCHEMAS["purchases"],
        )
        pq.write_table(purchase, tmp_path / f"purchases.parquet/{run_no}.parquet")
        assert (
            cli.main(
                [
                    "run",
                    "stream_product_windows",
                    str(tmp_path),
                    "--root",
                    str(tmp_path / "lake"),
                ]
            )
            == 0
        )
        assert [
            json.loads(line)["nb_ventes"]
            for line in capsys.readouterr().out.splitlines()
        ] == [run_no] * 7
    assert (tmp_path / "lake/streams/ProductWindows/checkpoint/commits/1").exists()
