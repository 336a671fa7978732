"""End-to-end tests of the refresh from CSV files to serving tables, on input small enough to verify by hand.

The clients and the invalid records are synthetic. `outcome` is an extra pass-through column that holds
the expected cleaning result for each row.
"""

import json
from dataclasses import replace
from datetime import datetime

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameReader, DataFrameWriter
from pyspark.sql.functions import expr, lit, raise_error

from tests.support import (
    frame,
    collect_rows,
    sorted_rows,
    stopped_at_commit,
    read_column_in_file_order,
    write_tables,
)
from tillhouse import cli
from tillhouse.errors import DataQualityError, IncompleteTableError
from tillhouse.plans import (
    accounting,
    bronze,
    cleaning,
    gold,
    incremental,
    publish,
    quarantine,
    silver,
)
from tillhouse.plans.refresh import STAGES, Refresh
from tillhouse.queries import ingestion
from tillhouse.sources.lake import Lake
from tillhouse.sources.target import Target

AS_OF = datetime(2025, 1, 1)

CLIENTS_CSV = """\
client_id,name,email,date_inscription,country,outcome
1," Ada "," ADA@Example.COM ",2023-01-05," France ",kept
2,,bo@example.com,2023-02-01,,kept
,Cy,cy@example.com,2023-02-01,UK,null_critical
4,Di,NA,2023-02-01,UK,null_critical
5,Ed,ed@example.com,2023-02-30,UK,invalid_dates
6,Fay,fay@example.com,2099-01-01,UK,future_dates
7,Gus,gus@example,2023-03-01,UK,invalid_emails
1,Ada again,hal@example.com,2023-04-01,UK,duplicates
8,Hal,hal@example.com,2025-01-01,France,kept
9,Ivy,ada@example.com,2023-05-01,UK,duplicates
10,"cut off
"""

PURCHASES_CSV = """\
purchase_id,client_id,date_purchase,amount,product,outcome
2,1,2024-01-31,10.01," Desk ",kept
1,1,2024-01-10,10.00,Desk,kept
3,2,2024-02-01,20.00,,kept
3,2,2024-02-02,30.00,Lamp,duplicates
4,2,2024-02-03,9000.00,Lamp,outliers
4,2,2024-03-04,40.00,Lamp,kept
5,9,2024-03-05,15.00,Lamp,invalid_clients
6,1,2024-03-06,0,Lamp,invalid_amounts
7,1,2024-03-07,abc,Lamp,invalid_amounts
8,1,,15.00,Lamp,null_critical
9,1,soon,15.00,Lamp,invalid_dates
10,1,2099-01-01,15.00,Lamp,future_dates
"""

EXPECTED_MONTHLY_SALES = [
    ("2024-01", 20.01, 10.01, 2),
    ("2024-02", 20.0, 20.0, 1),
    ("2024-03", 40.0, 40.0, 1),
]


def create_refresh(spark, base_dir):
    (base_dir / "delivery").mkdir()
    (base_dir / "delivery/clients.csv").write_text(CLIENTS_CSV)
    (base_dir / "delivery/purchases.csv").write_text(PURCHASES_CSV)
    return Refresh(
        str(base_dir / "delivery"),
        Lake(spark, str(base_dir / "lake")),
        AS_OF,
        retry_pause=0,
    )


def served(lake, collection):
    return publish.default_target(lake).read(lake.spark, collection)


@pytest.fixture(scope="module")
def lake(spark, tmp_path_factory):
    refresh = create_refresh(spark, tmp_path_factory.mktemp("refresh"))
    assert tuple(refresh.run()) == STAGES
    return refresh.lake


def test_serving_tables_contain_expected_rows(lake):
    clients_df = served(lake, "clients")
    assert sorted_rows(
        clients_df,
        "client_id",
        "name",
        "email",
        "country",
        *gold.CLIENT_FIGURES,
        "dernier_achat",
    ) == [
        (1, "Ada", "ada@example.com", "France", 20.01, 10.01, 2, datetime(2024, 1, 31)),
        (
            2,
            "Unknown",
            "bo@example.com",
            "Unknown",
            60.0,
            30.0,
            2,
            datetime(2024, 3, 4),
        ),
        (8, "Hal", "hal@example.com", "France", 0.0, 0.0, 0, None),
    ]
    assert sorted_rows(served(lake, "products")) == [
        ("Desk", 20.01, 10.01, 2),
        ("Lamp", 40.0, 40.0, 1),
        ("Unknown Product", 20.0, 20.0, 1),
    ]
    assert sorted_rows(served(lake, "monthly_sales")) == EXPECTED_MONTHLY_SALES


def test_extra_columns_pass_through(lake):
    assert set(served(lake, "clients").columns) == {*gold.SUMMARY_COLUMNS, "outcome"}
    for df in (served(lake, "clients"), silver.purchases(lake).read()):
        assert set(collect_rows(df, "outcome")) == {("kept",)}


def test_extra_columns_support_arbitrary_names(spark, tmp_path):
    extra_columns = [
        "seq",
        "total",
        "n",
        "_exact",
        "_batch",
        "_reason",
        "_deleted",
        "extra_fields",
    ]
    extra_columns += ["Name", "a.b `c`", "x", "X"]
    header = ",".join(
        ["client_id,name,email,date_inscription,country,nb_achats", *extra_columns]
    )
    files = {
        (1, "clients"): [
            header,
            ",".join(["1,Ada,a@c.test,2023-01-05,UK,9", *extra_columns[:-1], "NA"]),
        ],
        (1, "purchases"): [
            "purchase_id,client_id,date_purchase,amount,product,batch",
            "1,1,2024-01-10,5,Desk,b",
        ],
    }
    lines = [
        (*file_key, text)
        for file_key, file_lines in files.items()
        for text in file_lines
    ]
    folder = write_tables(
        tmp_path, source_lines=[(line_id, *line) for line_id, line in enumerate(lines)]
    )
    expected = [
        (1, name, None if name == "X" else name, 5.0, 22)
        for name in sorted(extra_columns)
    ]
    assert sorted_rows(ingestion.serve_extra_columns(spark, folder)) == expected


def test_tables_are_written_in_sort_order(lake):
    assert read_column_in_file_order(silver.clients(lake).read(), "client_id") == [
        1,
        2,
        8,
    ]
    assert read_column_in_file_order(silver.purchases(lake).read(), "purchase_id") == [
        1,
        2,
        3,
        4,
    ]
    assert read_column_in_file_order(gold.PRODUCT_STATS.read(lake), "product") == [
        "Lamp",
        "Desk",
        "Unknown Product",
    ]
    assert read_column_in_file_order(gold.MONTHLY_SALES.read(lake), "mois") == [
        "2024-01",
        "2024-02",
        "2024-03",
    ]
    assert read_column_in_file_order(served(lake, "clients"), "client_id") == [8, 1, 2]


def test_serving_table_lookup_key_has_bloom_filter(lake):
    files = [
        uri.removeprefix("file://") for uri in served(lake, "clients").inputFiles()
    ]
    query = f"SELECT DISTINCT path_in_schema FROM parquet_metadata({files}) WHERE bloom_filter_offset IS NOT NULL"
    assert duckdb.sql(query).fetchall() == [("client_id",)]


def test_quality_report_reconciles_row_counts(capsys, lake):
    assert cli.main(["quality", lake.root, "purchases"]) == 0
    report = json.loads(capsys.readouterr().out)
    assert list(report["cleaning"].values()) == [
        12,
        1,
        1,
        1,
        2,
        1,
        1,
        1,
        4,
        pytest.approx(200 / 3),
    ]
    assert [report[phase]["missing_values"] for phase in ("initial", "final")] == [2, 0]
    assert report["final"]["duplicates"] == 0
    assert report["amounts"] == {"lower_bound": -62.47, "upper_bound": 112.4775}


def test_refresh_record_contains_load_metrics(lake):
    record = served(lake, publish.REFRESH_RECORD_TABLE).first()
    assert [load[:2] for load in record.details] == [
        (name, 3) for name in publish.COLLECTION_NAMES
    ]
    assert (record.total_records_loaded, tuple(record.collections_refreshed)) == (
        9,
        publish.COLLECTION_NAMES,
    )
    total_seconds = sum(load.elapsed_time for load in record.details)
    assert record.total_refresh_time_seconds == pytest.approx(total_seconds, abs=0.005)


def test_quarantine_records_first_failed_rule_per_row(lake):
    assert cli.main(["quarantine", lake.root]) == 0
    for dataset, expected_count in (("clients", 7), ("purchases", 8)):
        reasons = collect_rows(
            quarantine.read(lake, dataset), "reason", "extra_fields.outcome"
        )
        assert len(reasons) == expected_count
        assert all(reason == outcome for reason, outcome in reasons)


def test_file_report_reconciles_line_counts(lake):
    assert sorted_rows(accounting.build_file_report(lake)) == [
        ("clients", "clients.csv", 12, 1, 7, 3, 0.0),
        ("purchases", "purchases.csv", 13, 0, 8, 4, 80.01),
    ]


def test_silver_and_quarantine_reconcile_with_bronze_under_custom_options(
    spark, tmp_path
):
    refresh = replace(
        create_refresh(spark, tmp_path), as_of=datetime(2024, 2, 2), approximate=True
    )
    # 95 is an outlier among the amounts up to the as-of date, but not in the full dataset.
    (tmp_path / "delivery/purchases_2.csv").write_text(
        f"{PURCHASES_CSV.splitlines()[0]}\n20,1,2024-01-01,95,Lamp,\n"
    )
    refresh.run(stop_after="silver_clients")
    assert cli.main(["quarantine", refresh.lake.root]) == 1
    refresh.run(resume=True)
    assert cli.main(["quarantine", refresh.lake.root]) == 0
    for dataset, table, valid_count in (
        ("clients", silver.clients, 2),
        ("purchases", silver.purchases, 3),
    ):
        rejected_count = quarantine.read(refresh.lake, dataset).count()
        assert table(refresh.lake).read().count() == valid_count
        assert (
            bronze.raw_records(refresh.lake, dataset).count()
            == valid_count + rejected_count
        )


def test_merge_and_corrections_propagate_downstream_after_refresh(spark, tmp_path):
    refresh = create_refresh(spark, tmp_path)
    refresh.run()
    lake = refresh.lake
    files_before = set((tmp_path / "lake/gold").rglob("*.parquet"))
    deliveries = [
        (1, 50, 8, datetime(2024, 2, 9), 0.005, "Desk", AS_OF),
        (2, 1, 8, AS_OF, 7.0, "Repeat", AS_OF),
    ]
    write_tables(tmp_path, purchase_deliveries=deliveries)
    for _ in range(2):
        assert (
            cli.main(
                ["merge", lake.root, str(tmp_path / "purchase_deliveries.parquet")]
            )
            == 0
        )
        assert sorted_rows(served(lake, "monthly_sales")) == [
            EXPECTED_MONTHLY_SALES[0],
            ("2024-02", 20.01, 10.0, 2),
            EXPECTED_MONTHLY_SALES[2],
        ]
    files_after = set((tmp_path / "lake/gold").rglob("*.parquet"))
    assert (
        files_before < files_after
        and sum(pq.read_metadata(file).num_rows for file in files_after - files_before)
        == 3
    )

    def create_correction_df(dataset, line_no, *values):
        correction_df = frame(spark, [(1, 0, *values, AS_OF)], f"mended_{dataset}")
        return correction_df.withColumn(
            "seq", expr(f"struct(0L AS file_id, {line_no}L AS line_no)")
        )

    # Give client 9 a unique email, which releases its purchase from quarantine, and correct a zero amount.
    client_correction_df = create_correction_df(
        "clients", 11, "9", "Ivy", "ivy@example.com", "2023-05-01", "UK"
    )
    purchase_correction_df = create_correction_df(
        "purchases", 9, "6", "1", "2024-04-06", "12", "Lamp"
    )
    with pytest.raises(IncompleteTableError, match="no quarantine"):
        incremental.apply_corrections(
            lake, client_correction_df, purchase_correction_df
        )
    accounting.store_quarantine(lake)
    with stopped_at_commit(1, under=silver.PURCHASES_PATH):
        incremental.apply_corrections(
            lake, client_correction_df, purchase_correction_df
        )
    assert sorted_rows(
        incremental.apply_corrections(
            lake, client_correction_df, purchase_correction_df
        )
    ) == [
        ("client_summary", "1", 2, 3, 20.01, 32.01),
        ("client_summary", "9", None, 1, None, 15.0),
        ("monthly_sales", "2024-03", 1, 2, 40.0, 55.0),
        ("monthly_sales", "2024-04", None, 1, None, 12.0),
        ("product_stats", "Lamp", 1, 3, 40.0, 67.0),
    ]
    assert [
        quarantine.read(lake, dataset).count() for dataset in ("clients", "purchases")
    ] == [6, 6]
    rebuilt_df = gold.client_summary(
        silver.clients(lake).read(), silver.purchases(lake).read()
    )
    assert sorted_rows(gold.CLIENT_SUMMARY.read(lake)) == sorted_rows(rebuilt_df)
    assert rebuilt_df.filter("client_id = 9").first().outcome == "duplicates"


def test_missing_dataset_fails_refresh_before_silver(spark, tmp_path):
    (tmp_path / "delivery").mkdir()
    (tmp_path / "delivery/purchases.csv").write_text(PURCHASES_CSV)
    refresh = Refresh(
        str(tmp_path / "delivery"), Lake(spark, str(tmp_path / "lake")), AS_OF
    )
    with pytest.raises(DataQualityError, match="no clients file"):
        refresh.run()
    assert (
        not (tmp_path / "lake/silver").exists()
        and not (tmp_path / "lake/served").exists()
    )
    (tmp_path / "delivery/clients.csv").write_text(CLIENTS_CSV.splitlines()[0])
    refresh.run()
    assert served(refresh.lake, "clients").isEmpty()


def test_interrupted_refresh_resumes_without_data_loss_or_duplicates(
    spark, tmp_path, monkeypatch
):
    refresh = create_refresh(spark, tmp_path)
    monkeypatch.setattr("tillhouse.plans.refresh.RETRIES", 0)
    with stopped_at_commit(2, under=silver.PURCHASES_PATH):
        refresh.run()
    assert publish.read_refresh_record(
        spark, publish.default_target(refresh.lake)
    ).isEmpty()
    with pytest.raises(IncompleteTableError):
        refresh.run_stage("gold")

    client_files = silver.clients(refresh.lake).read().inputFiles()
    refresh.run(resume=True)
    assert sorted_rows(served(refresh.lake, "monthly_sales")) == EXPECTED_MONTHLY_SALES
    assert silver.clients(refresh.lake).read().inputFiles() == client_files


def test_resume_applies_only_to_matching_incomplete_refresh(
    spark, tmp_path, monkeypatch
):
    executed_stages = []
    monkeypatch.setattr(
        Refresh, "run_stage", lambda _, stage: executed_stages.append(stage) or 0.0
    )
    refresh = create_refresh(spark, tmp_path)
    refresh.run(stop_after="bronze")
    later_refresh = replace(refresh, as_of=datetime(2025, 2, 1))
    later_refresh.run(resume=True)
    later_refresh.run(resume=True)
    assert executed_stages == [*STAGES[:2], *STAGES, *STAGES]


@pytest.mark.parametrize(
    ("error", "failures", "attempts", "succeeds"),
    [(OSError, 2, 3, True), (OSError, 3, 3, False), (DataQualityError, 1, 1, False)],
)
def test_only_io_errors_are_retried(
    spark, tmp_path, monkeypatch, error, failures, attempts, succeeds
):
    calls = []

    def flaky_build_gold(_):
        calls.append(None)
        if len(calls) <= failures:
            raise error()

    monkeypatch.setattr(gold, "build_gold", flaky_build_gold)
    try:
        create_refresh(spark, tmp_path).run_stage("gold")
        succeeded = True
    except error:
        succeeded = False
    assert (len(calls), succeeded) == (attempts, succeeds)


def test_failed_spark_write_is_retried(spark, tmp_path, monkeypatch, caplog):
    (tmp_path / "a file").touch()
    monkeypatch.setattr(
        gold,
        "build_gold",
        lambda _: spark.range(1).write.parquet(str(tmp_path / "a file/table")),
    )
    with pytest.raises(Exception, match="a file"):
        create_refresh(spark, tmp_path).run_stage("gold")
    assert caplog.text.count("will be tried again") == 2


def test_reingested_file_overwrites_only_its_previous_version(spark, tmp_path):
    lake = Lake(spark, str(tmp_path / "lake"))
    deliveries = {
        "first": {
            "clients_2024-01-06.csv": "a\nb\n",
            "clients_2024-01-07.csv": "c\n",
            "clients_x.csv": "d\n",
        },
        "second": {
            "clients_2024-01-05.csv": "e\n",
            "clients_2024-01-06.csv": "f\n",
            "purchases.csv/1.csv": "g\n",
        },
        "third": {"clients_x.csv": "", "purchases.csv/2.csv": "h\n"},
    }
    with pytest.raises(IncompleteTableError):
        bronze.promote_to_bronze(lake)
    for folder, files in deliveries.items():
        for name, content in files.items():
            (tmp_path / folder / name).parent.mkdir(parents=True, exist_ok=True)
            (tmp_path / folder / name).write_text(content)
        bronze.land_files(lake, str(tmp_path / folder))
    assert sorted_rows(bronze.promote_to_bronze(lake)) == [
        ("clients", 0, "clients_2024-01-05.csv", 1, "e"),
        ("clients", 1, "clients_2024-01-06.csv", 1, "f"),
        ("clients", 2, "clients_2024-01-07.csv", 1, "c"),
        ("purchases", 0, "purchases.csv/2.csv", 1, "h"),
    ]
    assert ("clients", 3, "clients_x.csv", 0) in collect_rows(bronze.files(lake))


def test_extra_bronze_columns_pass_through_to_gold(spark):
    extra_columns = {"shop.name": lit("north")}
    raw_client = (1, "1", "Ada", "ada@example.com", "2023-01-05", "UK", AS_OF)
    raw_purchase = (1, "1", "1", "2024-01-10", "10", "Desk", AS_OF)
    clients_df = cleaning.clean_clients(
        frame(spark, [raw_client], "bronze_clients").withColumns(extra_columns), AS_OF
    ).rows()
    raw_purchases_df = frame(spark, [raw_purchase], "bronze_purchases").withColumns(
        extra_columns
    )
    purchases_df = cleaning.clean_purchases(
        raw_purchases_df, clients_df, AS_OF
    ).sorted_rows()
    assert collect_rows(purchases_df) == [
        (1, 1, datetime(2024, 1, 10), 10.0, "Desk", "north")
    ]
    assert gold.client_summary(clients_df, purchases_df).first()["shop.name"] == "north"


def test_remaining_duplicates_abort_silver_write(spark, tmp_path, lake, monkeypatch):
    monkeypatch.setattr(
        cleaning.Cleaning, "sorted_rows", lambda self: self.rows().union(self.rows())
    )
    with pytest.raises(DataQualityError):
        cleaning_result = cleaning.clean_clients(
            bronze.raw_records(lake, "clients"), AS_OF
        )
        silver.write_clients(Lake(spark, str(tmp_path)), cleaning_result)
    assert not (tmp_path / silver.CLIENTS_PATH).exists()


def test_publish_validates_all_keys_then_replaces_tables_atomically(
    spark, tmp_path, lake, monkeypatch
):
    target = Target(str(tmp_path / "served"))
    other_lake = Lake(spark, str(tmp_path / "other"))
    publish.publish(lake, target)
    for table in gold.TABLES:
        table.stored(other_lake).replace(0, table.stored(lake).read().limit(0))

    monthly_df = gold.MONTHLY_SALES.stored(lake).read()
    other_monthly_table = gold.MONTHLY_SALES.stored(other_lake)
    other_monthly_table.replace(1, monthly_df.union(monthly_df))
    with pytest.raises(DataQualityError, match="mois"):
        publish.publish(other_lake, target)
    other_monthly_table.replace(2, monthly_df.limit(0))

    def stage_or_fail(self, name, rows, lookup_key):
        failing_df = rows.unionByName(
            spark.range(1).select(raise_error("lost").alias(lookup_key)), True
        )
        return original_stage(
            self, name, failing_df if name == "products" else rows, lookup_key
        )

    original_stage = Target.stage
    with monkeypatch.context() as patch, pytest.raises(Exception, match="lost"):
        patch.setattr(Target, "stage", stage_or_fail)
        publish.publish(other_lake, target)
    assert (
        collect_rows(
            publish.describe_served(spark, target),
            "record_count",
            "total_records_loaded",
        )
        == [(3, 9)] * 3
    )

    publish.publish(other_lake, target)
    assert (
        collect_rows(
            publish.describe_served(spark, target),
            "record_count",
            "total_records_loaded",
        )
        == [(0, 0)] * 3
    )
    assert collect_rows(publish.read_refresh_record(spark, target), "run_id") == [(2,)]


@pytest.mark.parametrize("data_format", ["json", "orc"])
def test_publish_format_is_configurable(spark, tmp_path, lake, data_format):
    target = Target(str(tmp_path), data_format)
    publish.publish(lake, target)
    summary_df = gold.CLIENT_SUMMARY.read(lake)
    assert collect_rows(
        target.read(spark, "clients").orderBy("client_id")
    ) == collect_rows(summary_df.orderBy("client_id"))
    assert publish.read_refresh_record(spark, target).first().total_records_loaded == 9


def test_connector_receives_collection_name_and_options(spark, lake, monkeypatch):
    captured_options = []
    original_save = DataFrameWriter.save

    def capture_options(writer, **options):
        writer.noted = options
        return writer

    monkeypatch.setattr(DataFrameWriter, "options", capture_options)
    monkeypatch.setattr(
        DataFrameWriter,
        "save",
        lambda writer: (captured_options.append(writer.noted), original_save(writer)),
    )
    # A document store infers an empty schema for a collection that does not exist yet.
    monkeypatch.setattr(DataFrameReader, "load", lambda _: spark.range(0).select())
    publish.publish(lake, Target(None, "noop", {"database": "shop"}))
    assert sorted(options["collection"] for options in captured_options[:3]) == sorted(
        publish.COLLECTION_NAMES
    )
    assert captured_options[3:] == [
        {"database": "shop", "collection": publish.REFRESH_RECORD_TABLE}
    ]


def test_stale_or_incomplete_run_does_not_update_refresh_record(spark, tmp_path):
    target = Target(str(tmp_path))
    for run_id, n_loaded, expected in (
        (1, 2, []),
        (5, 3, [(5,)]),
        (4, 3, [(5,)]),
        (7, 2, [(5,)]),
        (6, 3, [(6,)]),
    ):
        collection_names = publish.COLLECTION_NAMES[:n_loaded]
        loads = [
            (load_id, run_id, name, AS_OF, 10, 0.335)
            for load_id, name in enumerate(collection_names)
        ]
        publish.update_refresh_record(target, frame(spark, loads, "load_results"))
        assert (
            collect_rows(publish.read_refresh_record(spark, target), "run_id")
            == expected
        )
    assert (
        publish.read_refresh_record(spark, target).first().total_refresh_time_seconds
        == 1.01
    )


def ask(capsys, lake, *args):
    assert cli.main(["ask", lake.root, *args]) == 0
    return [json.loads(line) for line in capsys.readouterr().out.splitlines()]


@pytest.mark.parametrize(
    ("question", "column", "answer"),
    [
        ("clients --country France --min-total 0 --limit 1 --skip 1", "client_id", [8]),
        ("client 2", "total_achats", [60.0]),
        ("client 9", "client_id", []),
        ("client-details --min-ca 20.01 --country France", "panier_moyen", ["10.01 €"]),
        ("client-kpis", "clients_actifs", [2]),
        ("top-clients --count 2", "client_id", [2, 1]),
        ("spend-histogram --bins 3", "nb_clients", [1, 1, 1]),
        ("country-stats", "panier_moyen", [30.0, 5.01]),
        ("country-share", "nb_clients", [2, 1]),
        ("top-countries --count 1", "country", ["Unknown"]),
        ("products", "product", ["Lamp", "Desk", "Unknown Product"]),
        ("product Desk", "nb_ventes", [2]),
        ("product-kpis", "total_ca", [80.01]),
        ("product-share", "rank_no", [1, 2, 3]),
        ("products-by-price", "product", ["Lamp", "Unknown Product", "Desk"]),
        ("months", "nb_achats", [2, 1, 1]),
        ("month 2024-2", "mois", []),
        ("sales-summary", "panier_moyen_global", [23.34]),
        ("last-refresh", "record_count", [3, 3, 3]),
    ],
)
def test_cli_queries_return_expected_results(capsys, lake, question, column, answer):
    assert [row[column] for row in ask(capsys, lake, *question.split())] == answer


def test_cli_reports_query_errors(capsys, lake, tmp_path):
    assert cli.main(["ask", lake.root, "clients", "--limit", "1001"]) == 1
    assert cli.main(["ask", str(tmp_path), "last-refresh"]) == 1
    assert capsys.readouterr().err.count("error: ") == 2


def test_refresh_loads_generated_files_without_data_loss(spark, capsys, tmp_path):
    source_dir = str(tmp_path / "delivery")
    lake = Lake(spark, str(tmp_path / "lake"))
    for n_purchases in ("7", "3000"):
        assert (
            cli.main(
                ["generate", source_dir, "--clients", "50", "--purchases", n_purchases]
            )
            == 0
        )
    assert (
        cli.main(
            [
                "refresh",
                source_dir,
                lake.root,
                "--approximate",
                "--stop-after",
                "bronze",
            ]
        )
        == 0
    )
    bronze_files = sorted((tmp_path / "lake" / bronze.BRONZE_LINES_PATH).iterdir())
    assert (
        cli.main(["refresh", source_dir, lake.root, "--approximate", "--resume"]) == 0
    )
    assert (
        sorted((tmp_path / "lake" / bronze.BRONZE_LINES_PATH).iterdir()) == bronze_files
    )
    assert ask(capsys, lake, "sales-summary")[0]["total_achats"] == 3000
    assert len(ask(capsys, lake, "countries")) == 6
    assert len(ask(capsys, lake, "reports")) == 6 * 5 + 36 * 4 + 10 * 4


def test_load_test_run_is_idempotent(spark, odd_tables):
    report = {
        row.table_name: row
        for row in ingestion.load_test_run(spark, odd_tables).collect()
    }
    assert {name: row.n_rows for name, row in report.items()} == {
        **dict.fromkeys(
            ["bronze_clients", "silver_clients", "clients"],
            report["clients"].generated_clients,
        ),
        **dict.fromkeys(["bronze_purchases", "silver_purchases"], 4000),
        "products": 10,
        "monthly_sales": 36,
    }
    assert (
        len(
            {
                row.total_ca
                for name, row in report.items()
                if not name.endswith("_clients")
            }
        )
        == 1
    )


def test_cli_writes_predefined_job_to_output_directory(spark, sample_tables, tmp_path):
    assert (
        cli.main(
            ["run", "top_clients", sample_tables, "--output", str(tmp_path / "top")]
        )
        == 0
    )
    assert pq.read_table(tmp_path / "top").num_rows == 10
