"""Tests for source files, table storage and scratch space. The malformed lines are synthetic."""

import gzip
import itertools
import json
from collections import Counter
from datetime import date, datetime
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, format_string, lit

from tests.support import (
    assert_same_table,
    frame,
    collect_rows,
    run_sql,
    settings,
    sorted_rows,
    stopped_at_commit,
)
from tillhouse.errors import DataQualityError, IncompleteTableError
from tillhouse.functions.text import is_email
from tillhouse.queries import ingestion, tables, tables_sql
from tillhouse.queries.inputs import load
from tillhouse.session import ObjectStorage, case_sensitive_session
from tillhouse.sources import (
    csv,
    delivery,
    filesystem,
    generators,
    keyed_table,
    scratch,
)
from tillhouse.sources.batch_log import BatchLog
from tillhouse.sources.keyed_table import KeyedTable
from tillhouse.sources.lake import Lake


def create_source_lines_df(spark, lines):
    rows = [("any", 1, line_no, line) for line_no, line in enumerate(lines, start=1)]
    return frame(
        spark, rows, "dataset string, file_id bigint, line_no bigint, line_text string"
    )


def test_read_lines_preserves_line_numbers_across_splits(spark, tmp_path):
    lines = [f"{index},é" if index % 7 else "" for index in range(5000)]
    (tmp_path / "purchases.csv").write_text(
        "".join(f"{line}\n" for line in lines), encoding="utf-8"
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "2000"}):
        lines_df = delivery.read_lines(spark, str(tmp_path))
    assert sorted_rows(lines_df) == [
        ("purchases", 0, "purchases.csv", *line) for line in enumerate(lines, start=1)
    ]


def test_read_lines_preserves_file_names_and_assigns_ids_in_name_order(spark, tmp_path):
    delivery_dir = tmp_path / "drop 2024.csv"
    (delivery_dir / "purchases").mkdir(parents=True)
    files = {
        "clients": [
            "Clients_7.CSV",
            "clients.csv",
            "clients_north 1+1=%2.csv",
            "clients_south.csv",
        ],
        "purchases": [
            "purchases/part-00003-9f2-c000.csv",
            "purchases_2024-01-05.csv",
            "purchases_2024-01-06.csv.gz",
        ],
    }
    for name in itertools.chain(*files.values()):
        content = f"\ufeff{name}\r\n".encode()
        (delivery_dir / name).write_bytes(
            gzip.compress(content) if name.endswith(".gz") else content
        )
    (delivery_dir / "purchases/_SUCCESS").touch()
    expected = [
        (dataset, file_id, name, 1, name)
        for dataset in files
        for file_id, name in enumerate(files[dataset])
    ]
    assert sorted_rows(delivery.read_lines(spark, str(delivery_dir))) == expected


@pytest.mark.parametrize(
    ("readable", "stray"),
    [
        *(
            ("clients.csv", name)
            for name in (
                "notes.txt",
                "returns.csv",
                "_purchases.csv",
                "purchases/.late.csv",
            )
        ),
        ("dataset=clients/file_id=1/part-0", "purchases.csv"),
    ],
)
def test_scan_files_rejects_delivery_with_unrecognized_file(
    spark, tmp_path, readable, stray
):
    for name in (readable, stray):
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_text("header\n")
    with pytest.raises(DataQualityError, match=f"1 files .* such as {stray}$"):
        delivery.scan_files(spark, str(tmp_path))


def test_extra_columns_differing_only_in_case_require_case_sensitive_session(
    spark, caplog
):
    header = ['a,,b,"B",A,b,c.d']
    assert csv.get_extra_column_names(
        create_source_lines_df(case_sensitive_session(spark), header), ["a"]
    ) == ["A", "B", "b", "c.d"]
    assert csv.get_extra_column_names(create_source_lines_df(spark, header), ["a"]) == [
        "B",
        "c.d",
    ]
    assert caplog.text.count("left in bronze") == 2


def test_parse_records_maps_by_header_and_keeps_extra_fields_and_corrupt_records(spark):
    lines = [
        'b,"a",note,a',
        '"x, ""y""",1\\,hi,2',
        "",
        '"",,,',
        "1,2,3",
        '1,2"3,4,5',
        'b,"a",note,a',
    ]
    records = csv.parse_records(
        create_source_lines_df(spark, lines), ["a", "b", "absent"]
    )
    assert collect_rows(records.orderBy("line_no").drop("file_id")) == [
        (2, "1\\", 'x, "y"', None, {"note": "hi", "a (column 4)": "2"}, None),
        (4, None, None, None, {"note": None, "a (column 4)": None}, None),
        (5, None, None, None, None, "1,2,3"),
        (6, None, None, None, None, '1,2"3,4,5'),
        (7, "a", "b", None, {"note": "note", "a (column 4)": "a"}, None),
    ]


def test_line_parses_if_and_only_if_it_is_valid_csv(spark):
    def generate_strings(max_len):
        return [
            "".join(chars)
            for size in range(max_len + 1)
            for chars in itertools.product('a,"', repeat=size)
        ]

    decoded = {
        '"' + value.replace('"', '""') + '"': value for value in generate_strings(5)
    }
    decoded |= {"a" * size: "a" * size for size in range(8)}
    expected = {
        f"{x},{y}": (decoded[x] or None, decoded[y] or None, None)
        for x in decoded
        for y in decoded
    }
    lines = generate_strings(8)[1:]
    records = csv.parse_records(
        create_source_lines_df(spark, ["x,y", *lines]), ["x", "y"]
    ).orderBy("line_no")
    assert collect_rows(records, "x", "y", csv.CORRUPT_RECORD_COLUMN) == [
        expected.get(line, (None, None, line)) for line in lines
    ]


def test_inferred_types_fit_every_value(spark):
    lines = [
        "n,x,day,text,none",
        " 1,2,2024-01-05, 7 ,",
        "NA,2.5,2024-01-05T10:00:00,seven,NA",
    ]
    assert collect_rows(
        csv.infer_types(create_source_lines_df(spark, lines)).orderBy("column_no"),
        "dtype",
        "n_values",
    ) == [
        ("bigint", 1),
        ("double", 2),
        ("timestamp", 2),
        ("string", 2),
        ("string", 0),
    ]


def test_json_export_includes_all_fields_and_round_trips(spark, odd_tables):
    exported = tables.json_export(spark, odd_tables).toArrow()
    summary = exported.drop_columns(["n_members", "document"])
    assert_same_table(summary, run_sql(odd_tables, tables_sql.CLIENT_SUMMARY))
    assert set(exported["n_members"].to_pylist()) == {10}
    for document, row in zip(exported["document"].to_pylist(), summary.to_pylist()):
        timestamp_columns = [
            name for name, value in row.items() if isinstance(value, datetime)
        ]
        iso_timestamps = {
            name: row[name].isoformat(timespec="microseconds")
            for name in timestamp_columns
        }
        assert json.loads(document) == row | iso_timestamps


def test_lake_overwrites_table_and_rejects_incomplete_table(spark, tmp_path):
    lake = Lake(spark, str(tmp_path / "new"))
    lake.write("silver/numbers", spark.range(5))
    lake.write("silver/numbers", spark.range(2))
    assert sorted_rows(lake.read("silver/numbers")) == [(0,), (1,)]
    (tmp_path / "new/silver/numbers/_SUCCESS").unlink()
    with pytest.raises(IncompleteTableError):
        lake.read("silver/numbers")


def test_batch_log_stores_each_batch_exactly_once(spark, tmp_path):
    log = BatchLog(spark, str(tmp_path))
    log.append(0, spark.range(1))
    log.append(0, spark.range(9))
    with stopped_at_commit(1):
        log.append(1, spark.range(9))
    assert (log.last_batch(), collect_rows(log.numbered())) == (0, [(0, 0)])
    log.append(1, spark.range(5, 6))
    assert collect_rows(log.numbered(after=0)) == [(5, 1)]
    with pytest.raises(ValueError, match="cannot follow"):
        log.append(3, spark.range(1))
    log.restart(spark.range(7, 8))
    assert collect_rows(log.numbered()) == [(7, 0)]
    log.append(1, spark.range(8, 9))
    assert sorted_rows(log.numbered()) == [(7, 0), (8, 1)]


class TestKeyedTable:
    @pytest.fixture
    def table(self, spark, tmp_path):
        table = KeyedTable(spark, str(tmp_path), ["id"])
        table.upsert(0, self.counts(spark, {0: 1, 1: 1, 2: 1, 3: 1}))
        return table

    @staticmethod
    def counts(spark, counts_by_id):
        return frame(spark, counts_by_id.items(), "id bigint, n bigint")

    @staticmethod
    def add(df):
        return df.groupBy("id").agg(F.sum("n").alias("n"))

    def test_upsert_writes_only_changed_rows(self, spark, tmp_path, table):
        files_before = set(tmp_path.rglob("*.parquet"))
        table.upsert(
            1,
            self.counts(spark, {3: 5, 6: 5}),
            deleted=self.counts(spark, {2: 0, 3: 0}),
        )
        assert sorted_rows(table.read()) == [(0, 1), (1, 1), (3, 5), (6, 5)]
        files_after = set(tmp_path.rglob("*.parquet"))
        assert files_before < files_after
        assert (
            sum(pq.read_metadata(file).num_rows for file in files_after - files_before)
            == 4
        )

    def test_lookup_returns_only_current_rows(self, spark, table):
        table.upsert(
            1, self.counts(spark, {0: 5, 1: 5}), deleted=self.counts(spark, {2: 0})
        )
        table.upsert(2, self.counts(spark, {0: 1}))
        lookup_df = self.counts(spark, {1: 1, 2: 1, 9: 1})
        assert sorted_rows(table.matching(lookup_df.select("id"))) == [(1, 5)]
        assert sorted_rows(table.matching(lookup_df.select("n").distinct())) == [
            (0, 1),
            (3, 1),
        ]

    def test_merge_is_idempotent_on_batch_replay(self, spark, table):
        for batch_no in (1, 1, 0):
            table.merge(batch_no, self.counts(spark, {0: 10, 4: 10}), self.add)
        table.merge(2, self.counts(spark, {}), self.add)
        assert (table.last_batch(), sorted_rows(table.read())) == (
            2,
            [(0, 11), (1, 1), (2, 1), (3, 1), (4, 10)],
        )

    def test_compaction_bounds_layer_directory_count(
        self, spark, tmp_path, monkeypatch
    ):
        monkeypatch.setattr(keyed_table, "MAX_LAYERS", 3)
        table = KeyedTable(spark, str(tmp_path), ["id"])
        table.upsert(0, spark.range(100_000).withColumn("n", lit(1).cast("long")))
        base_files = set(tmp_path.rglob("*.parquet"))
        for batch_no in range(1, 8):
            table.upsert(
                batch_no,
                self.counts(spark, {0: batch_no}),
                deleted=self.counts(spark, {batch_no: 0}),
            )
        assert sorted_rows(table.read().filter("id < 10")) == [(0, 7), (8, 1), (9, 1)]
        assert len(list(tmp_path.glob("layer-*"))) <= 5 and base_files < set(
            tmp_path.rglob("*.parquet")
        )

    def test_small_lookup_prunes_most_files_of_large_table(
        self, spark, tmp_path, monkeypatch
    ):
        monkeypatch.setattr(keyed_table, "BUCKET_BYTES", 16 * 1024)
        table = KeyedTable(spark, str(tmp_path), ["email", "id"])
        table.upsert(
            0,
            spark.range(300_000).select(
                format_string("u%d", col("id") % 150_000).alias("email"), "id"
            ),
        )
        lookup_df = frame(
            spark, [(f"u{15_000 * step}",) for step in range(10)], "email string"
        )
        deleted_df = frame(spark, [("u0", 0)], "email string, id bigint")
        table.upsert(1, lookup_df.withColumn("id", lit(-1)), deleted=deleted_df)
        matched_df = table.matching(lookup_df)
        assert sorted_rows(matched_df, "id") == [(-1,)] * 10 + [
            (15_000 * step,) for step in range(1, 20)
        ]
        assert len(matched_df.inputFiles()) < 0.15 * len(table.read().inputFiles())
        assert table.matching(lookup_df.limit(0)).isEmpty()

    @pytest.mark.parametrize(("failing_commit", "count_meanwhile"), [(1, 1), (2, 11)])
    def test_uncommitted_write_is_not_visible(
        self, spark, table, monkeypatch, failing_commit, count_meanwhile
    ):
        monkeypatch.setattr(keyed_table, "MAX_LAYERS", 1)
        with stopped_at_commit(failing_commit):
            table.merge(1, self.counts(spark, {0: 10}), self.add)
        assert sorted_rows(table.read()) == [
            (0, count_meanwhile),
            (1, 1),
            (2, 1),
            (3, 1),
        ]
        for batch_no in (1, 2):
            table.merge(batch_no, self.counts(spark, {0: 10}), self.add)
        assert sorted_rows(table.read()) == [(0, 21), (1, 1), (2, 1), (3, 1)]


def test_truncated_status_file_falls_back_to_backup(spark, tmp_path):
    path = tmp_path / "status.json"
    assert filesystem.read_status(spark, str(path)) is None
    filesystem.write_status(spark, str(path), {"batch_no": 3})
    for truncated_json in ("", '{"batch'):
        path.write_text(truncated_json)
        assert filesystem.read_status(spark, str(path)) == {"batch_no": 3}


def test_scratch_scope_removes_only_its_own_directories(spark):
    unscoped_dir = scratch.create_scratch_dir(spark, "test")
    with scratch.scratch_scope(spark):
        scoped_dir = scratch.create_scratch_dir(spark, "test")
        assert scoped_dir.startswith(scratch.get_shared_root(spark))
    assert (
        filesystem.exists(spark, unscoped_dir),
        filesystem.exists(spark, scoped_dir),
    ) == (True, False)


def test_scratch_space_requires_shared_storage_on_cluster():
    def make_fake_session(master, conf):
        return SimpleNamespace(
            conf=conf,
            sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
        )

    assert (
        scratch.get_shared_root(
            make_fake_session("yarn", {"spark.checkpoint.dir": "hdfs:///work/"})
        )
        == "hdfs:///work"
    )
    assert Path(scratch.get_shared_root(make_fake_session("local[2]", {}))).is_dir()
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_shared_root(make_fake_session("yarn", {}))


def test_object_storage_settings():
    # Dummy endpoint and credentials.
    store = ObjectStorage(
        "store.test:9000", "made-up-id", "made-up-secret", use_tls=False
    )
    assert store.settings() == {
        "spark.hadoop.fs.s3a.endpoint": "store.test:9000",
        "spark.hadoop.fs.s3a.access.key": "made-up-id",
        "spark.hadoop.fs.s3a.secret.key": "made-up-secret",
        "spark.hadoop.fs.s3a.connection.ssl.enabled": "false",
        "spark.hadoop.fs.s3a.path.style.access": "true",
    }
    assert "made-up-secret" not in repr(store)
    assert (
        "spark.hadoop.fs.s3a.access.key" not in ObjectStorage("store.test").settings()
    )


def shares(values):
    return [count / len(values) for count in Counter(values).values()]


def test_generated_rows_are_uniform_and_independent_of_partitioning(spark):
    def generate(num_partitions):
        conf = dict.fromkeys(
            ["spark.sql.leafNodeDefaultParallelism", "spark.sql.shuffle.partitions"],
            num_partitions,
        )
        with settings(spark, conf):
            accounts = spark.range(2000).select(
                (col("id") * col("id")).alias("client_id")
            )
            dfs = generators.generate_clients(
                spark, 10_000
            ), generators.generate_purchases(accounts, 40_000)
            return [df.collect() for df in dfs]

    clients, purchases = generate("2")
    assert (clients, sorted(purchases)) == tuple(map(sorted, generate("7")))
    assert [client.client_id for client in clients] == list(range(1, 10_001))
    assert shares([client.country for client in clients]) == pytest.approx(
        [1 / 6] * 6, abs=0.02
    )
    assert shares(
        [client.date_inscription.year for client in clients]
    ) == pytest.approx([1 / 3] * 3, abs=0.02)

    _, client_ids, purchase_dates, amounts, products = zip(*purchases)
    assert set(client_ids) == {index * index for index in range(2000)}
    assert (min(purchase_dates), max(purchase_dates)) == (
        date(2022, 1, 1),
        date(2024, 12, 31),
    )
    assert all(
        10 <= amount <= 1000 and round(amount, 2) == amount for amount in amounts
    )
    assert 490 < sum(amounts) / len(amounts) < 520
    assert shares(products) == pytest.approx([0.1] * 10, abs=0.02)


def test_generated_files_match_input_table_row_counts(spark, odd_tables, empty_tables):
    accounts = load(spark, odd_tables, "client_accounts")
    clients = ingestion.generate_clients(spark, odd_tables)
    expected_clients = generators.generate_clients(spark, accounts.count())
    assert sorted_rows(clients.filter(is_email(col("email")))) == sorted_rows(
        expected_clients
    )
    purchases = (
        ingestion.generate_purchases(spark, odd_tables)
        .dropna()
        .join(accounts, "client_id")
    )
    assert purchases.count() == load(spark, odd_tables, "purchases").count()
    assert generators.generate_purchases(
        load(spark, empty_tables, "client_accounts"), 10
    ).isEmpty()
    assert ingestion.generate_clients(spark, empty_tables).isEmpty()
