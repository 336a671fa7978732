"""Tests for the number of rows each job shuffles, measured from the Spark event log."""

import json
import uuid
from collections import defaultdict
from contextlib import contextmanager
from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from tests.support import settings, read_column_in_file_order
from tillhouse.operators.baskets import Baskets
from tillhouse.plans import bronze
from tillhouse.queries import cleaning
from tillhouse.queries.inputs import load
from tillhouse.sources.lake import Lake


@contextmanager
def task_ends(spark):
    """Yield a dict that is populated on exit with the block's task-end events, keyed by stage ID."""
    listener_bus = spark.sparkContext._jsc.sc().listenerBus()
    (log_path,) = Path(spark.conf.get("spark.eventLog.dir")).glob("local-*")
    listener_bus.waitUntilEmpty()
    offset = log_path.stat().st_size
    job_group = uuid.uuid4().hex
    stage_ids = set()
    events_by_stage = defaultdict(list)
    spark.sparkContext.setJobGroup(job_group, "measured")
    try:
        yield events_by_stage
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    listener_bus.waitUntilEmpty()
    with log_path.open("rb") as log_file:
        log_file.seek(offset)
        for line in log_file:
            if (
                line.startswith(b'{"Event":"SparkListenerJobStart"')
                and job_group.encode() in line
            ):
                stage_ids.update(json.loads(line)["Stage IDs"])
            elif line.startswith(b'{"Event":"SparkListenerTaskEnd"'):
                event = json.loads(line)
                if event["Stage ID"] in stage_ids:
                    events_by_stage[event["Stage ID"]].append(event)


def rows_written(task):
    return task["Task Metrics"]["Shuffle Write Metrics"]["Shuffle Records Written"]


def rows_read(task):
    return task["Task Metrics"]["Shuffle Read Metrics"]["Total Records Read"]


def max_operator_rows(stages):
    row_counts = defaultdict(int)
    for task in sum(stages.values(), []):
        for metric in task["Task Info"]["Accumulables"]:
            row_counts[metric["ID"]] += (
                int(metric["Update"])
                if metric["Name"] == "number of output rows"
                else 0
            )
    return max(row_counts.values())


@pytest.mark.parametrize(
    ("job", "large_shuffles"),
    [(cleaning.clean_purchases, 1), (cleaning.silver_flow, 2)],
)
def test_purchases_are_deduplicated_in_one_shuffle(
    spark, large_sample_tables, job, large_shuffles
):
    n_rows = load(spark, large_sample_tables, "bronze_purchases").count()
    with task_ends(spark) as stages:
        job(spark, large_sample_tables)
    assert (
        sum(sum(map(rows_written, tasks)) > n_rows / 2 for tasks in stages.values())
        == large_shuffles
    )


@pytest.mark.parametrize(
    ("job", "key"),
    [(cleaning.clean_clients, "client_id"), (cleaning.clean_purchases, "purchase_id")],
)
def test_dedup_shuffle_sorts_output_across_files(spark, sample_tables, job, key):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        df = job(spark, sample_tables)
    assert len(df.inputFiles()) == 8 and read_column_in_file_order(df, key) == sorted(
        read_column_in_file_order(df, key)
    )


def test_large_file_is_written_to_bronze_unsorted_in_multiple_row_groups(
    spark, tmp_path
):
    (tmp_path / "delivery").mkdir()
    lines = [uuid.uuid5(uuid.NAMESPACE_OID, str(index)).hex for index in range(300_000)]
    (tmp_path / "delivery/clients.csv").write_text("\n".join(lines))
    lake = Lake(spark, str(tmp_path / "lake"))
    original_conf = spark.conf.getAll
    with task_ends(spark) as stages, settings(
        spark, {"spark.sql.files.minPartitionNum": "1"}
    ):
        bronze.land_files(lake, str(tmp_path / "delivery"))
        (bronze_file,) = bronze.promote_to_bronze(lake).inputFiles()
    tasks = sum(stages.values(), [])
    write_tasks = [
        task
        for task in tasks
        if task["Task Metrics"]["Output Metrics"]["Records Written"] >= len(lines)
    ]
    assert len(write_tasks) == 2
    assert "sort time" not in {
        metric["Name"]
        for task in write_tasks
        for metric in task["Task Info"]["Accumulables"]
    }
    assert pq.ParquetFile(bronze_file.removeprefix("file://")).num_row_groups > 1
    assert spark.conf.getAll == original_conf


def test_each_task_scores_one_block_of_large_catalog(spark):
    client = (col("id") % 2000).alias("client")
    product = (col("id") % 10_000).alias("product")
    baskets = replace(
        Baskets.of(spark.range(10_000).select(client, product), "client", "product"),
        n_buckets=2,
    )
    weights = spark.range(200_000).selectExpr(
        "int(id % 9973) AS source", "int(id % 10000) AS target", "1D AS weight"
    )
    recommendations = baskets.best_unowned(weights, 1)
    with task_ends(spark) as stages:
        recommendations.write.format("noop").mode("overwrite").save()
    scoring_tasks = stages[max(stages)]
    # Each task reads half of the baskets and the weights for 419 products.
    assert len(scoring_tasks) == 2 * 24 and max(map(rows_read, scoring_tasks)) < 6_000
