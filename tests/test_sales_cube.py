"""Test on synthetic data that the sales cube returns exact results with a bounded number of rows per task."""

from datetime import datetime

import pytest

from tests.support import assert_same_table, run_sql, write_tables
from tests.test_shuffles import rows_read, rows_written, task_ends
from tillhouse.analytics import sales
from tillhouse.queries import insights, insights_sql
from tillhouse.schemas import TABLE_SCHEMAS

NUM_PURCHASES = 60_000
ROWS_PER_TASK = 3_000


@pytest.mark.parametrize("has_reseller", [False, True])
def test_sales_cube_rows_per_task_are_bounded(
    spark, without_broadcast, monkeypatch, tmp_path, has_reseller
):
    def create_purchase(index):
        client_id = 7 if has_reseller and index % 3 == 0 else index % 10_007
        return (
            index,
            client_id,
            datetime(2024, 1 + index % 5, 1),
            (1 + index % 997) / 100,
            f"product {index % 4}",
        )

    accounts = [
        (index, "Ada", "ada@example.com", datetime(2023, 1, 1), "UV"[index % 2])
        for index in range(9_000)
    ]
    tables = {
        "client_accounts": accounts,
        "purchases": map(create_purchase, range(NUM_PURCHASES)),
    }
    folder = write_tables(tmp_path, **dict.fromkeys(TABLE_SCHEMAS, ()) | tables)
    monkeypatch.setattr(sales, "MAX_CUBE_TASK_ROWS", ROWS_PER_TASK)
    with task_ends(spark) as tasks_by_stage:
        cube = insights.sales_cube(spark, folder).toArrow()
    assert_same_table(cube, run_sql(folder, insights_sql.SALES_CUBE))
    tasks = sum(tasks_by_stage.values(), [])
    assert max(map(rows_read, tasks)) < 1.5 * ROWS_PER_TASK
    assert sum(map(rows_written, tasks)) < 1.5 * NUM_PURCHASES
