"""Report tests on small tables with hand-computed expected results. All people and records are fictional."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime

import pytest

from tests.support import frame, sorted_rows, write_tables
from tillhouse.queries.catalog import JOBS

NAN = float("nan")
EARLY = datetime(2024, 6, 1)
LATE = datetime(2024, 7, 1)
JAN_10, JAN_10_NOON, MAR_5, APR_1 = (
    datetime(2024, *parts) for parts in ((1, 10), (1, 10, 12), (3, 5), (4, 1))
)

# There are no purchases in February, client 3 has no purchases, and client 9 has no account.
ACCOUNTS = [
    (1, "Ada", "a@c.test", JAN_10_NOON, "UK"),
    (2, "Bo", "b@c.test", APR_1, "UK"),
    (3, "Cy", "c@c.test", datetime(2024, 1, 31), "Tous"),
]
PURCHASES = [
    (12, 1, JAN_10, 10.01, "Lamp"),
    (11, 1, JAN_10_NOON, 10.01, "Lamp"),
    (13, 2, MAR_5, 30.03, "Lamp"),
    (14, 2, APR_1, 60.06, "Lamp"),
    (15, 1, APR_1, 0.01, "Lamp"),
    (16, 9, MAR_5, 5.0, "lamp"),
]

RAW_CLIENTS = [
    (1, "1", "Ada", "a@c.test", "2023-01-01", "UK", EARLY),
    (2, "2", "Bo", " A@C.TEST ", "2023-01-01", "NA", EARLY),
    (3, "002", " ", "b@c.test", "2023-01-01", " NA", EARLY),
    (4, "3.0", None, "b@c.test", "2023-01-01", "", LATE),
    (5, "x", "Ed", None, "2023-02-30", "UK", EARLY),
]
RAW_PURCHASES = [
    (1, "7", "1", "2024-02-01", "10", "Lamp", LATE),
    (2, "007", "1", "2024-01-01", "11", "Lamp", EARLY),
    (3, "8", "1", "2024-03-01", "12", "Lamp", EARLY),
    (4, "9", "3", "2024-03-02", "13.005", None, EARLY),
    (5, "10", "2", "2024-03-03", "14", "Lamp", EARLY),
    (6, "10", "2", "2024-03-03", "14", "Lamp", EARLY),
    (7, "11", "99", "2024-03-04", "1", "Lamp", EARLY),
    (8, "12", "1", "2024-03-05", "9000", "Lamp", LATE),
    (9, "13", "1", "soon", "-2", "Lamp", EARLY),
    (10, "14", "1", "2099-01-01", "abc", "n/a", EARLY),
]

DELIVERIES = [
    (2, 1, 1, MAR_5, None, "Lamp", LATE),
    (1, 1, 1, MAR_5, NAN, "Lamp", LATE),
    (1, 1, 1, MAR_5, NAN, "Lamp", LATE),
    (3, 2, None, None, 5.0, "Lamp", LATE),
    (4, 2, None, None, 5.0, "lamp", LATE),
    (5, None, 1, MAR_5, 5.0, "Lamp", LATE),
]

PURCHASE_FILE = [
    "amount,product,purchase_id,date_purchase",
    '-1e1," a,b ",007,2024-03-05',
    "",
    "x,NA,7x,",
    "1,cut",
]

EXPECTED = {
    "monthly_growth": [
        ("Lamp", "2024-01", 20.02, 20.02, None, None),
        ("Lamp", "2024-02", 0.0, 20.02, -1.0, None),
        ("Lamp", "2024-03", 30.03, 50.05, None, None),
        ("Lamp", "2024-04", 60.07, 110.12, pytest.approx(30.04 / 30.03), None),
        ("lamp", "2024-03", 5.0, 5.0, None, None),
        ("lamp", "2024-04", 0.0, 5.0, -1.0, None),
    ],
    "signup_cohorts": [
        ("2024-01", 0, 2, 1, 20.02, 0.5),
        ("2024-01", 3, 2, 1, 0.01, 0.5),
        ("2024-04", 0, 1, 1, 60.06, 1.0),
    ],
    "monthly_client_flow": [
        ("2024-01", 1, 1, 0, 0, 0),
        ("2024-02", 0, 0, 0, 0, 1),
        ("2024-03", 2, 2, 0, 0, 0),
        ("2024-04", 2, 0, 1, 1, 1),
    ],
    # Both clients have the same last purchase date, so they tie on recency.
    "rfm_scores": [(1, 275, 3, 20.03, 1, 3, 1), (2, 275, 2, 90.09, 1, 1, 3)],
    "double_charges": [(12, 11, 1, date(2024, 1, 10), 10.01, "Lamp", 2)],
    "purchases_before_signup": [
        (12, 1, JAN_10, 10.01, JAN_10_NOON, 0),
        (13, 2, MAR_5, 30.03, APR_1, 27),
    ],
    "revenue_reconciliation": [
        ("2024-01", "duplicates", 1, 11.0),
        ("2024-02", "kept", 1, 10.0),
        ("2024-03", "invalid_clients", 3, 29.0),
        ("2024-03", "kept", 2, 25.01),
        ("2024-03", "outliers", 1, 9000.0),
        ("2099-01", "future_dates", 1, 0.0),
        ("unknown", "invalid_dates", 1, -2.0),
    ],
    # Purchase 7 moves to February when its first record arrives late; purchase 9 is added once its client arrives.
    "monthly_restatement": [
        ("2024-01", 11.0, 0.0, -11.0, 1, 0, "removed"),
        ("2024-02", 0.0, 10.0, 10.0, 0, 1, "added"),
        ("2024-03", 12.0, 25.01, 13.01, 1, 2, "restated"),
    ],
    "duplicate_client_trace": [
        (2, 2, "a@c.test", "email", 1, 1, True),
        (3, 2, "b@c.test", "client_id", 2, 2, False),
    ],
    "orphan_purchases": [(2, "rejected", 2, 1, 28.0), (99, "never_seen", 1, 1, 1.0)],
    "key_violations": [
        ("clients", "client_id", "2", 2, 2),
        ("clients", "email", "a@c.test", 2, 1),
        ("clients", "email", "b@c.test", 2, 3),
        ("purchases", "purchase_id", "10", 2, 5),
        ("purchases", "purchase_id", "7", 2, 1),
    ],
    "merged_client_spend": [(1, 3, 49.01, 4, 14.0, 1)],
    "dedup_first": [
        (1, 1, 1, MAR_5, None, "Lamp", 2, False),
        (3, 2, None, None, 5.0, "Lamp", 2, True),
    ],
    "profile_columns": [
        ("clients", "client_id", 0, 0.0, 1),
        ("clients", "country", 2, 40.0, 0),
        ("clients", "date_inscription", 0, 0.0, 1),
        ("clients", "email", 1, 20.0, 0),
        ("clients", "name", 1, 20.0, 0),
        ("purchases", "amount", 0, 0.0, 1),
        ("purchases", "client_id", 0, 0.0, 0),
        ("purchases", "date_purchase", 0, 0.0, 1),
        ("purchases", "product", 2, 20.0, 0),
        ("purchases", "purchase_id", 0, 0.0, 0),
    ],
    "csv_scan_purchases": [
        (1, 2, 7, None, MAR_5, -10.0, " a,b ", 0, None),
        (1, 4, None, None, None, None, None, 2, None),
        (1, 5, None, None, None, None, None, 0, "1,cut"),
    ],
    "client_history": [
        (1, 1, 1, "Ada", "a@c.test", datetime(2023, 1, 1), "UK", EARLY, None),
        (2, 1, 2, "Bo", "a@c.test", datetime(2023, 1, 1), "Unknown", EARLY, EARLY),
        (2, 2, 3, "", "b@c.test", datetime(2023, 1, 1), "NA", EARLY, None),
        (3, 1, 4, "Unknown", "b@c.test", datetime(2023, 1, 1), "Unknown", LATE, None),
    ],
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    tables_dir = write_tables(
        tmp_path_factory.mktemp("worked"),
        client_accounts=ACCOUNTS,
        purchases=PURCHASES,
        bronze_clients=RAW_CLIENTS,
        bronze_purchases=RAW_PURCHASES,
        purchase_deliveries=DELIVERIES,
        source_lines=[
            (line_id, 1, "purchases", text)
            for line_id, text in enumerate(PURCHASE_FILE)
        ],
    )

    def run_job(name):
        return sorted_rows(JOBS[name](spark, tables_dir))

    with ThreadPoolExecutor(6) as pool:
        return {name: pool.submit(run_job, name) for name in (*EXPECTED, "sales_cube")}


@pytest.mark.parametrize("name", EXPECTED)
def test_report_matches_expected_rows(results, name):
    assert results[name].result() == EXPECTED[name]


def test_sales_cube(results):
    cube = results["sales_cube"].result()
    assert [sum(row[0] == level for row in cube) for level in range(8)] == [
        4,
        2,
        4,
        2,
        4,
        2,
        3,
        1,
    ]
    assert [row for row in cube if row[0] in (3, 6, 7)] == [
        (3, "UK", "Tous", "Tous", 110.12, 22.02, 5, 2),
        (3, "Unknown", "Tous", "Tous", 5.0, 5.0, 1, 1),
        (6, "Tous", "Tous", "2024-01", 20.02, 10.01, 2, 1),
        (6, "Tous", "Tous", "2024-03", 35.03, 17.52, 2, 2),
        (6, "Tous", "Tous", "2024-04", 60.07, 30.04, 2, 2),
        (7, "Tous", "Tous", "Tous", 115.12, 19.19, 6, 3),
    ]
