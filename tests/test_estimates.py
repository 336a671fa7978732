"""Each approximate job matches the exact result within its documented error bound."""

from bisect import bisect_left, bisect_right

import pytest

from tests.support import assert_same_table, run_sql
from tillhouse.queries import (
    cleaning,
    cleaning_sql,
    insights,
    quality,
    steps,
    steps_sql,
    tables_sql,
)

KNOWN_CLIENT_PURCHASES_SQL = f"""
    FROM ({cleaning_sql.validated_purchases()})
    WHERE reason IS NULL AND client_id IN (SELECT client_id FROM ({cleaning_sql.CLEAN_CLIENTS}))"""


@pytest.fixture(params=["large_sample_tables", "odd_tables"])
def folder(request):
    return request.getfixturevalue(request.param)


def query_as_dict(folder, query):
    keys, values = run_sql(folder, query).columns
    return dict(zip(keys.to_pylist(), values.to_pylist()))


def assert_rank_within_tolerance(sorted_values, value, quantile):
    min_rank = bisect_left(sorted_values, value) + 1
    max_rank = bisect_right(sorted_values, value)
    tolerance = 0.01 * len(sorted_values) + 1
    assert min_rank <= max_rank
    assert min_rank - tolerance <= quantile * len(sorted_values) <= max_rank + tolerance


def test_cleaning_is_exact_given_its_approximate_quartiles(spark, folder):
    result = cleaning.clean_purchases_approx(spark, folder).toArrow()
    (q1,), (q3,) = (result[name].unique().to_pylist() for name in ("q1", "q3"))
    amounts = sorted(run_sql(folder, KNOWN_CLIENT_PURCHASES_SQL)["amount"].to_pylist())
    assert_rank_within_tolerance(amounts, q1, 0.25)
    assert_rank_within_tolerance(amounts, q3, 0.75)
    expected_sql = f"""
        SELECT purchase_id, client_id, date_purchase, amount, product {KNOWN_CLIENT_PURCHASES_SQL}
        AND amount BETWEEN {q1} - 3 * ({q3} - {q1}) AND {q3} + 3 * ({q3} - {q1})
        QUALIFY seq = min(seq) OVER (PARTITION BY purchase_id)"""
    assert_same_table(result.drop_columns(["q1", "q3"]), run_sql(folder, expected_sql))


def test_approximate_iqr_filter_bounds_are_within_tolerance(spark, folder):
    amounts = sorted(run_sql(folder, steps_sql.POSITIVE_AMOUNTS)["amount"].to_pylist())
    inliers = sorted(
        steps.iqr_filter_approx(spark, folder).toArrow()["amount"].to_pylist()
    )

    def count_inliers(rank_error):
        q1, q3 = (
            amounts[round(quantile * len(amounts))]
            for quantile in (0.25 - rank_error, 0.75 + rank_error)
        )
        return sum(
            q1 - 3 * (q3 - q1) <= amount <= q3 + 3 * (q3 - q1) for amount in amounts
        )

    assert inliers == [
        amount for amount in amounts if inliers[0] <= amount <= inliers[-1]
    ]
    assert count_inliers(-0.01) <= len(inliers) <= count_inliers(0.01)


def test_iqr_bounds_by_ingestion_month(spark, folder):
    amounts = query_as_dict(
        folder,
        f"""SELECT coalesce(mois, 'Tous'), list_sort(list(amount))
            FROM ({steps_sql.POSITIVE_AMOUNTS})
            JOIN (SELECT seq, strftime(landed_at, '%Y-%m') AS mois FROM bronze_purchases) USING (seq)
            GROUP BY ROLLUP (mois)""",
    )
    rows = quality.iqr_bounds_approx(spark, folder).collect()
    assert sorted(row[:2] for row in rows) == sorted(
        (month, len(values)) for month, values in amounts.items()
    )
    for month, _, q1, q3, lower, upper in rows:
        assert_rank_within_tolerance(amounts[month], q1, 0.25)
        assert_rank_within_tolerance(amounts[month], q3, 0.75)
        assert (lower, upper) == pytest.approx((q1 - 3 * (q3 - q1), q3 + 3 * (q3 - q1)))


def test_spend_percentiles(spark, folder):
    spends = query_as_dict(
        folder,
        f"SELECT country, list_sort(list(total_achats)) FROM ({tables_sql.CLIENT_SUMMARY}) GROUP BY 1",
    )
    rows = insights.spend_percentiles_approx(spark, folder).collect()
    assert sorted(row[:2] for row in rows) == sorted(
        (country, len(values)) for country, values in spends.items()
    )
    for row in rows:
        for percentile in (25, 50, 75, 95):
            assert_rank_within_tolerance(
                spends[row.country], row[f"p{percentile}"], percentile / 100
            )


def test_active_clients(spark, folder):
    exact_counts = query_as_dict(
        folder,
        """SELECT day, [count(*), count(DISTINCT client_id)]
           FROM (SELECT DISTINCT CAST(date_purchase AS DATE) AS day FROM purchases)
           JOIN purchases ON CAST(date_purchase AS DATE) BETWEEN day - 29 AND day GROUP BY day""",
    )
    rows = insights.active_clients_approx(spark, folder).collect()
    assert sorted(row[:2] for row in rows) == sorted(
        (day, purchases) for day, (purchases, _) in exact_counts.items()
    )
    for day, _, estimate in rows:
        assert estimate == pytest.approx(exact_counts[day][1], rel=0.05, abs=2)


def test_heavy_hitter_clients(spark, folder):
    counts = query_as_dict(
        folder,
        f"SELECT client_id, count(*) FROM ({steps_sql.COERCE_TYPES}) WHERE client_id NOTNULL GROUP BY 1",
    )
    total = sum(counts.values())
    rows = quality.heavy_clients_approx(spark, folder).collect()
    assert {row.client_id for row in rows} >= {
        client for client, count in counts.items() if count >= 0.002 * total
    }
    for client, estimate, total_rows in rows:
        assert total_rows == total
        assert counts[client] >= 0.001 * total >= abs(estimate - counts[client])


@pytest.mark.parametrize(
    "job",
    [
        cleaning.clean_purchases_approx,
        steps.iqr_filter_approx,
        quality.iqr_bounds_approx,
        quality.heavy_clients_approx,
        insights.active_clients_approx,
        insights.spend_percentiles_approx,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_tables, job):
    assert job(spark, empty_tables).collect() == []
