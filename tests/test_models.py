"""Evaluate each model on held-out data and check for data leakage past its training cutoff."""

import random
from datetime import datetime, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, lit

from tests.support import frame, collect_rows, run_sql, sorted_rows, write_tables
from tillhouse.functions.dates import timestamp_ntz_literal
from tillhouse.models.forecast import forecast_revenue
from tillhouse.queries import inputs_sql, learning
from tillhouse.queries.inputs import load_silver

MODELS = [
    learning.client_segments,
    learning.repeat_purchase_scores,
    learning.product_revenue_forecast,
    learning.product_recommendations,
    learning.purchase_anomaly_scores,
]
KNOWN_CLIENT_PURCHASES_SQL = (
    "purchases WHERE client_id IN (SELECT client_id FROM client_accounts)"
)


def accounts(*client_ids):
    # Synthetic test accounts.
    return [
        (client_id, "N", f"{client_id}@c.test", datetime(2021, 1, 1), "UK")
        for client_id in client_ids
    ]


def query_sorted_rows(folder, query):
    return sorted(tuple(row.values()) for row in run_sql(folder, query).to_pylist())


@pytest.fixture(params=["sample_tables", "large_sample_tables"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_segments_are_compact_and_assign_clients_to_nearest_centroid(spark, folder):
    clients = learning.client_segments(spark, folder).toArrow().to_pandas()
    features = np.c_[
        np.log1p(clients.total_achats),
        np.log1p(clients.nb_achats),
        clients.recency_days,
    ]
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    assert sorted(clients.segment.unique()) == [0, 1, 2, 3, 4]
    centroids = np.array(
        [features[clients.segment == segment].mean(axis=0) for segment in range(5)]
    )
    distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == clients.segment).mean() >= 0.95
    assert ((features - centroids[clients.segment]) ** 2).sum() <= 0.3 * (
        features**2
    ).sum()


def test_repeat_purchase_scores_meet_auc_and_calibration_thresholds(spark, folder):
    result_df = learning.repeat_purchase_scores(spark, folder)
    assert sorted_rows(result_df.drop("score")) == query_sorted_rows(
        folder,
        f"""SELECT client_id, count(*) FILTER (date_purchase < '2024-07-01') AS n,
                   bool_or(date_purchase >= '2024-07-01' AND date_purchase < '2025-01-01')
            FROM {KNOWN_CLIENT_PURCHASES_SQL} GROUP BY 1 HAVING n > 0""",
    )
    scores = result_df.toArrow().to_pandas()
    n_pos = scores.bought_again.sum()
    n_neg = (~scores.bought_again).sum()
    roc_auc = (
        scores.score.rank()[scores.bought_again].sum() - n_pos * (n_pos + 1) / 2
    ) / (n_pos * n_neg)
    assert roc_auc >= 0.8
    assert scores.score.between(0, 1).all()
    assert scores.score.mean() == pytest.approx(scores.bought_again.mean(), abs=0.15)


def test_forecast_outperforms_trailing_year_mean_baseline(spark, large_sample_tables):
    result_df = learning.product_revenue_forecast(spark, large_sample_tables)
    actual_sql = inputs_sql.money_sum(f"if({inputs_sql.month()} = mois, amount, 0)")
    past_year_sql = inputs_sql.exact(
        f"if({inputs_sql.month()} BETWEEN '2023-10' AND '2024-09', amount, 0)"
    )
    assert sorted_rows(result_df.drop("forecast_ca")) == query_sorted_rows(
        large_sample_tables,
        f"""SELECT product, mois, {actual_sql}, (CAST(sum({past_year_sql}) * 10000 AS BIGINT) + 600) // 1200 / 100
            FROM (SELECT *, unnest(['2024-10', '2024-11', '2024-12']) AS mois FROM purchases)
            GROUP BY 1, 2 HAVING min(date_purchase) < '2024-10-01'""",
    )
    pdf = result_df.toArrow().to_pandas()
    assert (pdf.forecast_ca >= 0).all()
    assert (pdf.forecast_ca - pdf.actual_ca).abs().sum() <= 0.6 * (
        pdf.baseline_ca - pdf.actual_ca
    ).abs().sum()


def test_forecast_captures_per_product_seasonality(spark):
    sales = [
        (
            0,
            1,
            datetime(year, month, 15),
            100.0 * (year - 2021) * (5 if month == peak_month else 1),
            product,
        )
        for year in (2022, 2023, 2024)
        for month in range(1, 13)
        for product, peak_month in (("Sledge", 12), ("Parasol", 6), ("Rake", 10))
    ]
    rows = forecast_revenue(
        frame(spark, sales, "purchases"), datetime(2024, 10, 1)
    ).collect()
    assert [row.forecast_ca for row in rows] == pytest.approx(
        [row.actual_ca for row in rows], rel=0.01
    )


def test_recommendations_exclude_purchased_products_and_outperform_popularity_baseline(
    spark, folder
):
    purchases = run_sql(folder, f"FROM {KNOWN_CLIENT_PURCHASES_SQL}").to_pandas()
    is_history = purchases.date_purchase < pd.Timestamp(learning.CLIENT_CUTOFF)
    history, holdout = (
        purchases[mask].groupby("client_id")["product"].agg(set)
        for mask in (is_history, ~is_history)
    )
    buyer_counts = purchases[is_history].groupby("product").client_id.nunique()
    best_sellers = sorted(
        buyer_counts.index, key=lambda product: (-buyer_counts[product], product)
    )
    baseline = {
        client: [name for name in best_sellers if name not in seen][:5]
        for client, seen in history.items()
    }

    rows = collect_rows(learning.product_recommendations(spark, folder))
    expected_ranks = [
        (client, index + 1)
        for client, recs in baseline.items()
        for index in range(len(recs))
    ]
    assert sorted(row[:2] for row in rows) == expected_ranks
    assert len({(client, product) for client, _, product, _ in rows}) == len(rows)
    for client, _, product, hit in rows:
        assert product in buyer_counts.index and product not in history[client]
        assert hit == (product in holdout.get(client, ()))
    baseline_hits = sum(
        product in holdout.get(client, ())
        for client, recs in baseline.items()
        for product in recs
    )
    assert sum(row[3] for row in rows) >= 1.2 * baseline_hits


@pytest.mark.parametrize(
    ("model", "cutoff", "columns"),
    [
        (
            learning.repeat_purchase_scores,
            learning.CLIENT_CUTOFF,
            ["client_id", "score"],
        ),
        (
            learning.product_recommendations,
            learning.CLIENT_CUTOFF,
            ["client_id", "rank_no", "product"],
        ),
        (
            learning.product_revenue_forecast,
            learning.FORECAST_CUTOFF,
            ["product", "mois", "forecast_ca"],
        ),
    ],
)
def test_purchases_after_cutoff_do_not_leak_into_predictions(
    spark, sample_tables, tmp_path, model, cutoff, columns
):
    clients_df, purchases_df = load_silver(spark, sample_tables)
    is_holdout = col("date_purchase") >= timestamp_ntz_literal(cutoff)
    overrides = {"amount": lit(5000.0), "product": lit("New")}
    altered_df = (
        purchases_df.where(is_holdout).sample(0.3, seed=1).withColumns(overrides)
    )
    clients_df.write.parquet(str(tmp_path / "client_accounts.parquet"))
    purchases_df.where(~is_holdout).union(altered_df).repartition(3).write.parquet(
        str(tmp_path / "purchases.parquet")
    )
    assert sorted_rows(model(spark, str(tmp_path)), *columns) == sorted_rows(
        model(spark, sample_tables), *columns
    )


def test_anomaly_scores_account_for_product_season_and_client(spark, tmp_path):
    rng = random.Random(7)
    prices = {"Pen": 10.0, "Desk": 400.0}
    wholesaler_id = 1
    history = []
    for purchase_id in range(4000):
        client_id = rng.randrange(1, 30)
        product = rng.choice(list(prices))
        day = datetime(2023, 1, 1) + timedelta(days=rng.randrange(365))
        base_amount = (
            prices[product]
            * (2 if client_id == wholesaler_id else 1)
            * (1.6 if day.month == 12 else 1)
        )
        history.append(
            (
                purchase_id,
                client_id,
                day,
                round(base_amount * rng.lognormvariate(0, 0.04), 2),
                product,
            )
        )
    june = datetime(2024, 6, 1)
    december = datetime(2024, 12, 1)
    cases = [
        ((2, june, 400.0, "Desk"), False),
        ((2, june, 400.0, "Pen"), True),
        ((wholesaler_id, june, 20.0, " Pen "), False),
        ((2, june, 20.0, "Pen"), True),
        ((2, december, 16.0, "Pen"), False),
        ((2, june, 16.0, "Pen"), True),
        ((999, june, 10.0, "Pen"), False),
        ((2, june, float("nan"), "Pen"), False),
    ]
    deliveries = [
        (index, index, *values, december) for index, (values, _) in enumerate(cases)
    ]
    folder = write_tables(
        tmp_path,
        client_accounts=accounts(*range(30)),
        purchases=history,
        purchase_deliveries=deliveries * 2,
    )
    rows = (
        learning.purchase_anomaly_scores(spark, folder).orderBy("delivery_id").collect()
    )
    assert [row.is_anomaly for row in rows] == [is_anomaly for _, is_anomaly in cases]
    assert [row.failed_rule for row in rows[-2:]] == [
        "invalid_clients",
        "invalid_amounts",
    ]
    assert [row.score is None for row in rows[-2:]] == [False, True]


@pytest.mark.parametrize("model", MODELS)
def test_models_handle_edge_case_tiny_and_empty_tables(
    spark, odd_tables, empty_tables, tmp_path, model
):
    purchases = [
        (1, 1, datetime(2024, 6, 1), 5.0, "Pen"),
        (2, 2, datetime(2024, 6, 1), 6.0, ""),
    ]
    deliveries = [(1, *purchases[0], datetime(2024, 12, 1))]
    tiny_tables = write_tables(
        tmp_path,
        client_accounts=accounts(1, 2),
        purchases=purchases,
        purchase_deliveries=deliveries,
    )
    for tables in (odd_tables, tiny_tables):
        outputs = [row[-1] for row in model(spark, tables).collect()]
        assert outputs
        assert np.isfinite(np.array(outputs, float)).all()
    assert model(spark, empty_tables).collect() == []
