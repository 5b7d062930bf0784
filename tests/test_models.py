"""Check model outputs against brute-force references and holdout accuracy."""

from datetime import date, timedelta

import numpy as np
import pytest

from salesmart import cross_checks
from salesmart.models.forecast import category_sales_forecast
from salesmart.models.identity import customer_identity_groups
from salesmart.models.segments import FEATURES, assign_segments, customer_rfm_segments
from salesmart.models.stockout_risk import build_stockout_features, stockout_risk_model
from salesmart.sources.staging import STG_ORDER_LINE, STG_PRODUCT
from tests.building import make_df, line, product, values, write_rows
from tests.comparing import connect_duckdb


def best_k_means_cost(points, k):
    rng, costs = np.random.default_rng(5), []
    for _ in range(60):
        centroids = points[rng.choice(len(points), 1)]
        while len(centroids) < k:
            min_sq_distances = (
                ((points[:, None] - centroids) ** 2).sum(axis=2).min(axis=1)
            )
            centroids = np.vstack(
                [
                    centroids,
                    points[
                        rng.choice(
                            len(points), p=min_sq_distances / min_sq_distances.sum()
                        )
                    ],
                ]
            )
        for _ in range(40):
            sq_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
            labels = sq_distances.argmin(axis=1)
            centroids = np.array(
                [points[labels == label].mean(axis=0) for label in set(labels)]
            )
        costs.append(sq_distances.min(axis=1).sum())
    return min(costs)


def test_identity_groups_match_transitive_closure(check):
    check(customer_identity_groups)


@pytest.mark.parametrize("size", ["sf0.001", "sf0.01"])
def test_segments_are_near_optimal_and_ordered_by_spend(spark, samples, size):
    customers = customer_rfm_segments(spark, str(samples / size)).toPandas()
    rfm = (
        connect_duckdb(str(samples / size))
        .sql(cross_checks.build_statement("customer_rfm"))
        .df()
    )
    raw_features = rfm.set_index("customer_id").loc[customers.customer_id]
    raw_features = (
        raw_features[["recency_days", "order_count", "net_sales_amount"]]
        .clip(lower=0)
        .to_numpy(float)
    )
    points, labels = (
        customers[list(FEATURES)].to_numpy(),
        customers.segment.to_numpy() - 1,
    )
    assert len(rfm) == len(points) and points == pytest.approx(np.log1p(raw_features))

    points = (points - points.mean(axis=0)) / points.std(axis=0)
    assert set(labels) == set(range(5))
    centroids = np.array([points[labels == label].mean(axis=0) for label in range(5)])
    assert list(centroids[:, 2]) == sorted(centroids[:, 2], reverse=True)
    assert (
        ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1) == labels
    ).mean() >= 0.95
    assert ((points - centroids[labels]) ** 2).sum() <= 1.3 * best_k_means_cost(
        points, 5
    )


@pytest.mark.parametrize("count", [0, 3])
def test_identical_customers_form_one_segment(spark, count):
    df = make_df(
        spark,
        ", ".join(f"{name} double" for name in FEATURES),
        [(0.1, 0.2, 0.0)] * count,
    )
    assert values(assign_segments(df, 5), "segment") == [1] * count


def test_stockout_examples_and_labels_match_reference_sql(check):
    check(stockout_risk_model, open_columns=["risk"])


def test_stockout_risk_beats_base_rate_on_holdout_week(spark, samples):
    sample_dir = str(samples / "sf0.01")
    predictions = stockout_risk_model(spark, sample_dir).toPandas()
    base_rate_sql = cross_checks.complete(
        "SELECT avg(runs_out::INTEGER) FROM stockout_cases WHERE age >= 21"
    )
    [(base_rate,)] = connect_duckdb(sample_dir).sql(base_rate_sql).fetchall()
    positive_scores, negative_scores = (
        predictions.risk[predictions.runs_out == label].to_numpy()
        for label in (True, False)
    )
    assert predictions.risk.between(0, 1).all()
    assert (np.sign(positive_scores[:, None] - negative_scores).mean() + 1) / 2 >= 0.8
    brier_score = ((predictions.risk - predictions.runs_out) ** 2).mean()
    assert brier_score < ((base_rate - predictions.runs_out) ** 2).mean()


def test_stockout_features_do_not_leak_future_data(spark):
    schema = (
        "product_id string, store_id string, snapshot_date date, quantity_on_hand int, "
        "quantity_on_order int, reorder_point int, is_stockout boolean"
    )
    quantities = [9, 7, 4, 0, 20, 18, 11, 3, 0, 0]
    rows = [
        ("P", "S", date(2025, 1, n + 1), q, q % 3, n, q == 0)
        for n, q in enumerate(quantities)
    ]
    truncated_df, full_df = (
        build_stockout_features(make_df(spark, schema, history))
        for history in (rows[:6], rows)
    )
    features = [column for column in truncated_df.columns if column != "runs_out"]
    assert values(truncated_df, *features) == values(full_df, *features)[:6]


def test_forecast_matches_least_squares_fit_per_category(spark, data_dir, expected):
    sales = expected(
        "SELECT category, order_date, sum(net_sales_amount)::DOUBLE FROM sales_detail "
        "WHERE order_year > 1900 GROUP BY ALL"
    )
    start_date = min(row[1] for row in sales)
    end_date = max(row[1] for row in sales)
    history_days = (end_date - start_date).days + 1
    days = [start_date + timedelta(days=n) for n in range(history_days + 28)]
    design_matrix = np.array(
        [
            [
                n,
                *(day.weekday() == w for w in range(7)),
                *(day.month == m for m in range(1, 12)),
            ]
            for n, day in enumerate(days)
        ],
        dtype=float,
    )
    expected_forecast = {}
    for category in {row[0] for row in sales}:
        daily_sales = {day: amount for name, day, amount in sales if name == category}
        coefficients, *_ = np.linalg.lstsq(
            design_matrix[:history_days],
            [daily_sales.get(day, 0) for day in days[:history_days]],
        )
        expected_forecast |= {
            (category, day, history_days): y
            for day, y in zip(
                days[history_days:], design_matrix[history_days:] @ coefficients
            )
        }
    actual = {
        row[:3]: row[3] for row in category_sales_forecast(spark, data_dir).collect()
    }
    assert actual == pytest.approx(expected_forecast, abs=1e-6)


def test_forecast_is_null_for_insufficient_history(spark, tmp_path):
    rows = [
        product(),
        line("SO-1", ordered_at="2024-01-01"),
        line("SO-2", ordered_at="2025-02-02"),
    ]
    for table in (STG_PRODUCT, STG_ORDER_LINE):
        write_rows(tmp_path / f"{table.name}.parquet", table, rows)
    forecast_df = category_sales_forecast(spark, str(tmp_path))
    assert (
        values(forecast_df, "history_days", "forecast_net_sales") == [(399, None)] * 28
    )
