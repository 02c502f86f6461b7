"""Each model must beat a baseline on held-out data, avoid data leakage and handle edge cases."""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import date, timedelta

import numpy as np
import pytest

from tests.comparing import collect_sorted_rows
from tests.making import (
    make_customer,
    make_order_line,
    make_order,
    make_product,
    read_tables,
    make_review,
    make_submission,
    write_tables,
)
from tillhouse import jobs

APRIL = date(2023, 4, 1)
MAY = date(2023, 5, 1)
FORECAST_START = date(2023, 6, 3)


@pytest.fixture(scope="module")
def data_dir(sample_dir) -> str:
    return sample_dir("sf0.01")


@pytest.fixture(scope="module")
def tables(data_dir) -> dict[str, list[dict]]:
    return read_tables(data_dir)


@pytest.fixture(scope="module")
def sales(tables) -> list[dict]:
    """Return order lines inner-joined with their orders and products."""
    orders = {row["orderid"]: row for row in tables["orders"]}
    products = {row["productid"]: row for row in tables["products"]}
    return [
        row | orders[row["orderid"]] | products[row["productid"]]
        for row in tables["orderlines"]
        if row["orderid"] in orders and row["productid"] in products
    ]


def relative_rmse(scored_rows: list[tuple], train_ratings: list[int]) -> float:
    """Return the model's RMSE divided by the RMSE of always predicting the training mean."""
    actual, predicted = np.array(scored_rows).T
    assert predicted.min() >= 1 and predicted.max() <= 5
    return np.linalg.norm(actual - predicted) / np.linalg.norm(
        actual - np.mean(train_ratings)
    )


def test_predicted_ratings_beat_mean_baseline(spark, data_dir, tables):
    train_ratings = [
        row["rate"]
        for row in tables["feedback"]
        if (row["feedback_date"] or APRIL) < MAY
    ]
    scored_rows = collect_sorted_rows(
        jobs.predict_ratings(spark, data_dir), "rate", "predicted_rate"
    )
    assert len(scored_rows) + len(train_ratings) == len(tables["feedback"])
    assert relative_rmse(scored_rows, train_ratings) <= 0.95


def test_rating_model_trains_only_on_valid_reviews_before_cutoff(spark, tmp_path):
    reviews = [
        make_review(1, 1, 9),
        make_review(2, 1, 1, feedback_date=MAY),
        make_review(2, 2, feedback_date=MAY),
    ]
    scored_df = jobs.predict_ratings(spark, write_tables(tmp_path, feedback=reviews))
    assert collect_sorted_rows(scored_df) == [(2, 1, 1, 3.0), (2, 2, 5, 3.0)]


def test_text_ratings_beat_mean_baseline(spark, data_dir, tables):
    train_ratings = [
        row["rate"] for row in tables["feedback"] if (row["comments"] or "").strip(" ")
    ]
    scored_df = jobs.rate_from_comments(spark, data_dir).filter("rate BETWEEN 1 AND 5")
    assert (
        relative_rmse(
            collect_sorted_rows(scored_df, "rate", "text_rate"), train_ratings
        )
        <= 0.8
    )


def test_text_ratings_depend_only_on_comment(spark, tmp_path):
    # The comments are synthetic test data.
    comments = ["so good", "SO GOOD", "so bad", "\n", "未知 " * 3000, "  ", None]
    submissions = [
        make_submission(n, "INSERT", make_review(n, n, None, comments=text))
        for n, text in enumerate(comments)
    ]
    train_reviews = [
        make_review(1, 1, 5, comments="good"),
        make_review(2, 1, 1, comments="bad"),
        make_review(3, 1, 3, comments="?"),
    ]
    input_dir = write_tables(
        tmp_path / "trained", feedback=train_reviews, submissions=submissions * 2
    )
    ratings = [
        row[2] for row in collect_sorted_rows(jobs.rate_from_comments(spark, input_dir))
    ]
    assert len(ratings) == 5 and all(1 <= value <= 5 for value in ratings)
    assert ratings[0] == ratings[1] > ratings[2]

    untrained_df = jobs.rate_from_comments(
        spark, write_tables(tmp_path / "bare", submissions=submissions)
    )
    assert collect_sorted_rows(untrained_df, "text_rate") == [(3.0,)] * 5


def test_recommendations_beat_popularity_baseline(spark, data_dir, tables, sales):
    customer_ids = {row["customerid"] for row in tables["customers"]}
    train_purchases = defaultdict(set)
    holdout_purchases = defaultdict(set)
    for sale in sales:
        if sale["customerid"] in customer_ids:
            (train_purchases if sale["order_date"] < MAY else holdout_purchases)[
                sale["customerid"]
            ].add(sale["productid"])
    buyer_counts = Counter(
        productid for purchased in train_purchases.values() for productid in purchased
    )
    popular_products = sorted(
        buyer_counts, key=lambda productid: (-buyer_counts[productid], productid)
    )

    recommended = defaultdict(set)
    for customerid, _, productid in collect_sorted_rows(
        jobs.recommend_products(spark, data_dir)
    ):
        recommended[customerid].add(productid)
    assert recommended.keys() == train_purchases.keys()
    hits = baseline_hits = 0
    for customerid, purchased in train_purchases.items():
        assert len(recommended[customerid]) == 10
        assert recommended[customerid] <= buyer_counts.keys() - purchased
        hits += bool(holdout_purchases[customerid] & recommended[customerid])
        baseline_hits += not holdout_purchases[customerid].isdisjoint(
            [p for p in popular_products if p not in purchased][:10]
        )
    assert hits > baseline_hits


def test_recommendations_fall_back_to_popularity_and_ignore_holdout_orders(
    spark, tmp_path
):
    input_dir = write_tables(
        tmp_path,
        products=[make_product(n) for n in range(1, 6)],
        customers=[make_customer(n) for n in range(1, 5)],
        orders=[
            *[make_order(n, n, order_date=APRIL) for n in (1, 2, 3, 9)],
            make_order(4, 4, order_date=MAY),
        ],
        orderlines=[
            make_order_line(1, 1),
            make_order_line(2, 1),
            make_order_line(2, 3),
            make_order_line(3, 2),
            make_order_line(3, 77),
            make_order_line(4, 4),
            make_order_line(9, 5),
        ],
    )
    assert collect_sorted_rows(jobs.recommend_products(spark, input_dir)) == [
        (1, 1, 3),
        (1, 2, 2),
        (2, 1, 2),
        (3, 1, 1),
        (3, 2, 3),
    ]


def test_recommendations_count_all_product_pairs_in_large_order(spark, tmp_path):
    input_dir = write_tables(
        tmp_path,
        products=[make_product(n) for n in range(1, 101)],
        customers=[make_customer(n) for n in (1, 2)],
        orders=[make_order(n, n, order_date=APRIL) for n in (1, 2)],
        orderlines=[
            *[make_order_line(1, n) for n in range(1, 101)],
            make_order_line(2, 100),
        ],
    )
    assert collect_sorted_rows(jobs.recommend_products(spark, input_dir)) == [
        (2, n, n) for n in range(1, 11)
    ]


def test_forecast_beats_trailing_mean_baseline(spark, data_dir, sales):
    demand = Counter()
    for sale in sales:
        demand[sale["categoryid"], sale["order_date"]] += sale["quantity"]
    forecasts = collect_sorted_rows(jobs.forecast_category_demand(spark, data_dir))
    assert len(forecasts) == 28 * len(
        {category for category, day in demand if day < FORECAST_START}
    )

    error = baseline_error = 0
    for category, day, actual, forecast in forecasts:
        assert actual == demand[category, day] and forecast >= 0
        trailing_mean = np.mean(
            [demand[category, FORECAST_START - timedelta(n)] for n in range(1, 29)]
        )
        error = error + abs(actual - forecast)
        baseline_error = baseline_error + abs(actual - trailing_mean)
    assert error < baseline_error


def test_forecast_ignores_future_sales_and_handles_irregular_history(spark, tmp_path):
    def run_forecast(future_units: int) -> list[tuple]:
        order_dates = [date(1, 1, 1), date(2023, 6, 2), FORECAST_START]
        input_dir = write_tables(
            tmp_path / str(future_units),
            products=[make_product(n, categoryid=n) for n in (1, 2, 3, 4)],
            orders=[make_order(n, order_date=day) for n, day in enumerate(order_dates)],
            orderlines=[
                make_order_line(0, 1),
                make_order_line(1, 2, 6),
                make_order_line(1, 3, -2),
                make_order_line(2, 2, future_units),
                make_order_line(2, 4),
            ],
        )
        return collect_sorted_rows(
            jobs.forecast_category_demand(spark, input_dir).drop("actual_units")
        )

    rows = run_forecast(1)
    assert rows == run_forecast(900)
    assert len(rows) == 3 * 28 and all(0 <= units < 100 for _, _, units in rows)


def test_segments_have_low_variance_and_are_ordered_by_spend(spark, data_dir):
    rows = np.array(collect_sorted_rows(jobs.segment_customers(spark, data_dir)))
    features, segments = np.log1p(rows[:, 1:4].clip(0)), rows[:, 4]
    features = (features - features.mean(0)) / features.std(0)
    assert set(segments) == set(range(5))
    centroids = np.array(
        [features[segments == segment].mean(0) for segment in range(5)]
    )
    nearest_centroid = ((features[:, None] - centroids) ** 2).sum(2).argmin(1)
    assert (nearest_centroid == segments).mean() >= 0.95
    assert ((features - centroids[segments]) ** 2).sum() <= 0.45 * (features**2).sum()
    assert centroids[:, 2].argmin() == 0 and centroids[:, 2].argmax() == 4


def test_customers_with_identical_features_share_a_segment(spark, tmp_path):
    orders = [
        make_order(1, 1),
        make_order(2, 2),
        make_order(3, 3, "in transit"),
        make_order(4, None),
        make_order(5, 9),
    ]
    input_dir = write_tables(
        tmp_path, customers=[make_customer(n) for n in (1, 2, 3)], orders=orders
    )
    assert collect_sorted_rows(jobs.segment_customers(spark, input_dir)) == [
        (1, 51, 1, 0, 0),
        (2, 51, 1, 0, 0),
    ]
