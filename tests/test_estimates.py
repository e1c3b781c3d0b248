"""Tests for sketches against exact results, and for models against post-cutoff holdout data."""

from __future__ import annotations

import math
from collections.abc import Sequence
from datetime import timedelta
from operator import itemgetter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import (
    Record,
    assert_same_rows,
    day,
    make_df,
    records,
    run_sql,
    values,
)
from tillhouse.models import demand, repeat_purchase
from tillhouse.models.clusters import ClusterModel
from tillhouse.models.runtime import RuntimeModel
from tillhouse.plans.index import discover_queries
from tillhouse.plans.specifications import load_specifications

PROFILE_SCHEMA = "customer_id bigint, recency_days int, orders bigint, revenue double"


@pytest.fixture
def run(spark, data_dir):
    return lambda name: records(discover_queries()[name](spark, data_dir))


@pytest.fixture
def exact(data_dir):
    return lambda name: run_sql(load_specifications()[name], data_dir)


def pair_rows_by_key(
    actual: Sequence[Record], expected: Sequence[Record], *key_columns: str
):
    return zip(
        *(sorted(rows, key=itemgetter(*key_columns)) for rows in (actual, expected)),
        strict=True,
    )


def column_to_array(rows: Sequence[Record], column: str) -> np.ndarray:
    return np.array([row[column] for row in rows])


def assert_approx_equal(estimate: int, expected: int) -> None:
    assert abs(estimate - expected) <= max(2, 0.05 * expected)


def test_active_customers_are_within_five_percent(run, exact):
    row_pairs = pair_rows_by_key(
        run("approx_active_customers"), exact("exact_active_customers"), "order_day"
    )
    for estimated, expected in row_pairs:
        assert (estimated["order_day"], estimated["orders"]) == (
            expected["order_day"],
            expected["orders"],
        )
        for column in ("customers_1d", "customers_7d", "customers_30d"):
            assert_approx_equal(estimated[column], expected[column])


def test_column_statistics_are_exact_except_distinct_counts(run, exact):
    row_pairs = pair_rows_by_key(
        run("gold_column_stats"), exact("exact_column_stats"), "entity", "field_name"
    )
    for estimated, expected in row_pairs:
        assert_approx_equal(
            estimated.pop("approx_distinct"), expected.pop("approx_distinct")
        )
        assert estimated == expected


def test_order_value_percentile_rank_error_is_within_half_a_percent(run, exact):
    estimated_rows = run("approx_order_value_percentiles")
    expected_rows = exact("sorted_order_values")
    for estimated, expected in pair_rows_by_key(
        estimated_rows, expected_rows, "order_month", "order_status"
    ):
        amounts = expected["order_values"]
        count = len(amounts)
        summary_stats = (
            estimated["orders"],
            estimated["min_value"],
            estimated["max_value"],
        )
        assert summary_stats == pytest.approx((count, amounts[0], amounts[-1]))
        for percentile in (50, 90, 99):
            min_rank = max(math.floor((percentile - 0.5) / 100 * count), 1)
            max_rank = min(math.ceil((percentile + 0.5) / 100 * count + 1), count)
            assert (
                amounts[min_rank - 1] - 1e-6
                <= estimated[f"p{percentile}_value"]
                <= amounts[max_rank - 1] + 1e-6
            )


def test_clusters_have_low_inertia_and_assign_customers_to_nearest_centroid(run, exact):
    customers = run("customer_clusters")
    assert_same_rows(customers, exact("purchase_profiles"))
    recency, orders, revenue, labels = (
        column_to_array(customers, name)
        for name in ("recency_days", "orders", "revenue", "cluster_id")
    )
    features = np.column_stack([recency, np.log(orders), np.log1p(revenue.clip(0))])
    features = (features - features.mean(0)) / features.std(0)
    assert set(labels) == set(range(5))
    centroids = np.array([features[labels == label].mean(0) for label in range(5)])
    squared_distances = ((features[:, None] - centroids) ** 2).sum(2)
    assert (
        squared_distances[np.arange(len(features)), labels].sum()
        <= 0.45 * (features**2).sum()
    )
    assert (squared_distances.argmin(1) == labels).mean() >= 0.95


def test_saved_cluster_model_scores_new_customers(spark, lake):
    training_rows = [(n, 300 * (n % 2), 1 + 40 * (n % 2), 10.0) for n in range(20)]
    ClusterModel.fit(make_df(spark, PROFILE_SCHEMA, training_rows)).save(lake)
    new_customers_df = make_df(
        spark, PROFILE_SCHEMA, [(1, 2, 1, -5.0), (2, 310, 50, 12.0), (3, 0, 1, 10.0)]
    )
    scored_df = ClusterModel.load(lake).assign(new_customers_df)
    assert values(scored_df, "customer_id", "cluster_id") == [(1, 0), (2, 1), (3, 0)]


def test_repeat_purchase_model_beats_constant_baseline(run, exact):
    customers = run("repeat_purchase_model")
    assert_same_rows(customers, exact("repeat_purchase_outcomes"))
    labels = column_to_array(customers, "bought")
    probabilities = column_to_array(customers, "probability")
    assert ((probabilities >= 0) & (probabilities <= 1)).all()
    if min(labels.sum(), (~labels).sum()) >= 100:
        assert (
            np.sign(probabilities[labels, None] - probabilities[~labels]).mean() + 1
        ) / 2 >= 0.78
        assert ((probabilities - labels) ** 2).mean() < labels.var()


def test_demand_forecast_is_no_worse_than_seasonal_naive_baseline(run, exact):
    forecast_rows = run("category_demand_forecast")
    assert_same_rows(forecast_rows, exact("demand_actuals"))
    actual = column_to_array(forecast_rows, "actual_units")
    baseline = column_to_array(forecast_rows, "baseline_units")
    forecast = column_to_array(forecast_rows, "forecast_units")
    assert (np.isfinite(forecast) & (forecast >= 0)).all()
    assert abs(forecast - actual).sum() <= abs(baseline - actual).sum()


def test_demand_forecast_is_robust_to_single_outlier(spark):
    start_date = day("2026-03-01")
    sales_rows = [
        (1, start_date - timedelta(days_ago), 5000 if days_ago == 3 else 10)
        for days_ago in range(1, 60)
    ]
    sales_df = make_df(
        spark, "category_id bigint, order_day date, units bigint", sales_rows
    )
    assert values(
        demand.forecast(sales_df, start_date), "forecast_units"
    ) == pytest.approx([10] * 14)


def test_runtime_model_is_monotonic_in_input_size_and_beats_median_baseline(run, exact):
    holdout_rows = sorted(run("silver_runtime_model"), key=itemgetter("input_gb"))
    splits = {True: [], False: []}
    for example in exact("silver_runtime_examples"):
        splits[example.pop("held_out")].append(example)
    assert_same_rows(holdout_rows, splits[True])
    actual = column_to_array(holdout_rows, "actual_minutes")
    predicted = column_to_array(holdout_rows, "predicted_minutes")
    assert (np.diff(predicted) >= 0).all() and (predicted >= 0).all()
    if len(splits[False]) >= 100 and len(holdout_rows) >= 30:
        baseline = np.median(column_to_array(splits[False], "actual_minutes"))
        assert np.median(abs(predicted - actual)) <= 0.7 * np.median(
            abs(baseline - actual)
        )


def test_runtime_model_predicts_null_without_training_data(spark):
    model = RuntimeModel.fit(
        make_df(spark, "input_gb double, actual_minutes double", [])
    )
    assert values(spark.range(1).select(model.predict(F.lit(3.0)))) == [None]


def test_models_are_saved_with_metrics_and_can_be_loaded(spark, lake):
    runtime_model = RuntimeModel([0.0, 10.0], [5.0, 25.0], 10.0)
    runtime_model.save(
        lake, make_df(spark, "input_gb double, actual_minutes double", [(5.0, 16.0)])
    )
    assert RuntimeModel.load(lake) == runtime_model
    errors_df = (
        lake.table("models/silver_runtime")
        .read()
        .select("model_error", "baseline_error")
    )
    assert values(errors_df) == [(1, 6)]

    purchase_model = repeat_purchase.RepeatPurchaseModel(-1.0, [0.5, 2.0])
    outcomes = [(1, 0.0, False), (1, 0.5, False), (1, 0.5, True), (1, 1.0, True)]
    purchase_model.save(
        lake, make_df(spark, "cutoff int, probability double, bought boolean", outcomes)
    )
    assert repeat_purchase.RepeatPurchaseModel.load(lake) == purchase_model
    assert values(lake.table(repeat_purchase.SCORE_TABLE).read()) == [
        (1, 0.875, 0.125, 0.25)
    ]


def test_post_cutoff_data_does_not_leak_into_models(spark):
    cutoff = day("2026-03-01")
    past_rows = [
        (key, cutoff - timedelta(days_ago), 1 + days_ago % 4)
        for key in range(1, 30)
        for days_ago in range(1 + key, 150, 3 * key)
    ]
    future_rows = [(key, cutoff + timedelta(key % 10), 500) for key in range(1, 40)]

    def compute_weights_and_forecasts(rows: list) -> list[float]:
        sales_df = make_df(
            spark, "category_id bigint, order_day date, units bigint", rows
        )
        orders_df = sales_df.toDF("customer_id", "order_day", "orders")
        model = repeat_purchase.RepeatPurchaseModel.fit(orders_df, cutoff)
        return [
            *model.weights,
            *(units for *_, units in values(demand.forecast(sales_df, cutoff))),
        ]

    assert compute_weights_and_forecasts(past_rows + future_rows) == pytest.approx(
        compute_weights_and_forecasts(past_rows), rel=1e-6
    )
