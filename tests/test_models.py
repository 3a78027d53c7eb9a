"""Test estimates against reference implementations and predictions against held-out outcomes."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, lit, when

from lanewise import Marketplace, Warehouse
from lanewise.catalogue import commands
from lanewise.functions.dates import midnight
from lanewise.functions.literals import create_small_df
from lanewise.models import (
    bootstrap,
    clusters,
    forecast,
    kmeans,
    late_delivery,
    promise_days,
    repeat_odds,
    repurchase,
    seller_effects,
)
from lanewise.plans.delivery import approx_lane_delivery_percentiles
from lanewise.sql_checks import check_sql
from tests.comparing import assert_same_rows, connect_duckdb, rows
from tests.marketplaces import day

CUTOFF = pd.Timestamp("2024-04-01")
MESSY_CUTOFF = day("2023-06-11")

parametrize_marketplaces = pytest.mark.parametrize(
    "data_dir", ["sample_dir", "messy_dir"], indirect=True
)


@pytest.fixture
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def query_duckdb(data_dir: str, query: str, *cte_names: str) -> pd.DataFrame:
    """Run a DuckDB query with the named reference queries available as CTEs."""
    ctes = ", ".join(f"{name} AS ({check_sql(name)})" for name in cte_names)
    result = connect_duckdb(data_dir).execute(
        f"WITH {ctes} {query}" if cte_names else query
    )
    column_names = [column[0] for column in result.description]
    return pd.DataFrame(result.fetchall(), columns=column_names)


def table(df, *index_cols: str) -> pd.DataFrame:
    return (
        pd.DataFrame(rows(df), columns=df.columns)
        .set_index(list(index_cols))
        .sort_index()
    )


def split_shipments_at_cutoff(data_dir: str) -> tuple[pd.DataFrame, pd.DataFrame]:
    shipments = query_duckdb(
        data_dir,
        "SELECT DISTINCT shipment_id, carrier, created_at, delivered_at, "
        "epoch(delivered_at - created_at) / 86400 AS days, if(delivered_at IS NULL, NULL, "
        "coalesce(delivery_status LIKE 'Late%', false)::INT) AS late "
        "FROM shipments JOIN market_orders USING (order_id) ORDER BY 1",
    ).set_index("shipment_id")
    before_cutoff = shipments.created_at < CUTOFF
    return (
        shipments[before_cutoff & (shipments.delivered_at < CUTOFF)],
        shipments[~before_cutoff],
    )


def area_under_curve(scores: pd.Series, labels: pd.Series) -> float:
    n_pos, n_neg = labels.sum(), (1 - labels).sum()
    return (scores.rank()[labels == 1].sum() - n_pos * (n_pos + 1) / 2) / (
        n_pos * n_neg
    )


@pytest.mark.parametrize("name", commands("models"))
def test_empty_input_returns_no_rows(spark, empty_dir, name):
    assert rows(commands()[name](spark, empty_dir)) == []


@pytest.mark.parametrize(
    "name", ["late_delivery_model", "promise_days_model", "customer_clusters"]
)
def test_models_predict_on_small_input_without_history(spark, shop_dir, name):
    predictions = [row[-1] for row in rows(commands()[name](spark, shop_dir))]
    assert predictions and None not in predictions


@parametrize_marketplaces
def test_lane_percentiles_are_within_rank_error(spark, data_dir):
    lanes = query_duckdb(
        data_dir,
        "SELECT carrier, ship_to_city, list_sort(list(epoch(delivered_at - created_at) / 3600)) "
        "FROM deliveries JOIN market_orders USING (order_id) GROUP BY ALL",
        "deliveries",
    )
    hours_by_lane = {
        (carrier, city): durations for carrier, city, durations in lanes.values
    }
    estimates = rows(approx_lane_delivery_percentiles(spark, data_dir))
    assert len(estimates) == len(hours_by_lane)
    for carrier, city, count, *percentiles in estimates:
        assert count == len(hours_by_lane[carrier, city])
        for quantile, value in zip((0.5, 0.9, 0.99), percentiles):
            bounds = [quantile - 0.001, quantile + 0.001]
            low, high = np.quantile(
                hours_by_lane[carrier, city], bounds, method="inverted_cdf"
            )
            assert low - 1e-9 <= value <= high + 1e-9


@parametrize_marketplaces
def test_seller_effects_match_dense_ridge_regression(spark, data_dir):
    samples = query_duckdb(
        data_dir,
        "SELECT DISTINCT seller_id, shipment_id, [carrier, ship_to_city]::VARCHAR AS lane, late "
        "FROM order_items JOIN deliveries USING (order_id)",
        "deliveries",
    )
    design = pd.get_dummies(
        samples[["seller_id", "lane"]], columns=["seller_id", "lane"], dtype=float
    )
    x, mean = design.to_numpy(), samples.late.mean()
    effects = np.linalg.solve(
        x.T @ x + 25 * np.eye(x.shape[1]), x.T @ (samples.late - mean)
    )

    result = table(
        seller_effects.seller_lane_delay_effects(spark, data_dir), "seller_id"
    )
    late_by_seller = samples.groupby("seller_id").late
    assert result.delivered_orders.to_dict() == late_by_seller.size().to_dict()
    np.testing.assert_allclose(result.raw_rate, late_by_seller.mean())
    np.testing.assert_allclose(
        result.adjusted_rate, mean + effects[: len(result)], atol=1e-9, rtol=0
    )


@parametrize_marketplaces
def test_odds_ratios_match_dense_newton_fit(spark, data_dir):
    customers = query_duckdb(
        data_dir,
        "SELECT repeats, 1 AS intercept, (delivery_status != 'OnTime')::INT AS delayed, "
        "coalesce(city, 'Unknown') AS city, coalesce(segment, 'Unknown') AS segment "
        "FROM first_orders JOIN customers USING (customer_id)",
        "first_orders",
    )
    reference_levels = [
        f"{name}={min(customers[name].mode())}" for name in ("city", "segment")
    ]
    design = pd.get_dummies(customers, prefix_sep="=", dtype=int).drop(
        columns=["repeats", *reference_levels]
    )

    result = table(repeat_odds.repeat_odds_model(spark, data_dir), "term")
    assert result.customers.to_dict() == design.sum().to_dict()
    x = design[result.index].to_numpy(float)
    ridge = np.diag(result.index != "intercept")
    weights = np.zeros(len(result))
    for _ in range(30):
        probs = 1 / (1 + np.exp(-(x @ weights)))
        gradient = x.T @ (probs - customers.repeats.to_numpy(float)) + ridge @ weights
        weights -= np.linalg.solve(x.T * (probs * (1 - probs)) @ x + ridge, gradient)
    assert np.abs(gradient).max() < 1e-8
    np.testing.assert_allclose(result.odds_ratio, np.exp(weights), rtol=1e-5)


def test_delay_odds_ratio_is_one_without_late_first_orders(shop):
    on_time_df = shop.shipments.withColumn("delivery_status", lit("OnTime"))
    ratios_df = repeat_odds.repeat_odds_ratios(shop.orders, on_time_df, shop.customers)
    assert ("delayed", 0, 1.0) in rows(ratios_df)


def assert_close_to_reference_bootstrap(spends: np.ndarray, result: tuple) -> None:
    means = np.random.default_rng(0).choice(spends, (20_000, len(spends))).mean(axis=1)
    count, mean, *interval = result
    assert (count, mean) == (len(spends), pytest.approx(spends.mean(), rel=1e-12))
    assert interval == pytest.approx(
        np.quantile(means, [0.025, 0.975]), abs=means.std() / 3
    )


def test_followup_spend_intervals_match_reference_bootstrap(spark, sample_dir):
    customers = query_duckdb(
        sample_dir,
        "SELECT first_order_delay_status AS side, customer_id, coalesce(sum(gmv) FILTER "
        "(created_at > first_at AND created_at <= first_at + INTERVAL 90 DAY), 0)::DOUBLE AS spend "
        "FROM market_orders LEFT JOIN order_gmv USING (order_id) "
        "JOIN first_orders USING (customer_id) GROUP BY ALL ORDER BY customer_id",
        "first_orders",
        "order_gmv",
    )
    intervals = rows(bootstrap.followup_gmv_bootstrap(spark, sample_dir))
    stats_by_cohort = {cohort: stats for cohort, *stats in intervals}
    assert set(stats_by_cohort) == {"OnTime", "Delayed"}
    for cohort, group in customers.groupby("side"):
        assert_close_to_reference_bootstrap(
            group.spend.to_numpy(), stats_by_cohort[cohort]
        )


def test_bootstrap_handles_outlier_and_is_independent_of_partitioning(spark):
    spends = [1_000_000, *range(-20, 979)]
    df = create_small_df(spark, enumerate(spends), "id int, x int").withColumn(
        "g", lit("a")
    )
    (result,) = rows(bootstrap.bootstrap_mean(df, "g", "id", "x"))
    assert_close_to_reference_bootstrap(np.array(spends), result[1:])
    assert rows(bootstrap.bootstrap_mean(df.repartition(3), "g", "id", "x")) == [result]


def test_late_delivery_model_beats_carrier_baseline(spark, sample_dir, warehouse):
    training, holdout = split_shipments_at_cutoff(sample_dir)
    scores_df = late_delivery.late_delivery_model(spark, sample_dir, warehouse.path)
    result = table(scores_df, "shipment_id")
    pd.testing.assert_series_equal(result.is_late, holdout.late, check_names=False)
    assert result.late_probability.between(0, 1).all()

    carrier_rates = holdout.carrier.map(training.groupby("carrier").late.mean())
    baseline_brier = (
        (carrier_rates.fillna(training.late.mean()) - holdout.late) ** 2
    ).mean()
    model_brier = ((result.late_probability - holdout.late) ** 2).mean()
    assert model_brier <= 0.9 * baseline_brier
    evaluation = rows(warehouse.read("late_delivery/evaluation"))
    assert evaluation == [
        pytest.approx((holdout.late.count(), model_brier, baseline_brier))
    ]


def test_stored_model_falls_back_from_lane_to_carrier_to_global_rate(
    spark, shop, warehouse
):
    delivered_df = late_delivery.build_shipment_features(
        shop.orders, shop.shipments
    ).dropna(subset="is_late")
    late_delivery.train(delivered_df, shop.items, warehouse)
    lanes = [("Parcelwick", "Beta"), ("Parcelwick", None), ("Newcomer", "Beta")]
    schema = "shipment_id long, order_id long, carrier string, ship_to_city string, is_late int"
    unseen_df = create_small_df(
        spark, [(n, 900, *lane, None) for n, lane in enumerate(lanes)], schema
    )
    result = table(late_delivery.score(unseen_df, shop.items, warehouse), "shipment_id")
    global_rate = (5 + 1) / (8 + 2)
    carrier_rate = (4 + 20 * global_rate) / (4 + 20)
    lane_rate = (3 + 20 * carrier_rate) / (3 + 20)
    assert list(result.late_probability) == pytest.approx(
        [lane_rate, carrier_rate, global_rate]
    )


def test_promise_model_covers_90_percent_of_holdout_shipments(
    spark, sample_dir, warehouse
):
    def pinball_loss(predicted) -> float:
        residuals = result.actual_days - predicted
        return np.maximum(0.9 * residuals, -0.1 * residuals).mean()

    training, holdout = split_shipments_at_cutoff(sample_dir)
    result = table(
        promise_days.promise_days_model(spark, sample_dir, warehouse.path),
        "shipment_id",
    )
    pd.testing.assert_series_equal(
        result.actual_days, holdout.days.dropna(), check_names=False
    )
    coverage = (result.actual_days <= result.predicted_days).mean()
    loss = pinball_loss(result.predicted_days)
    baseline = pinball_loss(training.days.quantile(0.9))
    assert 0.87 <= coverage <= 0.93 and loss <= 0.9 * baseline
    evaluation = rows(warehouse.read("promise_days/evaluation"))
    assert evaluation == [
        pytest.approx((len(result), coverage, loss, baseline), rel=1e-3)
    ]


@pytest.mark.parametrize(("parcels", "huge"), [(1, 0), (2, 0), (3, 0), (1, 3000)])
def test_promise_coverage_is_independent_of_shipments_per_order(
    spark, warehouse, parcels, huge
):
    days = np.random.default_rng(0).exponential(2, 6000)
    shipments = [
        (n // parcels, duration) for n, duration in enumerate(days.tolist())
    ] + [(-1, 30.0)] * huge
    delivered_df = create_small_df(
        spark, shipments, "order_id long, actual_days double"
    ).withColumns(
        {
            "carrier": lit("InHouse"),
            "ship_to_city": lit("Alpha"),
            "promised_days": lit(2.0),
        }
    )
    promise_days.train(delivered_df, warehouse)
    prediction = promise_days.score(delivered_df, warehouse).first()
    assert (days <= prediction.predicted_days).mean() == pytest.approx(0.9, abs=0.005)
    assert prediction.baseline == pytest.approx(
        np.quantile([duration for _, duration in shipments], 0.9), abs=0.02
    )


def test_repurchase_model_beats_recency_baseline(spark, sample_dir, warehouse):
    customers = query_duckdb(
        sample_dir,
        "SELECT customer_id, count(earlier) AS prior_orders, max(earlier) AS latest, "
        "max((created_at >= '2024-04-01' AND created_at < '2024-06-30')::INT) AS repurchased "
        "FROM (SELECT *, if(created_at < '2024-04-01', created_at, NULL) AS earlier "
        "FROM market_orders) GROUP BY 1 HAVING prior_orders > 0 ORDER BY 1",
    ).set_index("customer_id")
    result = table(
        repurchase.repurchase_model(spark, sample_dir, warehouse.path), "customer_id"
    )
    pd.testing.assert_frame_equal(
        result.iloc[:, :2], customers[["prior_orders", "repurchased"]]
    )

    probs = result.repurchase_probability
    labels = customers.repurchased
    auc_scores = {
        "model": area_under_curve(probs, labels),
        "latest_order": area_under_curve(customers.latest, labels),
    }
    assert auc_scores["model"] > auc_scores["latest_order"]
    assert probs.between(0, 1).all() and abs(probs.mean() - labels.mean()) < 0.04
    evaluation = dict(rows(warehouse.read("repurchase/evaluation"), "predictor", "auc"))
    assert evaluation == pytest.approx(auc_scores, abs=1e-3)


def test_post_cutoff_data_does_not_leak_into_predictions(spark, messy_dir):
    def train_and_predict(orders, order_history, shipments) -> list[pd.Series]:
        warehouse = Warehouse(spark)
        customers = tables.customers
        items = tables.items
        late_df = late_delivery.train_and_score(
            orders, shipments, items, warehouse, MESSY_CUTOFF
        )
        repurchase_df = repurchase.train_and_score(
            order_history, customers, items, shipments, warehouse, MESSY_CUTOFF
        )
        forecast_df = forecast.forecast_daily_orders(
            order_history, customers, MESSY_CUTOFF
        )
        promise_days.train_and_score(orders, shipments, warehouse, MESSY_CUTOFF)
        delivered_df = promise_days.build_delivery_features(
            tables.orders, tables.shipments
        )
        return [
            table(
                promise_days.score(delivered_df, warehouse), "shipment_id"
            ).predicted_days,
            table(late_df, "shipment_id").late_probability,
            table(repurchase_df, "customer_id").repurchase_probability,
            table(forecast_df, "city", "order_date").forecast_orders,
        ]

    tables = Marketplace.from_parquet(spark, messy_dir)
    cutoff = midnight(MESSY_CUTOFF)
    before_cutoff = col("delivered_at") < cutoff
    masked_cols = {
        name: when(before_cutoff, col(name))
        for name in ("delivered_at", "delivery_status")
    }
    open_orders_df = tables.orders.withColumn("status", lit("Placed"))
    full_data_predictions = train_and_predict(
        tables.orders, tables.orders, tables.shipments
    )
    point_in_time_predictions = train_and_predict(
        open_orders_df,
        open_orders_df.where(col("created_at") < cutoff),
        tables.shipments.withColumns(masked_cols),
    )
    for expected, result in zip(full_data_predictions, point_in_time_predictions):
        assert expected.nunique() > 1 and (expected >= 0).all()
        pd.testing.assert_series_equal(result, expected, atol=1e-4)


def best_kmeans_inertia(points: np.ndarray, n_init: int = 10) -> float:
    """Return the lowest k-means inertia over `n_init` random initialisations."""
    rng, inertias = np.random.default_rng(0), []
    for _ in range(n_init):
        centres = rng.choice(np.unique(points, axis=0), 5, replace=False)
        for _ in range(100):
            distances = ((points[:, None] - centres) ** 2).sum(axis=2)
            centres = (
                pd.DataFrame(points).groupby(distances.argmin(axis=1)).mean().to_numpy()
            )
        inertias.append(distances.min(axis=1).sum())
    return min(inertias)


@parametrize_marketplaces
def test_clusters_have_low_inertia_and_are_ordered_by_mean_gmv(
    spark, data_dir, warehouse
):
    customers = query_duckdb(
        data_dir,
        "SELECT customer_id, max(max(created_at)::DATE) OVER () - max(created_at)::DATE "
        "AS recency, count(*) AS orders, coalesce(sum(gmv), 0) AS gmv "
        "FROM market_orders LEFT JOIN order_gmv USING (order_id) GROUP BY 1 ORDER BY 1",
        "order_gmv",
    )
    result = sorted(rows(clusters.customer_clusters(spark, data_dir, warehouse.path)))
    assert [row[:-1] for row in result] == list(
        customers.itertuples(index=False, name=None)
    )

    labels = np.array([row[-1] for row in result])
    gmv = customers.gmv.astype(float)
    features = np.column_stack(
        [customers.recency, np.log1p(customers.orders), np.log1p(gmv.clip(lower=0))]
    )
    points = (features - features.mean(axis=0)) / features.std(axis=0)
    means = pd.DataFrame(points).groupby(labels).mean()
    distances = ((points[:, None] - means.to_numpy()) ** 2).sum(axis=2)
    assert list(means.index) == [1, 2, 3, 4, 5]
    assert gmv.groupby(labels).mean().is_monotonic_decreasing
    assert (distances.argmin(axis=1) + 1 == labels).mean() >= 0.98
    inertia = distances[np.arange(len(points)), labels - 1].sum()
    assert inertia <= 1.15 * best_kmeans_inertia(points)

    centres = table(warehouse.read("customer_clusters/centres"), "cluster")
    np.testing.assert_allclose(
        centres[["recency", "log_orders", "log_gmv"]], means, atol=0.05
    )
    scaling = table(warehouse.read("customer_clusters/scaling"), "axis")
    assert list(scaling.loc["recency"]) == pytest.approx(
        [features[:, 0].mean(), features[:, 0].std()]
    )


def test_all_clusters_are_used_when_points_share_one_grid_cell(spark):
    points_df = create_small_df(
        spark, [(0.1 + n * 1e-6, 0.0) for n in range(100)], "x double, y double"
    )
    centres = kmeans.fit_centres(points_df, ["x", "y"], 5)
    assert (
        points_df.select(kmeans.nearest_centre(["x", "y"], centres)).distinct().count()
        == 5
    )


def test_forecast_beats_seasonal_naive_baseline(spark, sample_dir, warehouse):
    daily = query_duckdb(
        sample_dir,
        "SELECT city, created_at::DATE - DATE '2024-06-03' AS day, count(*) AS n "
        "FROM order_mart GROUP BY ALL",
        "order_mart",
    ).pivot(index="city", columns="day", values="n")
    daily = (
        daily[daily.loc[:, :-1].sum(axis=1) > 0]
        .reindex(columns=range(-7, 28))
        .fillna(0)
    )
    actual = daily.loc[:, 0:].to_numpy()
    naive_forecast = np.tile(daily.loc[:, :-1], 4)

    forecast_df = forecast.daily_orders_forecast(spark, sample_dir, warehouse.path)
    result = table(forecast_df, "city", "order_date")
    assert result.actual_orders.tolist() == actual.ravel().tolist()
    model_rmse = np.sqrt(((result.forecast_orders - result.actual_orders) ** 2).mean())
    baseline_rmse = np.sqrt(((naive_forecast - actual) ** 2).mean())
    assert (result.forecast_orders >= 0).all() and model_rmse < 0.85 * baseline_rmse
    evaluation = rows(warehouse.read("daily_orders/evaluation"))
    assert_same_rows(
        evaluation, [(actual.size, float(model_rmse), float(baseline_rmse))]
    )


def test_old_orders_still_contribute_to_forecast(shop):
    forecast_df = forecast.forecast_daily_orders(
        shop.orders, shop.customers, day("2026-06-01")
    )
    totals = dict(rows(forecast_df.groupBy("city").sum("forecast_orders")))
    assert set(totals) == {"Alpha", "Beta"} and min(totals.values()) > 0
