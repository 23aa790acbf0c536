"""Models outperform their baselines on holdout periods, without leaking holdout data."""

from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, lit

from tests.awkward import generate_edge_case_tables
from tests.support import (
    run_checks_concurrently,
    append_to_tables,
    collect_rows,
    run_sql,
)
from tillroll import Shop, analyses, models
from tillroll.models.logistic import fit_logistic_regression
from tillroll.plain_sql import get_plain_sql
from tillroll.sources.published import read_published

LINE_ITEMS_SQL = """(
    FROM shop_orders JOIN shop_order_items USING (order_id) WHERE status = 'completed' AND order_date IS NOT NULL
)"""
CUSTOMERS_SQL = f"""
    SELECT customer_id, max(order_date) FILTER (order_date < '2023-07-01') AS last_order,
           bool_or(order_date BETWEEN '2023-07-01' AND '2023-12-31') AS bought_again,
           sum(if(order_date BETWEEN '2023-01-01' AND '2023-06-30', worth, 0))::DOUBLE AS previous_revenue,
           sum(if(order_date BETWEEN '2023-07-01' AND '2023-12-31', worth, 0))::DOUBLE AS actual_revenue
    FROM (SELECT *, quantity * unit_price AS worth FROM {LINE_ITEMS_SQL}) JOIN shop_customers USING (customer_id)
    GROUP BY 1 HAVING last_order IS NOT NULL ORDER BY 1
"""
# Each model's cutoff date, and the columns that must not depend on data from that date onward.
PREDICTIONS = {
    "repeat_purchase_scores": (date(2023, 7, 1), ["customer_id", "repeat_probability"]),
    "customer_value_forecast": (date(2023, 7, 1), ["customer_id", "predicted_revenue"]),
    "product_recommendations": (
        date(2023, 7, 1),
        ["customer_id", "rank", "product_id"],
    ),
    "category_revenue_forecast": (
        date(2023, 10, 1),
        ["category", "day", "forecast_revenue"],
    ),
    "return_risk_scores": (date(2023, 7, 1), ["order_id", "return_probability"]),
}


def with_modified_future_data(shop, model_name):
    cutoff, _ = PREDICTIONS[model_name]
    is_holdout = coalesce(col("order_date") >= cutoff, lit(False))
    if model_name == "return_risk_scores":
        return shop.with_tables(
            shop_returns=shop.returns.join(
                shop.orders.where(is_holdout), "order_id", "left_anti"
            )
        )
    return shop.with_tables(shop_orders=shop.orders.where(~is_holdout))


@pytest.fixture(scope="module")
def folders(data_dir, tmp_path_factory):
    return {
        "sample": data_dir / "sf0.01",
        "awkward": append_to_tables(
            tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=8)
        ),
    }


@pytest.fixture(scope="module")
def fitted(spark, folders, tmp_path_factory):
    """Return a function that looks up sorted scores and the quality table by model name and dataset."""
    output_dir = tmp_path_factory.mktemp("models")

    def fit_model(case):
        name, dataset = case
        source = folders.get(dataset) or with_modified_future_data(
            Shop(spark, folders["sample"]), name
        )
        output = str(output_dir / f"{name}-{dataset}")
        scores = getattr(models, name)(spark, source, output).toArrow().to_pandas()
        quality = read_published(spark, output, "quality").toArrow().to_pandas()
        return scores.sort_values(list(scores.columns[:2]), ignore_index=True), quality

    cases = [(name, dataset) for name in models.__all__ for dataset in folders]
    futures = run_checks_concurrently(
        cases + [(name, "another future") for name in PREDICTIONS], fit_model
    )
    return lambda name, dataset: futures[name, dataset].result()


def roc_area(labels, scores):
    positives = labels.sum()
    u_statistic = scores.rank()[labels].sum() - positives * (positives + 1) / 2
    return u_statistic / (positives * (len(labels) - positives))


def squared_distances(points, centroids):
    return ((points[:, None] - centroids[None]) ** 2).sum(axis=2)


def random_init_kmeans_cost(points, seed):
    distinct_points = np.unique(points, axis=0)
    centroids = np.random.default_rng(seed).choice(distinct_points, 5, replace=False)
    for _ in range(100):
        labels = squared_distances(points, centroids).argmin(axis=1)
        centroids = np.array(
            [points[labels == label].mean(axis=0) for label in np.unique(labels)]
        )
    return squared_distances(points, centroids).min(axis=1).sum()


@pytest.mark.parametrize("name", PREDICTIONS)
def test_predictions_have_no_target_leakage(fitted, name):
    (original, _), (modified, _) = fitted(name, "sample"), fitted(
        name, "another future"
    )
    columns = PREDICTIONS[name][1]
    assert not original.equals(modified)
    pd.testing.assert_frame_equal(original[columns], modified[columns], rtol=1e-9)


@pytest.mark.parametrize("data", ["sample", "awkward"])
def test_return_risk(fitted, folders, data):
    scores, quality = fitted("return_risk_scores", data)
    query = f"""
        SELECT order_id, order_id IN (SELECT order_id FROM shop_returns) AS returned,
               sum(quantity * unit_price)::DOUBLE AS worth
        FROM {LINE_ITEMS_SQL} WHERE order_date >= '2023-07-01' GROUP BY 1 ORDER BY 1
    """
    expected = run_sql(query, folders[data]).to_pandas()
    assert scores.order_id.equals(expected.order_id) and scores.was_returned.equals(
        expected.returned
    )
    assert scores.return_probability.between(0, 1).all()
    auc = roc_area(expected.returned, scores.return_probability)
    baseline = roc_area(expected.returned, expected.worth)
    assert (quality.roc_area[0], quality.roc_area_of_value[0]) == pytest.approx(
        (auc, baseline)
    )
    if data == "sample":
        assert auc >= baseline + 0.05
        assert scores.return_probability.mean() == pytest.approx(
            expected.returned.mean(), abs=0.05
        )


@pytest.mark.parametrize("data", ["sample", "awkward"])
def test_repeat_purchases(fitted, folders, data):
    scores, quality = fitted("repeat_purchase_scores", data)
    expected = run_sql(CUSTOMERS_SQL, folders[data]).to_pandas()
    pd.testing.assert_frame_equal(scores.iloc[:, :3], expected.iloc[:, :3])
    assert scores.repeat_probability.between(0, 1).all()
    brier_score = ((scores.repeat_probability - expected.bought_again) ** 2).mean()
    assert quality.squared_error[0] == pytest.approx(brier_score)
    if data == "sample":
        assert brier_score <= 0.85 * expected.bought_again.var(ddof=0)
        recency_auc = roc_area(expected.bought_again, expected.last_order)
        assert (
            roc_area(expected.bought_again, scores.repeat_probability)
            >= recency_auc - 0.02
        )


@pytest.mark.parametrize("data", ["sample", "awkward"])
def test_customer_value(fitted, folders, data):
    scores, quality = fitted("customer_value_forecast", data)
    expected = run_sql(CUSTOMERS_SQL, folders[data]).to_pandas()
    pd.testing.assert_frame_equal(
        scores.iloc[:, :3],
        expected[["customer_id", "previous_revenue", "actual_revenue"]],
    )
    assert (
        np.isfinite(scores.predicted_revenue).all()
        and (scores.predicted_revenue >= 0).all()
    )
    mae = (scores.predicted_revenue - expected.actual_revenue).abs().mean()
    baseline = (expected.previous_revenue - expected.actual_revenue).abs().mean()
    assert (
        quality.absolute_error[0],
        quality.absolute_error_of_previous[0],
    ) == pytest.approx((mae, baseline))
    if data == "sample":
        assert (
            mae < baseline
            and 0.5
            <= scores.predicted_revenue.sum() / expected.actual_revenue.sum()
            <= 1.5
        )


@pytest.mark.parametrize("data", ["sample", "awkward"])
def test_cluster_cost_is_close_to_best_random_init(fitted, folders, data):
    scores, quality = fitted("customer_clusters", data)
    expected = run_sql(
        f"{get_plain_sql(analyses.rfm_scores)} ORDER BY customer_id", folders[data]
    ).to_pandas()
    pd.testing.assert_frame_equal(scores.iloc[:, :4], expected.iloc[:, :4])

    log_rfm = np.log1p(
        expected[["recency_days", "frequency", "monetary"]].clip(lower=0).to_numpy()
    )
    points = (log_rfm - log_rfm.mean(axis=0)) / log_rfm.std(axis=0)
    labels = scores.cluster.to_numpy() - 1
    centroids = np.array([points[labels == label].mean(axis=0) for label in range(5)])
    distances = squared_distances(points, centroids)
    assert (distances.argmin(axis=1) == labels).mean() >= 0.95
    best_cost = min(random_init_kmeans_cost(points, seed) for seed in range(10))
    assert distances[np.arange(len(points)), labels].sum() <= 1.25 * best_cost

    quality = quality.sort_values("cluster")
    assert list(quality.customers) == list(np.bincount(labels)) and np.allclose(
        np.stack(quality.centre), centroids
    )


@pytest.mark.parametrize("distinct_points", [1, 5, 6])
def test_no_empty_clusters_given_enough_distinct_points(
    spark, tmp_path, distinct_points
):
    keys = range(60)
    shop = append_to_tables(
        tmp_path,
        shop_customers=[(key, "", "", "US", None, "retail") for key in keys],
        shop_orders=[(key, key, "2023-01-01", "completed", "US") for key in keys],
        shop_order_items=[
            (key, key, 1, 30 ** min(key, distinct_points - 1), "1.00") for key in keys
        ],
    )
    clusters = set(
        collect_rows(models.customer_clusters(spark, shop).select("cluster"))
    )
    assert clusters == {(cluster,) for cluster in range(1, min(distinct_points, 5) + 1)}


@pytest.mark.parametrize("data", ["sample", "awkward"])
def test_recommendations(fitted, folders, data):
    scores, quality = fitted("product_recommendations", data)
    query = f"""
        SELECT DISTINCT customer_id, product_id, order_date < '2023-07-01' AS earlier
        FROM {LINE_ITEMS_SQL} JOIN shop_products USING (product_id)
    """
    purchases = run_sql(query, folders[data]).to_pandas()
    history = purchases[purchases.earlier]
    training_products = history.groupby("customer_id").product_id.agg(set)
    holdout_products = (
        purchases[~purchases.earlier].groupby("customer_id").product_id.agg(set)
    )
    buyer_counts = history.product_id.value_counts()
    catalogue = [
        key
        for key, in collect_rows(
            run_sql("SELECT product_id FROM shop_products", folders[data])
        )
    ]
    by_popularity = sorted(catalogue, key=lambda key: (-buyer_counts.get(key, 0), key))

    recs_by_customer = dict(list(scores.groupby("customer_id")))
    assert set(recs_by_customer) <= set(training_products.index)
    baseline_hits = 0
    for customer, products in training_products.items():
        candidates, relevant = [
            key for key in by_popularity if key not in products
        ], holdout_products.get(customer, set())
        recs = recs_by_customer.get(customer, scores[:0])
        assert list(recs["rank"]) == list(range(1, min(10, len(candidates)) + 1))
        assert recs.product_id.is_unique and set(recs.product_id) <= set(candidates)
        assert list(recs.hit) == [key in relevant for key in recs.product_id]
        baseline_hits += len(relevant.intersection(candidates[:10]))
    assert (quality.hits[0], quality.hits_of_most_bought[0]) == (
        scores.hit.sum(),
        baseline_hits,
    )
    if data == "sample":
        assert scores.hit.sum() > baseline_hits


@pytest.mark.parametrize("data", ["sample", "awkward"])
def test_category_forecast(fitted, folders, data):
    scores, quality = fitted("category_revenue_forecast", data)
    query = f"""
        WITH sold AS (SELECT *, quantity * unit_price AS worth FROM {LINE_ITEMS_SQL} JOIN shop_products USING (product_id))
        SELECT category, DATE '2023-10-01' + step::INT AS day,
               sum(if(order_date = DATE '2023-10-01' + step::INT, worth, 0))::DOUBLE AS actual_revenue,
               sum(if(order_date = DATE '2023-09-24' + step::INT % 7, worth, 0))::DOUBLE AS last_week
        FROM sold, range(28) steps (step)
        GROUP BY 1, 2 HAVING min(order_date) < '2023-10-01' ORDER BY 1, 2
    """
    expected = run_sql(query, folders[data]).to_pandas()
    pd.testing.assert_frame_equal(scores.iloc[:, :3], expected.iloc[:, :3])
    assert (
        np.isfinite(scores.forecast_revenue).all()
        and (scores.forecast_revenue >= 0).all()
    )
    error = (scores.forecast_revenue - expected.actual_revenue).abs().sum()
    baseline = (expected.last_week - expected.actual_revenue).abs().sum()
    assert (
        quality.absolute_error[0],
        quality.absolute_error_of_last_week[0],
    ) == pytest.approx((error, baseline))
    if data == "sample":
        assert error < baseline


def create_shop_from_sales(folder, sales):
    """Write shop tables with one completed order per ``(customer, day, product, quantity)`` tuple."""
    return append_to_tables(
        folder,
        shop_customers=[
            (key, "", "", "US", None, "retail") for key in {sale[0] for sale in sales}
        ],
        shop_products=[
            (key, "", "Books", "1.00", "0.50") for key in {sale[2] for sale in sales}
        ],
        shop_orders=[
            (key, customer, day, "completed", "US")
            for key, (customer, day, _, _) in enumerate(sales)
        ],
        shop_order_items=[
            (key, key, product, quantity, "1.00")
            for key, (_, _, product, quantity) in enumerate(sales)
        ],
    )


def test_recommendations_use_all_neighbours_and_ignore_buyers_of_every_product(
    spark, tmp_path
):
    """Customer 0 bought product 0 and the first ten of its fourteen neighbours. Products 100+ are more popular."""
    day = date(2023, 1, 1)
    purchases = [(0, product) for product in range(11)] + [
        (buyer, product) for buyer in range(1, 6) for product in range(15)
    ]
    purchases += [
        (100 * product + buyer, product)
        for product in range(100, 200)
        for buyer in range(8)
    ]
    purchases += [
        (buyer, product)
        for buyer in (-1, -2, -3)
        for product in (*range(15), *range(100, 200))
    ]
    recs_df = models.product_recommendations(
        spark,
        create_shop_from_sales(
            tmp_path, [(buyer, day, product, 1) for buyer, product in purchases]
        ),
    )
    ranked_df = (
        recs_df.where("customer_id IN (0, 19900)")
        .orderBy("customer_id", "rank")
        .select("product_id")
    )
    assert [key for key, in collect_rows(ranked_df)] == [
        11,
        12,
        13,
        14,
        *range(100, 106),
        *range(100, 110),
    ]


def test_unrelated_customers_do_not_remove_product_association(spark, tmp_path):
    """Products 0 and 1 share only three buyers. Forty other customers each buy half of products 100-119."""
    day = date(2023, 1, 1)
    purchases = [(0, 0)] + [
        (buyer, product) for buyer in (1, 2, 3) for product in (0, 1)
    ]
    purchases += [
        (buyer, product)
        for buyer in range(10, 50)
        for product in range(100 + buyer % 2, 120, 2)
    ]
    purchases += [(buyer, 100) for buyer in range(50, 150)]
    recs_df = models.product_recommendations(
        spark,
        create_shop_from_sales(
            tmp_path, [(buyer, day, product, 1) for buyer, product in purchases]
        ),
    )
    assert collect_rows(
        recs_df.where("customer_id = 0 AND rank <= 2")
        .orderBy("rank")
        .select("product_id")
    ) == [(100,), (1,)]


@pytest.mark.parametrize("positives", [0, 1, 9])
def test_logistic_regression_fits_when_both_classes_are_present(spark, positives):
    training_df = spark.range(5_000).withColumn("x", col("id") / 5_000)
    model = fit_logistic_regression(
        training_df,
        (col("id") % 100 == 0) & (col("id") >= 5_000 - 100 * positives),
        [col("x")],
    )
    [(min_prob, max_prob, *_, is_fitted)] = collect_rows(
        model.described(
            training_df.agg(F.min(model.probability), F.max(model.probability))
        )
    )
    assert 0 <= min_prob <= max_prob <= 1 and is_fitted == (min_prob < max_prob) == (
        positives > 0
    )


def test_training_uses_all_historical_horizons(spark, tmp_path, output):
    orders = [
        (1, date(2020, 1, 1)),
        (1, date(2020, 7, 1)),
        (2, date(2022, 12, 31)),
        (3, date(2023, 1, 1)),
    ]
    models.repeat_purchase_scores(
        spark,
        create_shop_from_sales(tmp_path / "shop", [(*order, 1, 1) for order in orders]),
        output,
    )
    quality_df = read_published(spark, output, "quality")
    assert collect_rows(
        quality_df.select("training_examples", "training_positives", "fitted")
    ) == [(7, 1, True)]


def test_seasonal_weight_increases_smoothly_with_history(spark, tmp_path):
    """Daily revenue is 100, rising to 900 in the four weeks matching the forecast period in earlier years."""

    def get_mean_daily_forecast(history_days):
        lags = range(1, history_days + 1)
        sales = [
            (1, date(2023, 10, 1) - timedelta(lag), 1, 900 if -lag % 364 < 28 else 100)
            for lag in lags
        ]
        forecast_df = models.category_revenue_forecast(
            spark, create_shop_from_sales(tmp_path / str(history_days), sales)
        )
        return forecast_df.agg(avg("forecast_revenue")).first()[0]

    futures = run_checks_concurrently(
        [7 * weeks for weeks in (40, 60, 77, 79, 200)], get_mean_daily_forecast
    )
    mean_40w, mean_60w, mean_77w, mean_79w, mean_200w = (
        future.result() for future in futures.values()
    )
    assert (
        mean_40w == pytest.approx(100, abs=0.01)
        and mean_40w
        < mean_60w
        < mean_77w
        < mean_79w
        < 1.05 * mean_77w
        < mean_200w
        < 900
    )
