"""Tests that evaluate the models on held-out data."""

from collections import Counter, defaultdict
from datetime import date, datetime, timedelta
from itertools import permutations

import numpy as np
import pytest
from pyspark.sql import functions as F

from starmart.models import anomalies, delivery, forecast, queries, recommendations
from starmart.models.categories import suggest_categories
from starmart.plans import tables
from starmart.plans.marketplace import Marketplace
from starmart.sources.scratch import materialize
from tests.compare import assert_same_rows, collect_sorted_rows


def test_late_orders_get_higher_late_probability(spark, sample_dir):
    scored = queries.predict_late_delivery(spark, sample_dir).toPandas()
    late, on_time = (
        scored.late_probability[scored.is_late == flag].to_numpy()
        for flag in (True, False)
    )
    assert scored.late_probability.between(0, 1).all()
    assert (late[:, None] > on_time).mean() > 0.8


def test_delivery_days_model_beats_median_baseline(spark, sample_dir):
    orders = (
        delivery.get_delivered_orders(Marketplace.from_folder(spark, sample_dir))
        .where("actual_days >= 0")
        .toPandas()
    )
    is_train = orders[tables.PURCHASED] < queries.DELIVERY_CUTOFF
    scored = queries.predict_delivery_days(spark, sample_dir).toPandas()
    assert sorted(scored.order_id) == sorted(orders.order_id[~is_train])
    baseline_mae = (
        (scored.actual_days - orders.actual_days[is_train].median()).abs().mean()
    )
    assert (
        scored.actual_days - scored.predicted_days
    ).abs().mean() < 0.75 * baseline_mae


def test_late_delivery_model_has_no_label_leakage(spark, awkward_dir, tmp_path):
    orders = materialize(
        delivery.get_delivered_orders(Marketplace.from_folder(spark, awkward_dir))
    )
    cutoff = datetime(2017, 11, 1)
    is_holdout = F.col(tables.PURCHASED) >= "2017-11-01"
    altered = orders.withColumns(
        {
            "actual_days": F.when(is_holdout, 99.0).otherwise(F.col("actual_days")),
            "is_late": F.col("is_late") != is_holdout,
        }
    )
    predictions = [
        collect_sorted_rows(
            delivery.predict_late_delivery(df, cutoff, str(tmp_path / name)),
            "order_id",
            "late_probability",
        )
        for name, df in [("true", orders), ("altered", altered)]
    ]
    assert predictions[0]
    assert_same_rows(*predictions)


def test_delivery_models_predict_without_training_data(spark, awkward_dir):
    for query in (queries.predict_late_delivery, queries.predict_delivery_days):
        predictions = [
            row[-1] for row in query(spark, awkward_dir, datetime(2000, 1, 1)).collect()
        ]
        assert predictions and all(0 <= value <= 1 for value in predictions)


def test_imputation_recovers_most_known_categories(spark, sample_dir):
    products = queries.impute_product_category(spark, sample_dir).toPandas()
    labeled = products.dropna(subset="known_category")
    assert set(products.predicted_category) <= set(labeled.known_category)
    assert (labeled.predicted_category == labeled.known_category).mean() > 0.6


def test_category_prediction_excludes_own_label(spark):
    rows = [
        ("p1", "lamps", 1, 10, 1, 1, 1),
        ("p2", "sofas", 9, 9000, 200, 90, 90),
        ("p3", None, *[None] * 5),
    ]

    def predict_categories(product_rows):
        raw_df = spark.createDataFrame(product_rows, tables.RAW_PRODUCTS.schema)
        return [
            row[-1]
            for row in collect_sorted_rows(
                suggest_categories(Marketplace(lambda name: raw_df).products, raw_df)
            )
        ]

    assert predict_categories(rows) in (
        ["Sofas", "Lamps", "Lamps"],
        ["Sofas", "Lamps", "Sofas"],
    )
    unlabeled = [(f"p{number}", " ", 0, 0, 0, 0, 0) for number in range(3, 9)]
    assert predict_categories([rows[0], *unlabeled]) == [None] + ["Lamps"] * 6


def test_category_prediction_supports_thousands_of_rare_categories(spark):
    category = F.col("id") % 5832
    digits = [F.floor(category / 6**axis) % 6 for axis in range(5)]
    measures = [
        F.pow(10.0, digit).cast("int").alias(name)
        for digit, name in zip(digits, tables.PRODUCT_MEASURES)
    ]
    id_and_label = [
        F.col("id").cast("string").alias("product_id"),
        category.cast("string").alias("product_category_name"),
    ]
    raw_df = spark.range(5832 * 5).select(*id_and_label, *measures)
    correct_df = suggest_categories(raw_df, raw_df).where(
        "known_category = predicted_category"
    )
    assert correct_df.select("known_category").distinct().count() > 5700


def test_segments_have_low_within_cluster_variance(spark, sample_dir):
    buyers = queries.customer_segments(spark, sample_dir).toPandas()
    features = np.log1p(
        buyers[["recency_days", "order_count", "total_spent"]]
        .astype(float)
        .clip(lower=0)
    )
    features = (features - features.mean()) / features.std(ddof=0)
    centroids = features.groupby(buyers.segment).mean()
    distances = ((features.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assert list(centroids.index) == [1, 2, 3, 4, 5]
    assert (distances.argmin(axis=1) + 1 == buyers.segment).mean() > 0.97
    assert (
        distances[buyers.index, buyers.segment - 1].sum()
        < 0.35 * (features**2).to_numpy().sum()
    )


def test_forecast_follows_trend_and_weekly_seasonality_despite_outlier(spark):
    def baseline_volume(offset):
        return (20 + offset // 7) * (1 if offset % 7 > 4 else 2)

    monday = datetime(2018, 1, 1)
    volumes = [
        (
            "VU",
            monday + timedelta(offset),
            900 if offset == 130 else baseline_volume(offset),
        )
        for offset in range(168)
    ]
    volumes += [("quiet", monday, 1), ("new", monday + timedelta(150), 1)]
    orders = spark.createDataFrame(
        volumes, f"customer_state string, {tables.PURCHASED} timestamp_ntz, n int"
    )
    orders = orders.withColumn("n", F.explode(F.sequence(F.lit(1), "n")))
    forecasts = collect_sorted_rows(
        forecast.forecast_daily_orders(orders, date(2018, 1, 1) + timedelta(139))
    )
    assert Counter(row[0] for row in forecasts) == {"VU": 28, "quiet": 28}
    assert all(
        predicted == pytest.approx(actual, rel=0.05, abs=0.1)
        for *_, actual, predicted in forecasts
    )


def test_forecast_gives_old_orders_a_small_nonzero_weight(spark):
    rows = [("VU", datetime(2015, 1, 1) + timedelta(offset)) for offset in range(500)]
    orders = spark.createDataFrame(
        rows, f"customer_state string, {tables.PURCHASED} timestamp_ntz"
    )
    old_orders = orders.where(F.col(tables.PURCHASED) < "2015-03-01")

    def get_mean_forecast(orders_df):
        return (
            forecast.forecast_daily_orders(orders_df, rows[-1][1].date())
            .agg(F.avg("predicted_orders"))
            .first()[0]
        )

    assert 0.8 < get_mean_forecast(
        orders.union(old_orders)
    ) < 0.99 and get_mean_forecast(orders) == pytest.approx(1)


def test_forecast_beats_historical_mean_baseline(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    cutoff = queries.FORECAST_CUTOFF
    orders = collect_sorted_rows(
        Marketplace.from_folder(spark, data_dir).placed_orders,
        tables.PURCHASED,
        "customer_state",
    )
    train_counts = Counter(
        state for purchased, state in orders if purchased.date() <= cutoff
    )
    train_days = (cutoff - orders[0][0].date()).days + 1
    forecasts = queries.forecast_daily_orders(spark, data_dir).collect()
    squared_error = sum(
        (row.actual_orders - row.predicted_orders) ** 2 for row in forecasts
    )
    assert len(forecasts) == 28 * len(train_counts)
    assert squared_error < 0.7 * sum(
        (row.actual_orders - train_counts[row.customer_state] / train_days) ** 2
        for row in forecasts
    )


def test_recommendations_match_brute_force_scoring(spark, data_root):
    purchases = recommendations.build_purchase_history(
        Marketplace.from_folder(spark, str(data_root / "sf0.001"))
    )
    products_by_buyer = defaultdict(set)
    products_by_order = defaultdict(set)
    categories = {}
    for buyer, order, product, category, _ in purchases.collect():
        products_by_buyer[buyer].add(product)
        products_by_order[order].add(product)
        categories[product] = category
    buyer_counts = Counter(
        product for products in products_by_buyer.values() for product in products
    )
    category_counts = Counter(
        categories[product] for product in buyer_counts.elements()
    )
    order_counts = Counter(
        product for products in products_by_order.values() for product in products
    )
    pair_counts = Counter(
        pair
        for products in products_by_order.values()
        for pair in permutations(products, 2)
    )

    def score(owned, product):
        category = categories[product]
        prior = recommendations.PRIOR_PURCHASES
        affinity = (
            sum(categories[item] == category for item in owned)
            / category_counts[category]
            + prior / buyer_counts.total()
        )
        confidences = [
            pair_counts[item, product] / order_counts[item]
            for item in owned
            if pair_counts[item, product] > 1
        ]
        co_purchase_score = sum(
            confidence
            for confidence in confidences
            if confidence >= recommendations.MIN_CONFIDENCE
        )
        return (
            affinity * buyer_counts[product] / (len(owned) + prior)
            + recommendations.CO_PURCHASE_WEIGHT * co_purchase_score
        )

    scores_by_buyer = defaultdict(list)
    for buyer, _, product, actual in collect_sorted_rows(
        recommendations.recommend(purchases)
    ):
        assert product not in products_by_buyer[buyer] and actual == pytest.approx(
            score(products_by_buyer[buyer], product)
        )
        scores_by_buyer[buyer].append(actual)
    for buyer, owned in products_by_buyer.items():
        expected = sorted(
            (score(owned, product) for product in set(buyer_counts) - owned),
            reverse=True,
        )
        assert scores_by_buyer[buyer] == pytest.approx(expected[:10])


def test_identical_large_orders_do_not_cause_pair_explosion(spark):
    orders = spark.createDataFrame(
        [("o1", "b1", 50_000), ("o2", "b2", 50_000), ("o3", "b3", 1)]
    )
    purchases = orders.select(
        "_1", "_2", F.explode(F.sequence(F.lit(1), "_3")), F.lit("Toys")
    )
    result = recommendations.recommend(
        purchases.toDF("order_id", recommendations.BUYER_KEY, "product_id", "category"),
        3,
    )
    assert collect_sorted_rows(result.drop("score")) == [
        ("b3", 1, 2),
        ("b3", 2, 3),
        ("b3", 3, 4),
    ]


def test_recommendations_beat_best_seller_baseline(spark, data_root):
    purchases = materialize(
        recommendations.build_purchase_history(
            Marketplace.from_folder(spark, str(data_root / "sf0.1"))
        )
    )
    is_train = F.col(tables.PURCHASED) < "2018-07-01"
    key_columns = (recommendations.BUYER_KEY, "product_id")
    train, holdout = (
        set(collect_sorted_rows(purchases.where(condition), *key_columns))
        for condition in (is_train, ~is_train)
    )
    ranking = [
        product
        for product, _ in Counter(product for _, product in sorted(train)).most_common(
            100
        )
    ]
    candidates = (
        [(buyer, product) for product in ranking if (buyer, product) not in train]
        for buyer in dict(train)
    )
    best_sellers = {pair for pairs in candidates for pair in pairs[:10]}
    recommended = set(
        collect_sorted_rows(
            recommendations.recommend(purchases.where(is_train)), *key_columns
        )
    )
    assert len(recommended & holdout) > 1.1 * len(best_sellers & holdout)


def test_injected_anomalies_rank_near_the_top(spark, sample_dir):
    market = Marketplace.from_folder(spark, sample_dir)
    features = anomalies.build_order_features(
        market.order_headers, market.items_clean, market.payments_clean
    )
    medians = features.agg(
        *(F.median(name).alias(name) for name in features.columns[1:])
    )
    outliers = {
        "item_value": 9e6,
        "payments": 500,
        "overpayment": -8e4,
        "hours_to_ship": -9e3,
    }
    injected_orders = [
        medians.withColumns({"order_id": F.lit(name), name: F.lit(value)})
        for name, value in outliers.items()
    ]
    for order in injected_orders:
        features = features.unionByName(order)
    ranked = (
        anomalies.rank_anomalies(features, "order_id").toPandas().set_index("order_id")
    )
    assert sorted(ranked.position) == list(range(1, len(ranked) + 1))
    assert list(ranked.main_reason[list(outliers)]) == list(outliers)
    assert ranked.position[list(outliers)].max() < 0.02 * len(ranked)


@pytest.mark.parametrize(
    "query",
    [
        queries.impute_product_category,
        queries.customer_segments,
        queries.forecast_daily_orders,
        queries.recommend_products,
        queries.score_unusual_orders,
    ],
)
def test_models_handle_edge_cases_and_empty_tables(
    spark, awkward_dir, empty_dir, query
):
    assert query(spark, awkward_dir).collect()
    assert query(spark, empty_dir).collect() == []
