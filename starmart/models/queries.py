"""Entry points that train and apply each model on a folder of raw tables."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from starmart.models import (
    anomalies,
    categories,
    delivery,
    forecast,
    recommendations,
    segments,
)
from starmart.plans import tables
from starmart.plans.marketplace import Marketplace
from starmart.reports.buyers import compute_buyer_measures
from starmart.sources.folders import create_scratch_store
from starmart.sources.scratch import new_scratch_path

# Training cutoffs for backtesting, so that predictions can be compared with actuals.
DELIVERY_CUTOFF = datetime(2018, 7, 1)
FORECAST_CUTOFF = date(2018, 12, 3)


def predict_late_delivery(
    spark: SparkSession, data_dir: str, cutoff: datetime = DELIVERY_CUTOFF
) -> DataFrame:
    """Predict the probability of late delivery, as of purchase time, for orders placed on or after ``cutoff``."""
    orders = delivery.get_delivered_orders(Marketplace.from_folder(spark, data_dir))
    return delivery.predict_late_delivery(
        orders, cutoff, new_scratch_path(spark, "model")
    )


def predict_delivery_days(
    spark: SparkSession, data_dir: str, cutoff: datetime = DELIVERY_CUTOFF
) -> DataFrame:
    """Return predicted (as of purchase time) and actual delivery days for orders placed on or after ``cutoff``."""
    orders = delivery.get_delivered_orders(Marketplace.from_folder(spark, data_dir))
    return delivery.predict_delivery_days(
        orders, cutoff, new_scratch_path(spark, "model")
    )


def impute_product_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a category for every product from its weight and size."""
    market = Marketplace.from_folder(spark, data_dir)
    return categories.suggest_categories(
        market.products, market.table(tables.RAW_PRODUCTS.name)
    )


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group buyers into five segments by recency, frequency and monetary value (RFM)."""
    buyers = compute_buyer_measures(Marketplace.from_folder(spark, data_dir).purchases)
    return segments.segment_buyers(buyers, create_scratch_store(spark, "model"))


def forecast_daily_orders(
    spark: SparkSession, data_dir: str, last_day: date = FORECAST_CUTOFF
) -> DataFrame:
    """Return four weeks of forecast and actual daily orders for each customer state."""
    return forecast.forecast_daily_orders(
        Marketplace.from_folder(spark, data_dir).placed_orders, last_day
    )


def recommend_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten products to each buyer, excluding those already purchased."""
    return recommendations.recommend(
        recommendations.build_purchase_history(Marketplace.from_folder(spark, data_dir))
    )


def score_unusual_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all orders by descending anomaly score and report each order's top contributing feature."""
    market = Marketplace.from_folder(spark, data_dir)
    features = anomalies.build_order_features(
        market.order_headers, market.items_clean, market.payments_clean
    )
    return anomalies.rank_anomalies(features, "order_id")
