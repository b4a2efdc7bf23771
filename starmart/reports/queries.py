"""Entry points that build the business reports from a directory of raw tables."""

from pyspark.sql import DataFrame, SparkSession

from starmart.plans import tables
from starmart.plans.dimensions import build_payment_label_lookup
from starmart.plans.marketplace import Marketplace
from starmart.plans.staging import filter_valid_payments
from starmart.reports import buyers, cross_selling, logistics, sales, settlement
from starmart.sources.folders import create_scratch_store


def revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders, buyers and revenue by month, quarter, year and customer state, with all subtotals."""
    return sales.revenue_rollup(Marketplace.from_folder(spark, data_dir).purchases)


def category_monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly revenue and growth for each product category, with its English name."""
    marketplace = Marketplace.from_folder(spark, data_dir)
    return sales.category_monthly_revenue(
        marketplace.units,
        marketplace.products,
        marketplace.table(tables.RAW_CATEGORIES.name),
    )


def top_products_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products by revenue for each category and year."""
    marketplace = Marketplace.from_folder(spark, data_dir)
    return sales.top_products_per_category(marketplace.units, marketplace.products)


def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank products by revenue and assign ABC classes."""
    marketplace = Marketplace.from_folder(spark, data_dir)
    return sales.product_abc_classes(marketplace.units, marketplace.products)


def merchant_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each merchant's order count, product count, revenue, cancellations and late shipments."""
    marketplace = Marketplace.from_folder(spark, data_dir)
    return sales.merchant_scorecard(
        marketplace.units, marketplace.merchants, marketplace.products
    )


def merchant_rolling_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each merchant's daily revenue with trailing 7-day, trailing 30-day and cumulative totals."""
    marketplace = Marketplace.from_folder(spark, data_dir)
    return sales.merchant_rolling_revenue(marketplace.units, marketplace.merchants)


def payment_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each payment type's share of monthly payment value."""
    marketplace = Marketplace.from_folder(spark, data_dir)
    return sales.payment_mix(
        marketplace.payments,
        build_payment_label_lookup(filter_valid_payments(marketplace.payments_clean)),
    )


def allocate_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate each order's payments to its merchants by payment type, exact to the cent."""
    return Marketplace.from_folder(spark, data_dir).per_order(
        lambda order_tables: settlement.allocate_payments(*order_tables)
    )


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate median and upper quantiles of unit prices for each product category."""
    marketplace = Marketplace.from_folder(spark, data_dir)
    return sales.price_quantiles(marketplace.items_clean, marketplace.products)


def customer_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each buyer's recency, frequency and monetary value (RFM) from 1 to 5, across all their accounts."""
    return buyers.compute_rfm_scores(
        buyers.compute_buyer_measures(
            Marketplace.from_folder(spark, data_dir).purchases
        )
    )


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly retention and spend for each first-purchase-month cohort."""
    return buyers.cohort_retention(Marketplace.from_folder(spark, data_dir).purchases)


def approx_distinct_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct buyers by period and state by merging stored monthly HLL sketches."""
    sketches = buyers.build_monthly_buyer_sketches(
        Marketplace.from_folder(spark, data_dir).placed_orders
    )
    return buyers.estimate_buyers(
        create_scratch_store(spark, "summaries").replace("monthly_buyers", sketches)
    )


def customer_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve customer accounts into identity groups, linked transitively by shared buyer IDs."""
    return buyers.resolve_identity_groups(
        Marketplace.from_folder(spark, data_dir).table(tables.RAW_CUSTOMERS.name)
    )


def delivery_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return delivery times and late order counts by purchase month and customer state."""
    return logistics.delivery_performance(
        Marketplace.from_folder(spark, data_dir).placed_orders
    )


def open_order_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and payment value of orders awaiting delivery at the end of each day."""
    return logistics.open_order_backlog(Marketplace.from_folder(spark, data_dir).orders)


def review_scores_by_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return review score statistics by delivery delay in days."""
    marketplace = Marketplace.from_folder(spark, data_dir)
    return logistics.review_scores_by_delay(
        marketplace.table(tables.RAW_REVIEWS.name), marketplace.orders
    )


def zip_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive one coordinate pair, city and state per zip prefix from noisy geolocation records."""
    geolocation = Marketplace.from_folder(spark, data_dir).table(
        tables.RAW_GEOLOCATION.name
    )
    return logistics.zip_locations(logistics.clean_geolocation(geolocation))


def freight_by_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return freight cost and shipping distance by merchant state and customer state."""
    marketplace = Marketplace.from_folder(spark, data_dir)
    zip_coordinates = logistics.compute_zip_coordinates(
        logistics.clean_geolocation(marketplace.table(tables.RAW_GEOLOCATION.name))
    )
    return logistics.freight_by_route(
        marketplace.items_clean,
        marketplace.order_headers,
        marketplace.customers,
        marketplace.merchants,
        zip_coordinates,
    )


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return frequently co-purchased product pairs with their lift."""
    return cross_selling.products_bought_together(
        Marketplace.from_folder(spark, data_dir).table(tables.RAW_ITEMS.name)
    )


def product_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's PageRank in the co-purchase graph."""
    return cross_selling.product_rank(
        Marketplace.from_folder(spark, data_dir).table(tables.RAW_ITEMS.name)
    )


def frequent_category_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return category itemsets of any size that frequently occur in the same order."""
    marketplace = Marketplace.from_folder(spark, data_dir)
    return cross_selling.frequent_category_sets(
        marketplace.table(tables.RAW_ITEMS.name), marketplace.products
    )
