"""Data quality checks over a directory of raw tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators import profiling, sketches
from starmart.operators.columns import union_all
from starmart.operators.dimensions import resolve_date_keys
from starmart.plans import tables
from starmart.plans.dimensions import CUSTOMER, MERCHANT, PRODUCT
from starmart.plans.marketplace import Marketplace
from starmart.plans.queries import dim_date
from starmart.plans.star import build_star
from starmart.quality import audits
from starmart.schema import ForeignKey
from starmart.sources.scratch import materialize

SOURCE_FOREIGN_KEYS = [
    ForeignKey(child.name, key, parent.name, key)
    for child, key, parent in [
        (tables.RAW_ORDERS, "customer_id", tables.RAW_CUSTOMERS),
        (tables.RAW_ITEMS, "product_id", tables.RAW_PRODUCTS),
        (tables.RAW_ITEMS, "seller_id", tables.RAW_SELLERS),
        (tables.RAW_ITEMS, "order_id", tables.RAW_ORDERS),
        (tables.RAW_PAYMENTS, "order_id", tables.RAW_ORDERS),
        (tables.RAW_REVIEWS, "order_id", tables.RAW_ORDERS),
    ]
]

TIME_COLUMNS = {
    tables.RAW_ORDERS.name: tables.ORDER_TIME_COLUMNS,
    tables.RAW_ITEMS.name: [tables.SHIPPING_LIMIT],
}

FREQUENT_KEY_SHARE = 0.005


def profile_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the size, column types and missing values of all nine sources."""
    sources = Marketplace.from_folder(spark, data_dir).sources(tables.ALL_SOURCES)
    return profiling.describe_tables(sources, profiling.profile_columns)


def profile_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the exact duplicate rows that cleaning removes from each source."""
    sources = Marketplace.from_folder(spark, data_dir).sources(tables.WAREHOUSE_SOURCES)
    return profiling.describe_tables(sources, profiling.profile_repeats)


def approx_column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cardinality of each warehouse source column, to identify candidate keys cheaply."""
    sources = Marketplace.from_folder(spark, data_dir).sources(tables.WAREHOUSE_SOURCES)
    return profiling.describe_tables(sources, sketches.estimate_cardinalities)


def frequent_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the orders, products and sellers that account for at least 0.5% of item rows."""
    items = Marketplace.from_folder(spark, data_dir).table(tables.RAW_ITEMS.name)
    frequent_values = sketches.find_frequent_values(
        items, ["order_id", "product_id", "seller_id"], FREQUENT_KEY_SHARE
    )
    return frequent_values.withColumnRenamed("row_count", "approx_rows")


def normalize_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each city spelling in the geolocation data under every text normalisation mode."""
    geolocation = Marketplace.from_folder(spark, data_dir).table(
        tables.RAW_GEOLOCATION.name
    )
    return profiling.profile_text_variants(geolocation, "geolocation_city")


def timestamp_parse_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values in each timestamp column that parse to null, and report the range of the valid ones."""
    marketplace = Marketplace.from_folder(spark, data_dir)
    return union_all(
        profiling.audit_timestamps(marketplace.table(name), columns)
        for name, columns in TIME_COLUMNS.items()
    )


def recover_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's timestamps that fail strict parsing, with the value that ISO parsing would recover, if any."""
    marketplace = Marketplace.from_folder(spark, data_dir)
    return union_all(
        profiling.recover_timestamps(marketplace.table(name), "order_id", columns)
        for name, columns in TIME_COLUMNS.items()
    )


def resolve_review_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each review's creation and answer date keys in the existing date dimension, and count unmatched dates."""
    reviews = (
        Marketplace.from_folder(spark, data_dir)
        .table(tables.RAW_REVIEWS.name)
        .distinct()
    )
    date_keys = dict(
        zip(["creation_date_key", "answer_date_key"], tables.REVIEW_TIME_COLUMNS)
    )
    unmatched_count = sum(
        (F.col(timestamp_column).isNotNull() & F.col(key).isNull()).cast("int")
        for key, timestamp_column in date_keys.items()
    )
    resolved = resolve_date_keys(
        reviews,
        materialize(dim_date(spark, data_dir).select("full_date", "date_key")),
        date_keys,
    )
    return resolved.select(
        "review_id",
        "order_id",
        "review_score",
        *date_keys,
        unmatched_count.alias("missed_days")
    )


def dimension_conflicts_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers, merchants and products with conflicting rows, which their dimensions silently deduplicate."""
    marketplace = Marketplace.from_folder(spark, data_dir)
    conflicts = {
        tables.DIM_CUSTOMER.name: CUSTOMER.conflicts(marketplace.customers_clean),
        tables.DIM_MERCHANT.name: MERCHANT.conflicts(marketplace.merchants_clean),
        tables.DIM_PRODUCT.name: PRODUCT.conflicts(marketplace.products_clean),
    }
    return profiling.describe_tables(conflicts, lambda df: df)


def unresolved_keys_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the IDs that resolve to null keys in the item fact, with the cause and the unattributed revenue."""
    marketplace = Marketplace.from_folder(spark, data_dir)
    dimensions = {
        "customer_id": marketplace.customers,
        "merchant_id": marketplace.merchants,
        "product_id": marketplace.products,
    }
    return audits.find_unresolved_ids(marketplace.units, dimensions)


def dropped_orders_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report source orders that are missing from the warehouse, with the reason and the excluded amounts."""
    marketplace = Marketplace.from_folder(spark, data_dir)
    return marketplace.per_order(
        lambda subset: audits.find_dropped_orders(
            subset.orders, subset.items, subset.payments
        )
    )


def join_fanout_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report orders whose totals are inflated by fan-out in the transaction join, and by how much."""
    return audits.audit_join_fanout(Marketplace.from_folder(spark, data_dir).orders)


def payment_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each order's charges against its payments."""
    marketplace = Marketplace.from_folder(spark, data_dir)
    return audits.reconcile_payments(
        marketplace.items_clean, marketplace.payments_clean
    )


def order_timeline_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report order milestones whose timestamps are out of sequence."""
    return audits.find_out_of_sequence_milestones(
        Marketplace.from_folder(spark, data_dir).order_headers
    )
