"""Transform raw sources into staging tables.

Each cleaning function deduplicates on all raw columns before dropping any. This preserves rows that differ only in
their sequence number within the order, such as two units of one product or two equal-value vouchers. The cleaning
functions also accept streaming DataFrames.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.text import strip_text
from starmart.operators.columns import (
    all_not_null,
    normalize_columns,
    parse_timestamps,
    require_columns,
)
from starmart.operators.joins import join_details
from starmart.plans import tables
from starmart.plans.tables import DELIVERED, ORDER_TIME_COLUMNS, SHIPPED, SHIPPING_LIMIT
from starmart.schema import TableSpec

DEFAULT_COUNTRY = "Brazil"
UNKNOWN = "unknown"

# The order status of a cancelled order, as the source spells it.
CANCELED = "canceled"

# Required columns for each source, using warehouse column names. Extra columns are allowed.
REQUIRED_COLUMNS = {
    tables.RAW_CUSTOMERS.name: [*tables.RAW_CUSTOMERS.columns],
    tables.RAW_SELLERS.name: [*tables.MERCHANT_RENAMES.values()],
    tables.RAW_PRODUCTS.name: [*tables.PRODUCTS_CLEAN.columns],
    tables.RAW_ORDERS.name: [*tables.ORDERS_CLEAN.columns],
    tables.RAW_ITEMS.name: [*tables.ITEMS_CLEAN.columns],
    tables.RAW_PAYMENTS.name: [*tables.PAYMENTS_CLEAN.columns],
}

# Item and payment columns included in a transaction, and the subsets that must not be null.
ITEM_DETAIL_COLUMNS = ("merchant_id", "price", "product_id", SHIPPING_LIMIT)
ITEM_NOT_NULL_COLUMNS = ("merchant_id", "product_id", "price")
PAYMENT_DETAIL_COLUMNS = ("payment_type", "payment_value")
PAYMENT_NOT_NULL_COLUMNS = ("payment_value",)


def normalize_source_columns(raw_df: DataFrame) -> DataFrame:
    """Normalise a source's column names and rename seller columns to their merchant equivalents."""
    return normalize_columns(raw_df, tables.MERCHANT_RENAMES)


def validate_source(raw_df: DataFrame, spec: TableSpec) -> DataFrame:
    """Return the source with warehouse column names, or raise an error listing all missing required columns."""
    return require_columns(
        normalize_source_columns(raw_df), REQUIRED_COLUMNS[spec.name], spec.name
    )


def deduplicate_source(raw_df: DataFrame, spec: TableSpec) -> DataFrame:
    """Validate a source and remove exact duplicates, keeping all columns."""
    return validate_source(raw_df, spec).distinct()


def clean_customers(
    raw_df: DataFrame, country: str = DEFAULT_COUNTRY, numeric_zip: bool = False
) -> DataFrame:
    """Deduplicate customers, trim the zip prefix and add the country. ``numeric_zip`` drops leading zeros."""
    df = _with_address(
        deduplicate_source(raw_df, tables.RAW_CUSTOMERS),
        "customer",
        country,
        numeric_zip,
    )
    return df.select(*tables.CUSTOMERS_CLEAN.columns)


def clean_merchants(
    raw_df: DataFrame, country: str = DEFAULT_COUNTRY, numeric_zip: bool = False
) -> DataFrame:
    """Deduplicate sellers, rename them to merchants and clean addresses as in ``clean_customers``."""
    df = _with_address(
        deduplicate_source(raw_df, tables.RAW_SELLERS), "merchant", country, numeric_zip
    )
    return df.select(*tables.MERCHANTS_CLEAN.columns)


def clean_products(raw_df: DataFrame) -> DataFrame:
    """Deduplicate products and select their ID and category, filling null categories with ``unknown``."""
    df = deduplicate_source(raw_df, tables.RAW_PRODUCTS)
    return df.select(*tables.PRODUCTS_CLEAN.columns).fillna(
        {"product_category_name": UNKNOWN}
    )


def clean_orders(raw_df: DataFrame) -> DataFrame:
    """Deduplicate orders. Timestamps remain strings."""
    return deduplicate_source(raw_df, tables.RAW_ORDERS).select(
        *tables.ORDERS_CLEAN.columns
    )


def clean_items(raw_df: DataFrame) -> DataFrame:
    """Deduplicate order items and drop their sequence number."""
    return deduplicate_source(raw_df, tables.RAW_ITEMS).select(
        *tables.ITEMS_CLEAN.columns
    )


def clean_payments(raw_df: DataFrame, extra_columns: Iterable[str] = ()) -> DataFrame:
    """Deduplicate payments, keeping the sequence number only if it is in both ``extra_columns`` and the source."""
    df = deduplicate_source(raw_df, tables.RAW_PAYMENTS)
    return df.select(
        *tables.PAYMENTS_CLEAN.columns,
        *(column for column in extra_columns if column in df.columns),
    )


def filter_valid_items(items: DataFrame) -> DataFrame:
    """Keep items with a non-null merchant, product and price, as the fact tables require."""
    return items.where(all_not_null(ITEM_NOT_NULL_COLUMNS))


def filter_valid_payments(payments: DataFrame) -> DataFrame:
    """Keep payments with a non-null value and fill null payment types with ``unknown``."""
    return payments.where(all_not_null(PAYMENT_NOT_NULL_COLUMNS)).fillna(
        {"payment_type": UNKNOWN}
    )


def select_item_details(items: DataFrame) -> DataFrame:
    """Select the columns that transactions and facts need from valid items, and parse the shipping limit."""
    return parse_timestamps(
        filter_valid_items(items).select("order_id", *ITEM_DETAIL_COLUMNS),
        [SHIPPING_LIMIT],
    )


def select_payment_details(payments: DataFrame) -> DataFrame:
    """Select the columns that transactions and facts need from valid payments."""
    return filter_valid_payments(payments).drop("payment_installments")


def lifecycle_status() -> Column:
    """Derive an order row's lifecycle status: cancelled, delivered, in_transit or pending.

    Apply this before parsing timestamps: a milestone counts as reached even if its timestamp cannot be parsed.
    """
    return (
        F.when(F.col("order_status") == CANCELED, "cancelled")
        .when(F.col(DELIVERED).isNotNull(), "delivered")
        .when(F.col(SHIPPED).isNotNull(), "in_transit")
        .otherwise("pending")
    )


def classify_orders(orders: DataFrame) -> DataFrame:
    """Add each order row's ``lifecycle_status``, then parse its timestamps."""
    return parse_timestamps(
        orders.withColumn("lifecycle_status", lifecycle_status()), ORDER_TIME_COLUMNS
    )


def join_transactions(
    orders: DataFrame, items: DataFrame, payments: DataFrame, handle_skew: bool = True
) -> DataFrame:
    """Left join orders to items and payments, producing one row per combination of order row, item and payment.

    A null ``order_id`` never matches. Disable ``handle_skew`` if ``order_id`` has no hot keys.
    """
    details = [
        items.select("order_id", *ITEM_DETAIL_COLUMNS),
        payments.select("order_id", *PAYMENT_DETAIL_COLUMNS),
    ]
    return join_details(orders, details, "order_id", "left", handle_skew)


def clean_transactions(
    orders: DataFrame, items: DataFrame, payments: DataFrame, handle_skew: bool = True
) -> DataFrame:
    """Return the complete rows of ``join_transactions``, with a lifecycle status and parsed timestamps.

    Rows are dropped for missing values, never for their status, so complete cancelled orders are kept. Each source is
    filtered and parsed before the join fan-out.
    """
    details = [select_payment_details(payments), select_item_details(items)]
    joined = join_details(classify_orders(orders), details, "order_id", hot=handle_skew)
    return joined.select(*tables.TRANSACTIONS_CLEAN.columns)


def _with_address(
    df: DataFrame, entity: str, country: str, numeric_zip: bool
) -> DataFrame:
    zip_column = f"{entity}_zip_code_prefix"
    zip_prefix = strip_text(zip_column)
    if numeric_zip:
        zip_prefix = F.regexp_replace(zip_prefix, r"\A0+(?=\d+\z)", "")
    return df.withColumns({zip_column: zip_prefix, "country": F.lit(country)})
