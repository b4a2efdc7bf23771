"""Standalone queries for each staging table, dimension and fact, computed from a directory of raw tables."""

from collections.abc import Callable, Sequence
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.times import day_of
from starmart.operators.dimensions import build_date_dimension
from starmart.operators.joins import lookup
from starmart.plans import dimensions, facts, staging, tables
from starmart.plans.dimensions import CUSTOMER, MERCHANT, PRODUCT
from starmart.plans.lines import LineInputs, OrderLines
from starmart.plans.marketplace import Marketplace, OrderSubset
from starmart.session import run_concurrently

T = TypeVar("T")
DetailSelector = Callable[[OrderSubset], DataFrame]


def clean_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return staged customers with exact duplicates removed, zip prefixes as strings and a country column."""
    return Marketplace.from_folder(spark, data_dir).customers_clean


def clean_merchants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sellers staged as merchants, with exact duplicates removed, zip prefixes as strings and a country column."""
    return Marketplace.from_folder(spark, data_dir).merchants_clean


def clean_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return staged products with exact duplicates removed and null categories set to a default."""
    return Marketplace.from_folder(spark, data_dir).products_clean


def clean_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return staged orders with exact duplicates removed. Timestamps remain strings."""
    return Marketplace.from_folder(spark, data_dir).orders_clean


def clean_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return staged order items with exact duplicates removed. Multiple units of a product are preserved."""
    return Marketplace.from_folder(spark, data_dir).items_clean


def clean_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cleaned payments with exact duplicates removed. Equal-value vouchers on an order are preserved."""
    return staging.clean_payments(
        Marketplace.from_folder(spark, data_dir).table(tables.RAW_PAYMENTS.name)
    )


def merge_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join each order row to its items and payments."""
    return Marketplace.from_folder(spark, data_dir).per_order(
        lambda subset: staging.join_transactions(*subset)
    )


def transactions_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return staged transactions: every complete combination of order row, item and payment."""
    return Marketplace.from_folder(spark, data_dir).transactions_clean


def dim_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the customer dimension: one normalised row per customer account, with a surrogate key."""
    return CUSTOMER.build(clean_customers(spark, data_dir))


def dim_merchant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the merchant dimension: one normalised row per merchant, with a surrogate key."""
    return MERCHANT.build(clean_merchants(spark, data_dir))


def dim_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the product dimension: one normalised row per product, with a surrogate key."""
    return PRODUCT.build(clean_products(spark, data_dir))


def dim_payment_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the payment type dimension: one row per normalised type in the transactions, with a surrogate key."""
    return dimensions.build_payment_type_dimension(
        Marketplace.from_folder(spark, data_dir).payments
    )


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the date dimension: one row per date in the transactions, computed without the join fan-out."""
    return build_date_dimension(
        Marketplace.from_folder(spark, data_dir).per_order(_get_transaction_dates),
        ["day"],
    )


def fact_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the order fact: one row per order, with transaction-grain measures that count each item once per payment."""
    marketplace = Marketplace.from_folder(spark, data_dir)
    summary = marketplace.orders.withColumns(facts.derive_transaction_grain_measures())
    return facts.build_order_fact(*build_order_and_customer_keys(marketplace, summary))


def fact_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the item fact: one row per transaction, with order, customer, merchant, product and date keys."""
    marketplace = Marketplace.from_folder(spark, data_dir)
    lines, keys = _run_while_building_item_keys(
        marketplace,
        lambda: _build_order_lines(marketplace, _items, _get_payment_details),
    )
    return facts.build_item_fact(
        lines.multiply_out(lambda items: facts.with_item_keys(items, *keys))
    )


def fact_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the payment fact: one row per transaction, with order, customer, payment type and purchase date keys."""
    lines = _build_order_lines(
        Marketplace.from_folder(spark, data_dir), _get_payment_details, _items
    )
    return facts.build_payment_fact(lines.multiply_out(_with_payment_keys))


def source_grain_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the order fact with source-grain totals, which count each item and payment once."""
    marketplace = Marketplace.from_folder(spark, data_dir)
    return facts.build_order_fact(
        *build_order_and_customer_keys(marketplace, marketplace.orders)
    )


def source_grain_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the item fact with one row per unit sold, so that revenue is additive."""
    marketplace = Marketplace.from_folder(spark, data_dir)
    lines, keys = _run_while_building_item_keys(
        marketplace,
        lambda: _build_source_lines(
            marketplace, staging.select_item_details(marketplace.items_clean)
        ),
    )
    return facts.build_item_fact(facts.with_item_keys(lines, *keys))


def source_grain_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the payment fact with one row per payment and its source sequence number, so that amounts are additive."""
    marketplace = Marketplace.from_folder(spark, data_dir)
    lines = _build_source_lines(
        marketplace, staging.select_payment_details(marketplace.payments_clean)
    )
    return facts.build_payment_fact(_with_payment_keys(lines))


def build_order_and_customer_keys(
    marketplace: Marketplace, orders: DataFrame
) -> list[DataFrame]:
    """Return the orders with surrogate keys and the customer key lookup, built concurrently."""
    tasks = [
        lambda: facts.assign_order_keys(orders),
        lambda: CUSTOMER.keys(marketplace.customers_clean),
    ]
    return run_concurrently(orders.sparkSession, tasks)


def _get_transaction_dates(subset: OrderSubset) -> DataFrame:
    """Return the dates of orders with a valid item and payment. Distinct dates stay bounded even for a hot key."""

    def collect_dates(
        df: DataFrame, timestamp_columns: Sequence[str], alias: str
    ) -> DataFrame:
        return df.groupBy("order_id").agg(
            F.concat(
                *(F.collect_set(day_of(column)) for column in timestamp_columns)
            ).alias(alias)
        )

    milestone_dates = collect_dates(
        staging.classify_orders(subset.orders), tables.ORDER_TIME_COLUMNS, "steps"
    )
    shipping_limit_dates = collect_dates(
        _items(subset), [tables.SHIPPING_LIMIT], "limits"
    )
    complete_orders = milestone_dates.join(shipping_limit_dates, "order_id").join(
        _get_payment_details(subset).select("order_id").distinct(), "order_id"
    )
    return complete_orders.select(F.explode(F.concat("steps", "limits")).alias("day"))


def _items(subset: OrderSubset) -> DataFrame:
    return staging.select_item_details(subset.items)


def _get_payment_details(subset: OrderSubset) -> DataFrame:
    return staging.filter_valid_payments(subset.payments).select(
        "order_id", *staging.PAYMENT_DETAIL_COLUMNS
    )


def _with_payment_keys(payments: DataFrame) -> DataFrame:
    return facts.with_payment_keys(
        payments, dimensions.build_payment_type_dimension(payments)
    )


def _build_order_lines(
    marketplace: Marketplace,
    select_details: DetailSelector,
    select_other_details: DetailSelector,
) -> OrderLines:
    tasks = [
        lambda: marketplace.order_books,
        lambda: CUSTOMER.keys(marketplace.customers_clean),
    ]
    subsets, customer_keys = run_concurrently(
        marketplace.customers_clean.sparkSession, tasks
    )

    def build_order_headers(subset: OrderSubset) -> DataFrame:
        keyed_orders = lookup(
            staging.classify_orders(subset.orders),
            customer_keys,
            "customer_id",
            "customer_key",
        )
        return keyed_orders.select(
            "order_id", "customer_key", "order_status", tables.PURCHASED
        )

    return OrderLines(
        [
            LineInputs(
                build_order_headers(subset),
                select_details(subset),
                select_other_details(subset),
                subset.hot,
            )
            for subset in subsets
        ]
    )


def _build_source_lines(marketplace: Marketplace, details: DataFrame) -> DataFrame:
    headers = marketplace.orders.select(
        "order_id", "customer_id", "order_status", tables.PURCHASED
    )
    orders, customer_keys = build_order_and_customer_keys(marketplace, headers)
    return facts.source_lines(
        details, lookup(orders, customer_keys, "customer_id", "customer_key")
    )


def _run_while_building_item_keys(
    marketplace: Marketplace, task: Callable[[], T]
) -> tuple[T, list[DataFrame]]:
    """Run ``task`` concurrently with merchant and product surrogate key assignment."""
    tasks = [
        task,
        lambda: MERCHANT.keys(marketplace.merchants_clean),
        lambda: PRODUCT.keys(marketplace.products_clean),
    ]
    result, *keys = run_concurrently(marketplace.products_clean.sparkSession, tasks)
    return result, keys
