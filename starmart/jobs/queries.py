"""Dry runs that execute each job on a directory of raw tables in a scratch warehouse and return its output."""

from collections.abc import Callable, Mapping
from contextlib import nullcontext

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.jobs import incremental, loads
from starmart.operators.changes import split_by_time
from starmart.operators.columns import union_all
from starmart.operators.profiling import (
    describe_tables,
    profile_table,
    count_rows_per_table,
)
from starmart.plans import facts, staging, tables
from starmart.plans.dimensions import MERCHANT
from starmart.plans.facts import Grain
from starmart.plans.marketplace import Marketplace
from starmart.plans.queries import build_order_and_customer_keys
from starmart.plans.star import build_star, get_star_inputs
from starmart.session import run_concurrently, map_concurrently
from starmart.sources.catalog import scratch_catalog
from starmart.sources.folders import create_scratch_store
from starmart.sources.scratch import materialize


def first_values_per_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the order change feed to the first non-null value of each column per order."""
    return incremental.first_values_per_order(
        Marketplace.from_folder(spark, data_dir).table("order_updates")
    )


def upsert_orders(
    spark: SparkSession, data_dir: str, num_batches: int = 2
) -> DataFrame:
    """Upsert the change feed into the exported orders, batched by arrival time, and return the result."""
    marketplace = Marketplace.from_folder(spark, data_dir)
    store = create_scratch_store(spark, "staging")
    incremental.seed_current_orders(store, marketplace.orders_clean)
    for batch in split_by_time(
        marketplace.table("order_updates"), "received_at", num_batches
    ):
        incremental.merge_order_updates(store, batch)
    return incremental.get_order_table(store).read()


def refresh_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the orders inserted or updated by merging the change feed, with their changed columns."""
    marketplace = Marketplace.from_folder(spark, data_dir)
    store = create_scratch_store(spark, "staging")
    before = incremental.seed_current_orders(store, marketplace.orders_clean)
    incremental.merge_order_updates(store, marketplace.table("order_updates"))
    return incremental.diff_orders(before, incremental.get_order_table(store).read())


def incremental_fact_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the source-grain order fact after the change feed updates existing orders and inserts late arrivals."""
    marketplace = Marketplace.from_folder(spark, data_dir)
    store = create_scratch_store(spark, "analytics")
    keyed_orders, customers = build_order_and_customer_keys(
        marketplace, marketplace.orders
    )
    store.replace(
        tables.FACT_ORDERS.name, facts.build_order_fact(keyed_orders, customers)
    )
    return incremental.merge_order_fact(
        store, marketplace.table("order_updates"), marketplace, customers
    ).select(
        "fact_order_key",
        "order_id",
        "customer_key",
        "purchase_date_key",
        "delivered_customer_date_key",
        "order_status",
        "lifecycle_status",
        "item_count",
        "total_item_value",
        "total_payment_value",
        "load_action",
    )


def upsert_dim_merchant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the merchant dimension after upserting the address feed, preserving existing surrogate keys."""
    marketplace = Marketplace.from_folder(spark, data_dir)
    store = create_scratch_store(spark, "analytics")
    store.replace(tables.DIM_MERCHANT.name, MERCHANT.build(marketplace.merchants_clean))
    return incremental.merge_merchant_updates(
        store, marketplace.table("seller_updates")
    ).drop("update_id")


def merchant_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SCD Type 2 history of merchant addresses, with the validity period of each version."""
    marketplace = Marketplace.from_folder(spark, data_dir)
    store = create_scratch_store(spark, "analytics")
    return incremental.write_merchant_history(
        store, marketplace.merchants, marketplace.table("seller_updates")
    )


def items_with_merchant_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order item with its merchant's address as of the purchase time."""
    marketplace = Marketplace.from_folder(spark, data_dir)
    items = staging.deduplicate_source(
        marketplace.table(tables.RAW_ITEMS.name), tables.RAW_ITEMS
    )
    return incremental.items_with_merchant_as_of(
        items, marketplace.order_headers, merchant_history(spark, data_dir)
    )
