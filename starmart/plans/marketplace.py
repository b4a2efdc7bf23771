"""Views that map the raw marketplace tables to the warehouse data model."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from functools import cache, cached_property
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.text import empty_to_null
from starmart.operators.columns import parse_timestamps, union_all
from starmart.operators.joins import join_details, lookup
from starmart.operators.skew import separate_hot_keys
from starmart.plans import facts, staging, tables
from starmart.plans.dimensions import CUSTOMER, MERCHANT, PRODUCT
from starmart.plans.tables import PURCHASED, SHIPPING_LIMIT
from starmart.schema import TableSpec
from starmart.sources.csv import read_csv
from starmart.sources.locations import Location
from starmart.sources.scratch import materialize

_PAYMENT_SEQUENCE_COLUMNS = ["payment_sequential"]


class OrderSubset(NamedTuple):
    """All cleaned rows for a subset of orders. ``hot`` indicates orders with too many rows for one task."""

    orders: DataFrame
    items: DataFrame
    payments: DataFrame
    hot: bool

    def with_headers(self, details: DataFrame, other_details: DataFrame) -> DataFrame:
        """Inner join order attributes to ``details``, keeping only orders that also appear in ``other_details``."""
        headers = facts.order_headers(self.orders).join(
            other_details.select("order_id").distinct(), "order_id"
        )
        return join_details(headers, [details], "order_id", hot=self.hot)


class Marketplace:
    """Views over the raw tables, shared by queries, reports and models.

    The views contain the same rows as the staging tables, dimensions and source-grain facts, but are joined on natural
    keys. They have no surrogate keys and are not materialized, so Spark prunes each to what the caller selects.
    """

    def __init__(
        self,
        read_table: Callable[[str], DataFrame],
        country: str = staging.DEFAULT_COUNTRY,
        numeric_zip: bool = False,
    ):
        self.table = cache(read_table)
        self._addresses = {"country": country, "numeric_zip": numeric_zip}

    @classmethod
    def from_folder(cls, spark: SparkSession, data_dir: str) -> Marketplace:
        """Load each raw table lazily from ``<name>.parquet``, falling back to ``<name>.csv``."""
        schemas = {
            spec.name: spec.columns for spec in (*tables.ALL_SOURCES, *tables.FEEDS)
        }

        def read_table(name: str) -> DataFrame:
            parquet, csv = (
                Location(spark, f"{data_dir}/{name}.{extension}")
                for extension in ("parquet", "csv")
            )
            if csv.exists() and not parquet.exists():
                return materialize(read_csv(spark, csv.path, schemas[name]))
            return spark.read.parquet(parquet.path)

        return cls(read_table)

    def sources(self, specs: Iterable[TableSpec]) -> dict[str, DataFrame]:
        """Return the requested raw tables, keyed by name."""
        return {spec.name: self.table(spec.name) for spec in specs}

    def staged(self, specs: Iterable[TableSpec]) -> dict[str, DataFrame]:
        """Return the requested staging tables, keyed by name."""
        return {spec.name: getattr(self, spec.name) for spec in specs}

    def per_order(self, transform: Callable[[OrderSubset], DataFrame]) -> DataFrame:
        """Apply a per-order transformation to the regular and hot orders separately, and union the results.

        For regular orders, each source is shuffled only once, however many steps the transformation has.
        """
        return union_all(map(transform, self.order_books))

    @cached_property
    def customers_clean(self) -> DataFrame:
        return staging.clean_customers(
            self.table(tables.RAW_CUSTOMERS.name), **self._addresses
        )

    @cached_property
    def merchants_clean(self) -> DataFrame:
        return staging.clean_merchants(
            self.table(tables.RAW_SELLERS.name), **self._addresses
        )

    @cached_property
    def products_clean(self) -> DataFrame:
        return staging.clean_products(self.table(tables.RAW_PRODUCTS.name))

    @cached_property
    def orders_clean(self) -> DataFrame:
        return staging.clean_orders(self.table(tables.RAW_ORDERS.name))

    @cached_property
    def items_clean(self) -> DataFrame:
        return staging.clean_items(self.table(tables.RAW_ITEMS.name))

    @cached_property
    def payments_clean(self) -> DataFrame:
        """Cleaned payments, including their sequence number."""
        return staging.clean_payments(
            self.table(tables.RAW_PAYMENTS.name), _PAYMENT_SEQUENCE_COLUMNS
        )

    @cached_property
    def transactions_clean(self) -> DataFrame:
        return self.per_order(lambda subset: staging.clean_transactions(*subset))

    @cached_property
    def customers(self) -> DataFrame:
        return CUSTOMER.members(self.customers_clean)

    @cached_property
    def merchants(self) -> DataFrame:
        return MERCHANT.members(self.merchants_clean)

    @cached_property
    def products(self) -> DataFrame:
        return PRODUCT.members(self.products_clean)

    @cached_property
    def order_headers(self) -> DataFrame:
        """One row per order, including orders without items or payments."""
        return facts.order_headers(self.orders_clean)

    @cached_property
    def orders(self) -> DataFrame:
        """One row per order loaded into the warehouse, with source-grain counts and totals."""
        return self.per_order(
            lambda subset: facts.summarize_sources(
                subset.orders, subset.items, subset.payments
            )
        )

    @cached_property
    def units(self) -> DataFrame:
        """One row per unit sold in ``orders``, with its order's attributes."""
        units = self.per_order(
            lambda subset: subset.with_headers(
                staging.filter_valid_items(subset.items),
                staging.filter_valid_payments(subset.payments),
            )
        )
        return parse_timestamps(units, [SHIPPING_LIMIT])

    @cached_property
    def payments(self) -> DataFrame:
        """One row per payment for ``orders``, with its order's attributes."""
        return self.per_order(
            lambda subset: subset.with_headers(
                staging.filter_valid_payments(subset.payments),
                staging.filter_valid_items(subset.items),
            )
        )

    @cached_property
    def placed_orders(self) -> DataFrame:
        """Orders with a purchase timestamp, plus ``customer_unique_id`` (or null) and ``customer_state`` (or ``unknown``)."""
        dated_orders = self.orders.where(F.col(PURCHASED).isNotNull())
        return (
            lookup(
                dated_orders,
                self.customers,
                "customer_id",
                "customer_unique_id",
                "customer_state",
            )
            .withColumn("customer_unique_id", empty_to_null("customer_unique_id"))
            .fillna({"customer_state": staging.UNKNOWN})
        )

    @cached_property
    def purchases(self) -> DataFrame:
        """Placed orders that were not cancelled."""
        return self.placed_orders.where(F.col("lifecycle_status") != "cancelled")

    @cached_property
    def order_books(self) -> list[OrderSubset]:
        """The regular order subset, partitioned by ``order_id``, followed by the hot subset if there is one."""
        sources = [
            staging.validate_source(self.table(source.name), source)
            for source in tables.ORDER_SOURCES
        ]
        subsets = []
        for (orders, items, payments), hot in separate_hot_keys(sources, "order_id"):
            payments = staging.clean_payments(payments, _PAYMENT_SEQUENCE_COLUMNS)
            subsets.append(
                OrderSubset(
                    staging.clean_orders(orders),
                    staging.clean_items(items),
                    payments,
                    hot,
                )
            )
        return subsets
