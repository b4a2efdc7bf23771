"""The three fact tables, at transaction or source grain.

At *transaction* grain the facts follow the staged transactions, where an item appears once per payment of its order and
a payment once per item, so the fan-out inflates amounts. At *source* grain each item and payment is counted once.

Date keys are computed rather than looked up: the date dimension is built from the same rows, so it covers every date.
"""

from enum import Enum

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.money import total
from starmart.functions.times import TIMESTAMP, date_key
from starmart.operators.columns import (
    conform_to_schema,
    drop_null_rows,
    require_columns,
    with_optional_columns,
)
from starmart.operators.dedupe import first_known
from starmart.operators.joins import lookup, splittable_join
from starmart.operators.ordering import number_rows
from starmart.plans import tables
from starmart.plans.dimensions import build_payment_label_lookup
from starmart.plans.staging import (
    UNKNOWN,
    classify_orders,
    filter_valid_items,
    filter_valid_payments,
)
from starmart.plans.tables import (
    ORDER_DATE_KEYS,
    ORDER_TIME_COLUMNS,
    PURCHASED,
    SHIPPING_LIMIT,
)
from starmart.sources.scratch import materialize

ORDER_ATTRIBUTES = (
    "customer_id",
    "order_status",
    "lifecycle_status",
    *ORDER_TIME_COLUMNS,
)

# Order-level columns included in every line of the item and payment facts.
_LINE_ORDER_COLUMNS = (
    "fact_order_key",
    "order_id",
    "customer_key",
    "order_status",
    PURCHASED,
)
LINE_KEY = "line_key"


class Grain(Enum):
    TRANSACTION = "transaction"
    SOURCE = "source"


def order_headers(orders: DataFrame) -> DataFrame:
    """Deduplicate cleaned orders by id, taking each attribute's minimum non-null value and counting ``order_rows``."""
    by_order = classify_orders(drop_null_rows(orders, ["order_id"])).groupBy("order_id")
    return by_order.agg(
        *map(first_known, ORDER_ATTRIBUTES), F.count("*").alias("order_rows")
    )


def summarize_transactions(transactions: DataFrame) -> DataFrame:
    """Aggregate staged transactions to one row per order, with its attributes and transaction-grain measures."""
    require_columns(
        transactions,
        ["order_id", *ORDER_ATTRIBUTES, "product_id", "price", "payment_value"],
    )
    by_order = drop_null_rows(transactions, ["order_id"]).groupBy("order_id")
    return by_order.agg(
        *map(first_known, ORDER_ATTRIBUTES), *_item_measures(), *_payment_measures()
    )


def summarize_sources(
    orders: DataFrame, items: DataFrame, payments: DataFrame
) -> DataFrame:
    """Return one row per order that has valid items and payments, with its attributes and source-grain measures.

    Each cleaned source is aggregated to one row per order first, so the joins need no additional shuffle.
    """
    item_totals = filter_valid_items(items).groupBy("order_id").agg(*_item_measures())
    payment_totals = (
        filter_valid_payments(payments).groupBy("order_id").agg(*_payment_measures())
    )
    return (
        order_headers(orders)
        .join(item_totals, "order_id")
        .join(payment_totals, "order_id")
    )


def derive_transaction_grain_measures() -> dict[str, Column]:
    """Return expressions that scale the ``summarize_sources`` measures to transaction grain without the fan-out join."""
    item_fanout = F.col("order_rows") * F.col("payment_count")
    payment_fanout = F.col("order_rows") * F.col("item_count")
    return {
        "item_count": F.col("item_count") * item_fanout,
        "total_item_value": F.col("total_item_value") * item_fanout,
        "total_payment_value": F.col("total_payment_value") * payment_fanout,
    }


def assign_order_keys(summary: DataFrame) -> DataFrame:
    """Assign surrogate keys 1..N to a one-row-per-order summary, sorted by ``order_id``.

    A sort reads its input twice, first to sample it. The summary is small but expensive, so it is materialized first.
    """
    return number_rows(materialize(summary), "fact_order_key", ["order_id"])


def resolve_order_keys(summary: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """Add the customer key and the five date keys to an order summary."""
    return with_order_date_keys(
        lookup(summary, dim_customer, "customer_id", "customer_key")
    )


def with_order_date_keys(summary: DataFrame) -> DataFrame:
    """Add a date key for each of the five order timestamps."""
    return summary.withColumns(
        {key: date_key(timestamp_col) for key, timestamp_col in ORDER_DATE_KEYS.items()}
    )


def build_order_fact(keyed_summary: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """Build the order fact from a summary keyed by ``assign_order_keys``."""
    return conform_to_schema(
        resolve_order_keys(keyed_summary, dim_customer), tables.FACT_ORDERS.columns
    )


def build_transaction_lines(
    transactions: DataFrame, fact_orders: DataFrame, dim_customer: DataFrame
) -> DataFrame:
    """Build one numbered detail fact line per transaction, using that row's customer, status and purchase timestamp."""
    require_columns(
        transactions, ["order_id", "customer_id", "order_status", PURCHASED]
    )
    detail_cols = [
        name
        for name in transactions.columns
        if name not in ("order_id", *ORDER_ATTRIBUTES)
    ]
    lines = lookup(transactions, fact_orders, "order_id", "fact_order_key")
    lines = lookup(lines, dim_customer, "customer_id", "customer_key")
    return number_rows(lines.select(*_LINE_ORDER_COLUMNS, *detail_cols), LINE_KEY)


def source_lines(details: DataFrame, fact_orders: DataFrame) -> DataFrame:
    """Build one numbered detail fact line per item or payment whose order is in the order fact."""
    lines = splittable_join(
        details, fact_orders.select(*_LINE_ORDER_COLUMNS), "order_id"
    )
    return number_rows(
        lines.select(*_LINE_ORDER_COLUMNS, *details.drop("order_id").columns), LINE_KEY
    )


def with_item_keys(
    items: DataFrame, dim_merchant: DataFrame, dim_product: DataFrame
) -> DataFrame:
    """Add the merchant and product keys to items or item lines."""
    require_columns(items, ["merchant_id", "product_id", "price"])
    return lookup(
        lookup(items, dim_merchant, "merchant_id", "merchant_key"),
        dim_product,
        "product_id",
        "product_key",
    )


def with_payment_keys(payments: DataFrame, dim_payment_type: DataFrame) -> DataFrame:
    """Add the payment type key to payments or payment lines."""
    payments = require_columns(payments, ["payment_type", "payment_value"]).fillna(
        {"payment_type": UNKNOWN}
    )
    type_keys = build_payment_label_lookup(payments).join(
        dim_payment_type.withColumnRenamed("payment_type", "label"), "label"
    )
    return lookup(payments, materialize(type_keys), "payment_type", "payment_type_key")


def build_item_fact(keyed_lines: DataFrame) -> DataFrame:
    """Build the item fact. If the shipping limit column is missing, it and its date key are set to null."""
    derived_cols = {
        "fact_order_item_key": F.col(LINE_KEY),
        "purchase_date_key": date_key(PURCHASED),
        "shipping_limit_date_key": date_key(SHIPPING_LIMIT),
        "line_total_value": F.col("price"),
    }
    lines = with_optional_columns(keyed_lines, {SHIPPING_LIMIT: TIMESTAMP})
    return conform_to_schema(
        lines.withColumns(derived_cols), tables.FACT_ORDER_ITEMS.columns
    )


def build_payment_fact(keyed_lines: DataFrame) -> DataFrame:
    """Build the payment fact. Transactions have no payment sequence number, so it defaults to 1."""
    derived_cols = {
        "fact_payment_key": F.col(LINE_KEY),
        "purchase_date_key": date_key(PURCHASED),
        "payment_sequential": (
            F.col("payment_sequential")
            if "payment_sequential" in keyed_lines.columns
            else F.lit(1)
        ),
    }
    return conform_to_schema(
        keyed_lines.withColumns(derived_cols), tables.FACT_PAYMENTS.columns
    )


def _item_measures() -> list[Column]:
    return [
        F.count("product_id").alias("item_count"),
        F.count_distinct("product_id").alias("distinct_product_count"),
        total("price").alias("total_item_value"),
    ]


def _payment_measures() -> list[Column]:
    return [
        F.count("*").alias("payment_count"),
        total("payment_value").alias("total_payment_value"),
    ]
