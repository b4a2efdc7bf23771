"""Allocation of order payments to merchants."""

from pyspark.sql import DataFrame

from starmart.functions.money import total
from starmart.operators.joins import join_details
from starmart.operators.shares import add_weight_intervals, allocate_amount
from starmart.plans.dimensions import label_text
from starmart.plans.staging import filter_valid_items, filter_valid_payments


def allocate_payments(
    orders: DataFrame, items: DataFrame, payments: DataFrame, handle_skew: bool = True
) -> DataFrame:
    """Allocate payments to merchants, returning one row per known order, merchant and payment type.

    Payments are prorated by item value, excluding freight. A merchant with a negative item total gets nothing, and if
    no merchant has a positive total the payment is split equally. Allocations reconcile to the cent, so unlike the
    transactions these rows are additive across merchants and payment types. Disable ``handle_skew`` if no order has a
    very large number of rows.
    """
    item_totals = (
        filter_valid_items(items)
        .groupBy("order_id", "merchant_id")
        .agg(total("price").alias("item_value"))
    )
    payment_totals = (
        filter_valid_payments(payments)
        .groupBy("order_id", label_text("payment_type").alias("payment_type"))
        .agg(total("payment_value").alias("type_value"))
    )
    merchant_weights = add_weight_intervals(
        item_totals, "order_id", "merchant_id", "item_value", handle_skew
    )
    return join_details(
        orders.select("order_id").distinct(),
        [payment_totals, merchant_weights],
        "order_id",
        hot=handle_skew,
    ).select(
        "order_id",
        "merchant_id",
        "payment_type",
        "item_value",
        "type_value",
        allocate_amount("type_value").alias("allocated_value"),
    )
