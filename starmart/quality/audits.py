"""Audits of the cleaned sources. None of them joins items to payments."""

from collections.abc import Mapping
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.money import to_money_total, total
from starmart.functions.text import strip_text
from starmart.functions.times import seconds_between
from starmart.operators.columns import all_not_null, drop_null_rows, union_all
from starmart.plans.facts import derive_transaction_grain_measures
from starmart.plans.staging import ITEM_NOT_NULL_COLUMNS, PAYMENT_NOT_NULL_COLUMNS
from starmart.plans.tables import APPROVED, DELIVERED, PURCHASED, SHIPPED

MILESTONES = (PURCHASED, APPROVED, SHIPPED, DELIVERED)


def build_order_ledger(items: DataFrame, payments: DataFrame) -> DataFrame:
    """Aggregate item and payment counts and totals for each order that appears in either input."""
    entries = union_all(
        [
            items.select(
                "order_id",
                "price",
                "freight_value",
                all_not_null(ITEM_NOT_NULL_COLUMNS).alias("usable_item"),
            ),
            payments.select(
                "order_id",
                "payment_value",
                all_not_null(PAYMENT_NOT_NULL_COLUMNS).alias("usable_payment"),
            ),
        ]
    )
    return (
        drop_null_rows(entries, ["order_id"])
        .groupBy("order_id")
        .agg(
            F.count("usable_item").alias("item_rows"),
            F.count_if("usable_item").alias("usable_items"),
            F.count("usable_payment").alias("payment_rows"),
            F.count_if("usable_payment").alias("usable_payments"),
            total("price").alias("item_value"),
            total("freight_value").alias("freight_value"),
            total("payment_value").alias("payment_value"),
        )
    )


def find_dropped_orders(
    orders: DataFrame, items: DataFrame, payments: DataFrame
) -> DataFrame:
    """Return orders from any source that yield no transaction, with the first matching reason and the excluded amounts."""
    known_orders = (
        drop_null_rows(orders, ["order_id"])
        .select("order_id", F.lit(True).alias("is_known"))
        .distinct()
    )
    reason = (
        F.when(F.col("is_known").isNull(), "no_order")
        .when(F.col("item_rows") == 0, "no_items")
        .when(F.col("usable_items") == 0, "incomplete_items")
        .when(F.col("payment_rows") == 0, "no_payments")
        .when(F.col("usable_payments") == 0, "incomplete_payments")
    )
    return (
        build_order_ledger(items, payments)
        .join(known_orders, "order_id", "full")
        .fillna(0)
        .select(
            "order_id",
            reason.alias("reason"),
            "item_rows",
            "payment_rows",
            "item_value",
            "payment_value",
        )
        .where(F.col("reason").isNotNull())
    )


def reconcile_payments(items: DataFrame, payments: DataFrame) -> DataFrame:
    """Reconcile each order's amount due, including freight, against the amount paid."""
    amount_due = F.col("item_value") + F.col("freight_value")
    difference = F.col("payment_value") - amount_due
    status = (
        F.when(F.col("item_rows") == 0, "no_items")
        .when(F.col("payment_rows") == 0, "no_payments")
        .when(difference == 0, "matched")
        .when(difference > 0, "overpaid")
        .otherwise("underpaid")
    )
    return build_order_ledger(items, payments).select(
        "order_id",
        to_money_total(amount_due).alias("amount_due"),
        F.col("payment_value").alias("amount_paid"),
        to_money_total(difference).alias("difference"),
        status.alias("status"),
    )


def audit_join_fanout(order_summary: DataFrame) -> DataFrame:
    """Return orders with multiple transactions, with their source-grain totals and the excess at transaction grain."""
    transaction_measures = derive_transaction_grain_measures()
    return order_summary.where(transaction_measures["item_count"] > 1).select(
        "order_id",
        "order_rows",
        F.col("item_count").alias("item_rows"),
        F.col("payment_count").alias("payment_rows"),
        transaction_measures["item_count"].alias("transaction_rows"),
        F.col("total_item_value").alias("true_item_value"),
        F.col("total_payment_value").alias("true_payment_value"),
        to_money_total(
            transaction_measures["total_item_value"] - F.col("total_item_value")
        ).alias("excess_item_value"),
        to_money_total(
            transaction_measures["total_payment_value"] - F.col("total_payment_value")
        ).alias("excess_payment_value"),
    )


def find_unresolved_ids(
    units: DataFrame, dimensions: Mapping[str, DataFrame]
) -> DataFrame:
    """Return IDs in ``units`` with no matching dimension row, with the unit count and revenue left with a null key.

    ``dimensions`` maps each ID column to its dimension DataFrame. IDs are trimmed in dimensions but not in facts, so
    an ID that matches after trimming is reported as ``padded`` rather than ``unknown``.
    """
    join_keys = ["column_name", "id_value"]
    dimension_ids = union_all(
        df.select(F.lit(column), column).toDF(*join_keys)
        for column, df in dimensions.items()
    )
    referenced_ids = drop_null_rows(
        units.unpivot("price", list(dimensions), *join_keys), join_keys
    )
    sales = referenced_ids.groupBy(*join_keys).agg(
        F.count("*").alias("units"), total("price").alias("revenue")
    )
    unmatched = sales.join(dimension_ids, join_keys, "left_anti").withColumn(
        "stripped", strip_text("id_value")
    )
    trimmed_id_lookup = dimension_ids.withColumnRenamed(
        "id_value", "stripped"
    ).withColumn("cause", F.lit("padded"))
    unmatched_with_cause = unmatched.join(
        trimmed_id_lookup, ["column_name", "stripped"], "left"
    )
    return unmatched_with_cause.select(*join_keys, "cause", "units", "revenue").fillna(
        {"cause": "unknown"}
    )


def find_out_of_sequence_milestones(order_timestamps: DataFrame) -> DataFrame:
    """Return one row per order and milestone pair where the later milestone has the earlier timestamp."""
    milestone_pairs = [
        F.struct(
            F.lit(first).alias("first_step"),
            F.lit(second).alias("second_step"),
            seconds_between(second, first).alias("seconds_early"),
        )
        for first, second in combinations(MILESTONES, 2)
    ]
    return order_timestamps.select(
        "order_id", F.inline(F.array(*milestone_pairs))
    ).where(F.col("seconds_early") > 0)
