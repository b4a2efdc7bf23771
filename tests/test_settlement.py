"""Tests for allocating payments to merchants, using synthetic orders."""

import random
from collections import defaultdict
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from starmart.operators.shares import add_weight_intervals, allocate_amount
from starmart.reports import queries
from starmart.reports.settlement import allocate_payments
from tests.compare import collect_sorted_rows


def run_payment_allocation(spark, orders, items, payments, hot):
    def create_amounts_df(rows, schema):
        return spark.createDataFrame(
            [(*row[:-1], row[-1] and Decimal(row[-1])) for row in rows], schema
        )

    items_df = create_amounts_df(
        items, "order_id string, merchant_id string, price decimal(14,2)"
    )
    payments_df = create_amounts_df(
        payments, "order_id string, payment_type string, payment_value decimal(14,2)"
    )
    orders_df = spark.createDataFrame([(order,) for order in orders], "order_id string")
    return allocate_payments(
        orders_df, items_df.withColumn("product_id", F.lit("p")), payments_df, hot
    )


@pytest.mark.parametrize("hot", [False, True])
def test_allocations_match_hand_calculated_values(spark, hot):
    items = [("thirds", merchant, "5") for merchant in "abc"]
    items += [
        ("loss", "a", "3"),
        ("loss", "a", "-4"),
        ("loss", "b", "1"),
        ("loss", None, "9"),
        ("loss", "c", None),
    ]
    items += [
        ("free", "a", "0"),
        ("free", "b", "-1"),
        ("unpaid", "a", "1"),
        ("unknown", "a", "1"),
        (None, "a", "1"),
    ]
    payments = [
        ("thirds", "voucher", "0.60"),
        ("thirds", " VOUCHER", "0.40"),
        ("thirds", None, "-1"),
    ]
    payments += [(order, "", "0.03") for order in ("loss", "free", "unknown", None)] + [
        ("unpaid", "", None)
    ]
    shares = run_payment_allocation(
        spark,
        ["thirds", "thirds", "loss", "free", "unpaid", None],
        items,
        payments,
        hot,
    )
    assert collect_sorted_rows(
        shares,
        "order_id",
        "payment_type",
        "merchant_id",
        F.col("allocated_value").cast("string"),
    ) == [
        ("free", "", "a", "0.01"),
        ("free", "", "b", "0.02"),
        ("loss", "", "a", "0.00"),
        ("loss", "", "b", "0.03"),
        ("thirds", "Unknown", "a", "-0.33"),
        ("thirds", "Unknown", "b", "-0.33"),
        ("thirds", "Unknown", "c", "-0.34"),
        ("thirds", "Voucher", "a", "0.33"),
        ("thirds", "Voucher", "b", "0.33"),
        ("thirds", "Voucher", "c", "0.34"),
    ]


def test_allocations_sum_to_payment_and_are_within_a_cent_at_any_magnitude(spark):
    rng = random.Random(0)
    orders = [f"o{number}" for number in range(60)]

    def random_amount():
        limit = 10 ** rng.choice([1, 4, 14])
        return f"{rng.randrange(-limit // 4, limit)}e-2"

    items = [
        (rng.choice(orders), rng.choice("abcdefg"), random_amount()) for _ in range(400)
    ]
    payments = [
        (rng.choice(orders), rng.choice("XY"), random_amount()) for _ in range(200)
    ]
    non_hot_rows, hot_rows = (
        collect_sorted_rows(run_payment_allocation(spark, orders, items, payments, hot))
        for hot in (False, True)
    )
    assert non_hot_rows == hot_rows
    groups = defaultdict(list)
    for order, _, payment_type, sales, paid, share in non_hot_rows:
        groups[order, payment_type, Fraction(paid)].append(
            (max(Fraction(sales), 0), Fraction(share))
        )
    assert len(groups) > 50
    for (_, _, paid), members in groups.items():
        weights, shares = zip(*members)
        weights = weights if any(weights) else [1] * len(weights)
        assert sum(shares) == paid
        assert all(
            100 * abs(share - paid * weight / sum(weights)) < 1
            for weight, share in zip(weights, shares)
        )


def test_large_group_allocation_is_distributed_across_tasks(spark, as_if_large):
    members = spark.range(60_000, numPartitions=8).selectExpr(
        "'all' AS key", "id", "1.00 AS weight"
    )
    shares = add_weight_intervals(members, "key", "id", "weight").select(
        allocate_amount(F.lit(Decimal("900.01"))).alias("share")
    )
    partition_totals = shares.groupBy(F.spark_partition_id()).agg(
        F.count("*").alias("members"), F.sum("share").alias("paid")
    )
    sizes, paid = zip(*collect_sorted_rows(partition_totals, "members", "paid"))
    assert sum(paid) == Decimal("900.01") and max(sizes) < 15_000


def test_non_hot_orders_are_shuffled_once_per_source(
    spark, as_if_large, sample_dir, capsys
):
    queries.allocate_payments(spark, sample_dir).explain()
    assert capsys.readouterr().out.count("Exchange") == 3
