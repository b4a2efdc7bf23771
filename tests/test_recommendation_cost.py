"""Tests for the physical plan of recommendation scoring, using synthetic purchases."""

import pytest
from pyspark.sql import functions as F

from starmart.models import recommendations
from tests.compare import assert_same_rows, collect_sorted_rows


@pytest.fixture
def purchases(spark):
    order = F.col("id") % 120
    product = F.pmod(F.hash("id"), F.lit(40))
    df = spark.range(400).select(
        order % 50, order, product, F.concat(F.lit("Kind "), product % 3)
    )
    return df.toDF(recommendations.BUYER_KEY, "order_id", "product_id", "category")


def test_best_sellers_are_added_after_last_shuffle_and_match_bulk_buyer_path(
    purchases, monkeypatch, final_plan
):
    default_result = recommendations.recommend(purchases, 3)
    downstream_plan, explode_expr, _ = final_plan(default_result).partition(
        "explode(sequence(0"
    )
    assert explode_expr and "Exchange" not in downstream_plan

    monkeypatch.setattr(recommendations, "_BULK_PRODUCTS", 6)
    assert_same_rows(
        collect_sorted_rows(recommendations.recommend(purchases, 3)),
        collect_sorted_rows(default_result),
    )
    assert default_result.count() == 150
