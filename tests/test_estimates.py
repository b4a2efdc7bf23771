"""Check approximate queries against exact results."""

from collections import defaultdict
from math import ceil, floor

import pytest

from starmart.plans.marketplace import Marketplace
from starmart.quality.queries import approx_column_cardinality
from starmart.reports.queries import approx_distinct_buyers, approx_price_quantiles


@pytest.fixture(params=["awkward_dir", "sample_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def approx_count(count):
    return pytest.approx(count, rel=0.03)


def test_column_cardinalities(spark, data_dir):
    market = Marketplace.from_folder(spark, data_dir)
    actual = approx_column_cardinality(spark, data_dir).collect()
    rows_by_table = {
        name: market.table(name).collect()
        for name in {row.table_name for row in actual}
    }
    assert len(actual) == 36
    for table, column, value_count, estimate in actual:
        values = [
            row[column] for row in rows_by_table[table] if row[column] is not None
        ]
        assert (value_count, estimate) == (len(values), approx_count(len(set(values))))


def test_distinct_buyers_are_counted_once_per_subtotal(spark, data_dir):
    buyers_by_group = defaultdict(list)
    for order in (
        Marketplace.from_folder(spark, data_dir)
        .placed_orders.dropna(subset="customer_unique_id")
        .collect()
    ):
        for period_format in ("%Y-%m", "%Y", "all"):
            for state in (order.customer_state, "all"):
                buyers_by_group[
                    order.order_purchase_timestamp.strftime(period_format), state
                ].append(order.customer_unique_id)
    actual = {
        row[:2]: row[2:] for row in approx_distinct_buyers(spark, data_dir).collect()
    }
    assert actual == {
        group_key: (len(ids), approx_count(len(set(ids))))
        for group_key, ids in buyers_by_group.items()
    }


def test_price_quantiles_are_observed_prices_within_rank_tolerance(spark, data_dir):
    market = Marketplace.from_folder(spark, data_dir)
    category_by_product = dict(market.products.collect())
    prices_by_category = defaultdict(list)
    for item in market.items_clean.dropna(subset="price").orderBy("price").collect():
        prices_by_category[category_by_product.get(item.product_id, "Unknown")].append(
            item.price
        )
    actual = approx_price_quantiles(spark, data_dir).collect()
    assert {row.category: row.units for row in actual} == {
        category: len(prices) for category, prices in prices_by_category.items()
    }
    for category, units, *estimates in actual:
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            min_rank = max(floor((quantile - 0.005) * units), 1)
            max_rank = ceil((quantile + 0.005) * units)
            assert estimate in prices_by_category[category][min_rank - 1 : max_rank]
