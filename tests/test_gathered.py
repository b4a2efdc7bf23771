"""Check that grouping by order and joining build the same star schema. The orders and customers are synthetic."""

import re

import pytest
from pyspark.sql import functions as F

from starmart.operators.ordering import aggregate_and_number_groups
from starmart.plans import star, tables
from starmart.plans.facts import Grain
from starmart.plans.marketplace import Marketplace
from starmart.session import map_concurrently, session_settings
from starmart.sources.scratch import materialize
from tests.compare import collect_sorted_rows


@pytest.fixture(scope="module")
def staged(spark, awkward_dir):
    """Return edge-case staging tables, with extra transactions that have a null order ID or customer ID."""
    plans = Marketplace.from_folder(spark, awkward_dir).staged(
        star.get_star_inputs(Grain.SOURCE)
    )
    staging_tables = map_concurrently(
        spark, lambda name: materialize(plans[name]), plans
    )
    transactions_df = staging_tables["transactions_clean"]
    for key_column in ("order_id", "customer_id"):
        null_key_df = transactions_df.where("order_id LIKE 'o1%'").withColumn(
            key_column, F.lit(None).cast("string")
        )
        staging_tables["transactions_clean"] = staging_tables[
            "transactions_clean"
        ].union(null_key_df)
    return staging_tables


@pytest.mark.parametrize("grain", Grain)
def test_hot_key_handling_preserves_fact_rows_and_keys(
    spark, staged, monkeypatch, final_plan, grain
):
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        grouped_star = star.build_star(staged, grain)
    monkeypatch.setattr(star, "find_hot_keys", lambda *_: {"o1": 0})
    joined_star = star.build_star(
        staged,
        grain,
        finished={spec.name: grouped_star[spec.name] for spec in tables.DIMENSIONS},
    )
    for fact in tables.FACTS:
        assert (
            collect_sorted_rows(grouped_star[fact.name])
            == collect_sorted_rows(joined_star[fact.name])
            != []
        )
    assert not re.search("Join|Exchange", final_plan(grouped_star["fact_orders"]))


def test_groups_are_numbered_consecutively_across_range_partitions(spark, as_if_large):
    df = spark.range(100, numPartitions=4).select(F.floor(F.sqrt("id")).alias("root"))
    increments = {"group": F.lit(1), "first_row": F.col("count")}
    numbered_df = aggregate_and_number_groups(
        df,
        "root",
        lambda partitioned_df: partitioned_df.groupBy("root").count(),
        increments,
    )
    assert collect_sorted_rows(numbered_df) == [
        (root, 2 * root + 1, root + 1, root**2 + 1) for root in range(10)
    ]
