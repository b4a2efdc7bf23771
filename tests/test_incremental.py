"""Check that merge results do not depend on how a change feed is batched, ordered or replayed."""

from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from starmart.jobs import incremental
from starmart.operators.changes import split_by_time
from starmart.plans import queries
from starmart.plans.marketplace import Marketplace
from starmart.sources.folders import FolderStore
from starmart.sql_specs import SqlSpecs
from tests.compare import assert_matches_sql, collect_sorted_rows


@pytest.fixture
def market(spark, awkward_dir):
    return Marketplace.from_folder(spark, awkward_dir)


@pytest.fixture
def store(spark, tmp_path):
    return FolderStore(spark, str(tmp_path))


def test_order_upsert_handles_out_of_order_and_duplicate_batches(
    market, store, awkward_dir
):
    incremental.seed_current_orders(store, market.orders_clean)
    older_df, newer_df = split_by_time(market.table("order_updates"), "changed_at", 2)
    for batch_df in (newer_df, older_df, older_df):
        incremental.merge_order_updates(store, batch_df)
    assert_matches_sql(
        incremental.get_order_table(store).read(),
        SqlSpecs().statement("upsert_orders"),
        awkward_dir,
    )


def test_failed_merge_leaves_table_unchanged(market, store):
    original_rows = collect_sorted_rows(
        incremental.seed_current_orders(store, market.orders_clean)
    )
    failing_df = market.table("order_updates").withColumn(
        "order_status", F.raise_error("bad feed").cast("string")
    )
    with pytest.raises(Exception, match="bad feed"):
        incremental.merge_order_updates(store, failing_df)
    assert (
        collect_sorted_rows(incremental.get_order_table(store).read()) == original_rows
    )


def test_merchant_merge_ignores_stale_and_replayed_updates(
    spark, market, store, awkward_dir
):
    original_df = store.replace(
        "dim_merchant", queries.dim_merchant(spark, awkward_dir)
    )
    updates_df = market.table("seller_updates")
    merged_df = incremental.merge_merchant_updates(store, updates_df)
    assert set(collect_sorted_rows(original_df, "merchant_key", "merchant_id")) < set(
        collect_sorted_rows(merged_df, "merchant_key", "merchant_id")
    )
    for replay_df in (split_by_time(updates_df, "changed_at", 2)[0], updates_df):
        assert collect_sorted_rows(
            incremental.merge_merchant_updates(store, replay_df)
        ) == collect_sorted_rows(merged_df)


def test_fact_merge_is_idempotent_for_keys_and_measures(
    spark, market, store, awkward_dir
):
    store.replace("fact_orders", queries.source_grain_orders(spark, awkward_dir))
    merge_args = (
        store,
        market.table("order_updates"),
        market,
        queries.dim_customer(spark, awkward_dir),
    )
    first_run_df = incremental.merge_order_fact(*merge_args)
    second_run_df = incremental.merge_order_fact(*merge_args)
    assert collect_sorted_rows(first_run_df.drop("load_action")) == collect_sorted_rows(
        second_run_df.drop("load_action")
    )
    assert ("inserted",) in collect_sorted_rows(first_run_df, "load_action") and (
        "inserted",
    ) not in collect_sorted_rows(second_run_df, "load_action")


def test_late_arriving_updates_do_not_overwrite_newer_fact_rows(
    spark, market, store, awkward_dir
):
    fact_df = queries.source_grain_orders(spark, awkward_dir)
    customers_df = queries.dim_customer(spark, awkward_dir)
    batches = split_by_time(market.table("order_updates"), "changed_at", 2)
    results = []
    for batch_sequence in (batches, reversed(batches)):
        store.replace("fact_orders", fact_df)
        for batch_df in batch_sequence:
            merged_df = incremental.merge_order_fact(
                store, batch_df, market, customers_df
            )
        results.append(
            collect_sorted_rows(merged_df.drop("fact_order_key", "load_action"))
        )
    assert results[0] == results[1]


def test_small_batch_writes_only_delta_rows_until_compaction(
    spark, store, tmp_path, sample_dir
):
    market = Marketplace.from_folder(spark, sample_dir)
    initial_count = incremental.seed_current_orders(store, market.orders_clean).count()
    updates_df = market.table("order_updates")
    for offset in (0, 10):
        incremental.merge_order_updates(
            store, updates_df.orderBy("update_id").offset(offset).limit(10)
        )
    assert (
        initial_count
        < spark.read.parquet(f"{tmp_path}/*/v*/*.parquet").count()
        <= initial_count + 20
    )

    order_table = replace(incremental.get_order_table(store), compact_at=0.01)
    order_table.revise(updates_df.drop("received_at"))
    assert collect_sorted_rows(
        store.read(incremental.CURRENT_ORDERS)
    ) == collect_sorted_rows(order_table.read())
    incremental.merge_order_updates(store, updates_df.orderBy("update_id").limit(50))
    assert_matches_sql(
        order_table.read(), SqlSpecs().statement("upsert_orders"), sample_dir
    )
