"""Tests for what each micro-batch of the transaction stream joins and materializes, using a synthetic order."""

from decimal import Decimal

from starmart.plans import tables
from starmart.streaming import staging
from starmart.streaming.runner import StreamConfig
from tests.compare import collect_sorted_rows
from tests.test_streaming import InboxWriter, make_order_item


def test_non_hot_orders_are_joined_without_materialization(
    spark, tmp_path, monkeypatch
):
    materialized = []
    monkeypatch.setattr(
        staging, "materialize", lambda df: materialized.append(df) or df
    )
    writers = [InboxWriter(spark, tmp_path, source) for source in tables.ORDER_SOURCES]
    target = str(tmp_path / "transactions")
    config = StreamConfig(str(tmp_path / "checkpoint"), state_partitions=2)
    order = ("o1", *[None] * 7)
    payment = ("o1", 1, "voucher", 1, Decimal(1))
    for item_number in (1, 2):
        source_rows = [
            [order],
            [make_order_item(item_number, price=Decimal(item_number))],
            [payment],
        ]
        staging.stream_transactions(
            *map(InboxWriter.deliver, writers, source_rows), target, config
        ).awaitTermination()
    assert (
        collect_sorted_rows(spark.read.parquet(target), staging.BATCH_ID, "price")
        == [(0, 1), (1, 2)]
        and not materialized
    )
