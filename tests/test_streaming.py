"""Streaming tests that stop each query after every input batch and restart it from its checkpoint."""

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from starmart.plans import staging, tables
from starmart.sources.folders import FolderStore
from starmart.streaming import boards
from starmart.streaming.live_table import LiveTable
from starmart.streaming.runner import ParquetStreamSource, StreamConfig
from starmart.streaming.staging import BATCH_ID, stream_clean_items, stream_transactions
from tests.compare import collect_sorted_rows


class InboxWriter:
    def __init__(self, spark, base_dir, table, **source_options):
        self._inbox = ParquetStreamSource(
            spark, str(base_dir / table.name), table, **source_options
        )

    def deliver(self, rows):
        """Append the rows to the source directory as one Parquet file and return the stream source."""
        source = self._inbox
        source.spark.createDataFrame(rows, source.table.schema).coalesce(
            1
        ).write.parquet(source.folder, "append")
        return source


def make_order_event(
    event_id,
    order_id,
    changed_at,
    status="shipped",
    delivered=None,
    promised=None,
    received=None,
):
    timestamps = [
        datetime.fromisoformat(ts) for ts in (changed_at, received or changed_at)
    ]
    return (
        event_id,
        order_id,
        "c1",
        status,
        None,
        None,
        "sent",
        delivered,
        promised and f"{promised} 00:00:00",
        *timestamps,
    )


def make_order_item(
    item_id, seller_id="s1", deadline="2017-01-03 10:00:00", price=Decimal(10)
):
    return ("o1", item_id, "p1", seller_id, deadline, price, None)


@pytest.fixture
def run(tmp_path):
    return StreamConfig(str(tmp_path / "checkpoint"))


@pytest.fixture
def store(spark, tmp_path):
    return FolderStore(spark, str(tmp_path / "live"))


@pytest.fixture
def feed(spark, tmp_path):
    return InboxWriter(spark, tmp_path, tables.ORDER_UPDATES)


@pytest.mark.parametrize("repetitive", [False, True])
def test_deduplicates_across_restarts(spark, tmp_path, run, capsys, repetitive):
    writer = InboxWriter(spark, tmp_path, tables.RAW_ITEMS, repetitive=repetitive)
    output_path = str(tmp_path / "items")
    for rows in (
        [make_order_item(1), make_order_item(1), (None,) * 7],
        [make_order_item(1), make_order_item(2), (None,) * 7],
    ):
        query = stream_clean_items(writer.deliver(rows), output_path, run)
        query.awaitTermination()
    assert collect_sorted_rows(spark.read.parquet(output_path), "order_id") == [
        ("o1",),
        ("o1",),
        (None,),
    ]
    query.explain()
    assert ("MapInArrow" in capsys.readouterr().out) == repetitive


def test_order_skewed_in_later_batch_is_split_across_files_and_written_once(
    spark, tmp_path, as_if_large, monkeypatch
):
    writers = [InboxWriter(spark, tmp_path, table) for table in tables.ORDER_SOURCES]
    output_path = str(tmp_path / "transactions")
    config = StreamConfig(str(tmp_path / "checkpoint"), state_partitions=8)
    unskewed_rows = [
        [("o1", *[None] * 7)],
        [make_order_item(0, price=Decimal(0))],
        [("o1", 1, "voucher", 1, Decimal(1))],
    ]
    sources = list(map(InboxWriter.deliver, writers, unskewed_rows))
    stream_transactions(*sources, output_path, config).awaitTermination()

    writers[1].deliver(
        [make_order_item(item_id, price=Decimal(item_id)) for item_id in range(20_000)]
    )
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="ZeroDivision"
    ):
        patch.setattr("starmart.streaming.staging.release", lambda _: 1 / 0)
        stream_transactions(*sources, output_path, config).awaitTermination()
    stream_transactions(*sources, output_path, config).awaitTermination()
    output_df = spark.read.parquet(output_path)
    assert collect_sorted_rows(output_df, "price") == [
        (item_id,) for item_id in range(20_000)
    ]
    assert (
        output_df.groupBy(F.input_file_name()).count().agg(F.max("count")).first()[0]
        < 6000
    )


def test_workload_counts_late_rows_and_groups_unknown_sellers(
    spark, tmp_path, run, store
):
    writer = InboxWriter(spark, tmp_path, tables.RAW_ITEMS)
    board = boards.MerchantWorkload(store)
    merchants_df = spark.createDataFrame(
        [(7, "s1")], "merchant_key bigint, merchant_id string"
    )
    first_batch = [
        make_order_item(1),
        make_order_item(2, deadline="2099-01-01 00:00:00"),
        make_order_item(3, " s1"),
        make_order_item(4, price=None),
    ]
    for rows in (
        first_batch,
        [
            make_order_item(1),
            make_order_item(5),
            make_order_item(6, "s9"),
            make_order_item(7, deadline="soon"),
        ],
    ):
        board.start(writer.deliver(rows), merchants_df, run).awaitTermination()
    expected = [
        (7, 20170103, 2, 20),
        (7, 20990101, 1, 10),
        (7, None, 1, 10),
        (None, 20170103, 2, 20),
    ]
    assert collect_sorted_rows(board.read()) == expected


def test_batch_retry_is_idempotent_after_post_write_failure(
    feed, run, store, monkeypatch
):
    board = boards.OrderLifecycle(store)
    original_write = LiveTable.write
    latest_event = make_order_event(2, "o1", "2017-03-02", delivered="junk")

    def write_and_crash(*args):
        original_write(*args)
        raise RuntimeError("power cut")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="power cut"
    ):
        patch.setattr(LiveTable, "write", write_and_crash)
        board.start(
            feed.deliver([latest_event, make_order_event(9, None, "2017-03-03")]), run
        ).awaitTermination()
    board.start(
        feed.deliver(
            [make_order_event(3, "o1", "2017-03-01", "canceled"), latest_event]
        ),
        run,
    ).awaitTermination()
    assert collect_sorted_rows(board.read()) == [
        ("o1", 2, datetime(2017, 3, 2), "shipped", "delivered", 2)
    ]


def test_late_event_updates_its_event_time_window(feed, run, store):
    board = boards.HourlyStatus(store)
    on_time_event = make_order_event(
        1, "o1", "2017-10-15 00:10", received="2017-10-15 01:10"
    )
    late_event = make_order_event(
        3, None, "2017-10-15 00:50", " SHIPPED", received="2017-10-16 00:50"
    )
    for rows in (
        [on_time_event, make_order_event(2, "o1", "2018-06-01", None)],
        [late_event, on_time_event],
    ):
        board.start(feed.deliver(rows), run).awaitTermination()
    assert collect_sorted_rows(board.read()) == [
        (datetime(2017, 10, 15), "shipped", 2, 1, 86_400),
        (datetime(2018, 6, 1), "unknown", 1, 0, 0),
    ]


def test_overdue_alerts_are_raised_for_idle_orders_and_cleared_on_cancellation(
    feed, run, store
):
    def collect_alerts_after(*events):
        board = boards.OverdueOrders(store)
        board.start(feed.deliver(list(events)), run).awaitTermination()
        return collect_sorted_rows(board.read())

    def make_alert(order_id):
        return (order_id, "in_transit", date(2017, 3, 5), 3)

    assert (
        collect_alerts_after(
            make_order_event(1, "o1", "2017-03-05 23:00", promised="2017-03-05")
        )
        == []
    )
    assert collect_alerts_after(
        make_order_event(2, "o9", "2017-03-08", delivered="yes")
    ) == [make_alert("o1")]
    assert (
        collect_alerts_after(
            make_order_event(3, "o1", "2017-03-06", "canceled", promised="2017-03-05")
        )
        == []
    )
    stale_events = [
        make_order_event(event_id, order_id, "2017-03-01", promised="2017-03-05")
        for event_id, order_id in [(4, "o1"), (5, "o2")]
    ]
    assert collect_alerts_after(*stale_events) == [make_alert("o2")]


def test_running_stream_processes_new_files_without_changing_session_conf(
    spark, feed, store, tmp_path
):
    board = boards.OrderLifecycle(store)
    config = StreamConfig(str(tmp_path / "checkpoint"), "200 milliseconds", 2)
    original_conf = spark.conf.getAll
    query = board.start(feed.deliver([make_order_event(1, "o1", "2017-03-01")]), config)
    try:
        feed.deliver([make_order_event(2, "o1", "2017-03-02", "canceled")])
        query.processAllAvailable()
    finally:
        query.stop()
    assert collect_sorted_rows(board.read(), "lifecycle_status", "message_count") == [
        ("cancelled", 2)
    ]
    assert spark.conf.getAll == original_conf


def test_compaction_keeps_only_current_rows(spark, store):
    table = LiveTable(store, "totals", ["key"], compact_every=3)
    for batch_id, rows in enumerate(
        [[("a", 9), (None, 1)], [("a", 2)], [(None, 0), ("b", 5)]]
    ):
        table.write(spark.createDataFrame(rows, "key string, total int"), batch_id)
    assert collect_sorted_rows(table.read()) == [("a", 2), ("b", 5), (None, 0)]
    assert store.read("totals").count() == 3
