"""Live dashboard tables over the item stream and order feed. Each is updated by a stream and readable at any time."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starmart.functions.money import total
from starmart.functions.text import lower_text
from starmart.functions.times import (
    date_key,
    day_of,
    days_between,
    truncate_to_hour,
    parse_timestamp,
    seconds_between,
)
from starmart.operators.columns import drop_null_rows, union_all
from starmart.operators.dedupe import deduplicate_keep_latest
from starmart.operators.joins import lookup
from starmart.plans import staging
from starmart.plans.tables import (
    FEED_VERSION_COLUMNS,
    ESTIMATED_DELIVERY,
    SHIPPING_LIMIT,
)
from starmart.sources.folders import FolderStore
from starmart.streaming.live_table import LiveTable
from starmart.streaming.runner import ParquetStreamSource, StreamConfig

LATE_AFTER_SECONDS = 3600


class MerchantWorkload:
    """The units and item value due to ship, per merchant and shipping deadline date."""

    def __init__(self, store: FolderStore):
        self._table = LiveTable(
            store, "merchant_workload", ["merchant_id", "shipping_limit_date_key"]
        )

    def start(
        self, items: ParquetStreamSource, dim_merchant: DataFrame, config: StreamConfig
    ) -> StreamingQuery:
        """Start the query. Merchant keys are looked up after aggregation to avoid skew from high-volume merchants."""
        deadline = date_key(parse_timestamp(SHIPPING_LIMIT)).alias(
            "shipping_limit_date_key"
        )
        totals = (
            staging.filter_valid_items(staging.clean_items(items.stream()))
            .groupBy("merchant_id", deadline)
            .agg(F.count("*").alias("units"), total("price").alias("item_value"))
        )

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            self._table.write(
                lookup(batch_df, dim_merchant, "merchant_id", "merchant_key"), batch_id
            )

        return config.on_changes(write_batch, totals)

    def read(self) -> DataFrame:
        """Return the current totals. Merchants missing from the dimension are aggregated under a null key."""
        by_key = self._table.read().groupBy("merchant_key", "shipping_limit_date_key")
        return by_key.agg(
            F.sum("units").alias("units"), total("item_value").alias("item_value")
        )


class HourlyStatus:
    """Order feed message counts and arrival lag, per status and event-time hour."""

    def __init__(self, store: FolderStore):
        self._table = LiveTable(store, "hourly_status", ["hour_start", "status"])

    def start(self, feed: ParquetStreamSource, config: StreamConfig) -> StreamingQuery:
        status = F.coalesce(lower_text("order_status"), F.lit(staging.UNKNOWN))
        lag = seconds_between("changed_at", "received_at")
        hourly_stats = (
            feed.stream()
            .dropDuplicates(["update_id"])
            .groupBy(
                truncate_to_hour("changed_at").alias("hour_start"),
                status.alias("status"),
            )
            .agg(
                F.count("*").alias("message_count"),
                F.count_if(lag > LATE_AFTER_SECONDS).alias("late_count"),
                F.max(lag).alias("max_lag_seconds"),
            )
        )
        return config.on_changes(self._table.write, hourly_stats)

    def read(self) -> DataFrame:
        return self._table.read()


class OrderLifecycle:
    """The current status of each order, handling late, duplicate and out-of-order feed messages."""

    def __init__(self, store: FolderStore):
        self._table = LiveTable(store, "order_lifecycle", ["order_id"])

    def start(self, feed: ParquetStreamSource, config: StreamConfig) -> StreamingQuery:
        latest_update = F.max(
            F.struct(
                *FEED_VERSION_COLUMNS,
                "order_status",
                staging.lifecycle_status().alias("lifecycle_status")
            )
        )
        orders = (
            drop_null_rows(feed.stream(), ["order_id"])
            .dropDuplicates(["update_id"])
            .groupBy("order_id")
            .agg(latest_update.alias("newest"), F.count("*").alias("message_count"))
        )
        return config.on_changes(
            self._table.write, orders.select("order_id", "newest.*", "message_count")
        )

    def read(self) -> DataFrame:
        return self._table.read().select(
            "order_id",
            "update_id",
            "changed_at",
            "order_status",
            "lifecycle_status",
            "message_count",
        )


class OverdueOrders:
    """Alerts for orders that are still undelivered after their promised date.

    The as-of date comes from the feed's maximum event time. An order can become overdue without a new message, so
    open orders are kept on a watch list and each micro-batch checks all of them, not just those it updates.
    """

    _WATCHED, _ALERTS = "watched_orders", "overdue_orders"

    def __init__(self, store: FolderStore):
        self._store = store

    def start(self, feed: ParquetStreamSource, config: StreamConfig) -> StreamingQuery:
        status = staging.lifecycle_status().alias("lifecycle_status")
        latest_update = F.max(
            F.struct(
                *FEED_VERSION_COLUMNS,
                status,
                day_of(parse_timestamp(ESTIMATED_DELIVERY)).alias("promised_date")
            )
        )
        # Keep messages with a null order_id as one group, because they also advance the maximum event time.
        orders = (
            feed.stream()
            .groupBy("order_id")
            .agg(latest_update.alias("newest"))
            .select("order_id", "newest.*")
        )
        return config.on_changes(self._revise, orders)

    def read(self) -> DataFrame:
        return self._store.read(self._ALERTS)

    def _revise(self, batch_df: DataFrame, batch_id: int) -> None:
        """Merge a micro-batch into the watch list and recompute the alerts. Replaying a batch is idempotent.

        Closed orders are evicted from the watch list, and a row with a null ``order_id`` stores the maximum event time.
        """
        is_open = F.col("order_id").isNotNull() & F.col("lifecycle_status").isin(
            "pending", "in_transit"
        )
        max_event_time = F.max("changed_at").alias("changed_at")
        if self._store.exists(self._WATCHED):
            previous_df = self._store.read(self._WATCHED, batch_df.schema)
            batch_df = union_all(
                [batch_df, previous_df.where(is_open), previous_df.agg(max_event_time)]
            )
        watched_df = self._store.replace(
            self._WATCHED,
            deduplicate_keep_latest(batch_df, ["order_id"], FEED_VERSION_COLUMNS),
        )

        days_overdue = days_between(
            "promised_date", watched_df.agg(max_event_time).scalar()
        ).alias("days_overdue")
        alerts = watched_df.where(is_open).select(
            "order_id", "lifecycle_status", "promised_date", days_overdue
        )
        self._store.replace(self._ALERTS, alerts.where(F.col("days_overdue") > 0))
        for name in (self._WATCHED, self._ALERTS):
            self._store.discard_own_versions(name)
