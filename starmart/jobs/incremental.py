"""Incremental loads that update stored tables from change feeds instead of running a full refresh.

The current orders and order fact tables are merge-on-read: updates append only the changed rows, so read them through
``get_order_table``. A failed merge leaves the target table unchanged.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.times import TIMESTAMP
from starmart.operators.changes import (
    diff_tables,
    upsert_with_stable_keys,
    assign_stable_surrogate_keys,
)
from starmart.operators.columns import (
    conform_to_schema,
    drop_null_rows,
    add_load_timestamp,
    union_all,
    with_optional_columns,
)
from starmart.operators.dedupe import (
    first_known,
    deduplicate_keep_first,
    deduplicate_keep_latest,
)
from starmart.operators.history import build_scd2_versions, lookup_as_of
from starmart.operators.joins import semi_join, lookup
from starmart.plans import facts, staging, tables
from starmart.plans.dimensions import MERCHANT, get_address_cleaners
from starmart.plans.marketplace import Marketplace
from starmart.plans.tables import FEED_VERSION_COLUMNS, PURCHASED
from starmart.sources.folders import FolderStore
from starmart.sources.revised import MergeOnReadTable
from starmart.sources.scratch import materialize

CURRENT_ORDERS = "current_orders"
MERCHANT_HISTORY = "merchant_history"

_ORDER_ATTRIBUTE_COLUMNS = [
    name for name in tables.RAW_ORDERS.columns if name != "order_id"
]


def first_values_per_order(feed: DataFrame) -> DataFrame:
    """Return each order's first non-null value per column (e.g. the original delivery estimate) and message count."""
    updates = (
        drop_null_rows(feed, ["order_id"])
        .select("update_id", *tables.RAW_ORDERS.columns)
        .distinct()
    )
    first_value_exprs = [
        first_known(name, "update_id") for name in _ORDER_ATTRIBUTE_COLUMNS
    ]
    return updates.groupBy("order_id").agg(
        *first_value_exprs, F.count("*").alias("message_count")
    )


def get_order_table(store: FolderStore, name: str = CURRENT_ORDERS) -> MergeOnReadTable:
    """Return the current orders or the order fact as a merge-on-read table that includes appended updates."""
    return MergeOnReadTable(store, name, "order_id", FEED_VERSION_COLUMNS)


def seed_current_orders(store: FolderStore, orders: DataFrame) -> DataFrame:
    """Initialize the current orders table from an export, deduplicating each order to the row that sorts first."""
    deduplicated = deduplicate_keep_first(
        drop_null_rows(orders, ["order_id"]), ["order_id"]
    )
    return store.replace(
        CURRENT_ORDERS,
        with_optional_columns(
            deduplicated, {"update_id": "bigint", "changed_at": TIMESTAMP}
        ),
    )


def merge_order_updates(store: FolderStore, batch: DataFrame) -> None:
    """Upsert the latest update for each order in the batch, unless the stored row is newer."""
    get_order_table(store).revise(
        batch.select(*tables.RAW_ORDERS.columns, *FEED_VERSION_COLUMNS)
    )


def diff_orders(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the orders that a load inserted or updated, with the changed columns and the old and new status."""
    return diff_tables(before, after, "order_id", _ORDER_ATTRIBUTE_COLUMNS).select(
        "order_id",
        "change_type",
        "changed_columns",
        F.col("old.order_status").alias("old_status"),
        F.col("new.order_status").alias("new_status"),
    )


def merge_order_fact(
    store: FolderStore,
    feed: DataFrame,
    marketplace: Marketplace,
    dim_customer: DataFrame,
) -> DataFrame:
    """Recompute the orders in the change feed and upsert them into the stored source-grain order fact.

    Existing surrogate keys are preserved, so the detail facts remain valid. ``load_action`` records whether this load
    ``inserted``, ``updated`` or ``kept`` a row. Upserted rows store their feed version, so late-arriving older updates
    are ignored.
    """
    fact_table = get_order_table(store, tables.FACT_ORDERS.name)
    surrogate_key = tables.FACT_ORDERS.primary_key
    latest_updates = materialize(fact_table.not_outdated(feed))
    items = staging.clean_items(
        semi_join(marketplace.table(tables.RAW_ITEMS.name), latest_updates, "order_id")
    )
    payments = staging.clean_payments(
        semi_join(
            marketplace.table(tables.RAW_PAYMENTS.name), latest_updates, "order_id"
        )
    )
    upserts = lookup(
        facts.summarize_sources(latest_updates, items, payments),
        latest_updates,
        "order_id",
        *FEED_VERSION_COLUMNS
    )

    existing = with_optional_columns(
        fact_table.read(), dict(feed.select(*FEED_VERSION_COLUMNS).dtypes)
    )
    upserts = conform_to_schema(
        add_load_timestamp(facts.resolve_order_keys(upserts, dim_customer)),
        dict(existing.drop(surrogate_key).dtypes),
    )
    upserts = assign_stable_surrogate_keys(
        existing, materialize(upserts), "order_id", surrogate_key
    )
    fact_table.revise(upserts.select(*existing.columns))
    return lookup(fact_table.read(), upserts, "order_id", "load_action").fillna(
        {"load_action": "kept"}
    )


def merge_merchant_updates(
    store: FolderStore, feed: DataFrame, country: str = staging.DEFAULT_COUNTRY
) -> DataFrame:
    """Upsert each merchant's latest address into the dimension, assigning new merchants the next surrogate keys.

    The table stores the feed version of each address, so late-arriving older updates are ignored.
    """
    table_name = tables.DIM_MERCHANT.name
    natural_key = MERCHANT.natural_key
    existing = with_optional_columns(
        store.read(table_name), {"changed_at": TIMESTAMP, "update_id": "bigint"}
    )
    updates = _clean_addresses(feed, country)
    candidates = updates.unionByName(
        semi_join(existing, updates, natural_key).drop(MERCHANT.surrogate_key)
    )
    merged = upsert_with_stable_keys(
        existing,
        deduplicate_keep_latest(candidates, [natural_key], FEED_VERSION_COLUMNS),
        natural_key,
        MERCHANT.surrogate_key,
    )
    return store.replace(
        table_name, merged.select(*existing.columns), store.label(table_name)
    )


def write_merchant_history(
    store: FolderStore, merchants: DataFrame, feed: DataFrame
) -> DataFrame:
    """Write the SCD Type 2 history of merchant addresses, using the dimension's address as the initial version."""
    natural_key = MERCHANT.natural_key
    address_changes = deduplicate_keep_latest(
        _clean_addresses(feed).drop("country"),
        [natural_key, "changed_at"],
        ["update_id"],
    )
    address_columns = list(get_address_cleaners("merchant"))
    addresses = union_all([merchants, address_changes]).select(
        natural_key, *address_columns, F.col("changed_at").alias("valid_from")
    )
    return store.replace(
        MERCHANT_HISTORY, build_scd2_versions(addresses, natural_key, address_columns)
    )


def items_with_merchant_as_of(
    items: DataFrame, order_headers: DataFrame, history: DataFrame
) -> DataFrame:
    """Join each item to its purchase time and to its merchant's version, city and state as of that time."""
    purchased_items = lookup(items, order_headers, "order_id", PURCHASED).select(
        "order_id",
        "order_item_id",
        "merchant_id",
        "price",
        F.col(PURCHASED).alias("purchased_at"),
    )
    return lookup_as_of(
        purchased_items,
        history,
        "merchant_id",
        "purchased_at",
        ["version", "merchant_city", "merchant_state"],
    )


def _clean_addresses(
    feed: DataFrame, country: str = staging.DEFAULT_COUNTRY
) -> DataFrame:
    return MERCHANT.tidy(
        staging.normalize_source_columns(feed).withColumn("country", F.lit(country)),
        *FEED_VERSION_COLUMNS
    )
