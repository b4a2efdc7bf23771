"""Tests for the warehouse jobs on a handwritten dataset. The corrupt files and failures are also synthetic."""

import logging
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from starmart.jobs import loads
from starmart.plans import facts, tables
from starmart.plans.star import build_star
from starmart.session import session_settings
from starmart.sources.folders import FolderStore
from tests import tiny
from tests.compare import collect_sorted_rows

LOAD_TIME = datetime(2019, 1, 1, 12)
STAR_ROW_COUNTS = dict(
    zip([table.name for table in tables.STAR_TABLES], [3, 2, 3, 4, 11, 5, 13, 13])
)
MEASURES = (
    "order_id",
    "item_count",
    "distinct_product_count",
    "total_item_value",
    "total_payment_value",
)


def test_each_append_records_its_load_timestamp(spark, tmp_path):
    store = FolderStore(spark, str(tmp_path))
    loads.append_load(store, "numbers", spark.range(1), LOAD_TIME)
    loads.append_load(store, "numbers", spark.range(1, 2))
    (_, first_load_time), (_, second_load_time) = collect_sorted_rows(
        store.read("numbers")
    )
    assert first_load_time == LOAD_TIME
    assert (
        timedelta(0)
        <= datetime.now(timezone.utc) - second_load_time.replace(tzinfo=timezone.utc)
        < timedelta(minutes=5)
    )


def test_clustered_files_are_partitioned_by_month_and_key_range(spark, tmp_path):
    date_key = F.when(F.col("id") % 10 > 0, 20170105 + F.col("id") % 2 * 100)
    df = spark.range(4000).select(
        "id", date_key.alias("day"), (F.col("id") * 7919 % 1000).alias("customer")
    )
    store = FolderStore(spark, str(tmp_path))
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        stored_df = loads.write_clustered(
            store, "facts", df, "day", ["customer", "id"], "month"
        )
    assert collect_sorted_rows(stored_df.drop("month")) == collect_sorted_rows(df)
    partition_dirs = {path.name for path in Path(store.path("facts")).glob("month=*")}
    assert partition_dirs == {"month=0", "month=201701", "month=201702"}
    file_ranges_df = (
        stored_df.where("month = 201702")
        .groupBy(F.input_file_name())
        .agg(F.min("customer"), F.max("customer"))
    )
    bounds = [
        bound
        for _, *key_range in sorted(file_ranges_df.collect(), key=lambda row: row[1:])
        for bound in key_range
    ]
    assert len(bounds) > 2 and bounds == sorted(bounds)

    loads.write_clustered(store, "facts", df.limit(0), "day", ["customer"], "month")
    assert store.read("facts").columns == stored_df.columns
