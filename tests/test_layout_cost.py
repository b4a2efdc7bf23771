"""Tests for the read cost of laying out fact tables for lookups."""

import re

from pyspark.sql import functions as F

from starmart.jobs import queries
from starmart.operators.joins import lookup, resolve_surrogate_keys
from tests.compare import collect_sorted_rows


def test_surrogate_key_resolution_matches_lookups_and_preserves_clustering(
    spark, as_if_large
):
    fact_df = spark.range(1, 300).selectExpr(
        "id", "nullif(id % 7, 0) AS shop", "nullif(id % 11, 3) AS good", "-id AS own"
    )
    dim_df = spark.range(5).selectExpr(
        "id AS shop", "id AS good", "id + 10 AS shop_key", "id + 20 AS good_key"
    )

    def lookup_keys(df):
        return lookup(
            lookup(df, dim_df, "shop", "shop_key"), dim_df, "good", "good_key"
        )

    resolved_df = resolve_surrogate_keys(fact_df, "id", ["shop", "good"], lookup_keys)
    assert collect_sorted_rows(resolved_df) == collect_sorted_rows(
        lookup_keys(fact_df), "id", "own", "shop_key", "good_key"
    )
    partition_ids = [
        partition_id
        for *_, partition_id in collect_sorted_rows(
            resolved_df.select("*", F.spark_partition_id())
        )
    ]
    assert (
        sum(
            current_id != next_id
            for current_id, next_id in zip(partition_ids, partition_ids[1:])
        )
        < 5
    )
