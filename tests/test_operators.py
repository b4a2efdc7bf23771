import random
from collections import Counter
from datetime import date, datetime, timedelta
from decimal import Decimal
from itertools import accumulate
from statistics import median

import pytest
from pyspark.sql import functions as F

from starmart.functions.text import title_text
from starmart.operators import (
    changes,
    columns,
    dedupe,
    dimensions,
    history,
    joins,
    ordering,
    profiling,
)
from starmart.session import session_settings
from tests.compare import sort_rows, collect_sorted_rows


@pytest.fixture
def many_ranges(spark):
    """Disable AQE partition coalescing so small shuffles span multiple partitions, as large ones would."""
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        yield


def test_column_names_are_normalized_and_renamed(spark):
    df = spark.createDataFrame([(1, 2, 3)], [" Seller ID ", "unit-price", "v1.2"])
    renamed = columns.normalize_columns(
        df, {"seller_id": "merchant_id", "absent": "other"}
    )
    assert renamed.columns == ["merchant_id", "unit_price", "v1.2"]
    assert collect_sorted_rows(profiling.profile_table(renamed)) == [(1, 3, 0)]


def test_column_name_collisions_are_rejected(spark):
    with pytest.raises(ValueError, match="payment_type"):
        columns.normalize_columns(
            spark.createDataFrame([(1, 2)], ["payment_type", "Payment Type"])
        )


def test_missing_timestamp_columns_are_skipped_with_a_warning(spark, caplog):
    df = spark.createDataFrame([("2017-01-01 10:00:00",), ("soon",)], "at string")
    assert collect_sorted_rows(columns.parse_timestamps(df, ["at", "gone"])) == [
        (datetime(2017, 1, 1, 10),),
        (None,),
    ]
    assert collect_sorted_rows(
        profiling.audit_timestamps(df, ["at", "lost"]), "column_name", "invalid_count"
    ) == [("at", 1)]
    assert profiling.audit_timestamps(df, ["lost"]).isEmpty()
    assert "gone" in caplog.text and "lost" in caplog.text


def test_rows_are_counted_across_tables(spark):
    assert (
        profiling.count_total_rows(
            {"some": spark.range(3), "none": spark.range(0), "more": spark.range(4)}
        )
        == 7
    )


def test_deduplication_keeps_whole_rows_by_sort_order(spark):
    rows = [("k", None, 1), ("k", "b", 3), ("k", "a", 2), (None, "z", None)]
    df = spark.createDataFrame(rows, "key string, v string, at int")
    assert collect_sorted_rows(dedupe.deduplicate_keep_first(df, ["key"])) == [
        ("k", "a", 2),
        (None, "z", None),
    ]
    assert collect_sorted_rows(dedupe.deduplicate_keep_first(df, ["key"], ["at"])) == [
        ("k", None, 1),
        (None, "z", None),
    ]
    assert collect_sorted_rows(dedupe.deduplicate_keep_latest(df, ["key"], ["at"])) == [
        ("k", "b", 3),
        (None, "z", None),
    ]


def test_dimension_can_deduplicate_by_source_order(spark):
    rows = [(" b", "zinc", 1), ("b", "alum", 2), ("a", None, 3), (None, "x", 4)]
    df = spark.createDataFrame(rows, ["id", "name", "line"])
    dimension = dimensions.Dimension("key", "id", {"name": title_text})
    assert collect_sorted_rows(dimension.build(df)) == [
        (1, "a", None),
        (2, "b", "Alum"),
    ]
    assert collect_sorted_rows(dimension.build(df, order_by=["line"])) == [
        (1, "a", None),
        (2, "b", "Zinc"),
    ]
    assert collect_sorted_rows(dimension.keys(df)) == [(1, "a"), (2, "b")]


def test_dates_outside_date_dimension_get_null_keys(spark):
    dim_date = dimensions.build_date_dimension(
        spark.createDataFrame([(date(2017, 1, 1),)], ["day"]), ["day"]
    )
    df = spark.createDataFrame(
        [("2017-01-01 23:59:59",), ("2017-01-02 00:00:00",), ("never",)], ["at"]
    )
    resolved = dimensions.resolve_date_keys(df, dim_date, {"key": "at"})
    assert collect_sorted_rows(resolved, "key") == [(20170101,), (None,), (None,)]


def test_sorting_is_by_code_point_with_nulls_last(spark):
    values = ["B", "a", "é", "\uffee", "😀", None]
    df = spark.createDataFrame([(value,) for value in reversed(values)], "v string")
    assert [row.v for row in ordering.sort_by_key(df, "v").collect()] == values
    assert [row.v for row in ordering.preview(df, 2, ["v"]).collect()] == values[:2]


@pytest.mark.parametrize("partitions", [1, 13])
def test_row_numbers_are_gapless_regardless_of_partitioning(
    spark, many_ranges, partitions
):
    values = [7] * 400 + list(range(800)) + [None] * 5
    df = spark.createDataFrame([(value,) for value in values], "v int").repartition(
        partitions
    )
    expected = [
        (number, *row)
        for number, row in enumerate(sort_rows((value,) for value in values), 11)
    ]
    assert collect_sorted_rows(ordering.number_rows(df, "n", start=11)) == expected


def test_running_totals_continue_across_partitions(spark, many_ranges):
    amounts = [
        Decimal(index % 7 - 3) / 4 if index % 5 else None for index in range(500)
    ]
    df = spark.createDataFrame(list(enumerate(amounts)), "at int, amount decimal(14,2)")
    result = ordering.add_running_totals(df, ["at"], {"so_far": "amount"})
    assert collect_sorted_rows(result, "at", "so_far") == list(
        enumerate(accumulate(amount or 0 for amount in amounts))
    )


def test_medians_of_groups_spanning_partitions(spark, many_ranges):
    rng = random.Random(0)
    groups = {
        key: [rng.uniform(-9, 9) for _ in range(size)]
        for key, size in [("a", 1), ("hot", 700), (None, 2)]
    }
    rows = [(key, value) for key, values in groups.items() for value in [*values, None]]
    result = ordering.compute_group_medians(
        spark.createDataFrame(rows, "key string, v double"), ["key"], ["v"]
    )
    assert collect_sorted_rows(result) == [
        (key, pytest.approx(median(values))) for key, values in groups.items()
    ]


def test_join_details_matches_plain_left_joins(spark):
    parents = spark.createDataFrame(
        [(1, "a"), (1, "b"), (2, "c"), (3, "d"), (None, "e")], "id int, p string"
    )
    details_x = spark.createDataFrame(
        [(1, 10), (1, 10), (2, None), (9, 90), (None, 0)], "id bigint, x int"
    )
    details_y = spark.createDataFrame([(1, 5), (1, 6), (3, 7)], "id int, y int")
    expected = parents.join(details_x, "id", "left").join(details_y, "id", "left")
    assert collect_sorted_rows(
        joins.join_details(parents, [details_x, details_y], "id", "left")
    ) == collect_sorted_rows(expected)


def test_diff_detects_added_changed_and_removed_rows(spark):
    before = spark.createDataFrame(
        [(1, None, "x"), (2, None, "x"), (3, "a", "x")], "id int, a string, b string"
    )
    after = spark.createDataFrame(
        [(1, None, "x"), (2, "", "x"), (4, None, None)], before.schema
    )
    actual = collect_sorted_rows(
        changes.diff_tables(before, after, "id", ["a", "b"]),
        "id",
        "change_type",
        "changed_columns",
    )
    assert actual == [(2, "changed", ["a"]), (3, "removed", []), (4, "added", [])]


def test_split_by_time_assigns_each_row_to_one_batch(spark):
    times = [
        datetime(2017, 10, 14, 23) + timedelta(minutes=20 * step) for step in range(10)
    ]
    feed = spark.createDataFrame([(time,) for time in times], "at timestamp_ntz")
    batches = [
        collect_sorted_rows(batch) for batch in changes.split_by_time(feed, "at", 3)
    ]
    assert all(batches) and [time for batch in batches for (time,) in batch] == times


def test_scd2_versions_and_as_of_lookup_for_key_spanning_partitions(spark, many_ranges):
    rng = random.Random(0)
    states = [
        ("hot", at, rng.choice(["x", "y", None])) for at in [None, *range(0, 600, 2)]
    ] + [("new", 50, None)]
    states_df = spark.createDataFrame(states, "key string, valid_from int, v string")
    versions = history.build_scd2_versions(states_df, "key", ["v"])

    version_starts = [
        curr
        for prev, curr in zip([None, *states], states)
        if prev is None or prev[::2] != curr[::2]
    ]
    version_counts, expected = Counter(), []
    for (key, start, value), next_version in zip(
        version_starts, [*version_starts[1:], (None,)]
    ):
        version_counts[key] += 1
        end = next_version[1] if next_version[0] == key else None
        expected.append((key, version_counts[key], value, start, end, end is None))
    assert collect_sorted_rows(versions) == expected

    def get_version_as_of(key, at):
        started = [
            row[1]
            for row in expected
            if row[0] == key and at is not None and (row[3] is None or row[3] <= at)
        ]
        return max(started, default=None)

    lookups = [
        (key, at)
        for key in ["hot", "new", "other", None]
        for at in [None, 50, 50, *range(-3, 610, 7)]
    ]
    lookups_df = spark.createDataFrame(lookups, "key string, at int")
    result = history.lookup_as_of(lookups_df, versions, "key", "at", ["version"])
    assert collect_sorted_rows(result) == sort_rows(
        (*lookup, get_version_as_of(*lookup)) for lookup in lookups
    )


def test_as_of_lookup_returns_null_in_gap_between_versions(spark):
    versions = spark.createDataFrame(
        [("k", 0, 5, "a"), ("k", 8, 9, "b")], ["key", "valid_from", "valid_to", "v"]
    )
    lookups_df = spark.range(4, 10).select(F.lit("k").alias("key"), "id")
    actual = collect_sorted_rows(
        history.lookup_as_of(lookups_df, versions, "key", "id", ["v"])
    )
    assert [row[-1] for row in actual] == ["a", None, None, None, "b", None]
