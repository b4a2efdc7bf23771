"""Tests for the physical plan properties needed to scale on a cluster and handle data skew."""

import re
import time
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

from starmart.operators import dedupe, joins, ordering, skew
from starmart.plans import queries
from starmart.quality.queries import dropped_orders_audit, join_fanout_audit
from starmart.reports.queries import merchant_scorecard, open_order_backlog, payment_mix
from starmart.session import session_settings
from tests.compare import collect_sorted_rows


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame in which a third of the rows have key 0."""
    key = F.when(F.col("id") % 3 > 0, F.col("id")).otherwise(0)
    return (
        spark.range(60_000, numPartitions=16)
        .select(key, F.md5(F.col("id").cast("string")))
        .toDF("key", "load")
    )


def get_max_partition_share(df, partition_col):
    sizes = [
        row["count"]
        for row in df.select(partition_col.alias("part"), "*")
        .groupBy("part")
        .count()
        .collect()
    ]
    return max(sizes) / sum(sizes)


def test_lookup_triggers_skew_join_where_plain_join_does_not(
    as_if_large, skewed, final_plan
):
    key_counts = skewed.groupBy("key").count()

    def get_aggregation_plan(joined_df):
        return final_plan(joined_df.groupBy("key").agg(F.max("load"), F.max("count")))

    assert "skew=true" not in get_aggregation_plan(
        skewed.join(key_counts, "key", "left")
    )
    assert "skew=true" in get_aggregation_plan(
        joins.lookup(skewed, key_counts, "key", "count")
    )


def test_skew_is_detected_with_thousands_of_partitions(
    spark, as_if_large, skewed, final_plan
):
    settings = {
        "spark.sql.shuffle.partitions": "2100",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
    }
    with session_settings(
        spark, {**settings, "spark.sql.adaptive.advisoryPartitionSizeInBytes": "200k"}
    ):
        assert re.search(
            "AQEShuffleRead.*skewed",
            final_plan(joins.lookup(skewed, spark.range(9).toDF("key"), "key")),
        )


def test_skewed_right_side_of_left_join_is_split(
    spark, as_if_large, skewed, final_plan
):
    assert "skew=true" in final_plan(
        joins.join_details(spark.range(9000).toDF("key"), [skewed], "key", "left")
    )


def test_row_numbering_distributes_duplicates_across_tasks(as_if_large, skewed):
    assert (
        get_max_partition_share(
            ordering.number_rows(skewed.select("key"), "n"), F.input_file_name()
        )
        < 0.1
    )


def test_duplicates_are_dropped_within_partitions(skewed):
    keys = collect_sorted_rows(
        dedupe.drop_nearby_duplicates(skewed.select("key").replace(0, None))
    )
    assert (keys.count((None,)), len(set(keys))) == (16, 40_001)


def test_top_n_applies_partial_limit_before_shuffle(as_if_large, skewed, final_plan):
    assert re.search(
        "WindowGroupLimit.*Partial",
        final_plan(ordering.get_top_n_per_group(skewed, ["key"], ["load"], 3, "n")),
    )


@pytest.mark.parametrize("hot_key", [0, None])
def test_hot_keys_are_detected_and_isolated(spark, skewed, hot_key):
    df = skewed.union(skewed).replace(0, hot_key, "key")
    tables = [spark.range(5).toDF("key"), df]
    assert skew.find_hot_keys(tables, "key") == {hot_key: 1}
    sizes = [
        (split.hot, split.tables[1].count())
        for split in skew.separate_hot_keys(tables, "key")
    ]
    assert sizes == [(False, 80_000), (True, 40_000)]


def test_all_keys_are_treated_as_hot_when_hot_key_limit_is_exceeded(spark):
    df = spark.range(45_000_000).select((F.col("id") % 1500).alias("key"))
    assert skew.separate_hot_keys([df], "key") == [([df], True)]


@pytest.mark.parametrize(
    "query", [queries.merge_transactions, queries.transactions_clean, join_fanout_audit]
)
def test_each_order_source_is_shuffled_once(
    spark, sample_dir, as_if_large, final_plan, query
):
    assert final_plan(query(spark, sample_dir)).count("Exchange ") == 3


def test_dim_date_scans_and_shuffles_each_order_source_once(
    spark, sample_dir, as_if_large, final_plan
):
    plan = final_plan(queries.dim_date(spark, sample_dir))
    assert (plan.count("FileScan"), plan.count("Exchange ")) == (3, 4)


@pytest.mark.parametrize("query", [queries.fact_order_items, queries.fact_payments])
def test_no_join_shuffle_or_sort_after_fan_out(
    spark, sample_dir, as_if_large, final_plan, query
):
    after_fan_out, fan_out, _ = final_plan(query(spark, sample_dir)).partition(
        "inline(order_rows"
    )
    assert fan_out and not re.search("Join|Exchange|Sort", after_fan_out)


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, sample_dir, capsys):
    payment_mix(spark, sample_dir).explain("formatted")
    item_scan = re.search(
        r"raw_order_items.*\nPushedFilters: (.*)\nReadSchema: (.*)",
        capsys.readouterr().out,
    )
    assert "IsNotNull(price)" in item_scan[1] and "freight_value" not in item_scan[2]


def test_row_numbering_recovers_from_lost_shuffle_output(spark, as_if_large, skewed):
    """Simulate executor loss mid-stage by unregistering its map output, as Spark does for a lost executor."""
    spark_env = spark.sparkContext._jsc.sc().env()
    tracker = spark.sparkContext.statusTracker()
    df = skewed.distinct().select("key")
    disrupted_stages = []
    with session_settings(
        spark, {"spark.sql.shuffle.partitions": "200"}
    ), ThreadPoolExecutor() as pool:
        future = pool.submit(ordering.number_rows, df, "n")
        while not future.done():
            for job in filter(
                None, map(tracker.getJobInfo, tracker.getActiveJobsIds())
            ):
                stage = tracker.getStageInfo(max(job.stageIds))
                if (
                    stage
                    and stage.numTasks == 200
                    and stage.numCompletedTasks
                    and stage.stageId not in disrupted_stages
                ):
                    spark_env.mapOutputTracker().removeOutputsOnExecutor(
                        spark_env.executorId()
                    )
                    disrupted_stages.append(stage.stageId)
            time.sleep(0.01)
    assert any(
        tracker.getStageInfo(stage).currentAttemptId for stage in disrupted_stages
    )
    assert collect_sorted_rows(future.result()) == [
        (number, *row) for number, row in enumerate(collect_sorted_rows(df), 1)
    ]
