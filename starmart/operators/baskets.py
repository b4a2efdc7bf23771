"""Market basket analysis based on item co-occurrence.

The ``basket_items`` input must hold distinct, non-null ``(basket, item)`` rows and be cheap to rescan. Results are
exact for baskets of any size and are computed without enumerating every item pair in each basket.
"""

from fractions import Fraction
from functools import partial
from math import ceil

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.columns import drop_null_rows, union_all
from starmart.operators.joins import semi_join, lookup, splittable_join
from starmart.session import run_concurrently
from starmart.sources.scratch import materialize, replace_checkpoint

# Target number of items per block. A task pairs each block with the other items in its basket.
_BLOCK_SIZE = 256


def materialize_basket_items(
    df: DataFrame, basket_col: str, item_col: str
) -> DataFrame:
    """Materialize the distinct, non-null values of two columns as ``(basket, item)``."""
    return materialize(
        drop_null_rows(df, [basket_col, item_col])
        .select(basket_col, item_col)
        .toDF("basket", "item")
        .distinct()
    )


def find_frequent_pairs(basket_items: DataFrame) -> DataFrame:
    """Return the pairs ``item_a < item_b`` that co-occur in at least two baskets, with the count as ``shared``.

    If two items share two baskets, the smaller one cannot be either item's largest basket. Each item is therefore
    pruned from its largest basket before candidate generation, and one lookup per candidate restores the exact count.
    A very large basket thus generates pairs only among items that also appear in even larger baskets.
    """
    return _count_repeated_pairs(
        materialize(
            splittable_join(
                basket_items, _get_multi_item_baskets(basket_items), "basket"
            )
        )
    )


def group_equivalent_items(basket_items: DataFrame) -> DataFrame:
    """Map each ``item`` to the smallest item in exactly the same baskets (``twin``), with group size as ``weight``.

    Equivalent items have identical co-occurrences, so one can represent the group. Basket sets are compared by
    128-bit digests.
    """
    digest = F.array(
        *(F.bit_xor(F.xxhash64(F.lit(seed), "basket")) for seed in (1, 2))
    ).alias("digest")
    digests = basket_items.groupBy("item").agg(digest)
    groups = digests.groupBy("digest").agg(
        F.min("item").alias("twin"), F.count("*").alias("weight")
    )
    return materialize(splittable_join(digests, groups, "digest").drop("digest"))


def collapse_equivalent_items(
    basket_items: DataFrame, item_groups: DataFrame
) -> DataFrame:
    """Keep only the representative of each group from ``group_equivalent_items``, and add its ``weight``."""
    return materialize(
        splittable_join(
            basket_items,
            item_groups.where(F.col("item") == F.col("twin")).drop("twin"),
            "item",
        )
    )


def symmetrize_pairs(pairs: DataFrame) -> DataFrame:
    """Emit each pair from ``find_frequent_pairs`` in both directions, as ``item``, ``other`` and ``shared``."""
    directions = [("item_a", "item_b"), ("item_b", "item_a")]
    pair_structs = [
        F.struct(F.col(src_col).alias("item"), F.col(dst_col).alias("other"))
        for src_col, dst_col in directions
    ]
    return pairs.select(F.inline(F.array(*pair_structs)), "shared")


def compute_item_pagerank(
    basket_items: DataFrame, iterations: int = 10, damping: float = 0.85
) -> DataFrame:
    """Compute the PageRank ``score`` and ``neighbour_count`` of each item that shares a basket with another.

    The edge list is never built. An item's incoming contribution is the sum of its basket totals, minus its own
    contributions and the overcount from the few neighbours it shares more than one basket with. Equivalent items
    have equal scores and are collapsed into one node, so identical baskets generate no pairs regardless of size.
    """
    encoded_items, item_names = _encode_numeric_ids(basket_items)
    item_groups = group_equivalent_items(encoded_items)
    encoded_items = collapse_equivalent_items(encoded_items, item_groups)
    pair_overcounts = symmetrize_pairs(
        find_frequent_pairs(encoded_items.select("basket", "item"))
    )
    pair_overcounts = lookup(
        pair_overcounts,
        item_groups.withColumnRenamed("item", "other"),
        "other",
        "weight",
    )
    pair_overcounts = pair_overcounts.select(
        "item", "other", ((F.col("shared") - 1) * F.col("weight")).alias("times")
    )
    self_overcounts = encoded_items.groupBy("item").agg(
        ((F.count("*") - 1) * F.max("weight") + 1).alias("times")
    )
    overcounts = materialize(
        pair_overcounts.unionByName(self_overcounts.withColumn("other", F.col("item")))
    )

    degree_terms = union_all(
        [
            encoded_items.select("item", "size"),
            overcounts.select("item", (-F.col("times")).alias("size")),
        ]
    )
    degrees = materialize(
        degree_terms.groupBy("item").agg(F.sum("size").alias("neighbour_count"))
    )
    uniform_score = 1 / max(item_groups.count(), 1)
    scores = degrees.withColumn("score", F.lit(uniform_score))
    for _ in range(iterations):
        contributions = scores.select(
            "item", (F.col("score") / F.col("neighbour_count")).alias("flow")
        )
        weighted_sum = F.sum(F.col("flow") * F.col("weight")).alias("flow")
        basket_totals = (
            splittable_join(encoded_items, contributions, "item")
            .groupBy("basket")
            .agg(weighted_sum)
        )
        inflows = splittable_join(encoded_items, basket_totals, "basket").select(
            "item", "flow"
        )
        corrections = splittable_join(
            overcounts, contributions.withColumnRenamed("item", "other"), "other"
        )
        corrections = corrections.select(
            "item", (-F.col("times") * F.col("flow")).alias("flow")
        )
        score = ((1 - damping) * uniform_score + damping * F.sum("flow")).alias("score")
        flows_by_item = union_all([inflows, corrections, degrees]).groupBy("item")
        scores = replace_checkpoint(
            scores,
            flows_by_item.agg(F.max("neighbour_count").alias("neighbour_count"), score),
        )
    item_scores = splittable_join(
        item_groups.join(item_names, "item"),
        scores.withColumnRenamed("item", "twin"),
        "twin",
    )
    return item_scores.select(F.col("name").alias("item"), "neighbour_count", "score")


def find_frequent_itemsets(
    basket_items: DataFrame, min_support: Fraction, min_baskets: int
) -> DataFrame:
    """Return each itemset that meets both thresholds as sorted ``items``, with its basket count and support.

    Infrequent items cannot be in a frequent itemset, so they are pruned before running Spark's parallel FP-growth.
    This caps each basket at ``mean basket size / min_support`` items, regardless of its original size.
    """
    basket_count = basket_items.select("basket").distinct().count()
    min_count = max(min_baskets, ceil(min_support * basket_count))
    frequent_items = materialize(
        basket_items.groupBy("item").count().where(F.col("count") >= min_count)
    )
    baskets = (
        semi_join(basket_items, frequent_items, "item")
        .groupBy("basket")
        .agg(F.collect_list("item").alias("items"))
    )
    baskets = materialize(baskets.select("items"))

    # FP-growth takes a fraction and rounds it up to a basket count. Subtract 0.5 to guard against floating-point error.
    adjusted_support = (min_count - 0.5) / max(baskets.count(), min_count)
    num_partitions = basket_items.sparkSession.sparkContext.defaultParallelism
    itemsets = (
        FPGrowth(
            itemsCol="items", minSupport=adjusted_support, numPartitions=num_partitions
        )
        .fit(baskets)
        .freqItemsets
    )
    return itemsets.select(
        F.sort_array("items").alias("items"),
        F.col("freq").alias("baskets"),
        (F.col("freq") / max(basket_count, 1)).alias("support"),
    )


def _get_multi_item_baskets(basket_items: DataFrame) -> DataFrame:
    return (
        basket_items.groupBy("basket")
        .agg(F.count("*").alias("size"))
        .where(F.col("size") > 1)
    )


def _encode_numeric_ids(basket_items: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return multi-item baskets encoded with numeric IDs for faster shuffles, and an item ID to ``name`` mapping."""
    key_dfs = [
        _get_multi_item_baskets(basket_items),
        basket_items.select("item").distinct(),
    ]
    tasks = [
        partial(materialize, df.withColumn("number", F.monotonically_increasing_id()))
        for df in key_dfs
    ]
    basket_ids, item_ids = run_concurrently(basket_items.sparkSession, tasks)
    for key, id_mapping in [("basket", basket_ids), ("item", item_ids)]:
        basket_items = (
            splittable_join(basket_items, id_mapping, key)
            .drop(key)
            .withColumnRenamed("number", key)
        )
    return materialize(basket_items), item_ids.toDF("name", "item")


def _count_repeated_pairs(basket_items: DataFrame) -> DataFrame:
    """Implement ``find_frequent_pairs`` for rows that already include their basket's ``size``."""
    largest_baskets = basket_items.groupBy("item").agg(
        F.max(F.struct("size", "basket")).alias("largest")
    )
    pruned_items = splittable_join(basket_items, largest_baskets, "item").where(
        F.col("basket") != F.col("largest.basket")
    )
    candidates = _count_candidate_pairs(
        materialize(pruned_items.select("basket", "item", "largest"))
    )

    # Check only the smaller pruned basket: the larger cannot contain the other item unless they are the same basket.
    keyed_candidates = candidates.withColumns(
        {
            "basket": F.least("largest_a", "largest_b")["basket"],
            "item": F.when(
                F.col("largest_a") < F.col("largest_b"), F.col("item_b")
            ).otherwise(F.col("item_a")),
        }
    )
    joined = splittable_join(keyed_candidates, basket_items, ["basket", "item"], "left")
    shared_count = F.col("shared") + F.col("size").isNotNull().cast("bigint")
    return joined.select("item_a", "item_b", shared_count.alias("shared")).where(
        F.col("shared") > 1
    )


def _count_candidate_pairs(pruned_items: DataFrame) -> DataFrame:
    """Count pairs that still co-occur after pruning. Large baskets are split into blocks to spread them over tasks."""
    block_counts = pruned_items.groupBy("basket").agg(
        F.ceil(F.count("*") / _BLOCK_SIZE).alias("blocks")
    )
    pruned_items = lookup(
        pruned_items, block_counts.where(F.col("blocks") > 1), "basket", "blocks"
    ).fillna({"blocks": 1})
    block_id = F.pmod(F.xxhash64("item"), F.col("blocks"))
    all_block_ids = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    left = pruned_items.select("basket", block_id, "item", "largest").toDF(
        "basket", "block", "item_a", "largest_a"
    )
    right = pruned_items.select("basket", all_block_ids, "item", "largest").toDF(
        "basket", "block", "item_b", "largest_b"
    )

    # Use an explicit partition count to prevent AQE coalescing: the join's input is small, but its output is large.
    num_partitions = int(
        pruned_items.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    left, right = (
        side.repartition(num_partitions, "basket", "block") for side in (left, right)
    )
    pairs = left.join(right, ["basket", "block"]).where(
        F.col("item_a") < F.col("item_b")
    )
    return pairs.groupBy("item_a", "item_b", "largest_a", "largest_b").agg(
        F.count("*").alias("shared")
    )
