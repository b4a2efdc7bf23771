"""Check connected components, frequent pairs, PageRank and frequent itemsets against brute-force results."""

import random
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations, pairwise, permutations

import pytest
from pyspark.sql import functions as F

from starmart.operators import baskets
from starmart.operators.components import find_component_roots
from tests.compare import assert_same_rows, collect_sorted_rows


def generate_random_baskets(sizes, num_items):
    rng = random.Random(0)
    return [sorted(rng.sample(range(num_items), size)) for size in sizes]


def create_basket_contents_df(spark, basket_items):
    rows = [
        (basket, item) for basket, items in enumerate(basket_items) for item in items
    ]
    edge_case_rows = [(None, 1), (None, 2), (0, None), *rows[:5]]
    return baskets.materialize_basket_items(
        spark.createDataFrame(rows + edge_case_rows, "basket int, item int"),
        "basket",
        "item",
    )


def test_connected_components_of_long_chain_star_and_ring(spark):
    nodes = random.Random(0).sample(range(1000), 400)
    chain = nodes[:200]
    star = nodes[200:390]
    ring = nodes[390:]
    edges = [
        *pairwise(chain),
        *((star[0], leaf) for leaf in star),
        *pairwise(ring + ring),
        (None, 5),
        (2000, 2000),
    ]
    expected = sorted(
        (node, min(component))
        for component in (chain, star, ring)
        for node in component
        if node != min(component)
    )
    assert (
        collect_sorted_rows(
            find_component_roots(spark.createDataFrame(edges, "a int, b int"))
        )
        == expected
    )


def test_frequent_pairs_with_several_large_baskets(spark):
    basket_items = generate_random_baskets([1, 2, 3, 5] * 60 + [350, 350, 400], 500)
    pair_counts = Counter(
        pair for items in basket_items for pair in combinations(items, 2)
    )
    expected = sorted(
        (*pair, count) for pair, count in pair_counts.items() if count > 1
    )
    assert (
        collect_sorted_rows(
            baskets.find_frequent_pairs(create_basket_contents_df(spark, basket_items))
        )
        == expected
    )


def test_large_basket_is_not_expanded_into_pairs(spark):
    large_basket_df = spark.range(100_000).select(
        F.lit(-1).alias("basket"), F.col("id").cast("int").alias("item")
    )
    contents_df = large_basket_df.union(
        create_basket_contents_df(spark, [[1, 2], [1, 2, 3]])
    )
    assert collect_sorted_rows(baskets.find_frequent_pairs(contents_df)) == [
        (1, 2, 3),
        (1, 3, 2),
        (2, 3, 2),
    ]
    ranks_df = (
        baskets.compute_item_pagerank(contents_df, iterations=1)
        .groupBy("neighbour_count")
        .sum("score")
    )
    assert collect_sorted_rows(ranks_df) == [(99_999, pytest.approx(1))]


def test_pagerank_does_not_expand_identical_large_baskets_into_pairs(spark):
    contents_df = spark.range(100_000).select(
        (F.col("id") % 2).alias("basket"), F.floor(F.col("id") / 2).alias("item")
    )
    ranks_df = (
        baskets.compute_item_pagerank(contents_df, iterations=1)
        .groupBy("neighbour_count")
        .agg(F.count("*"), F.sum("score"))
    )
    assert collect_sorted_rows(ranks_df) == [(49_999, 50_000, pytest.approx(1))]


def test_pagerank_matches_reference_with_explicit_edges(spark):
    basket_items = generate_random_baskets([1, 2, 2, 3, 4] * 30 + [40, 90, 120], 300)
    basket_items += basket_items[-2:]
    adjacency = defaultdict(set)
    for item, neighbour in (
        pair for items in basket_items for pair in permutations(items, 2)
    ):
        adjacency[item].add(neighbour)
    scores = dict.fromkeys(adjacency, 1 / len(adjacency))
    for _ in range(10):
        scores = {
            item: 0.15 / len(adjacency)
            + 0.85
            * sum(
                scores[neighbour] / len(adjacency[neighbour])
                for neighbour in neighbours
            )
            for item, neighbours in adjacency.items()
        }
    expected = [(item, len(adjacency[item]), score) for item, score in scores.items()]
    assert_same_rows(
        collect_sorted_rows(
            baskets.compute_item_pagerank(
                create_basket_contents_df(spark, basket_items)
            )
        ),
        expected,
    )


def test_frequent_itemsets_min_support_is_inclusive(spark):
    basket_items = generate_random_baskets([1, 2, 3, 5, 7] * 19, 9) + [
        [rare_item] for rare_item in range(20, 25)
    ]
    counts = Counter(
        itemset
        for items in basket_items
        for size in range(1, 8)
        for itemset in combinations(items, size)
    )
    assert 7 in counts.values()
    expected = [
        (list(itemset), count, count / 100)
        for itemset, count in counts.items()
        if count >= 7
    ]
    assert_same_rows(
        collect_sorted_rows(
            baskets.find_frequent_itemsets(
                create_basket_contents_df(spark, basket_items), Fraction("0.07"), 3
            )
        ),
        expected,
    )
