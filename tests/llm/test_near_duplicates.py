"""Test near-duplicate clustering against a brute-force pairwise comparison."""

import random
from itertools import combinations

import pytest

from starmart.llm import queries
from starmart.llm.chosen_path import ForestConfig
from starmart.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from tests.compare import collect_sorted_rows
from tests.llm.corpus import create_documents_df, generate_text


def cluster_by_brute_force(rows):
    shingles = {}
    for doc_id, text in rows:
        words = (text or "").encode().lower().split()
        shingles[doc_id] = {
            b" ".join(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))
        }
    roots = {doc_id: doc_id for doc_id in shingles}
    for left, right in combinations(shingles, 2):
        overlap = len(shingles[left] & shingles[right])
        if (
            overlap
            and 100 * overlap
            >= 75 * (len(shingles[left]) + len(shingles[right]) - overlap)
            and roots[left] != roots[right]
        ):
            min_root, max_root = sorted([roots[left], roots[right]])
            roots = {
                doc_id: min_root if root == max_root else root
                for doc_id, root in roots.items()
            }
    return sorted(
        (doc_id, len(shingles[doc_id]), roots[doc_id], roots[doc_id] == doc_id)
        for doc_id in shingles
    )


def replace_random_words(text, count, rng):
    words = text.split()
    for i in rng.sample(range(len(words)), count):
        words[i] = f"x{rng.random()}"
    return " ".join(words)


def test_sample_documents_match_brute_force(spark, sample_dir):
    rows = collect_sorted_rows(
        queries.read_table(spark, sample_dir, "documents"), "doc_id", "text"
    )
    assert collect_sorted_rows(
        queries.near_duplicates(spark, sample_dir)
    ) == cluster_by_brute_force(rows)


def test_splitting_preserves_groups_for_dense_clusters_chains_and_templates(spark):
    rng = random.Random(0)
    dense_cluster = [
        replace_random_words(generate_text(1, 150), count, rng)
        for count in [0, 1, 2, 3, 4, 5, 6] * 15
    ]
    templated = [
        f"{generate_text(2, 70)} {generate_text(100 + i, 25)}" for i in range(60)
    ]
    chain = [generate_text(3, 100)]
    for _ in range(25):
        chain.append(replace_random_words(chain[-1], 2, rng))
    texts = (
        dense_cluster
        + templated
        + [f"{text} end" for text in templated[:9]]
        + chain
        + dense_cluster[:20]
    )
    rows = list(zip(rng.sample(range(-500, 500), len(texts)), texts))
    groups = near_duplicate_groups(
        create_documents_df(spark, rows), ForestConfig(leaf_size=6), block_size=10
    )
    assert collect_sorted_rows(groups) == cluster_by_brute_force(rows)


def test_edge_case_rows(spark):
    long_text = generate_text(1, 150_000)
    texts = [
        None,
        None,
        "",
        " \t\n",
        "A b",
        "a\x0b\rB",
        "a b c",
        "É",
        "é",
        "a\xa0b",
        long_text,
        f"{long_text} more",
    ]
    at_threshold = ["1 2 3 4 5 6 7", "1 2 3 4 5 6 7 8"]
    below_threshold = ["9 8 7 6 5 4", "9 8 7 6 5 4 3"]
    rows = list(
        enumerate([*texts, *at_threshold, *below_threshold, "x " * 50, "x " * 5])
    )
    docs = create_documents_df(spark, [*rows, rows[4], (6, "z"), (None, "a b")])
    expected = cluster_by_brute_force(rows)
    assert collect_sorted_rows(near_duplicate_groups(docs)) == expected
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert collect_sorted_rows(deduplicated_df, "doc_id", "text") == [
        *(rows[row[0]] for row in expected if row[-1]),
        (None, "a b"),
    ]


def test_empty_table(spark):
    assert near_duplicate_groups(create_documents_df(spark, [])).collect() == []


def test_higher_recall_requires_more_trees():
    assert (
        ForestConfig(threshold=1.0).trees
        == 1
        < ForestConfig(recall=0.9).trees
        < ForestConfig(recall=0.999).trees
    )
    with pytest.raises(ValueError, match="recall"):
        ForestConfig(recall=1.0)
