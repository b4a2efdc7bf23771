"""Test approximate nearest neighbour search against brute-force inner products."""

import math

import numpy as np
import pytest

from starmart.llm import neighbours, queries
from starmart.llm.arrays import unpack_rows
from starmart.llm.neighbours import Quantizer, build_index
from tests.compare import collect_sorted_rows
from tests.llm.corpus import with_clashing_columns


def create_embeddings_df(spark, rows):
    return with_clashing_columns(
        spark.createDataFrame(
            list(rows), "vec_id bigint, embedding array<float>"
        ).coalesce(2)
    )


def test_estimates_are_unbiased_and_match_reported_error():
    vectors = np.random.default_rng(0).normal(size=(4000, 48))
    query = vectors[-1]
    quantizer = Quantizer.fit(vectors[:500], seed=0)
    codes = quantizer.encode(vectors)
    signs = 2.0 * np.unpackbits(unpack_rows(codes["code"], np.uint8, 32), axis=1) - 1
    estimates = (
        signs @ (query @ quantizer.rotation) * codes["scale"]
        + quantizer.centroids[codes["cell"]] @ query
    )
    errors = (estimates - vectors @ query) / (codes["error"] * np.linalg.norm(query))
    assert abs(errors.mean()) < 0.1 and 0.8 < errors.std() < 1.2


def test_recall_and_exact_scores_on_sample_data(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    rows = collect_sorted_rows(
        queries.read_table(spark, data_dir, "embeddings"), "vec_id", "embedding"
    )
    ids, vectors = map(np.array, zip(*rows))
    products = vectors @ vectors.T
    np.fill_diagonal(products, -np.inf)
    query_indices = np.flatnonzero(ids % 20 == 0)
    ground_truth = {
        (ids[i], ids[j]): products[i, j]
        for i in query_indices
        for j in products[i].argsort()[-20:]
    }
    actual = collect_sorted_rows(queries.nearest_neighbours(spark, data_dir))
    assert [row[:2] for row in actual] == [
        (ids[i], rank) for i in query_indices for rank in range(1, 21)
    ]
    hits = [
        score == pytest.approx(ground_truth[query_id, vec_id])
        for query_id, _, vec_id, score in actual
        if (query_id, vec_id) in ground_truth
    ]
    assert all(hits) and len(hits) >= 0.99 * len(ground_truth)


def test_reranks_small_fraction_of_vectors(spark, data_root, monkeypatch):
    index = build_index(
        queries.read_table(spark, str(data_root / "sf0.1"), "embeddings")
    )
    table = index.rows.toArrow().combine_chunks()
    inner_products = neighbours._inner_products
    rerank_counts = []
    monkeypatch.setattr(
        neighbours,
        "_inner_products",
        lambda *args: rerank_counts.append(len(args[1])) or inner_products(*args),
    )
    list(
        neighbours._scan_partition(
            index.quantizer, table.slice(0, 50), 20, 3.0, iter(table.to_batches())
        )
    )
    assert 50 * 20 <= sum(rerank_counts) < 0.3 * 50 * len(table)


def test_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
        [1.0, 1.0, 1.0],
    ]
    rows = [
        (0, [1.0, 0.0]),
        (0, [1.0, 0.0]),
        (3, [2.0, 5.0]),
        (2, [2.0, 5.0]),
        (1, [-3.0, 0.0]),
        (1, [9.0, 0.0]),
    ]
    vectors = create_embeddings_df(
        spark, [*rows, (None, [9.0, 9.0]), *enumerate(invalid_vectors, 10)]
    )
    result_df = build_index(vectors).search(
        vectors.where("vec_id NOT IN (1, 3)"), count=5, block_size=1
    )
    expected = [
        (0, 1, 2, 2),
        (0, 2, 3, 2),
        (0, 3, 1, -3),
        (2, 1, 3, 29),
        (2, 2, 0, 2),
        (2, 3, 1, -6),
    ]
    assert collect_sorted_rows(result_df) == expected


def test_breaks_ties_by_lowest_id(spark):
    vectors = create_embeddings_df(
        spark, ((vec_id, [0.1, 0.7, -0.3]) for vec_id in reversed(range(500)))
    )
    result_df = build_index(vectors).search(vectors.where("vec_id = 1"), count=3)
    assert collect_sorted_rows(result_df, "rank", "vec_id") == [(1, 0), (2, 2), (3, 3)]


def test_empty_table(spark):
    assert (
        build_index(create_embeddings_df(spark, []))
        .search(create_embeddings_df(spark, [(1, [1.0])]), count=3)
        .collect()
        == []
    )
