"""Inner-product nearest neighbour search using randomly rotated one-bit codes (Gao and Long, "RaBitQ").

Each vector is indexed by its nearest centroid, the signs of its rotated residual, and two scalars. Together these give
an unbiased estimate of any inner product and an error bound. Only vectors whose upper bound reaches the current top-k
threshold are reranked exactly. The index is never shuffled: queries are sent to its partitions in bounded-size blocks.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.arrays import pack_rows, concat_ranges, unpack_rows
from starmart.llm.frames import (
    hash_sample,
    map_batches,
    map_partitions,
    deduplicate_by_key,
    store,
)
from starmart.operators.columns import union_all
from starmart.operators.ordering import get_top_n_per_group

_MIN_CODE_BITS = 256
_VECTORS_PER_CELL = 64
_CLUSTERING_STEPS = 8
_MAX_CHUNK_ELEMENTS = 1 << 21


@dataclass(frozen=True)
class Quantizer:
    """Vector quantizer defined by centroids and a random rotation with one output dimension per code bit."""

    centroids: np.ndarray
    rotation: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, seed: int) -> "Quantizer":
        """Cluster the sample with k-means and generate the random rotation."""
        dimensions = sample.shape[1]
        centroids = (
            sample[::_VECTORS_PER_CELL].copy()
            if len(sample)
            else np.zeros((1, dimensions))
        )
        for _ in range(_CLUSTERING_STEPS):
            cells = _find_nearest_centroids(sample, centroids)
            for cell in np.unique(cells):
                centroids[cell] = sample[cells == cell].mean(axis=0)
        num_bits = max(_MIN_CODE_BITS, 64 * math.ceil(dimensions / 64))
        return cls(
            centroids,
            np.linalg.qr(
                np.random.default_rng(seed).normal(size=(num_bits, dimensions))
            )[0].T,
        )

    def encode(self, vectors: np.ndarray) -> dict:
        """Return each vector's ``cell`` and ``code``, with the ``scale`` and standard ``error`` of its estimates."""
        num_bits = self.rotation.shape[1]
        cells = _find_nearest_centroids(vectors, self.centroids)
        residuals = (vectors - self.centroids[cells]) @ self.rotation
        squared_norms = np.square(residuals).sum(axis=1)
        scales = squared_norms / np.maximum(
            np.abs(residuals).sum(axis=1), np.finfo(float).tiny
        )
        errors = np.sqrt(
            np.maximum(num_bits * scales**2 - squared_norms, 0) / (num_bits - 1)
        )
        return {
            "cell": cells,
            "code": pack_rows(np.packbits(residuals > 0, axis=1)),
            "scale": scales,
            "error": errors,
        }


@dataclass(frozen=True)
class VectorIndex:
    """A materialized table of valid vectors and their quantized codes."""

    rows: DataFrame
    quantizer: Quantizer

    def search(
        self,
        queries: DataFrame,
        count: int,
        margin: float = 3.0,
        block_size: int = 4096,
    ) -> DataFrame:
        """Find up to ``count`` approximate nearest neighbours for each query (``vec_id``, ``embedding``).

        The result has ``query_id``, a 1-based ``rank``, ``vec_id`` and the exact inner product ``score``. Ties go to
        the smaller id, and rows with the query's own id are excluded. Upper bounds are ``margin`` standard errors above
        the estimate. Queries are validated and deduplicated like indexed vectors, and about ``block_size`` of them are
        processed per index scan.
        """
        queries = store(
            _deduplicate_vectors_of_dimension(
                _filter_valid_vectors(queries), len(self.quantizer.rotation)
            )
        )
        num_blocks = max(1, math.ceil(queries.count() / block_size))
        results = []
        for block_id in range(num_blocks):
            block = queries.where(
                F.pmod(F.xxhash64("vec_id"), F.lit(num_blocks)) == block_id
            ).toArrow()
            scan_fn = partial(_scan_partition, self.quantizer, block, count, margin)
            candidates = map_partitions(
                self.rows, scan_fn, "query_id bigint, vec_id bigint, score double"
            )
            results.append(
                store(
                    get_top_n_per_group(
                        candidates,
                        ["query_id"],
                        [F.desc("score"), "vec_id"],
                        count,
                        "rank",
                    )
                )
            )
        return union_all(results).select("query_id", "rank", "vec_id", "score")


def build_index(
    vectors: DataFrame, sample_size: int = 8192, seed: int = 0
) -> VectorIndex:
    """Build an index over (``vec_id``, ``embedding``) rows, fitting centroids on at most ``sample_size`` of them.

    A row is dropped if its id is null, or if its vector is null, empty or zero, contains a null or non-finite value,
    or does not have the most common dimension. Rows sharing an id are deduplicated by keeping the minimum vector. Other
    columns are ignored, and searching an empty index returns no rows.
    """
    valid_vectors = _filter_valid_vectors(vectors)
    dimensions = (
        valid_vectors.agg(F.mode(F.size("embedding"), deterministic=True)).first()[0]
        or 1
    )
    valid_vectors = _deduplicate_vectors_of_dimension(valid_vectors, dimensions)
    sample = hash_sample(valid_vectors, sample_size, "vec_id").toArrow()
    quantizer = Quantizer.fit(
        _to_matrix(sample["embedding"].combine_chunks(), dimensions), seed
    )

    def encode_batch(batch: pa.RecordBatch) -> dict:
        return dict(zip(batch.column_names, batch.columns)) | quantizer.encode(
            _to_matrix(batch["embedding"], dimensions)
        )

    schema = f"{valid_vectors.schema.toDDL()}, cell int, code binary, scale double, error double"
    return VectorIndex(
        store(map_batches(valid_vectors, encode_batch, schema)), quantizer
    )


class _TopKScores:
    """Tracks the running top-k exact scores for each query in a block."""

    def __init__(self, query_vectors: np.ndarray, count: int):
        self._query_vectors = query_vectors
        self._count = count
        self.queries = np.empty(0, int)
        self.ids = np.empty(0, np.int64)
        self.scores = np.empty(0)
        self.to_beat = np.full(len(query_vectors), -np.inf)

    def rerank(self, wanted: np.ndarray, ids: np.ndarray, vectors: np.ndarray) -> None:
        """Compute exact scores for the query-vector pairs in the ``wanted`` mask and update each query's top k."""
        query_indices, vector_indices = np.nonzero(wanted)
        scores = _inner_products(
            self._query_vectors, query_indices, vectors, vector_indices
        )
        meets_threshold = scores >= self.to_beat[query_indices]
        pairs = (
            (self.queries, query_indices),
            (self.ids, ids[vector_indices]),
            (self.scores, scores),
        )
        query_indices, ids, scores = (
            np.concatenate([old, new[meets_threshold]]) for old, new in pairs
        )
        order = np.lexsort((ids, -scores, query_indices))
        ranks = concat_ranges(1, np.bincount(query_indices))
        top_indices = order[ranks <= self._count]
        kth_indices = order[ranks == self._count]
        self.queries, self.ids, self.scores = (
            query_indices[top_indices],
            ids[top_indices],
            scores[top_indices],
        )
        self.to_beat[query_indices[kth_indices]] = scores[kth_indices]


def _scan_partition(
    quantizer: Quantizer,
    block: pa.Table,
    count: int,
    margin: float,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[dict]:
    """Yield each query's top ``count`` matches within one index partition."""
    dimensions, num_bits = quantizer.rotation.shape
    query_ids = block["vec_id"].to_numpy()
    queries = _to_matrix(block["embedding"].combine_chunks(), dimensions)
    rotated_queries = queries @ quantizer.rotation
    centroid_scores = queries @ quantizer.centroids.T
    query_norms = np.linalg.norm(queries, axis=1)
    # A vector equal to its centroid has zero estimation error, so add a tolerance to keep rounding from pruning ties.
    tolerance = 1e-9 * np.linalg.norm(quantizer.centroids, axis=1)
    top_k = _TopKScores(queries, count)
    chunk_size = _MAX_CHUNK_ELEMENTS // (len(queries) + num_bits) + 1
    for chunk in (
        batch.slice(start, chunk_size)
        for batch in batches
        for start in range(0, len(batch), chunk_size)
    ):
        ids, cells, scales, errors = (
            chunk[name].to_numpy() for name in ("vec_id", "cell", "scale", "error")
        )
        signs = (
            2.0
            * np.unpackbits(unpack_rows(chunk["code"], np.uint8, num_bits // 8), axis=1)
            - 1
        )
        estimates = rotated_queries @ (signs.T * scales) + centroid_scores.take(
            cells, axis=1
        )
        upper_bounds = estimates + np.outer(
            query_norms, margin * errors + tolerance[cells]
        )
        vectors = _to_matrix(chunk["embedding"], dimensions)
        pending_mask = query_ids[:, None] != ids
        if len(chunk) > count and np.isneginf(top_k.to_beat).any():
            # Rerank the highest estimates first to establish a pruning threshold for the remaining candidates.
            initial_mask = pending_mask & (
                estimates
                >= np.partition(estimates, -count - 1, axis=1)[:, [-count - 1]]
            )
            top_k.rerank(initial_mask, ids, vectors)
            pending_mask &= ~initial_mask
        top_k.rerank(
            pending_mask & (upper_bounds >= top_k.to_beat[:, None]), ids, vectors
        )
    yield {
        "query_id": query_ids[top_k.queries],
        "vec_id": top_k.ids,
        "score": top_k.scores,
    }


def _inner_products(
    queries: np.ndarray,
    query_indices: np.ndarray,
    vectors: np.ndarray,
    vector_indices: np.ndarray,
) -> np.ndarray:
    """Compute inner products in a fixed summation order so identical vectors tie exactly regardless of position."""
    scores = np.zeros(len(query_indices))
    for query_components, vector_components in zip(queries.T, vectors.T):
        scores += query_components[query_indices] * vector_components[vector_indices]
    return scores


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    is_finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    is_valid = (
        F.col("vec_id").isNotNull()
        & is_finite
        & F.exists("embedding", lambda x: x != 0)
    )
    return vectors.select(F.col("vec_id").cast("bigint"), "embedding").where(is_valid)


def _deduplicate_vectors_of_dimension(vectors: DataFrame, dimensions: int) -> DataFrame:
    return deduplicate_by_key(
        vectors.where(F.size("embedding") == dimensions), "vec_id", "embedding"
    )


def _to_matrix(vectors: pa.Array, dimensions: int) -> np.ndarray:
    return vectors.flatten().to_numpy().astype(float).reshape(-1, dimensions)


def _find_nearest_centroids(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return np.argmax(
        vectors @ centroids.T - np.square(centroids).sum(axis=1) / 2, axis=1
    )
