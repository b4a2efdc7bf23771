"""Chosen-path set similarity join over MinHash sketches (Christiani, Pagh and Sivertsen).

Each tree node samples one or two sketch positions, ``1 / threshold`` on average, and routes each of its documents to
one child per position, keyed by the document's MinHash value there. A pair at the threshold therefore shares one child
on average at every level, while less similar pairs are quickly separated. Small nodes are compared pairwise, and enough
independent trees are built to reach the target recall.

A large node is never collected into a single task. It is split further, unless its documents are too similar for
splitting to separate them. In that case, or at the maximum depth, all its documents form one candidate group.
"""

import math
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.arrays import mix_hash, concat_ranges, unpack_rows
from starmart.llm.frames import map_batches, map_groups, store
from starmart.llm.shingles import SKETCH_SIZE, SKETCH_TYPE, spanning_links
from starmart.operators.columns import union_all
from starmart.operators.joins import semi_join, anti_join, splittable_join

LINK_SCHEMA = "doc_id bigint, partner bigint"

_LEVELS_PER_SHUFFLE = 4
_MAX_DEPTH = 12
_PROBE_SIZE = 24


@dataclass(frozen=True)
class ForestConfig:
    """Forest settings, sized to find a pair exactly at ``threshold`` with probability ``recall`` even at maximum depth.

    Recall is much higher for pairs that are more similar or reach a node of at most ``leaf_size`` documents earlier.
    """

    threshold: float = 0.75
    recall: float = 0.99
    leaf_size: int = 250

    def __post_init__(self):
        if not (0 < self.threshold <= 1 and 0 < self.recall < 1):
            raise ValueError("threshold must be in (0, 1] and recall in (0, 1)")

    @cached_property
    def least_agreement(self) -> int:
        """Minimum matching sketch positions for a candidate pair. Uses up to 1% of the false negative budget."""
        return int(
            np.searchsorted(
                np.cumsum(self._agreement_chances()), (1 - self.recall) / 100, "right"
            )
        )

    @cached_property
    def trees(self) -> int:
        """Number of trees needed to reach the target recall.

        Models a pair's shared nodes as a branching process and uses its extinction probability at the maximum depth.
        """
        match_counts = np.arange(SKETCH_SIZE + 1)
        similarity = np.where(
            match_counts >= self.least_agreement, match_counts / SKETCH_SIZE, 0
        )
        extra_child_prob, base_fanout = math.modf(1 / self.threshold)
        miss_prob = np.zeros(len(match_counts))
        for _ in range(_MAX_DEPTH):
            child_miss_prob = 1 - similarity * (1 - miss_prob)
            miss_prob = child_miss_prob**base_fanout * (
                1 - extra_child_prob + extra_child_prob * child_miss_prob
            )
        match_count_pmf = self._agreement_chances()
        num_trees = 1
        while match_count_pmf @ miss_prob**num_trees > 1 - self.recall:
            num_trees += 1
        return num_trees

    def _agreement_chances(self) -> np.ndarray:
        """Return the binomial PMF of the number of matching sketch positions for a pair at the threshold."""
        n, p = SKETCH_SIZE, self.threshold
        return np.array(
            [math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n + 1)]
        )


def find_candidate_links(sketches: DataFrame, config: ForestConfig) -> DataFrame:
    """Return links (``doc_id``, ``partner``) connecting all candidate pairs among (``doc_id``, ``sketch``) rows."""
    leaves, unsplit_nodes = [], []
    frontier = sketches.withColumn("node", F.lit(0).cast("bigint"))
    copies = config.trees
    for depth in range(_LEVELS_PER_SHUFFLE, _MAX_DEPTH + 1, _LEVELS_PER_SHUFFLE):
        members = map_batches(
            frontier,
            partial(_descend_trees, config.threshold, copies),
            "node bigint, doc_id bigint",
        )
        node_sizes = members.groupBy("node").agg(
            F.count("*").alias("size"), F.min("doc_id").alias("partner")
        )
        shared_nodes = store(
            splittable_join(members, store(node_sizes.where(F.col("size") > 1)), "node")
        )
        leaves.append(shared_nodes.where(F.col("size") <= config.leaf_size))
        large_nodes = shared_nodes.where(F.col("size") > config.leaf_size)
        if (
            depth == _MAX_DEPTH
            or large_nodes.isEmpty()
            or (
                nodes_to_split := _find_nodes_to_split(large_nodes, sketches, config)
            ).isEmpty()
        ):
            unsplit_nodes.append(large_nodes)
            break
        unsplit_nodes.append(anti_join(large_nodes, nodes_to_split, "node"))
        frontier = (
            semi_join(large_nodes, nodes_to_split, "node")
            .select("node", "doc_id")
            .join(sketches, "doc_id")
        )
        copies = 1
    return _compare_leaves(union_all(leaves), sketches, config).union(
        union_all(unsplit_nodes).select("doc_id", "partner")
    )


def _descend_trees(threshold: float, copies: int, batch: pa.RecordBatch) -> dict:
    """Route each document ``_LEVELS_PER_SHUFFLE`` levels down from its node in each of ``copies`` independent trees."""
    minhashes = _unpack_sketches(batch)
    row_indices = np.repeat(np.arange(len(batch)), copies)
    nodes = mix_hash(
        batch["node"].to_numpy()[row_indices] + np.tile(np.arange(copies), len(batch))
    )
    for _ in range(_LEVELS_PER_SHUFFLE):
        fanout = (1 / threshold + nodes / 2.0**64).astype(int)
        branch_hashes = mix_hash(
            np.repeat(nodes, fanout) + concat_ranges(0, fanout).astype(np.uint64)
        )
        row_indices = np.repeat(row_indices, fanout)
        nodes = mix_hash(
            branch_hashes ^ minhashes[row_indices, branch_hashes % SKETCH_SIZE]
        )
    return {"node": nodes.view(np.int64), "doc_id": batch["doc_id"].take(row_indices)}


def _compare_leaves(
    leaves: DataFrame, sketches: DataFrame, config: ForestConfig
) -> DataFrame:
    """Compare sketches pairwise within each leaf. Leaves are deduplicated first, as many hold the same documents."""
    min_matches = config.least_agreement

    def compare_leaf(leaf: pa.RecordBatch) -> dict:
        return spanning_links(
            leaf["doc_id"].to_numpy(), _count_sketch_matches(leaf) >= min_matches
        )

    distinct_leaves = leaves.groupBy("node").agg(
        F.sort_array(F.collect_list("doc_id")).alias("ids")
    )
    distinct_leaves = distinct_leaves.groupBy("ids").agg(F.min("node").alias("node"))
    members = distinct_leaves.select("node", F.explode("ids").alias("doc_id"))
    return map_groups(
        members.join(sketches, "doc_id"), "node", compare_leaf, LINK_SCHEMA
    )


def _find_nodes_to_split(
    large_nodes: DataFrame, sketches: DataFrame, config: ForestConfig
) -> DataFrame:
    """Return the nodes whose mean pairwise sketch agreement, estimated on a sample, is below the candidate cutoff."""

    def compute_mean_agreement(members: pa.RecordBatch) -> dict:
        match_counts = _count_sketch_matches(members)[np.triu_indices(len(members), 1)]
        return {
            "node": members["node"].to_numpy()[:1],
            "agreement": [match_counts.sum() / max(len(match_counts), 1)],
        }

    is_sampled = F.pmod(F.xxhash64("node", "doc_id"), F.col("size")) < _PROBE_SIZE
    sample = (
        large_nodes.where(is_sampled).select("node", "doc_id").join(sketches, "doc_id")
    )
    mean_agreement = map_groups(
        sample, "node", compute_mean_agreement, "node bigint, agreement double"
    )
    return store(mean_agreement.where(F.col("agreement") < config.least_agreement))


def _count_sketch_matches(members: pa.RecordBatch) -> np.ndarray:
    minhashes = _unpack_sketches(members)
    return (minhashes[:, None] == minhashes).sum(axis=2, dtype=np.uint8)


def _unpack_sketches(batch: pa.RecordBatch) -> np.ndarray:
    return unpack_rows(batch["sketch"], SKETCH_TYPE, SKETCH_SIZE)
